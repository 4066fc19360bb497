"""Unigram language model with additive smoothing, used as a baseline for stronger models.

Texts are tokenized into ASCII-lowercased words followed by one end token. The vocabulary grows with
the corpus, so it is stored as a DataFrame. A bounded number of the most frequent tokens are broadcast
to avoid join skew, and the rest are joined. Scores are exact on both paths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    log10,
    octet_length,
    struct,
    zeroifnull,
)

from bassin.llm.batches import (
    dictionary_encode_words,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slice_texts,
    text_or_empty,
    with_measures,
)
from bassin.llm.context_mixing import ContextMixer
from bassin.llm.steps import numbered, checkpoint_to_storage
from bassin.operators.frames import unique_column_name
from bassin.operators.joins import lookup_join

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

# Use large chunks, since each chunk emits or looks up every distinct token once.
_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model whose `vocabulary` holds each `token`'s training frequency (`count`) and overall frequency (`uses`)."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    n_uses: int
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_training: Column,
        smoothing: float = 0.1,
        text_col: str = "text",
    ) -> "UnigramModel":
        """Fit token counts on the rows where `is_training` is true. Rows are not deduplicated."""
        texts = docs.select(
            text_or_empty(text_col).alias("text"),
            is_training.eqNullSafe(True).alias("is_training"),
        )
        partial_counts = texts.mapInArrow(
            _count_tokens, "token string, count bigint, uses bigint"
        )
        # Chunks are pre-aggregated, so a map-side aggregation would cost more than it saves.
        by_token = partial_counts.repartition("token").groupBy("token")
        token_counts = by_token.agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
        vocabulary = checkpoint_to_storage(token_counts)
        totals = vocabulary.agg(
            F.sum("count"), count_if(col("count") > 0), F.sum("uses")
        ).first()
        return cls(vocabulary, *(total or 0 for total in totals), smoothing)

    def score(
        self,
        docs: DataFrame,
        text_col: str = "text",
        broadcast_tokens: int = 250_000,
        mixer: ContextMixer | None = None,
    ) -> DataFrame:
        """Replace `text_col` with `n_tokens`, `n_known` (tokens seen in training) and `base_score` (log10 probability).

        Token probability is (count + smoothing) / (N + smoothing * (V + 1)), for N training tokens
        of which V are distinct. Null or empty text is scored as just the end token. Each row is scored
        separately, and its other columns are preserved unless they collide with the three output names.
        If a `mixer` is given, its columns are computed from the same checkpoint to avoid storing the texts twice.
        """
        row_id_col = unique_column_name(docs, "row")
        scores_col = unique_column_name(docs, "scores")
        partial_scores = self._score_frequent_tokens(
            docs, text_col, scores_col, broadcast_tokens
        )
        partial_scores = numbered(
            partial_scores if mixer else partial_scores.drop(text_col), row_id_col
        )

        rare_tokens = partial_scores.select(
            col(row_id_col).alias("row"), explode(f"{scores_col}.rare").alias("token")
        )
        count = zeroifnull("count")
        rare_scores_col = unique_column_name(partial_scores, "rest")
        rare_sums = struct(
            count_if(count > 0).alias("n_known"),
            F.sum(log10(count + self.smoothing)).alias("logs"),
        )
        # Tokens are never null, and Spark sorts a plain key much faster than the struct key `lookup_join` uses.
        rare_counts = rare_tokens.join(
            self.vocabulary.select("token", "count"), "token", "left"
        )
        scored = lookup_join(
            partial_scores,
            rare_counts.groupBy(col("row").alias(row_id_col)).agg(
                rare_sums.alias(rare_scores_col)
            ),
            [row_id_col],
            "left",
        )
        scored = (
            mixer.with_scores(
                scored.drop(text_col), partial_scores, row_id_col, text_col
            )
            if mixer
            else scored
        )

        def sum_partials(field: str) -> Column:
            return col(f"{scores_col}.{field}") + zeroifnull(
                f"{rare_scores_col}.{field}"
            )

        n_tokens = col(f"{scores_col}.n_tokens")
        log_normalizer = float(
            np.log10(self.n_tokens + self.smoothing * (self.n_distinct + 1))
        )
        output_columns = {
            "n_tokens": n_tokens,
            "n_known": sum_partials("n_known"),
            "base_score": sum_partials("logs") - n_tokens * log_normalizer,
        }
        return scored.withColumns(output_columns).drop(
            row_id_col, scores_col, rare_scores_col
        )

    def _score_frequent_tokens(
        self, docs: DataFrame, text_col: str, output_col: str, limit: int
    ) -> DataFrame:
        """Add a struct column with partial scores for frequent tokens and an array of the remaining tokens."""
        # Fewer than 32 * limit tokens can exceed this frequency threshold, which bounds the sort input.
        is_frequent = col("uses") > self.n_uses // max(32 * limit, 1)
        candidates = self.vocabulary.filter(is_frequent & (octet_length("token") <= 64))
        frequent_tokens = (
            candidates.orderBy(desc("uses"), "token")
            .limit(limit)
            .select("token", "count")
            .toArrow()
        )
        frequent_tokens, smoothing = (
            docs.sparkSession.sparkContext.broadcast(frequent_tokens),
            self.smoothing,
        )

        def score_chunk(texts: pa.Array) -> list[pa.Array]:
            tokens, codes, offsets = _dictionary_encode_tokens(texts)
            counts = frequent_tokens.value["count"].take(
                pc.index_in(tokens, frequent_tokens.value["token"])
            )
            is_rare = counts.is_null().to_numpy()
            counts = counts.fill_null(0).to_numpy()
            log_counts = np.where(is_rare, 0.0, np.log10(counts + smoothing))
            is_rare = is_rare[codes]
            fields = {
                "n_tokens": np.diff(offsets),
                "n_known": row_sums((counts > 0)[codes], offsets),
                "logs": np.add.reduceat(log_counts[codes], offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(is_rare)[offsets], tokens.take(codes[is_rare])
                ),
            }
            return [pa.StructArray.from_arrays(list(fields.values()), list(fields))]

        schema = f"{output_col} struct<n_tokens: bigint, n_known: bigint, logs: double, rare: array<string>>"
        return with_measures(
            docs, schema, score_chunk, text_or_empty(text_col), chunk_bytes=_CHUNK_BYTES
        )


def _dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, codes, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return (
        tokens,
        np.insert(codes, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], _CHUNK_BYTES):
            tokens, codes, offsets = _dictionary_encode_tokens(batch["text"][chunk])
            is_training = batch["is_training"][chunk].to_numpy(zero_copy_only=False)[
                offsets_to_row_indices(offsets)
            ]
            training_counts = np.bincount(codes[is_training], minlength=len(tokens))
            total_counts = np.bincount(codes, minlength=len(tokens))
            yield pa.record_batch(
                {"token": tokens, "count": training_counts, "uses": total_counts}
            )
    # Python workers are reused across tasks and would otherwise retain the memory of these large chunks.
    pa.default_memory_pool().release_unused()
