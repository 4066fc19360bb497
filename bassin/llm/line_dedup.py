"""Remove exact and near-duplicate lines across a corpus, such as boilerplate, templates and copied passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bassin.llm.batches import (
    to_ragged_bytes,
    generate_odd_multipliers,
    sizes_to_offsets,
    splitmix64,
    text_or_empty,
)
from bassin.llm.shingling import ShingleSimilarity
from bassin.llm.similarity_classes import TilingConfig, assign_similarity_classes
from bassin.llm.steps import checkpoint_to_storage
from bassin.operators.frames import unique_column_name, with_column_once
from bassin.operators.joins import lookup_join


@dataclass(frozen=True)
class CharacterMinHash(ShingleSimilarity):
    """MinHash over character shingles, after ASCII lowercasing and trimming whitespace.

    With a shingle width much below eight, unrelated long lines in the same language start to look similar.
    """

    threshold: float = 0.8
    width: int = 8
    band_rows: int = 5
    miss_rate: float = 1e-4

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
        code_points = np.frombuffer(
            to_ragged_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points + 1, sizes_to_offsets(pc.utf8_length(texts).to_numpy())

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute MinHash signatures: the minimum shingle hash under each of `size` permutations (Broder, 1997)."""
        hashes = splitmix64(shingles).astype(np.uint32)
        permuted = np.empty_like(hashes)
        signatures = np.empty((size, len(offsets) - 1), np.uint32)
        for multiplier, min_hashes in zip(
            generate_odd_multipliers(size).astype(np.uint32), signatures
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                offsets[:-1],
                out=min_hashes,
            )
        return signatures.T


def without_duplicate_lines(
    docs: DataFrame,
    similarity: CharacterMinHash = CharacterMinHash(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Deduplicate the lines of `text`, keeping one per connected component of similar lines. Adds or
    replaces `n_lines` (the original line count) and `n_removed`; all rows and other columns are preserved.

    Texts are split on line feeds. The first occurrence in the document with the lowest `doc_id` is
    kept; null ids sort last, and ties are broken by a hash of the text. Lines with no words are always
    kept, so null and empty texts are unchanged. Rows with the same id and text are treated as one
    document and get the same result.
    """
    key_col, removed_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "removed", "lines")
    )
    keyed = docs.withColumn(key_col, _document_key())
    removals = (
        _duplicate_line_numbers(docs, similarity, tiling)
        .toDF(key_col, removed_col)
        .hint("merge")
    )
    with_lines = with_column_once(
        lookup_join(keyed, removals, [key_col], "left"), lines_col, split("text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), F.size(lines_col) - 1), col(removed_col)
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    output_columns = {
        "text": when(isnull(removed_col), col("text")).otherwise(deduplicated_text),
        "n_lines": zeroifnull(array_size(lines_col)).cast("bigint"),
        "n_removed": zeroifnull(array_size(removed_col)).cast("bigint"),
    }
    return with_lines.withColumns(output_columns).drop(key_col, removed_col, lines_col)


def _document_key() -> Column:
    """Build the key that identifies a document. Its sort order determines which document keeps a duplicated line."""
    return struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", xxhash64("text").alias("digest")
    )


def _duplicate_line_numbers(
    docs: DataFrame, similarity: CharacterMinHash, tiling: TilingConfig
) -> DataFrame:
    """Return the line numbers to remove for each `document` that has duplicate lines."""
    keyed = docs.select(
        _document_key().alias("document"), text_or_empty("text").alias("text")
    )
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line", "text")
    )
    clustered = assign_similarity_classes(lines, similarity, tiling)
    occurrences = checkpoint_to_storage(
        clustered.select("class_id", struct("document", "line").alias("place"))
    )
    first_occurrences = occurrences.groupBy("class_id").agg(
        F.min("place").alias("first")
    )
    duplicates = (
        lookup_join(occurrences, first_occurrences, ["class_id"])
        .filter("place != first")
        .select("place.*")
    )
    return checkpoint_to_storage(
        duplicates.groupBy("document").agg(collect_set("line").alias("removed"))
    )
