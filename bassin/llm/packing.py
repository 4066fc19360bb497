"""Pack tokenized documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of the
squared lengths when attention is masked to each document. Chunks are placed longest first, each in
the open sequence that satisfies all three limits and scores best under the configured rule.
"""

from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from bassin.llm.steps import checkpoint_to_storage
from bassin.llm.tokenizing import TOKEN_ID_DTYPE, count_token_ids
from bassin.operators.frames import unique_column_name

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the rule for choosing among the sequences a chunk fits in.

    With each dimension normalized by its capacity, `RESIDUAL_NORM` minimizes the weighted sum of
    squared residuals, and `DOT_PRODUCT` maximizes the weighted dot product of demand and load.
    The attention capacity defaults to the minimum needed to fit one full-length chunk.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = RESIDUAL_NORM

    def __post_init__(self):
        if min(self.limits) < 1 or self.rule not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(
                f"capacities are positive, and the rule is {RESIDUAL_NORM} or {DOT_PRODUCT}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Split each document's `ids` into one row per chunk, with `piece` (zero-based index), `start`, `length` and `ids`.

    Only documents too long for a sequence are split. The first chunk holds the remainder, so all others
    are full length. Documents with null or empty `ids` produce no rows. Other columns are copied to each chunk.
    """
    chunk_size = capacity.longest_piece
    chunk_col = unique_column_name(docs, "cut")
    n_tokens = count_token_ids("ids")
    n_chunks = F.ceil(n_tokens / chunk_size)

    def build_chunk(index: Column) -> Column:
        stop = n_tokens - (n_chunks - 1 - index) * chunk_size
        start = greatest(stop - chunk_size, lit(0))
        ids = substring(
            "ids",
            (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
            ((stop - start) * TOKEN_ID_DTYPE.itemsize).cast("int"),
        )
        fields = {
            "piece": index.cast("int"),
            "start": start,
            "length": stop - start,
            "ids": ids,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    chunks = when(n_tokens > 0, transform(sequence(lit(0), n_chunks - 1), build_chunk))
    exploded = docs.withColumn(chunk_col, explode(chunks))
    return (
        exploded.drop("piece", "start", "length", "ids")
        .select("*", f"{chunk_col}.*")
        .drop(chunk_col)
    )


def pack(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 4096,
) -> DataFrame:
    """Add or replace each chunk's `sequence_id` and `offset`. Chunks in a sequence are contiguous from offset 0.

    Chunks are randomly partitioned into pools of about `pool_size`, regardless of their keys. Each pool
    is packed by one task and wastes little more than one sequence of capacity. Ties go to the sequence
    opened first. Duplicate rows are packed separately. A chunk whose `length` is null, negative or
    over capacity gets its own sequence.
    """
    nested = chunks.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    with_row_ids = checkpoint_to_storage(
        nested.withColumn("row", monotonically_increasing_id())
    )
    n_pools = max(1, ceil(with_row_ids.count() / pool_size))

    def pack_pool(rows: pa.Table) -> pa.Table:
        row_ids = rows["row"].to_numpy()
        lengths = rows["length"].fill_null(-1).to_numpy().astype(np.int64)
        order = np.lexsort((row_ids, -lengths))
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        assignments, offsets[order] = best_fit(lengths[order], capacity)
        sequence_ids[order] = row_ids[order][assignments]
        return pa.table(
            {"piece": rows["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([with_row_ids.schema["piece"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    pools = with_row_ids.withColumn(
        "pool", pmod(xxhash64("row"), lit(n_pools))
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order. Return each chunk's sequence (as the index of its first chunk) and offset."""
    limits = np.array(capacity.limits, np.int64)
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.empty((3, len(lengths)), np.int64)
    first_chunks = np.empty(len(lengths), np.int64)
    n_open = 0
    assignments = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for index, length in enumerate(lengths.tolist()):
        if not 0 <= length <= capacity.longest_piece:
            continue
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residuals[0, :n_open] >= length)
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            costs = (
                weights @ remaining.astype(float) ** 2
                if capacity.rule == RESIDUAL_NORM
                else (weights * demand) @ remaining
            )
            best = candidates[np.where(fits, costs, np.inf).argmin()]
            assignments[index], offsets[index] = (
                first_chunks[best],
                limits[0] - residuals[0, best],
            )
            residuals[:, best] -= demand
        else:
            residuals[:, n_open], first_chunks[n_open] = limits - demand, index
            n_open += 1
    return assignments, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the chunk `offsets` where the attention mask resets."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
