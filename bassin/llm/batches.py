"""Arrow batch processing of texts within Spark tasks, and array utilities shared by the operators.

A *ragged* array is a flat array of values with `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bassin.operators.frames import unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of roughly this size, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def with_measures(
    df: DataFrame,
    schema: str,
    measure_fn: Callable[..., Sequence],
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `measure_fn` receives a chunk of each input, sized by the first input, and returns one array per column.
    Only the input columns are sent from the JVM to Python.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(fields))

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in slice_texts(columns[0], chunk_bytes):
                results = measure_fn(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Catalyst would inline a deterministic UDF into every filter on its results and evaluate it twice.
    measure_udf = arrow_udf(measure_batches, fields).asNondeterministic()
    temp_column = unique_column_name(df, "measures")
    arguments = struct(
        *(column.alias(f"input{index}") for index, column in enumerate(inputs))
    )
    return (
        df.withColumn(temp_column, measure_udf(arguments))
        .drop(*fields.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def slice_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices with roughly `chunk_bytes` of text each. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES,
        chunk_bytes,
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return row slices that each total less than `target_size`, excluding their last row."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of string or binary values as a ragged byte array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of a ragged array's rows as Arrow binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct words, and each text's words as a ragged array of dictionary indices."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return (
        encoded.dictionary,
        codes[is_word],
        sizes_to_offsets(is_word)[sizes_to_offsets(tokens.value_lengths().to_numpy())],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(values.cast(pa.large_binary()))),
        np.uint64,
    )


def as_objects(values: pa.Array) -> Iterable:
    return values.to_numpy(zero_copy_only=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate `count` deterministic odd 64-bit multipliers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short arrays of hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]
