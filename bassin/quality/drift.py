"""Schema drift detection: track the JSON fields and types in each snapshot of a source."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    schema_of_variant,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bassin.functions.json_text import is_object
from bassin.operators.frames import with_column_once
from bassin.operators.joins import broadcast_if_small
from bassin.operators.parallelism import repartition_for_parsing
from bassin.storage.scratch import checkpoint

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_FIELD_COUNT_SCHEMA = pa.schema(
    {
        "snapshot_date": pa.date32(),
        "field_path": pa.string(),
        "json_type": pa.string(),
        "record_count": pa.int64(),
    }
)


def sample_record_per_schema(raw_df: DataFrame) -> DataFrame:
    """Return one sample record per snapshot and schema, with the `record_count` of that group.

    Schemas are inferred by parsing each record as a variant. A record with duplicate keys cannot be
    parsed that way, so it is grouped by its raw text instead.
    """
    raw_json = col("raw_data")
    record_schema = when(
        is_object(raw_json),
        coalesce(schema_of_variant(try_parse_json(raw_json)), raw_json),
    )
    counts = (
        with_column_once(
            repartition_for_parsing(raw_df, "record_id"), "layout", record_schema
        )
        .where("layout IS NOT NULL")
        .groupBy("snapshot_date", "layout")
        .agg(count("*").alias("record_count"), F.min("record_id").alias("record_id"))
    )
    samples = raw_df.join(
        broadcast_if_small(checkpoint(counts.select("record_id", "record_count"))),
        "record_id",
    )
    return samples.select("snapshot_date", "raw_data", "record_count")


def field_inventory(raw_df: DataFrame) -> DataFrame:
    """Count records per snapshot, dotted field path and JSON type, flagging each path/type pair's first appearance.

    Records are counted in the JVM. No built-in function handles arbitrary nesting, so samples are traversed in Python.
    """
    first_seen = F.min("snapshot_date").over(
        Window.partitionBy("field_path", "json_type")
    )
    return (
        sample_record_per_schema(raw_df)
        .hint("rebalance")
        .mapInArrow(_count_fields, from_arrow_schema(_FIELD_COUNT_SCHEMA))
        .groupBy("snapshot_date", "field_path", "json_type")
        .agg(F.sum("record_count").alias("record_count"))
        .withColumn("is_new", col("snapshot_date") == first_seen)
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for snapshot_date, raw_json, record_count in zip(*batch.to_pydict().values()):
            for field in set(_iter_fields(json.loads(raw_json, parse_int=float))):
                counts[snapshot_date, *field] += record_count
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], schema=_FIELD_COUNT_SCHEMA
            )


def _iter_fields(record: dict) -> Iterator[tuple[str, str]]:
    stack = [("", record)]
    while stack:
        prefix, obj = stack.pop()
        for key, value in obj.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
                yield f"{prefix}{key}".encode(errors="replace").decode(), _JSON_TYPES[
                    type(value)
                ]
