"""Parse raw JSON records and cast them to their dataset's schema.

Missing fields, JSON nulls, empty strings and all fields of a record that is not a valid JSON
object become null. Text is left unchanged. Numbers may be quoted, and integer fields are
rounded half away from zero. Months must be formatted as YYYY-MM. Values that fail to cast become null.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from bassin.datasets import DATASETS, Dataset, FieldType
from bassin.functions.coercion import PARSE_TYPES, coerce_field, is_ambiguous
from bassin.functions.columns import ColumnOrName, first_matching_condition
from bassin.functions.json_text import quote_decimals, with_parsed_json
from bassin.operators.frames import union_all, with_column_once
from bassin.operators.parallelism import repartition_for_parsing

PARSED, _WRITTEN = "_record", "_written"


def stage(
    raw: DataFrame,
    dataset: Dataset,
    carry: Sequence[ColumnOrName] = ("record_id",),
    strict: bool = False,
) -> DataFrame:
    """Return the `carry` passthrough columns followed by the typed columns for each raw row."""
    return type_records(
        repartition_for_parsing(raw, "record_id"), dataset, carry, strict
    )


def type_records(
    records: DataFrame,
    dataset: Dataset,
    carry: Sequence[ColumnOrName],
    strict: bool = False,
) -> DataFrame:
    """Parse the JSON in `raw_data` into typed columns. Supports batch and streaming DataFrames.

    In `strict` mode, a malformed record or failed cast fails the job with an error identifying the record or column.
    """
    parsed_df = parse_records(records, dataset)
    if not strict:
        return parsed_df.select(*carry, *typed_columns(dataset))
    error_location = when(isnull(PARSED), "the record").otherwise(
        first_failed_cast_column(dataset)
    )
    message = format_string(
        f"{dataset.name}: cannot type %s of %s", error_location, "raw_data"
    )
    return (
        parsed_df.select("*", *typed_columns(dataset))
        .filter(when(error_location.isNull(), True).otherwise(raise_error(message)))
        .select(*carry, *dataset.columns)
    )


def select_common_fields(
    records: DataFrame, dataset: Dataset, carry: Sequence[str]
) -> DataFrame:
    """Select each record's raw period text, area and main measure, using column names common to all sources."""
    projection = dataset.only(
        dataset.period, dataset.area, dataset.measure
    ).with_text_periods()
    return type_records(records, projection, carry).select(
        *carry,
        col(dataset.period).alias("period_text"),
        col(dataset.area).alias("area_text"),
        col(dataset.measure).cast("double").alias("main_value"),
    )


def select_common_fields_by_source(
    records: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Apply `select_common_fields` to the records of each `source_name` and union the results."""
    return union_all(
        select_common_fields(records.filter(col("source_name") == ds.name), ds, carry)
        for ds in DATASETS
    )


def prefilter_by_values(raw: DataFrame, values: Iterable[str]) -> DataFrame:
    """Filter to records that may contain one of the string values, without parsing the JSON.

    A matching record must contain either the literal value or an escape sequence, so there are no
    false negatives. Callers must still filter on the typed column to remove false positives.
    """
    raw_json = col("raw_data")
    is_candidate = raw_json.contains("\\")
    for value in values:
        is_candidate = raw_json.contains(value) | is_candidate
    return raw.filter(is_candidate)


def parse_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the `PARSED` struct of declared fields, which is null if the record is not a JSON object."""

    def has_all_fields(record: Column) -> Column:
        return reduce(
            and_,
            (
                isnotnull(reduce(getitem, field.path.split("."), record))
                for field in dataset.fields
            ),
        )

    parsed_df = with_parsed_json(
        records,
        PARSED,
        "raw_data",
        _build_json_schema(dataset, PARSE_TYPES),
        is_whole=has_all_fields,
    )
    string_fields = from_json(
        quote_decimals("raw_data"),
        _build_json_schema(dataset, dict.fromkeys(FieldType, "string")),
    )
    return with_column_once(
        parsed_df, _WRITTEN, when(is_ambiguous(dataset.fields, PARSED), string_fields)
    )


def typed_columns(dataset: Dataset) -> list[Column]:
    """Return expressions that cast each parsed field to its declared type."""
    return [
        coerce_field(field, PARSED, _WRITTEN).alias(field.name)
        for field in dataset.fields
    ]


def first_failed_cast_column(dataset: Dataset) -> Column:
    """Return the name of the first typed column, alphabetically, that is null despite having a value in `raw_data`."""
    return first_matching_condition(
        {
            field.name: isnull(field.name)
            & (get_json_object("raw_data", f"$.{field.path}") != "")
            for field in map(dataset.field, sorted(dataset.columns))
            if field.kind is not FieldType.TEXT
        }
    )


def _build_json_schema(dataset: Dataset, types: Mapping[FieldType, str]) -> str:
    schema_tree: dict = {}
    for field in dataset.fields:
        *parents, key = field.path.split(".")
        node = schema_tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = types[field.kind]
    return _to_ddl(schema_tree)


def _to_ddl(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return (
        "struct<"
        + ", ".join(f"`{key}`: {_to_ddl(value)}" for key, value in node.items())
        + ">"
    )
