"""Quarantine records that would fail the staging checks, keeping valid records for downstream models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from bassin.datasets import Dataset
from bassin.functions.columns import case_when, first_matching_condition
from bassin.models.staging import (
    PARSED,
    parse_records,
    typed_columns,
    first_failed_cast_column,
)
from bassin.operators.parallelism import repartition_for_parsing
from bassin.quality.suite import get_checks_by_name
from bassin.storage.scratch import materialize

_COLUMN_ERROR_REASONS = ("bad_value", "missing_value", "unknown_value")


def split_valid_and_invalid(
    raw_df: DataFrame, dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Split records into typed valid rows and invalid rows with their raw text. Each record is in exactly one output.

    An invalid record's `reason` is the first match among not_object, bad_value (fails a cast),
    missing_value (fails a not-null check) and unknown_value (fails an accepted-values check).
    """
    reason = first_matching_condition(
        {"not_object": isnull(PARSED)}
        | {name: isnotnull(name) for name in _COLUMN_ERROR_REASONS}
    )
    validated_df = materialize(
        parse_records(repartition_for_parsing(raw_df, "record_id"), dataset)
        .select("record_id", "raw_data", PARSED, *typed_columns(dataset))
        .withColumns(
            {
                "bad_value": first_failed_cast_column(dataset),
                "missing_value": _first_violation(dataset, "not_null"),
                "unknown_value": _first_violation(dataset, "accepted_values"),
            }
        )
        .withColumn("reason", reason)
        .select(
            "record_id",
            *dataset.columns,
            "reason",
            case_when(
                "reason", {name: col(name) for name in _COLUMN_ERROR_REASONS}
            ).alias("column_name"),
            when(isnotnull("reason"), col("raw_data")).alias("raw_data"),
        )
    )
    return (
        validated_df.filter("reason IS NULL").select("record_id", *dataset.columns),
        validated_df.filter("reason IS NOT NULL").select(
            "record_id", "reason", "column_name", "raw_data"
        ),
    )


def _first_violation(dataset: Dataset, check_name: str) -> Column:
    checks = sorted(
        get_checks_by_name(dataset.staging_model, check_name),
        key=lambda check: check.column,
    )
    return first_matching_condition(
        {check.column: check.violation() for check in checks}
    )
