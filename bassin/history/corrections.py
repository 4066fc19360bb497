"""Upsert landed benefit files, both full snapshots and partial corrections, into the monthly benefits table.

Each row tracks its source record, and the most recently landed record takes precedence. The upsert
is therefore idempotent, and files can be applied in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from bassin.datasets import BENEFITS
from bassin.ingestion.files import explode_records
from bassin.models.staging import type_records
from bassin.operators.changes import join_old_and_new
from bassin.operators.latest import latest_per_key
from bassin.vocabulary import TERRITORY_MONTH_KEY

_REQUIRED_COLUMNS = [*TERRITORY_MONTH_KEY, "nb_alloc"]
_VALUE_COLUMNS = [
    column for column in BENEFITS.columns if column not in TERRITORY_MONTH_KEY
]
_ORIGIN_TYPE = "struct<landed_at: timestamp_ntz, file_id: bigint, item_number: int>"


def get_latest_staged_records(benefits_df: DataFrame) -> DataFrame:
    """Return the latest staged record for each territory and month."""
    latest_df = latest_per_key(
        benefits_df.dropna(subset=_REQUIRED_COLUMNS),
        TERRITORY_MONTH_KEY,
        _VALUE_COLUMNS,
    )
    return latest_df.withColumns(
        {"origin": lit(None).cast(_ORIGIN_TYPE), "merge_action": lit("kept")}
    )


def upsert_corrections(target_df: DataFrame, parsed_files_df: DataFrame) -> DataFrame:
    """Upsert the files' records by territory and month. An update replaces the entire row, including with nulls."""
    origin = struct("landed_at", "file_id", "item_number").alias("origin")
    records_df = type_records(
        explode_records(parsed_files_df), BENEFITS, carry=[origin]
    ).dropna(subset=_REQUIRED_COLUMNS)
    updates_df = latest_per_key(
        records_df, TERRITORY_MONTH_KEY, [*_VALUE_COLUMNS, "origin"], by="origin"
    )
    old, new = col("old"), col("new")
    should_upsert = new.isNotNull() & (old.origin.isNull() | (new.origin > old.origin))
    action = when(
        old.isNull() | (old.merge_action == "inserted"), "inserted"
    ).otherwise("replaced")
    return (
        join_old_and_new(target_df, updates_df, TERRITORY_MONTH_KEY)
        .withColumn(
            "merged",
            when(should_upsert, new.withField("merge_action", action)).otherwise(old),
        )
        .select(*TERRITORY_MONTH_KEY, "merged.*")
    )
