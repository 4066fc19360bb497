"""Hourly load metrics, including counts of records that arrived too late for their scheduled build.

Structured Streaming does not support distinct counts, so the stream aggregates by hour and file, and
each micro-batch recomputes the rollup for the affected hours.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from bassin.datasets import Dataset
from bassin.functions.json_text import is_object
from bassin.functions.periods import truncate_to_hour
from bassin.operators.frames import union_with_label
from bassin.operators.joins import lookup_join
from bassin.storage.table import KeyedTable
from bassin.storage.warehouse import LIVE, Warehouse
from bassin.streaming import runner

_WINDOW_KEY = ["source_name", "window_start"]
_SCHEMA = (
    "source_name string, window_start timestamp_ntz, "
    "record_count bigint, file_count bigint, unreadable bigint, missed_build bigint"
)


def table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(LIVE, "hourly_loads", _SCHEMA), _WINDOW_KEY)


def start(
    raw_streams: Mapping[Dataset, DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    hourly_table = table(warehouse)
    file_table = KeyedTable(
        warehouse.table(LIVE, "hourly_file_loads"), [*_WINDOW_KEY, "source_file"]
    )
    updates_df = (
        union_with_label(
            "source_name",
            {
                dataset.name: _to_load_events(df, dataset)
                for dataset, df in raw_streams.items()
            },
        )
        .groupBy(*file_table.keys)
        .agg(
            count("*").alias("record_count"),
            count_if("is_unreadable").alias("unreadable"),
            count_if("is_late").alias("missed_build"),
        )
    )

    def upsert_load_metrics(batch_df: DataFrame, batch_id: int) -> None:
        affected_windows_df = (
            file_table.upsert(batch_df, batch_id).select(*_WINDOW_KEY).distinct()
        )
        hourly_table.upsert(
            _aggregate_by_hour(
                lookup_join(file_table.read(), affected_windows_df, _WINDOW_KEY)
            ),
            batch_id,
        )

    return runner.start(
        updates_df,
        upsert_load_metrics,
        warehouse.stream_checkpoint("load_windows"),
        every,
    )


def _to_load_events(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    build_delay = make_dt_interval(hours=lit(dataset.hours_until_build))
    return raw_df.select(
        truncate_to_hour("loaded_at").alias("window_start"),
        "source_file",
        (~is_object("raw_data")).alias("is_unreadable"),
        (
            col("loaded_at") >= col("snapshot_date").cast("timestamp_ntz") + build_delay
        ).alias("is_late"),
    )


def _aggregate_by_hour(file_metrics_df: DataFrame) -> DataFrame:
    return file_metrics_df.groupBy(*_WINDOW_KEY).agg(
        F.sum("record_count").alias("record_count"),
        count("*").alias("file_count"),
        F.sum("unreadable").alias("unreadable"),
        F.sum("missed_build").alias("missed_build"),
    )
