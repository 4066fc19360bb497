"""Partition sizing and concurrent actions, to use all cores while keeping task sizes bounded."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bassin.session import rebind_to_session, with_session_settings
from bassin.storage.scratch import materialize

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key, unset by default: the number of partitions to shuffle raw JSON into before parsing.
PARSING_TASKS_SETTING = "spark.bassin.parsingTasks"

ROWS_PER_TASK = 250_000

_CONCURRENT_ACTIONS = 12


def repartition_for_parsing(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by `unique_key` if `PARSING_TASKS_SETTING` is set; otherwise keep the input partitioning.

    The shuffle is only worthwhile for tables with fewer Parquet row groups than there are cores.
    """
    n_partitions = rows.sparkSession.conf.get(PARSING_TASKS_SETTING, None)
    return rows.repartition(int(n_partitions), unique_key) if n_partitions else rows


def with_bounded_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Rebind `rows` to a separate session whose shuffles split `n_rows` into partitions of up to about `ROWS_PER_TASK`.

    Spark coalesces shuffle partitions by compressed size, and repetitive keys take ten times that in memory.
    Unlike `repartition`, this lets partial aggregation reduce a hot key before the shuffle.
    """
    n_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // ROWS_PER_TASK + 1,
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return with_session_settings(rows, settings)


def materialize_bounded(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialize an aggregation over `n_rows` using `with_bounded_partitions`, then rebind it to its original session."""
    return rebind_to_session(
        rows.sparkSession, materialize(with_bounded_partitions(rows, n_rows))
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
