"""Helpers for building DataFrames and controlling their query plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection,
    which would parse each JSON string several times. A generator blocks that predicate pushdown.
    """
    # Outside whole-stage codegen, a generator's argument is interpreted, whereas a projection is always compiled.
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def shared(aggregated_df: DataFrame) -> DataFrame:
    """Wrap an aggregate so that several branches of one plan can reuse it with a single input scan.

    Spark reuses a shuffle exchange only if it is identical in every branch, so a generator blocks
    pushdown of branch-specific filters and projections.
    """
    return aggregated_df.select(inline(array(struct(*aggregated_df.columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with its source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
