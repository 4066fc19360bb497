"""Approximate profiling and deterministic sampling of large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from bassin.vocabulary import OFFER_RECORD_KEY, OFFER_SERIES_KEY

# Sketches of 2^14 entries have a standard error of 0.8 %.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, null count and approximate distinct count of each column in one pass."""

    def build_column_stats(column: str) -> Column:
        sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(build_column_stats, columns)).alias("profile")).select(
        inline("profile")
    )


def monthly_series_sketches(offers: DataFrame) -> DataFrame:
    """Return each month's offer row count and theta sketches (at most 128 KiB) of its series and territories.

    A theta sketch depends only on the set of input values, so order and duplicates do not affect it.
    """
    return (
        offers.dropna(subset=OFFER_RECORD_KEY)
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64(*OFFER_SERIES_KEY), _SKETCH_BITS).alias("series"),
            theta_sketch_agg(xxhash64("code_departement"), _SKETCH_BITS).alias(
                "territories"
            ),
        )
    )


def series_coverage(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct series and territories per month, year and overall ('all')."""
    periods = array(
        date_format("date", "yyyy-MM"), date_format("date", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("period_text", explode(periods))
        .groupBy("period_text")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("series", _SKETCH_BITS)).alias(
                "approx_series"
            ),
            theta_sketch_estimate(theta_union_agg("territories", _SKETCH_BITS)).alias(
                "approx_territories"
            ),
        )
    )


def audit_sample(raw_df: DataFrame, size: int) -> DataFrame:
    """Return a reproducible sample of each loaded file: the `size` records whose IDs have the lowest SHA-256 hashes.

    Spark applies the rank limit within each task before the shuffle, so a very large file does not cause skew.
    """
    load_key = ["snapshot_date", "source_file"]
    hash_window = Window.partitionBy(*load_key).orderBy(
        sha2(col("record_id").cast("string"), 256)
    )
    return (
        raw_df.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= size)
        .join(raw_df.groupBy(*load_key).agg(count("*").alias("load_rows")), load_key)
        .select("record_id", *load_key, "raw_data", "load_rows")
    )
