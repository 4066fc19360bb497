"""Track territories across name, region and code changes."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
)

from bassin.functions.columns import nulls_last_sort_key
from bassin.operators.components import find_component_roots
from bassin.operators.joins import lookup_join
from bassin.storage.scratch import checkpoint


def build_validity_periods(offers_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, starting a new version in each month where a code's most frequent name and region pair changes."""
    most_frequent_label = F.min(
        struct(
            -col("count"),
            nulls_last_sort_key("departement", "code_region").alias("label"),
        )
    ).label
    territory_window = Window.partitionBy("code_departement").orderBy("date")
    return (
        offers_df.dropna(subset=["code_departement", "date", "departement"])
        .groupBy("code_departement", "date", "departement", "code_region")
        .count()
        .groupBy("code_departement", "date")
        .agg(most_frequent_label.alias("label"))
        .withColumn("label_before", lag("label").over(territory_window))
        .filter("label IS DISTINCT FROM label_before")
        .select(
            "code_departement",
            row_number().over(territory_window).alias("version_number"),
            "label.departement",
            "label.code_region",
            col("date").alias("valid_from"),
            lead("date").over(territory_window).alias("valid_to"),
        )
    )


def resolve_territory_identities(code_names_df: DataFrame) -> DataFrame:
    """Group codes into connected components by shared name, returning each code with its component's smallest code and size."""
    normalize_udf = arrow_udf(_normalize_names, "string")
    names = checkpoint(
        code_names_df.filter("code_departement IS NOT NULL")
        .select("code_departement", "departement")
        .distinct()
        .select(
            col("code_departement").alias("node"),
            normalize_udf("departement").alias("name"),
        )
    )
    # Link each code only to the smallest code sharing its name, so the edge count stays linear even for common names.
    valid_names_df = names.filter("name != ''")
    edges_df = lookup_join(
        valid_names_df,
        valid_names_df.groupBy("name").agg(F.min("node").alias("neighbour")),
        ["name"],
    )
    members_df = (
        names.select("node")
        .distinct()
        .join(find_component_roots(edges_df), "node", "left")
        .select(
            col("node").alias("code_departement"),
            coalesce("root", "node").alias("group_code"),
        )
    )
    group_sizes_df = members_df.groupBy("group_code").agg(
        count("*").alias("group_size")
    )
    return lookup_join(members_df, group_sizes_df, ["group_code"])


def _normalize_names(names: pa.Array) -> pa.Array:
    """Normalize names to NFC, trim spaces and lowercase them. Spark has no built-in for Unicode normalization."""
    normalized = (
        name and unicodedata.normalize("NFC", name).strip(" ").lower()
        for name in names.to_pylist()
    )
    return pa.array(normalized, pa.string())
