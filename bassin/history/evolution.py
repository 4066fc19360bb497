"""Change detection for incremental refreshes of the evolution mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, to_json, xxhash64

from bassin.models.marts import EVOLUTION_COUNTS, with_evolution
from bassin.operators.changes import build_change_feed, rows_differ
from bassin.operators.joins import broadcast_if_small
from bassin.storage.scratch import checkpoint

KEY_COLUMNS = ("annee_mois", "code_departement", *EVOLUTION_COUNTS)

# All other columns are derived from these, the key columns and the population.
_INPUT_COLUMNS = ("departement", "code_region", "region", "nb_offres_collectees")
# The population is a sum of doubles, so its last digits depend on summation order.
_POPULATION_DECIMALS = 4


def compute_changeset(mart_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that sync the stored mart with a materialized monthly series.

    Only territories whose input hash has changed are sorted and compared row by row.
    """
    changed_df = broadcast_if_small(
        checkpoint(_find_changed_territories(mart_df, series_df))
    )
    old, new = (
        df.join(changed_df, "code_departement", "left_semi").select(df.columns)
        for df in (mart_df, series_df)
    )
    return build_change_feed(old, with_evolution(new), KEY_COLUMNS, _has_changed)


def _find_changed_territories(mart_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Find changed territories by XORing row hashes. Rows are distinct on each side, so only those on both sides cancel out."""
    digest = xxhash64(
        to_json(
            struct(
                *KEY_COLUMNS,
                *_INPUT_COLUMNS,
                F.round("population_active", _POPULATION_DECIMALS)
            )
        )
    )
    old_df, new_df = (
        df.select("code_departement", digest.alias("digest"))
        for df in (mart_df, series_df)
    )
    diff_df = (
        old_df.unionByName(new_df)
        .groupBy("code_departement")
        .agg(bit_xor("digest").alias("difference"))
    )
    return diff_df.filter("difference != 0").drop("difference")


def _has_changed(old: Column, new: Column) -> Column:
    return rows_differ(
        old,
        new,
        (*_INPUT_COLUMNS, "nb_alloc_mois_precedent"),
        {"population_active": 10**-_POPULATION_DECIMALS},
    )
