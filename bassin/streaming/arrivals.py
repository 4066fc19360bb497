"""Parse incoming raw records into typed columns and filter them for the live tables."""

from pyspark.sql import DataFrame

from bassin.datasets import BENEFITS, OFFERS
from bassin.models.intermediate import IS_COLLECTED_DETAIL, OFFER_COUNT_COLUMNS
from bassin.models.staging import prefilter_by_values, type_records
from bassin.vocabulary import COLLECTED_OFFERS, TERRITORY_MONTH_KEY


def extract_claimant_counts(raw_df: DataFrame) -> DataFrame:
    """Return benefit records with a non-null territory, month and `nb_alloc`, plus their snapshot date and ID."""
    return type_records(
        raw_df,
        BENEFITS.only(*TERRITORY_MONTH_KEY, "nb_alloc"),
        carry=["snapshot_date", "record_id"],
    ).dropna()


def collected_offers(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return per-job-type collected offers with non-null territory, `date` and `nb_offres`, plus the snapshot date."""
    dataset = OFFERS.only("code_departement", "date", *OFFER_COUNT_COLUMNS)
    return (
        type_records(
            prefilter_by_values(raw_df, [COLLECTED_OFFERS]),
            dataset,
            carry=["snapshot_date", *passthrough_cols],
        )
        .filter(IS_COLLECTED_DETAIL)
        .withColumnRenamed(OFFERS.measure, "nb_offres")
        .select(
            "snapshot_date", "code_departement", "date", "nb_offres", *passthrough_cols
        )
        .dropna()
    )
