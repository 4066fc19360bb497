"""Tests for error-prone business rules in the models, using hand-calculated expected values."""

from datetime import date

import pyarrow.parquet as pq

from bassin.datasets import MONTHLY_DATASETS, POPULATION
from bassin.models import jobs
from bassin.models.lineage import MODELS, get_affected_models
from bassin.vocabulary import FILLED_OFFERS, RATE_COLUMN
from tests.support import DECEMBER, benefit, census, offer, rows


def test_unemployment_rate_requires_same_year_census(spark, inputs):
    inputs.raw(
        "benefits",
        *(benefit(month=f"{year}-06", claimants=23) for year in range(2020, 2024)),
    )
    inputs.raw(
        "population",
        census(year="2021", people=100),
        census(year="2021", people=60, measure="OTHER"),
    )
    inputs.raw(
        "population",
        census(year="2021", sex="M"),
        census(year="2021", age="_T"),
        census(year="2022", people=0),
    )
    rates = rows(jobs.unemployment_rate(spark, inputs.dir), "annee_mois", RATE_COLUMN)
    assert [rate for _, rate in rates] == [None, 14.38, None, None]
    fallback_rates = rows(
        jobs.rate_latest_census(spark, inputs.dir), "census_year", "rate"
    )
    assert fallback_rates == [(None, None), *[(2021, 14.375)] * 3]


def test_collected_offers_exclude_totals_filled_offers_and_null_types(spark, inputs):
    excluded_offers = [
        offer(type_d_emploi="Total"),
        offer(type_d_emploi=None),
        offer(type_d_offre_d_emploi=FILLED_OFFERS),
    ]
    inputs.raw(
        "offers",
        offer(offers=5),
        offer(offers=-2),
        offer(offers=None),
        *excluded_offers,
    )
    assert rows(jobs.offers_enriched(spark, inputs.dir), "nb_offres_collectees") == [
        (3,)
    ]


def test_dim_territory_takes_all_attributes_from_one_row(spark, inputs):
    inputs.raw(
        "offers",
        offer(code_region=None, departement="A"),
        offer(code_region="02", departement="b", region="first"),
        offer(code_region="02", departement="Z", region=None),
        offer(code=None),
    )
    assert rows(jobs.dim_territory(spark, inputs.dir)) == [("001", "Z", "02", None)]


def test_duplicate_records_fan_out_offers_in_mart_but_not_in_panel(spark, inputs):
    inputs.raw(
        "benefits", benefit(), benefit(), benefit(claimants=50), benefit("unknown")
    )
    inputs.raw("offers", offer())
    inputs.raw("population", census())
    mart = jobs.mart_imbalance(spark, inputs.dir)
    assert rows(mart, "nb_alloc", "nb_offres", "score_desequilibre") == [
        (50, 10, 5.25),
        (100, 20, 5.5),
    ]
    assert rows(
        jobs.territory_month_panel(spark, inputs.dir), "nb_alloc", "nb_offres"
    ) == [(50, 10), (100, None)]


def test_territory_snapshot_uses_latest_month_per_source(spark, inputs):
    inputs.raw(
        "benefits",
        benefit(month="2024-03", claimants=9),
        benefit(month="2024-03", claimants=None),
        benefit(),
    )
    inputs.raw(
        "offers",
        offer(month="2024-05", offers=7),
        offer(month="2024-03"),
        offer(month=None),
    )
    snapshot = jobs.mart_territory_snapshot(spark, inputs.dir)
    assert rows(snapshot, "derniere_periode", "nb_alloc", "nb_offres_dernier_mois") == [
        (date(2024, 3, 1), None, 7)
    ]


def test_monthly_evolution_lags_one_row_across_missing_months(spark, inputs):
    claimants_by_month = {"2023-11": 0, "2023-12": 80, "2024-03": 100, None: 150}
    inputs.raw(
        "benefits",
        *(
            benefit(month=month, claimants=count)
            for month, count in claimants_by_month.items()
        ),
    )
    inputs.raw("offers", offer())
    evolution = jobs.mart_monthly_evolution(spark, inputs.dir)
    assert rows(evolution, "nb_alloc", "evolution_alloc_pct") == [
        (0, None),
        (80, None),
        (100, 25),
        (150, 50),
    ]


def test_append_only_build_counts_every_snapshot(spark, inputs):
    for source, record in (
        ("benefits", benefit()),
        ("offers", offer()),
        ("population", census()),
    ):
        inputs.raw(source, record)
        inputs.raw(source, record, snapshot=DECEMBER)
    assert rows(
        jobs.append_only_build(spark, inputs.dir), "nb_offres", RATE_COLUMN
    ) == [(40, 5)]


def test_stored_mart_is_clustered_and_registered_in_catalog(
    spark, sample, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mart = jobs.mart_imbalance(spark, sample, warehouse)
    rows_by_file = [
        pq.read_table(file).to_pylist() for file in sorted(mart.inputFiles())
    ]
    sort_keys = [
        (row["annee_mois"] or date.min, row["code_departement"])
        for file in rows_by_file
        for row in file
    ]
    assert len(rows_by_file) > 1 and sort_keys == sorted(sort_keys)
    assert spark.table("MARTS.mart_imbalance").count() == len(sort_keys)


def test_affected_models_include_all_downstream_dependents():
    assert set(MODELS) - set(get_affected_models(MONTHLY_DATASETS)) == {
        "stg_population",
        "dim_age_band",
    }
    unaffected_models = set(MODELS) - set(get_affected_models([POPULATION]))
    assert unaffected_models == {
        "stg_benefits",
        "stg_offers",
        "stg_jobseekers",
        "dim_territory",
    }
