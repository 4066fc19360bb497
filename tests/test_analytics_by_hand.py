"""Test the analytics jobs against hand-calculated expected values."""

from datetime import date

import pytest

from bassin.analytics import jobs
from bassin.operators.frames import create_small_dataframe
from bassin.vocabulary import FILLED_OFFERS, JOB_TYPES, MAIN_AGE_BANDS
from tests.support import (
    InputTables,
    benefit,
    census,
    jobseeker,
    format_month,
    offer,
    rows,
)


def add_series(
    inputs: InputTables, *claimants: int | None, code: str = "001", year: int = 2024
) -> None:
    """Add monthly claimant counts starting in January, skipping months whose count is None."""
    months = (
        (format_month(offset, year), count)
        for offset, count in enumerate(claimants)
        if count is not None
    )
    inputs.raw("benefits", *(benefit(code, *month) for month in months))


@pytest.fixture(scope="module")
def country(tmp_path_factory) -> str:
    """Create territories a and b in region 01 and c in region 02, each with 1,000 people and ten offers a month."""
    inputs = InputTables(tmp_path_factory.mktemp("country"))
    for code, region, claimants in [
        ("a", "01", (100, 300)),
        ("b", "01", (200, 100)),
        ("c", "02", (300, 100)),
    ]:
        add_series(inputs, *claimants, code=code)
        inputs.raw(
            "offers",
            *(
                offer(code, month, code_region=region)
                for month in ("2024-01", "2024-02")
            )
        )
        inputs.raw("population", census(code))
    return inputs.dir


def test_tied_rates_share_class_and_rank(spark, country):
    assert rows(jobs.rate_map_classes(spark, country)) == [
        ("a", "01", 30, 4, 1, 1),
        ("b", "01", 10, 1, 2, 2),
        ("c", "02", 10, 1, 2, 1),
    ]


def test_previous_rank_can_be_outside_top_n(spark, country):
    result_df = jobs.most_strained_territories(spark, country, count=2)
    assert [
        (month.month, *rest) for month, *rest in rows(result_df.drop("departement"))
    ] == [
        (1, 1, "c", 39, None),
        (1, 2, "b", 24, None),
        (2, 1, "a", 39, 3),
        (2, 2, "b", 11, 2),
    ]


def test_regional_curves_sum_to_national_total(spark, country):
    january = rows(
        jobs.regional_curve(spark, country)
        .filter("month(annee_mois) = 1")
        .drop("annee_mois")
    )
    assert january == [
        ("national", None, 3, 600, 30, 20),
        ("region", "01", 2, 300, 20, 15),
        ("region", "02", 1, 300, 10, 30),
    ]


def test_heatmap_is_null_for_months_without_score(spark, country):
    assert rows(jobs.imbalance_heatmap(spark, country))[0] == (
        "a",
        2024,
        "Territory a",
        11,
        39,
        *[None] * 10,
    )


def test_offers_cube_includes_all_grouping_sets(spark, country):
    cube_df = jobs.offers_cube(spark, country)
    assert cube_df.count() == 8 * 2 + 8
    actual = rows(
        cube_df.filter("rolled_up IN (11, 15)"), "code_region", "offers", "territories"
    )
    assert actual == [(None, 60, 3), ("01", 40, 2), ("02", 20, 1)]


def test_average_allowance_is_weighted_by_paid_claimants(spark, inputs):
    inputs.raw(
        "benefits",
        benefit("a", depense=900, aj_moy=30),
        benefit("b", depense=3100, aj_moy=50, nb_indemnises=3),
    )
    inputs.raw(
        "benefits",
        benefit("unknown", depense=1, aj_moy=1),
        benefit("a", depense=None, aj_moy=1),
    )
    inputs.raw("offers", offer("a"), offer("b"))
    assert rows(jobs.spending_rollup(spark, inputs.dir))[:3] == [
        (2024, "national", None, None, 4000, 4, 1000, 45),
        (2024, "region", "01", None, 4000, 4, 1000, 45),
        (2024, "territory", "01", "a", 900, 1, 900, 30),
    ]


def test_fill_rate_requires_collected_and_filled_offers(spark, inputs):
    filled = offer(offers=5, type_d_offre_d_emploi=FILLED_OFFERS)
    inputs.raw(
        "offers",
        offer(),
        offer(month="2024-07"),
        filled,
        offer(month="2023-01"),
        offer(type_d_emploi="Total"),
    )
    assert rows(jobs.offer_fill_rate(spark, inputs.dir)) == [
        ("001", 2023, JOB_TYPES[0], 10, None, None),
        ("001", 2024, JOB_TYPES[0], 20, 5, 0.25),
    ]


def test_dependency_ratio_requires_all_five_age_bands(spark, inputs):
    bands = (
        census(people=population, age=age)
        for population, age in zip((20, 10, 50, 20, 40), MAIN_AGE_BANDS)
    )
    inputs.raw("population", census(people=1), *bands, census(people=7, sex="F"))
    assert rows(jobs.age_structure(spark, inputs.dir)) == [
        ("001", 2024, "F", None, None, 7, None, None, None),
        ("001", 2024, "_T", 20, 10, 50, 20, 40, 0.75),
    ]


def test_age_shares_exclude_published_total(spark, inputs):
    bands = [
        jobseeker(people=30, age_detaille="Old"),
        jobseeker(people=40, age_detaille="Total"),
    ]
    inputs.raw("jobseekers", jobseeker(month="2023-01", people=8), jobseeker(), *bands)
    actual = rows(
        jobs.jobseeker_age_shares(spark, inputs.dir),
        "jobseekers",
        "share_pct",
        "year_change_pct",
    )
    assert actual == [(8, 100, None), (10, 25, 25), (30, 75, None)]


def test_benefit_coverage_joins_jobseekers_to_regions_by_area(spark, inputs):
    jobseekers_by_area = {"North": 400, "Country": 1000, "Nowhere": 0}
    for area, count in jobseekers_by_area.items():
        inputs.raw(
            "jobseekers",
            jobseeker("ABC", people=count, champ=area, age_detaille="Total"),
        )
    inputs.raw(
        "benefits",
        benefit("a", claimants=9),
        benefit("a", nb_indemnises=40),
        benefit("b", region="South"),
    )
    assert rows(jobs.benefit_coverage(spark, inputs.dir).drop("date")) == [
        ("Country", 1000, 0, None, None, None, None),
        ("North", 400, 1, 100, 40, 25, 10),
        ("Nowhere", 0, 0, None, None, None, None),
    ]
    areas_df = create_small_dataframe(
        spark,
        [("Country", "North"), *[("Country", "South")] * 2],
        "champ string, region string",
    )
    regrouped_df = jobs.benefit_coverage(spark, inputs.dir, areas=areas_df)
    assert rows(regrouped_df.drop("date"))[0] == ("Country", 1000, 2, 200, 41, 20, 4.1)


def test_yearly_trends_use_calendar_months_not_row_offsets(spark, inputs):
    add_series(inputs, 80, 20, *[None] * 10, 100)
    assert [row[2:] for row in rows(jobs.claimant_year_trends(spark, inputs.dir))] == [
        (80, None, None, 1, 80),
        (20, None, None, 2, 50),
        (100, 80, 25, 2, 60),
    ]


def test_missing_months_are_linearly_interpolated(spark, inputs):
    add_series(inputs, None, 10, None, None, 40)
    filled = [row[2:] for row in rows(jobs.month_gap_fill(spark, inputs.dir))]
    assert filled == [(10, False), (20, True), (30, True), (40, False)]


def test_high_rate_spell_ends_at_threshold_or_missing_month(spark, inputs):
    add_series(inputs, 150, 150, 120, 130, None, 121, 140)
    inputs.raw("population", census())
    spells = rows(
        jobs.high_rate_spells(spark, inputs.dir),
        "first_month",
        "peak_month",
        "spell_months",
        "is_ongoing",
    )
    assert [(first.month, peak.month, *rest) for first, peak, *rest in spells] == [
        (1, 1, 2, False),
        (4, 4, 1, False),
        (6, 7, 2, True),
    ]


def test_seasonal_adjustment_flattens_purely_seasonal_series(spark, inputs):
    add_series(inputs, *[150, 50] * 12, year=2023)
    actual = rows(jobs.seasonal_adjustment(spark, inputs.dir))
    assert [row[3] for row in actual] == [None] * 6 + [100] * 12 + [None] * 6
    assert [row[4:] for row in actual] == [(1.5, 100), (0.5, 100)] * 12


def test_anomaly_detection_flags_only_outlier_changes(spark, inputs):
    add_series(inputs, *[100, 125] * 6, 100, 600)
    (anomaly,) = rows(jobs.claimant_anomalies(spark, inputs.dir))
    assert anomaly == (
        "001",
        date(2025, 2, 1),
        600,
        500,
        25,
        pytest.approx(0.6745 * 475 / 45),
    )


def test_lead_correlation_detects_two_month_lag(spark, inputs):
    counts = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    inputs.raw(
        "offers",
        *(
            offer(month=format_month(offset, 2024), offers=count)
            for offset, count in enumerate(counts)
        )
    )
    add_series(inputs, 50, 50, *(100 - 2 * count for count in counts))
    actual = rows(
        jobs.offers_lead_correlation(spark, inputs.dir),
        "lag_months",
        "pairs",
        "correlation",
    )
    assert [row[:2] for row in actual] == [(0, 12), (1, 12), (2, 12)]
    assert actual[2][2] == pytest.approx(-1) and all(
        abs(row[2]) < 0.6 for row in actual[:2]
    )


def test_smoothing_takes_one_step_per_row(spark, inputs):
    add_series(inputs, 100, 200, None, 140)
    steps = [row[3:] for row in rows(jobs.claimant_smoothing(spark, inputs.dir))]
    assert steps == [
        (None, 100, 0),
        (100, 150, pytest.approx(10)),
        pytest.approx((160, 150, 8)),
    ]


def test_claimant_exits_equal_entries_minus_net_change(spark, inputs):
    flows = {"nb_od": 20, "nb_reprises": 10, "fdd": 10}
    monthly_counts = {"2024-01": 200, "2024-02": 190, "2024-03": 220, "2024-05": 100}
    inputs.raw(
        "benefits",
        *(
            benefit(month=month, claimants=count, **flows)
            for month, count in monthly_counts.items()
        )
    )
    assert [row[3:] for row in rows(jobs.claimant_flows(spark, inputs.dir))] == [
        (30, None, None, None),
        (30, 40, 0.2, 0.25),
        (30, 0, 0, None),
        (30, None, None, None),
    ]


def test_partial_year_is_compared_with_same_months_of_previous_year(spark, inputs):
    inputs.raw(
        "offers", *(offer(month=format_month(offset, 2022)) for offset in range(27))
    )
    assert rows(jobs.offer_growth_effects(spark, inputs.dir)) == [
        ("001", 2023, 12, 120, 120, 0, 0, 0),
        ("001", 2024, 3, 30, 30, 0, 0, 0),
    ]
