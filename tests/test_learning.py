"""Tests for the fitted models, evaluated on held-out data and on series with known ground truth."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from bassin.learning import jobs
from bassin.learning.alert_risk import predict_alert_risk
from bassin.learning.forecast import forecast_claimants
from bassin.learning.typology import cluster_territories
from bassin.operators.frames import create_small_dataframe
from bassin.vocabulary import RATE_COLUMN
from tests.support import (
    assert_frames_equal,
    benefit,
    query_duckdb,
    jobseeker,
    format_month,
    offer,
    rows,
)

MONTHS = [date(2021 + index // 12, index % 12 + 1, 1) for index in range(48)]
SEASONAL_FACTORS = 1 + 0.2 * np.sin(np.arange(48) * np.pi / 6)


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_forecast_observed_columns_match_reference_sql(spark, awkward):
    observed_sql = """
        SELECT * FROM (
            SELECT code_departement, unnest(range(DATE '2024-07-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
                       AS annee_mois,
                   max(nb_alloc) FILTER (annee_mois = '2024-06-01') AS baseline
            FROM claimant_series WHERE annee_mois <= '2024-06-01'
            GROUP BY 1 HAVING count(*) >= 24 AND baseline IS NOT NULL
        ) NATURAL LEFT JOIN (SELECT * RENAME (nb_alloc AS actual) FROM claimant_series)"""
    assert_frames_equal(
        jobs.claimant_forecast(spark, awkward).drop("forecast"),
        query_duckdb(awkward, observed_sql),
    )


def test_alert_risk_examples_and_labels_match_reference_sql(spark, awkward):
    examples_sql = f"""
        SELECT own.code_departement, own.annee_mois, own.{RATE_COLUMN}, later.{RATE_COLUMN} > 12 AS will_alert
        FROM territory_month_panel own JOIN territory_month_panel later
          ON later.code_departement = own.code_departement AND later.annee_mois = own.annee_mois + INTERVAL 3 MONTH
        WHERE year(own.annee_mois) = 2024 AND own.{RATE_COLUMN} IS NOT NULL AND will_alert IS NOT NULL"""
    assert_frames_equal(
        jobs.alert_risk_model(spark, awkward).drop("probability"),
        query_duckdb(awkward, examples_sql),
    )


def test_typology_medians_match_reference_sql(spark, awkward):
    medians_sql = f"""
        SELECT code_departement, median({RATE_COLUMN}) AS median_rate, median(aj_moy) AS median_allowance,
               median(ln(1000 * nb_offres / population_active)) AS median_log_density
        FROM territory_month_panel
        WHERE {RATE_COLUMN} IS NOT NULL AND aj_moy IS NOT NULL AND nb_offres > 0 AND population_active > 0
        GROUP BY 1"""
    assert_frames_equal(
        jobs.territory_typology(spark, awkward).drop("cluster_id"),
        query_duckdb(awkward, medians_sql),
    )


def test_forecast_beats_naive_baseline_on_held_out_months(spark, sample):
    held_out = frame(jobs.claimant_forecast(spark, sample)).query("actual > 0")
    errors = (
        held_out[["forecast", "baseline"]]
        .div(held_out.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(held_out) >= 100
    assert errors.forecast <= 0.8 * errors.baseline


def test_forecast_has_no_future_data_leakage_and_handles_edge_cases(spark):
    def run_forecast(future_scale: int) -> list[tuple]:
        values = [
            (code, month, int(value) * (future_scale if month > MONTHS[41] else 1))
            for code, series in series_by_code.items()
            for month, value in zip(MONTHS[-len(series) :], series)
        ]
        series = create_small_dataframe(
            spark, values, "code_departement string, annee_mois date, nb_alloc bigint"
        )
        return rows(
            forecast_claimants(series, MONTHS[41], 6),
            "code_departement",
            "annee_mois",
            "forecast",
        )

    volatile_series = [10**15 if index % 5 else 1 for index in range(48)]
    series_by_code = {
        "seasonal": 1e4 * SEASONAL_FACTORS,
        "short": [5] * 29,
        "wild": volatile_series,
        "withdrawn": [-3] * 48,
        "zero": [0] * 48,
    }
    forecasts = run_forecast(future_scale=1)
    assert forecasts == run_forecast(future_scale=9)
    assert len(forecasts) == 4 * 6 and all(
        0 <= value < np.inf for *_, value in forecasts
    )
    assert [value for *_, value in forecasts[:6]] == pytest.approx(
        1e4 * SEASONAL_FACTORS[42:], rel=0.01
    )


def test_alert_risk_meets_auc_and_brier_thresholds_on_held_out_year(spark, sample):
    risk_df = jobs.alert_risk_model(spark, sample)
    predictions = frame(risk_df)
    positive_scores, negative_scores = (
        predictions.probability[predictions.will_alert == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 20
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9
    assert (
        (predictions.probability - predictions.will_alert) ** 2
    ).mean() <= 0.6 * predictions.will_alert.var(ddof=0)
    assert_frames_equal(jobs.alert_risk_model(spark, sample), risk_df)


def test_alert_risk_falls_back_to_persistence_without_positive_training_labels(spark):
    rates = [("calm", month, 5.0) for month in MONTHS] + [
        ("new", month, 15.0) for month in MONTHS[36:]
    ]
    panel = create_small_dataframe(
        spark, rates, f"code_departement string, annee_mois date, {RATE_COLUMN} double"
    )
    predictions = rows(
        predict_alert_risk(panel, threshold=12, year=2024), "will_alert", "probability"
    )
    assert len(predictions) == 18 and all(
        (probability > 0.5) == label for label, probability in predictions
    )


def test_typology_inertia_is_close_to_best_kmeans_restart(spark, sample):
    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    result = jobs.territory_typology(spark, sample)
    clusters = frame(result)
    features = clusters.filter(like="median").to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters.cluster_id) == set(range(5))
    assert compute_inertia(clusters.cluster_id.to_numpy()) <= 1.25 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(200)
    )
    assert_frames_equal(jobs.territory_typology(spark, sample), result)


def test_identical_territories_share_cluster_when_k_exceeds_distinct_points(spark):
    schema = f"code_departement string, {RATE_COLUMN} double, aj_moy double, nb_offres bigint, population_active double"
    valid_rows = [
        ("a", 9, 30, 1, 1000),
        ("b", 8, 30, 1, 1000),
        ("b", 10, 30, 1, 1000),
        ("c", 3, 30, 1, 1000),
    ]
    clusters = cluster_territories(
        create_small_dataframe(
            spark,
            [*valid_rows, ("d", 3, 30, 0, 1000), ("e", None, 30, 1, 1000)],
            schema,
        ),
        5,
    )
    assert rows(clusters) == [
        ("a", 9, 30, 0, 1),
        ("b", 9, 30, 0, 1),
        ("c", 3, 30, 0, 0),
    ]


def test_spending_predictions_are_null_when_fit_is_rank_deficient(spark, inputs):
    inputs.raw(
        "benefits",
        *(
            benefit(f"{n}", "2023-01", nb_indemnises=n, aj_moy=n * n, depense=n)
            for n in range(1, 9)
        ),
    )
    assert set(rows(jobs.spending_model(spark, inputs.dir), "predicted")) == {(None,)}


def test_seasonally_adjusted_series_are_close_to_published_series(spark, sample):
    comparison = frame(jobs.official_seasonal_adjustment(spark, sample)).query(
        "published_adjusted > 0"
    )
    errors = (
        comparison[["adjusted", "unadjusted"]]
        .div(comparison.published_adjusted, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(comparison) >= 100
    assert errors.adjusted <= 0.5 * errors.unadjusted


def test_adjustment_removes_seasonal_and_workday_effects_but_keeps_level_shifts_and_outliers(
    spark, inputs
):
    month_starts = np.array([*MONTHS, date(2025, 1, 1)], "datetime64[D]")
    holidays = [date(2022, 5, 2), date(2022, 5, 3), date(2023, 11, 1)]
    workday_factors = np.busday_count(
        month_starts[:-1], month_starts[1:], holidays=holidays
    ) / (np.diff(month_starts).astype(int) * 5 / 7)
    trend = 1e5 * 1.004 ** np.arange(48)
    trend_with_shocks = (
        trend
        * np.where(np.arange(48) >= 20, 1.3, 1)
        * np.where(np.arange(48) == 29, 2, 1)
    )
    counts = {
        index: round(value)
        for index, value in enumerate(trend_with_shocks * SEASONAL_FACTORS)
        if index != 13
    }
    inputs.raw(
        "jobseekers",
        *(
            jobseeker(month=format_month(index), people=count)
            for index, count in counts.items()
        ),
    )
    inputs.raw(
        "offers",
        *(
            offer("a", format_month(i), round(n))
            for i, n in enumerate(trend * SEASONAL_FACTORS * workday_factors)
        ),
    )
    inputs.raw("offers", offer("short", offers=0), offer("short", "2024-02", -4))
    result = frame(jobs.official_seasonal_adjustment(spark, inputs.dir, holidays))
    adjusted = result.sort_values("date").groupby("area").adjusted
    assert list(adjusted.get_group("North")) == pytest.approx(
        np.delete(trend_with_shocks, 13), rel=0.01
    )
    assert list(adjusted.get_group("a")) == pytest.approx(trend, rel=0.01)
    assert list(adjusted.get_group("short")) == [0, -4]
