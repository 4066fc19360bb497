"""Fit models to the current snapshots of the raw tables in `data_dir`. Results are deterministic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bassin.datasets import BENEFITS, JOBSEEKERS, OFFERS
from bassin.learning import adjusted_series, alert_risk, forecast, spending, typology
from bassin.models.marts import rate_panel
from bassin.models.on_demand import Models
from bassin.operators.parallelism import with_bounded_partitions
from bassin.session import rebind_to_session
from bassin.vocabulary import (
    ALERT_THRESHOLD,
    OFFER_RECORD_KEY,
    SPENDING_COLUMNS,
    TERRITORY_MONTH_KEY,
)


def claimant_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2024, 6, 1),
    horizon: int = 6,
) -> DataFrame:
    """Forecast each territory's claimants from data up to `origin`, with actuals for comparison."""
    return forecast.forecast_claimants(
        Models.over(spark, data_dir).claimant_series, origin, horizon
    )


def alert_risk_model(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Predict the three-month-ahead alert probability for each territory-month of `year`, training on earlier years."""
    return alert_risk.predict_alert_risk(
        rate_panel(Models.over(spark, data_dir).unemployment_rate), threshold, year
    )


def territory_typology(spark: SparkSession, data_dir: str, kinds: int = 5) -> DataFrame:
    """Cluster territories into labour market types by rate, allowance and offer density."""
    return typology.cluster_territories(
        Models.over(spark, data_dir).territory_month_panel, kinds
    )


def spending_model(
    spark: SparkSession, data_dir: str, first_unseen_year: int = 2024
) -> DataFrame:
    """Predict monthly spending from paid claimants and the allowance, for imputation and anomaly detection."""
    benefits = Models.over(spark, data_dir).staged(
        BENEFITS, *TERRITORY_MONTH_KEY, *SPENDING_COLUMNS
    )
    return spending.predict_spending(benefits, first_unseen_year)


def official_seasonal_adjustment(
    spark: SparkSession, data_dir: str, holidays: Sequence[date] = ()
) -> DataFrame:
    """Adjust job-seeker and offer series for seasonal and working-day effects, and compare with published values."""
    models = Models.over(spark, data_dir)
    offers = models.staged(OFFERS, *OFFER_RECORD_KEY, OFFERS.measure, "type_de_donnees")
    jobseekers = with_bounded_partitions(
        models.stg_jobseekers, models.row_count(JOBSEEKERS) + models.row_count(OFFERS)
    )
    return rebind_to_session(
        spark,
        adjusted_series.seasonally_adjust(
            jobseekers, rebind_to_session(jobseekers.sparkSession, offers), holidays
        ),
    )
