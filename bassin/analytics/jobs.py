"""Analytics jobs that run on the current snapshots of the raw tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from bassin.analytics import breakdowns, coverage, demography, market, rankings, series
from bassin.datasets import BENEFITS
from bassin.models.on_demand import Models
from bassin.storage.scratch import checkpoint
from bassin.storage.table import Commit, Table
from bassin.storage.warehouse import MARTS, Warehouse
from bassin.vocabulary import ALERT_THRESHOLD, SPENDING_COLUMNS, TERRITORY_MONTH_KEY


def rate_alert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Rank the territories whose latest rate is above the threshold and, if there are any, write the alert text.

    The commit token includes a digest of the alerts. The write is skipped if the last commit has the same digest.
    """
    alerts = checkpoint(
        rankings.rate_alerts(
            Models.over(spark, data_dir).mart_territory_snapshot, threshold
        )
    )
    if digest := alerts.agg(F.hex(bit_xor(xxhash64(*alerts.columns)))).first()[0]:
        alert_table = Table(
            spark,
            Warehouse.at(spark, warehouse).path(MARTS, "rate_alert_lines"),
            file_format="text",
        )
        if not any(
            last_commit.token.endswith(f"_{digest}")
            for last_commit in alert_table.commits()[-1:]
        ):
            commit = Commit.new(alert_table.next_version())
            alert_table.write(
                rankings.format_alerts(alerts),
                commit._replace(token=f"{commit.token}_{digest}"),
            )
    return alerts


def rate_map_classes(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """Assign each territory a choropleth class, a national rank and a regional rank based on its latest rate."""
    return rankings.assign_quantile_classes(
        Models.over(spark, data_dir).mart_territory_snapshot, classes
    )


def most_strained_territories(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each month's top territories by imbalance score, with their rank in the previous month."""
    return rankings.rank_top_imbalances(
        Models.over(spark, data_dir).mart_imbalance, count
    )


def similar_territories(
    spark: SparkSession, data_dir: str, year: int = 2024, peers: int = 5
) -> DataFrame:
    """Find each territory's nearest neighbours by monthly rate over a given year."""
    return rankings.find_similar_rate_curves(
        Models.over(spark, data_dir).rate_series, year, peers
    )


def regional_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly claimants, offers and the rate at regional and national level."""
    return breakdowns.regional_curve(Models.over(spark, data_dir).monthly_series)


def imbalance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the imbalance score to one row per territory and year and one column per month."""
    return breakdowns.pivot_imbalance_by_month(
        Models.over(spark, data_dir).mart_imbalance
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's quantiles of the imbalance score, to set colour scales and thresholds."""
    return breakdowns.compute_score_quantiles(
        Models.over(spark, data_dir).mart_imbalance
    )


def offers_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the collected offers for every combination of year, region, job type and qualification."""
    offers = Models.over(spark, data_dir).collected_offers(
        "date", "code_departement", "code_region", "qualification"
    )
    return breakdowns.offers_cube(offers)


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly benefit spending by territory, region and country."""
    models = Models.over(spark, data_dir)
    benefits = models.staged(BENEFITS, *TERRITORY_MONTH_KEY, *SPENDING_COLUMNS)
    return breakdowns.roll_up_spending(benefits, models.dim_territory)


def offer_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of collected offers that were filled, per territory, year and job type."""
    return breakdowns.compute_offer_fill_rate(
        Models.over(spark, data_dir).offer_figures
    )


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population by age band and the dependency ratio per area, census year and sex."""
    return demography.compute_age_structure(Models.over(spark, data_dir).stg_population)


def census_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale census cells by sex and age so that they add up to the published totals."""
    return demography.rake_census(Models.over(spark, data_dir).stg_population)


def jobseeker_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's share of registered job seekers and the year-on-year change in its count."""
    return demography.compute_jobseeker_age_shares(
        Models.over(spark, data_dir).stg_jobseekers
    )


def benefit_coverage(
    spark: SparkSession,
    data_dir: str,
    category: str = "ABC",
    areas: DataFrame | None = None,
) -> DataFrame:
    """Compute claimants and paid claimants as a percentage of registered job seekers, per area and month."""
    models = Models.over(spark, data_dir)
    benefits = models.staged(BENEFITS, *TERRITORY_MONTH_KEY, *coverage.BENEFIT_COLUMNS)
    return coverage.compute_benefit_coverage(
        models.stg_jobseekers, benefits, category, areas
    )


def claimant_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change and twelve-month rolling mean of claimants per territory."""
    return series.compute_yearly_trends(Models.over(spark, data_dir).claimant_series)


def month_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each territory's claimant series by linear interpolation."""
    return series.fill_gaps(Models.over(spark, data_dir).claimant_series)


def high_rate_spells(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive months in which a territory's rate stayed above the threshold."""
    return series.find_spells_above_threshold(
        Models.over(spark, data_dir).rate_series, threshold
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each territory's claimant series into trend and seasonality for month-on-month comparison."""
    return series.decompose_seasonality(Models.over(spark, data_dir).claimant_series)


def claimant_anomalies(
    spark: SparkSession, data_dir: str, limit: float = 3.5
) -> DataFrame:
    """Detect outliers in each territory's monthly claimant changes using a robust z-score."""
    return series.detect_anomalies(Models.over(spark, data_dir).claimant_series, limit)


def offers_lead_correlation(
    spark: SparkSession, data_dir: str, longest_lag: int = 6
) -> DataFrame:
    """Compute the correlation between job offers and later claimant counts, per territory and lag."""
    return series.compute_lead_correlations(
        Models.over(spark, data_dir).territory_month_panel, longest_lag
    )


def claimant_smoothing(
    spark: SparkSession,
    data_dir: str,
    level_weight: float = 0.5,
    slope_weight: float = 0.2,
) -> DataFrame:
    """Apply Holt's exponential smoothing to each territory's claimant series, with one-step-ahead forecasts."""
    return series.apply_holt_smoothing(
        Models.over(spark, data_dir).claimant_series, level_weight, slope_weight
    )


def mismatch_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mismatch index: the share of claimants who would have to move to match the offers."""
    return market.compute_mismatch_index(
        Models.over(spark, data_dir).territory_month_panel
    )


def offer_growth_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each territory's yearly change in offers into national, job-mix and local effects (shift-share)."""
    offers = Models.over(spark, data_dir).collected_offers(
        "code_departement", "date", "qualification"
    )
    return market.compute_shift_share(offers)


def claimant_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly claimant changes into entries and exits, to distinguish rising job losses from slower hiring."""
    return market.compute_claimant_flows(
        Models.over(spark, data_dir).staged(
            BENEFITS, *TERRITORY_MONTH_KEY, *market.FLOW_FIGURES
        )
    )
