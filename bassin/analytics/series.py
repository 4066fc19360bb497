"""Monthly time series analysis per territory.

Each series is reduced to one row per month before any window runs, so partition size is bounded by
the number of months regardless of a territory's record count. Window frames span calendar months, not rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    inline,
    isnull,
    lead,
    lit,
    median,
    min_by,
    row_number,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from bassin.functions.arithmetic import percent_change, ratio
from bassin.functions.periods import (
    calendar_month_window,
    month_index,
    calendar_months_between,
    value_at_month_offset,
)
from bassin.vocabulary import TERRITORY, TERRITORY_MONTH_KEY

# Converts a distance in median absolute deviations (MAD) to standard deviations of a normal distribution.
_NORMAL_QUARTILE = 0.6745

_SMOOTHED_MONTH_SCHEMA = "struct<annee_mois: date, nb_alloc: bigint, forecast: double, smoothed: double, slope: double>"


def compute_yearly_trends(claimants: DataFrame) -> DataFrame:
    """Add the year-on-year change and a twelve-month rolling mean that ignores missing months."""
    previous_year_count = value_at_month_offset(
        "nb_alloc", -12, _territory_month_window()
    )
    rolling_window = _territory_month_window().rangeBetween(-11, 0)
    return claimants.withColumns(
        {
            "nb_alloc_year_before": previous_year_count,
            "year_change_pct": percent_change("nb_alloc", previous_year_count),
            "months_in_mean": count("*").over(rolling_window).cast("int"),
            "mean_12_months": avg("nb_alloc").over(rolling_window),
        }
    )


def fill_gaps(claimants: DataFrame) -> DataFrame:
    """Fill missing months between each territory's first and last observation by linear interpolation."""
    value = col("nb_alloc").cast("double")
    months_to_next = col("span")
    month_offset = col("step")
    segments = claimants.withColumns(
        {
            "span": coalesce(
                calendar_months_between(
                    "annee_mois", lead("annee_mois").over(_territory_month_window())
                ),
                lit(1),
            ),
            "rise": zeroifnull(lead(value).over(_territory_month_window()) - value),
        }
    )
    return segments.withColumn(
        "step", explode(sequence(lit(0), months_to_next - 1))
    ).select(
        "code_departement",
        add_months("annee_mois", month_offset).alias("annee_mois"),
        (value + col("rise") * month_offset / months_to_next).alias("claimants"),
        (month_offset > 0).alias("is_filled"),
    )


def find_spells_above_threshold(rates: DataFrame, threshold: float) -> DataFrame:
    """Find runs of consecutive months with a rate strictly above the threshold, and the peak of each run."""
    month, rate = col("annee_mois"), col("rate")
    return (
        rates.withColumn("is_last", isnull(lead(month).over(_territory_month_window())))
        .filter(rate > threshold)
        .withColumn(
            "spell", month_index(month) - row_number().over(_territory_month_window())
        )
        .groupBy("code_departement", "spell")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("spell_months"),
            F.max(rate).alias("peak_rate"),
            min_by(month, struct(-rate, month)).alias("peak_month"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .drop("spell")
    )


def decompose_seasonality(claimants: DataFrame) -> DataFrame:
    """Add a centred twelve-month moving average trend, multiplicative seasonal factors and the adjusted series."""
    value = col("nb_alloc").cast("double")
    trend = col("trend")
    window_13_months = _territory_month_window().rangeBetween(-6, 6)
    window_11_months = _territory_month_window().rangeBetween(-5, 5)
    centred_mean = (
        F.sum(value).over(window_13_months) + F.sum(value).over(window_11_months)
    ) / 24
    seasonal_window = Window.partitionBy("code_departement", F.month("annee_mois"))
    return (
        claimants.withColumn(
            "trend", when(count("*").over(window_13_months) == 13, centred_mean)
        )
        .withColumn(
            "seasonal_factor", avg(when(trend > 0, value / trend)).over(seasonal_window)
        )
        .withColumn("adjusted", ratio(value, "seasonal_factor"))
    )


def detect_anomalies(
    claimants: DataFrame, threshold: float, min_changes: int = 12
) -> DataFrame:
    """Return the monthly changes whose absolute robust z-score within their territory exceeds `threshold`."""
    territory_window = Window.partitionBy(*TERRITORY)
    deviation = col("change_pct") - col("median_change")
    mad = when(
        count("*").over(territory_window) >= min_changes,
        median(F.abs(deviation)).over(territory_window),
    )
    return (
        claimants.withColumn(
            "previous", value_at_month_offset("nb_alloc", -1, _territory_month_window())
        )
        .filter("previous > 0")
        .select(
            *TERRITORY_MONTH_KEY,
            "nb_alloc",
            percent_change("nb_alloc", "previous").alias("change_pct"),
        )
        .withColumn("median_change", median("change_pct").over(territory_window))
        .withColumn("robust_score", ratio(_NORMAL_QUARTILE * deviation, mad))
        .filter(F.abs("robust_score") > threshold)
    )


def compute_lead_correlations(
    panel: DataFrame, max_lag: int, min_pairs: int = 12
) -> DataFrame:
    """Correlate offers with claimant counts 0 to `max_lag` months later, per territory and lag."""
    observation = struct(
        col("annee_mois").alias("later_month"), col("nb_alloc").alias("claimants")
    )
    both_have_variance = (F.min("nb_offres") < F.max("nb_offres")) & (
        F.min("claimants") < F.max("claimants")
    )
    # Avoid `corr`, which raises if either input is constant, even when guarded by a condition.
    pearson = ratio(
        covar_pop("nb_offres", "claimants"),
        stddev_pop("nb_offres") * stddev_pop("claimants"),
    )
    return (
        panel.withColumn(
            "following",
            collect_list(observation).over(
                _territory_month_window().rangeBetween(0, max_lag)
            ),
        )
        .filter("nb_offres IS NOT NULL")
        .select(*TERRITORY_MONTH_KEY, "nb_offres", inline("following"))
        .groupBy(
            "code_departement",
            calendar_months_between("annee_mois", "later_month").alias("lag_months"),
        )
        .agg(
            count("*").alias("pairs"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def apply_holt_smoothing(
    claimants: DataFrame, level_weight: float, slope_weight: float
) -> DataFrame:
    """Compute Holt's smoothed level, slope and one-step-ahead forecast for each observed month."""

    def append_state(acc: Column, observation: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        forecast = previous.smoothed + previous.slope
        smoothed = level_weight * observation.nb_alloc + (1 - level_weight) * forecast
        slope = (
            slope_weight * (smoothed - previous.smoothed)
            + (1 - slope_weight) * previous.slope
        )
        state = (
            observation.withField("forecast", forecast)
            .withField("smoothed", coalesce(smoothed, observation.nb_alloc))
            .withField("slope", zeroifnull(slope))
        )
        return array_append(acc, state)

    states = aggregate(
        "months", array().cast(f"array<{_SMOOTHED_MONTH_SCHEMA}>"), append_state
    )
    return (
        claimants.groupBy("code_departement")
        .agg(sort_array(collect_list(struct("annee_mois", "nb_alloc"))).alias("months"))
        .select("code_departement", inline(states))
    )


def _territory_month_window() -> WindowSpec:
    return calendar_month_window(TERRITORY, "annee_mois")
