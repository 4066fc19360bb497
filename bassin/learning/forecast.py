"""Claimant forecasts: extrapolate the seasonally adjusted level with a damped trend, then reapply seasonality."""

from datetime import date
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_union,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    ln,
    map_from_entries,
    map_keys,
    median,
    sequence,
    struct,
    when,
    zeroifnull,
)

from bassin.functions.arithmetic import ratio
from bassin.functions.periods import (
    calendar_month_window,
    calendar_months_between,
    value_at_month_offset,
)
from bassin.operators.seasonality import estimate_seasonal_effects
from bassin.vocabulary import TERRITORY

_MIN_HISTORY_MONTHS = 24
# Level and trend are medians over recent months, so a single spike or missing report does not skew the forecast.
_LEVEL_MONTHS = 3
_TREND_MONTHS = 6
_TREND_STEP = 3
_DAMPING = 0.85


def forecast_claimants(series: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Forecast the `horizon` months after `origin` for each territory with two years of data up to and including it.

    `baseline` is the value at the origin. `actual` is the observed value, which is held out from the model.
    """
    territory_window = Window.partitionBy(*TERRITORY)
    month_window = calendar_month_window(TERRITORY, "month")
    months_ahead = col("ahead")
    adjusted = col("adjusted")
    trend = col("trend")
    projected = col("projected")
    growth = (
        ln(adjusted) - ln(value_at_month_offset(adjusted, -_TREND_STEP, month_window))
    ) / _TREND_STEP
    level = median(
        when(months_ahead > -_LEVEL_MONTHS, adjusted * exp(-trend * months_ahead))
    ).over(territory_window)
    damped_months = _DAMPING * (1 - F.pow(_DAMPING, months_ahead)) / (1 - _DAMPING)
    finite_forecast = when(projected < inf, projected).otherwise(col("baseline"))
    return (
        estimate_seasonal_effects(
            _build_training_and_forecast_rows(series, origin.replace(day=1), horizon),
            TERRITORY,
        )
        .withColumn("factor", exp(zeroifnull("seasonal") + col("calendar")))
        .withColumn("adjusted", ratio("value", "factor"))
        .withColumn("growth", growth)
        .withColumn(
            "trend",
            zeroifnull(
                median(when(months_ahead > -_TREND_MONTHS, col("growth"))).over(
                    territory_window
                )
            ),
        )
        .withColumn("projected", level * exp(trend * damped_months) * col("factor"))
        .filter(months_ahead > 0)
        .select(
            "code_departement",
            col("month").alias("annee_mois"),
            F.round(greatest(finite_forecast, lit(0)), 2).alias("forecast"),
            "baseline",
            "actual",
        )
    )


def _build_training_and_forecast_rows(
    series: DataFrame, origin: date, horizon: int
) -> DataFrame:
    """Return the training months with their `value`, and every forecast month with its `actual` if available."""
    months_ahead = col("ahead")
    claimants = col("claimants")
    return (
        series.withColumn("ahead", calendar_months_between(lit(origin), "annee_mois"))
        .filter(months_ahead <= horizon)
        .groupBy("code_departement")
        .agg(
            map_from_entries(collect_list(struct(months_ahead, "nb_alloc"))).alias(
                "claimants"
            ),
            count_if(months_ahead <= 0).alias("known"),
        )
        .filter((col("known") >= _MIN_HISTORY_MONTHS) & claimants[0].isNotNull())
        .withColumn(
            "ahead",
            explode(array_union(map_keys(claimants), sequence(lit(1), lit(horizon)))),
        )
        .select(
            "code_departement",
            add_months(lit(origin), months_ahead).alias("month"),
            months_ahead,
            when(months_ahead <= 0, claimants[months_ahead]).alias("value"),
            when(months_ahead > 0, claimants[months_ahead]).alias("actual"),
            claimants[0].alias("baseline"),
        )
    )
