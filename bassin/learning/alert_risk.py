"""Predict the probability that a territory's rate exceeds the alert threshold three months ahead."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    exp,
    greatest,
    least,
    lit,
    ln,
    zeroifnull,
)

from bassin.functions.arithmetic import array_median
from bassin.functions.periods import calendar_month_window, value_at_month_offset
from bassin.storage.scratch import checkpoint
from bassin.vocabulary import RATE_COLUMN, TERRITORY, TERRITORY_MONTH_KEY

MONTHS_AHEAD = 3

# Fallback log-odds per unit of margin for single-class training data: rates tend to stay above or below the threshold.
_PERSISTENCE = 15
_MIN_RATE = 0.01


def predict_alert_risk(panel: DataFrame, threshold: float, year: int) -> DataFrame:
    """Score the months of `year` with a logistic regression trained on outcomes known before that year."""
    features = _build_features(threshold)
    future_rate = value_at_month_offset(
        RATE_COLUMN, MONTHS_AHEAD, calendar_month_window(TERRITORY, "annee_mois")
    )
    examples = checkpoint(
        panel.select(*TERRITORY_MONTH_KEY, RATE_COLUMN)
        .dropna()
        .withColumns({"will_alert": future_rate > threshold, **features})
        .filter("will_alert IS NOT NULL")
    )
    training = examples.filter(
        add_months("annee_mois", MONTHS_AHEAD) < date(year, 1, 1)
    )
    probability = 1 / (1 + exp(-_fit_log_odds(training, list(features))))
    return examples.filter(F.year("annee_mois") == year).select(
        *TERRITORY_MONTH_KEY,
        RATE_COLUMN,
        "will_alert",
        probability.alias("probability")
    )


def _build_features(threshold: float) -> dict[str, Column]:
    """Build features from the margin, ln(rate / threshold), with no look-ahead.

    Clipping stops outlier rates caused by bad census data from skewing the fit.
    """
    margin = ln(greatest(col(RATE_COLUMN), lit(_MIN_RATE)) / threshold)
    month_window = calendar_month_window(TERRITORY, "annee_mois")

    def lag_margin(months: int) -> Column:
        return value_at_month_offset(margin, -months, month_window)

    def clip(value: Column, bound: float) -> Column:
        return greatest(least(zeroifnull(value), lit(bound)), lit(-bound))

    return {
        "margin_now": clip(margin, 0.5),
        "margin_of_late": clip(
            array_median(collect_list(margin).over(month_window.rangeBetween(-2, 0))),
            0.5,
        ),
        "last_quarter": clip(margin - lag_margin(3), 0.2),
        "quarter_before": clip(lag_margin(3) - lag_margin(6), 0.2),
        "coming_quarter_last_year": clip(
            lag_margin(12 - MONTHS_AHEAD) - lag_margin(12), 0.2
        ),
    }


def _fit_log_odds(training: DataFrame, features: Sequence[str]) -> Column:
    """Return the fitted log-odds. Weights are rounded so that results do not depend on task completion order."""
    if not training.agg(F.min("will_alert") != F.max("will_alert")).first()[0]:
        return _PERSISTENCE * col("margin_now")
    labelled = training.withColumn("label", col("will_alert").cast("double"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(assembled)
    weights = model.coefficients.toArray().round(4).tolist()
    return round(model.intercept, 4) + sum(
        weight * col(feature) for weight, feature in zip(weights, features)
    )
