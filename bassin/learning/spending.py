"""Log-log regression of monthly spending on paid claimants and the daily allowance."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, exp, lit, ln, year

from bassin.functions.arithmetic import ratio
from bassin.operators.latest import latest_per_key
from bassin.storage.scratch import checkpoint
from bassin.vocabulary import SPENDING_COLUMNS, TERRITORY_MONTH_KEY

_COLLINEARITY_TOLERANCE = 1e-12


def predict_spending(benefits: DataFrame, first_holdout_year: int) -> DataFrame:
    """Return actual and predicted spending per territory-month, using a log-log least-squares fit on earlier years."""
    valid_rows = benefits.dropna(subset=TERRITORY_MONTH_KEY).filter(
        "nb_indemnises > 0 AND aj_moy > 0"
    )
    is_training = (
        (year("annee_mois") < first_holdout_year) & (col("depense") > 0)
    ).eqNullSafe(True)
    latest_rows = checkpoint(
        latest_per_key(valid_rows, TERRITORY_MONTH_KEY, SPENDING_COLUMNS).withColumn(
            "is_training", is_training
        )
    )
    log_prediction = _fit_least_squares(
        latest_rows.filter("is_training"),
        ln("depense"),
        [ln("nb_indemnises"), ln("aj_moy")],
    )
    return latest_rows.select(
        *TERRITORY_MONTH_KEY,
        "depense",
        "is_training",
        exp(log_prediction).alias("predicted")
    ).withColumn("actual_to_predicted", ratio("depense", "predicted"))


def _fit_least_squares(
    training: DataFrame, response: Column, regressors: list[Column]
) -> Column:
    """Fit ordinary least squares and return the prediction column, or null if there is no unique solution.

    Means and covariances are computed in one aggregation. MLlib would silently pick one of many solutions.
    """
    variables = [*regressors, response]
    moments = training.agg(
        array([F.min(x) < F.max(x) for x in regressors]).alias("varies"),
        array([avg(variable) for variable in variables]).alias("means"),
        array([array([covar_pop(x, y) for y in variables]) for x in regressors]).alias(
            "covariances"
        ),
    ).first()
    null_prediction = lit(None).cast("double")
    if not all(moments.varies):
        return null_prediction
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    if np.linalg.det(cov_xx) < _COLLINEARITY_TOLERANCE * cov_xx.diagonal().prod():
        return null_prediction
    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = float(means[-1] - slopes @ means[:-1])
    return intercept + sum(
        slope * regressor for slope, regressor in zip(slopes.tolist(), regressors)
    )
