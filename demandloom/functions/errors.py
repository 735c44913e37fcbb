"""Forecast error metrics computed from the ``sales`` and ``predicted`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, sqrt, try_divide

# Decimal places used when publishing each metric.
METRIC_DECIMALS = {"mae": 1, "rmse": 1, "mape": 2}


def residual(prediction_col: str = "predicted") -> Column:
    """Return sales minus the prediction, which is positive when demand was underestimated."""
    return col("sales") - col(prediction_col)


def ape(prediction_col: str = "predicted") -> Column:
    """Return the absolute percentage error, or null for zero sales.

    Multiplies before dividing so that rounding cannot move an error of exactly 10% or 15% off its
    policy threshold.
    """
    return F.abs(try_divide(100 * residual(prediction_col), col("sales")))


def mae() -> Column:
    """Aggregate: return the mean absolute error."""
    return avg(F.abs(residual()))


def rmse() -> Column:
    """Aggregate: return the root mean squared error."""
    return sqrt(avg(F.pow(residual(), 2)))


def mape(prediction_col: str = "predicted") -> Column:
    """Aggregate: return the mean absolute percentage error over rows with non-zero sales."""
    return avg(ape(prediction_col))


def error_metrics() -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` aggregate expressions."""
    return [mae().alias("mae"), rmse().alias("rmse"), mape().alias("mape")]


def rounded_error_metrics() -> dict[str, Column]:
    """Return the three metric columns rounded half to even at their published precision."""
    return {name: bround(name, decimals) for name, decimals in METRIC_DECIMALS.items()}
