"""Statistical column expressions used by the drift checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, java_method, lit, ln, stddev_pop, when

from demandloom.functions.policy import MEAN_SHIFT_LIMIT

# Added to standard deviations and bin heights to keep results defined for a constant column or an
# empty bin.
EPSILON = 1e-8


def population_std(value: Column | str) -> Column:
    """Aggregate: return the population standard deviation, exactly 0 for a constant column."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def mean_shift_columns() -> dict[str, Column]:
    """Derive ``mean_shift_std`` and ``drifted`` from ``ref_mean``, ``ref_std`` and ``cur_mean``."""
    shift = F.abs(col("cur_mean") - col("ref_mean")) / (col("ref_std") + EPSILON)
    return {"mean_shift_std": shift, "drifted": shift > MEAN_SHIFT_LIMIT}


def symmetric_kl_divergence(left: Column, right: Column) -> Column:
    """Aggregate over bins: return the mean of KL(p || q) and KL(q || p) for two histograms."""
    p, q = left + EPSILON, right + EPSILON
    return F.sum((p - q) * ln(p / q)) / 2


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-square upper tail probability, or 1 if there are no degrees of freedom.

    Spark SQL has no gamma function, so this calls the Commons Math version bundled with Spark.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2,
        statistic / 2,
    )
    return when(degrees_of_freedom > 0, p_value.cast("double")).otherwise(1.0)
