"""Single-pass correlation matrix for many columns with missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide, when

from demandloom.functions.arithmetic import total
from demandloom.kernels.regression import pairwise_moments
from demandloom.literals import create_local_df

_PAIR_KEY = ["feature_a", "feature_b"]
_MOMENTS_SCHEMA = (
    "feature_a string, feature_b string, row_count bigint, comoment double, "
    "mean_a double, scatter_a double, min_a double, max_a double, "
    "mean_b double, scatter_b double, min_b double, max_b double"
)


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each variable pair over pairwise-complete rows.

    Each partition is reduced by matrix products to one row of moments per pair. Spark merges
    them with the formula of Chan, Golub and LeVeque. A constant variable yields null.
    """
    names = sorted(variables)
    numeric_df = df.select(*(col(name).cast("double") for name in names))
    moments_df = numeric_df.mapInPandas(pairwise_moments, _MOMENTS_SCHEMA)
    all_pairs_df = create_local_df(
        df.sparkSession, combinations(names, 2), "feature_a string, feature_b string"
    )

    window = Window.partitionBy(*_PAIR_KEY)
    count = col("row_count")
    offsets = {}
    for side in "ab":
        mean = col(f"mean_{side}")
        pooled_mean = try_divide(
            F.sum(count * mean).over(window), F.sum(count).over(window)
        )
        offsets[f"offset_{side}"] = mean - pooled_mean
    a, b = col("offset_a"), col("offset_b")
    comoment = F.sum(col("comoment") + count * a * b)
    scatters = F.sum(col("scatter_a") + count * a * a) * F.sum(
        col("scatter_b") + count * b * b
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    coefficient = greatest(lit(-1.0), least(lit(1.0), comoment / sqrt(scatters)))
    return (
        moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumns(offsets)
        .groupBy(*_PAIR_KEY)
        .agg(
            total(count).alias("row_count"),
            when(both_vary & (scatters > 0), coefficient).alias("correlation"),
        )
    )
