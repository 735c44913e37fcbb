"""Single-pass feature means and standard deviations, and a standard scaler built on them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline_outer,
    lit,
    struct,
    when,
)

from demandloom.functions.statistics import population_std


def feature_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``feature`` with its ``mean`` and population ``std``."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            avg(name).alias("mean"),
            population_std(name).alias("std"),
        )
        for name in features
    ]
    aggregated = df.groupBy(*group_cols).agg(array(*summaries).alias("summaries"))
    return aggregated.select(*group_cols, inline_outer("summaries"))


@dataclass(frozen=True)
class Moments:
    """The mean and population standard deviation of each feature; None if it had no values."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Moments":
        """Compute the moments of ``features`` over all rows of ``df``."""
        stats = feature_moments(df, features).collect()
        return cls(
            {row["feature"]: row["mean"] for row in stats},
            {row["feature"]: row["std"] for row in stats},
        )

    def standardized(self, feature: str) -> Column:
        """Return the feature's z-score. A constant feature is only centred."""
        mean = lit(self.means[feature]).cast("double")
        return (col(feature) - mean) / (self.deviations[feature] or 1.0)

    def as_reference(self, feature_name: Column) -> dict[str, Column]:
        """Look up ``ref_mean`` and ``ref_std`` for the feature in the ``feature_name`` column."""
        return {
            "ref_mean": _lookup_feature_value(self.means, feature_name),
            "ref_std": _lookup_feature_value(self.deviations, feature_name),
        }


def _lookup_feature_value(
    values: Mapping[str, float | None], feature_name: Column
) -> Column:
    cases = [when(feature_name == name, lit(value)) for name, value in values.items()]
    return coalesce(*cases).cast("double")
