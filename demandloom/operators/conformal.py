"""Split conformal prediction intervals for recursive tree forecasts, calibrated per horizon.

Tree models have no built-in error model, and their errors compound as predictions are fed back in.
The intervals are therefore estimated from backtest errors at earlier cutoff dates (Lei et al.,
2018). Errors are normalised by the scale of their series, so they can be pooled across series.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    nanvl,
    percentile_approx,
    sqrt,
    when,
    xxhash64,
)

from demandloom.functions import errors
from demandloom.operators.ordering import number_rows
from demandloom.operators.panel import filter_known_sales
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint

TARGET_COVERAGE = Fraction(95, 100)

# The margin below the target coverage is much larger than the rank error of percentile_approx.
_TAIL_START = float(TARGET_COVERAGE) - 0.01


@dataclass(frozen=True)
class Calibration:
    """Error counts (``errors``) and score thresholds (``limits``) per horizon, starting at 1.

    A limit is None if there are too few errors to reach the target coverage: under 19 for 95%.
    """

    errors: list[int]
    limits: list[float | None]

    @classmethod
    def fit(cls, scored_df: DataFrame, horizon: int) -> "Calibration":
        """Select the exact ``ceil(0.95 * (n + 1))``-th smallest of each horizon's n scores.

        Only the upper tail is sorted, and the rank is counted from the top. ``scored_df`` is read
        more than once, so pass a materialised DataFrame.
        """
        scores = scored_df.select("horizon", "score", xxhash64(*PANEL_KEY).alias("lot"))
        # Nulls sort first and NaNs last.
        sort_key = nanvl(coalesce("score", lit(-math.inf)), lit(math.inf))
        tail_starts = scores.groupBy("horizon").agg(
            count("*").alias("size"),
            percentile_approx(sort_key, _TAIL_START).alias("start"),
        )
        tail = scores.join(broadcast(checkpoint(tail_starts)), "horizon")
        tail = tail.filter(sort_key >= col("start")).drop("start")
        size = col("size")
        rank = ceil(
            (size + 1) * TARGET_COVERAGE.numerator / TARGET_COVERAGE.denominator
        )
        quantiles = number_rows(tail, ["score", "lot"], ["horizon"]).filter(
            size - col("group_size") + col("position") == least(rank, size)
        )
        limits = quantiles.select("horizon", size, when(rank <= size, col("score")))
        by_horizon = {step: stats for step, *stats in limits.collect()}
        per_step = [by_horizon.get(step, (0, None)) for step in range(1, horizon + 1)]
        return cls(*map(list, zip(*per_step)))

    def bound(self, forecasts: DataFrame) -> DataFrame:
        """Add ``lower_95``, ``upper_95`` and ``calibration_errors`` to forecasts with a scale."""
        limit = element_at(lit(self.limits).cast("array<double>"), col("horizon"))
        error_count = element_at(lit(self.errors).cast("array<bigint>"), col("horizon"))
        predicted = col("predicted")
        margin = limit * col("scale")
        bounds = {"lower_95": predicted - margin, "upper_95": predicted + margin}
        return forecasts.withColumns({**bounds, "calibration_errors": error_count})


def with_error_scale(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Add each forecast's error ``scale``, using the ``history`` available at the cutoff date.

    A series' magnitude is the average of the forecast and its last year's mean absolute sales, as
    either alone can be far off. The square root accounts for the higher relative variance of small
    counts.
    """
    max_date = history.select(F.max("date")).scalar()
    last_year = history.filter(col("date") > add_months(max_date, -12))
    levels = last_year.groupBy(*SERIES_KEY).agg(avg(F.abs("sales")).alias("level"))
    magnitude = (col("predicted") + col("level")) / 2
    scale = ((sqrt(magnitude) + 2) ** 2).alias("scale")
    return forecasts.join(levels, SERIES_KEY).select(*forecasts.columns, scale)


def score_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join scaled forecasts to known ``sales`` and add ``error`` and nonconformity ``score``."""
    joined_df = forecasts.join(
        filter_known_sales(actuals).select(*PANEL_KEY, "sales"), PANEL_KEY
    )
    error = errors.residual()
    return joined_df.withColumns({"error": error, "score": F.abs(error) / col("scale")})


def coverage_by_horizon(intervals_df: DataFrame) -> DataFrame:
    """Compute interval coverage and mean width per horizon, over rows with sales and bounds."""
    width = when(col("sales").isNotNull(), col("upper_95") - col("lower_95"))
    is_covered = col("sales").between(col("lower_95"), col("upper_95"))
    return intervals_df.groupBy("horizon").agg(
        count(width).alias("pairs"),
        (100 * avg(is_covered.cast("int"))).alias("coverage_pct"),
        avg(width).alias("mean_width"),
    )
