"""Distinguish level shifts shared by a whole brand or region from those of individual series.

If a quarter's shifts were randomly distributed across the market's series, a group's shift count
would be hypergeometric. Hoeffding's (1963) tail bound holds for any group size and has a closed
form, so the test only needs counts, which are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    create_map,
    exp,
    explode,
    lit,
    ln,
    make_ym_interval,
    sequence,
    trunc,
    when,
)

from demandloom.operators.joins import broadcast_if_small
from demandloom.schemas import SERIES_KEY
from demandloom.session import checkpoint

FALSE_ALARM_RATE = 0.05

_SHIFT_KEY = ["quarter_start", "direction"]
_DIRECTION_SIGNS = {"up": 1, "down": -1}


def shifts_by_group(
    segments_df: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Count how many ``series`` have ``shifted`` per brand or region, quarter and ``direction``.

    ``segments_df`` is the output of ``detect_level_segments``; a series is counted from its first
    quarter to its last. ``units`` is the total shift in monthly units, ``expected`` is the count at
    the market-wide rate, and ``p_bound`` is an upper bound on the p-value. ``is_shared`` is
    Bonferroni-corrected, keeping the family-wise error rate below ``false_alarm_rate``. Groups
    without a shift count towards the number of tests but produce no row.
    """
    group = explode(
        create_map(*(col for key in SERIES_KEY for col in (lit(key), F.col(key))))
    )
    counts_df = checkpoint(
        _series_quarters(segments_df)
        .select(*_SHIFT_KEY, "shift", group.alias("dimension", "name"))
        .groupBy("dimension", "name", *_SHIFT_KEY)
        .agg(
            count("*").alias("series"),
            count("shift").alias("shifted"),
            F.sum("shift").alias("units"),
        )
    )
    market_rates_df = counts_df.groupBy(*_SHIFT_KEY).agg(
        (F.sum("shifted") / F.sum("series")).alias("rate")
    )
    joined_df = counts_df.filter(F.col("shifted") > 0).join(
        broadcast_if_small(market_rates_df), _SHIFT_KEY
    )
    p_bound = _chernoff_bound(F.col("shifted"), F.col("series"), F.col("rate"))
    return joined_df.select(
        *counts_df.columns,
        (F.col("series") * F.col("rate")).alias("expected"),
        p_bound.alias("p_bound"),
        (p_bound * counts_df.count() < false_alarm_rate).alias("is_shared"),
    )


def _series_quarters(segments_df: DataFrame) -> DataFrame:
    """Return one row per series, quarter and direction, with the net ``shift`` if its sign matches."""
    first_quarter, last_quarter = (
        trunc(name, "quarter") for name in ("date_from", "date_to")
    )
    quarters = explode(
        sequence(first_quarter, last_quarter, make_ym_interval(months=lit(3)))
    )
    shift_at_start = when(F.col("quarter_start") == first_quarter, F.col("level_shift"))
    signs = create_map(
        *(lit(item) for entry in _DIRECTION_SIGNS.items() for item in entry)
    )
    return (
        segments_df.withColumn("quarter_start", quarters)
        .groupBy(*SERIES_KEY, "quarter_start")
        .agg(F.sum(shift_at_start).alias("net"))
        .select("*", explode(signs).alias("direction", "sign"))
        .withColumn("shift", when(F.col("net") * F.col("sign") > 0, F.col("net")))
    )


def _chernoff_bound(successes: Column, trials: Column, rate: Column) -> Column:
    """Return ``exp(-trials * KL(observed_rate, rate))`` if the observed rate exceeds ``rate``, else 1."""
    observed_rate = successes / trials
    failure_term = when(
        successes < trials, (trials - successes) * ln((1 - observed_rate) / (1 - rate))
    ).otherwise(0.0)
    return when(
        observed_rate > rate, exp(-successes * ln(observed_rate / rate) - failure_term)
    ).otherwise(1.0)
