"""Hierarchical forecast reconciliation across series, brands, regions and the market.

A node is identified by brand and region; a null key means the node aggregates that dimension.
Reconciliation is weighted least squares with structural weights (Athanasopoulos et al., 2017):
it minimises the sum over all nodes of (members' total - base forecast)^2 / members.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnan,
    lit,
    substr,
    when,
)

from demandloom.functions import errors
from demandloom.functions.arithmetic import null_as_false, clip_at_zero
from demandloom.operators.joins import broadcast_if_small, fits_broadcast, salted_join
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import cached, checkpoint

_BRAND_MONTH = ["date", "brand"]
_REGION_MONTH = ["date", "region"]

# Each sweep shrinks the error by at least a factor of 4, so this many reach double precision.
_MAX_SWEEPS = 28
_ROUNDING_TOLERANCE = 1e-9


def group_by_node(series_df: DataFrame) -> GroupedData:
    """Group monthly series rows by month at each of the four hierarchy levels."""
    grouping_sets = [
        ["date", *keys] for keys in (SERIES_KEY, ["brand"], ["region"], [])
    ]
    return series_df.groupingSets(grouping_sets, *PANEL_KEY)


def grain() -> Column:
    """Return a node's hierarchy level: ``series``, ``brand``, ``region`` or ``market``."""
    has_brand = col("brand").isNotNull()
    has_region = col("region").isNotNull()
    return (
        when(has_brand & has_region, "series")
        .when(has_brand, "brand")
        .when(has_region, "region")
        .otherwise("market")
    )


def encode_node_keys(nodes: DataFrame) -> DataFrame:
    """Encode node keys as non-null join keys: ``*`` if aggregated, otherwise ``=<name>``."""
    keys = {key: coalesce(concat(lit("="), key), lit("*")) for key in SERIES_KEY}
    return nodes.withColumns(keys)


def decode_node_keys(encoded_df: DataFrame) -> DataFrame:
    """Restore the nullable node keys encoded by ``encode_node_keys``."""
    keys = {key: when(col(key) != "*", substr(key, lit(2))) for key in SERIES_KEY}
    return encoded_df.withColumns(keys)


def reconcile(nodes: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Compute each series' ``reconciled`` value from a materialized table of ``base`` forecasts.

    ``nodes`` must cover all hierarchy levels. The optimum subtracts three adjustments (the
    ``*_cut`` columns) from each series: one per brand, one per region and one for the market.
    The market adjustment has a closed form. The other two are updated alternately from grouped
    means until every value is within ``tolerance`` of the optimum.
    No matrix is built and no data is collected. Negative results are clipped to 0.
    """
    with cached(_with_surpluses(nodes).repartition(*_REGION_MONTH)) as series:
        adjustments = checkpoint(
            series.groupBy(*_BRAND_MONTH).agg(avg("first_cut").alias("brand_cut"))
        )
        can_broadcast = fits_broadcast(adjustments)

        def with_adjustments(brand_adjustments: DataFrame) -> DataFrame:
            if can_broadcast:
                joined = series.join(broadcast(brand_adjustments), _BRAND_MONTH)
            else:
                joined = salted_join(series, brand_adjustments, _BRAND_MONTH, "region")
            mean_brand_adjustment = avg("brand_cut").over(
                Window.partitionBy(*_REGION_MONTH)
            )
            return joined.withColumn(
                "region_cut", (col("region_surplus") - mean_brand_adjustment) / 2
            )

        updated = avg(col("brand_surplus") - col("region_cut")) / 2
        sweep_aggs = updated.alias("brand_cut"), F.abs(
            updated - F.max("brand_cut")
        ).alias("change")
        for _ in range(_MAX_SWEEPS):
            adjustments = checkpoint(
                with_adjustments(adjustments).groupBy(*_BRAND_MONTH).agg(*sweep_aggs)
            )
            if adjustments.filter(col("change") > tolerance).isEmpty():
                break
        adjusted = (
            col("base") - col("market_cut") - col("brand_cut") - col("region_cut")
        )
        reconciled = clip_at_zero(adjusted).alias("reconciled")
        return checkpoint(with_adjustments(adjustments).select(*PANEL_KEY, reconciled))


def roll_up(reconciled: DataFrame, nodes: DataFrame, actuals: DataFrame) -> DataFrame:
    """Aggregate ``members``, ``sales`` and ``reconciled`` per node and add its ``base`` forecast."""
    totals = group_by_node(reconciled.join(actuals, PANEL_KEY, "left")).agg(
        count("*").alias("members"),
        F.sum("sales").alias("sales"),
        F.sum("reconciled").alias("reconciled"),
    )
    plan = _merge_node_tables(totals, nodes, ["members", "sales", "base", "reconciled"])
    return plan.select(grain().alias("grain"), "*")


def with_reconciled(nodes: DataFrame) -> DataFrame:
    """Add ``grain``, the ``members`` count and the ``reconciled`` total to materialized nodes."""
    totals = group_by_node(reconcile(nodes.select(*PANEL_KEY, "base"))).agg(
        count("*").alias("members"), F.sum("reconciled").alias("reconciled")
    )
    value_cols = ["members", *nodes.drop(*PANEL_KEY).columns, "reconciled"]
    return _merge_node_tables(totals, nodes, value_cols).select(
        grain().alias("grain"), "*"
    )


def check_coherent(plan: DataFrame) -> None:
    """Raise ``ValueError`` if any node in the plan differs from the sum of its series."""
    totals = group_by_node(plan.filter(grain() == "series")).agg(
        F.sum("reconciled").alias("total")
    )
    compared = _merge_node_tables(totals, plan, ["total", "reconciled"])
    is_coherent = F.abs(col("total") - col("reconciled")) <= _ROUNDING_TOLERANCE * (
        1 + F.abs("total")
    )
    if mismatch := compared.filter(
        ~null_as_false(is_coherent) | isnan("total")
    ).first():
        raise ValueError(f"The plan does not add up: {mismatch.asDict()}")


def score_reconciliation(plan: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE per grain for the ``base`` and ``reconciled`` forecasts."""
    pairs = plan.unpivot(
        ["grain", "sales"], ["base", "reconciled"], "forecast", "predicted"
    )
    return pairs.groupBy("grain", "forecast").agg(
        count("sales").alias("pairs"), *errors.error_metrics()
    )


def _with_surpluses(nodes: DataFrame) -> DataFrame:
    """Return the series with their brand and region surpluses, net of the market adjustment.

    A surplus is the sum of a node's member forecasts minus its own forecast, per member.
    ``first_cut`` initialises the brand adjustments with the correct mean, which removes the
    slowest-converging error component from the iteration.
    """

    def surplus(level: str) -> Column:
        node_total, member_total = (
            F.sum(when(grain() == name, col("base"))) for name in (level, "series")
        )
        return (member_total - node_total) / count_if(grain() == "series")

    def surplus_by(dimension: str) -> DataFrame:
        grouped = nodes.filter(col(dimension).isNotNull()).groupBy("date", dimension)
        return grouped.agg(surplus(dimension).alias(f"{dimension}_surplus"))

    total_adjustment = (surplus("brand") + surplus("region") + surplus("market")) / 4
    market = nodes.groupBy("date").agg(
        (surplus("market") - total_adjustment).alias("market_cut"),
        (surplus("region") - total_adjustment).alias("mean_region_cut"),
    )
    brands = broadcast_if_small(checkpoint(surplus_by("brand").join(market, "date")))
    net_surpluses = {
        name: col(name) - col("market_cut")
        for name in ("brand_surplus", "region_surplus")
    }
    return (
        nodes.filter(grain() == "series")
        .join(brands, _BRAND_MONTH)
        .join(surplus_by("region"), _REGION_MONTH)
        .withColumns(net_surpluses)
        .withColumn("first_cut", (col("brand_surplus") - col("mean_region_cut")) / 2)
    )


def _merge_node_tables(
    left: DataFrame, right: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Merge two node tables by key. Unlike a join, grouping treats null keys as equal."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.groupBy(*SERIES_KEY, "date").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
