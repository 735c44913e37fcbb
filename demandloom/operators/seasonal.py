"""Seasonal ARIMA models for any number of series, with one row per series and model.

Spark imputes gaps, selects the differencing and runs the order search. Only parameter estimation
for given orders and the forecast recursion run in NumPy, on batches of series.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from demandloom.functions import arrays, calendar
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.kernels import arima
from demandloom.operators.panel import filter_known_sales
from demandloom.session import checkpoint, get_task_count

Order = tuple[int, int, int, int]

# Orders are (p, q, seasonal P, seasonal Q). The stepwise search of Hyndman and Khandakar (2008)
# starts from four models and steps in either direction while the AIC decreases. Seasonal orders
# are capped at 1 by default: with only a few years of data, a second term overfits one-off events.
MAX_ORDER: Order = (3, 3, 1, 1)
STEPWISE_START = ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (2, 2, 1, 1))
STEPWISE_MOVES = (
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
)
ALL_ORDERS = tuple(product(*(range(limit + 1) for limit in MAX_ORDER)))

# Weights on the variance after differencing. Non-seasonal differencing is penalized because it
# makes forecasts track recent noise. Seasonal differencing is favoured because a seasonal
# moving-average term can cancel the noise it adds.
DIFFERENCE_WEIGHT = 2.0
SEASONAL_DIFFERENCE_WEIGHT = 2 / 3

ORDER_COLUMNS = ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"]

# Half-width of a 95% interval, in standard errors.
Z_95 = 1.959964

_FIT_SCHEMA = (
    "aic double, order array<int>, constant double, sigma2 double, ar array<double>, "
    "ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>, converged boolean"
)
_FORECAST_PATHS_SCHEMA = "expected array<double>, standard_error array<double>"
_SERIES_PER_TASK = (100, 20_000)


def collect_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series with sales into one row: ``observations``, ``last_date``, sorted ``points``."""
    sales = col("sales").cast("double")
    point = struct(calendar.month_index().alias("time"), sales.alias("sales"))
    sales_df = filter_known_sales(df)
    # Repartition first: partial aggregation into lists would not reduce the shuffle size.
    partitioned_df = sales_df.repartition(*keys) if keys else sales_df
    return (
        partitioned_df.groupBy(*keys)
        .agg(
            count("*").alias("observations"),
            F.max("date").alias("last_date"),
            sort_array(collect_list(point)).alias("points"),
        )
        .where(col("observations") > 0)
    )


def fit_models(
    series_df: DataFrame,
    start_orders: Sequence[Order] = STEPWISE_START,
    max_order: Order = MAX_ORDER,
    differencing: Column | None = None,
) -> DataFrame:
    """Select each collected series' lowest-AIC model by stepwise search from ``start_orders``.

    Each iteration fits the untried neighbours of every series' best order. Series that stop
    improving drop out, so later iterations are small. Failed candidates are skipped, and the
    model without ARMA terms, which cannot fail, is always among the initial candidates.
    ``differencing`` is a struct of ``d`` and ``seasonal_d``; by default both are selected by variance.

    ``at_max_order`` flags models that reach ``max_order`` in any component, where a wider search
    might do better. ``converged`` is false if estimation hit the iteration limit.
    """
    start_orders = [tuple(map(min, order, max_order)) for order in start_orders]
    num_cores = series_df.sparkSession.sparkContext.defaultParallelism
    imputed_df = series_df.withColumn("history", _impute_gaps(col("points"))).drop(
        "points"
    )
    if differencing is None:
        differencing = _select_differencing(col("history"))
    state_df = checkpoint(
        imputed_df.withColumn("differencing", differencing).select(
            *imputed_df.columns,
            "differencing.d",
            "differencing.seasonal_d",
            lit(None).cast(f"struct<{_FIT_SCHEMA}>").alias("best"),
            array().cast("array<array<int>>").alias("tried"),
            _orders_literal(sorted({(0, 0, 0, 0), *start_orders})).alias("untried"),
        )
    )
    is_active = size("untried") > 0
    fit = pandas_udf(arima.fit_best, _FIT_SCHEMA)(
        struct("history", "d", "seasonal_d"), "untried"
    )
    is_still_best = col("best.aic") <= col("fit.aic")
    state_updates = {
        "best": when(is_still_best, col("best")).otherwise(col("fit")),
        "tried": concat("tried", "untried"),
    }
    next_candidates = array_except(
        _neighbour_orders(col("best.order"), max_order), "tried"
    )

    finished_dfs = [state_df.limit(0)]
    while active_count := state_df.where(is_active).count():
        num_tasks = get_task_count(active_count, num_cores, _SERIES_PER_TASK)
        fitted_df = (
            state_df.where(is_active).repartition(num_tasks).withColumn("fit", fit)
        )
        updated_df = fitted_df.withColumns(state_updates).drop("fit")
        state_df = checkpoint(updated_df.withColumn("untried", next_candidates))
        finished_dfs.append(state_df.where(~is_active))
    return _build_model_table(
        reduce(DataFrame.unionByName, finished_dfs), imputed_df.columns, max_order
    )


def forecast(models: DataFrame, keys: Sequence[str], horizon: Column) -> DataFrame:
    """Return one forecast per model and month, up to ``horizon`` months after its training data.

    ``predicted`` is clipped at 0; the 95% bounds are not.
    """
    inputs = struct("history", "d", "seasonal_d", "sigma2", *arima.POLYNOMIALS)
    paths_df = models.withColumn(
        "paths", pandas_udf(arima.forecast, _FORECAST_PATHS_SCHEMA)(inputs, horizon)
    )
    return explode_forecasts(paths_df.select(*keys, "last_date", "paths.*"), keys)


def explode_forecasts(paths_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the ``expected`` and ``standard_error`` arrays into monthly rows after ``last_date``."""
    steps_df = paths_df.select(
        *keys,
        "last_date",
        posexplode(arrays_zip("expected", "standard_error")).alias("index", "step"),
    )
    expected = col("step.expected")
    margin = Z_95 * col("step.standard_error")
    return steps_df.select(
        *keys,
        (col("index") + 1).alias("horizon"),
        add_months("last_date", col("index") + 1).alias("date"),
        clip_at_zero(expected).alias("predicted"),
        (expected - margin).alias("lower_95"),
        (expected + margin).alias("upper_95"),
    )


def forecast_month_means(
    series_df: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Forecast the mean of the same calendar month, as a fallback for short collected series."""
    month_points = _same_month_points(col("points"), calendar.month_index())
    return (
        series_df.withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .withColumn("date", add_months("last_date", col("horizon")))
        .withColumn("predicted", clip_at_zero(arrays.array_mean(month_points["sales"])))
        .select(*keys, "horizon", "date", "predicted")
    )


def _same_month_points(points: Column, time: Column) -> Column:
    """Return the points in the same calendar month as ``time``, or all points if none match."""
    month_points = F.filter(
        points, lambda point: (point["time"] - time) % arima.PERIOD == 0
    )
    return when(size(month_points) > 0, month_points).otherwise(points)


def _impute_gaps(points: Column) -> Column:
    """Return monthly sales, imputing gaps with the distance-weighted mean of their calendar month."""

    def impute_month(time: Column) -> Column:
        def weighted_mean(month_points: Column) -> Column:
            weights = transform(
                month_points["time"], lambda point_time: 1 / (point_time - time) ** 2
            )
            return arrays.dot(weights, month_points["sales"]) / arrays.array_sum(
                weights
            )

        return arrays.evaluate_once(_same_month_points(points, time), weighted_mean)

    def fill_gap_after(point: Column, index: Column) -> Column:
        observed = array(point["sales"])
        next_time = get(points, index + 1)["time"]
        imputed = transform(sequence(point["time"] + 1, next_time - 1), impute_month)
        return when(next_time > point["time"] + 1, concat(observed, imputed)).otherwise(
            observed
        )

    return flatten(transform(points, fill_gap_after))


def _select_differencing(history: Column) -> Column:
    """Select ``d`` and ``seasonal_d`` by lowest weighted variance; differencing must leave a year of data."""
    candidates = []
    for d, seasonal_d in product((0, 1), repeat=2):
        differenced = (
            arrays.array_diff(history, arima.PERIOD) if seasonal_d else history
        )
        differenced = arrays.array_diff(differenced, 1) if d else differenced
        weight = DIFFERENCE_WEIGHT**d * SEASONAL_DIFFERENCE_WEIGHT**seasonal_d
        candidate = struct(
            (weight * arrays.array_variance(differenced)).alias("variance"),
            lit(d).alias("d"),
            lit(seasonal_d).alias("seasonal_d"),
        )
        num_lost = d + arima.PERIOD * seasonal_d
        candidates.append(
            when(size(history) >= num_lost + arima.PERIOD, candidate)
            if num_lost
            else candidate
        )
    return least(*candidates)


def _build_model_table(
    finished_df: DataFrame, series_columns: Sequence[str], max_order: Order
) -> DataFrame:
    order = col("best.order")
    order_columns = {
        "p": order[0],
        "q": order[1],
        "seasonal_p": order[2],
        "seasonal_q": order[3],
    }
    # Imputed months add no noise, so rescale to avoid underestimating the variance.
    sigma2 = col("best.sigma2") * size("history") / col("observations")
    return finished_df.withColumns(order_columns).select(
        *series_columns,
        *ORDER_COLUMNS,
        *(f"best.{name}" for name in arima.POLYNOMIALS),
        "best.constant",
        sigma2.alias("sigma2"),
        "best.aic",
        size("tried").alias("candidates_tried"),
        greatest(*(order[i] == limit for i, limit in enumerate(max_order))).alias(
            "at_max_order"
        ),
        "best.converged",
    )


def _orders_literal(orders: Sequence[Order]) -> Column:
    elements_sql = ", ".join(f"array{order}" for order in orders)
    return expr(f"array({elements_sql})")


def _neighbour_orders(order: Column, max_order: Order) -> Column:
    moves = [
        tuple(sign * step for step in move)
        for move in STEPWISE_MOVES
        for sign in (1, -1)
    ]
    neighbours = transform(
        _orders_literal(moves), lambda move: zip_with(order, move, lambda a, b: a + b)
    )

    def is_within_bounds(candidate: Column) -> Column:
        conditions = [
            candidate[index].between(0, limit) for index, limit in enumerate(max_order)
        ]
        return reduce(and_, conditions)

    return F.filter(neighbours, is_within_bounds)
