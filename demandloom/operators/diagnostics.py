"""Time-series diagnostics for all series at once, measured in calendar months.

Every window and aggregate here includes the series key, so each operator shuffles only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    least,
    lit,
    month,
    posexplode,
    reverse,
    size,
    sqrt,
    stack,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from demandloom.functions import calendar
from demandloom.functions.arrays import evaluate_once, dot
from demandloom.operators.panel import add_missing_months, filter_known_sales
from demandloom.schemas import PANEL_KEY, SERIES_KEY

MIN_MONTHS_FOR_CORRELATION = 36
MIN_MONTHS_FOR_STATIONARITY = 24

# The 5% critical values of a two-sided normal test and of the Dickey-Fuller test with a constant.
NORMAL_CRITICAL_VALUE = 1.96
DICKEY_FULLER_CRITICAL_VALUE = -2.86

_MIN_RESIDUAL_STD = 1e-6
_ROUNDING_TOLERANCE = 1e-12


def decompose(panel: DataFrame) -> DataFrame:
    """Decompose sales into classical multiplicative ``trend``, ``seasonal`` and ``remainder``.

    The trend is the centred 2x12 moving average and requires all 13 months. The seasonal indexes
    are normalised to a mean of 1 and require a sales-to-trend ratio for every calendar month.
    """
    monthly_window = calendar.monthly_window(SERIES_KEY)
    outer = monthly_window.rangeBetween(-6, 6)
    inner = monthly_window.rangeBetween(-5, 5)
    moving_avg = (F.sum("sales").over(outer) + F.sum("sales").over(inner)) / 24
    trend_df = (
        filter_known_sales(panel)
        .select(*PANEL_KEY, "sales")
        .withColumn("trend", when(count("*").over(outer) == 13, moving_avg))
    )

    same_month_window = Window.partitionBy(*SERIES_KEY, month("date"))
    ratio = when(col("trend") > 0, col("sales") / col("trend"))
    indexed_df = trend_df.withColumns(
        {
            "raw_index": avg(ratio).over(same_month_window),
            "is_first_of_month": col("date") == F.min("date").over(same_month_window),
        }
    )

    series_window = Window.partitionBy(*SERIES_KEY)
    deduplicated_index = when(col("is_first_of_month"), col("raw_index"))
    mean_index = avg(deduplicated_index).over(series_window)
    is_complete = (count(deduplicated_index).over(series_window) == 12) & (
        mean_index > 0
    )
    trend = col("trend")
    seasonal = col("seasonal")
    remainder = when((trend > 0) & (seasonal > 0), col("sales") / (trend * seasonal))
    return indexed_df.withColumn(
        "seasonal", when(is_complete, col("raw_index") / mean_index)
    ).select(*trend_df.columns, seasonal, remainder.alias("remainder"))


def detect_anomalies(panel: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return months whose residual exceeds ``z_threshold`` standard deviations in magnitude.

    The residual is sales minus trend times seasonal index; its standard deviation is per series.
    """
    residual = col("sales") - col("expected")
    stddev = col("spread")
    return (
        decompose(panel)
        .dropna(subset="remainder")
        .withColumn("expected", col("trend") * col("seasonal"))
        .withColumn(
            "spread", stddev_samp(residual).over(Window.partitionBy(*SERIES_KEY))
        )
        .filter(
            (stddev >= _MIN_RESIDUAL_STD) & (F.abs(residual) > z_threshold * stddev)
        )
        .select(
            *PANEL_KEY,
            "sales",
            "expected",
            (residual / stddev).alias("score"),
            when(residual > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def autocorrelation(panel: DataFrame, max_lag: int) -> DataFrame:
    """Compute ``acf`` per series and ``lag``, skipping series that are too short or constant."""
    return _explode_lags(
        _correlograms(panel, max_lag), arrays_zip("pairs", "acf"), "acf"
    )


def partial_autocorrelation(panel: DataFrame, max_lag: int) -> DataFrame:
    """Compute ``pacf`` per series and ``lag`` from the autocorrelations using Durbin-Levinson."""
    pacf_df = _correlograms(panel, max_lag).withColumn(
        "pacf", _durbin_levinson(col("acf"))
    )
    return _explode_lags(pacf_df, arrays_zip("pacf"), "pacf")


def stationarity(panel: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller test with one lag on each series and its first difference.

    The change in a value is regressed on a constant, the previous value and the previous change.
    With two regressors, least squares has a closed form in their covariances.
    """
    value = col("value")
    lag_1 = col("previous")
    lag_2 = col("before")
    has_lags = lag_2.isNotNull()
    x, z, y = (when(has_lags, term) for term in (lag_1, lag_1 - lag_2, value - lag_1))
    moments = {
        "xx": (x, x),
        "xz": (x, z),
        "xy": (x, y),
        "zz": (z, z),
        "zy": (z, y),
        "yy": (y, y),
    }
    moments_df = (
        _build_adf_lags(filter_known_sales(panel))
        .groupBy(*SERIES_KEY, "form")
        .agg(
            count(x).alias("observations"),
            *(covar_pop(*terms).alias(name) for name, terms in moments.items()),
        )
    )

    # Residual variances and covariance of x and y after partialling out z.
    xx, xz, xy, zz, zy, yy = map(col, moments)
    res_xx = xx - xz * xz / zz
    res_xy = xy - xz * zy / zz
    res_yy = yy - zy * zy / zz
    error_variance = res_yy - res_xy * res_xy / res_xx
    statistic = (
        when(col("observations") < MIN_MONTHS_FOR_STATIONARITY, None)
        .when(least(xx, zz) <= _ROUNDING_TOLERANCE, None)
        .when(res_xx <= _ROUNDING_TOLERANCE * xx, None)
        .when(error_variance <= _ROUNDING_TOLERANCE * yy, None)
        .otherwise(res_xy / sqrt(res_xx * error_variance / (col("observations") - 3)))
    )
    return moments_df.select(
        *SERIES_KEY, "form", "observations", statistic.alias("adf_statistic")
    ).withColumn("is_stationary", col("adf_statistic") < DICKEY_FULLER_CRITICAL_VALUE)


def _build_adf_lags(panel: DataFrame) -> DataFrame:
    """Return ``value``, ``previous`` (lag 1) and ``before`` (lag 2) per month and ``form``.

    ``before`` is null after a calendar gap.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    lag_cols = {
        f"back_{lag}": when(
            F.lag("date", lag).over(series_window) == add_months("date", -lag),
            F.lag("sales", lag).over(series_window),
        )
        for lag in (1, 2, 3)
    }
    level = [col(name) for name in ("sales", *lag_cols)]
    forms = {
        "level": level[:3],
        "difference": [level[lag] - level[lag + 1] for lag in range(3)],
    }
    stack_args = [arg for form, values in forms.items() for arg in (lit(form), *values)]
    stacked = stack(lit(len(forms)), *stack_args).alias(
        "form", "value", "previous", "before"
    )
    return panel.withColumns(lag_cols).select(*SERIES_KEY, stacked)


def _correlograms(panel: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per series with its ``months`` count and the ``pairs`` and ``acf`` arrays."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviation = col("deviation")
    centred_df = filter_known_sales(panel).select(
        *PANEL_KEY, (col("sales") - avg("sales").over(full_window)).alias("deviation")
    )
    products = {
        f"product_{lag}": deviation * F.lag(deviation, lag).over(series_window)
        for lag in range(1, max_lag + 1)
    }
    sum_of_squares = F.sum(deviation * deviation)
    acf = [
        try_divide(coalesce(F.sum(name), lit(0.0)), sum_of_squares) for name in products
    ]
    return (
        add_missing_months(centred_df, SERIES_KEY)
        .withColumns(products)
        .groupBy(*SERIES_KEY)
        .agg(
            count(deviation).alias("months"),
            (F.min(deviation) < F.max(deviation)).alias("varies"),
            array(*map(count, products)).alias("pairs"),
            array(*acf).alias("acf"),
        )
        .filter((col("months") >= MIN_MONTHS_FOR_CORRELATION) & col("varies"))
    )


def _explode_lags(
    correlograms: DataFrame, entries: Column, coef_field: str
) -> DataFrame:
    df = correlograms.select(
        *SERIES_KEY, "months", posexplode(entries).alias("index", "entry")
    )
    significant = F.abs(col("entry")[coef_field]) > NORMAL_CRITICAL_VALUE / sqrt(
        "months"
    )
    return df.select(
        *SERIES_KEY,
        (col("index") + 1).alias("lag"),
        "entry.*",
        significant.alias("significant"),
    )


def _durbin_levinson(acf: Column) -> Column:
    """Return the PACF: the last Yule-Walker coefficient of each order up to the size of ``acf``."""

    def solve_next_order(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        rho = F.slice(acf, 1, size(weights))
        pacf = try_divide(
            correlation - dot(weights, reverse(rho)), 1 - dot(weights, rho)
        )

        def update_state(last_coef: Column) -> Column:
            updated = zip_with(
                weights, reverse(weights), lambda a, b: a - last_coef * b
            )
            return struct(
                concat(updated, array(last_coef)).alias("weights"),
                concat(state["found"], array(last_coef)).alias("found"),
            )

        return evaluate_once(pacf, update_state)

    empty = array().cast("array<double>")
    initial_state = struct(empty.alias("weights"), empty.alias("found"))
    return aggregate(acf, initial_state, solve_next_order)["found"]
