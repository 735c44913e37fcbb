"""Regression on twelve month effects and a linear trend, with ARMA errors, for any number of series.

Fitting needs a single shuffle, which collects each series into one row. Closed-form least squares
and the ARMA recursion then run on batches of these rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array_compact,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    month,
    pandas_udf,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from demandloom.functions import arrays, calendar
from demandloom.kernels import trend_errors
from demandloom.operators.seasonal import collect_series, explode_forecasts

_FIT_SCHEMA = (
    "counts array<bigint>, mean_times array<double>, mean_sales array<double>, slope double, "
    "time_scatter double, ar array<double>, ma array<double>, squared_shocks double, aic double, "
    "squared_errors double, errors array<double>, shocks array<double>"
)
_FORECAST_SCHEMA = "errors array<double>, variances array<double>"


def fit_models(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model per series with sales, selecting the ARMA orders ``p`` and ``q`` by lowest AIC.

    ``months`` holds each calendar month's mean ``sales`` and mean ``time``, starting with January,
    and ``slope`` is the monthly trend from that point. Missing months are excluded from the fit,
    and their errors are treated as 0 when used as lags.
    """
    return fit_collected_series(collect_series(df, keys), keys)


def fit_collected_series(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the same models as ``fit_models`` on the output of ``seasonal.collect_series``."""

    def build_month_stats(count: Column, index: Column) -> Column:
        means = (col(f"mean_{name}")[index] for name in ("times", "sales"))
        fields = zip((count, *means), ("count", "time", "sales"))
        return when(count > 0, struct(*(value.alias(name) for value, name in fields)))

    fit = pandas_udf(trend_errors.fit, _FIT_SCHEMA)("points.time", "points.sales")
    fitted_df = series_df.withColumn("fit", fit).select(
        *keys, "observations", "last_date", "fit.*"
    )
    fitted_df = fitted_df.withColumn("months", transform("counts", build_month_stats))

    residual_dof = col("observations") - size(array_compact("months")) - 1
    return fitted_df.select(
        *keys,
        "observations",
        "last_date",
        "months",
        "slope",
        "time_scatter",
        size("ar").alias("p"),
        size("ma").alias("q"),
        "ar",
        "ma",
        _variance(col("squared_errors"), residual_dof).alias("error_variance"),
        _variance(col("squared_shocks"), residual_dof - size("ar") - size("ma")).alias(
            "sigma2"
        ),
        "aic",
        struct("errors", "shocks").alias("state"),
    )


def forecast(models: DataFrame, keys: Sequence[str], horizon: Column) -> DataFrame:
    """Return one forecast per model and month up to ``horizon``, with the schema of ``seasonal.forecast``.

    The prediction intervals cover future shocks and the uncertainty in the month effect and slope.
    A calendar month with no observed sales falls back to the average of the other months.
    """
    steps = sequence(lit(1), horizon)
    arma_inputs = struct("ar", "ma", "state.errors", "state.shocks")
    error_forecast = pandas_udf(trend_errors.unfold, _FORECAST_SCHEMA)(
        arma_inputs, horizon
    )

    def project_trend(step: Column) -> Column:
        observed_stats = element_at("months", month(add_months("last_date", step)))
        month_stats = coalesce(observed_stats, "average_month")
        time_offset = calendar.month_index("last_date") + step - month_stats["time"]
        leverage = 1 / month_stats["count"] + zeroifnull(
            try_divide(time_offset**2, "time_scatter")
        )
        level = month_stats["sales"] + col("slope") * time_offset
        return struct(level.alias("level"), leverage.alias("leverage"))

    def standard_error(leverage: Column, variance: Column) -> Column:
        return sqrt(col("sigma2") * variance + col("error_variance") * leverage)

    components_df = models.withColumns(
        {"average_month": _default_month_stats(), "ahead": error_forecast}
    )
    components_df = components_df.withColumn("targets", transform(steps, project_trend))
    paths = {
        "expected": zip_with(
            "targets.level", "ahead.errors", lambda level, error: level + error
        ),
        "standard_error": zip_with(
            "targets.leverage", "ahead.variances", standard_error
        ),
    }
    return explode_forecasts(components_df.withColumns(paths), keys)


def _variance(sum_of_squares: Column, degrees_of_freedom: Column) -> Column:
    return sum_of_squares / greatest(degrees_of_freedom, lit(1))


def _default_month_stats() -> Column:
    observed_months = array_compact("months")
    means = [
        arrays.array_mean(observed_months[field]).alias(field)
        for field in ("time", "sales")
    ]
    return struct(lit(1).cast("long").alias("count"), *means)
