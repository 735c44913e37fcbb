"""Fit two forms of seasonal model and select one for each series.

``differenced`` uses seasonal differencing and suits a drifting level or seasonality.
``trend_season`` averages over all years and suits a stable one. Their likelihoods are computed on
different data, so AIC selects only the orders within a form, and a backtest selects the form.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, struct, when

from demandloom.functions import calendar, errors
from demandloom.functions.arithmetic import null_as_false
from demandloom.operators import diagnostics, seasonal, trend_season
from demandloom.operators.seasonal import MAX_ORDER, Order
from demandloom.schemas import SERIES_KEY
from demandloom.session import checkpoint

DIFFERENCED, TREND_SEASON = FORMS = ("differenced", "trend_season")
SEASONAL_MEAN = "seasonal_mean"

_FORECASTERS = {DIFFERENCED: seasonal.forecast, TREND_SEASON: trend_season.forecast}


def select_differencing_order(panel: DataFrame) -> DataFrame:
    """Run a Dickey-Fuller test per series and set ``differences`` to 1 for a unit root, else 0."""
    adf_results = diagnostics.stationarity(panel).filter(col("form") == "level")
    differences = null_as_false(~col("is_stationary")).cast("int").alias("differences")
    return adf_results.select(
        *SERIES_KEY, "adf_statistic", "is_stationary", differences
    )


def fit_model_forms(
    panel: DataFrame, model_specs: DataFrame, max_order: Order = MAX_ORDER
) -> DataFrame:
    """Fit one model per row of ``model_specs`` (series key, ``differences`` and ``form``).

    Columns specific to one form are null for the other.
    """
    forms = model_specs.select(*SERIES_KEY, "differences", "form")
    collected_series = checkpoint(seasonal.collect_series(panel, SERIES_KEY))

    def select_series(form: str) -> DataFrame:
        return collected_series.join(
            forms.filter(col("form") == form).drop("form"), SERIES_KEY
        )

    differencing = struct(col("differences").alias("d"), lit(1).alias("seasonal_d"))
    models = {
        DIFFERENCED: seasonal.fit_models(
            select_series(DIFFERENCED), max_order=max_order, differencing=differencing
        ),
        TREND_SEASON: trend_season.fit_collected_series(
            select_series(TREND_SEASON), SERIES_KEY
        ),
    }
    labeled_models = [df.withColumn("form", lit(form)) for form, df in models.items()]
    all_models = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_models
    )
    return all_models.drop("differences")


def forecast_months(
    models: DataFrame, start_month: Column, num_months: int
) -> DataFrame:
    """Forecast ``num_months`` months from ``start_month`` with stored models of either form.

    The horizon is computed per model, since their training data may end in different months.
    """
    horizon = (
        calendar.month_index(start_month)
        + num_months
        - 1
        - calendar.month_index("last_date")
    )
    forecasts = [
        forecast(models.filter(col("form") == form), [*SERIES_KEY, "form"], horizon)
        for form, forecast in _FORECASTERS.items()
    ]
    return reduce(DataFrame.unionByName, forecasts).filter(col("date") >= start_month)


def select_model_forms(backtests: DataFrame) -> DataFrame:
    """Compute each series' MAPE for both forms and select the ``form`` with the lower one.

    A tie or an undefined MAPE falls back to ``trend_season``, whose forecasts vary less.
    """

    def mape(form: str) -> Column:
        return avg(when(col("form") == form, errors.ape())).alias(f"{form}_mape")

    scored = backtests.groupBy(*SERIES_KEY).agg(*map(mape, FORMS))
    is_differenced_better = col(f"{DIFFERENCED}_mape") < col(f"{TREND_SEASON}_mape")
    return scored.withColumn(
        "form", when(is_differenced_better, DIFFERENCED).otherwise(TREND_SEASON)
    )
