"""Resolve lookup queries like ``brand=X region=Y month=2025-03`` against the live forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    floor,
    forall,
    get,
    lit,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from demandloom.functions import errors
from demandloom.operators.accuracy import join_actuals
from demandloom.operators.joins import salted_join
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"


def parse_lookups(lookups: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each query into ``date``, ``brand`` and ``region``; at least one is null if invalid.

    Every token must contain exactly one ``=``. A repeated parameter takes its last value, and
    unknown parameters are ignored. ``passthrough_cols`` are returned alongside ``lookup_id``.
    """
    tokens = array_remove(split("question", _WHITESPACE_PATTERN), "")
    params = transform(tokens, lambda token: split(token, "="))
    is_well_formed = forall("settings", lambda param: size(param) == 2)
    month = _last_param_value("month")
    first_day = concat(month, lit("-01")).try_cast("date")
    return lookups.withColumn("settings", params).select(
        "lookup_id",
        *passthrough_cols,
        when(is_well_formed & month.rlike(_MONTH_PATTERN), first_day).alias("date"),
        _last_param_value("brand").alias("brand"),
        _last_param_value("region").alias("region"),
    )


def answer_lookups(
    lookups: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return each query's forecast in whole units, with a band of +/- the MAPE on ``actuals``."""
    relative_error = (
        join_actuals(forecasts, actuals).select(errors.mape() / 100).scalar()
    )
    predictions = forecasts.select(*PANEL_KEY, "predicted").dropna()
    is_invalid = col("date").isNull() | col("brand").isNull() | col("region").isNull()
    status = when(is_invalid, "bad_question").when(
        col("predicted").isNull(), "not_found"
    )
    units = floor("predicted")
    queries = checkpoint(parse_lookups(lookups))
    return salted_join(queries, predictions, PANEL_KEY, "lookup_id", "left").select(
        "lookup_id",
        status.otherwise("ok").alias("status"),
        units.alias("units"),
        (units * (1 - relative_error)).alias("band_low"),
        (units * (1 + relative_error)).alias("band_high"),
    )


def _last_param_value(name: str) -> Column:
    matches = F.filter("settings", lambda param: param[0] == name)
    return get(try_element_at(matches, lit(-1)), 1)
