"""Panel filtering, gap filling, month dimension and data profiling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    year,
)

from demandloom.functions import calendar
from demandloom.functions.arithmetic import total
from demandloom.operators.factors import trend_factor
from demandloom.operators.ordering import number_rows
from demandloom.schemas import PANEL_COLUMNS, PANEL_KEY, SERIES_KEY


@dataclass(frozen=True)
class PanelFilter:
    """A dashboard filter. None matches all rows; an empty list matches no rows."""

    brands: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    year_from: int | None = None
    year_to: int | None = None

    def apply(self, panel: DataFrame) -> DataFrame:
        """Return the matching rows. Years become date bounds so all predicates are pushed down."""
        if self.brands is not None:
            panel = panel.filter(col("brand").isin(list(self.brands)))
        if self.regions is not None:
            panel = panel.filter(col("region").isin(list(self.regions)))
        if self.year_from is not None:
            panel = panel.filter(col("date") >= calendar.year_start(self.year_from))
        if self.year_to is not None:
            panel = panel.filter(col("date") < calendar.year_start(self.year_to + 1))
        return panel


NO_FILTER = PanelFilter()


def filter_known_sales(panel: DataFrame) -> DataFrame:
    """Return the rows with non-null sales."""
    return panel.filter(col("sales").isNotNull())


def date_span(df: DataFrame) -> Column:
    """Return a scalar subquery with the ``first`` and ``last`` date of ``df``."""
    return df.select(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()


def since_start_of(df: DataFrame) -> Column:
    """Match dates on or after the earliest in ``df``. The predicate is pushed down to Parquet."""
    return col("date") >= df.select(F.min("date")).scalar()


def in_months(months: Sequence[str]) -> Column:
    """Match the given months, using literals to allow predicate pushdown."""
    # Pass dates as strings so a mistyped year like 0224 survives the round trip through Python.
    return col("date").isin([lit(month).cast("date") for month in months])


def add_missing_months(
    df: DataFrame, keys: Sequence[str], span: Column | None = None
) -> DataFrame:
    """Add a row for each missing month within a series' own date range, or within ``span``.

    Added rows have null values. ``state`` is ``observed``, ``gap``, or ``outside`` the series' own
    range. Each row is exploded into the months up to the next row, which avoids a join to a grid.
    """
    series_window = Window.partitionBy(*keys).orderBy("date")
    current_index = calendar.month_index()
    start, end = (span["first"], span["last"]) if span is not None else ("date", "date")
    with_neighbors = df.withColumns(
        {
            "_previous": lag("date").over(series_window),
            "_next": lead("date").over(series_window),
        }
    )
    offsets = sequence(
        when(
            col("_previous").isNull(), calendar.month_index(start) - current_index
        ).otherwise(0),
        coalesce(calendar.month_index("_next") - 1, calendar.month_index(end))
        - current_index,
    )
    offset = col("_step")
    state = (
        when(offset == 0, "observed")
        .when((offset > 0) & col("_next").isNotNull(), "gap")
        .otherwise("outside")
    )
    value_cols = [name for name in df.columns if name not in (*keys, "date")]
    return with_neighbors.withColumn("_step", explode(offsets)).select(
        add_months("date", offset).alias("date"),
        *keys,
        *(when(offset == 0, col(name)).alias(name) for name in value_cols),
        state.alias("state"),
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Extend every series to the panel's full date range, with zero sales in added months."""
    filled = add_missing_months(panel, SERIES_KEY, date_span(panel))
    defaults = {
        "sales": lit(0),
        "promotion": lit(0),
        "is_holiday_month": calendar.is_holiday_month(),
    }
    is_observed = col("state") == "observed"
    return filled.withColumns(
        {
            name: when(is_observed, col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    ).select(*PANEL_COLUMNS, "state")


def month_dimension(panel: DataFrame, months_ahead: int) -> DataFrame:
    """Build a month dimension with flags and labels for the panel's range plus ``months_ahead``."""
    bounds = panel.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    max_offset = (
        calendar.month_index("last") - calendar.month_index("first") + months_ahead
    )
    months = bounds.withColumn("step", explode(sequence(lit(0), max_offset)))
    months = months.withColumn("date", add_months("first", col("step")))
    year_index = year("date") - year("first")
    months_after_last = calendar.month_index() - calendar.month_index("last")
    return months.withColumns(calendar.calendar_features()).select(
        "date",
        "year",
        "quarter",
        "month",
        "is_year_end",
        "is_q1",
        calendar.is_holiday_month().alias("is_holiday_month"),
        calendar.quarter_label().alias("quarter_label"),
        calendar.month_name("month").alias("month_name"),
        calendar.month_label().alias("month_label"),
        year_index.alias("year_index"),
        trend_factor(year_index).alias("trend_factor"),
        greatest(months_after_last, lit(0)).alias("horizon"),
    )


def profile_panel(raw_panel: DataFrame) -> DataFrame:
    """Profile a raw panel in one row: size, duplicates, date range, coverage and missing values."""
    key_stats = raw_panel.groupBy(*PANEL_KEY).agg(
        count("*").alias("copies"),
        (count("sales") == 0).alias("no_sales"),
        (count("price_avg") == 0).alias("no_price"),
    )
    series_stats = key_stats.groupBy(*SERIES_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("months"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        count_if("no_sales").alias("no_sales"),
        count_if("no_price").alias("no_price"),
    )
    months_spanned = calendar.month_index("last") - calendar.month_index("first") + 1
    year_count = raw_panel.select(count_distinct(year("date"))).scalar()
    return series_stats.agg(
        total("copies").alias("raw_rows"),
        total("months").alias("distinct_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        year_count.alias("years"),
        count_distinct("brand").alias("brands"),
        count_distinct("region").alias("regions"),
        count("*").alias("series"),
        total("no_sales").alias("null_sales"),
        total("no_price").alias("null_prices"),
        total(months_spanned - col("months")).alias("missing_months"),
    )


def get_filter_options(panel: DataFrame) -> DataFrame:
    """Return every brand and region with its sort order and year range."""
    options = (
        panel.unpivot("date", SERIES_KEY, "dimension", "choice")
        .groupBy("dimension", "choice")
        .agg(
            year(F.min("date")).alias("first_year"),
            year(F.max("date")).alias("last_year"),
        )
    )
    return number_rows(options, ["choice"], groups=["dimension"]).select(
        "dimension",
        "choice",
        col("position").alias("sort_order"),
        "first_year",
        "last_year",
    )
