"""Month arithmetic, calendar flags and labels."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    format_string,
    lit,
    make_date,
    quarter,
    to_date,
    trunc,
)

# The months of the major holidays: March, April and December.
HOLIDAY_MONTHS = (3, 4, 12)


def month_index(date: Column | str = "date") -> Column:
    """Return a month index that is continuous across years, so differences are calendar months."""
    return F.year(date) * 12 + F.month(date)


def year_start(year: int) -> Column:
    """Return January 1 as a constant, which allows predicate pushdown, unlike ``year(date)``."""
    return make_date(lit(year), lit(1), lit(1))


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` with range frames measured in calendar months."""
    return Window.partitionBy(*keys).orderBy(month_index())


def lag_months(value: Column | str, months: int, keys: Sequence[str]) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if there is no row."""
    return F.max(value).over(monthly_window(keys).rangeBetween(-months, -months))


def is_holiday_month(date: Column | str = "date") -> Column:
    """Return 1 for a holiday month and 0 otherwise."""
    return F.month(date).isin(*HOLIDAY_MONTHS).cast("int")


def calendar_features(date: Column | str = "date") -> dict[str, Column]:
    """Return the calendar features for the tree models, keyed by column name."""
    return {
        "month": F.month(date),
        "quarter": quarter(date),
        "year": F.year(date),
        "is_year_end": (F.month(date) == 12).cast("int"),
        "is_q1": (quarter(date) == 1).cast("int"),
    }


def quarter_label(date: Column | str = "date") -> Column:
    """Format a date as a quarter label such as ``2024Q1``."""
    return format_string("%dQ%d", F.year(date), quarter(date))


def month_label(date: Column | str = "date") -> Column:
    """Format a date as a month label such as ``Mar 2024``."""
    return date_format(date, "MMM yyyy")


def month_name(month: Column | str, short: bool = False) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2000), month, lit(1)), "MMM" if short else "MMMM")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")
