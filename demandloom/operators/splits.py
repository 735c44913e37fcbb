"""Time-based splits, so that no model is evaluated on months it was trained on."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    lit,
    row_number,
    try_divide,
    when,
)

from demandloom.functions import calendar, errors
from demandloom.schemas import SERIES_KEY

NUM_FOLDS = 5


@dataclass(frozen=True)
class YearSplit:
    """A chronological split into training years, one validation year and one test year.

    The predicates compare ``date`` with constants, so they can be pushed down to the Parquet scan.
    """

    val_year: int = 2023
    test_year: int = 2024

    def __post_init__(self):
        if self.val_year >= self.test_year:
            raise ValueError("The validation year must come before the test year.")

    def in_train(self) -> Column:
        """Match dates before the validation year."""
        return col("date") < calendar.year_start(self.val_year)

    def in_val(self) -> Column:
        """Match dates in the validation year."""
        return _in_year(self.val_year)

    def in_test(self) -> Column:
        """Match dates in the test year."""
        return _in_year(self.test_year)

    def in_final_fit(self) -> Column:
        """Match dates in the training or validation years."""
        return self.in_train() | self.in_val()

    def before_test(self) -> Column:
        """Match all dates before the test year, for models that need a contiguous series."""
        return col("date") < calendar.year_start(self.test_year)

    def last_before_test(self) -> Column:
        """Return the forecast origin for the test year: the preceding December."""
        return add_months(calendar.year_start(self.test_year), -1)

    def labels(self) -> dict[str, Column]:
        """Return the ``split``, ``in_final_fit`` and ``drift_side`` column expressions."""
        is_train = self.in_train()
        is_test = self.in_test()
        split = when(is_train, "train").when(self.in_val(), "val").when(is_test, "test")
        return {
            "split": split.otherwise("unused"),
            "in_final_fit": self.in_final_fit(),
            "drift_side": when(is_train, "reference").when(is_test, "current"),
        }


DEFAULT_SPLIT = YearSplit()


def assign_folds(months_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Replicate each row for every expanding-window ``fold`` that uses it, and add ``is_val``.

    ``months_df`` must have one row per date. The dates are split into ``num_folds + 1`` equal
    blocks, with the remainder added to the first. Each fold validates on one later block and
    trains on all dates before it.
    """
    numbered_df = months_df.withColumns(
        {
            "_number": row_number().over(Window.orderBy("date")),
            "_dates": count("*").over(Window.partitionBy()),
        }
    ).withColumn("fold", explode(lit(list(range(1, num_folds + 1)))))
    val_size = floor(col("_dates") / (num_folds + 1))
    train_size = col("_dates") - (num_folds + 1 - col("fold")) * val_size
    return numbered_df.filter(
        (val_size > 0) & (col("_number") <= train_size + val_size)
    ).select("fold", *months_df.columns, (col("_number") > train_size).alias("is_val"))


def fold_range_aggregates() -> list[Column]:
    """Return aggregates for a fold's training and validation date ranges and sums of monthly ``rows``."""
    is_train = ~col("is_val")
    is_val = col("is_val")
    return [
        F.min(when(is_train, col("date"))).alias("train_from"),
        F.max(when(is_train, col("date"))).alias("train_to"),
        F.min(when(is_val, col("date"))).alias("val_from"),
        F.max(when(is_val, col("date"))).alias("val_to"),
        F.sum(when(is_train, col("rows"))).alias("train_rows"),
        F.sum(when(is_val, col("rows"))).alias("val_rows"),
    ]


def fold_ranges(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the date ranges and row counts of each expanding-window fold of ``df``."""
    months_df = df.groupBy("date").agg(count("*").alias("rows"))
    return (
        assign_folds(months_df, num_folds).groupBy("fold").agg(*fold_range_aggregates())
    )


def fold_baselines(panel_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the fold ranges with ``baseline_mape``, the error of a seasonal naive forecast."""
    last_year_sales = calendar.lag_months("sales", 12, SERIES_KEY)
    months_df = (
        panel_df.withColumn("predicted", last_year_sales.cast("double"))
        .groupBy("date")
        .agg(
            count("*").alias("rows"),
            F.sum(errors.ape()).alias("ape_sum"),
            count(errors.ape()).alias("ape_count"),
        )
    )
    ape_sum, ape_count = (
        F.sum(when(col("is_val"), col(name))) for name in ("ape_sum", "ape_count")
    )
    return (
        assign_folds(months_df, num_folds)
        .groupBy("fold")
        .agg(
            *fold_range_aggregates(),
            try_divide(ape_sum, ape_count).alias("baseline_mape")
        )
    )


def _in_year(year: int) -> Column:
    date = col("date")
    return (date >= calendar.year_start(year)) & (date < calendar.year_start(year + 1))
