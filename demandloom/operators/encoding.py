"""Ordinal encoding of categorical columns, consistent between training and scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from demandloom.operators.ordering import number_rows

CODE_COLUMNS = {
    "brand": "brand_code",
    "region": "region_code",
    "competitor_discount": "comp_disc_code",
}
UNSEEN_CODE = -1


def fit_codes(panel: DataFrame) -> DataFrame:
    """Index each category's values from 0 in code-point order, as ``category, value, code``.

    Duplicate rows do not affect the result, so the panel need not be deduplicated.
    """
    values = (
        panel.unpivot([], list(CODE_COLUMNS), "category", "value").dropna().distinct()
    )
    return number_rows(values, ["value"], groups=["category"]).select(
        "category", "value", (col("position") - 1).cast("int").alias("code")
    )


def encode(df: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Set the three code columns from one ``value, code`` lookup table per category.

    Null and unseen values are encoded as -1.
    """
    df = df.drop(*CODE_COLUMNS.values())
    encoded_df = df
    for category, code in CODE_COLUMNS.items():
        lookup_df = dictionaries[category].select(
            col("value").alias(category), col("code").alias(code)
        )
        encoded_df = encoded_df.join(lookup_df, category, "left")
    codes = [
        coalesce(code, lit(UNSEEN_CODE)).alias(code) for code in CODE_COLUMNS.values()
    ]
    return encoded_df.select(*df.columns, *codes)


def has_unseen_category() -> Column:
    """Return whether an encoded row has a non-null value that is missing from the dictionaries."""
    has_unseen = lit(False)
    for category, code in CODE_COLUMNS.items():
        has_unseen |= col(category).isNotNull() & (col(code) == UNSEEN_CODE)
    return has_unseen
