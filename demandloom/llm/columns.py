"""Column expressions for working with text and text spans."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    translate,
    xxhash64,
    zip_with,
)

from demandloom.functions.arrays import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: int, end: int>>"
_MAX_ID = 2**63 - 1


def id_sort_key(id_column: str = "doc_id") -> Column:
    """Return the sort key for row precedence: ascending id, nulls last."""
    return coalesce(col(id_column).cast("long"), lit(_MAX_ID))


def text_key() -> Column:
    """Return a non-null, sortable key shared by rows with the same ``doc_id`` and ``text``."""
    return struct(id_sort_key(), xxhash64("text")).cast(
        "struct<precedence:long,version:long>"
    )


def utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given in any order, into sorted, disjoint spans."""

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_endpoints(input_spans: Column) -> Column:
        starts = sort_array(input_spans["start"])
        ends = sort_array(input_spans["end"])
        return struct(starts.alias("starts"), ends.alias("ends"))

    return evaluate_once(evaluate_once(spans, sort_endpoints), merge_endpoints)


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of a binary column with ``replacement``. Spans must be sorted and disjoint."""

    def apply_replacements(value: Column) -> Column:
        segments = zip_with(
            concat(array(lit(0)), spans["end"]),
            concat(spans["start"], array(length(value))),
            lambda start, end: substring(value, start + 1, end - start).cast("string"),
        )
        return array_join(segments, replacement).cast("binary")

    return evaluate_once(data, apply_replacements)


def unpack_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, overwriting fields with the same name.

    Operators nest their input in this struct to avoid name collisions with their own columns.
    """
    field_names = df.schema["row"].dataType.names
    columns = {
        name.lower(): col("row").getField(name).alias(name) for name in field_names
    }
    columns |= {name: col("results").getField(name).alias(name) for name in results}
    results_struct = struct(*(result.alias(name) for name, result in results.items()))
    return df.select("row", results_struct.alias("results")).select(*columns.values())
