"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns and update ``n_chars`` when the text changes. Nulls, empty and long
texts, duplicate rows and empty tables are handled as documented by the underlying operator.
Extra columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from demandloom.llm import (
    chosen_path,
    decontamination,
    line_dedup,
    packing,
    quality,
    tokenization,
)
from demandloom.llm.columns import text_key, unpack_rows
from demandloom.llm.queries import read_table
from demandloom.llm.scratch import ScratchSpace


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base check and the cutoffs calibrated on ``labels``.

    Null and empty texts are dropped. Duplicate rows are not deduplicated.
    """
    keyed_df = docs.select(
        struct("*").alias("row"), struct(text_key(), "lang").alias("key")
    )
    metrics_df = quality.add_quality_metrics(
        keyed_df.select("key", "row.doc_id", "row.text", "row.lang")
    )
    stored_metrics_df = ScratchSpace(spark).store(metrics_df.drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        stored_metrics_df, read_table(spark, sf_dir, "labels")
    )
    passing_keys_df = (
        quality.apply_cutoffs(stored_metrics_df, cutoffs)
        .filter("kept")
        .select("key")
        .distinct()
    )
    return keyed_df.join(passing_keys_df, "key", "semi").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop the documents whose lines were all removed.

    Null and empty texts have no lines to remove and are retained.
    """
    deduped_df = line_dedup.drop_similar_lines(_pack_passthrough_columns(docs))
    all_lines_removed = (col("n_lines") > 0) & (
        col("n_removed_lines") == col("n_lines")
    )
    return _restore_passthrough_columns(
        deduped_df.filter(~all_lines_removed), changed=col("n_removed_lines") > 0
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies, and a repeated row once.

    Null and empty texts are copies of nothing and stay.
    """
    return chosen_path.drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap ``benchmark`` and drop documents that mostly consist of them.

    Null and empty texts are retained, and duplicate rows all get the same result.
    """
    overlaps_df = decontamination.find_overlaps(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(
        decontamination.remove_overlaps(overlaps_df), changed=col("n_hit") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, their checksum, its sequence and offset.

    A null or empty text becomes a single end token. Use ``packing.assemble_sequences`` to build
    full sequences from the result.
    """
    packed_df = packing.pack(tokenization.tokenize_and_chunk(docs))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and a ``row`` struct of all columns, with ``text`` blanked.

    Nesting the original columns prevents operator output columns from overwriting them.
    """
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", passthrough.alias("row"))


def _restore_passthrough_columns(
    df: DataFrame, changed: Column | None = None
) -> DataFrame:
    overrides = {"text": col("text")}
    if changed is not None and "n_chars" in df.schema["row"].dataType.names:
        overrides["n_chars"] = when(changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(df, overrides)
