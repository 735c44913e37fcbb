"""The corpus jobs, each a function of a session and the folder that holds the tables.

The folder has ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as
``<name>.parquet``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sha2,
    when,
)

from demandloom.llm import (
    alignment,
    chosen_path,
    decontamination,
    language_id,
    line_dedup,
    matched_packing,
    packing,
    ppm,
    quality,
    repeated_spans,
    tokenization,
    unigrams,
    warc,
    whitening,
    wrappers,
)
from demandloom.llm.columns import is_in_fold, utf8_bytes
from demandloom.llm.scratch import ScratchSpace
from demandloom.session import get_shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word unigram model.

    Both models are trained on six of seven folds, so the held-out fold measures their performance
    on unseen text.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(7, 2)
    byte_scores = ppm.score(docs, ~is_held_out).drop("doc_id").dropDuplicates(["key"])
    scores = unigrams.score(docs, ~is_held_out).join(byte_scores, "key")
    unigram_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    metric_cols = [*unigram_cols, "score", "bits_per_symbol"]
    return scores.select("doc_id", is_held_out.alias("held_out"), *metric_cols)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_similar_lines(docs)


def wrapper_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    return wrappers.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars", "host"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and summarize the result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = length(utf8_bytes()).cast("long")
    return repeated_spans.remove_repeated_spans(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed_spans",
    )


def crf_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(5, 0)
    model = language_id.train(docs.filter(~is_held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token training sequence."""
    chunks = tokenization.tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply its language's certified cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics = ScratchSpace(spark).store(quality.add_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    decision_cols = ["base_failed", "kept", "failed_rules", "certificate"]
    return quality.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *metric_cols, *decision_cols
    )


def zstandard_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back to index them.

    ``output_dir`` must be a new directory. It defaults to a subdirectory of the shared directory.
    """
    archive_dir = output_dir or f"{get_shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    raw_records = warc.read_archives(
        spark, archive_dir, max_record_bytes=warc.MAX_VALUE_BYTES
    )
    records = ScratchSpace(spark).store(raw_records.drop("headers", "payload"))
    content_cols = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.resolve_revisits(records).select(
        "page_id", *content_cols, "url", "problem"
    )


def chosen_path_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return chosen_path.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "n_links")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, items and byte spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def large_item_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents tightly into 1,024-token sequences, splitting only longer documents."""
    chunks = matched_packing.chunk_from_end(read_table(spark, data_dir, "documents"))
    return matched_packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def cholesky_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 16 whitened components, with one row per component.

    Vectors are first quantized to an integer grid, so duplicates match exactly and count once in
    the fit.
    """
    scratch = ScratchSpace(spark)
    quantized = whitening.quantize("embedding", steps=64, origin=1_000_000).alias(
        "embedding"
    )
    vectors = scratch.store(
        read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    )
    distinct_vectors = scratch.store(vectors.select("embedding").distinct())
    model = whitening.fit(distinct_vectors, components=16)
    error = whitening.identity_error(distinct_vectors, model)
    scratch.release(distinct_vectors)

    deviation = whitening.squared_distance("embedding", model.centre).alias("deviation")
    whitened = whitening.whiten(vectors, model).select("vec_id", deviation, "whitened")
    coordinates = posexplode("whitened").alias("index", "whitened")
    return whitened.select("vec_id", "deviation", coordinates).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained()).cast("array<double>"), "index").alias("explained"),
        lit(error).alias("identity_error"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across the two tokenizers and report link frequencies."""
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"), alignment.SAME_END
    )
    groups = col("groups")
    sizes = {
        "n_a": F.size("a_ids"),
        "n_b": F.size("b_ids"),
        "n_groups": octet_length(groups) - octet_length(replace(groups, lit("|"))),
        "n_links": F.size("link_a"),
    }
    summaries = aligned.select(
        "doc_id",
        *(size.cast("long").alias(name) for name, size in sizes.items()),
        when(groups == "", "").otherwise(sha2(groups, 256)).alias("groups_sha256"),
        "link_a_ids",
        "link_b_ids",
    )
    with_support = alignment.add_link_support(summaries)
    return with_support.select("doc_id", *sizes, "n_best", "count_sum", "groups_sha256")
