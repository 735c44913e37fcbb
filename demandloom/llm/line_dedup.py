"""Exact and near-duplicate line removal, implemented entirely in Spark SQL.

Exact duplicates are removed first. MinHash LSH then buckets similar lines, each candidate pair is
verified by its exact Jaccard similarity, and one line is kept per connected component.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    encode,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from demandloom.functions.arrays import evaluate_once
from demandloom.llm.columns import WORD_PATTERN, text_key, unpack_rows
from demandloom.llm.groups import connected_components, add_group_aggregates
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import salted_join

_BYTES_PER_CHAR = {"UTF-16LE": 2, "UTF-32": 4}
_LINES_PER_TILE = 4096


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines with Jaccard similarity ``s`` collide in at least one band with probability
    ``1 - (1 - s**band_size)**bands``, which is 0.998 at the threshold by default. This is a lower
    bound for short lines and a close estimate for long ones. Buckets with more than ``crowded``
    lines use prefix filtering instead of all-pairs comparison, with no loss of recall.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 12
    band_size: int = 4
    crowded: int = 32


def drop_similar_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first of each cluster of similar lines.

    Lines are split on line feeds and ordered by document, then by line number. Adds ``n_lines``
    (non-blank lines before deduplication) and ``n_removed_lines``, replacing existing columns with
    those names. All other columns pass through.

    Blank lines are always kept, so null and empty texts are unchanged. Lines shorter than a
    shingle only match exact duplicates, and long lines are never truncated for comparison. Rows
    with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    scratch = ScratchSpace(docs.sparkSession)
    lines = scratch.store_with_ids(_distinct_lines(docs), "line_id")
    clustered = scratch.store(_cluster_lines(lines, config, scratch))
    singletons = lines.join(clustered.hint("shuffle_hash"), "line_id", "anti").select(
        "first"
    )
    first_occurrences = singletons.union(
        clustered.groupBy("component").agg(F.min("first")).drop("component")
    )
    by_document = first_occurrences.select("first.*").repartition("key").groupBy("key")
    kept_lines = scratch.store(by_document.agg(collect_list("number").alias("kept")))
    scratch.keep_only(kept_lines)
    return _rebuild_from_kept_lines(docs, kept_lines)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its ``first`` position and count, ``copies``."""
    keyed = docs.select(text_key().alias("key"), "text")
    lines = keyed.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    first = F.min(struct("key", "number")).alias("first")
    copies = count("*").alias("copies")
    return lines.filter(~_is_blank(col("line"))).groupBy("line").agg(first, copies)


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank. Testing the first character usually avoids the regex."""
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(WORD_PATTERN)


def _rebuild_from_kept_lines(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    rows = docs.select(struct("*").alias("row"), text_key().alias("key"))
    rows = rows.join(kept_lines, "key", "left").withColumns(
        {"lines": split("row.text", "\n"), "kept": coalesce("kept", array())}
    )
    blank_indices = transform("lines", lambda line, i: when(_is_blank(line), i))
    rows = rows.withColumn("blank", array_compact(blank_indices))
    output_lines = transform(
        sort_array(concat("kept", "blank")), lambda i: col("lines")[i]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("long")
    output_columns = {
        "text": array_join(output_lines, "\n"),
        "n_lines": n_lines,
        "n_removed_lines": n_lines - F.size("kept"),
    }
    return unpack_rows(rows, output_columns)


def _cluster_lines(
    lines: DataFrame, config: LineSimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``component`` and ``first`` position of each ``line_id`` that shares a bucket.

    Comparing each line with its bucket's two pivots links most lines in linear time, forming
    initial clusters (``star``). Only pairs from different initial clusters are searched further.
    """
    candidates = _lines_in_shared_buckets(lines, config, scratch)
    members = scratch.store(_bucket_members(candidates))
    texts = candidates.select("line_id", "line", "size")
    pivot_pairs = members.select("line_id", "size", explode("pivots").alias("pivot"))
    pivot_pairs = pivot_pairs.filter(
        _passes_size_filter(col("size"), col("pivot.size"), config)
    )
    pivot_edges = _verify_pairs(
        pivot_pairs.select("line_id", "pivot.line_id"), texts, config
    )
    clusters = connected_components(pivot_edges, scratch).toDF("line_id", "star")
    clusters = candidates.select("line_id", "first").join(clusters, "line_id", "left")
    clusters = scratch.store(clusters.withColumn("star", coalesce("star", "line_id")))

    non_pivots = members.filter(~array_contains("pivots.line_id", col("line_id")))
    non_pivots = scratch.store(
        non_pivots.drop("pivots").join(clusters.drop("first"), "line_id")
    )
    is_large_bucket = col("bucket_size") > config.crowded
    pairs = _pairs_in_small_buckets(non_pivots.filter(~is_large_bucket), config).union(
        _pairs_in_large_buckets(
            non_pivots.filter(is_large_bucket), texts, config, scratch
        )
    )
    cluster_edges = _verify_pairs(
        pairs, texts.join(clusters, "line_id"), config, node="star"
    )
    merged = connected_components(cluster_edges, scratch).toDF("star", "component")
    components = salted_join(clusters, merged, ["star"], "line_id", "left")
    return components.select(
        "line_id", "first", coalesce("component", "star").alias("component")
    )


def _hash_shingles(
    line: Column | str,
    config: LineSimilarityConfig,
    charset: str = "UTF-32",
    hash_fn=xxhash64,
) -> Column:
    """Return the hashes of a line's character shingles, including duplicates."""
    char_bytes = _BYTES_PER_CHAR[charset]
    shingle_bytes = char_bytes * config.shingle_chars

    def hash_encoded(encoded: Column) -> Column:
        last_start = greatest(length(encoded) - (shingle_bytes - 1), lit(1))
        starts = sequence(lit(1), last_start, lit(char_bytes))
        return transform(
            starts, lambda start: hash_fn(substring(encoded, start, shingle_bytes))
        )

    # A fixed-width encoding lets substring seek to each shingle without scanning from the start.
    return evaluate_once(encode(make_valid_utf8(line), charset), hash_encoded)


def _compute_lsh_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute each line's LSH ``bucket`` in each band from its UTF-16 character shingles.

    A band is a bottom-k MinHash sketch: the first ``band_size`` shingle hashes after the band's
    origin on the hash ring. Shingles are therefore hashed and sorted only once for all bands.
    Bands overlap when a line has too few distinct shingles, so such lines get a second,
    independent bucket per band. They keep the first so they can still collide with longer lines.
    """
    points = [band * 2**32 // config.bands - 2**31 for band in range(config.bands)]
    origins = lit(points)
    ends = lit([*points[1:], 2**31 - 1])
    band_size = config.band_size
    # Sort the origins into the ring as markers. A hash equal to an origin is treated as one too.
    ring = sort_array(
        concat(_hash_shingles("line", config, "UTF-16LE", F.hash), origins)
    )
    bands = lines.select("line_id", ring.alias("circle"))
    bands = bands.withColumn("independent", _short_line_buckets(origins, config))
    bands = bands.select("*", posexplode(origins).alias("band", "origin"))
    bands = bands.withColumn(
        "mark", array_position("circle", col("origin")).cast("int")
    )

    # Fast path: the next hashes are usually distinct and precede the next marker, so no set
    # operation is needed.
    next_hashes = [get("circle", col("mark") + step) for step in range(band_size)]
    adjacent_pairs = pairwise([col("origin"), *next_hashes, get(ends, "band")])
    is_increasing = reduce(and_, (left < right for left, right in adjacent_pairs))
    lookahead = array_except(F.slice("circle", col("mark") + 1, 3 * band_size), origins)
    bands = bands.withColumn(
        "near", when(is_increasing, array(*next_hashes)).otherwise(lookahead)
    )
    # Fall back to the full ring if the lookahead has too few distinct hashes. This only happens
    # for very repetitive lines or where the ring wraps around.
    rotated = concat(F.slice("circle", "mark", F.size("circle")), "circle")
    all_hashes = array_except(rotated, origins)
    band_hashes = when(F.size("near") >= band_size, col("near")).otherwise(all_hashes)
    bucket = xxhash64("band", F.slice(band_hashes, 1, band_size))
    extra_bucket = coalesce(F.slice("independent", col("band") + 1, 1), array())
    return bands.select(
        "line_id", explode(concat(array(bucket), extra_bucket)).alias("bucket")
    )


def _short_line_buckets(origins: Column, config: LineSimilarityConfig) -> Column:
    """Return buckets from independently seeded MinHashes for short lines, and null for others."""
    ring = col("circle")
    min_distinct = config.bands * (config.band_size + 1)

    def compute_buckets(hashes: Column) -> Column:
        def min_hash(band: Column, seed: int) -> Column:
            return array_min(transform(hashes, lambda x: xxhash64(band, lit(seed), x)))

        def hash_band(band: Column) -> Column:
            return xxhash64(*(min_hash(band, seed) for seed in range(config.band_size)))

        return transform(lit(list(range(config.bands))), hash_band)

    # Checking a prefix first rules out most long lines without deduplicating the whole ring.
    prefix_has_too_few = (
        F.size(array_distinct(F.slice(ring, 1, min_distinct))) < min_distinct
    )
    is_short = prefix_has_too_few & (F.size(array_distinct(ring)) < min_distinct)
    return when(is_short, evaluate_once(array_except(ring, origins), compute_buckets))


def _lines_in_shared_buckets(
    lines: DataFrame, config: LineSimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return colliding lines with their shared ``buckets`` and distinct shingle count, ``size``."""
    entries = scratch.store(_compute_lsh_buckets(lines, config))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    line_buckets = entries.join(
        shared_buckets.hint("shuffle_hash"), "bucket", "semi"
    ).groupBy("line_id")
    line_buckets = scratch.store(
        line_buckets.agg(collect_list("bucket").alias("buckets"))
    )
    scratch.release(entries, shared_buckets)
    candidates = lines.join(line_buckets.hint("shuffle_hash"), "line_id")
    size = F.size(array_distinct(_hash_shingles("line", config)))
    return scratch.store(candidates.withColumn("size", size))


def _bucket_members(lines: DataFrame) -> DataFrame:
    """Return one row per line and bucket, with the ``bucket_size`` and the bucket's ``pivots``.

    The pivots are the shortest line, which best approximates a passage common to all the lines,
    and the most frequent line, which best approximates an original they are all variants of.
    """
    entries = lines.withColumn("bucket", explode("buckets"))
    line = struct("line_id", "size")
    shortest = min_by(line, struct("size", "first"))
    most_frequent = min_by(line, struct(-col("copies"), "size", "first"))
    return add_group_aggregates(
        entries.select("bucket", "line_id", "size", "copies", "first"),
        ["bucket"],
        "line_id",
        bucket_size=count("*"),
        pivots=array(shortest, most_frequent),
    ).drop("copies", "first")


def _passes_size_filter(
    size: Column, other_size: Column, config: LineSimilarityConfig
) -> Column:
    return least(size, other_size) / greatest(size, other_size) >= config.threshold


def _pairs_in_small_buckets(
    members: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return candidate pairs that share a small bucket and are not yet linked through a pivot."""
    join_condition = (
        (col("a.bucket") == col("b.bucket"))
        & (col("a.star") < col("b.star"))
        & _passes_size_filter(col("a.size"), col("b.size"), config)
    )
    return (
        members.alias("a")
        .join(members.alias("b"), join_condition)
        .select("a.line_id", "b.line_id")
    )


def _pairs_in_large_buckets(
    members: DataFrame,
    texts: DataFrame,
    config: LineSimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all cross-cluster pairs of lines in large buckets that can reach the threshold.

    Uses prefix and positional filtering (Xiao et al., 2008): similar lines must share one of their
    rarest shingles, early enough for the remaining shingles to provide the required overlap. Lines
    in a shingle's largest cluster are not paired with each other.
    """
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("star") < F.max("star")).alias("mixed")
    )
    unresolved = salted_join(
        members, bucket_flags.filter("mixed"), ["bucket"], "line_id"
    )
    unresolved = scratch.store(unresolved.select("line_id", "star").distinct())
    num_tiles = math.ceil(unresolved.count() / _LINES_PER_TILE)
    if not num_tiles:
        return unresolved
    unresolved = add_group_aggregates(
        unresolved, ["star"], "line_id", star_size=count("*")
    )
    prefixes = _rare_prefixes(
        unresolved.join(texts, "line_id"), config, num_tiles, scratch
    )
    entries = add_group_aggregates(
        scratch.store(_build_posting_lists(prefixes, num_tiles)),
        ["shingle"],
        "tile",
        smallest=F.min(array_min("lines.size")),
        largest_star=F.max(array_max("lines"))["star"],
        tiles=collect_list("tile"),
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap / (size + other_size - overlap) >= config.threshold

    viable_lines = F.filter(
        "lines", lambda x: meets_threshold(x["rest"], x["size"], col("smallest"))
    )
    entries = entries.select("*", inline(viable_lines)).drop("lines")
    outside_largest_cluster = col("star") != col("largest_star")
    probe_tiles = when(outside_largest_cluster, col("tiles"))
    entries = scratch.store(entries.withColumn("tiles", probe_tiles))
    probes = entries.withColumn("tile", explode("tiles"))
    join_condition = (
        (col("a.shingle") == col("b.shingle"))
        & (col("a.tile") == col("b.tile"))
        & ((col("a.star") < col("b.star")) | col("b.tiles").isNull())
        & meets_threshold(least("a.rest", "b.rest"), col("a.size"), col("b.size"))
    )
    return (
        probes.alias("a")
        .join(entries.alias("b"), join_condition)
        .select("a.line_id", "b.line_id")
    )


def _rare_prefixes(
    lines: DataFrame,
    config: LineSimilarityConfig,
    num_tiles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each line's prefix: the rarest of the shingles it shares with other lines.

    ``rest`` is the number of shingles from that one onward, in rarest-first order.
    """
    shingle_sets = lines.withColumn(
        "shingles", array_distinct(_hash_shingles("line", config))
    )
    shingle_sets = scratch.store(
        shingle_sets.withColumn("size", F.size("shingles")).drop("line")
    )
    line_cols = ["star_size", "star", "line_id", "size"]
    postings = _build_posting_lists(
        shingle_sets.select(*line_cols, explode("shingles").alias("shingle")), num_tiles
    )
    frequencies = add_group_aggregates(
        postings, ["shingle"], "tile", uses=F.sum(F.size("lines"))
    )
    shared_shingles = frequencies.filter(col("uses") > 1).select(
        "shingle", "uses", inline("lines")
    )
    by_frequency_desc = Window.partitionBy("line_id").orderBy(desc("uses"), "shingle")
    ranked = shared_shingles.withColumn("rest", row_number().over(by_frequency_desc))
    return ranked.filter(col("rest") / col("size") >= config.threshold).drop("uses")


def _build_posting_lists(entries: DataFrame, num_tiles: int) -> DataFrame:
    """Collect the ``lines`` containing each ``shingle``, split by tile to bound list length."""
    tile = pmod(xxhash64("line_id"), lit(num_tiles)).alias("tile")
    line = struct(*entries.drop("shingle").columns)
    return entries.groupBy("shingle", tile).agg(collect_list(line).alias("lines"))


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: LineSimilarityConfig,
    node: str = "line_id",
) -> DataFrame:
    """Return the ``node`` values of line id pairs whose Jaccard similarity meets the threshold."""
    pairs = (
        pairs.toDF("a", "b").select(least("a", "b"), greatest("a", "b")).toDF("a", "b")
    )
    pairs = pairs.filter(col("a") < col("b")).distinct()
    endpoints = pairs.withColumn("line_id", explode(array("a", "b")))
    endpoints = salted_join(endpoints, texts, ["line_id"], struct("a", "b"))
    pair_texts = endpoints.groupBy("a", "b").agg(
        collect_list(struct(node, "line", "size")).alias("ends")
    )
    left, right = (_hash_shingles(col("ends")[i]["line"], config) for i in (0, 1))
    # Emit the shingles from a generator so the optimizer cannot inline and recompute them per use.
    shingles = pair_texts.select(
        "ends", inline_outer(array(struct(left, right))).alias("one", "other")
    )
    union_size = explode_outer(array(F.size(array_union("one", "other")))).alias(
        "united"
    )
    overlap = col("ends")[0]["size"] + col("ends")[1]["size"] - col("united")
    matches = shingles.select("ends", union_size).filter(
        overlap / col("united") >= config.threshold
    )
    return matches.select(col("ends")[0][node], col("ends")[1][node])
