"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from demandloom.llm import line_dedup, queries
from demandloom.llm.line_dedup import LineSimilarityConfig
from tests.llm.corpus import (
    TextGenerator,
    components,
    documents,
    jaccard,
    rank,
    read_table_rows,
    split_words,
)


def brute_force_line_dedup(rows, config):
    shingle_size = config.shingle_chars
    first_occurrence = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for line_number, line in enumerate((text or "").split("\n")):
            first_occurrence.setdefault(line, (rank(doc_id), line_number))
    shingles = {
        line: {
            line[i : i + shingle_size]
            for i in range(max(len(line) - shingle_size + 1, 1))
        }
        for line in first_occurrence
        if split_words(line)
    }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard(shingles[a], shingles[b]) >= config.threshold
    ]
    canonical_positions = {
        min(map(first_occurrence.get, cluster))
        for cluster in components(shingles, edges).values()
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for n, line in enumerate(lines)
            if line not in shingles or (rank(doc_id), n) in canonical_positions
        ]
        n_nonblank_lines = sum(line in shingles for line in lines)
        yield doc_id, text and "\n".join(retained_lines), n_nonblank_lines, len(
            lines
        ) - len(retained_lines)


def corpus():
    generator = TextGenerator(2)
    original = generator.text(60)
    passage = generator.text(50)
    edit_chain = [generator.text(70)]
    for _ in range(5):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    lines = [
        *(generator.edited(original, generator.randint(1, 4)) for _ in range(40)),
        *(f"{generator.text(generator.randint(1, 25))} {passage}" for _ in range(25)),
        *edit_chain,
        *(generator.text(generator.randint(1, 30), "east") for _ in range(30)),
        *["short", "short!", "All rights reserved 🙂"] * 4,
    ]
    generator.shuffle(lines)
    long_line = generator.text(6000, "south")
    return [
        *(
            (start, "\n".join(lines[start : start + 5]))
            for start in range(0, len(lines), 5)
        ),
        (200, None),
        (201, ""),
        (202, "own line\n\n \t\nown line\n"),
        (203, "a repeated row\nshort"),
        (203, "a repeated row\nshort"),
        (204, long_line),
        (None, f"{long_line} more\nno id"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [LineSimilarityConfig(), LineSimilarityConfig(crowded=2)],
    ids=["direct", "prefix filter"],
)
def test_keeps_first_line_of_each_near_duplicate_cluster(spark, similarity):
    rows = corpus()
    docs = documents(spark, rows, "kept", "row", "key", "n_lines", "a.b")
    deduplicated = line_dedup.drop_similar_lines(docs, similarity).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in deduplicated
    )
    assert actual == Counter(brute_force_line_dedup(rows, similarity))
    assert {(row.kept, row.row, row.key, row["a.b"]) for row in deduplicated} == {
        ("kept", "row", "key", "a.b")
    }


def test_lsh_has_high_recall_at_threshold_without_python_udfs(spark):
    generator = TextGenerator(3)
    config = LineSimilarityConfig()
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x5000)]
    # 160 shared shingles plus 20 unique to each line give a Jaccard similarity of exactly 0.8.
    prefixes = ["".join(generator.choices(alphabet, k=167)) for _ in range(1000)]
    lines = [
        (n, prefix + "".join(generator.choices(alphabet, k=20)))
        for n, prefix in [*enumerate(prefixes)] * 2
    ]
    buckets_df = line_dedup._compute_lsh_buckets(
        documents(spark, lines).toDF("line_id", "line"), config
    )
    bucket_counts = Counter(map(tuple, buckets_df.collect()))
    assert (
        len({pair_id for (pair_id, _), count in bucket_counts.items() if count > 1})
        >= 990
    )
    assert "Python" not in buckets_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("shared", "turns"), [(4, 1), (8, 1), (12, 1), (40, 1), (4, 50)]
)
def test_lsh_has_high_recall_for_lines_with_few_shingles(spark, shared, turns):
    generator, lines = TextGenerator(7), []
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x5000)]
    for pair_id in range(3000):
        # A periodic string has one distinct shingle per character in its period. Adding 25% more
        # gives a Jaccard similarity of exactly 0.8.
        chars = "".join(generator.sample(alphabet, shared + shared // 4))
        line = (chars[:shared] * (turns + 2))[: shared * turns + 7]
        lines += [(pair_id, line), (pair_id, line + chars[shared:])]
    lines_df = documents(spark, lines).toDF("line_id", "line")
    bucket_counts_df = (
        line_dedup._compute_lsh_buckets(lines_df, LineSimilarityConfig())
        .groupBy("line_id", "bucket")
        .count()
    )
    assert (
        bucket_counts_df.filter("count > 1").select("line_id").distinct().count()
        >= 0.996 * 3000
    )


def test_bands_take_next_distinct_hashes_after_origin_with_single_sort(spark):
    generator = TextGenerator(5)
    config = LineSimilarityConfig()
    texts = [
        "a",
        "ab" * 90,
        *(generator.text(n) * repeats for n in (2, 9, 60) for repeats in (1, 2, 30)),
    ]
    lines_df = documents(spark, list(enumerate(texts))).toDF("line_id", "line")
    hashes_col = line_dedup._hash_shingles("line", config, "UTF-16LE", F.hash)
    sketches = []
    for line_id, hashes in lines_df.select("line_id", hashes_col).collect():
        for band in range(config.bands):
            origin = band * 2**32 // config.bands - 2**31
            hash_ring = sorted(set(hashes), key=lambda value: (value - origin) % 2**32)
            sketches.append((line_id, band, hash_ring[: config.band_size]))
    expected_df = spark.createDataFrame(
        sketches, "line_id long, band int, sketch array<int>"
    )
    expected_df = expected_df.select("line_id", xxhash64("band", "sketch"))
    buckets_df = line_dedup._compute_lsh_buckets(lines_df, config)
    assert set(map(tuple, expected_df.collect())) <= set(
        map(tuple, buckets_df.collect())
    )
    assert (
        buckets_df._jdf.queryExecution().optimizedPlan().toString().count("sort_array")
        == 1
    )


def test_verifies_pair_at_threshold_with_single_set_operation(spark):
    rows = [(1, "abcdefghijk", 4), (2, "abcdefghijkl", 5), (3, "abcdefghijklm", 6)]
    lines_df = spark.createDataFrame(rows, "line_id long, line string, size int")
    candidates_df = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    verified_df = line_dedup._verify_pairs(
        candidates_df, lines_df, LineSimilarityConfig()
    )
    assert [sorted(pair) for pair in verified_df.collect()] == [[1, 2]]
    plan = verified_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_union") + plan.count("array_intersect") == 1


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_similar_lines(documents(spark, [])).count() == 0


def test_job_matches_brute_force_dedup(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    actual = queries.fuzzy_line_dedup(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_line_dedup(rows, LineSimilarityConfig())
    )
