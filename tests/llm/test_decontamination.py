"""Test the suffix automaton and benchmark decontamination against brute-force n-gram lookup."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from demandloom.literals import create_local_df
from demandloom.llm import decontamination, queries
from demandloom.llm.batches import IS_ALPHANUMERIC, split_words
from demandloom.llm.suffix_automaton import SuffixAutomaton
from demandloom.llm.window_routes import ShardRoutingIndex, hash_windows
from tests.llm.corpus import TextGenerator, documents, lower_ascii, read_table_rows

ITEMS_SCHEMA = "item_id long, text string"


def occurrences(items, words, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_words in items:
        for start in range(max(len(item_words) - window, 0) + 1 if item_words else 0):
            item_ids_by_ngram[tuple(item_words[start : start + window])].add(item_id)
    return {
        (start, end, item_id)
        for start in range(len(words))
        for end in range(start + 1, min(start + window, len(words)) + 1)
        for item_id in item_ids_by_ngram.get(tuple(words[start:end]), ())
    }


def brute_force_contamination(items, text):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    matches = occurrences(
        [(item_id, tokenize(item_text)) for item_id, item_text in items],
        tokenize(text),
        10,
    )
    matched_positions = {pos for start, end, _ in matches for pos in range(start, end)}
    return (
        len(tokenize(text)),
        len(matched_positions),
        sorted({str(item_id) for *_, item_id in matches if item_id is not None}),
    )


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@settings(deadline=None, max_examples=500)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_windows(items, words, window):
    automaton = SuffixAutomaton.of(list(enumerate(items)), window)
    substrings = {
        tuple(item[a:b]) for item in items for a in range(12) for b in range(13)
    } | {()}
    expected_lengths = [
        max(n for n in range(end + 1) if tuple(words[end - n : end]) in substrings)
        for end in range(1, len(words) + 1)
    ]
    assert [length for _, length in automaton.stream(words)] == expected_lengths
    matches = {
        (a, b, item_id)
        for a, b, item_ids in automaton.occurrences(words)
        for item_id in item_ids
    }
    assert matches == occurrences(enumerate(items), words, window)
    reloaded = SuffixAutomaton.from_arrays(automaton.to_arrays())
    assert list(reloaded.occurrences(words)) == list(automaton.occurrences(words))


TEXTS = st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=3), TEXTS, st.integers(1, 5))
def test_each_shard_receives_exactly_the_words_in_matching_windows(
    shards, texts, window
):
    def to_words(sequences):
        encoded_texts = [
            " ".join(map(str, sequence)).encode() for sequence in sequences
        ]
        return split_words(pa.array(encoded_texts, pa.binary()), IS_ALPHANUMERIC)

    words = to_words(texts)
    spans_by_shard = ShardRoutingIndex(
        [hash_windows(to_words(items), window) for items in shards]
    ).stretches(words)
    for shard, items in enumerate(shards):
        spans = [
            set(range(start, start + n))
            for start, n in zip(*spans_by_shard.get(shard, ()))
        ]
        matches = [
            set(range(offset + start, offset + end))
            for offset, text in zip(words.bounds, texts)
            for start, end, _ in occurrences(enumerate(items), text, window)
        ]
        assert set().union(*spans) == set().union(*matches)
        assert all(any(match <= span for span in spans) for match in matches)
        assert not any(
            {boundary - 1, boundary} <= span
            for span in spans
            for boundary in words.bounds
        )


@pytest.mark.parametrize(
    "sizes",
    [[1 << 20], [200], [60, 1]],
    ids=["one automaton", "several", "several passes"],
)
def test_overlaps_match_brute_force(spark, sizes):
    generator = TextGenerator(18)
    question = generator.words(25)
    other_text = generator.text(12, "east")
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:15])),
        (3, "Tiny, item!"),
        (4, None),
    ]
    items += [(5, "?!"), (None, other_text), (3, "Tiny, item!")]
    texts = [
        None,
        "",
        " ".join(question[:9]),
        "-".join(question[:10]).upper(),
        "a TINY item",
        other_text,
    ]
    texts += [
        "a TINY item",
        f"{generator.text(20_000, 'south')} {', '.join(question[3:20])}",
        "tiny",
    ]
    docs = documents(spark, [(None, text) for text in texts], "found", "spans")
    actual = decontamination.find_overlaps(
        docs, create_local_df(spark, items, ITEMS_SCHEMA), 10, *sizes
    ).collect()
    assert Counter(
        (row.text, row.n_words, row.n_hit, *row.item_ids) for row in actual
    ) == Counter(
        (text, n_words, n_hit, *item_ids)
        for text in texts
        for n_words, n_hit, item_ids in [brute_force_contamination(items, text)]
    )


@pytest.mark.parametrize("held", [1, 1 << 20], ids=["batch by batch", "gathered"])
def test_sharded_automata_are_built_on_executors_and_match_in_one_pass(
    spark, with_settings, tmp_path, monkeypatch, held
):
    items = [(n, f"question number {n}") for n in range(12)]
    texts = [(n, f"see {text} and {items[n - 1][1]}") for n, text in items]
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    build_matcher = decontamination._matcher

    def build_matcher_on_executor(*args):
        assert TaskContext.get()
        return build_matcher(*args)

    monkeypatch.setattr(decontamination, "_matcher", build_matcher_on_executor)
    monkeypatch.setattr(decontamination, "_BYTES_PER_LOADING", held, raising=False)
    overlaps_df = decontamination.find_overlaps(
        docs, create_local_df(spark, items, ITEMS_SCHEMA), 10, 50
    )
    assert set(overlaps_df.inputFiles()) == set(docs.inputFiles())
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert {
            row.doc_id: (row.n_hit, set(row.item_ids)) for row in overlaps_df.collect()
        } == {n: (6, {str(n), str((n - 1) % 12)}) for n in range(12)}


def test_removes_overlapping_spans_and_drops_mostly_contaminated_documents(spark):
    texts = [
        "Öne two (tiny item) three four tiny-item five.",
        "A tiny item",
        "clean",
        "",
        None,
    ]
    texts.append("exactly half tiny item")
    items_df = create_local_df(spark, [(1, "tiny item")], ITEMS_SCHEMA)
    overlaps_df = decontamination.find_overlaps(
        documents(spark, list(enumerate(texts))), items_df
    )
    cleaned = dict(
        decontamination.remove_overlaps(overlaps_df).select("doc_id", "text").collect()
    )
    assert cleaned.pop(5) == "exactly half \n"
    assert cleaned == {
        0: "Öne two (\n) three four \n five.",
        2: "clean",
        3: "",
        4: None,
    }


def test_handles_empty_benchmark_and_empty_documents(spark):
    empty_items_df = create_local_df(spark, [], ITEMS_SCHEMA)
    assert (
        decontamination.find_overlaps(documents(spark, [(1, "a b")]), empty_items_df)
        .first()
        .n_hit
        == 0
    )
    assert (
        decontamination.find_overlaps(documents(spark, []), empty_items_df).count() == 0
    )


def test_job_finds_injected_benchmark_passages(spark, small_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(small_dir, "benchmark")
    ]
    expected = {}
    for row in read_table_rows(small_dir, "documents"):
        n_words, n_hit, item_ids = brute_force_contamination(items, row["text"])
        item_ids_hash = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[row["doc_id"]] = (
            n_words,
            n_hit,
            len(item_ids),
            item_ids_hash,
            n_hit > 0,
        )
    actual = queries.benchmark_overlaps(spark, small_dir).collect()
    assert {row.doc_id: row[1:6] for row in actual} == expected
