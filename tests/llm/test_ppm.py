"""Test PPM and unigram scores against pure-Python reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from demandloom.llm import ppm, queries, unigrams
from demandloom.llm.ppm import PpmConfig
from tests.llm.corpus import (
    TextGenerator,
    documents,
    lower_ascii,
    rank,
    read_table_rows,
    split_words,
)

END_SYMBOL = 256


class ReferencePpm:
    """Reference PPM model that traverses a dictionary-based trie one symbol at a time."""

    def __init__(self, texts, model):
        self.model = model
        self.trie = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(model.order + 1):
                self.trie[context[start:]][symbol] += 1
                if self.trie[context[start:]][symbol] > 1:
                    break

    def steps(self, text):
        order = self.model.order
        text = lower_ascii(text) if self.model.lower_case else text or ""
        symbols = (END_SYMBOL,) * order + (*text.encode(), END_SYMBOL)
        return [
            (symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(len(context) + 1):
            counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            total, n_distinct = sum(counts.values()), len(counts)
            if self.model.escape == "C":
                symbol_probs = {s: n / (total + n_distinct) for s, n in counts.items()}
            else:
                symbol_probs = {s: (2 * n - 1) / (2 * total) for s, n in counts.items()}
            if symbol in symbol_probs:
                return escape_prob * symbol_probs[symbol]
            escape_prob *= 1 - sum(symbol_probs.values())
            excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def reference_unigram_score(training_texts, text):
    counts = Counter(
        token
        for doc in training_texts
        for token in [*split_words(lower_ascii(doc)), None]
    )
    tokens = [*split_words(lower_ascii(text)), None]
    total = counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


TEXT_GENERATOR = TextGenerator(1)
DOCUMENT_ROWS = [
    *((doc_id, TEXT_GENERATOR.text(40)) for doc_id in range(8)),
    (8, "Twice THE same\trow É"),
    (8, "Twice THE same\trow É"),
    (9, None),
    (20, ""),
    (21, TEXT_GENERATOR.text(3000)),
    (22, TEXT_GENERATOR.text(20, "east") + " 🙂\x00"),
    (None, "twice the Same é"),
]
TRAINING_TEXTS = [text for doc_id, text in DOCUMENT_ROWS if rank(doc_id) < 10]


def collect_sorted_by_doc_id(scores_df):
    return scores_df.orderBy(asc_nulls_last("doc_id")).collect()


@pytest.mark.parametrize("escape", ["C", "D"])
def test_reference_probabilities_sum_to_one_in_seen_and_unseen_contexts(escape):
    reference = ReferencePpm(TRAINING_TEXTS, PpmConfig(2, escape))
    for context in (tuple(b"ka"), tuple(b"?a"), tuple(b"??"), (END_SYMBOL, END_SYMBOL)):
        assert sum(
            reference.probability(context, s) for s in range(257)
        ) == pytest.approx(1)


def test_scores_match_reference_when_most_edges_are_not_broadcast(spark):
    config = PpmConfig(order=3)
    docs = documents(spark, DOCUMENT_ROWS, "score", "key", "learn")
    scores = collect_sorted_by_doc_id(
        ppm.score(docs, col("doc_id") < 10, model=config, broadcast_edges=40)
    )
    expected = [
        ReferencePpm(TRAINING_TEXTS, config).score(text) for _, text in DOCUMENT_ROWS
    ]
    assert [row.score for row in scores] == pytest.approx(expected)
    assert [row.n_bytes for row in scores] == [
        len((text or "").encode()) for _, text in DOCUMENT_ROWS
    ]


def test_pretrained_model_scores_unseen_documents(spark):
    config = PpmConfig(order=2, escape="C", lower_case=False)
    counts = ppm.train(documents(spark, DOCUMENT_ROWS).filter("doc_id < 10"), config)
    scores = collect_sorted_by_doc_id(
        ppm.score(documents(spark, DOCUMENT_ROWS[-4:]), pretrained=counts, model=config)
    )
    expected = [
        ReferencePpm(TRAINING_TEXTS, config).score(text)
        for _, text in DOCUMENT_ROWS[-4:]
    ]
    assert [row.score for row in scores] == pytest.approx(expected)


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    (row,) = ppm.score(
        documents(spark, [(1, "abc")]), model=PpmConfig(order=1)
    ).collect()
    assert row.bits_per_symbol == pytest.approx(math.log2(257))
    assert ppm.score(documents(spark, []), model=PpmConfig(order=1)).count() == 0
    assert unigrams.score(documents(spark, []), lit(True)).count() == 0


def test_unigram_scores_are_independent_of_broadcast_limit(spark):
    scores = collect_sorted_by_doc_id(
        unigrams.score(documents(spark, DOCUMENT_ROWS), col("doc_id") < 10, 8)
    )
    assert [row[2:] for row in scores] == [
        reference_unigram_score(TRAINING_TEXTS, text) for _, text in DOCUMENT_ROWS
    ]


def test_unigram_score_matches_hand_computed_value(spark):
    # The training tokens are a, a, b and the end-of-text token: four in total, three distinct.
    docs = documents(spark, [(0, "a A b"), (1, "a c")])
    _, held_out_row = collect_sorted_by_doc_id(unigrams.score(docs, col("doc_id") == 0))
    assert held_out_row[2:] == (
        3,
        2,
        4,
        pytest.approx(math.log10(3 / 8 * 1 / 8 * 2 / 8)),
    )


def test_job_holds_out_one_seventh_and_matches_reference_scores(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    reference = ReferencePpm(training_texts, PpmConfig())
    scores = collect_sorted_by_doc_id(queries.ppm_scores(spark, small_dir))
    assert [row[:2] for row in scores] == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(texts)
    ]
    for row in scores[:15]:
        assert row[2:6] == reference_unigram_score(training_texts, texts[row.doc_id])
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]))
