"""Test the CRF against brute force, and language ID on held-out and code-switched text."""

import zlib
from itertools import product

import numpy as np
import pytest

from demandloom.literals import create_local_df
from demandloom.llm import crf, language_id, queries
from tests.llm.corpus import SYLLABLES, TextGenerator, documents, read_table_rows


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(7)
    bounds = np.array([0, 2, 2, 7, 8])
    emissions = rng.random((8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for positions in filter(len, map(np.arange, bounds[:-1], bounds[1:])):
        paths = [np.array(path) for path in product(range(3), repeat=len(positions))]
        weights = [
            emissions[positions, p].prod() * np.exp(transitions[p[:-1], p[1:]].sum())
            for p in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[positions, path] += weight / sum(weights)
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / sum(weights))
    actual = crf.forward_backward(emissions, bounds, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_fit_converges_to_stationary_point_of_brute_force_likelihood():
    words = np.array([0, 1, 2, 0, 2, 1, 1])
    labels = np.array([0, 1, 1, 0, 0, 1, 0])
    bounds = np.array([0, 3, 7])
    feature_ids = np.random.default_rng(2).integers(1, 5, (crf._MAX_NGRAM_LENGTH, 3))
    features = crf.Features(numbers=feature_ids, bounds=np.arange(4))

    def objective(params):
        emissions = params[:10].reshape(5, 2)[feature_ids].sum(axis=0)
        transitions = params[10:].reshape(2, 2)
        total = -(params**2).sum() / 2
        for positions in map(np.arange, bounds[:-1], bounds[1:]):
            paths = np.array(
                [labels[positions], *product(range(2), repeat=len(positions))]
            )
            path_scores = emissions[words[positions], paths].sum(1) + transitions[
                paths[:, :-1], paths[:, 1:]
            ].sum(1)
            total += path_scores[0] - np.logaddexp.reduce(path_scores[1:])
        return total

    fitted = crf.fit(features, words, labels, bounds, (5, 2), rounds=1000)
    optimum = np.concatenate([weights.ravel() for weights in fitted], dtype=float)
    gradient = [
        (objective(optimum + step) - objective(optimum - step)) / 2e-4
        for step in np.eye(14) / 1e4
    ]
    assert np.abs(optimum).max() > 0.1 and np.abs(gradient).max() < 1e-3


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(8)
    rows = [
        (generator.text(60, language), language)
        for language in SYLLABLES
        for _ in range(25)
    ]
    ignored_rows = [(None, "north"), ("12 34", "digits"), (generator.text(60), None)]
    return language_id.train(
        create_local_df(spark, rows + ignored_rows, "text string, lang string")
    )


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    generator = TextGenerator(9)
    segments = [
        (generator.text(size, lang), lang)
        for size, lang in [(8, "south"), (20, "north"), (5, "east")]
    ]
    text = ", ".join(segment for segment, _ in segments)
    (row,) = language_id.identify_languages(
        documents(spark, [(1, text)]), model
    ).collect()
    assert [
        (text.encode()[start:end].decode(), lang) for start, end, lang in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("north", pytest.approx(20 / 33, abs=0.03))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_identify_languages_handles_edge_cases(spark, model):
    generator = TextGenerator(10)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 — 🙂 !", "und"),
        ("ШИЖО", "east"),
        ("ШИЖО", "east"),
    ]
    cases.append((generator.text(30_000, "south"), "south"))
    docs = documents(
        spark, [(None, text) for text, _ in cases], "score", "lang", "predicted"
    )
    predictions = language_id.identify_languages(docs, model).collect()
    assert [(row.text, row.lang_pred) for row in predictions] == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert language_id.identify_languages(documents(spark, []), model).count() == 0


def test_language_ties_are_broken_alphabetically(spark, model):
    uniform_model = model._replace(
        feature_weights=0 * model.feature_weights, transitions=0 * model.transitions
    )
    (row,) = language_id.identify_languages(
        documents(spark, [(1, "any words")]), uniform_model
    ).collect()
    assert (row.lang_pred, row.score) == (min(SYLLABLES), pytest.approx(1 / 3))


def test_learns_language_from_duplicates_of_one_text(spark):
    generator = TextGenerator(11)
    rows = [(generator.text(40, language), language) for language in SYLLABLES] * 300
    trained_model = language_id.train(
        create_local_df(spark, rows, "text string, lang string"), 3
    )
    docs = documents(
        spark, [(0, generator.text(20, language)) for language in SYLLABLES]
    )
    assert [
        row.lang_pred
        for row in language_id.identify_languages(docs, trained_model).collect()
    ] == [*SYLLABLES]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language_id.train(
        create_local_df(spark, [], "text string, lang string")
    )
    (row,) = language_id.identify_languages(
        documents(spark, [(1, "kaka")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_dir, "documents")
    }
    predictions = queries.crf_language_id(spark, small_dir).collect()
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels}
    assert sorted(row[:2] for row in predictions) == sorted(held_out.items())
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )
