"""Test quality metrics against a Python reference, and calibrated cutoffs against risk bounds."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from demandloom.literals import create_local_df
from demandloom.llm import quality, queries
from demandloom.llm.quality import RiskPolicy, QualityRule
from tests.llm.corpus import TextGenerator, documents, read_table_rows, split_words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        *word_stats,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark):
    generator = TextGenerator(13)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "a a",
        "a a a a",
        "a b c 🙂#\r\n\n\na b c 🙂#\r\n",
    ]
    texts += [
        "ab c d . a bc d",
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        generator.text(30_000),
    ]
    texts += [
        " ".join(unique_words[:45] + unique_words[:repeats]) for repeats in (15, 16, 16)
    ]
    texts += ["".join(generator.choices("ab \n", k=300)) for _ in range(20)]
    docs = documents(spark, [(None, text) for text in texts], "words", "row", "n_words")
    actual = (
        quality.add_quality_metrics(docs)
        .select("text", "words", "row", *BASE_METRIC_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (t, "words", "row", *compute_reference_metrics(t)) for t in texts
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 19), (1, 21), (3, 90), (25, 700), (170, 4000)]
    cases_df = create_local_df(spark, [*cases, (5, 100), (0, 0)], "k long, n long")
    actual = [
        p
        for (p,) in cases_df.select(
            quality.binomial_cdf(col("k"), col("n"), 0.05)
        ).collect()
    ]
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert actual == pytest.approx([*expected, 1, 1], rel=1e-8)


POLICY = RiskPolicy(rules=[QualityRule("noise", "noise", 0.1)])
METRICS_SCHEMA = "doc_id long, lang string, noise double, base_failed boolean"


@pytest.fixture(scope="module")
def cutoffs(spark):
    """Calibrate cutoffs on a synthetic noise metric.

    Noise in good documents is uniform between zero and the stratum's scale. Bad documents are
    more common, and their noise overlaps that range.
    """
    generator = TextGenerator(14)
    rows = []
    labels = [(None, 1), (0, None), (1, 0), (1, 1)]
    for stratum, scale, size in ("calm", 1, 4000), (None, 10, 4000), ("rare", 1, 40):
        for _ in range(size):
            is_good = generator.random() < 0.3
            noise = scale * (
                generator.random() if is_good else generator.uniform(0.5, 1.5)
            )
            rows.append((len(rows), stratum, noise, False))
            labels.append((rows[-1][0], int(is_good)))
    labels = create_local_df(spark, labels, "doc_id long, quality int")
    return quality.calibrate_cutoffs(
        create_local_df(spark, rows + rows[:9], METRICS_SCHEMA), labels, POLICY
    )


def test_cutoffs_respect_risk_bound_even_when_stricter_cutoffs_reduce_errors(cutoffs):
    by_stratum = {
        row.stratum.value: row for row in cutoffs.filter("NOT stratum.pooled").collect()
    }
    assert set(by_stratum) == {"calm", None}
    for stratum, scale in ("calm", 1), (None, 10):
        assert 0.95 <= by_stratum[stratum].cutoffs[0] / scale < 1.1
        assert by_stratum[stratum].p_value <= 0.05 / 4


def test_selects_median_of_certified_cutoffs_with_fewest_errors(spark):
    generator = TextGenerator(15)
    noise = [
        generator.uniform(0.0, 0.04) if n % 3 else generator.uniform(0.5, 1.0)
        for n in range(600)
    ]
    metrics_df = create_local_df(
        spark, [(n, "x", value, False) for n, value in enumerate(noise)], METRICS_SCHEMA
    )
    labels_df = metrics_df.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    holdout = labels_df.filter("pmod(xxhash64(doc_id), 4) > 0").collect()
    good_noise, bad_noise = (
        [noise[n] for n, label in holdout if label == target] for target in (1, 0)
    )

    errors, n_good = {}, len(good_noise)
    for cutoff in (0.1 * 2 ** (level / 8) for level in range(-16, 49)):
        false_rejections = sum(value > cutoff for value in good_noise)
        p_value = sum(
            math.comb(n_good, k) * 0.05**k * 0.95 ** (n_good - k)
            for k in range(false_rejections + 1)
        )
        if p_value <= 0.05 / 2:
            errors[cutoff] = false_rejections + sum(
                value <= cutoff for value in bad_noise
            )
    best_cutoffs = [
        cutoff for cutoff, count in errors.items() if count == min(errors.values())
    ]
    actual = [
        row.cutoffs[0]
        for row in quality.calibrate_cutoffs(metrics_df, labels_df, POLICY).collect()
    ]
    assert len(best_cutoffs) > 2 and actual == pytest.approx(
        [best_cutoffs[len(best_cutoffs) // 2]] * 2
    )


@pytest.mark.parametrize(
    ("pooling", "small"), [(True, (False, "pool")), (False, (True, "none"))]
)
def test_applies_cutoffs_per_stratum(spark, cutoffs, pooling, small):
    rows = [(1, "calm", 5.0, False), (2, None, 5.0, False), (3, None, 0.0, True)]
    rows.append((4, "rare", 99.0, False))
    policy = RiskPolicy(pool_small_strata=pooling, rules=POLICY.rules)
    result_df = quality.apply_cutoffs(
        create_local_df(spark, rows, METRICS_SCHEMA), cutoffs, policy
    ).orderBy("doc_id")
    expected = [(False, "stratum"), (True, "stratum"), (False, "stratum"), small]
    assert [(row.kept, row.certificate) for row in result_df.collect()] == expected


@pytest.mark.parametrize("rows", [[], [(1, "x", 99.0, False)]])
def test_applies_only_base_check_without_labels(spark, rows):
    metrics_df = create_local_df(spark, rows, METRICS_SCHEMA)
    empty_cutoffs_df = quality.calibrate_cutoffs(
        metrics_df, create_local_df(spark, [], "doc_id long, quality int"), POLICY
    )
    assert [
        row.kept
        for row in quality.apply_cutoffs(metrics_df, empty_cutoffs_df, POLICY).collect()
    ] == ([True] * len(rows))


def test_job_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    actual = queries.risk_controlled_quality(spark, medium_dir).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        n: compute_reference_metrics(t) for n, t in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert not any(row.kept for row in actual if row.base_failed)
