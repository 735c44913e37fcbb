"""Quality filters with cutoffs certified on labelled documents, implemented in pure Spark SQL.

``add_quality_metrics`` computes the metrics, ``calibrate_cutoffs`` selects each stratum's cutoffs
using Learn then Test (Angelopoulos et al., 2021), and ``apply_cutoffs`` applies them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    factorial,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log2,
    pmod,
    rank,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandloom.functions.arrays import array_sum, evaluate_once
from demandloom.llm.columns import WORD_PATTERN, unpack_rows
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualityRule(NamedTuple):
    """A SQL expression ``signal`` (higher means lower quality) and its default limit."""

    name: str
    signal: str
    customary: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.2),
    QualityRule("word_length", "try_divide(word_chars, n_words)", 10.0),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.2),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.3),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Bound every stratum's false rejection rate by ``false_rejection`` with ``confidence``.

    The bound covers the rules, not the base check. A stratum with too few labels to certify falls
    back to cutoffs pooled across all strata, whose bound holds only for the pool as a whole.
    If ``pool_small_strata`` is false, only the base check applies to such a stratum.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    pool_small_strata: bool = True
    rules: Sequence[QualityRule] = RULES


# A stratum's cutoffs are its baseline limits times 2 ** (level / _LEVELS_PER_DOUBLING).
_LEVELS_PER_DOUBLING = 8
_STRICTEST, _LOOSEST = -16, 48
_TRAIN_SPLIT_FOLDS = 4
_LIMIT_DEVIATIONS = 4
_POSITION_BITS = 31


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, and a ``base_failed`` flag for short or repetitive texts.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    Texts are never truncated; null and empty texts get zero counts and fail the base check.
    Rows are processed independently. Existing columns with the output names are overwritten, and
    other columns pass through.
    """
    text = coalesce("row.text", lit(""))
    tokenized = docs.select(struct("*").alias("row")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    tokenized = tokenized.withColumn(
        "hashed", sort_array(evaluate_once(col("words"), _hash_trigrams))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(
            col("words"), col("hashed")
        ),
    }
    metrics = unpack_rows(
        tokenized, {name: count.cast("long") for name, count in counts.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _hash_trigrams(words: Column) -> Column:
    """Encode each word trigram as a long: its hash in the high bits, its position in the low."""

    def encode_trigram(third_word: Column, pos: Column) -> Column:
        return shiftleft(
            xxhash64(words[pos], words[pos + 1], third_word), _POSITION_BITS
        ).bitwiseOR(pos)

    return transform(F.slice(words, 3, size(words)), encode_trigram)


def _count_words_in_repeated_trigrams(words: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Only the few trigrams that share a hash, which are adjacent after sorting, are compared as text.
    """

    def has_same_hash(a: Column, b: Column) -> Column:
        return shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0

    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = array_join(F.slice(words, pos + 1, 3), " ")
        return struct(trigram.alias("window"), pos.alias("at"))

    candidates = sort_array(
        transform(
            _filter_adjacent_matches(sorted_hashes, has_same_hash), decode_trigram
        )
    )
    repeated = _filter_adjacent_matches(
        candidates, lambda a, b: a["window"] == b["window"]
    )
    positions = transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    return size(array_distinct(flatten(positions)))


def _filter_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    def filter_matches(array: Column) -> Column:
        return F.filter(
            array,
            lambda x, i: is_match(x, get(array, i - 1))
            | is_match(x, get(array, i + 1)),
        )

    return evaluate_once(values, filter_matches)


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return one row of ``cutoffs`` per ``stratum`` that can be certified, including the pool.

    A quarter of the labelled documents form a training split, used to raise each rule's default
    limit to cover the stratum's typical values. The rest form a holdout, on which multiples of
    these limits are evaluated with an exact binomial test. The multiples are nested, so the
    Bonferroni correction only needs to cover the number of strata. The certified multiple with the
    fewest errors is selected, taking the middle one in case of ties.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null, conflicting and unmatched
    labels are ignored, duplicate documents count once, and null is treated as a separate stratum.
    """
    scratch = ScratchSpace(metrics.sparkSession)
    labelled = scratch.store(_labelled_signals(metrics, labels, policy))
    limits = scratch.store(_compute_baseline_limits(labelled, policy))
    holdout = lookup_join(
        labelled.filter(~col("learning")), limits, ["stratum"], "doc_id"
    )
    trials = _count_errors_by_level(holdout).withColumn(
        "p_value",
        binomial_cdf(col("good_rejected"), col("n_good"), policy.false_rejection),
    )
    certified = trials.filter(
        col("p_value") <= (1 - policy.confidence) / max(limits.count(), 1)
    )
    error_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") + col("bad_kept")
    )
    best = certified.withColumn("rank", rank().over(error_window)).filter(
        col("rank") == 1
    )
    trial = struct("level", "n_good", "good_rejected", "bad_kept", "p_value")
    tied = best.groupBy("stratum").agg(sort_array(collect_list(trial)).alias("tied"))
    selected = tied.withColumn("trial", col("tied")[(size("tied") / 2).cast("int")])
    factor = F.pow(2.0, col("trial.level") / _LEVELS_PER_DOUBLING)
    cutoffs = transform("limits", lambda limit: limit * factor).alias("cutoffs")
    result = scratch.store(
        selected.join(limits, "stratum").select("stratum", cutoffs, "trial.*")
    )
    scratch.keep_only(result)
    return result


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Apply the cutoffs, adding ``failed_rules``, the ``kept`` flag and ``certificate``.

    ``certificate`` identifies the cutoffs used: ``stratum``, ``pool``, or ``none`` if only the base
    check applies. Existing columns with the output names are overwritten. Empty input gives an
    empty result.
    """
    pool_row = (
        cutoffs.filter("stratum.pooled").first() if policy.pool_small_strata else None
    )
    pooled_cutoffs = lit(pool_row and pool_row["cutoffs"]).cast("array<double>")
    rows = metrics.select(
        struct("*").alias("row"),
        _stratum_key(policy).alias("stratum"),
        _signal_array(policy),
    )
    rows = lookup_join(
        rows, cutoffs.select("stratum", "cutoffs"), ["stratum"], "row.doc_id", "left"
    )
    effective_cutoffs = coalesce("cutoffs", pooled_cutoffs)
    violations = (
        when(col("signals")[i] > effective_cutoffs[i], rule.name)
        for i, rule in enumerate(policy.rules)
    )
    failed_rules = array_compact(F.array(*violations))
    stratum_certificate = when(col("cutoffs").isNotNull(), "stratum")
    output_cols = {
        "failed_rules": failed_rules,
        "kept": ~col("row.base_failed") & (size(failed_rules) == 0),
        "certificate": stratum_certificate.otherwise("pool" if pool_row else "none"),
    }
    return unpack_rows(rows, output_cols)


def _stratum_key(policy: RiskPolicy, pooled: bool = False) -> Column:
    value = lit(None) if pooled else col(policy.stratum)
    return struct(lit(pooled).alias("pooled"), value.cast("string").alias("value"))


def _signal_array(policy: RiskPolicy) -> Column:
    return F.array(*(expr(rule.signal).cast("double") for rule in policy.rules)).alias(
        "signals"
    )


def _labelled_signals(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Return a stratum row and a pool row for each labelled document that passes the base check."""
    consensus_label = when(F.min("quality") == F.max("quality"), F.min("quality") == 1)
    valid_labels = labels.groupBy("doc_id").agg(consensus_label.alias("good")).dropna()
    strata = F.array(_stratum_key(policy), _stratum_key(policy, pooled=True)).alias(
        "stratum"
    )
    passing = metrics.filter(~col("base_failed")).select(
        "doc_id", strata, _signal_array(policy)
    )
    return (
        passing.distinct()
        .join(valid_labels, "doc_id")
        .withColumn("learning", pmod(xxhash64("doc_id"), lit(_TRAIN_SPLIT_FOLDS)) == 0)
        .withColumn("stratum", explode("stratum"))
    )


def _compute_baseline_limits(labelled: DataFrame, policy: RiskPolicy) -> DataFrame:
    def compute_limit(index: int, rule: QualityRule) -> Column:
        signal = when(col("learning") & col("good"), col("signals")[index])
        empirical_limit = F.round(
            avg(signal) + _LIMIT_DEVIATIONS * stddev_pop(signal), 4
        )
        return greatest(empirical_limit, lit(rule.customary))

    limits = F.array(
        *(compute_limit(index, rule) for index, rule in enumerate(policy.rules))
    )
    return labelled.groupBy("stratum").agg(limits.alias("limits"))


def _count_errors_by_level(holdout: DataFrame) -> DataFrame:
    """Count false rejections and false acceptances for each stratum and level."""
    severity = array_max(
        zip_with("signals", "limits", lambda signal, limit: signal / limit)
    )
    min_passing_level = greatest(
        ceil(_LEVELS_PER_DOUBLING * log2(severity)), lit(_STRICTEST)
    )
    histogram = holdout.groupBy(
        "stratum", "good", min_passing_level.alias("kept_from")
    ).count()
    levels = sequence(lit(_STRICTEST), lit(_LOOSEST))
    trials = histogram.withColumn("level", explode(levels))
    is_good = col("good")
    is_kept = col("kept_from") <= col("level")
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & ~is_kept,
        "bad_kept": ~is_good & is_kept,
    }
    return trials.groupBy("stratum", "level").agg(
        *(
            F.sum(cond.cast("long") * col("count")).alias(name)
            for name, cond in conditions.items()
        )
    )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return P(X <= ``successes``), or 1 at or above the mean, where no test can be significant."""

    def pmf(k: Column) -> Column:
        log_comb = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(log_comb + k * math.log(p) + (trials - k) * math.log1p(-p))

    # Terms below this bound are negligible relative to the largest term at double precision.
    lower_bound = greatest(successes - ceil(5 * sqrt(trials)), lit(0))
    tail = array_sum(transform(sequence(lower_bound, successes), pmf))
    return when(successes < trials * p, tail).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    stirling = (
        n * log(n) - n + log(2 * math.pi * n) / 2 + 1 / (12.0 * n) - 1 / (360 * n**3.0)
    )
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)
