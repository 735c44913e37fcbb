"""Word- and document-level language identification, including for code-switched text."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from demandloom.llm import crf
from demandloom.llm.batches import (
    IS_LETTER,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    split_batches,
    split_words,
    struct_array,
    make_text_udf,
)
from demandloom.llm.columns import unpack_rows, utf8_bytes
from demandloom.llm.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_MAX_RUN_WORDS = 40
_SEQUENCE_WORDS = 64
_NUM_PURITY_LEVELS = 5
_SPAN_SCHEMA = "struct<start: long, end: long, lang: string>"
_PREDICTION_SCHEMA = (
    f"struct<lang_pred: string, score: double, lang_spans: array<{_SPAN_SCHEMA}>>"
)


class LanguageModel(NamedTuple):
    """A trained model: language labels, a word-to-feature lexicon and the CRF weights."""

    languages: list[str]
    lexicon: pd.Series
    feature_weights: np.ndarray
    transitions: np.ndarray


class _EncodedWords(NamedTuple):
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def train(
    docs: DataFrame,
    max_excerpts: int = 2000,
    min_word_freq: float = 2e-5,
    excerpt_chars: int = 300,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. The lexicon is built from all documents
    and holds the words with a relative frequency of at least ``min_word_freq`` in some language,
    so each language contributes at most ``1 / min_word_freq`` words.

    The CRF is fitted on at most ``max_excerpts`` excerpts of ``excerpt_chars`` characters, sampled
    by text hash with an equal quota per language. Runs of words from the excerpts are shuffled
    together to simulate code-switching.
    """
    labelled = docs.select(
        make_valid_utf8("text").alias("text"), col("lang").cast("string")
    )
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    scratch = ScratchSpace(docs.sparkSession)
    counts = labelled.select(utf8_bytes().alias("text"), "lang").mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    counts = scratch.store(
        counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    n_texts = F.sum(when(col("word").isNull(), col("count")))
    totals = counts.groupBy("lang").agg(n_texts, F.sum("count") - n_texts)
    totals = sorted(totals.limit(MAX_LANGUAGES + 1).collect())
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not totals:
        zero_weights = np.zeros((crf.NUM_HASHED_FEATURES, 1)), np.zeros((1, 1))
        return LanguageModel([UNDETERMINED], pd.Series(dtype=int), *zero_weights)
    languages, text_totals, word_totals = map(list, zip(*totals))
    lexicon = _build_lexicon(counts.dropna(), languages, word_totals, min_word_freq)
    scratch.release(counts)

    per_language = max(1, max_excerpts // len(languages))
    excerpts = _sample_excerpts(
        labelled, languages, text_totals, per_language, excerpt_chars
    )
    sample = _encode_words(pa.array(excerpts["text"].to_pylist(), pa.binary()))
    labels = np.repeat(excerpts["label"].to_numpy(), np.diff(sample.bounds))
    order = _shuffle_word_runs(len(labels))
    sequence_offsets = np.append(np.arange(0, len(order), _SEQUENCE_WORDS), len(order))
    shape = crf.NUM_HASHED_FEATURES + _NUM_PURITY_LEVELS * len(languages), len(
        languages
    )
    features = _extract_features(sample.vocabulary, lexicon)
    weights = crf.fit(
        features, sample.codes[order], labels[order], sequence_offsets, shape
    )
    return LanguageModel(languages, lexicon, *weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``score``, computed from ``text`` without a shuffle.

    Each span is the byte range of consecutive words with the same most probable language.
    ``lang_pred`` is the language with the largest expected fraction of the words, and ``score`` is
    that fraction. Ties go to the first language in sort order.

    Null, empty and letterless texts get ``und`` with score 0, as do all texts if the model had no
    training data. Long texts are not truncated, and each row is labelled independently. Existing
    columns with the output names are replaced. Empty input returns an empty DataFrame.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    slice_bytes = (12 << 20) // max(len(model.languages), 4)
    predict_udf = make_text_udf(
        partial(_predict, shared), _PREDICTION_SCHEMA, slice_bytes
    )
    prediction = predict_udf(utf8_bytes(make_valid_utf8("text"))).alias("predicted")
    rows = docs.select(struct("*").alias("row"), prediction)
    output_columns = ("lang_pred", "score", "lang_spans")
    return unpack_rows(rows, {name: col("predicted")[name] for name in output_columns})


def _encode_label(languages: list[str]) -> Column:
    return (array_position(lit(languages), col("lang")) - 1).cast("int")


def _build_lexicon(
    counts: DataFrame, languages: list[str], word_totals: list[int], min_freq: float
) -> pd.Series:
    """Map each frequent word to a feature encoding its dominant language and purity level."""
    frequencies = counts.withColumn("label", _encode_label(languages))
    frequencies = frequencies.withColumn(
        "share", col("count") / lit(word_totals)[col("label")]
    )
    purity = floor(
        F.round(F.max("share") / F.sum("share"), 2) * (_NUM_PURITY_LEVELS - 1)
    )
    dominant = F.max(struct("share", "label"))
    feature = crf.NUM_HASHED_FEATURES + _NUM_PURITY_LEVELS * dominant["label"] + purity
    words = frequencies.groupBy("word").agg(
        dominant["share"].alias("share"), feature.alias("feature")
    )
    table = words.where(col("share") >= min_freq).toArrow()
    return pd.Series(table["feature"].to_numpy(), table["word"].to_numpy())


def _sample_excerpts(
    labelled: DataFrame,
    languages: list[str],
    text_totals: list[int],
    per_language: int,
    excerpt_chars: int,
) -> pa.Table:
    """Sample up to ``per_language`` excerpts per language, deterministically by text hash."""
    hashed = labelled.select(
        _encode_label(languages).alias("label"), "text", F.hash("text").alias("draw")
    )
    stride = lit([math.ceil(total / (2 * per_language)) for total in text_totals])[
        col("label")
    ]
    start = pmod(xxhash64("draw"), greatest(length("text") - excerpt_chars, lit(1))) + 1
    excerpt = substring("text", start.cast("int"), excerpt_chars).cast("binary")
    downsampled = (
        hashed.where(pmod("draw", stride) == 0).withColumn("text", excerpt).distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    sample = (
        downsampled.withColumn("place", rank)
        .where(col("place") <= per_language)
        .toArrow()
    )
    if missing_labels := set(range(len(languages))).difference(
        sample["label"].to_pylist()
    ):
        # Downsampling can miss a language whose texts are nearly all duplicates. Retry with a
        # stride of 1 for those languages.
        retry_totals = [
            1 if label in missing_labels else total
            for label, total in enumerate(text_totals)
        ]
        return _sample_excerpts(
            labelled, languages, retry_totals, per_language, excerpt_chars
        )
    return sample.sort_by([("label", "ascending"), ("place", "ascending")])


def _shuffle_word_runs(num_words: int) -> np.ndarray:
    """Return a permutation of word indices that shuffles contiguous runs of random length."""
    rng = np.random.default_rng(0)
    offsets = np.unique(
        np.minimum(
            lengths_to_offsets(rng.integers(1, _MAX_RUN_WORDS, num_words)), num_words
        )
    )
    order = rng.permutation(len(offsets) - 1)
    return ranges(offsets[order], np.diff(offsets)[order])


def _encode_words(texts: pa.Array) -> _EncodedWords:
    """Dictionary-encode the words that contain a letter, with a lowercased vocabulary."""
    words = split_words(texts, IS_LETTER)
    encoded = words.values.dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary.view(pa.string()))
    codes = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    valid_indices = np.flatnonzero(has_letter[codes])
    starts = words.starts[valid_indices]
    bounds = np.searchsorted(valid_indices, words.bounds)
    return _EncodedWords(
        vocabulary,
        codes[valid_indices],
        bounds,
        starts,
        starts + words.lengths[valid_indices],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and word. Rows with a null word hold the text count."""
    for batch in split_batches(batches, "text", 4 << 20):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words = _encode_words(texts)
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            counts = np.append(word_counts, len(texts))
            columns = {
                "lang": pa.repeat(language, len(counts)),
                "word": pa.concat_arrays([words.vocabulary, pa.nulls(1, pa.string())]),
                "count": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _extract_features(vocabulary: pa.Array, lexicon: pd.Series) -> crf.Features:
    lexicon_features = lexicon.reindex(
        vocabulary.to_numpy(zero_copy_only=False), fill_value=crf.NO_FEATURE
    )
    return crf.extract_word_features(vocabulary, lexicon_features.to_numpy())


def _predict(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = LanguageModel(*shared.value)
    weights = crf.CrfWeights(model.feature_weights, model.transitions)
    label_names = pa.array([*model.languages, UNDETERMINED])
    words = _encode_words(texts)
    emissions = crf.compute_potentials(
        _extract_features(words.vocabulary, model.lexicon), weights
    )
    marginals, _ = crf.forward_backward(
        emissions.take(words.codes, 0), words.bounds, model.transitions
    )

    lengths = np.diff(words.bounds)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    expected_counts = np.column_stack(
        [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T]
    )
    is_determined = (lengths > 0) & (model.languages != [UNDETERMINED])
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1.0)

    labels = marginals.argmax(axis=1)
    run_offsets = find_run_offsets(text_indices * len(label_names) + labels)
    first_words = run_offsets[:-1]
    last_words = run_offsets[1:] - 1
    spans = struct_array(
        start=words.starts[first_words],
        end=words.ends[last_words],
        lang=label_names.take(labels[first_words]),
    )
    return struct_array(
        lang_pred=label_names.take(
            np.where(
                is_determined, expected_counts.argmax(axis=1), len(label_names) - 1
            )
        ),
        score=scores * is_determined,
        lang_spans=pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.bounds), spans
        ),
    )
