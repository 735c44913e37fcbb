"""A batched NumPy linear-chain conditional random field over words (Lafferty et al., 2001)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandloom.llm.batches import lengths_to_offsets

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
NUM_HASHED_FEATURES = 1 << _HASH_BITS
# Feature 0 is reserved for padding, and its weight is always zero.
NO_FEATURE = 0


class Features(NamedTuple):
    """Feature ids with one column per character. Word ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    numbers: np.ndarray
    bounds: np.ndarray


class CrfWeights(NamedTuple):
    """Emission weights (feature by label) and transition weights (previous label by next label)."""

    features: np.ndarray
    transitions: np.ndarray


def extract_word_features(words: pa.Array, lexicon_features: np.ndarray) -> Features:
    """Extract each word's hashed character n-grams and its lexicon feature.

    Words are wrapped in boundary markers, so n-grams with a marker represent prefixes and suffixes.
    """
    marked_text = "".join(f"^{word}$" for word in words.to_numpy(zero_copy_only=False))
    codepoints = np.frombuffer(
        (marked_text + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(marked_text)
    )
    feature_ids = np.empty((_MAX_NGRAM_LENGTH, len(marked_text)), np.int32)
    hashes = np.ones(len(marked_text), np.uint32)
    for n in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ codepoints[n : n + len(marked_text)]
        ) * np.uint32(0x9E3779B1)
        feature_ids[n] = np.where(
            remaining_chars > n, hashes >> (32 - _HASH_BITS), NO_FEATURE
        )
    # The start-marker unigram is uninformative, so reuse its slot for the lexicon feature.
    feature_ids[0, offsets[:-1]] = lexicon_features
    return Features(feature_ids, offsets)


def compute_potentials(features: Features, weights: CrfWeights) -> np.ndarray:
    """Exponentiate the summed weights for each word and label, scaled so each word's maximum is 1."""
    char_scores = sum(weights.features.take(row, axis=0) for row in features.numbers)
    scores = np.add.reduceat(char_scores, features.bounds[:-1], axis=0)
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    ``emissions`` holds the word potentials of all sequences, delimited by ``offsets``. The
    computation is vectorized across sequences, so the longest one sets the number of iterations.
    """
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    ones = np.ones((len(transition_potentials), 1), emissions.dtype)
    lengths = np.diff(offsets)
    # Pack the words in time-major order, longest sequences first.
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    length_ranks = np.argsort(np.argsort(-lengths))
    positions = np.arange(len(emissions)) - np.repeat(offsets[:-1], lengths)
    packed_indices = step_offsets[positions] + np.repeat(length_ranks, lengths)
    forward = np.empty_like(emissions)
    forward[packed_indices] = emissions
    backward = forward.copy()
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )
    for prev_start, start, batch_size in steps:
        alpha = forward[start : start + batch_size]
        alpha *= forward[prev_start : prev_start + batch_size].dot(
            transition_potentials
        )
        alpha /= alpha.dot(ones)
    expected_counts = np.zeros_like(transition_potentials)
    for prev_start, start, batch_size in reversed(steps):
        weighted_beta = backward[start : start + batch_size]
        weighted_beta /= weighted_beta.dot(ones)
        prev_beta = weighted_beta.dot(transition_potentials.T)
        backward[prev_start : prev_start + batch_size] *= prev_beta
        prev_alpha = forward[prev_start : prev_start + batch_size]
        prev_alpha /= (prev_alpha * prev_beta).dot(ones)
        expected_counts += prev_alpha.T.dot(weighted_beta)
        prev_alpha *= prev_beta
    forward /= forward.dot(ones)
    return forward.take(packed_indices, axis=0), expected_counts * transition_potentials


def fit(
    features: Features,
    word_indices: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    rounds: int = 40,
    learning_rate: float = 0.1,
    l2_penalty: float = 1.0,
) -> CrfWeights:
    """Maximize the L2-regularized conditional log-likelihood of labelled sequences with AdaGrad.

    ``word_indices`` refer to the words in ``features``, and ``shape`` is ``(n_features, n_labels)``.
    """
    n_features, n_labels = shape
    weights = CrfWeights(
        np.zeros(shape, np.float32), np.zeros((n_labels, n_labels), np.float32)
    )
    squared_grad_sums = [np.full_like(param, 1e-3) for param in weights]
    non_start_indices = np.setdiff1d(np.arange(len(word_indices)), offsets)
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(
        observed_counts, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )
    weights.transitions[:] = np.log(
        (observed_counts + 1) / (observed_counts + 1).sum(axis=1, keepdims=True)
    )
    word_lengths = np.diff(features.bounds)
    feature_ids = features.numbers.ravel().astype(np.int64)

    def sum_by_feature(errors: np.ndarray) -> np.ndarray:
        char_errors = np.repeat(
            np.bincount(word_indices, errors, len(word_lengths)), word_lengths
        )
        return np.bincount(
            feature_ids, np.tile(char_errors, _MAX_NGRAM_LENGTH), n_features
        )

    for _ in range(rounds):
        emissions = compute_potentials(features, weights)[word_indices]
        errors, expected_counts = forward_backward(
            emissions, offsets, weights.transitions
        )
        errors[np.arange(len(word_indices)), labels] -= 1
        gradients = (
            np.column_stack(
                [sum_by_feature(label_errors) for label_errors in errors.T]
            ),
            expected_counts - observed_counts,
        )
        gradients[0][NO_FEATURE] = 0
        for param, gradient, squared_grad_sum in zip(
            weights, gradients, squared_grad_sums
        ):
            gradient += l2_penalty * param
            squared_grad_sum += gradient**2
            param -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights
