"""Word unigram model with add-one smoothing, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from demandloom.llm.batches import (
    IS_NON_SPACE,
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    split_words,
)
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.token_sums import TokenSpec, count_tokens, sum_token_values


def score(
    docs: DataFrame, train_filter: Column, broadcast_tokens: int = 1 << 18
) -> DataFrame:
    """Score each document with a unigram model trained on the rows matching ``train_filter``.

    Returns ``doc_id``, ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for
    each row. Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-sequence (EOS)
    token is appended. The score is the sum of
    ``log10((count + 1) / (train_tokens + vocab_size + 1))`` over all tokens, where the final 1
    accounts for out-of-vocabulary words. Null or empty text contains only the EOS token. Duplicate
    rows are counted and scored once per occurrence.
    """
    scratch = ScratchSpace(docs.sparkSession)
    token_spec = TokenSpec("binary", _split_words_with_eos)
    counts_df = scratch.store(count_tokens(docs, token_spec, train_filter))
    vocab_df = counts_df.filter(col("count") > 0)
    train_tokens, vocab_size = vocab_df.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    log_probs_df = counts_df.withColumn(
        "value", log10((col("count") + 1) / (train_tokens + vocab_size + 1))
    )
    scores_df = sum_token_values(docs, token_spec, log_probs_df, broadcast_tokens)
    scratch.release(counts_df)
    new_columns = {
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": col("total"),
    }
    return scores_df.withColumns(new_columns).drop("total")


def _split_words_with_eos(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty EOS token, which cannot collide with a word."""
    words = split_words(texts, IS_NON_SPACE)
    lengths = np.insert(words.lengths, words.bounds[1:], 0)
    tokens = binary_array(
        flatten_binary_array(words.values)[0], lengths_to_offsets(lengths)
    )
    return tokens, words.bounds + np.arange(len(words.bounds))
