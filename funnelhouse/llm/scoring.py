"""Score documents with a context-mixing language model and a unigram baseline."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.context_mixing import (
    ContextMixer,
    normalise_texts,
    train_context_mixer,
)
from funnelhouse.llm.texts import start_offsets, summarize

SMOOTHING = 0.1
_CHUNK_BYTES = 2**23
# Per-entry overhead in the common-word table, excluding the word's own bytes.
_ENTRY_BYTES = 16
_SCORES_SCHEMA = pa.schema(
    {
        "bits": pa.float64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "common_log_sum": pa.float64(),
        "rare_words": pa.list_(pa.string()),
    }
)


class _WordCounts(NamedTuple):
    """Word counts (`word`, `seen`): all in a DataFrame, with the most frequent also in memory."""

    counts: DataFrame
    common: pa.Table
    token_count: int
    word_count: int


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    slot_bits: int = 17,
    common_bytes: int = 2**23,
) -> DataFrame:
    """Compute the log-likelihood of each row's text under models trained on `train_docs`.

    Tokens are a text's words, with A-Z lowercased, plus one end-of-text token. Each output row has
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and:

    - `base_score`, the log10 probability under the smoothed unigram model;
    - `score`, the log10 probability under the context mixer, and `bits_per_byte`.

    The vocabulary and contexts can be any size. `common_bytes` and `slot_bits` limit the frequent
    entries sent to tasks; the rest are joined, so neither setting affects scores. Texts are never
    truncated, and null text is treated as empty (only the end token). With no training rows, every
    token has base probability 1 and every bit has probability 0.5 until the text repeats itself.
    IDs may be null or duplicated, duplicate rows count separately, and other columns are ignored.
    """
    vocabulary = _vocabulary(train_docs, common_bytes)
    mixer = train_context_mixer(train_docs, slot_bits)
    scored = mixer.measure(
        docs, partial(_score_texts, common=vocabulary.common), _SCORES_SCHEMA
    )
    # Materialize immediately so that the generated row IDs are stable across reads.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    n_unknown = F.expr("n_rare - rare_known")
    log_sum = F.expr("common_log_sum + rare_log_sum") + n_unknown * np.log10(SMOOTHING)
    log_total = np.log10(
        vocabulary.token_count + SMOOTHING * (vocabulary.word_count + 1)
    )
    return _join_rare_word_counts(scored, vocabulary.counts).select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        F.lit(vocabulary.token_count).cast("bigint").alias("train_tokens"),
        (log_sum - F.col("n_tokens") * log_total).alias("base_score"),
        (-F.col("bits") * np.log10(2)).alias("score"),
        F.expr("bits / n_bytes AS bits_per_byte"),
    )


def _vocabulary(docs: DataFrame, common_bytes: int) -> _WordCounts:
    counts = materialize(_count_words(docs))
    # Log-scale histogram with four buckets per power of two, so at most 256 rows are collected.
    histogram = counts.groupBy(F.expr("int(4 * log2(seen))")).agg(
        F.min("seen").alias("least"),
        F.sum("seen").alias("tokens"),
        F.count("*").alias("words"),
        F.sum(F.octet_length("word") + _ENTRY_BYTES).alias("bytes"),
    )
    buckets = sorted(histogram.collect(), reverse=True)
    n_tokens, n_words = (
        sum(bucket[name] for bucket in buckets) for name in ("tokens", "words")
    )
    cumulative_bytes = accumulate(bucket["bytes"] for bucket in buckets)
    cutoffs = (
        bucket["least"]
        for bucket, size in zip(buckets, cumulative_bytes)
        if size <= common_bytes
    )
    common = counts.where(F.col("seen") >= min(cutoffs, default=n_tokens + 1))
    return _WordCounts(counts, common.toArrow().combine_chunks(), n_tokens, n_words)


def _join_rare_word_counts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    rare_words = scored.select("row", F.explode("rare_words").alias("word"))
    rare_stats = (
        join_lookup(rare_words, counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("seen") + SMOOTHING)).alias("rare_log_sum"),
        )
    )
    doc_stats = scored.withColumn("n_rare", F.size("rare_words")).drop("rare_words")
    return doc_stats.join(rare_stats, "row", "left").fillna(
        0, ["rare_known", "rare_log_sum"]
    )


def _tokenize(normalized_texts: pa.Array) -> pa.ListArray:
    """Split on spaces. A space follows every word, so the last token is empty and marks end of text."""
    return pc.split_pattern(normalized_texts.cast(pa.string()), " ")


def _count_words(docs: DataFrame) -> DataFrame:
    def count_tokens(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return (
            _tokenize(normalise_texts(texts)).flatten().value_counts().flatten()
            for texts in chunks
        )

    schema = pa.schema({"word": pa.string(), "seen": pa.int64()})
    partial_counts = summarize(docs, count_tokens, schema, _CHUNK_BYTES)
    return partial_counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def _score_texts(texts: pa.Array, mixer: ContextMixer, common: pa.Table) -> list:
    normalized_texts = normalise_texts(texts)
    baseline = _unigram_baseline(normalized_texts, common)
    # Otherwise Arrow's pool would retain the token memory while the mixer allocates its own arrays.
    pa.default_memory_pool().release_unused()
    return [*mixer.code_lengths(normalized_texts), *baseline]


def _unigram_baseline(normalized_texts: pa.Array, common: pa.Table) -> list:
    tokens = _tokenize(normalized_texts)
    token_counts = tokens.value_lengths().to_numpy()
    flat_tokens = tokens.flatten()
    indices = pc.index_in(flat_tokens, common["word"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(common["seen"].to_numpy() + SMOOTHING), 0.0)
    rare_ends = np.add.reduceat(
        indices < 0, start_offsets(token_counts), dtype=np.int64
    ).cumsum()
    rare_words = pa.ListArray.from_arrays(
        np.r_[0, rare_ends], flat_tokens.filter(indices < 0)
    )
    log_sums = np.add.reduceat(log_counts[indices], start_offsets(token_counts))
    return [token_counts, log_sums, rare_words]
