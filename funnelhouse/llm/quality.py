"""Reject documents that are short, repetitive or perplexity outliers for their language.

Perplexity is normalized per word; standalone punctuation adds surprisal but does not count as a
word. Gibberish, menus and markup therefore score above a language's prose, and boilerplate below
it. Each language gets upper and lower bounds around the median of its own documents.
"""

import string
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.percentiles import describe
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.kneser_ney import (
    CHUNK_BYTES,
    SURPRISAL_FIELDS,
    GramArrays,
    KneserNeyModel,
    train_kneser_ney,
)
from funnelhouse.llm.texts import annotate, to_utf8_bytes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = pa.schema(
    dict.fromkeys([*COUNT_COLUMNS, "words_and_end"], pa.int64()) | SURPRISAL_FIELDS
)
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Accepted band around the language's median log-perplexity, in multiples of the spread. The
    # spread is the distance to the nearer quartile, which is robust to many outliers in one tail.
    spreads_below: float = 8.0
    spreads_above: float = 9.0
    # Minimum spread, as a fraction of the median.
    min_spread: float = 0.025


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics and a filter decision for each row.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `log_perplexity` and its band. The
    counts cover words, their code points, markup symbols, duplicate lines and words in repeated
    trigrams. `base_failed` flags too few words or too much repetition. Other rows are kept if they
    fall within the inclusive band for their `lang`. If `model` is omitted, one is trained on `docs`.

    Bands are computed from rows that pass the base rules, counting duplicates once, and are null for
    languages with no such rows. A null `lang` is treated as its own language. Texts are never
    truncated; null and empty texts fail the base rules. IDs may be null or duplicated, and other
    columns are ignored. Empty input produces empty output.
    """
    model = model or train_kneser_ney(docs)
    compute_metrics = partial(_compute_metrics, arrays=model.arrays)
    # Wrap the join key in a struct so that null languages match.
    keyed_docs = docs.select("doc_id", F.struct("lang").alias("language"), "text")
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = model.finish(
        annotate(keyed_docs, compute_metrics, _METRICS_SCHEMA, CHUNK_BYTES).drop("text")
    )
    log_perplexity = F.col("surprise") / F.col("words_and_end")
    metrics = scored.withColumns(
        {"base_failed": too_short | too_repetitive, "log_perplexity": log_perplexity}
    )
    return join_lookup(
        metrics, _perplexity_bands(metrics, rules), ["language"]
    ).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND log_perplexity BETWEEN band_low AND band_high AS kept",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def _perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    distinct_scores = (
        metrics.where("NOT base_failed").select("language", "log_perplexity").distinct()
    )
    rounded_score = F.round("log_perplexity", 2)
    quartiles = describe(
        distinct_scores, ["language"], rounded_score, lower=0.25, median=0.5, upper=0.75
    )
    median = F.col("median")
    spread = F.greatest(
        F.expr("least(upper - median, median - lower)"), rules.min_spread * median
    )
    return quartiles.select(
        "language",
        (median - rules.spreads_below * spread).alias("band_low"),
        (median + rules.spreads_above * spread).alias("band_high"),
    )


def _compute_metrics(texts: pa.Array, arrays: GramArrays) -> list:
    encoded = to_utf8_bytes(texts)
    token_counts = np.array(
        [len(text.translate(None, _PUNCTUATION).split()) + 1 for text in encoded]
    )
    return [
        *zip(*map(_count_text_stats, encoded)),
        token_counts,
        *arrays.surprise(texts),
    ]


def _count_text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = map(Counter(trigrams).get, trigrams)
    repeat_starts = [start for start, count in enumerate(trigram_counts) if count > 1]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
