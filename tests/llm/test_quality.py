"""Test the Kneser-Ney model against a reference, and quality filtering by perplexity bands."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm.kneser_ney import SURPRISAL_FIELDS, train_kneser_ney
from funnelhouse.llm.quality import evaluate_quality
from funnelhouse.llm.texts import annotate
from tests.llm.samples import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + text.encode() + b"\xff"
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def build_reference_ngram_model(counts):
    """Return a function for P(last byte | context), given the counts of all n-grams of one order."""
    if b"" in counts:
        return lambda _: 1 / 256
    lower_order = build_reference_ngram_model(Counter(ngram[1:] for ngram in counts))
    n = Counter(counts.values())
    discounts = [0.5, 1.0, 1.5]
    if n[1] and n[2] and n[3] and n[4]:
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts

    def probability(ngram):
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_mass = sum(discounts[min(count, 3) - 1] for count in context_counts)
        discounted = (
            counts[ngram] and counts[ngram] - discounts[min(counts[ngram], 3) - 1]
        )
        return (
            (discounted + backoff_mass * lower_order(ngram[1:])) / sum(context_counts)
            if context_counts
            else lower_order(ngram[1:])
        )

    return probability


def compute_quality_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
    num_repeated = sum(
        any(
            trigram_counts[tuple(words[n : n + 3])] > 1
            for n in range(max(pos - 2, 0), pos + 1)
        )
        for pos in range(len(words))
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return *counts, len(words) < 50 or 2 * num_repeated > len(words)


@pytest.mark.parametrize("array_grams", [1_000_000, 100])
def test_model_matches_reference_regardless_of_array_capacity(spark, array_grams):
    texts = [prose(n, 60, lang) for n in range(4) for lang in ("north", "south")] + [""]
    probability = build_reference_ngram_model(
        Counter(ngram for text in texts for ngram in extract_ngrams(text, 4))
    )
    eval_texts = [texts[0], prose(77, 10, "south"), "unseen 🔥", ""]
    expected = [
        -sum(np.log(probability(ngram)) for ngram in extract_ngrams(text, 4))
        for text in eval_texts
    ]
    model = train_kneser_ney(
        make_documents(spark, texts), order=4, array_grams=array_grams
    )
    scored = annotate(
        make_documents(spark, eval_texts),
        model.arrays.surprise,
        pa.schema(SURPRISAL_FIELDS),
    )
    actual = [row.surprise for row in model.finish(scored).orderBy("doc_id").collect()]
    assert actual == pytest.approx(expected, rel=1e-9)
    arrays, num_stored = model.arrays, 0
    while arrays:
        arrays, num_stored = arrays.lower, num_stored + len(arrays.probabilities.hashes)
    assert 50 < num_stored <= array_grams


def test_next_byte_probabilities_sum_to_one(spark):
    model = train_kneser_ney(make_documents(spark, map(prose, range(20))), order=3)
    for context in (b"ka", b"o ", b"??"):
        ngrams = np.arange(256, dtype=np.uint64) + 256 * int.from_bytes(context)
        assert model.arrays.probability(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("array_grams", [1_000_000, 0])
def test_quality_stats_and_filter_decisions(spark, array_grams):
    rng = random.Random(1)
    low_quality_texts = [
        " ".join("".join(rng.choices("qwxzjvkp", k=7)) for _ in range(80)),
        " | ".join(prose(500).split()).replace("a ", "a<#> "),
        " ".join(word[:2] for word in prose(501).split()),
        "ka ta\n \n" * 40,
        prose(502, 49),
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "north"}
        for n, text in enumerate(low_quality_texts, 500)
    ]
    langs = enumerate(["north", "east"] * 40)
    rows += [
        {"doc_id": n, "text": prose(n, 150, lang), "lang": lang} for n, lang in langs
    ]
    rows += [{"doc_id": 80, "text": prose(80, 50)}, *make_edge_case_rows()]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "language", "kept"
    )
    results = evaluate_quality(
        docs, model=train_kneser_ney(docs, array_grams=array_grams)
    ).collect()
    expected = [(row["doc_id"], *compute_quality_stats(row["text"])) for row in rows]
    assert sort_rows(row[:7] for row in results) == sort_rows(expected)
    assert {row.doc_id for row in results if row.kept} == {*range(81), 9100, 9200, None}
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[502].log_perplexity < by_id[502].band_low and not by_id[502].base_failed
    )
    assert by_id[0].band_high != by_id[1].band_high and by_id[9000].kept is False


def test_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
