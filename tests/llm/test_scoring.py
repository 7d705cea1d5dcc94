"""Test that scores match per-token baseline and bitwise mixer references and favour held-out prose."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import context_mixing as mixing
from funnelhouse.llm import gated_mixer as gated
from funnelhouse.llm.scoring import score_documents
from funnelhouse.llm.texts import byte_windows
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def mixer(spark):
    return mixing.train_context_mixer(
        make_documents(spark, map(prose, range(150))), slot_bits=14
    )


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def sigmoid(value):
    return 1 / (1 + math.exp(-value))


def reference_match_log_odds(data):
    """Return log-odds per byte and bit, predicted by the byte last seen after the same 12 bytes."""
    last_seen, log_odds = {}, np.zeros((len(data), 8))
    for pos in range(12, len(data)):
        context = data[pos - 12 : pos]
        actual = f"{data[pos]:08b}"
        for bit, predicted in enumerate(last_seen.get(context, "")):
            log_odds[pos, bit] = 2 if predicted == actual[bit] else -2
            if predicted != actual[bit]:
                break
        last_seen[context] = actual
    return log_odds


def reference_bitwise_score(mixer, text):
    data = text.encode() + b"\xff"
    depths = [min(pos - data.rfind(b" ", 0, pos) - 1, 7) for pos in range(len(data))]
    packed_log_odds = mixer.votes(byte_windows(pa.array([text]))[0], np.array(depths))
    inputs = packed_log_odds[..., None].view(np.int8) / gated.STEPS_PER_NAT
    inputs = np.array([*inputs, reference_match_log_odds(data)])
    weights = mixer.weights.transpose(1, 2, 0).copy()
    corrections = Counter()
    bits = 0
    for pos, depth in enumerate(depths):
        if pos % gated.BLOCK_BYTES == 0:
            block_weights = weights.copy()
            block_corrections = corrections.copy()
        for bit in range(8):
            gate = min(depth, gated.NUM_WORD_GATES - 1), bit
            logit = block_weights[gate] @ inputs[:, pos, bit]
            logit = logit.clip(-gated.MAP_LOGIT_LIMIT, gated.MAP_LOGIT_LIMIT)
            probability = sigmoid(logit + block_corrections[round(logit)])
            bits -= math.log2(probability)
            weights[gate] += (
                gated.MIXER_LEARNING_RATE * sigmoid(-logit) * inputs[:, pos, bit]
            )
            corrections[round(logit)] += gated.MAP_LEARNING_RATE * (1 - probability)
            corrections[-round(logit)] -= gated.MAP_LEARNING_RATE * (1 - probability)
    return bits


def test_code_lengths_match_bitwise_reference(mixer):
    texts = [
        prose(900, 10),
        "",
        prose(901),
        prose(902, 40, "east"),
        f"{prose(901, 30)} x " * 3,
    ]
    normalised = mixing.normalise_texts(pa.array(texts))
    expected = [reference_bitwise_score(mixer, text) for text in normalised.to_pylist()]
    assert mixer.code_lengths(normalised)[0] == pytest.approx(expected, rel=1e-3)


def test_next_byte_probabilities_sum_to_one(mixer):
    windows = np.arange(256, dtype=np.uint64) + 256 * int.from_bytes(b"tomo ka")
    log_odds = (
        mixer.votes(windows, np.full(256, 2))[..., None].view(np.int8)
        / gated.STEPS_PER_NAT
    )
    match_log_odds = [
        reference_match_log_odds(b"riso tomo kami riso tomo ka" + bytes([n]))[-1]
        for n in range(256)
    ]
    logits = np.einsum("pi,pbi->bi", mixer.weights[:, 2], [*log_odds, match_log_odds])
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1)


def test_held_out_code_length_is_close_to_entropy(mixer):
    texts = [prose(900, 2000), prose(900, 2000)[::-1], prose(900, 2000, "south")]
    bits, sizes = mixer.code_lengths(mixing.normalise_texts(pa.array(texts)))
    # Each word's entropy comes from its length, its syllables and the separator after it.
    entropy = 2000 * (2 + 2.5 * math.log2(15) + 0.99)
    assert 0.98 * entropy < bits[0] < 1.1 * entropy
    assert min(bits[1:] / sizes[1:]) > 1.4 * bits[0] / sizes[0]


def test_fitted_weights_outperform_prior_on_held_out_texts_too_short_to_adapt(mixer):
    normalised = mixing.normalise_texts(
        pa.array([prose(n, 15) for n in range(900, 1100)])
    )
    prior = np.broadcast_to(
        np.reshape(mixing.PRIOR_WEIGHTS, (-1, 1, 1)), mixer.weights.shape
    )
    unfitted = replace(mixer, weights=prior)
    assert (
        mixer.code_lengths(normalised)[0].sum()
        < unfitted.code_lengths(normalised)[0].sum()
    )


def test_initial_weights_are_optimal_over_full_training_set(spark):
    # Synthetic data: many texts, one duplicate, a long repetitive text, and edge-case bytes.
    texts = [prose(n, 8) for n in range(90)] + [
        prose(0, 8),
        f"{prose(99, 300, 'south')} " * 3,
    ]
    texts += ["", "ёжик \0\0\0\0\0\0\0\0\0 a b " * 3]
    samples = []
    for text in mixing.normalise_texts(pa.array(texts)).to_pylist():
        data = b"\xff" * 7 + text.encode() + b"\xff"
        for pos, match_log_odds in enumerate(reference_match_log_odds(data[7:]), 7):
            word_context_size = pos - max(data.rfind(sep, 0, pos) for sep in b" \xff")
            contexts = [
                *enumerate(
                    data[pos - size : pos]
                    for size in (2, 3, 4, min(word_context_size, 7))
                )
            ]
            for bit, match_logit in enumerate(match_log_odds):
                samples.append(
                    (
                        min(word_context_size - 1, 3),
                        bit,
                        contexts,
                        data[pos] >> 7 - bit,
                        match_logit,
                    )
                )
    counts = Counter(
        (ctx, bit, prefix)
        for _, bit, contexts, prefix, _ in samples
        for ctx in contexts
    )

    weights = mixing.train_context_mixer(
        make_documents(spark, texts), slot_bits=6
    ).weights
    gradient = 40 * (np.reshape(mixing.PRIOR_WEIGHTS, (-1, 1, 1)) - weights)
    for gate, bit, contexts, prefix, match_logit in samples:
        odds = [
            (counts[ctx, bit, prefix] - 1 + 0.25)
            / (counts[ctx, bit, prefix ^ 1] + 0.25)
            for ctx in contexts
        ]
        inputs = np.array([*(round(math.log(x) * 12) / 12 for x in odds), match_logit])
        gradient[:, gate, bit] += sigmoid(-weights[:, gate, bit] @ inputs) * inputs
    assert np.abs(gradient).max() < 0.05


def test_match_model_does_not_leak_across_texts(mixer):
    normalised = mixing.normalise_texts(pa.array([prose(900)] * 3))
    assert mixer.code_lengths(normalised)[0] == pytest.approx(
        [*mixer.code_lengths(normalised[:1])[0]] * 3
    )


@pytest.mark.parametrize("common_bytes", [0, 2000])
def test_baseline_is_exact_regardless_of_word_cache_size(spark, common_bytes):
    train_rows = [
        {"doc_id": n, "text": prose(n).title()} for n in range(20)
    ] + make_edge_case_rows()[:5]
    rows = [
        *train_rows[:3],
        {"doc_id": 99, "text": prose(99, 30, "south")},
        *make_edge_case_rows(),
    ]
    counts = Counter(token for row in train_rows for token in tokenize(row["text"]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            row["doc_id"] or -1,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for row in rows
        for tokens in [tokenize(row["text"])]
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score", "word", "bits"
    )
    scored = score_documents(
        docs, make_documents(spark, train_rows), 10, common_bytes
    ).collect()
    actual = [(row.doc_id or -1, *row[1:5]) for row in scored]
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_log_odds_depend_only_on_own_context_counts(mixer):
    def iter_context_prefixes(text):
        data = (
            b"\xff" * 7
            + mixing.normalise_texts(pa.array([text]))[0].as_py().encode()
            + b"\xff"
        )
        for pos in range(7, len(data)):
            word_context_size = pos - max(data.rfind(sep, 0, pos) for sep in b" \xff")
            for predictor, size in enumerate([2, 3, 4, min(word_context_size, 7)]):
                for bit in range(8):
                    yield (predictor, data[pos - size : pos], bit), data[pos] >> 7 - bit

    counts = Counter(
        pair for n in range(150) for pair in iter_context_prefixes(prose(n))
    )
    text = f"{prose(900)} {prose(901, 30, 'south')}"
    odds = [
        (counts[context, prefix] + 0.25) / (counts[context, prefix ^ 1] + 0.25)
        for context, prefix in iter_context_prefixes(text)
    ]
    windows, _ = byte_windows(mixing.normalise_texts(pa.array([text])))
    quantized_log_odds = (
        mixer.votes(windows, mixing._word_depths(windows)).T.copy().view(np.int8)
    )
    assert np.array_equal(
        quantized_log_odds.ravel(), np.rint(np.log(odds) * 12).clip(-127, 127)
    )


def test_scores_are_independent_of_context_cache_size(spark):
    train_docs = make_documents(
        spark, [prose(n, lang=("north", "south")[n % 2]) for n in range(60)]
    )
    docs = make_documents(
        spark, [prose(1), prose(99, lang="south"), *make_edge_case_rows()]
    )
    joined_scores, cached_scores = (
        sorted((row.doc_id or -1, row.score) for row in scored.collect())
        for scored in (
            score_documents(docs, train_docs, slot_bits) for slot_bits in (6, 14)
        )
    )
    assert np.array(joined_scores) == pytest.approx(np.array(cached_scores), rel=1e-6)


def compute_context_keys(texts):
    windows, _ = byte_windows(mixing.normalise_texts(texts))
    return np.concatenate(mixing._context_keys(windows, mixing._word_depths(windows)))


@pytest.fixture(scope="module")
def varied_texts():
    """Return synthetic texts covering prose, words of every length, and edge-case bytes."""
    varied_length_words = " ".join("abcdefghij"[:size] for size in range(11))
    return pa.array(
        [*map(prose, range(20)), "", varied_length_words, "ёжик \0\0\0\0\0\0\0\0\0 a b"]
    )


def test_single_sort_computes_counts_for_all_predictors(varied_texts, monkeypatch):
    keys = compute_context_keys(varied_texts)
    unique_counts = np.unique_counts
    sorted_sizes = []

    def spy_unique_counts(values):
        sorted_sizes.append(len(values))
        return unique_counts(values)

    monkeypatch.setattr(np, "unique_counts", spy_unique_counts)
    partial_counts = mixing._partial_counts_by_shard(iter([varied_texts]), 1)
    batches = (
        pa.record_batch(columns, mixing._PACKED_BLOCK_SCHEMA)
        for columns in partial_counts
    )
    [counts] = map(pa.RecordBatch.to_pydict, mixing._reduce_shard(batches))
    assert dict(zip(counts["key"], counts["seen"])) == Counter(
        keys.view(np.int64).tolist()
    )
    assert sum(sorted_sizes) == len(keys) // 4


@pytest.mark.parametrize("slot_count", [2**6, 2**14, 2**20])
def test_uncached_keys_are_exactly_those_without_a_slot(varied_texts, slot_count):
    known_keys = compute_context_keys(varied_texts[10:])
    slot_keys = np.full(slot_count, 0xF8 << 56, np.uint64)
    slot_keys[mixing._hash_to_slots(known_keys, slot_count)] = known_keys
    fully_cached = mixing._fully_cached_slots(slot_keys)
    for texts in varied_texts, pa.array([""]):
        uncached_keys = mixing._find_uncached_keys(texts, slot_keys, fully_cached)
        assert np.array_equal(
            uncached_keys, np.setdiff1d(compute_context_keys(texts), slot_keys)
        )


def test_empty_inputs(spark):
    empty_df = make_documents(spark, [])
    assert score_documents(empty_df, empty_df, slot_bits=6).collect() == []
    [untrained_row] = score_documents(
        make_documents(spark, ["a b"]), empty_df, slot_bits=6
    ).collect()
    assert untrained_row[1:] == pytest.approx(
        (3, 0, 0, 0, -40 * math.log10(2), 8), abs=1e-3
    )
