"""Tests that seed-and-extend run detection matches a brute-force search over all periods."""

import re
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import periodic_runs
from funnelhouse.llm.periodic_runs import (
    find_periodic_runs,
    locate_runs,
    trim_periodic_runs,
)
from funnelhouse.llm.queries import periodic_run_report
from tests.llm.run_model import reference_collapse_runs, reference_runs
from tests.llm.samples import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

# Small-vocabulary sequences, recursively repeated and truncated to produce nested runs.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=9),
    lambda inner: st.builds(
        lambda parts, repeats, offset: (sum(parts, []) * repeats)[
            offset : offset + 500
        ],
        st.lists(inner, max_size=3),
        st.integers(1, 5),
        st.integers(0, 7),
    ),
)


def find_actual_runs(texts, min_length=12):
    words = np.array(sum(texts, []), np.int32)
    sizes = np.array(list(map(len, texts)))
    return locate_runs(words, sizes, min_length).tolist()


def find_expected_runs(texts, min_length=12):
    offsets = np.cumsum([0, *map(len, texts)])
    return [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in reference_runs(text, min_length)
    ]


@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=3),
    st.sampled_from([2, 3, 7, 12]),
)
@settings(deadline=None, max_examples=400)
def test_runs_match_brute_force_search(texts, min_length):
    assert find_actual_runs(texts, min_length) == find_expected_runs(texts, min_length)


def test_detects_minimum_length_run_at_every_period_and_offset():
    for period in [*range(1, 50), 95, 96, 97, 191, 192]:
        length = max(12, 2 * period)
        run = [n % period for n in range(length)]
        for offset in range(min(period, 50) + 1):
            prefix = list(range(-offset, 0))
            assert find_actual_runs([prefix + run]) == [
                [offset, offset + length, period]
            ]
            assert find_actual_runs([prefix + run[:-1], run[-1:]]) == []


@pytest.mark.parametrize("multiplier", [periodic_runs._ODD_MULTIPLIER, np.uint64(0)])
def test_detects_nested_runs_despite_hash_collisions(monkeypatch, multiplier):
    monkeypatch.setattr(periodic_runs, "_ODD_MULTIPLIER", multiplier)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [fibonacci, previous, [0] * 300 + [1] + [0] * 300]
    assert find_actual_runs(texts) == find_expected_runs(texts)


def test_long_run_is_extended_once():
    matcher = periodic_runs._GallopingMatcher
    with patch.object(
        matcher, "agreement", autospec=True, side_effect=matcher.agreement
    ) as spy:
        assert find_actual_runs([[0, 1] * 100_000]) == [[0, 200_000, 2]]
    assert spy.call_count == 2


def test_long_fibonacci_word_has_expected_run_count():
    """The n-th Fibonacci word has 2 F(n - 2) - 3 runs (Kolpakov and Kucherov, 1999)."""
    words = [[0], [0, 1]]
    while len(words[-1]) < 10_000:
        words.append(words[-1] + words[-2])
    runs = locate_runs(np.array(words[-1], np.int32), np.array([len(words[-1])]), 2)
    assert len(runs) == 2 * len(words[-3]) - 3


def test_handles_edge_case_rows(spark):
    line = prose(1, 20)
    repetitive_texts = [
        f" {line}\n{line}\r\n{line}\t",
        "ha " * 11,
        "ha\v" * 12,
        "ha Ha " * 6,
        "é\xa0" * 40,
    ]
    rows = [
        *make_edge_case_rows(),
        *({"doc_id": n, "text": text} for n, text in enumerate(repetitive_texts)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "runs", "collapsed")
    runs_df = find_periodic_runs(docs)
    assert runs_df.columns == docs.columns
    expected = []
    for row in rows:
        runs = reference_runs(words := split_words(row["text"]))
        expected.append((row["doc_id"], runs, reference_collapse_runs(words, runs)))
    actual = [
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed)
        for row in runs_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_trimming_drops_repeats_and_preserves_whitespace(spark):
    def reference_trim(text):
        runs = reference_runs(split_words(text))
        dropped_indices = {
            n
            for start, length, period in runs
            for n in range(start + period, start + length)
        }
        tokens = re.findall(r"(?a)\s*\S+|\s+", text or "")
        return text and "".join(
            token for n, token in enumerate(tokens) if n not in dropped_indices
        ), len(dropped_indices)

    nested = ("é " * 13 + "🔥\v") * 3
    repetitive_texts = [
        "Top\n" + "\tgo on\n" * 9 + "\nEnd ",
        "a " * 11 + "a",
        "a",
        nested,
        nested.strip(),
    ]
    assert reference_trim(repetitive_texts[0]) == ("Top\n\tgo on\n\nEnd ", 16)
    rows = [
        *make_edge_case_rows(),
        *({"doc_id": n, "text": text} for n, text in enumerate(repetitive_texts)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "trimmed", "dropped_words"
    ).coalesce(1)
    trimmed_df = trim_periodic_runs(docs)
    assert trimmed_df.columns == docs.columns
    actual = trimmed_df.select("doc_id", "text", "dropped_words").collect()
    assert sort_rows(actual) == sort_rows(
        (r["doc_id"], *reference_trim(r["text"])) for r in rows
    )


def test_report_breaks_length_ties_by_earliest_run(spark):
    docs = make_documents(spark, ["x " + "a b c " * 4 + "a " + "y " * 13, None])
    report = sorted(row[:6] for row in periodic_run_report(docs).collect())
    assert report == [(0, 2, 1, 13, 3, 4333), (1, 0, None, None, None, None)]


def test_empty_input(spark):
    assert find_periodic_runs(make_documents(spark, [])).collect() == []
    assert trim_periodic_runs(make_documents(spark, [])).collect() == []
