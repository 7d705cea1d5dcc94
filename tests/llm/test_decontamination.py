"""Tests for benchmark decontamination, comparing filtered banded search with full alignment."""

import random
import re
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import decontamination
from funnelhouse.llm.decontamination import (
    LeakMatchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import (
    make_documents,
    from_tuples,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return from_tuples(spark, items, item_id=pa.int64(), text=pa.string())


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@cache
def passages_held(item, text):
    """Return (item offset, edit distance) matches by aligning each passage with the full text."""
    item_codes, text_codes = (
        np.array(list(map(ord, string))) for string in (item, text)
    )
    offsets = np.arange(len(item))
    positions = np.arange(len(text) + 1, dtype=np.int16)[:, None]
    costs = np.zeros((len(positions), len(item)), np.int16)
    edits_by_offset = {}
    for size in range(1, 150):
        max_lengths = np.minimum(len(item) - offsets, 149)
        is_candidate = (size <= max_lengths) & (costs.min(axis=0) <= max_lengths // 10)
        offsets = offsets[is_candidate]
        costs = costs[:, is_candidate] + 1
        is_match = text_codes[:, None] == item_codes[offsets + size - 1]
        costs[1:] = np.minimum(costs[1:], costs[:-1] - is_match)
        costs = np.minimum.accumulate(costs - positions) + positions
        for offset, edits in zip(offsets.tolist(), costs.min(axis=0).tolist()):
            if size >= min(len(item), 75) and edits <= size // 10:
                edits_by_offset.setdefault(offset, edits)
    return sorted(edits_by_offset.items())


def apply_random_edits(text, rng, rate):
    chars = (
        rng.choice(["", "é", char + "z"]) if rng.random() < rate else char
        for char in text
    )
    return "".join(chars)


@pytest.mark.parametrize(("block_windows", "hits_at_once"), [(20_000, 2**21), (7, 50)])
def test_leaks_match_full_alignment(spark, monkeypatch, block_windows, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = list(enumerate(prose(700 + size, size) for size in (6, 12, 17, 30, 45)))
    texts = [
        prose(n, n % 3 * 10)
        + apply_random_edits(items[n % 5][1], rng, n / 400)
        + prose(-n, n % 2 * 10)
        for n in range(80)
    ]
    config = LeakMatchConfig(block_windows=block_windows)
    expected = [
        [
            (item_id, *passage)
            for item_id, item in items
            for passage in passages_held(normalize_text(item), normalize_text(text))
        ]
        for text in texts
    ]
    assert 20 < sum(map(bool, expected)) < 70
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, items), config
    )
    assert {row.doc_id: row.leaks for row in leaks_df.collect()} == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("size", "edits"), [(75, 0), (75, 7), (100, 0), (100, 10), (140, 14)]
)
def test_detects_excerpts_at_every_offset(spark, size, edits):
    item = normalize_text(prose(700, 100)).replace(" ", "y")
    excerpts = [
        list(item[start : start + size]) for start in range(len(item) - size + 1)
    ]
    for start, chars in enumerate(excerpts):
        # Alternate between evenly spaced synthetic edits and edits clustered in the middle.
        positions = (
            range(8, size, 9) if start % 2 else range(size // 2 - edits, size, 2)
        )
        for position in positions[:edits]:
            chars[position] = ["é", "", chars[position] + "z"][start % 3]
    texts = [
        f"{prose(n, 5)} {''.join(chars)} {prose(-n, 5)}"
        for n, chars in enumerate(excerpts)
    ]
    results = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, [(1, item)])
    ).collect()
    edit_distances = [
        leak.edits
        for row in results
        for leak in row.leaks
        if leak.item_offset == row.doc_id
    ]
    assert len(edit_distances) == len(texts) and max(edit_distances) <= edits


def test_drops_only_contaminated_rows(spark):
    item = prose(700, 60)
    contaminated_texts = [
        f"{prose(1, 30_000)} {item.upper()}",
        item[90:260].replace(" ", " \n "),
    ]
    contaminated_texts.append(normalize_text(item)[:72])
    clean_rows = [
        {"doc_id": 5, "text": item[:60]},
        {"doc_id": 6, "text": item[60:120]},
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*contaminated_texts, *clean_rows]), "leaks", "digest"
    ).coalesce(1)
    benchmark_df = make_benchmark(
        spark, [(None, item), (None, item), (1, None), (2, "ka")]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes
    expected = [(row["doc_id"], row["text"]) for row in clean_rows]
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("block_windows", [20_000, 100])
def test_short_items_match_on_word_boundaries_and_single_words_are_mentions(
    spark, block_windows
):
    # The questions are synthetic.
    benchmark_df = make_benchmark(
        spark, enumerate(["Who wrote Kamiro?", "谁写了这本书", "ka", None])
    )
    texts = [
        "Quiz: WHO wrote\nKamiro.",
        "who wrote Kamirota",
        "请问谁写了这本书呢",
        "ka",
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        benchmark_df,
        LeakMatchConfig(block_windows=block_windows),
    )
    leaks = [row.leaks for row in sorted(leaks_df.collect())]
    assert leaks == [[(0, 0, 0)], [], [(1, 0, 0)], []]
    assert [row.mentions for row in sorted(leaks_df.collect())] == [[], [], [], [2]]


def test_band_count_does_not_grow_with_repeat_length(spark):
    item = f"{prose(700, 12)} {'0, ' * 60}"
    [block] = decontamination._build_tile_blocks(
        make_benchmark(spark, [(1, item)]), LeakMatchConfig()
    )
    index, band_counts = block.index, []
    for repeats in (1000, 32_000):
        with patch.object(
            index, "_promising_starts", wraps=index._promising_starts
        ) as spy:
            [[leaks]] = index.search(pa.array(["0, " * repeats]))
        assert sorted(leak[1:] for leak in leaks) == passages_held(
            normalize_text(item), "0 " * 99
        )
        band_counts.append(sum(len(call.args[1]) for call in spy.call_args_list))
    assert band_counts[0] == band_counts[1] < 1000


def test_duplicate_items_are_split_across_lazily_indexed_blocks(spark):
    benchmark_df = make_benchmark(spark, [(n, prose(700, 15)) for n in range(3000)])
    config = LeakMatchConfig(
        block_windows=1000 * LeakMatchConfig().passage_lengths()[-1]
    )
    blocks = list(decontamination._build_tile_blocks(benchmark_df, config))
    assert sum(len(block.tiles) for block in blocks) == 3000
    assert all(
        len(block.tiles) < 1100 and "index" not in vars(block) for block in blocks
    )


def test_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    leaks_df = find_leaks(
        make_documents(spark, [prose(1), None]), make_benchmark(spark, [])
    )
    assert [row.leaks for row in leaks_df.collect()] == [[], []]
