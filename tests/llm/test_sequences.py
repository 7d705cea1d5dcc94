"""Test segment boundaries in training rows and the lower bound on the packed sequence count."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from funnelhouse.llm.packing import TOKEN_ID_DTYPE
from funnelhouse.llm.sequences import (
    IGNORE_INDEX,
    sequence_count_lower_bound,
    summarize_packing,
    build_training_rows,
)

PACKED_SCHEMA = "sequence_id bigint, length bigint, ids binary, pieces array<struct<length: bigint>>"


def make_packed_sequences(spark, sequences):
    """Build a DataFrame like `pack_documents` output, given each sequence's segments as id lists."""
    rows = [
        (
            n,
            sum(map(len, segments)),
            np.array(sum(segments, []), TOKEN_ID_DTYPE).tobytes(),
            [*zip(map(len, segments))],
        )
        for n, segments in enumerate(sequences)
    ]
    return spark.createDataFrame(rows, PACKED_SCHEMA).coalesce(1)


def brute_force_min_sequences(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences by trying every placement of every segment."""
    if not lengths:
        return len(bin_loads)
    candidates = {
        tuple(sorted([*bin_loads[:n], load + lengths[0], *bin_loads[n + 1 :]]))
        for n, load in enumerate([*bin_loads, 0])
        if load + lengths[0] <= capacity
    }
    return min(
        brute_force_min_sequences(lengths[1:], capacity, candidate)
        for candidate in candidates
    )


def test_positions_segment_ids_and_labels_respect_segment_boundaries(spark):
    sequences = make_packed_sequences(spark, [[[5, 6, 1], [7, 1]], [[1], [8, 1]]])
    assert sorted(build_training_rows(sequences, 5, pad_id=9).collect()) == [
        (
            0,
            [5, 6, 1, 7, 1],
            [0, 1, 2, 0, 1],
            [1, 1, 1, 2, 2],
            [IGNORE_INDEX, 6, 1, IGNORE_INDEX, 1],
        ),
        (
            1,
            [1, 8, 1, 9, 9],
            [0, 0, 1, 0, 0],
            [1, 2, 2, 0, 0],
            [-100, -100, 1, -100, -100],
        ),
    ]
    padded_df = build_training_rows(sequences, 2**20, pad_id=9)
    prefixes_df = padded_df.selectExpr(
        "size(labels)", "slice(input_ids, 1, 4)", "slice(segment_ids, 1, 4)"
    )
    assert prefixes_df.tail(1) == [(2**20, [1, 8, 1, 9], [1, 2, 2, 0])]
    assert build_training_rows(sequences.limit(0), 5, pad_id=9).isEmpty()
    with pytest.raises(PythonException, match="5 tokens does not fit 4"):
        build_training_rows(sequences, 4, pad_id=9).collect()


@given(st.data(), st.integers(1, 15))
@settings(deadline=None, max_examples=300)
def test_lower_bound_is_between_trivial_bound_and_optimum(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=7))
    bound = sequence_count_lower_bound(Counter(lengths), capacity)
    assert (
        sum(lengths) / capacity <= bound <= brute_force_min_sequences(lengths, capacity)
    )


def test_packing_summary_shows_unavoidable_padding(spark):
    segments_df = spark.range(200).selectExpr("if(id < 100, 7, 5) AS length")
    assert summarize_packing(segments_df, 10) == (200, 1200, 150, 300, 150)
    assert summarize_packing(segments_df.limit(0), 10) == (0, 0, 0, 0, 0)
