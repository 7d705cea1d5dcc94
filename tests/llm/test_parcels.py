"""Tests that packed columns round-trip at any size and small payloads add no compression calls."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.parcels import pack_columns, unpack_columns


def make_packed_batch(sizes, columns):
    return pa.record_batch({"size": sizes, "packed": pack_columns(sizes, *columns)})


@given(st.lists(st.sampled_from([0, 1, 3, 255, 256, 700])), st.integers(1, 3))
@settings(deadline=None)
def test_round_trip(sizes, column_count):
    sizes = np.array(sizes, np.int64)
    columns = np.random.default_rng(1).integers(
        0, 2**64, (column_count, sizes.sum()), np.uint64
    )
    batch = make_packed_batch(sizes, columns)
    assert np.array_equal(unpack_columns(batch, column_count), columns)
    assert np.array_equal(
        unpack_columns(batch[1:], column_count), columns[:, sizes[:1].sum() :]
    )


def test_small_payloads_add_no_compression_calls():
    sizes = np.r_[np.ones(10**6, np.int64), 1000]
    keys = np.arange(sizes.sum(), dtype=np.uint64)
    with patch.object(pa, "compress", wraps=pa.compress) as spy:
        assert np.array_equal(
            unpack_columns(make_packed_batch(sizes, [keys]), 1), [keys]
        )
    assert spy.call_count == 1
