"""Build fixed-length training rows from packed sequences and measure packing efficiency."""

from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.packing import TOKEN_ID_DTYPE, plan_slots
from funnelhouse.llm.texts import limit_arrow_batch_size, start_offsets

# Label value ignored by standard cross-entropy loss implementations.
IGNORE_INDEX = -100

_TENSOR_COLUMNS = ("input_ids", "position_ids", "segment_ids", "labels")
_TOKENS_PER_BATCH = 2**20


class PackingSummary(NamedTuple):
    """Summary statistics for a packing plan."""

    pieces: int
    tokens: int
    sequences: int
    padding: int
    # Lower bound on the sequence count. The packing is provably optimal if `sequences` equals it.
    lower_bound: int


def build_training_rows(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Convert each `pack_documents` sequence to four arrays of length `capacity`, without a shuffle.

    `input_ids` are padded with `pad_id`. To let the model treat each piece independently,
    `position_ids` restart at 0 for each piece and `segment_ids` number the pieces from 1 for the
    attention mask. `labels` are the token ids, with each piece's first token set to `IGNORE_INDEX`
    so it is not predicted from the previous piece. Padding has position 0, segment 0 and label
    `IGNORE_INDEX`.

    `sequence_id` is the only input column retained. A sequence longer than `capacity` raises an
    error. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    rows_per_batch = max(1, _TOKENS_PER_BATCH // capacity)

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), rows_per_batch):
                yield _pad_batch(batch.slice(offset, rows_per_batch), capacity, pad_id)

    limit_arrow_batch_size(sequences)
    packed_df = sequences.select(
        "sequence_id", "length", "ids", F.col("pieces.length").alias("sizes")
    )
    tensor_schema = ", ".join(f"{name} array<int>" for name in _TENSOR_COLUMNS)
    return packed_df.mapInArrow(pad_batches, f"sequence_id bigint, {tensor_schema}")


def summarize_packing(pieces: DataFrame, capacity: int) -> PackingSummary:
    """Summarize the packing that `assign_pieces_to_sequences` would produce.

    Uses only the length histogram, so the pieces are not shuffled. Empty input returns all zeros.
    """
    # This limit covers every distinct length, unless some length is out of range.
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    plan = plan_slots(histogram, capacity)
    num_sequences = max(
        (slots.first_sequence + slots.count // slots.abreast for slots in plan),
        default=0,
    )
    num_tokens = sum(length * count for length, count in histogram.items())
    bound = sequence_count_lower_bound(histogram, capacity)
    return PackingSummary(
        sum(histogram.values()),
        num_tokens,
        num_sequences,
        num_sequences * capacity - num_tokens,
        bound,
    )


def sequence_count_lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a bin-packing lower bound on the sequence count (Martello and Toth, 1990).

    Two pieces longer than half the capacity cannot share a sequence. A piece that leaves fewer than
    `min_length` tokens free cannot share one with any piece of at least `min_length` tokens, so
    those pieces require additional sequences.
    """
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    cumulative_pieces = list(accumulate(counts))
    cumulative_tokens = list(
        accumulate(length * count for length, count in enumerate(counts))
    )
    bound = cumulative_pieces[-1] - cumulative_pieces[capacity // 2]
    for min_length in range(1, capacity // 2 + 1):
        num_large_pieces = (
            cumulative_pieces[-1] - cumulative_pieces[capacity - min_length]
        )
        medium_piece_tokens = (
            cumulative_tokens[capacity - min_length] - cumulative_tokens[min_length - 1]
        )
        bound = max(
            bound, num_large_pieces + (medium_piece_tokens + capacity - 1) // capacity
        )
    return bound


def _pad_batch(batch: pa.RecordBatch, capacity: int, pad_id: int) -> pa.RecordBatch:
    lengths = batch["length"].to_numpy()
    if lengths.max() > capacity:
        raise ValueError(
            f"a sequence of {lengths.max()} tokens does not fit {capacity}"
        )
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), TOKEN_ID_DTYPE).astype(
        np.int32
    )
    piece_sizes = batch["sizes"].flatten().to_numpy()
    piece_counts = batch["sizes"].value_lengths().to_numpy()
    position_ids = _positions_within_groups(piece_sizes)
    segment_ids = np.repeat(_positions_within_groups(piece_counts) + 1, piece_sizes)
    labels = np.where(position_ids > 0, ids, IGNORE_INDEX)
    is_token = np.arange(capacity) < lengths[:, None]

    def pad_column(values: np.ndarray, pad_value: int) -> pa.Array:
        rows = np.full(is_token.shape, pad_value, np.int32)
        rows[is_token] = values
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * capacity, rows.ravel()
        )

    tensors = map(
        pad_column,
        (ids, position_ids, segment_ids, labels),
        (pad_id, 0, 0, IGNORE_INDEX),
    )
    return pa.record_batch(
        [batch["sequence_id"], *tensors], names=["sequence_id", *_TENSOR_COLUMNS]
    )


def _positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given contiguous group sizes."""
    return np.arange(sizes.sum()) - np.repeat(start_offsets(sizes), sizes)
