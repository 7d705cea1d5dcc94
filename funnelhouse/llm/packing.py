"""Pack documents into training sequences, splitting only those that are longer than a sequence.

Uses best-fit decreasing bin packing (Ding et al., 2024), planned on the length histogram (Krell
et al., 2021). Pieces of equal length are interchangeable, as are sequences with equal free space,
so the plan stores ranges of both and its size depends only on the capacity. Each piece is then
assigned a slot by joining on its length and its rank among the pieces of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import OrderedGroups, group_row_number
from funnelhouse.llm.rows import row_struct
from funnelhouse.llm.texts import (
    limit_arrow_batch_size,
    chunk_slices,
    start_offsets,
    text_or_empty,
)
from funnelhouse.llm.tokens import Encoder, Vocabulary, create_encoder_cache

# Decode the binary `ids` column with `numpy.frombuffer(ids, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 2**23


class SlotAllocation(NamedTuple):
    """Slots for `count` equal-length pieces in consecutive sequences, `abreast` per sequence."""

    length: int
    first_rank: int
    count: int
    abreast: int
    first_sequence: int
    first_offset: int


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int) -> DataFrame:
    """Pack documents into training sequences with `sequence_id`, `length`, `ids` and `pieces`.

    `pieces` gives the boundaries for attention masking. See `split_into_pieces` and
    `assign_pieces_to_sequences` for edge cases.
    """
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, vocabulary, capacity), capacity
    )
    piece_struct = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.expr(
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, append the end token, and split it into pieces of `capacity` tokens.

    The last piece may be shorter. Each row has the `doc_id`, zero-based `piece` index, `start` token
    offset in the document, `length` and token `ids`. Null or empty text yields only the end token,
    and long texts are never truncated. Rows with null or duplicate ids are processed normally,
    other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Workers reuse broadcast values, so the cache of encoded words persists across tasks.
    encoder_cache = docs.sparkSession.sparkContext.broadcast(
        create_encoder_cache(vocabulary)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, encoder_cache.value)
        for batch in batches:
            for chunk in chunk_slices(batch["size"].to_numpy(), _CHUNK_BYTES):
                ids, sizes = encoder.encode(batch["text"][chunk])
                yield _build_piece_batch(batch["doc_id"][chunk], ids, sizes, capacity)

    limit_arrow_batch_size(docs)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.withColumn("size", F.octet_length("text")).mapInArrow(
        tokenize_and_split, schema
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` to rows like those of `split_into_pieces`.

    Equal-length pieces are assigned slots in order of `doc_id` (nulls first), then `piece`. The
    result is therefore independent of row order and partitioning, except that rows tied on all three
    may swap slots. Existing columns with the new names are replaced. Empty input returns no rows.
    """
    keyed = pieces.select("length", "doc_id", "piece", row_struct())
    materialized = materialize(
        keyed.withColumn("serial", F.monotonically_increasing_id())
    )
    # At most `capacity` distinct lengths are valid, so one extra row exposes an out-of-range length.
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), SlotAllocation._fields)
    )

    by_length = OrderedGroups.of(
        materialized, ["length"], ["doc_id", "piece", "serial"]
    )
    ranked = by_length.annotate(rank=group_row_number()).rows()
    join_condition = F.expr(
        "size = length AND rank >= first_rank AND rank < first_rank + count"
    )
    return (
        ranked.selectExpr("row", "length AS size", "rank - 1 AS rank")
        .join(F.broadcast(plan), join_condition)
        .withColumn("row", F.col("row").dropFields("sequence_id", "offset"))
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV abreast AS sequence_id",
            "first_offset + (rank - first_rank) % abreast * length AS offset",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing for `histogram[length]` pieces of each length.

    The fullest sequence that fits a piece remains the best fit until no more pieces of that length
    fit, so a whole range of equally full sequences is filled in one step. Each length adds at most
    two ranges, and every other step halves a range's free space. This bounds the plan at about
    `2 * capacity * log2(capacity)` steps, regardless of the number of pieces.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    # Ranges are (free space, first sequence id, sequence count), sorted fullest first.
    # Start with one empty sequence per piece, which is always enough.
    seq_ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, num_seqs = seq_ranges.pop(
                bisect_left(seq_ranges, (length,))
            )
            pieces_per_seq = min(free_space // length, count - rank)
            num_used = min(num_seqs, (count - rank) // pieces_per_seq)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_used * pieces_per_seq,
                    pieces_per_seq,
                    first_seq,
                    capacity - free_space,
                )
            )
            rank += num_used * pieces_per_seq
            insort(
                seq_ranges, (free_space - pieces_per_seq * length, first_seq, num_used)
            )
            if num_used < num_seqs:
                insort(
                    seq_ranges, (free_space, first_seq + num_used, num_seqs - num_used)
                )
    return plan


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - start_offsets(piece_counts)[doc_idx]
    length = np.minimum(capacity, sizes[doc_idx] - piece_idx * capacity)
    byte_offsets = np.r_[0, np.cumsum(length)] * TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
