"""Serialize rows of 64-bit integers into binary blocks so array jobs can shuffle them cheaply.

A block holds the rows from one sender to one receiver. Large blocks are compressed individually.
Small ones are sliced from the array in a single vectorized operation, so the cost stays linear in
the row count even when there are so many receivers that each gets a single row.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelhouse.llm.texts import concat_bytes, start_offsets

_MIN_ROWS_TO_COMPRESS = 256


def pack_columns(sizes: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """Pack the columns into binary blocks, where block `i` holds the next `sizes[i]` rows."""
    rows = np.column_stack([column.view(np.uint64) for column in columns]).view(
        np.uint8
    )
    offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)] * rows.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    uncompressed = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
    is_large = sizes >= _MIN_ROWS_TO_COMPRESS
    # Transpose to group bytes of equal significance (byte shuffle), which improves compression.
    compressed = [
        pa.compress(rows[start : start + size].T.tobytes(), "zstd", asbytes=True)
        for start, size in zip(start_offsets(sizes)[is_large], sizes[is_large])
    ]
    return pc.replace_with_mask(
        uncompressed, is_large, pa.array(compressed, uncompressed.type)
    ).cast(pa.binary())


def unpack_columns(batch: pa.RecordBatch, column_count: int) -> np.ndarray:
    """Unpack all blocks into uint64 columns, using each block's `size` and `packed` bytes."""
    sizes = batch["size"].to_numpy()
    packed = batch["packed"]
    row_width = 8 * column_count
    starts = start_offsets(sizes)
    is_small = sizes < _MIN_ROWS_TO_COMPRESS
    rows = np.empty((sizes.sum(), row_width), np.uint8)
    rows[np.repeat(is_small, sizes)] = concat_bytes(packed.filter(is_small))[0].reshape(
        -1, row_width
    )
    for block_idx in np.flatnonzero(~is_small):
        block_rows = rows[starts[block_idx] : starts[block_idx] + sizes[block_idx]]
        byte_planes = pa.decompress(
            packed[block_idx].as_buffer(), block_rows.size, "zstd"
        )
        block_rows[:] = np.frombuffer(byte_planes, np.uint8).reshape(row_width, -1).T
    return rows.view(np.uint64).T.copy()
