"""Apply vectorized functions to a text column in size-bounded chunks of whole texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.session import set_default

CHUNK_BYTES = 2**20
SPACE = ord(" ")
# This byte never occurs in valid UTF-8, so it is a safe sentinel for the start and end of a text.
BOUNDARY_BYTE = 0xFF


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    fields: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add columns by applying `compute` to each chunk of texts, without a shuffle.

    Only the `text` column is sent to Python. Existing columns with the same names are replaced.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.record_batch(list(compute(chunk)), schema=fields).to_struct_array()
            for chunk in text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(chunk_results, pa.struct(fields)).combine_chunks()

    limit_arrow_batch_size(docs)
    result_struct = F.arrow_udf(compute_batch, from_arrow_schema(fields))(
        text_or_empty()
    )
    # The generator blocks predicate pushdown, so the UDF runs once however its result is used.
    return docs.drop(*fields.names).select("*", F.inline(F.array(result_struct)))


def summarize(
    docs: DataFrame,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    fields: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a DataFrame from the columnar batches `compute` yields for each partition's text chunks."""

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in text_chunks(batch[0], chunk_bytes)
        )
        return (
            pa.record_batch(list(columns), schema=fields) for columns in compute(chunks)
        )

    limit_arrow_batch_size(docs)
    return docs.select(text_or_empty()).mapInArrow(
        compute_partition, from_arrow_schema(fields)
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the 64 MiB default Arrow batch size, since the JVM and Python hold several copies."""
    set_default(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8000000"
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `max_size`; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                end_offsets.searchsorted(
                    end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about `chunk_bytes` bytes."""
    return (
        texts[chunk_slice]
        for chunk_slice in chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes.

    `bytes.split` and `bytes.lower` are ASCII-only, which word splitting in this package relies on.
    """
    return texts.cast(pa.large_binary()).to_pylist()


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset (the exclusive prefix sum of `sizes`)."""
    return np.cumsum(sizes) - sizes


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of all words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = word_lists.flatten().dictionary_encode()
    # Leading or trailing whitespace produces empty strings, which must be filtered out.
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    offsets = np.r_[0, np.cumsum(is_word)][word_lists.offsets.to_numpy()]
    return words.filter(is_word), np.diff(offsets)


def normalize_separators(texts: pa.Array, separators: bytes) -> pa.Array:
    """Normalize each text to its words, each followed by a single space.

    Words are delimited by spaces and the ASCII characters in `separators`.
    """
    data, sizes = _concat_with_padding(texts, b"", b" ")
    translated = data.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    data = np.frombuffer(translated, np.uint8)
    in_word = data != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = np.r_[
        0, np.add.reduceat(keep_mask, start_offsets(sizes), dtype=np.int64).cumsum()
    ]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])
    )


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding 8-byte windows packed as big-endian integers, and the window count per text.

    One window ends at each byte and one at the end-of-text marker. `BOUNDARY_BYTE` serves as both
    the left padding and the end-of-text marker.
    """
    boundary = bytes([BOUNDARY_BYTE])
    data, sizes = _concat_with_padding(texts, boundary * 7, boundary)
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
    ends_in_text = np.ones(len(data), bool)
    ends_in_text[start_offsets(sizes)[:, None] + np.arange(7)] = False
    return windows[ends_in_text[7:]], sizes - 7


def to_padded_rows(
    values: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reshape each text's values into zero-padded rows; return the rows and row count per text."""
    row_counts = np.maximum(1, -(-sizes // width))
    run_lengths = np.column_stack([sizes, row_counts * width - sizes]).ravel()
    is_value = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    rows = np.zeros(len(is_value), values.dtype)
    rows[is_value] = values
    return rows.reshape(-1, width), row_counts


def _concat_with_padding(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return concat_bytes(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
    )
