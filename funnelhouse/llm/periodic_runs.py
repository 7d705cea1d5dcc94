"""Detect and collapse periodic runs (tandem repeats) of words in text.

In a run with period q, each word equals the word q positions later, for at least `min_length - q`
and at least q consecutive words. Every run therefore overlaps itself by at least half of
`min_length`, so k-grams of that length are indexed. Two occurrences of a k-gram in the same text
form a seed, which is extended in both directions at its lag. Coverage is tracked per lag so that
other seeds in the same match are not extended again.

Longer lags guarantee longer overlaps and can use longer k-grams: an overlap of 2k words contains a
k-gram that starts at a multiple of k. This misses no runs and yields O(n log n) seeds even for a
text of n identical words. K-grams are compared by hash, but extension compares the actual words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.rows import row_struct
from funnelhouse.llm.texts import (
    SPACE,
    annotate,
    concat_bytes,
    dictionary_encode_words,
    chunk_slices,
    start_offsets,
)

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RUNS_SCHEMA = pa.schema({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})
_TRIMMED_SCHEMA = pa.schema({"trimmed": pa.string(), "dropped_words": pa.int64()})
# Each index entry packs a k-gram's hash into the high 32 bits and its position into the low 32 bits.
_POSITION_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS_PER_BLOCK = 2048


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add `runs` and `collapsed` (the text with runs reduced to one period) without a shuffle.

    A run is a maximal periodic word sequence spanning at least `min_length` words and at least twice
    its smallest period. Its `start`, `length` and `period` are measured in words. Runs may overlap
    and are sorted by start, then period. Words are compared exactly, and retained words are joined
    with single spaces.

    Null or blank text has no runs and collapses to ''. Texts are never truncated. All rows are
    preserved, including those with nulls or duplicates. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def collapse_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words, word_counts = dictionary_encode_words(texts)
        start, end, period = locate_runs(
            words.indices.to_numpy(), word_counts, min_length
        ).T
        offsets = np.r_[0, np.cumsum(word_counts)]
        relative_start = start - offsets[offsets.searchsorted(start, "right") - 1]
        runs = pa.StructArray.from_arrays(
            [relative_start, end - start, period], fields=_RUN_TYPE
        )
        runs_per_text = pa.ListArray.from_arrays(start.searchsorted(offsets), runs)
        return runs_per_text, _remove_word_ranges(words, offsets, start + period, end)

    return annotate(docs, collapse_batch, _RUNS_SCHEMA)


def trim_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Remove each run's repetitions from `text` and count the removed words in `dropped_words`.

    Retains the same words as `find_periodic_runs` but preserves line breaks and indentation: only
    the dropped words and their preceding whitespace are removed. Null texts and texts without runs
    are unchanged. Other edge cases are handled as in `find_periodic_runs`.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def trim_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, word_counts = dictionary_encode_words(texts)
        start, end, period = locate_runs(
            words.indices.to_numpy(), word_counts, min_length
        ).T
        is_dropped = _interval_mask(len(words), start + period, end)
        dropped_counts = np.diff(
            np.r_[0, np.cumsum(is_dropped)][np.r_[0, np.cumsum(word_counts)]]
        )
        trimmed_texts = _remove_byte_ranges(texts, start + period - 1, end - 1)
        return pc.if_else(dropped_counts > 0, trimmed_texts, None), dropped_counts

    trimmed = annotate(docs.select("text", row_struct()), trim_batch, _TRIMMED_SCHEMA)
    row = (
        F.col("row")
        .withField("text", F.coalesce("trimmed", "text"))
        .dropFields("dropped_words")
    )
    return trimmed.withColumn("row", row).select("row.*", "dropped_words")


def locate_runs(
    words: np.ndarray, word_counts: np.ndarray, min_length: int
) -> np.ndarray:
    """Return (start, end, period) rows, given concatenated word IDs and each text's word count."""
    text_start = np.repeat(start_offsets(word_counts), word_counts)
    text_end = np.repeat(np.cumsum(word_counts), word_counts)
    forward = _GallopingMatcher(words)
    backward = _GallopingMatcher(words[::-1])
    n_words = len(words)
    # End position of the most recent match at each lag.
    covered_until = np.zeros(word_counts.max(initial=0) + 1, np.int64)
    periods: dict[tuple[int, int], int] = {}
    for lefts, rights in _iter_seed_pairs(words, text_end, min_length):
        is_uncovered = rights >= covered_until[rights - lefts]
        for left, right in zip(
            lefts[is_uncovered].tolist(), rights[is_uncovered].tolist()
        ):
            lag = right - left
            if right < covered_until[lag]:
                continue
            max_backward = left - int(text_start[left])
            max_forward = int(text_end[left]) - right
            start = left - backward.agreement(
                n_words - left, n_words - right, max_backward
            )
            end = right + forward.agreement(left, right, max_forward)
            # The span also repeats at multiples of this lag, but those cannot be its smallest period.
            covered_until[lag : end - start : lag] = end
            if end - start >= max(min_length, 2 * lag):
                periods[start, end] = min(lag, periods.get((start, end), lag))
    runs = np.array([(*span, lag) for span, lag in periods.items()], np.int64).reshape(
        -1, 3
    )
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _GallopingMatcher:
    """Compares array slices as bytes, doubling the step size while they match."""

    def __init__(self, values: np.ndarray):
        self._data = values.tobytes()
        self._width = values.itemsize
        self._view = memoryview(self._data)

    def agreement(self, left: int, right: int, limit: int) -> int:
        """Return the length of the longest common prefix at two positions, capped at `limit`."""
        matched, step = 0, 4
        while step := min(step, limit - matched):
            chunk = self._view[
                (left + matched) * self._width : (left + matched + step) * self._width
            ]
            if self._data.startswith(chunk, (right + matched) * self._width):
                matched, step = matched + step, 2 * step
            else:
                limit, step = matched + step - 1, step // 2
        return matched


def _iter_seed_pairs(
    words: np.ndarray, text_end: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of position pairs with matching k-grams in one text, sorted by left position."""
    occurrences, spans, offset = [], [], 0
    for index, stride, lags in _iter_lag_bands(words, text_end, min_length):
        positions = (index & _POSITION_MASK).astype(np.int32)
        is_anchor = positions % stride == 0
        # An anchor's matches are contiguous in the sorted index.
        low, high = (
            index.searchsorted(index[is_anchor] + lag)
            for lag in (lags.start, lags.stop)
        )
        spans.append(
            np.column_stack([positions[is_anchor], offset + low, high - low])[
                high > low
            ]
        )
        occurrences.append(positions)
        offset += len(positions)
    if not spans:
        return
    occurrences = np.concatenate(occurrences)
    spans = np.concatenate(spans)
    anchors, match_starts, counts = spans[spans[:, 0].argsort(kind="stable")].T
    for block in chunk_slices(counts, _SEEDS_PER_BLOCK):
        lefts = np.repeat(anchors[block], counts[block])
        match_offsets = np.repeat(
            match_starts[block] - start_offsets(counts[block]), counts[block]
        )
        rights = occurrences[match_offsets + np.arange(len(lefts))]
        in_same_text = rights < text_end[lefts]
        yield lefts[in_same_text], rights[in_same_text]


def _iter_lag_bands(
    words: np.ndarray, text_end: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, int, range]]:
    """Yield the repeated k-gram index, anchor stride and lag range for each lag band."""
    k = (min_length + 1) // 2
    hashes = text_end.astype(np.uint64) * _ODD_MULTIPLIER
    for shift in range(min(k, len(words))):
        stop = len(words) - shift
        hashes[:stop] = _combine_hashes(hashes[:stop], words[shift:].astype(np.uint64))
    index = _index_repeated_kgrams(
        hashes, np.flatnonzero(np.arange(len(words)) + k <= text_end)
    )
    if len(index):
        yield index, 1, range(1, 2 * k)
    while len(index):
        yield index, k, range(2 * k, 4 * k)
        # A 2k-gram can repeat only if both of its halves do.
        is_repeated = np.zeros(len(words), bool)
        is_repeated[index & _POSITION_MASK] = True
        positions = np.flatnonzero(is_repeated[:-k] & is_repeated[k:])
        positions = positions[positions + 2 * k <= text_end[positions]]
        hashes[positions] = _combine_hashes(hashes[positions], hashes[positions + k])
        index = _index_repeated_kgrams(hashes, positions)
        k = 2 * k


def _combine_hashes(hashes: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) + other) * _ODD_MULTIPLIER


def _index_repeated_kgrams(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Build a sorted index of the k-grams that occur more than once among the given positions."""
    index = np.sort(hashes[places] & ~_POSITION_MASK | places.astype(np.uint64))
    matches_previous = np.zeros(len(index) + 1, bool)
    matches_previous[1:-1] = index[1:] ^ index[:-1] <= _POSITION_MASK
    return index[matches_previous[1:] | matches_previous[:-1]]


def _remove_word_ranges(
    words: pa.DictionaryArray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Rebuild the texts delimited by `offsets`, omitting the words in each [start, end) range."""
    retained = np.flatnonzero(~_interval_mask(len(words), starts, ends))
    texts = pa.ListArray.from_arrays(
        retained.searchsorted(offsets), words.take(retained).cast(pa.string())
    )
    return pc.binary_join(texts, " ")


def _remove_byte_ranges(
    texts: pa.Array, last_kept: np.ndarray, last_dropped: np.ndarray
) -> pa.Array:
    """Remove the bytes between the ends of each pair of words, indexed across all texts."""
    data, byte_lengths = concat_bytes(texts)
    offsets = np.r_[0, np.cumsum(byte_lengths)]
    is_space = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.r_[is_space, True]
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    retained = np.flatnonzero(
        ~_interval_mask(len(data), word_ends[last_kept], word_ends[last_dropped])
    )
    buffers = map(pa.py_buffer, (retained.searchsorted(offsets), data[retained]))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())


def _interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions in any interval. Intervals may overlap."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
