"""Find documents that contain an exact or approximate match of a benchmark passage.

A passage is any substring of an item that meets a minimum length. By the q-gram lemma, a match of
m characters with at most k edits preserves m + 1 - q(k + 1) of their q-grams, all within k + 1
adjacent diagonals (Rasmussen, Stoye and Myers, 2006). Shared q-grams are counted in the band that
starts at each diagonal. In bands that reach the threshold, the same lemma applied to shorter
q-grams selects candidate offsets for alignment. Neither filter produces false negatives.

Long items are indexed as overlapping tiles, so that all passages from an offset fit in one tile.
Spark builds the tiles and hash-partitions them into blocks; each search task indexes its block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.rows import row_struct
from funnelhouse.llm.texts import (
    annotate,
    limit_arrow_batch_size,
    chunk_slices,
    normalize_separators,
    start_offsets,
    text_or_empty,
)

_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "item_offset": pa.int64(), "edits": pa.int32()}
)
_OUTPUT_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE)})
# A substring of an item at `offset`, covering passages that start in its first `owned` positions.
_TILE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "owned": pa.int64(),
        "item_id": pa.int64(),
        "offset": pa.int64(),
    }
)
# Exclude mentions, which the search marks with a null offset.
_PASSAGE_LEAKS_SQL = "filter(leaks, hit -> hit.item_offset IS NOT NULL)"
# A hit is packed into one integer: the biased diagonal in this many low bits, the tile id above.
_DIAGONAL_BITS = 34
_HITS_AT_ONCE = 2**21
_BANDS_PER_BATCH = 2**10
_BAND_CACHE_SIZE = 2**15
_SHORT_QGRAM_SIZE = 4
_CHUNK_BYTES = 2**19
_SHORT_ITEM_BITS = 22
# Letters of space-delimited scripts. In other scripts a word boundary can fall anywhere.
_LETTER_PATTERN = r"[\w--[\p{Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]"
_SINGLE_WORD_RE = regex.compile(f"{_LETTER_PATTERN}*|.", regex.V1)
_INSIDE_WORD_RE = regex.compile(f"(?<={_LETTER_PATTERN}){_LETTER_PATTERN}", regex.V1)


@dataclass(frozen=True)
class LeakMatchConfig:
    """Matching criteria for leaks. Case, ASCII punctuation and spacing are always ignored."""

    # Minimum passage length, about 13 words. A shorter item is treated as a single passage.
    window_chars: int = 75
    error_rate: float = 0.1
    q: int = 8
    # Shorter items must match exactly, since allowing edits would cause false positives.
    min_item_chars: int = 24
    # Approximate offsets per index. A larger benchmark takes more passes, with the same result.
    block_windows: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 4 <= self.q <= self.min_item_chars <= self.window_chars
            or self.error_rate < 0
        ):
            raise ValueError(
                "need 4 <= q <= min_item_chars <= window_chars and error_rate >= 0"
            )

    def edit_budget(self, length: int) -> int:
        """Return the edits allowed in a passage, capped so at least one q-gram stays intact."""
        return min(int(length * self.error_rate), length // self.q - 1)

    def passage_lengths(self) -> list[int]:
        """Return the lengths to check: the minimum, and each one where the edit budget increases.

        If a passage of at least twice the minimum length matches, so does one of its halves.
        """
        longer_lengths = range(self.window_chars + 1, 2 * self.window_chars)
        breakpoints = (
            size
            for size in longer_lengths
            if self.edit_budget(size) > self.edit_budget(size - 1)
        )
        return [self.window_chars, *breakpoints]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Add `leaks`, a sorted array with one `(item_id, item_offset, edits)` per matched passage.

    `item_offset` is the passage's start in the normalised item. `edits` is the minimum edit
    distance among matches from that offset under twice the minimum length; longer matches are
    reported in parts. Texts are never truncated; null texts and empty items match nothing. Items
    shorter than `min_item_chars` must match exactly, on word boundaries. A single word under `q`
    characters is not evidence of a leak, so its `item_id` is listed in `mentions` instead.

    Items are deduplicated, and a null `item_id` is reported as null. Existing `leaks` and
    `mentions` columns are replaced; others are preserved. Texts are not shuffled if the benchmark
    fits in one block. Duplicate rows and missing ids are allowed, and empty input returns no rows.
    """
    annotated_df = _with_leaks(docs.drop("leaks", "mentions"), benchmark, matching)
    return annotated_df.selectExpr(
        "row.*",
        f"array_sort({_PASSAGE_LEAKS_SQL}) AS leaks",
        "array_sort(filter(leaks, hit -> hit.item_offset IS NULL).item_id) AS mentions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, matching)
        .where(f"size({_PASSAGE_LEAKS_SQL}) = 0")
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: LeakMatchConfig
) -> DataFrame:
    """Annotate rows with matches from the first block, then join in those from any other blocks."""
    packed_df = docs.select(
        "text", F.sha2(text_or_empty(), 256).alias("digest"), row_struct()
    )
    block_results = (
        annotate(packed_df, block.search, _OUTPUT_SCHEMA, _CHUNK_BYTES)
        for block in _build_tile_blocks(benchmark, matching)
    )
    first_df = next(block_results)
    other_dfs = [
        materialize(df.select("digest", F.explode("leaks").alias("leak")))
        for df in block_results
    ]
    if not other_dfs:
        return first_df
    by_digest = reduce(DataFrame.union, other_dfs).groupBy("digest")
    joined_df = join_lookup(
        first_df, by_digest.agg(F.collect_set("leak").alias("more")), ["digest"]
    )
    return joined_df.withColumn(
        "leaks", F.array_union("leaks", F.coalesce("more", F.array()))
    )


def _normalise_texts(texts: pa.Array) -> list[str]:
    return [
        text[:-1]
        for text in normalize_separators(pc.utf8_lower(texts), _PUNCTUATION).to_pylist()
    ]


@dataclass
class _TileBlock:
    """A block of tiles. The index is much larger than the tiles, so it is built lazily."""

    tiles: pa.Table
    matching: LeakMatchConfig

    @cached_property
    def index(self) -> "_Index":
        locations = {}
        for tile_text, owned, item_id, offset in zip(*self.tiles.to_pydict().values()):
            locations.setdefault((tile_text, owned), set()).add((item_id, offset))
        return _Index(locations, self.matching)

    def search(self, texts: pa.Array) -> list[list[list[tuple]]]:
        return self.index.search(texts)


def _build_tile_blocks(
    benchmark: DataFrame, matching: LeakMatchConfig
) -> Iterator[_TileBlock]:
    """Yield at least one block. Tile locations are hashed too, to avoid skew from repeated items."""
    limit_arrow_batch_size(benchmark)
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    raw_tiles_df = items_df.mapInArrow(
        partial(_split_into_tiles, matching=matching), from_arrow_schema(_TILE_SCHEMA)
    )
    tiles_df = materialize(raw_tiles_df.distinct())
    tiles_per_block = max(1, matching.block_windows // matching.passage_lengths()[-1])
    block_count = max(1, -(-tiles_df.count() // tiles_per_block))
    block_col = F.pmod(F.xxhash64(*_TILE_SCHEMA.names), F.lit(block_count))
    for block_id in range(block_count):
        block_tiles = tiles_df.where(block_col == block_id).toArrow()
        if len(block_tiles) or block_id == 0:
            yield _TileBlock(block_tiles, matching)


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], matching: LeakMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Split items into overlapping tiles. Short items only match in full, so their `owned` is 0."""
    stride = matching.passage_lengths()[-1]
    for batch in batches:
        tiles = []
        for item_id, text in zip(
            batch["item_id"].to_pylist(), _normalise_texts(batch["text"])
        ):
            if not text:
                continue
            is_short_word = len(text) < matching.q and _SINGLE_WORD_RE.fullmatch(text)
            offsets = range(0, max(1, len(text) - stride), stride)
            for offset in offsets:
                tile_text = text[offset : offset + 2 * stride]
                owned = stride if offset < offsets[-1] else len(tile_text)
                tile = tile_text, owned if len(text) >= matching.min_item_chars else 0
                tiles.append((*tile, item_id, None if is_short_word else offset))
        yield pa.RecordBatch.from_struct_array(pa.array(tiles, pa.struct(_TILE_SCHEMA)))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _ShortItemIndex:
    """Exact-match index for short items. Search time is independent of the number of items."""

    def __init__(self, places: dict[str, set[tuple]]) -> None:
        self.places = places
        self.sizes = set(map(len, places))
        self.is_hash = np.zeros(2**_SHORT_ITEM_BITS if places else 0, bool)
        lengths = np.array([len(item) for item in places], np.int64)
        for size, hashes in self._hashes(_code_points("".join(places))):
            self.is_hash[hashes[start_offsets(lengths)[lengths == size]]] = True

    def occurrences(self, text: str, chars: np.ndarray) -> Iterator[tuple[int, str]]:
        """Yield `(start, item)` for each whole-word match, given the text and its code points."""
        for size, hashes in self._hashes(chars):
            for start in np.flatnonzero(self.is_hash.take(hashes)).tolist():
                item, boundaries = text[start : start + size], (start, start + size)
                if item in self.places and not any(
                    _INSIDE_WORD_RE.match(text, pos) for pos in boundaries
                ):
                    yield start, item

    def _hashes(self, chars: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for size in range(1, max(self.sizes, default=0) + 1):
            hashes = (hashes[:-1] + chars[size - 1 :]) * 0x9E3779B1
            if size in self.sizes:
                yield size, hashes >> 32 - _SHORT_ITEM_BITS


class _Index:
    """Hash index of the q-grams in a block of tiles. Collisions only cause extra alignments."""

    def __init__(
        self, block: dict[tuple, set[tuple]], matching: LeakMatchConfig
    ) -> None:
        self.short = _ShortItemIndex(
            {text: block[text, 0] for text, owned in block if not owned}
        )
        block = {
            (text, owned): locations
            for (text, owned), locations in block.items()
            if owned
        }
        passage_lengths = matching.passage_lengths()
        self.q = matching.q
        self.width = 2 * passage_lengths[-1]
        self.slack = matching.edit_budget(passage_lengths[-1])
        self.places = list(block.values())
        self.lengths = np.array([len(text) for text, _ in block], np.int64)
        self.owned = np.array([owned for _, owned in block], np.int64)
        self.shortest = np.minimum(self.lengths, passage_lengths[0])
        self.longer = passage_lengths[1:]
        self.budget_of = np.array(
            [matching.edit_budget(size) for size in range(passage_lengths[-1] + 1)]
        )
        sizes = np.minimum(self.lengths[:, None], passage_lengths)
        self.budgets = self.budget_of[sizes].max(axis=1)
        self.needed = self._intact(sizes, self.q).min(axis=1)
        chars = _code_points("".join(text.ljust(self.width) for text, _ in block))
        self.tiles = chars.reshape(-1, self.width)

        self.hash_bits = min(22, 4 + len(chars).bit_length())
        tile, offset = np.nonzero(
            np.arange(self.width) <= self.lengths[:, None] - self.q
        )
        buckets = self._hash_grams(chars)[tile * self.width + offset]
        self.entries = ((tile << _DIAGONAL_BITS) + self.width - offset)[
            np.argsort(buckets)
        ]
        self.bucket_sizes = np.bincount(buckets, minlength=2**self.hash_bits).astype(
            np.int32
        )
        self.bucket_starts = start_offsets(self.bucket_sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return the `leaks` column for a chunk of texts."""
        # Pad so that a band matching one text never crosses the midpoint of the gap to the next.
        padding = "\0" * (2 * self.slack + 1)
        padded = [padding + text + padding for text in _normalise_texts(texts)]
        text_ends = np.cumsum([len(text) for text in padded])
        joined_text = "".join(padded)
        chars = _code_points(joined_text)
        short_items = [set() for _ in padded]
        for start, item in self.short.occurrences(joined_text, chars):
            short_items[text_ends.searchsorted(start, "right")].add(item)
        min_edits = [{} for _ in padded]
        for bands in self._unlike_bands(
            self._promising_bands(chars), joined_text, text_ends
        ):
            tiles, starts, positions, is_exact = self._promising_starts(chars, *bands)
            rows = text_ends.searchsorted(
                positions + self.shortest[tiles] // 2, "right"
            )
            # Skip alignment for passages that already have an exact match in the same text.
            passage_keys = (rows * len(self.tiles) + tiles) * self.width + starts
            edits = np.zeros_like(tiles)
            to_align = ~np.isin(passage_keys, passage_keys[is_exact])
            if to_align.any():
                edits[to_align] = self._align(
                    chars, tiles[to_align], starts[to_align], positions[to_align]
                )
            matches = np.column_stack([rows, tiles, starts, edits])[edits <= self.slack]
            for row, tile, start, distance in matches.tolist():
                min_edits[row][tile, start] = min(
                    distance, min_edits[row].get((tile, start), distance)
                )
        return [list(map(self._as_leaks, min_edits, short_items))]

    def _as_leaks(
        self, edits: dict[tuple[int, int], int], short_items: set[str]
    ) -> list[tuple]:
        leaks = {
            (item_id, offset + start, distance)
            for (tile, start), distance in edits.items()
            for item_id, offset in self.places[tile]
        }
        leaks.update(
            (*location, 0)
            for item in short_items
            for location in self.short.places[item]
        )
        return list(leaks)

    def _intact(self, sizes: np.ndarray | int, q: int) -> np.ndarray:
        """Return the minimum number of intact q-grams in matching passages of the given sizes."""
        return sizes + 1 - q * (self.budget_of[sizes] + 1)

    def _hash_grams(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(chars) - self.q + 1), np.uint32)
        for shift in range(self.q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= 0x9E3779B1
        return hashes >> 32 - self.hash_bits

    def _promising_bands(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of tile ids and first diagonals for bands that reach the hit threshold."""
        buckets = self._hash_grams(chars)
        positions = np.flatnonzero(self.bucket_sizes.take(buckets) > 0)
        buckets = buckets[positions]
        sizes = self.bucket_sizes.take(buckets)
        bucket_starts = self.bucket_starts.take(buckets)
        for chunk in chunk_slices(sizes, _HITS_AT_ONCE):
            # Overlap the next chunk so that every match lies entirely within one chunk.
            chunk = slice(chunk.start, chunk.stop + self.width + self.slack)
            qgram_idx = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
            entry_idx = (bucket_starts[chunk] - start_offsets(sizes[chunk]))[
                qgram_idx
            ] + np.arange(len(qgram_idx))
            bands = self._band_starts(
                np.sort(self.entries[entry_idx] + positions[chunk][qgram_idx])
            )
            for start in range(0, len(bands), _BANDS_PER_BATCH):
                tiles, biased_diagonals = divmod(
                    bands[start : start + _BANDS_PER_BATCH], 2**_DIAGONAL_BITS
                )
                yield tiles, biased_diagonals - self.width

    def _unlike_bands(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        joined_text: str,
        text_ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Deduplicate bands that compare the same tile with identical regions of the same text.

        In repetitive text, every diagonal has enough hits to start a band.
        """
        seen = set()
        for tiles, diagonals in batches:
            if len(seen) > _BAND_CACHE_SIZE:
                seen.clear()
            rows = text_ends.searchsorted(diagonals, "right").tolist()
            new_bands = []
            for band, (tile, start) in enumerate(
                zip(tiles.tolist(), diagonals.tolist())
            ):
                region = joined_text[
                    max(start - self.slack, 0) : start + self.width + self.slack
                ]
                if (
                    dedup_key := (rows[band], tile, min(start, self.slack), region)
                ) not in seen:
                    seen.add(dedup_key)
                    new_bands.append(band)
            if new_bands:
                yield tiles[new_bands], diagonals[new_bands]

    def _band_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the sorted hits followed by enough others within their tile's edit budget."""
        end_hits = hits[self.needed.min() - 1 :]
        first_idx = np.flatnonzero(end_hits - hits[: len(end_hits)] <= self.slack)
        tiles = hits[first_idx] >> _DIAGONAL_BITS
        last_idx = first_idx + self.needed[tiles] - 1
        within_budget = (
            hits.take(last_idx, mode="clip") - hits[first_idx] <= self.budgets[tiles]
        )
        return np.unique(hits[first_idx[within_budget & (last_idx < len(hits))]])

    def _promising_starts(
        self, chars: np.ndarray, tiles: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the tile, offset and text position of each candidate passage in these bands.

        Also return whether the shortest passage matches exactly there, so alignment can be skipped.
        """
        region_offsets = np.arange(-self.slack, self.width + self.slack)
        regions = chars.take(diagonals[:, None] + region_offsets, mode="clip")
        tile_chars = self.tiles[tiles]
        region_hashes = _hash_short_qgrams(regions)
        tile_hashes = _hash_short_qgrams(tile_chars)
        is_shared = np.zeros(tile_hashes.shape, bool)
        for shift in range(2 * self.slack + 1):
            is_shared |= (
                region_hashes[:, shift : shift + tile_hashes.shape[1]] == tile_hashes
            )
        sizes = np.minimum(
            self.lengths[tiles, None], [self.shortest.max(), *self.longer]
        )
        thresholds = self._intact(sizes, _SHORT_QGRAM_SIZE)
        selected = np.flatnonzero(is_shared.sum(axis=1) >= thresholds.min(axis=1))
        tiles = tiles[selected]
        sizes = sizes[selected]
        thresholds = thresholds[selected]
        is_shared = is_shared[selected]

        offsets = np.arange(tile_hashes.shape[1])
        is_candidate = np.zeros_like(is_shared)
        for size, threshold in zip(sizes.T[..., None], thresholds.T[..., None]):
            in_bounds = offsets + size <= self.lengths[tiles, None]
            is_candidate |= in_bounds & (
                _forward_window_sums(is_shared, size) >= threshold
            )
        bands, starts = np.nonzero(is_candidate & (offsets < self.owned[tiles, None]))
        mismatches = (
            regions[selected, self.slack : self.slack + self.width]
            != tile_chars[selected]
        )
        is_exact = _forward_window_sums(mismatches, sizes[:, :1])[bands, starts] == 0
        return tiles[bands], starts, diagonals[selected][bands] + starts, is_exact

    def _align(
        self,
        chars: np.ndarray,
        tiles: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance of a match from each start, or `slack + 1` if none."""
        band_width = 2 * self.slack + 1
        max_length = self.width // 2
        region_offsets = np.arange(-self.slack, max_length + self.slack)
        regions = np.array(
            [chars.take(positions + offset, mode="clip") for offset in region_offsets]
        )
        insertions = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.zeros((band_width, len(tiles)), np.int32)
        flat_starts = tiles * self.width + starts
        remaining_chars = self.lengths[tiles] - starts
        min_lengths = self.shortest[tiles]
        min_edits = np.full(len(tiles), self.slack + 1)
        for row, size in enumerate(range(1, max_length + 1)):
            deletion_costs = costs[1:] + 1
            costs += regions[row : row + band_width] != self.tiles.take(
                flat_starts + row, mode="clip"
            )
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - insertions) + insertions
            should_check = (
                size <= remaining_chars if size in self.longer else size == min_lengths
            )
            if should_check.any():
                edits = costs.min(axis=0)
                is_match = should_check & (edits <= self.budget_of[size])
                np.minimum(min_edits, edits, out=min_edits, where=is_match)
        return min_edits


def _hash_short_qgrams(rows: np.ndarray) -> np.ndarray:
    """Hash the `_SHORT_QGRAM_SIZE` characters starting at each position of each row."""
    chars_uint16 = rows.astype(np.uint16)
    hashes = np.zeros((len(rows), rows.shape[1] - _SHORT_QGRAM_SIZE + 1), np.uint16)
    for shift in range(_SHORT_QGRAM_SIZE):
        hashes += chars_uint16[:, shift : shift + hashes.shape[1]]
        hashes *= 0x9E37
    return hashes


def _forward_window_sums(flags: np.ndarray, window_sizes: np.ndarray) -> np.ndarray:
    """Count the set flags in the window starting at each position, with one window size per row."""
    prefix_sums = np.pad(flags, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    stops = np.minimum(np.arange(flags.shape[1]) + window_sizes, flags.shape[1])
    return np.take_along_axis(prefix_sums, stops, axis=1) - prefix_sums[:, :-1]
