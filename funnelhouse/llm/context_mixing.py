"""A bitwise context-mixing language model with online learning (Mahoney, 2005).

Four count-based predictors each condition on one context, the last few bytes or the current word
prefix, and use that context's bit counts over the whole training corpus. A fifth, the *match
model*, hashes a longer context and predicts the byte that last followed it in the same text. A
logistic mixer combines their logits, with a weight set gated by the bit's position in its byte and
the byte's position in its word. An adaptive probability map then calibrates the mixed logits. Both
are updated only after predicting each block, so the result is a true code length. Every text starts
from the same fitted weights, so no score depends on other scored rows or on partitioning.

Every (context, next byte) pair has a unique key and an exact count, in a table that grows with the
corpus. Tasks cache the logits of frequent keys; all other logits are joined to the texts.

Texts are normalised to their words, with A-Z lowercased and a space after each word, and are
terminated by an end marker.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.distributed.folders import materialize
from funnelhouse.llm.gated_mixer import (
    BLOCK_BYTES,
    STEPS_PER_NAT,
    NUM_WORD_GATES,
    compute_newton_terms,
    fit_weights,
    mix_predictions,
)
from funnelhouse.llm.parcels import pack_columns, unpack_columns
from funnelhouse.llm.texts import (
    BOUNDARY_BYTE,
    CHUNK_BYTES,
    SPACE,
    annotate,
    byte_windows,
    to_padded_rows,
    chunk_slices,
    normalize_separators,
    start_offsets,
    summarize,
    text_chunks,
    text_or_empty,
)

WHITESPACE_BYTES = b"\t\n\v\f\r"
# Fixed-order context lengths in bytes. The word predictor uses the word prefix, up to 7 bytes.
CONTEXT_BYTES = (2, 3, 4)
MATCH_CONTEXT_BYTES = 12
MATCH_LOGIT_NATS = 2
# In order: the fixed-order predictors, the word predictor and the match model.
PRIOR_WEIGHTS = (0.15, 0.25, 0.25, 0.45, 0.3)
PRIOR_COUNT = 0.25

_NUM_COUNT_PREDICTORS = len(CONTEXT_BYTES) + 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "size": pa.int64(), "packed": pa.binary()}
)
_ROUTED_BLOCK_SCHEMA = "bundle int, shard int, size bigint, packed binary"
# Sentinel group ID for the blocks that hold a shard's counts. They sort before lookup requests.
_NO_GROUP_ID = -1
# A task flushes its partial counts once it has this many keys.
_KEYS_PER_PARTIAL_COUNT = 2**20
# Bytes of training text per count shard, and of scored text per text group.
_SHARD_BYTES = 2**25
_TEXT_GROUP_BYTES = 2**23
_COUNT_CHUNK_BYTES = 2**21
_TEXTS_PER_BATCH = 48
_WINDOWS_PER_BATCH = 2**15
# Texts that start in the same span of this many bytes share one sort in the match search.
_MATCH_RUN_BYTES = 2**9
# A key is a context and the next byte. Fixed-order keys are tagged with bytes UTF-8 never uses.
_CONTEXT_MASKS = np.array([256 ** (size + 1) - 1 for size in CONTEXT_BYTES], np.uint64)
_CONTEXT_TAGS = np.array([0xF8 + size << 56 for size in CONTEXT_BYTES], np.uint64)
_WORD_MASKS = np.array([256 ** min(depth + 2, 8) - 1 for depth in range(8)], np.uint64)
# Longest key's mask and tag by word depth. The word key is used once it covers the fixed contexts.
_LONGEST_KEY_MASKS = np.maximum(_WORD_MASKS, _CONTEXT_MASKS[-1])
_LONGEST_KEY_TAGS = _CONTEXT_TAGS[-1] * (_WORD_MASKS < _CONTEXT_MASKS[-1])


def _build_match_logit_table() -> np.ndarray:
    xor_prefixes = np.arange(256)[:, None] >> np.arange(8)[::-1]
    signs = np.select([xor_prefixes == 0, xor_prefixes == 1], [1, -1])
    return (
        (signs * MATCH_LOGIT_NATS * STEPS_PER_NAT).astype(np.int8).view(np.uint64)[:, 0]
    )


# Match model logits, indexed by the XOR of the predicted byte and the actual byte.
_MATCH_LOGIT_TABLE = _build_match_logit_table()


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and normalise whitespace."""
    return normalize_separators(pc.ascii_lower(texts), WHITESPACE_BYTES)


class _KeyCounts(NamedTuple):
    """Sorted distinct keys and their occurrence counts."""

    keys: np.ndarray
    seen: np.ndarray

    def summed(self) -> "_RunningCounts":
        return _RunningCounts(self.keys, np.r_[0, self.seen.cumsum()])


class _CaseCounts(NamedTuple):
    """Occurrence counts of (key, match model logits) pairs."""

    keys: np.ndarray
    echoes: np.ndarray
    seen: np.ndarray


class _RunningCounts(NamedTuple):
    """Sorted distinct keys and the exclusive prefix sums of their counts, ending with the total."""

    keys: np.ndarray
    before: np.ndarray

    def votes_for(self, keys: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return packed logits for seen or unseen keys. Their contexts must be counted here.

        `left_out` occurrences of each key are excluded from its own counts.
        """
        logits = np.empty((len(keys), 8), np.int8)

        def count_with_prefix(ignored_bits: int) -> np.ndarray:
            mask = np.uint64(2**ignored_bits - 1)
            stops = self.keys.searchsorted(keys | mask, "right")
            return (
                self.before[stops] - self.before[self.keys.searchsorted(keys & ~mask)]
            )

        total = count_with_prefix(8)
        for bit in range(8):
            matching = count_with_prefix(7 - bit)
            odds = (matching - left_out + PRIOR_COUNT) / (
                total - matching + PRIOR_COUNT
            )
            logits[:, bit], total = (
                np.rint(np.log(odds) * STEPS_PER_NAT).clip(-127, 127),
                matching,
            )
        return logits.view(np.uint64)[:, 0]


class _Joined(NamedTuple):
    """The sorted keys requested by a text group, and their packed logits."""

    keys: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, logits: np.ndarray) -> "_Joined":
        order = np.argsort(keys)
        return cls(keys[order], logits[order])

    def votes_for(self, keys: np.ndarray) -> np.ndarray:
        return self.votes[self.keys.searchsorted(keys)]


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. If `table` is set, it does not fit in a task and requires `measure`."""

    # Initial mixer weights for each text.
    weights: np.ndarray
    # Cache of (key, logits) rows. The per-bit logits are eight signed bytes packed in one integer.
    slots: np.ndarray
    # Fallback lookup for cache misses.
    others: _RunningCounts | _Joined | None
    # The full count table: every `key` and its count, `seen`.
    table: DataFrame | None = None
    shard_count: int = 1

    def measure(
        self, docs: DataFrame, compute: Callable, output_schema: pa.Schema
    ) -> DataFrame:
        """Return each row's `doc_id` and the columns from `compute(texts, mixer)` for its text."""
        if self.table is not None:
            return _measure_with_join(docs, self, compute, output_schema)
        texts = docs.select("doc_id", "text")
        return annotate(
            texts, lambda chunk: compute(chunk, self), output_schema, _TEXT_GROUP_BYTES
        ).drop("text")

    def code_lengths(self, normalised_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalised text's code length in bits and size in bytes, with end marker."""
        sizes = pc.binary_length(normalised_texts).to_numpy() + 1
        longest_first = np.argsort(-sizes)
        bits = np.zeros(len(sizes))
        effective_sizes = np.maximum(
            sizes[longest_first], CHUNK_BYTES // _TEXTS_PER_BATCH
        )
        for chunk in chunk_slices(effective_sizes, CHUNK_BYTES):
            text_indices = longest_first[chunk]
            bits[text_indices] = self._side_by_side(normalised_texts.take(text_indices))
        return bits, sizes

    def votes(
        self, windows: np.ndarray, depths: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the packed logits of each byte's eight actual bits, per count-based predictor."""
        logits = (
            np.empty((_NUM_COUNT_PREDICTORS, len(windows)), np.uint64)
            if out is None
            else out
        )
        miss_indices, uncached_keys = [], []
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            chunk = slice(start, start + _WINDOWS_PER_BATCH)
            for predictor, keys in enumerate(
                _context_keys(windows[chunk], depths[chunk])
            ):
                cached = self.slots.take(
                    _hash_to_slots(keys, len(self.slots)), axis=0, mode="clip"
                )
                logits[predictor, chunk] = cached[:, 1]
                misses = np.flatnonzero(cached[:, 0] != keys)
                miss_indices.append(misses + (predictor * len(windows) + start))
                uncached_keys.append(keys[misses])
        unique_keys, inverse = np.unique(
            np.concatenate(uncached_keys), return_inverse=True
        )
        logits.put(
            np.concatenate(miss_indices), self.others.votes_for(unique_keys)[inverse]
        )
        return logits

    def _side_by_side(self, normalised_texts: pa.Array) -> np.ndarray:
        windows, sizes = byte_windows(normalised_texts)
        depths, block_counts = to_padded_rows(_word_depths(windows), sizes, BLOCK_BYTES)
        logits = np.empty((_NUM_COUNT_PREDICTORS + 1, *depths.shape), np.uint64)
        logits[_NUM_COUNT_PREDICTORS], _ = to_padded_rows(
            match_model_logits(windows, sizes), sizes, BLOCK_BYTES
        )
        windows, _ = to_padded_rows(windows, sizes, BLOCK_BYTES)
        self.votes(
            windows.ravel(),
            depths.ravel(),
            out=logits[:_NUM_COUNT_PREDICTORS].reshape(_NUM_COUNT_PREDICTORS, -1),
        )
        # Zero the padding's logits, so it does not train the mixer and costs one bit per bit.
        padding = block_counts * BLOCK_BYTES - sizes
        logits[:, block_counts.cumsum() - 1] *= (
            np.arange(BLOCK_BYTES)[::-1] >= padding[:, None]
        )
        return (
            mix_predictions(logits, _gate_indices(depths), block_counts, self.weights)
            - 8 * padding
        )


def match_model_logits(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return packed logits that predict the byte that last followed the same context in its text.

    Contexts span `MATCH_CONTEXT_BYTES` and are compared by hash. Logits are zero for an unseen
    context, and for the rest of a byte after the first mispredicted bit.
    """
    position_mask = np.uint64(2**32 - 1)
    lag = MATCH_CONTEXT_BYTES - 7
    index = windows >> 8
    index[lag:] += windows[:-lag] * _ODD_MULTIPLIER
    index *= _ODD_MULTIPLIER
    index &= ~position_mask
    index |= np.arange(len(index), dtype=np.uint32)
    # Matches never cross texts, and several short sorts cost less per byte than one long sort.
    starts = start_offsets(sizes)
    for run in np.split(index, starts[1:][np.diff(starts // _MATCH_RUN_BYTES) > 0]):
        run.sort()
    matches = np.flatnonzero(index[1:] ^ index[:-1] <= position_mask)
    earlier = index[matches].astype(np.uint32)
    later = index[matches + 1].astype(np.uint32)
    first_full_context = np.repeat(
        (starts + MATCH_CONTEXT_BYTES).astype(np.uint32), sizes
    )
    in_same_text = earlier >= first_full_context[later]
    earlier = earlier[in_same_text]
    later = later[in_same_text]

    logits = np.zeros_like(windows)
    logits[later] = _MATCH_LOGIT_TABLE[
        (windows[earlier] ^ windows[later]).astype(np.uint8)
    ]
    return logits


def train_context_mixer(docs: DataFrame, slot_bits: int = 17) -> ContextMixer:
    """Train a model by counting every byte of every text in each of its contexts.

    The logit cache takes 256 * 2 ** `slot_bits` bytes per task. Its size does not affect results.

    The initial weights are fitted by logistic regression on the same bytes. The fit uses
    leave-one-out counts, since rare contexts would otherwise appear to predict their own training
    bytes perfectly.
    """
    if not 6 <= slot_bits <= 22:
        raise ValueError("slot_bits must be between 6 and 22")
    shard_count = _num_partitions(docs, _SHARD_BYTES)
    slot_count = 16 << slot_bits
    partial_counts = summarize(
        docs,
        lambda chunks: _partial_counts_by_shard(chunks, shard_count),
        _PACKED_BLOCK_SCHEMA,
        _COUNT_CHUNK_BYTES,
    )
    shards = partial_counts.repartition(shard_count, "shard").groupBy("shard")
    counts_df = materialize(
        shards.applyInArrow(_reduce_shard, "key bigint, seen bigint, votes bigint")
    )
    weights = _fit_initial_weights(
        materialize(_build_training_cases(docs, counts_df, shard_count))
    )

    # Log-scale histogram with four buckets per doubling of the count, so at most 256 rows.
    histogram = counts_df.groupBy(F.expr("int(4 * log2(seen))")).agg(
        F.max("seen"), F.count("*")
    )
    key_count = count_cutoff = 0
    for _, max_count, bucket_size in sorted(histogram.collect(), reverse=True):
        if (key_count := key_count + bucket_size) > slot_count:
            count_cutoff = max(count_cutoff, max_count)
    frequent = counts_df.where(F.col("seen") > count_cutoff).toArrow()
    ranked = frequent.sort_by([("seen", "descending")])
    keys, logits = (
        ranked[name].to_numpy().view(np.uint64) for name in ("key", "votes")
    )
    occupied, first_indices = np.unique(
        _hash_to_slots(keys, slot_count), return_index=True
    )
    # No key starts with this byte, so an empty slot never matches.
    slots = np.full((slot_count, 2), 0xF8 << 56, np.uint64)
    slots[occupied, 0], slots[occupied, 1] = keys[first_indices], logits[first_indices]
    if count_cutoff:
        return ContextMixer(
            weights, slots, None, counts_df.select("key", "seen"), shard_count
        )
    return ContextMixer(weights, slots, _to_key_counts(frequent).summed())


def _build_training_cases(
    docs: DataFrame, counts_df: DataFrame, shard_count: int
) -> DataFrame:
    """Return packed blocks with the logits, gate and count of each distinct training case.

    A byte's longest key determines all its other keys and its gate. The count table therefore
    already gives each case's frequency, and the texts are needed only for the bytes that the match
    model predicts. Keys are partitioned by their shortest fixed-order context. Only a word's first
    byte has an even shorter context, and those keys, 512 at most, are sent to every task.
    """
    is_word_start = F.shiftright("key", 8).isin(SPACE, BOUNDARY_BYTE)
    word_start_counts = _to_key_counts(counts_df.where(is_word_start).toArrow())
    pack_blocks = partial(_pack_by_shard, shard_count, context_bytes=min(CONTEXT_BYTES))

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while (
            key_counts := _accumulate_counts(
                map(_to_key_counts, batches), _KEYS_PER_PARTIAL_COUNT
            )
        ) is not None:
            keys, counts = key_counts
            yield pa.record_batch(
                pack_blocks(keys, np.zeros_like(keys), counts), _PACKED_BLOCK_SCHEMA
            )

    def pack_match_cases(chunks: Iterator[pa.Array]) -> Iterator[list]:
        while (
            cases := _accumulate_counts(
                map(_count_match_cases, chunks), _KEYS_PER_PARTIAL_COUNT, _merge_cases
            )
        ) is not None:
            if len(cases.keys):
                yield pack_blocks(*cases)

    def compute_case_logits(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            _CaseCounts(*columns)
            for columns in _iter_unpacked_columns(parcels, 3, _KEYS_PER_PARTIAL_COUNT)
        )
        yield from _attach_case_logits(
            _accumulate_counts(partial_counts, merge=_merge_cases), word_start_counts
        )

    remaining_counts_df = counts_df.where(~is_word_start).select("key", "seen")
    count_blocks = remaining_counts_df.mapInArrow(
        pack_counts, from_arrow_schema(_PACKED_BLOCK_SCHEMA)
    )
    match_blocks = summarize(docs, pack_match_cases, _PACKED_BLOCK_SCHEMA)
    shards = (
        count_blocks.union(match_blocks)
        .repartition(shard_count, "shard")
        .groupBy("shard")
    )
    return shards.applyInArrow(compute_case_logits, "size bigint, packed binary")


def _count_match_cases(texts: pa.Array) -> _CaseCounts:
    """Count the bytes that have a match model prediction, by longest key and match logits."""
    windows, sizes = byte_windows(normalise_texts(texts))
    match_logits = match_model_logits(windows, sizes)
    match_indices = np.flatnonzero(match_logits)
    windows, match_logits = windows[match_indices], match_logits[match_indices]
    keys = _longest_keys(windows, _word_depths_from_keys(windows))
    # Match logits have low cardinality. Counting per value gives sorted runs, which merge quickly.
    unique_logits = np.unique(_MATCH_LOGIT_TABLE)
    keys, counts = zip(
        *(np.unique_counts(keys[match_logits == value]) for value in unique_logits)
    )
    return _CaseCounts(
        np.concatenate(keys),
        unique_logits.repeat([*map(len, keys)]),
        np.concatenate(counts),
    )


def _attach_case_logits(
    cases: _CaseCounts, word_start_counts: _KeyCounts
) -> Iterator[pa.RecordBatch]:
    """Yield packed training cases with their leave-one-out logits.

    Each key's first row holds its total count. Subtracting its match rows gives the no-match count.
    """
    keys = cases.keys
    match_logits = cases.echoes
    counts = cases.seen.astype(np.int64)
    total_rows = np.flatnonzero(match_logits == 0)
    running_counts = _merge_counts(
        [_KeyCounts(keys[total_rows], counts[total_rows]), word_start_counts]
    ).summed()
    counts[total_rows] -= np.add.reduceat(counts, total_rows) - counts[total_rows]
    depths = _word_depths_from_keys(keys)
    tags = keys >> 56 << 56
    in_long_word = depths + 1 >= max(CONTEXT_BYTES)
    is_word = ~np.isin(tags, _CONTEXT_TAGS)
    is_longest = np.where(in_long_word, is_word, tags == _CONTEXT_TAGS[-1])
    case_indices = np.flatnonzero(is_longest & (counts > 0))
    for start in range(0, len(case_indices), _WINDOWS_PER_BATCH):
        chunk = case_indices[start : start + _WINDOWS_PER_BATCH]
        lookups = map(np.unique_inverse, _context_keys(keys[chunk], depths[chunk]))
        logits = [
            running_counts.votes_for(unique_keys, left_out=1)[inverse]
            for unique_keys, inverse in lookups
        ]
        sizes = np.array([len(chunk)])
        gates = _gate_indices(depths[chunk]).astype(np.uint64)
        packed = pack_columns(sizes, *logits, match_logits[chunk], gates, counts[chunk])
        yield pa.record_batch({"size": sizes, "packed": packed})


def _fit_initial_weights(cases: DataFrame) -> np.ndarray:
    """Fit the initial mixer weights, with one Spark aggregation over the cases per Newton step."""
    prior = np.tile(np.reshape(PRIOR_WEIGHTS, (-1, 1, 1)), (1, NUM_WORD_GATES, 8))
    shape = NUM_WORD_GATES, 8, len(prior) + 1, len(prior) + 1

    def aggregate_newton_terms(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
        def sum_partition_terms(
            parcels: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for columns in _iter_unpacked_columns(
                parcels, len(prior) + 2, _WINDOWS_PER_BATCH
            ):
                sums += compute_newton_terms(
                    columns[:-2], *columns[-2:], weights, active
                )
            yield pa.record_batch({"place": np.arange(sums.size), "term": sums.ravel()})

        by_index = cases.mapInArrow(
            sum_partition_terms, "place bigint, term double"
        ).groupBy("place")
        terms = np.zeros(shape)
        for index, term in by_index.sum("term").collect():
            terms.flat[index] = term
        return terms

    return fit_weights(aggregate_newton_terms, prior)


def _measure_with_join(
    docs: DataFrame, model: ContextMixer, compute: Callable, output_schema: pa.Schema
) -> DataFrame:
    """Score each text group after looking up its uncached keys in the count shards.

    Each group deduplicates its lookup keys, so hot keys do not cause skew. A shard computes its
    prefix sums once and then streams through the requests, so the work is proportional to the
    number of keys requested.
    """
    shard_count = model.shard_count
    slot_keys = model.slots[:, 0].copy()
    # A worker holds one copy of a broadcast, but two of a closure variable: pickled and unpickled.
    broadcast = docs.sparkSession.sparkContext.broadcast
    model_broadcast = broadcast(replace(model, table=None))
    slots_broadcast = broadcast((slot_keys, _fully_cached_slots(slot_keys)))

    def build_requests(group: pa.Table) -> pa.Table:
        uncached_keys = _find_uncached_keys(
            group["text"].combine_chunks(), *slots_broadcast.value
        )
        return pa.table(
            _with_group_id(
                _pack_by_shard(shard_count, uncached_keys), group["bundle"][0].as_py()
            )
        )

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_group_id(
                _pack_by_shard(shard_count, *_to_key_counts(batch)), _NO_GROUP_ID
            )

    def score_group(group: pa.Table, group_responses: pa.Table) -> pa.Table:
        unpacked = (unpack_columns(batch, 2) for batch in group_responses.to_batches())
        keys, logits = np.hstack([np.empty((2, 0), np.uint64), *unpacked])
        group_model = replace(model_broadcast.value, others=_Joined.of(keys, logits))
        result = pa.table(
            list(compute(group["text"].combine_chunks(), group_model)), output_schema
        )
        for name in ("doc_id", "copies"):
            result = result.append_column(name, group[name])
        return result

    group_count = _num_partitions(docs, _TEXT_GROUP_BYTES)
    grouped_docs = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn(
            "bundle",
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(group_count)).cast("int"),
        )
        .repartition(group_count, "bundle")
        .groupBy("bundle", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
    )
    # toDF gives the columns new expression IDs, which the two sides of a cogroup must not share.
    requests = (
        grouped_docs.toDF(*grouped_docs.columns)
        .groupBy("bundle")
        .applyInArrow(build_requests, _ROUTED_BLOCK_SCHEMA)
    )
    count_blocks = model.table.mapInArrow(pack_counts, _ROUTED_BLOCK_SCHEMA)
    by_shard = count_blocks.union(requests).repartition(shard_count, "shard")
    responses = by_shard.sortWithinPartitions("bundle").mapInArrow(
        _look_up_logits, _ROUTED_BLOCK_SCHEMA
    )
    responses_by_group = responses.repartition(group_count, "bundle").groupBy("bundle")
    scored_schema = StructType(
        [
            *from_arrow_schema(output_schema),
            *grouped_docs.select("doc_id", "copies").schema,
        ]
    )
    scored_df = (
        grouped_docs.groupBy("bundle")
        .cogroup(responses_by_group)
        .applyInArrow(score_group, scored_schema)
    )
    exploded_df = scored_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select("doc_id", *output_schema.names)


def _look_up_logits(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load a partition's shard counts, then yield each block of requested keys with its logits."""
    count_chunks = [np.empty((2, 0), np.uint64)]
    running_counts = None
    for batch in parcels:
        first_request = batch["bundle"].to_numpy().searchsorted(_NO_GROUP_ID, "right")
        if first_request:
            count_chunks.append(unpack_columns(batch[:first_request], 2))
        if not len(requests := batch[first_request:]):
            continue
        if running_counts is None:
            keys, counts = np.hstack(count_chunks)
            order = np.argsort(keys)
            running_counts = _KeyCounts(
                keys[order], counts[order].view(np.int64)
            ).summed()
        sizes = requests["size"].to_numpy()
        for chunk in chunk_slices(sizes, _KEYS_PER_PARTIAL_COUNT):
            [requested_keys] = unpack_columns(requests[chunk], 1)
            unique_keys, inverse = np.unique(requested_keys, return_inverse=True)
            responses = pack_columns(
                sizes[chunk],
                requested_keys,
                running_counts.votes_for(unique_keys)[inverse],
            )
            yield requests[chunk].drop_columns("packed").append_column(
                "packed", responses
            )


def _num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of this size the texts fill, with at least one per core."""
    [text_bytes] = docs.agg(F.sum(F.octet_length("text"))).first()
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        (text_bytes or 0) // partition_bytes,
    )


def _word_depths(windows: np.ndarray) -> np.ndarray:
    """Return each byte's offset within its word, capped at 7."""
    previous_bytes = np.roll(windows.astype(np.uint8), 1)
    in_word = (previous_bytes != SPACE) & (previous_bytes != BOUNDARY_BYTE)
    depths = np.zeros(len(windows), np.uint8)
    for _ in range(7):
        depths = (np.roll(depths, 1) + 1) * in_word
    return depths


def _word_depths_from_keys(keys: np.ndarray) -> np.ndarray:
    """Like `_word_depths`, but for windows or keys in any order."""
    in_word = np.ones(len(keys), bool)
    depths = np.zeros(len(keys), np.uint8)
    for lag in range(1, 8):
        previous_bytes = (keys >> 8 * lag).astype(np.uint8)
        in_word &= (previous_bytes != SPACE) & (previous_bytes != BOUNDARY_BYTE)
        depths += in_word
    return depths


def _gate_indices(depths: np.ndarray) -> np.ndarray:
    return np.minimum(depths, NUM_WORD_GATES - 1)


def _context_keys(windows: np.ndarray, depths: np.ndarray) -> list[np.ndarray]:
    """Return each byte's key for every count-based predictor."""
    fixed_keys = (
        _fixed_order_keys(windows, order) for order in range(len(CONTEXT_BYTES))
    )
    return [*fixed_keys, _word_keys(windows, depths)]


def _fixed_order_keys(windows: np.ndarray, predictor: int) -> np.ndarray:
    return windows & _CONTEXT_MASKS[predictor] | _CONTEXT_TAGS[predictor]


def _word_keys(windows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    return windows & _WORD_MASKS.take(depths)


def _hash_to_slots(keys: np.ndarray, slot_count: int) -> np.ndarray:
    """Hash each key to a slot index. `slot_count` must be a power of two."""
    hashes = keys * _ODD_MULTIPLIER
    hashes >>= 65 - slot_count.bit_length()
    return hashes.view(np.int64)


def _longest_keys(windows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return each byte's longest-context key, from which all its other keys can be derived."""
    depths = depths.astype(np.intp)
    return windows & _LONGEST_KEY_MASKS.take(depths) | _LONGEST_KEY_TAGS.take(depths)


def _expand_longest_keys(longest_keys: np.ndarray) -> list[np.ndarray]:
    """Derive every count-based predictor's keys from the longest keys."""
    return _context_keys(longest_keys, _word_depths_from_keys(longest_keys))


def _longest_keys_from_texts(texts: pa.Array) -> np.ndarray:
    """Return the longest key of every byte, so that all predictors can share one sort."""
    keys, _ = byte_windows(normalise_texts(texts))
    depths = _word_depths(keys)
    for start in range(0, len(keys), _WINDOWS_PER_BATCH):
        chunk = slice(start, start + _WINDOWS_PER_BATCH)
        keys[chunk] = _longest_keys(keys[chunk], depths[chunk])
    return keys


def _count_longest_keys(texts: pa.Array) -> _KeyCounts:
    """Count the occurrences of each longest key."""
    return _KeyCounts(*np.unique_counts(_longest_keys_from_texts(texts)))


def _add_lower_order_counts(longest_key_counts: _KeyCounts) -> _KeyCounts:
    """Roll up the longest-key counts into key counts for all predictors."""
    keys, counts = longest_key_counts
    parts = [_KeyCounts(_word_keys(keys, _word_depths_from_keys(keys)), counts)]
    for order in reversed(range(len(CONTEXT_BYTES))):
        parts.append(
            _merge_counts([_KeyCounts(_fixed_order_keys(keys, order), counts)])
        )
        keys, counts = parts[-1]
    return _merge_counts(parts)


def _is_slot_miss(keys: np.ndarray, slot_keys: np.ndarray) -> np.ndarray:
    return slot_keys.take(_hash_to_slots(keys, len(slot_keys)), mode="clip") != keys


def _fully_cached_slots(slot_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the slots whose key, taken as a longest key, expands only to cached keys."""
    chunks = np.array_split(slot_keys, len(slot_keys) // _WINDOWS_PER_BATCH + 1)
    miss_masks = (
        _is_slot_miss(np.array(_expand_longest_keys(chunk)), slot_keys)
        for chunk in chunks
    )
    return ~np.concatenate([mask.any(axis=0) for mask in miss_masks])


def _find_uncached_keys(
    texts: pa.Array, slot_keys: np.ndarray, fully_cached: np.ndarray
) -> np.ndarray:
    """Return the distinct uncached keys in the texts. Most bytes need only one lookup."""
    candidates = []
    for chunk in text_chunks(texts):
        longest_keys = _longest_keys_from_texts(chunk)
        for keys in np.array_split(
            longest_keys, len(longest_keys) // _WINDOWS_PER_BATCH + 1
        ):
            slots = _hash_to_slots(keys, len(slot_keys))
            candidates.append(
                keys[(slot_keys.take(slots) != keys) | ~fully_cached.take(slots)]
            )
    expanded_keys = _expand_longest_keys(_sorted_unique(np.concatenate(candidates)))
    return _sorted_unique(
        np.concatenate([keys[_is_slot_miss(keys, slot_keys)] for keys in expanded_keys])
    )


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Deduplicate keys using an in-place sort, much faster than the hashing in `numpy.unique`."""
    keys.sort()
    return np.r_[keys[:1], keys[1:][keys[1:] != keys[:-1]]]


def _merge_counts(parts: Sequence[_KeyCounts]) -> _KeyCounts:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return _KeyCounts(keys[run_starts], np.add.reduceat(counts[order], run_starts))


def _merge_cases(parts: Sequence[_CaseCounts]) -> _CaseCounts:
    keys, match_logits, counts = map(np.concatenate, zip(*parts))
    order = np.lexsort((match_logits, keys))
    keys = keys[order]
    match_logits = match_logits[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (match_logits[1:] != match_logits[:-1])
    run_starts = np.flatnonzero(is_first)
    return _CaseCounts(
        keys[run_starts],
        match_logits[run_starts],
        np.add.reduceat(counts[order], run_starts),
    )


def _accumulate_counts(
    parts: Iterable[_KeyCounts | _CaseCounts],
    flush_threshold: float = np.inf,
    merge: Callable = _merge_counts,
) -> _KeyCounts | _CaseCounts | None:
    """Merge partial counts until the input ends or a merge reaches `flush_threshold` keys."""
    buffered = []
    for part in parts:
        buffered.append(part)
        if sum(len(counts.keys) for counts in buffered[1:]) > max(
            len(buffered[0].keys), _KEYS_PER_PARTIAL_COUNT
        ):
            buffered = [merge(buffered)]
            if len(buffered[0].keys) >= flush_threshold:
                break
    return merge(buffered) if buffered else None


def _partial_counts_by_shard(
    chunks: Iterator[pa.Array], shard_count: int
) -> Iterator[list]:
    """Pre-aggregate key counts map-side, yielding one row per shard on each flush."""
    # Reserve half of the key budget for the lower-order keys.
    while (
        counts := _accumulate_counts(
            map(_count_longest_keys, chunks), _KEYS_PER_PARTIAL_COUNT // 2
        )
    ) is not None:
        yield _pack_by_shard(shard_count, *_add_lower_order_counts(counts))


def _reduce_shard(tallies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts incrementally and compute each key's logits."""
    unpacked = _iter_unpacked_columns(tallies, 2, _KEYS_PER_PARTIAL_COUNT)
    key_counts = _accumulate_counts(
        _KeyCounts(keys, counts.view(np.int64)) for keys, counts in unpacked
    )
    yield pa.record_batch(
        {
            "key": key_counts.keys.view(np.int64),
            "seen": key_counts.seen,
            "votes": key_counts.summed().votes_for(key_counts.keys).view(np.int64),
        }
    )


def _iter_unpacked_columns(
    parcels: Iterator[pa.RecordBatch], column_count: int, chunk_size: int
) -> Iterator[np.ndarray]:
    """Unpack the blocks into columns, yielding about `chunk_size` entries at a time."""
    for batch in parcels:
        for chunk in chunk_slices(batch["size"].to_numpy(), chunk_size):
            yield unpack_columns(batch[chunk], column_count)


def _to_key_counts(rows: pa.Table | pa.RecordBatch) -> _KeyCounts:
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return _KeyCounts(keys[order], rows["seen"].to_numpy()[order])


def _pack_by_shard(
    shard_count: int, keys: np.ndarray, *values: np.ndarray, context_bytes: int = 7
) -> list:
    """Hash-partition keys and values by the last `context_bytes` of each key's context.

    Returns the `_PACKED_BLOCK_SCHEMA` columns, with one row per non-empty shard.
    """
    contexts = keys >> 8 & np.uint64(256**context_bytes - 1)
    shards = (_hash_to_slots(contexts, 2**32) * shard_count >> 32).astype(
        np.min_scalar_type(shard_count)
    )
    shard_ids, sizes = np.unique(shards, return_counts=True)
    order = np.argsort(shards, kind="stable")
    packed = pack_columns(sizes, *(column[order] for column in (keys, *values)))
    return [shard_ids.astype(np.int32), sizes, packed]


def _with_group_id(parcels: list, group_id: int) -> pa.RecordBatch:
    batch = pa.record_batch(parcels, _PACKED_BLOCK_SCHEMA)
    return batch.add_column(
        0, "bundle", pa.array(np.full(len(batch), group_id, np.int32))
    )
