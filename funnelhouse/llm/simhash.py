"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed under each mask of a covering family (Pagh, "Locality-sensitive Hashing
without False Negatives", 2016). For any pair within the Hamming distance threshold, some mask
excludes all differing bits, so the pair shares a bucket. Oversized buckets are split with a
covering family over the bits their mask does not use, which also introduces no false negatives.
Buckets emit spanning edges rather than all pairs, and fingerprints are deduplicated first, so the
cost scales with the number of distinct fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelhouse.distributed.components import connected_components
from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.rows import select_rows_by_key, row_key
from funnelhouse.llm.texts import annotate, to_utf8_bytes, chunk_slices

SHINGLE_SEED = 42
_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["mask", "key"]
_MEMBERS_PER_BATCH = 8192


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash near-duplicate detection."""

    shingle_words: int = 3
    max_distance: int = 3
    # Buckets with more fingerprints than this are split. Affects performance only, not results.
    bucket_size: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.bucket_size.bit_length()
        ):
            raise ValueError(
                "need shingle_words >= 1 and 1 <= 2 ** max_distance <= bucket_size"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed bigint) and `component_id` for every row of `docs`.

    `component_id` is the minimum `doc_id` in the row's connected component of near duplicates, and
    is null only if every id in the component is null. Null and empty texts have fingerprint 0 and
    are matched like any other text. Texts are never truncated. Duplicate rows and ids are
    preserved, and other columns are ignored. A fingerprint bit is 0 when its shingle votes tie.
    Empty input returns no rows.
    """
    clustered_df = _with_roots(docs.select("doc_id", "text"), config)
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(clustered_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group, preserving all columns.

    Selects the row with the lowest `doc_id` (nulls last), breaking ties by row hash.
    """
    clustered_df = _with_roots(docs.select(row_key(), "doc_id", "text"), config)
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    canonical_keys_df = clustered_df.groupBy("root").agg(
        F.min(sort_key)["row_key"].alias("row_key")
    )
    return select_rows_by_key(docs, canonical_keys_df.select("row_key"))


def fingerprint_roots(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the minimum in its connected component."""
    buckets_df = _build_buckets(
        materialize(fingerprints.select("fingerprint").distinct()), config
    )
    build_edges = partial(_spanning_edges, max_distance=config.max_distance)
    edges_df = buckets_df.mapInArrow(build_edges, "high bigint, low bigint")
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def covering_masks(base_mask: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks that each extend `base_mask` with about half of its unset bits.

    Each unset bit is labelled with a vector of `max_distance + 1` bits. Any `max_distance` labels
    are orthogonal to some non-zero vector, and that vector's mask excludes their bits.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bits = [1 << position for position in range(_FINGERPRINT_BITS - 1)] + [
        -1 << _FINGERPRINT_BITS - 1
    ]
    labelled_bits = list(
        zip((bit for bit in bits if not base_mask & bit), cycle(vectors))
    )
    return [
        base_mask
        + sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def _with_roots(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text, config.shingle_words)
                for text in to_utf8_bytes(texts)
            ]
        ]

    fields = pa.schema({"fingerprint": pa.int64()})
    fingerprints_df = materialize(
        annotate(docs, compute_fingerprints, fields).drop("text")
    )
    joined_df = join_lookup(
        fingerprints_df, fingerprint_roots(fingerprints_df, config), ["fingerprint"]
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def _build_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build buckets of at most `bucket_size` fingerprints that cover every near-duplicate pair."""
    members_df = fingerprints.withColumn("mask", F.expr("0L"))
    masks = [0]
    finalized_dfs = []
    while True:
        members_df = _split_buckets(members_df, masks, config.max_distance)
        bucket_sizes_df = members_df.groupBy(*_BUCKET_KEY).count()
        oversized_df = materialize(
            bucket_sizes_df.where(F.col("count") > config.bucket_size)
        )
        # Safe to collect: each level has a fixed mask family, however many buckets are oversized.
        masks = [
            row["mask"] for row in oversized_df.select("mask").distinct().collect()
        ]
        if not masks:
            break
        finalized_dfs.append(
            join_lookup(members_df, oversized_df, _BUCKET_KEY, "left_anti")
        )
        members_df = materialize(
            join_lookup(members_df, oversized_df, _BUCKET_KEY, "left_semi")
        )
    all_members_df = reduce(DataFrame.unionByName, finalized_dfs, members_df)
    buckets_df = all_members_df.groupBy(*_BUCKET_KEY).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets_df.where(F.size("members") > 1).select("members")


def _split_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    map_entries = (
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in covering_masks(mask, max_distance))})"
        for mask in masks
    )
    exploded_df = members.selectExpr(
        "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
    )
    return exploded_df.withColumn("key", F.expr("fingerprint & mask"))


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from fingerprints to their component's minimum within each chunk of buckets."""
    for batch in batches:
        bucket_sizes = batch[0].value_lengths().to_numpy()
        for chunk_slice in chunk_slices(bucket_sizes, _MEMBERS_PER_BATCH):
            members = batch[0][chunk_slice].flatten().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            pairs = _find_close_pairs(
                members.view(np.uint64), bucket_sizes[chunk_slice], max_distance
            )
            roots = nodes[_connected_components(len(nodes), node_indices[pairs])]
            yield pa.record_batch(
                {"high": nodes[nodes > roots], "low": roots[nodes > roots]}
            )


def _find_close_pairs(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find same-bucket pairs within Hamming distance `max_distance`.

    Returns a 2 x N array of indices into `members`, which holds the concatenated buckets.
    """
    indices = np.arange(len(members))
    remaining_in_bucket = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - indices - 1
    pairs = []
    for offset in range(1, bucket_sizes.max()):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(members[indices] ^ members[indices + offset])
            <= max_distance
        ]
        pairs.append([matches, matches + offset])
    return np.hstack(pairs)


def _connected_components(node_count: int, edges: np.ndarray) -> np.ndarray:
    parent = np.arange(node_count)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
