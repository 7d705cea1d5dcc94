"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from funnelhouse.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    fingerprint_roots,
    near_duplicate_groups,
)
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def cluster_fingerprints(fingerprints):
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and clusters[
            left
        ] is not clusters[right]:
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return clusters


@pytest.mark.parametrize("fixed", [0, covering_masks(0, 3)[5], ~0b11111])
def test_any_three_free_bits_are_excluded_by_some_mask(fixed):
    masks = covering_masks(fixed, 3)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], 3
    ):
        assert any(not mask & sum(bits) for mask in masks)


def test_groups_match_reference_for_edited_and_edge_case_documents(spark):
    texts = [prose(n % 4, 900) + " " + prose(n, n // 2) for n in range(40)]
    rows = [
        {"doc_id": 50 - n, "text": text}
        for n, text in enumerate([*texts, texts[0].upper()])
    ]
    rows += make_edge_case_rows()
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    clusters = cluster_fingerprints(fp for _, fp in fingerprints)
    assert max(map(len, clusters.values())) > 2
    expected = [
        (
            doc_id,
            doc_fp,
            min(
                (n for n, fp in fingerprints if n and fp in clusters[doc_fp]),
                default=None,
            ),
        )
        for doc_id, doc_fp in fingerprints
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "root", "component_id"
    )
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fp = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), 4)) for _ in range(400)
    )
    fingerprints = [to_signed_int64(base_fp ^ mask) for mask in flip_masks]
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = {
        fp: min(cluster)
        for fp, cluster in cluster_fingerprints(fingerprints).items()
        if fp != min(cluster)
    }
    assert len(set(expected.values())) > 1
    assert (
        dict(fingerprint_roots(df, SimHashConfig(bucket_size=8)).collect()) == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    pairs = [(7, "a b"), (3, "A\tB"), (3, "A\tB"), (None, "a b")]
    pairs += [(3, "c"), (None, "d"), (5, None), (6, "")]
    docs = make_documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    )
    docs = with_conflicting_columns(docs, "row_key", "fingerprint")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(3, "A\tB"), (3, "c"), (None, "d"), (5, None)]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
