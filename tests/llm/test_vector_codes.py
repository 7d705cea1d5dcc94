"""Test that product quantization matches brute-force k-means and that distance bounds prune scans."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelhouse.llm import queries
from funnelhouse.llm.vector_codes import (
    Bounds,
    CodebookHistory,
    Quantizer,
    codebook_table,
    compress_vectors,
    encode_vectors,
    read_codebooks,
    decode_vector,
)
from tests.llm.samples import from_tuples, sort_rows, with_conflicting_columns

VECTOR_TYPES = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def all_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def reference_k_means(rows, quantizer):
    """Run brute-force k-means and return each row's (id, label, code, error) and the codebooks."""
    points = [
        [math.floor(quantizer.scale * float(np.float32(x))) for x in row[1]]
        for row in rows
    ]
    sorted_pairs = sorted(
        zip(rows, points), key=lambda p: (p[0][0] is None, p[0][0] or 0, p[1])
    )
    seeds = np.array([point for _, point in sorted_pairs[: quantizer.entries]])
    codebooks = np.stack(np.hsplit(seeds, quantizer.parts))
    codes = []
    errors = 0
    for subvectors, centroids in zip(
        np.hsplit(np.array(points), quantizer.parts), codebooks
    ):
        for _ in range(quantizer.rounds):
            nearest = all_distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(all_distances(subvectors, centroids).argmin(axis=1).tolist())
        errors += all_distances(subvectors, centroids).min(axis=1)
    encoded = zip(rows, map(bytes, zip(*codes)), errors.tolist())
    return [(row[0], row[2], code, error) for row, code, error in encoded], codebooks


@pytest.mark.parametrize("groups", [1, 3, 20])
@pytest.mark.parametrize("span", [2, 1000, 10**8])
def test_bounds_pruning_preserves_nearest_centroid(groups, span):
    rng = np.random.default_rng(groups)
    points = rng.integers(-span, span, (500, 3))
    history = [points[:20]]
    bounds = Bounds.unknown(500, groups)
    for _ in range(12):
        CodebookHistory(np.stack(history), groups).reassign(points, bounds)
        assert (bounds.entry == all_distances(points, history[-1]).argmin(axis=1)).all()
        steps = rng.integers(-1 - span // 20, 2 + span // 20, (20, 3))
        history.append(history[-1] + steps * (rng.random((20, 1)) < 0.3))


def test_oscillating_centroids_do_not_trigger_scans():
    points = np.array([[0, 0], [100, 0]])
    initial_centroids = np.array([[0, 0], [100, 0]])
    history = [initial_centroids]
    bounds = Bounds.unknown(2, 2)
    assert CodebookHistory(np.stack(history), 2).reassign(points, bounds).all()
    # The steps sum to 600, far more than the distance of 100 between the centroids.
    for offset in [30, 0] * 10:
        history.append(initial_centroids + [0, offset])
        assert not CodebookHistory(np.stack(history), 2).reassign(points, bounds).any()
    assert not bounds.lower_round.any()
    assert (
        CodebookHistory(np.stack([*history, initial_centroids[::-1]]), 2)
        .reassign(points, bounds)
        .all()
    )
    assert bounds.entry.tolist() == [1, 0] and (bounds.lower_round == 21).all()


def test_net_displacement_prunes_more_scans_than_summed_steps():
    rng = np.random.default_rng(5)
    centres = rng.integers(-2000, 2000, (40, 4))
    points = centres[rng.integers(0, 40, 3000)] + rng.integers(-400, 400, (3000, 4))

    def measure_scan_rate(use_summed_steps):
        history = [points[:32]]
        bounds = Bounds.unknown(len(points), 8)
        scan_rates = []
        for _ in range(15):
            codebook = CodebookHistory(np.stack(history), 8)
            if use_summed_steps:
                steps = np.linalg.norm(np.diff([*history, history[-1]], axis=0), axis=2)
                codebook.displacement = steps[::-1].cumsum(axis=0)[::-1]
                codebook.group_displacement = codebook.displacement.reshape(
                    -1, 8, 4
                ).max(axis=2)
            scan_rates.append(codebook.reassign(points, bounds).mean())
            history.append(history[-1].copy())
            for cluster in set(bounds.entry):
                history[-1][cluster] = np.floor(
                    points[bounds.entry == cluster].mean(axis=0)
                )
        return np.mean(scan_rates), bounds.entry.tolist()

    (net_rate, net_assignments), (summed_rate, summed_assignments) = measure_scan_rate(
        False
    ), measure_scan_rate(True)
    assert net_assignments == summed_assignments
    assert net_rate < summed_rate < 0.5


def test_handles_edge_case_rows_and_ties(spark):
    grid = (np.random.default_rng(2).integers(-3, 3, (150, 4)) / 3).tolist()
    valid_rows = [(n // 2, vector, n % 3 or None) for n, vector in enumerate(grid)]
    valid_rows += [
        valid_rows[0],
        valid_rows[0],
        (None, grid[5], 1),
        (999, [3e7, 0, 0, -3e7], 1),
    ]
    dropped = [
        None,
        *([0, invalid, 0, 0] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    unencodable = [[], [1, 2, 3], [0.5] * 100_000, [3e38, 0, 0, 0]]
    rows = valid_rows + [(-1, vector, 7) for vector in dropped + unencodable]
    vectors = with_conflicting_columns(
        from_tuples(spark, rows, **VECTOR_TYPES), "code", "point", "cell", "entry"
    )
    quantizer = Quantizer(parts=2, entries=9, rounds=3, scale=4, groups=4)
    expected, expected_codebooks = reference_k_means(valid_rows, quantizer)
    codes, codebooks = compress_vectors(
        vectors.repartition(5), quantizer, keep=["label", "code"]
    )
    assert codebooks.tolist() == expected_codebooks.tolist()
    assert sort_rows(codes.collect()) == sort_rows(expected + [(-1, 7, None, None)] * 4)


def test_small_input_round_trips_within_half_a_quantization_step(spark):
    rows = [
        (1, [0.25, -0.7, 0.1, 3.0], 0),
        (2, [1.0], 0),
        (3, [0.0, 0.5, -2.0, 0.3], 0),
    ]
    quantizer = Quantizer(rounds=1)
    codes, codebooks = compress_vectors(
        from_tuples(spark, rows, **VECTOR_TYPES), quantizer
    )
    decoded_col = decode_vector("code", codebooks, quantizer)
    decoded = dict(codes.coalesce(1).select("vec_id", decoded_col).collect())
    assert codebooks.shape == (4, 2, 1) and decoded[2] is None
    assert all(
        decoded[n] == pytest.approx(original, abs=0.5 / 1024)
        for n, original, _ in rows[::2]
    )


def test_stored_codebooks_encode_new_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    quantizer = Quantizer(parts=2, entries=7, scale=1)
    codebooks = rng.integers(-3, 3, (2, 7, 2))
    points = rng.integers(-3, 3, (40, 4))
    codebook_table(spark, codebooks).write.parquet(str(tmp_path / "books"))
    stored_df = spark.read.parquet(str(tmp_path / "books"))
    # Most rows have a dimension that does not match the codebooks.
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())] + [
        (-1, [1, 2], 0)
    ] * 50
    vectors = from_tuples(spark, [*rows, (-2, None, 0)], **VECTOR_TYPES)
    codes = encode_vectors(
        vectors, read_codebooks(stored_df, quantizer), quantizer
    ).collect()
    distances = np.stack([*map(all_distances, np.hsplit(points, 2), codebooks)], axis=1)
    nearest = distances.argmin(axis=2).tolist()
    errors = distances.min(axis=2).sum(axis=1).tolist()
    assert sorted(codes) == [(-1, None, None)] * 50 + [
        *zip(range(40), map(bytes, nearest), errors)
    ]
    with pytest.raises(ValueError, match="not a whole table"):
        read_codebooks(stored_df.where("entry != 3"), quantizer)


def test_empty_input(spark):
    codes, codebooks = compress_vectors(from_tuples(spark, [], **VECTOR_TYPES))
    assert (
        codes.columns == ["vec_id", "code", "error"]
        and codes.isEmpty()
        and not codebooks.size
    )


def test_query_matches_reference_on_sample_data(spark, data_root):
    table = pq.read_table(
        data_root / "sf0.1/embeddings.parquet", columns=list(VECTOR_TYPES)
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    encoded, codebooks = reference_k_means(rows, queries.VECTOR_QUANTIZER)
    digest = sha256(",".join(str(int(x)) for x in codebooks.flat).encode()).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded:
        error_by_label[label] += error
    expected = [
        (n, code.hex(), error, error_by_label[label], digest)
        for n, label, code, error in encoded
    ]
    result = queries.vector_codes(spark, str(data_root / "sf0.1"))
    assert result.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)
