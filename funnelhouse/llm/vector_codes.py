"""Compress vectors to one byte per subvector using product quantisation (Jegou et al., 2011).

Each subspace's codebook is trained on all vectors with k-means. Training uses integer arithmetic,
so the result does not depend on how the rows are partitioned.

Distance computations are pruned with norm-of-sum bounds (Newling and Fleuret, 2016). Each subvector
keeps an upper bound on the distance to its assigned centroid and, per centroid group, a lower bound
on the distance to the other centroids. Every bound records the iteration in which it was exact.
Because all earlier codebooks are retained, a bound is loosened only by the net centroid
displacement since that iteration, which never exceeds the sum of the per-iteration displacements.
Only groups that the bounds cannot prune are rescanned.

Each iteration is a single pass that checkpoints the vectors and their bounds to shared storage.
Only the per-centroid sums are shuffled, never the vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.distributed.folders import IterationCheckpointer

_BOUND_TYPES = {
    "entry": "smallint",
    "upper": "float",
    "upper_round": "smallint",
    "lower": "float",
    "lower_round": "smallint",
}
_CLUSTER_STATS_SCHEMA = "cell int, tally array<bigint>"
_CODE_SCHEMA = "code binary, error bigint"
_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Quantizer:
    """Product quantisation settings for splitting vectors and training codebooks."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    # Fixed-point scale: a component x is represented as the integer floor(scale * x).
    scale: int = 1024
    # Lower bounds per subvector. More groups prune more distances but use more storage.
    groups: int = 8

    def __post_init__(self) -> None:
        if min(self.parts, self.scale, self.groups) < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "need positive parts, scale and groups, and 1 to 256 entries"
            )
        if not 0 <= self.rounds <= 1000:
            raise ValueError(
                "need 0 to 1,000 rounds: the codebooks of each go to every task"
            )


class CompressedVectors(NamedTuple):
    """Encoded vectors and the codebooks needed to decode them."""

    # `vec_id`, the `keep` columns, `code` (one byte per subvector) and the squared `error`.
    codes: DataFrame
    # Integer array indexed by (subspace, centroid, dimension).
    codebooks: np.ndarray


class Bounds(NamedTuple):
    """Assignments and distance bounds for one subspace. Lower bounds have a column per group."""

    entry: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray

    @classmethod
    def unknown(cls, num_rows: int, groups: int) -> "Bounds":
        """Return initial bounds that prune nothing."""
        return cls(
            np.zeros(num_rows, np.int16),
            np.full(num_rows, np.inf, np.float32),
            np.zeros(num_rows, np.int16),
            np.zeros((num_rows, groups), np.float32),
            np.zeros((num_rows, groups), np.int16),
        )


class CodebookHistory:
    """One subspace's codebook at every iteration so far; the last is the current one."""

    def __init__(self, history: np.ndarray, groups: int):
        self.round = len(history) - 1
        self.entries = history[-1]
        self.groups = np.array_split(
            np.arange(len(self.entries)), min(groups, len(self.entries))
        )
        # Euclidean distance from each past position to the current one, by (iteration, centroid).
        self.displacement = _sqrt_upper_bound(_squared_norms(history - self.entries))
        self.group_displacement = np.column_stack(
            [self.displacement[:, group].max(axis=1) for group in self.groups]
        )

    def reassign(self, points: np.ndarray, bounds: Bounds) -> np.ndarray:
        """Assign each point to its nearest centroid, updating `bounds` in place.

        Ties go to the lowest index. Returns a mask of the groups scanned for each point.
        """
        labels = bounds.entry
        group_ids = np.arange(len(self.groups))
        lower = bounds.lower - self.group_displacement[
            bounds.lower_round, group_ids
        ].astype(float)
        upper = bounds.upper + self.displacement[bounds.upper_round, labels].astype(
            float
        )
        rows = np.flatnonzero(lower.min(axis=1) <= upper)
        tightened = _sqrt_upper_bound(
            _squared_norms(points[rows] - self.entries[labels[rows]])
        )
        upper[rows], bounds.upper[rows], bounds.upper_round[rows] = (
            tightened,
            tightened,
            self.round,
        )

        scan_mask = lower <= upper[:, None]
        rows = np.flatnonzero(scan_mask.any(axis=1))
        # A reassigned point needs a lower bound that also covers its previous centroid.
        centroid_to_group = np.repeat(group_ids, [len(group) for group in self.groups])
        scan_mask[rows, centroid_to_group[labels[rows]]] = True
        nearest, min_dist, second_dist = self._scan(points[rows], scan_mask[rows])
        best_idx = np.arange(len(rows)), min_dist.argmin(axis=1)
        labels[rows], bounds.upper[rows] = nearest[best_idx], _sqrt_upper_bound(
            min_dist[best_idx]
        )
        min_dist[best_idx] = second_dist[best_idx]
        bounds.lower[scan_mask] = _sqrt_lower_bound(min_dist[scan_mask[rows]])
        bounds.lower_round[scan_mask] = self.round
        return scan_mask

    def _scan(self, points: np.ndarray, scan_mask: np.ndarray) -> np.ndarray:
        """Return the nearest centroid and two smallest squared distances per point and group.

        Only the (point, group) pairs selected by `scan_mask` are computed.
        """
        result = np.full((3, *scan_mask.shape), _MAX_DISTANCE)
        for group_id, group in enumerate(self.groups):
            rows = np.flatnonzero(scan_mask[:, group_id])
            distances = _squared_distances(points[rows], self.entries[group])
            nearest = np.arange(len(rows)), distances.argmin(axis=1)
            min_dist = distances[nearest]
            distances[nearest] = _MAX_DISTANCE
            result[:, rows, group_id] = (
                group[nearest[1]],
                min_dist,
                distances.min(axis=1),
            )
        return result


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer(), keep: Sequence[str] = ()
) -> CompressedVectors:
    """Train codebooks on all (`vec_id`, `embedding`) rows and encode each row.

    Centroids are initialised from the vectors with the lowest ids, or from all vectors if there are
    too few. Null ids sort last, and equal ids are ordered by vector. Each iteration moves every
    non-empty cluster's centroid to the floor of its mean. Distance ties go to the lowest index.

    Rows are dropped if their vector is null or has a null or non-finite component. Codebooks are
    trained for the most common length divisible by `quantizer.parts`, preferring the shortest on a
    tie. Vectors of any other length, or so large that a squared distance could overflow a bigint,
    are excluded from training and get a null code and error. Rows are not deduplicated, extra
    columns not in `keep` are ignored, and empty input yields no rows and empty codebooks.
    """
    points = _to_integer_points(vectors, quantizer, keep)
    valid_points = points.where("point IS NOT NULL")
    seeds = valid_points.orderBy(F.asc_nulls_last("row.vec_id"), "point").limit(
        quantizer.entries
    )
    seeds = seeds.select("point").toArrow()["point"].combine_chunks()
    if not len(seeds):
        null_codes = points.selectExpr(
            "row", "binary(NULL) AS code", "bigint(NULL) AS error"
        )
        return CompressedVectors(
            _unnest_row(null_codes), np.zeros((quantizer.parts, 0, 0), np.int64)
        )

    history = [_split_by_part(seeds, quantizer.parts)]
    checkpointer = IterationCheckpointer()
    state = points
    for _ in range(quantizer.rounds):
        checkpoint = checkpointer.store(
            _assign_clusters(state, history, quantizer.groups, is_last=False)
        )
        history.append(
            _update_centroids(history[-1], checkpoint.where("cell IS NOT NULL"))
        )
        state = checkpoint.where("cell IS NULL").drop("cell", "tally")
    encoded = checkpointer.store(
        _assign_clusters(state, history, quantizer.groups, is_last=True)
    )
    return CompressedVectors(_unnest_row(encoded), history[-1])


def encode_vectors(
    vectors: DataFrame,
    codebooks: np.ndarray,
    quantizer: Quantizer = Quantizer(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode vectors with pretrained codebooks in a single pass with no shuffle.

    Rows are handled as in `compress_vectors`, but the codebooks determine the expected vector
    length. Raises ValueError if the codebooks are empty or do not match the quantizer.
    """
    num_subspaces, num_centroids, subspace_dim = codebooks.shape
    if num_subspaces != quantizer.parts or not 1 <= num_centroids <= quantizer.entries:
        raise ValueError(
            "the codebooks are empty, or were not learned with this quantizer"
        )
    points = _to_integer_points(vectors, quantizer, keep, num_subspaces * subspace_dim)
    return _unnest_row(
        _assign_clusters(points, [codebooks], quantizer.groups, is_last=True)
    )


def codebook_table(spark: SparkSession, codebooks: np.ndarray) -> DataFrame:
    """Return a (`part`, `entry`, integer `components`) row per centroid to store with the codes."""
    subspace, centroid = np.indices(codebooks.shape[:2], np.int32).reshape(2, -1)
    columns = {
        "part": subspace,
        "entry": centroid,
        "components": _to_list_array(codebooks[subspace, centroid]),
    }
    return spark.createDataFrame(pa.table(columns))


def read_codebooks(table: DataFrame, quantizer: Quantizer = Quantizer()) -> np.ndarray:
    """Load codebooks from a `codebook_table`. Raises ValueError on missing or duplicate rows."""
    rows = table.orderBy("part", "entry").take(quantizer.parts * quantizer.entries + 1)
    shape = quantizer.parts, min(len(rows) // quantizer.parts, quantizer.entries)
    if not rows or [(row.part, row.entry) for row in rows] != list(np.ndindex(shape)):
        raise ValueError(f"not a whole table of {quantizer.parts} codebooks")
    return np.array([row.components for row in rows], np.int64).reshape(*shape, -1)


def decode_vector(
    code: Column | str, codebooks: np.ndarray, quantizer: Quantizer
) -> Column:
    """Reconstruct a vector from its code, in the input's units. A null code yields null."""

    def restore(codes: pa.Array) -> pa.Array:
        code_bytes = b"".join(codes.drop_null().to_pylist())
        labels = np.frombuffer(code_bytes, np.uint8).reshape(-1, len(codebooks))
        # Scaling rounded down, so the midpoint of each interval is the best estimate.
        vectors = (codebooks[np.arange(len(codebooks)), labels] + 0.5) / quantizer.scale
        is_null = codes.is_null().to_numpy(zero_copy_only=False)
        return _to_list_array(vectors).take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        )

    return F.arrow_udf(restore, "array<double>")(code)


def _to_integer_points(
    vectors: DataFrame,
    quantizer: Quantizer,
    keep: Sequence[str],
    length: int | None = None,
) -> DataFrame:
    """Select passthrough columns as `row` and the integer vector as `point` (null if invalid)."""
    nested = vectors.select(F.struct("vec_id", *keep).alias("row"), "embedding")
    # NaN sorts above infinity.
    magnitude = F.expr(
        "double(greatest(array_max(embedding), -array_min(embedding), 0))"
    )
    has_no_nulls = F.expr(
        "array_size(array_compact(embedding)) = array_size(embedding)"
    )
    finite_vectors = nested.where(has_no_nulls & (magnitude < float("inf")))
    length = length or _most_common_length(finite_vectors, quantizer.parts)
    limit = isqrt(_MAX_DISTANCE // (4 * length)) - 1
    is_valid = (F.array_size("embedding") == length) & (
        magnitude * quantizer.scale <= limit
    )
    point = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * quantizer.scale)
    )
    return finite_vectors.select(
        "row", F.when(is_valid, point.cast("array<int>")).alias("point")
    )


def _most_common_length(vectors: DataFrame, num_subspaces: int) -> int:
    length_counts = vectors.groupBy(F.array_size("embedding").alias("length")).count()
    divisible_lengths = length_counts.where(
        f"length > 0 AND length % {num_subspaces} = 0"
    )
    most_common = divisible_lengths.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else num_subspaces


def _assign_clusters(
    state: DataFrame, history: list[np.ndarray], groups: int, is_last: bool
) -> DataFrame:
    """Run one k-means assignment pass over all points.

    The last pass emits codes; earlier passes emit bounds and per-task cluster statistics. A `cell`
    identifies a (subspace, centroid) pair, and its `tally` holds the component-wise sums of its
    points followed by their count.
    """
    history_broadcast = state.sparkSession.sparkContext.broadcast(
        np.stack(history, axis=1)
    )
    num_subspaces, num_centroids, subspace_dim = history[0].shape
    bounds_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _BOUND_TYPES.items()
    )
    output_ddl = (
        _CODE_SCHEMA
        if is_last
        else f"point array<int>, {bounds_ddl}, {_CLUSTER_STATS_SCHEMA}"
    )
    schema = StructType(
        [state.schema["row"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [
            CodebookHistory(snapshots, groups) for snapshots in history_broadcast.value
        ]
        stats = np.zeros((num_subspaces, num_centroids, subspace_dim + 1), np.int64)
        for batch in batches:
            if batch["point"].null_count:
                yield _build_batch(
                    arrow_schema, row=batch["row"].filter(batch["point"].is_null())
                )
                batch = batch.filter(batch["point"].is_valid())
            if not len(batch):
                continue
            points = _split_by_part(batch["point"], num_subspaces)
            bounds = _read_bounds(batch, num_subspaces, len(codebooks[0].groups))
            for codebook, sub_points, sub_bounds, sub_stats in zip(
                codebooks, points, bounds, stats
            ):
                codebook.reassign(sub_points, sub_bounds)
                np.add.at(
                    sub_stats,
                    sub_bounds.entry,
                    np.c_[sub_points, np.ones(len(batch), np.int64)],
                )
            if is_last:
                yield _build_batch(
                    arrow_schema,
                    row=batch["row"],
                    **_build_codes(codebooks, points, bounds),
                )
            else:
                arrow_bounds = Bounds(
                    *(_to_list_array(np.stack(field, axis=1)) for field in zip(*bounds))
                )
                yield _build_batch(
                    arrow_schema,
                    row=batch["row"],
                    point=batch["point"],
                    **arrow_bounds._asdict(),
                )
        stats = stats.reshape(num_subspaces * num_centroids, subspace_dim + 1)
        if not is_last and len(cells := np.flatnonzero(stats[:, -1])):
            yield _build_batch(
                arrow_schema, cell=cells, tally=_to_list_array(stats[cells])
            )

    return state.mapInArrow(assign_partition, schema)


def _update_centroids(codebooks: np.ndarray, cluster_stats: DataFrame) -> np.ndarray:
    subspace_dim = codebooks.shape[2]
    totals = (
        cluster_stats.select(
            "cell", F.col("tally")[subspace_dim].alias("points"), F.posexplode("tally")
        )
        .where(f"pos < {subspace_dim}")
        .groupBy(F.expr(f"cell * {subspace_dim} + pos AS place"))
        .agg(
            F.expr("sum(CAST(col AS decimal(28, 0))) AS total"),
            F.expr("sum(points) AS points"),
        )
    )
    means = totals.selectExpr(
        "place", "(total - pmod(total, points)) DIV points AS mean"
    ).toArrow()
    updated = codebooks.copy()
    updated.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
    return updated


def _build_codes(
    codebooks: list[CodebookHistory], points: np.ndarray, bounds: list[Bounds]
) -> dict:
    labels = np.stack([sub_bounds.entry for sub_bounds in bounds])
    centroids = np.stack(
        [codebook.entries[idx] for codebook, idx in zip(codebooks, labels)]
    )
    data = pa.py_buffer(labels.T.astype(np.uint8).tobytes())
    codes = pa.Array.from_buffers(pa.binary(len(bounds)), labels.shape[1], [None, data])
    return {"code": codes, "error": _squared_norms(points - centroids).sum(axis=0)}


def _read_bounds(
    batch: pa.RecordBatch, num_subspaces: int, groups: int
) -> list[Bounds]:
    initial_bounds = [Bounds.unknown(len(batch), groups) for _ in range(num_subspaces)]
    if "entry" not in batch.schema.names:
        return initial_bounds
    fields = (
        _split_by_part(batch[name], num_subspaces, template.dtype).reshape(
            num_subspaces, *template.shape
        )
        for name, template in initial_bounds[0]._asdict().items()
    )
    return [Bounds(*sub_fields) for sub_fields in zip(*fields)]


def _unnest_row(encoded: DataFrame) -> DataFrame:
    pruned = encoded.withColumn("row", F.col("row").dropFields("code", "error"))
    return pruned.select("row.*", "code", "error")


def _build_batch(schema: pa.Schema, **columns: Sequence) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(num_rows, f.type)) for f in schema], schema
    )


def _split_by_part(
    list_array: pa.Array, num_subspaces: int, dtype: np.dtype = np.int64
) -> np.ndarray:
    """Copy equal-length lists into a new array indexed by (subspace, row, dimension)."""
    values = list_array.flatten().to_numpy().reshape(len(list_array), num_subspaces, -1)
    return values.swapaxes(0, 1).astype(dtype, order="C")


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1) * np.prod(rows.shape[1:])
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    point_norms = _squared_norms(points)
    centroid_norms = _squared_norms(centroids)
    # Matrix multiplication is much faster in float64, and exact while every sum is below 2**53.
    dtype = (
        np.float64
        if max(point_norms.max(initial=0), centroid_norms.max()) < 2**53
        else np.int64
    )
    dot_products = (points.astype(dtype) @ centroids.T.astype(dtype)).astype(np.int64)
    return point_norms[:, None] - 2 * dot_products + centroid_norms


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(np.inf))


def _sqrt_lower_bound(squares: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(0))
