"""Mix sources to target weights by balanced sampling with the cube method.

Every document in a source has the same expected number of copies. The integer part is always taken,
and the fractional part is the inclusion probability of one extra copy. The flight phase of the cube
method (Deville and Tillé, 2004) drives these probabilities to 0 or 1 with an unbiased random walk
that preserves the source's expected word and document counts. It runs on blocks of bounded size;
each leaves at most two documents undecided, which are pooled for the next round (Chauvet, 2009).
The landing phase rounds the last two of each source to get as close as possible to its target.

The flight phase cannot balance a document that is far longer than the rest of its block: it stays
undecided, and rounding it would miss the target by thousands of words. Such an outlier is rounded
first instead. The other expected copy counts are adjusted to compensate, and the flight is rerun.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import OrderedGroups, group_row_number
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.rows import select_rows_by_key, row_key
from funnelhouse.llm.texts import annotate, to_utf8_bytes

_TOLERANCE = 1e-12
# Resample a block if its landing error exceeds both one word and this fraction of the target.
_MAX_TARGET_DEVIATION = 0.002
# Search exhaustively once the undecided documents have at most this many copy count combinations.
_MAX_LANDING_CANDIDATES = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and sampling settings for a data mix."""

    # Either a mapping from source to weight (omitted sources get 0), or a sequence of weights
    # assigned round-robin to the sources in code point order, nulls last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Total words in the mix, as a multiple of the input word count.
    budget: float = 1.0
    # Maximum repeats of a source. Any shortfall is redistributed by weight among the other sources.
    max_repeats: int = 1
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.block_rows < 4:
            raise ValueError(
                "need some weights, none negative, budget >= 0 and block_rows >= 4"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for every row.

    Sizes and targets are word counts. Documents are never split, and each source comes within about
    0.2% of its target unless it has too few short documents. Ties in length are broken by a seeded
    hash. Null and empty texts have size 0, a source with no words gets no copies, and null is
    treated as a source of its own. Rows with null or duplicate ids are sampled normally.
    The result does not depend on row order or partitioning. Other columns are ignored, and empty
    input returns no rows.
    """
    return _sample_copies(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document as planned by `plan_mix`, numbering the copies from 1 in `copy`."""
    sampled = _sample_copies(docs, config).where("copies > 0")
    selected_docs = select_rows_by_key(
        docs, sampled.groupBy("row_key").agg(F.sum("copies").alias("copy"))
    )
    return selected_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def _sample_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    def count_words(texts: pa.Array) -> list[list[int]]:
        return [[len(text.split()) for text in to_utf8_bytes(texts)]]

    def sample_group(block: pa.Table) -> pa.Table:
        return _sample_block(block, config.max_repeats)

    # Wrap the source in a struct to make the join key null-safe.
    keyed = docs.select(
        row_key(), "doc_id", F.struct("source").alias("stratum"), "text"
    )
    doc_sizes = annotate(keyed, count_words, pa.schema({"size": pa.int64()})).drop(
        "text"
    )
    units = materialize(doc_sizes.withColumn("serial", F.monotonically_increasing_id()))
    sources = _compute_source_targets(units, config)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    undecided = join_lookup(
        _with_random_draws(units, config.seed), sources, ["stratum"]
    ).select(
        *(
            "row_key",
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "pool",
            "draw",
        ),
        F.floor(rate).alias("copies"),
        (rate - F.floor(rate)).alias("chance"),
    )
    decided_dfs = []
    while True:
        # `pool` is an upper bound on the source's undecided documents: at most two per block remain.
        num_blocks = F.ceil(F.col("pool") / config.block_rows)
        block_id = F.pmod(F.xxhash64("draw", F.lit(len(decided_dfs))), num_blocks)
        pooled = undecided.withColumns({"block": block_id, "pool": 2 * num_blocks})
        sampled = materialize(
            pooled.groupBy("source", "block").applyInArrow(sample_group, pooled.schema)
        )
        decided_dfs.append(sampled.where("chance IN (0, 1)"))
        undecided = sampled.where("chance NOT IN (0, 1)")
        if undecided.isEmpty():
            copies = F.col("copies") + F.col("chance").cast("bigint")
            return reduce(DataFrame.union, decided_dfs).withColumn("copies", copies)


def _with_random_draws(units: DataFrame, seed: int) -> DataFrame:
    """Add a seeded per-row hash, `draw`, so that duplicate or null ids do not skew block sizes.

    `serial` only breaks ties between identical rows, so it does not affect the result.
    """
    duplicate_groups = OrderedGroups.of(
        units, ["doc_id", "size"], ["stratum", "row_key", "serial"]
    )
    numbered = duplicate_groups.annotate(repeat=group_row_number()).rows()
    # xxhash64 skips nulls, so the row number only salts duplicates after the first occurrence.
    draw = F.xxhash64("doc_id", "size", F.expr("nullif(repeat, 1)"), F.lit(seed))
    return numbered.withColumn("draw", draw)


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words by weight (water-filling) until the budget is met or all sources are capped."""
    sources = materialize(_with_source_weights(units, config))
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [next_scale] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _with_source_weights(units: DataFrame, config: MixConfig) -> DataFrame:
    totals = F.sum("size").alias("source_size"), F.count("*").alias("pool")
    sources = units.groupBy("stratum").agg(*totals)
    sources = sources.selectExpr(
        "*", "0 AS corpus", "stratum.source IS NULL AS is_unnamed"
    )
    ordered = OrderedGroups.of(
        materialize(sources), ["corpus"], ["is_unnamed", "stratum"]
    )
    return (
        ordered.annotate(place=group_row_number())
        .rows()
        .withColumn("weight", _source_weight(config.weights))
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("stratum.source")
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_idx = (F.col("place") - 1) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_idx.cast("int")]


def _sample_block(block: pa.Table, max_repeats: int) -> pa.Table:
    block = block.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("row_key", "ascending")]
    )
    sizes = block["size"].to_numpy().astype(np.float64)
    rng = np.random.default_rng(int(block["draw"].to_numpy().view(np.uint64).sum()))
    expected = block["copies"].to_numpy() + block["chance"].to_numpy()
    # This block's undecided documents can still be balanced against those of the other blocks.
    undecided_elsewhere = block["pool"][0].as_py() - 2
    slack = undecided_elsewhere * np.median(sizes) / 4
    max_error = max(1, slack, _MAX_TARGET_DEVIATION * block["target"][0].as_py())
    copies, probs = np.divmod(
        balance_copies(expected, sizes, max_repeats, max_error, rng), 1
    )
    if not undecided_elsewhere:
        probs = landing(probs, sizes)
    for name, values in {"copies": copies.astype(np.int64), "chance": probs}.items():
        block = block.set_column(
            block.schema.get_field_index(name), name, pa.array(values)
        )
    return block


def balance_copies(
    expected: np.ndarray,
    sizes: np.ndarray,
    max_copies: int,
    max_error: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round all but at most two `expected` copy counts so the landing is near the expected words.

    `sizes` must be in descending order. Counts are only rounded up or down, unless the error exceeds
    `max_error` and allowing any count from 0 to `max_copies` more than halves it.
    """
    copies, probs = np.divmod(expected, 1)
    error, probs = _search_best_flight(probs, sizes, 1, max_error, rng)
    if error > max_error and max_copies > 1:
        relaxed_error, relaxed_copies = _search_best_flight(
            expected, sizes, max_copies, max_error, rng
        )
        if relaxed_error < error / 2:
            return relaxed_copies
    return copies + probs


def _search_best_flight(
    expected: np.ndarray,
    sizes: np.ndarray,
    max_copies: int,
    max_error: float,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Retry the flight phase, pre-rounding the next longest document, while the error is too high.

    Return the landing error and copy counts of the best attempt.
    """
    expected, target_words, attempts = expected.copy(), expected @ sizes, []
    for i in range(len(expected)):
        # Back off exponentially, so that an unreachable target costs only a few flight phases.
        if i < 16 or i.bit_count() == 1:
            copies = expected // 1
            probs = run_flight_phase(expected % 1, sizes, rng)
            error = abs((copies + landing(probs, sizes)) @ sizes - target_words)
            attempts.append((error, copies + probs))
        if (
            attempts[-1][0] <= max_error
            or not any(expected % 1)
            or sizes[i] == sizes[-1]
        ):
            break
        if (max_copies + 1) ** min(len(expected) - i, 64) <= _MAX_LANDING_CANDIDATES:
            candidates = np.array(
                list(product(range(max_copies + 1), repeat=len(expected) - i))
            )
            candidates = np.c_[np.tile(expected[:i], (len(candidates), 1)), candidates]
            errors = np.maximum(
                np.abs(candidates @ sizes - target_words).round(6), max_error
            )
            deltas = candidates - expected
            penalty = (deltas**2).sum(axis=1) + deltas.sum(axis=1) ** 2
            best_idx = np.lexsort((penalty, errors))[0]
            attempts.append((errors[best_idx], candidates[best_idx]))
            break
        rest = slice(i + 1, None)
        remaining_words, rest_capacity = (
            target_words - expected[:i] @ sizes[:i],
            max_copies * sizes[rest].sum(),
        )
        roundings = [np.floor(expected[i]), np.ceil(expected[i])]
        if rng.random() < expected[i] % 1:
            roundings.reverse()
        # Keep the unbiased rounding unless the remaining documents can only offset the other one.
        residuals = [remaining_words - rounded * sizes[i] for rounded in roundings]
        choice = np.argmin(
            [max(0, -residual, residual - rest_capacity) for residual in residuals]
        )
        expected[i] = roundings[choice]
        expected[rest] = _shift_to_target(
            expected[rest], sizes[rest], residuals[choice], max_copies
        )
    return min(attempts, key=lambda attempt: attempt[0])


def _shift_to_target(
    expected: np.ndarray, sizes: np.ndarray, target_words: float, max_copies: int
) -> np.ndarray:
    """Adjust the `expected` copy counts until they yield `target_words` or reach their bounds.

    Where possible, shift copies between long and short documents to preserve the total count.
    """
    shortfall = target_words - expected @ sizes
    longest_first = np.clip(
        expected.sum() - max_copies * np.arange(len(expected)), 0, max_copies
    )
    fixed_total_limit, hard_limit = (
        (longest_first, max_copies) if shortfall > 0 else (longest_first[::-1], 0)
    )
    for limit in (fixed_total_limit, hard_limit):
        if abs(shortfall) < abs(max_shift := (limit - expected) @ sizes):
            return expected + (limit - expected) * shortfall / max_shift
    return np.full_like(expected, hard_limit)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drive all but at most two inclusion probabilities to 0 or 1.

    Each probability's expectation is preserved, as are the word and document totals. Triplets of
    undecided documents move along the direction orthogonal to their sizes and to (1, 1, 1), until
    one of the three is decided. With `sizes` in descending order, long documents are balanced
    against each other, leaving mostly short ones for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > 2:
        num_triplets = max(1, len(undecided) // 64)
        triplets = np.column_stack(
            [undecided[: 2 * num_triplets].reshape(-1, 2), undecided[-num_triplets:]]
        )
        current = probs[triplets]
        direction = np.cross(sizes[triplets], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triplets) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        rounded = (updated > 0.5).astype(np.float64)
        probs[triplets] = np.where(
            np.abs(updated - rounded) < _TOLERANCE, rounded, updated
        )
    return probs


def landing(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to minimize the error in word count, then document count."""
    undecided = np.flatnonzero(probs % 1)

    def rounding_error(rounded: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(rounded) - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    rounded_probs = probs.copy()
    rounded_probs[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=rounding_error
    )
    return rounded_probs
