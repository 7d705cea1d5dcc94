"""A byte n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of every text and derives continuation counts, discounts and context totals
from all of them. The most frequent are sent to tasks in sorted hash arrays of bounded size and the
rest are looked up with joins, so probabilities are exact for any model size. Working on bytes
requires no tokeniser and avoids out-of-vocabulary words in any language.

Each n-gram is packed into an integer, with its last byte in the least significant position.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.llm.texts import byte_windows, start_offsets, summarize

CHUNK_BYTES = 2**21
SURPRISAL_FIELDS = {"surprise": pa.float64(), "rare_grams": pa.list_(pa.int64())}
# Fallback discounts for counts of 1, 2 and 3+, when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class SortedHashes:
    """Lookup table keyed by n-gram hash. The hash is a bijection, so there are no collisions."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build a lookup table from distinct n-grams and their values."""
        sort_idx = np.argsort(hashes := cls._hash(ngrams))
        return cls(hashes[sort_idx], values[sort_idx])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each n-gram, or `default` if it is missing."""
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        query_hashes = self._hash(ngrams)
        indices = self.hashes[:-1].searchsorted(query_hashes)
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )

    @staticmethod
    def _hash(ngrams: np.ndarray) -> np.ndarray:
        return ngrams * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class GramArrays:
    """In-memory n-grams of one order, with backoff to the next lower order."""

    order: int
    probabilities: SortedHashes
    backoffs: SortedHashes
    lower: "GramArrays | None"
    # Whether the arrays hold the full model, so a missing n-gram was never seen in training.
    is_complete: bool

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last byte | context) per n-gram, or 0 if missing from incomplete arrays."""
        ngrams = ngrams & np.uint64(256**self.order - 1)
        probs = self.probabilities.get(ngrams, 0.0)
        if self.is_complete:
            unseen = ngrams[probs == 0]
            backoffs = self.backoffs.get(unseen >> 8, 1.0)
            probs[probs == 0] = backoffs * _backoff_probability(self.lower, unseen)
        return probs

    def surprise(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return `SURPRISAL_FIELDS`: each text's surprisal from the arrays and its unscored n-grams.

        Surprisal is the negative natural log of a text's probability, including the end of text.
        """
        windows, sizes = byte_windows(texts)
        ngrams = windows & np.uint64(256**self.order - 1)
        encoded = pa.array(ngrams).dictionary_encode()
        starts = start_offsets(sizes)
        probs = self.probability(encoded.dictionary.to_numpy())
        indices = encoded.indices.to_numpy()
        surprisals = -np.log(np.where(probs > 0, probs, 1.0))
        rare_idx = np.flatnonzero((probs == 0).take(indices))
        list_offsets = np.append(rare_idx.searchsorted(starts), len(rare_idx))
        rare_ngrams = pa.ListArray.from_arrays(
            list_offsets, ngrams[rare_idx].view(np.int64)
        )
        return np.add.reduceat(surprisals.take(indices), starts), rare_ngrams


@dataclass(frozen=True)
class KneserNeyModel:
    """A model of any size: in-memory `arrays` for tasks and a DataFrame with one row per context."""

    arrays: GramArrays
    # Columns: `order`, `context`, `total` (count), `freed` (sum of discounts) and `kept`
    # (discounted count by next byte).
    contexts: DataFrame

    def finish(self, scored_df: DataFrame) -> DataFrame:
        """Add rare n-gram surprisal to `surprise` and materialize. Requires `SURPRISAL_FIELDS`."""
        if self.arrays.is_complete:
            return materialize(scored_df.drop("rare_grams"))
        # Materialize immediately so the generated row ids are stable across reads.
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = scored_df.select("row", F.explode("rare_grams").alias("gram"))
        probs_df = self._with_probability(rare_df.select("gram").distinct())
        # Decimal sums are order-independent, so duplicate texts get identical scores.
        rare_surprisal = F.expr(
            "double(sum(CAST(-ln(probability) AS decimal(18, 12)))) AS rest"
        )
        row_totals_df = (
            join_lookup(rare_df, probs_df, ["gram"], "inner")
            .groupBy("row")
            .agg(rare_surprisal)
        )
        joined_df = scored_df.drop("rare_grams").join(row_totals_df, "row", "left")
        result_df = joined_df.withColumn(
            "surprise", F.expr("surprise + coalesce(rest, 0)")
        )
        return materialize(result_df.drop("row", "rest"))

    def _with_probability(self, ngrams_df: DataFrame) -> DataFrame:
        """Interpolate from the uniform distribution up to the longest context of each `gram`."""
        discounted_sql = "coalesce(try_element_at(kept, gram & 255), 0)"
        interpolated_sql = f"coalesce(({discounted_sql} + freed * probability) / total, probability) AS probability"
        ngrams_df = ngrams_df.withColumn("probability", F.lit(1 / 256))
        for order in range(1, self.arrays.order + 1):
            contexts_df = materialize(self.contexts.where(F.col("order") == order))
            context = F.shiftright("gram", 8).bitwiseAND(256 ** (order - 1) - 1)
            joined_df = join_lookup(
                ngrams_df.withColumn("context", context), contexts_df, ["context"]
            )
            ngrams_df = joined_df.selectExpr("gram", interpolated_sql)
        return ngrams_df


def train_kneser_ney(
    docs: DataFrame, order: int = 5, array_grams: int = 1_000_000
) -> KneserNeyModel:
    """Train a model on the full text of every document, treating null as empty.

    The arrays use at most `32 * array_grams` bytes. This limit affects the cost of scoring,
    but never the probabilities.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be between 1 and 7")
    counts_df = materialize(_adjusted_counts(docs, order))
    # Safe to collect: at most 7 orders, 5 counts and 256 frequency buckets (`grade`).
    grouped = counts_df.groupBy(
        "order", F.expr("least(adjusted, 5) AS adjusted"), "grade"
    )
    histogram = grouped.count().collect()
    discounts = F.array(
        *(
            F.lit(_estimate_discounts(histogram, length))
            for length in range(1, order + 1)
        )
    )
    discount = discounts[F.col("order") - 1][F.expr("int(least(adjusted, 3)) - 1")]
    counts_df = counts_df.withColumns(
        {"discount": discount, "context": F.shiftright("gram", 8)}
    )
    # A context has at most 256 continuations.
    contexts_df = counts_df.groupBy("order", "context").agg(
        F.sum("adjusted").alias("total"),
        F.sum("discount").alias("freed"),
        F.expr(
            "map_from_entries(collect_list(struct(gram & 255, adjusted - discount))) AS kept"
        ),
    )
    min_grade = _min_stored_grade(histogram, array_grams)
    frequent_ngrams = (
        counts_df.where(F.col("grade") >= min_grade)
        .join(contexts_df, ["order", "context"])
        .withColumn("share", F.expr("(adjusted - discount) / total"))
        .selectExpr("order", "gram", "share", "freed / total AS backoff")
        .toArrow()
    )
    arrays = None
    for length in range(1, order + 1):
        ngram_table = frequent_ngrams.filter(pc.field("order") == length)
        arrays = _extend_order(arrays, length, ngram_table, is_complete=min_grade == 0)
    return KneserNeyModel(arrays, contexts_df)


def _adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `adjusted` count and `grade`, its log-frequency bucket.

    The highest order uses raw counts; lower orders count the distinct preceding bytes.
    """

    def count_ngrams(
        chunks: Iterator[pa.Array],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in chunks:
            ngrams = byte_windows(texts)[0].view(np.int64) & 256**order - 1
            yield np.unique(ngrams, return_counts=True)

    schema = pa.schema({"gram": pa.int64(), "seen": pa.int64()})
    partial_counts_df = summarize(docs, count_ngrams, schema, CHUNK_BYTES)
    highest_order_df = partial_counts_df.groupBy("gram").agg(
        F.sum("seen").alias("seen")
    )
    suffixes_df = highest_order_df.selectExpr(
        "*", f"explode(sequence(1, {order})) AS order"
    ).selectExpr(
        "order",
        "gram & (shiftleft(1L, 8 * order) - 1) AS gram",
        "shiftright(gram, 8 * order) & 255 AS before",
        "seen",
    )
    return suffixes_df.groupBy("order", "gram").agg(
        F.expr(f"if(order = {order}, sum(seen), count(DISTINCT before)) AS adjusted"),
        F.expr("int(4 * log2(sum(seen))) AS grade"),
    )


def _estimate_discounts(histogram: list[Row], order: int) -> list[float]:
    count_of_counts = Counter()
    for row in histogram:
        if row["order"] == order:
            count_of_counts[row["adjusted"]] += row["count"]
    if not all(count_of_counts[count] for count in (1, 2, 3, 4)):
        return _DEFAULT_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        n - (n + 1) * ratio * count_of_counts[n + 1] / count_of_counts[n]
        for n in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _min_stored_grade(histogram: list[Row], array_grams: int) -> int:
    cumulative_count = 0
    for row in sorted(histogram, key=lambda row: -row["grade"]):
        cumulative_count += row["count"]
        if cumulative_count > array_grams:
            return row["grade"] + 1
    return 0


def _backoff_probability(
    lower: GramArrays | None, ngrams: np.ndarray
) -> np.ndarray | float:
    return lower.probability(ngrams) if lower else 1 / 256


def _extend_order(
    lower: GramArrays | None, order: int, ngram_table: pa.Table, is_complete: bool
) -> GramArrays:
    """Build the arrays for `order` on top of the lower-order arrays.

    A suffix occurs at least as often as its n-gram, so `lower` contains every required suffix.
    """
    ngrams = ngram_table["gram"].to_numpy().view(np.uint64)
    backoffs = ngram_table["backoff"].to_numpy()
    probs = ngram_table["share"].to_numpy() + backoffs * _backoff_probability(
        lower, ngrams
    )
    contexts, first_idx = np.unique(ngrams >> 8, return_index=True)
    backoff_by_context = SortedHashes.of(contexts, backoffs[first_idx])
    return GramArrays(
        order, SortedHashes.of(ngrams, probs), backoff_by_context, lower, is_complete
    )
