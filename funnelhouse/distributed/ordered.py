"""Skew-tolerant window functions.

A window processes each group in a single task, and one tenant, lead or placeholder phone number can
account for much of a table. Non-skewed groups use a regular window. Skewed groups are
range-partitioned into ordered slices, each with its own window, and per-slice aggregates carry
values across slice boundaries. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup, get_shuffle_partitions

MAX_GROUP_ROWS_CONF = "spark.funnelhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and merged using partial aggregates."""

    value: Column
    # Builds the window expression from a value and an ordered window spec.
    over: Callable[[Column, WindowSpec], Column]
    # Builds the per-slice aggregate from a value and the row's sort key.
    summarize: Callable[[Column, Column], Column]
    # If true, other slices' values are added to a row's result; otherwise they only fill nulls.
    additive: bool


def lag_non_null(value: Column) -> WindowMeasure:
    """Return the last non-null value before the current row."""
    return WindowMeasure(
        value,
        lambda x, window: F.last(x, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda x, sort_key: F.max_by(x, F.when(x.isNotNull(), sort_key)),
        additive=False,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return the next row's value, or null for a group's last row. `value` must be non-null."""
    return WindowMeasure(
        value, lambda x, window: F.lead(x).over(window), F.min_by, additive=False
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum of a non-null value, including the current row."""
    return _window_sum(value, Window.currentRow)


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum of a non-null value over the entire group."""
    return _window_sum(value, Window.unboundedFollowing)


def group_row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def _window_sum(value: Column, frame_end: int) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda x, window: F.sum(x).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
        lambda x, _: F.sum(x),
        additive=True,
    )


def get_max_group_rows(df: DataFrame) -> int:
    """Return the row count above which a group is considered skewed."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )


def split_skewed_groups(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups. The second result is None if there is no skew.

    Only the N largest groups can count as skewed, where N is the number of shuffle partitions. Any
    remaining group holds less than an average partition's share of the rows.
    """
    max_rows = get_max_group_rows(df)
    hash_sql = f"xxhash64({', '.join(keys)})"
    counts_df = (
        df.groupBy(F.expr(hash_sql).alias("group"))
        .count()
        .where(F.col("count") > max_rows)
    )
    top_groups = counts_df.orderBy(F.desc("count")).take(get_shuffle_partitions(df))
    if not top_groups:
        return df, None
    is_skewed = F.expr(
        f"{hash_sql} IN ({', '.join(f'{row.group}L' for row in top_groups)})"
    )
    return df.where(~is_skewed), df.where(is_skewed)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> OrderedGroups:
        """Group a DataFrame. It is scanned more than once, so materialize expensive input first."""
        return cls.from_parts(*split_skewed_groups(df, keys), keys, order_by)

    @classmethod
    def from_parts(
        cls,
        regular_df: DataFrame,
        skewed_df: DataFrame | None,
        keys: list[str],
        order_by: list[str],
    ) -> OrderedGroups:
        """Build groups from the two DataFrames returned by `split_skewed_groups`."""
        if skewed_df is None:
            return cls(keys, order_by, regular_df, None)
        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(skewed_df)
        partitioned_df = skewed_df.repartitionByRange(num_slices, *keys, *order_by)
        # Range boundaries can change between evaluations, so materialize the slice ids.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        return cls(keys, order_by, regular_df, sliced_df)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by a condition. Subsequent measures only see the remaining rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add a column for each measure."""
        regular_df = self._windowed(self.ordinary, self.keys, measures)
        sliced_df = (
            None
            if self.sliced is None
            else self._annotate_slices(self.sliced, measures)
        )
        return replace(self, ordinary=regular_df, sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def runs(self, *columns: str) -> DataFrame:
        """Return one row per run of consecutive rows with equal `columns` (gaps and islands).

        Comparison is null-safe. The output has the keys, `columns`, `row_cnt` and three structs of
        the order columns: the run's `first` row, its `last` row and the `next` row after it.
        """
        state = F.struct(*columns)
        sort_key = F.struct(*self.order)
        is_start = ~state.eqNullSafe(F.col("_before"))
        is_end = ~state.eqNullSafe(F.col("_after.state"))
        start_marker = F.when(is_start, F.struct(sort_key.alias("place"), "_position"))
        run_ends = (
            self.annotate(
                _before=lag_non_null(state),
                _after=lead_value(
                    F.struct(state.alias("state"), sort_key.alias("place"))
                ),
                _position=group_row_number(),
            )
            .where(is_start | is_end)
            .annotate(_earlier_start=lag_non_null(start_marker))
            .where(is_end)
        )
        run_start = F.coalesce(start_marker, "_earlier_start")
        return run_ends.rows().select(
            *self.keys,
            *columns,
            run_start["place"].alias("first"),
            sort_key.alias("last"),
            F.col("_after.place").alias("next"),
            (F.col("_position") - run_start["_position"] + 1).alias("row_cnt"),
        )

    def _windowed(
        self, df: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: m.over(m.value, window) for name, m in measures.items()}
        )

    def _annotate_slices(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe.
        df = df.withColumn("_group", F.struct(*self.keys))
        slice_keys = ["_group", "_slice"]
        sort_key = F.struct(*self.order)
        slice_aggs_df = df.groupBy(*slice_keys).agg(
            *(
                m.summarize(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
        carry_cols, merged_cols = [], {}
        for name, measure in measures.items():
            local = F.col(name)
            carried = F.col(f"_carried_{name}")
            cross_slice_value = measure.over(local, cross_slice_window)
            carry_expr = (
                cross_slice_value - local if measure.additive else cross_slice_value
            )
            carry_cols.append(carry_expr.alias(f"_carried_{name}"))
            merged_cols[name] = (
                local + carried if measure.additive else F.coalesce(local, carried)
            )
        windowed_df = self._windowed(df, slice_keys, measures)
        joined_df = join_lookup(
            windowed_df, slice_aggs_df.select(*slice_keys, *carry_cols), slice_keys
        )
        return (
            joined_df.withColumns(merged_cols)
            .select(*windowed_df.columns)
            .drop("_group")
        )
