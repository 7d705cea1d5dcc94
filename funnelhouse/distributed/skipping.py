"""Data-skipping filters computed at run time, so that a scan can skip rows a join would discard.

Spark's dynamic pruning applies only to partition columns. These filters are simple predicates of
bounded size, which are pushed down to Parquet statistics and directory listing. Each matches a
superset of the required rows, so the subsequent join keeps the result exact.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.times import instant

_RANGE_BUCKETS = 4096


def build_range_filter(
    keys_df: DataFrame, col_name: str, max_ranges: int = 32
) -> Column:
    """Build a range predicate covering an integer column's values in a materialized DataFrame.

    Uses at most `max_ranges` ranges, chosen to exclude the widest gaps between the values.
    """
    min_value, max_value = keys_df.agg(F.min(col_name), F.max(col_name)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.expr(f"{col_name} DIV {(max_value - min_value) // _RANGE_BUCKETS + 1}")
    buckets_df = (
        keys_df.where(F.isnotnull(col_name))
        .groupBy(bucket)
        .agg(F.min(col_name), F.max(col_name))
    )
    bucket_ranges = sorted(row[1:] for row in buckets_df.collect())
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bucket_ranges)
        if start > end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [
        min_value,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_value,
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return F.expr(
        " OR ".join(
            f"({col_name} >= {low} AND {col_name} <= {high})" for low, high in ranges
        )
    )


def build_lower_bound_filter(
    bounds_df: DataFrame,
    key_col: str,
    time_col: str,
    outlier_cutoff: datetime,
    max_outliers: int = 32,
) -> Column:
    """Build a timestamp predicate from a materialized DataFrame of lower bounds per integer key.

    A single very old bound would make a shared lower bound unselective. The keys with the oldest
    bounds before `outlier_cutoff`, up to `max_outliers` of them, are therefore matched explicitly,
    and the shared bound is the minimum over the remaining keys.
    """
    flagged_df = bounds_df.select(
        key_col, F.unix_micros(time_col), F.col(time_col) < instant(outlier_cutoff)
    )
    oldest_rows = (
        flagged_df.toDF("key", "floor", "is_old")
        .orderBy("floor")
        .take(max_outliers + 1)
    )
    if not oldest_rows or oldest_rows[0].floor is None:
        return F.lit(bool(oldest_rows))
    outlier_predicates = [
        f"{key_col} = {row.key}" for row in oldest_rows[:-1] if row.is_old
    ]
    bound_predicate = (
        f"{time_col} >= timestamp_micros({oldest_rows[len(outlier_predicates)].floor})"
    )
    return F.expr(" OR ".join([bound_predicate, *outlier_predicates]))
