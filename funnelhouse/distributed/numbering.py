"""Consecutive row numbering without a global sort."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.ordered import (
    OrderedGroups,
    get_max_group_rows,
    group_row_number,
)
from funnelhouse.distributed.shuffles import get_shuffle_partitions


class NumberedRows(NamedTuple):
    """Rows with a unique, consecutive `number` column ranging from 0 to `count` - 1."""

    rows: DataFrame
    count: int


def number_rows(df: DataFrame, key: str, order_by: list[str]) -> NumberedRows:
    """Number the rows of a materialized DataFrame, ascending by `order_by` within each key.

    Rows are hash-partitioned by key, which needs no sampling and co-locates each key's rows for
    writing. Offsets are computed from per-partition counts. Skewed partitions are split into
    ordered slices instead, so a single key may account for any fraction of the rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_rows = get_max_group_rows(df)
    num_buckets = max(cores, get_shuffle_partitions(df))
    bucket = F.pmod(F.hash(key), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    num_tasks = min(num_buckets, max(cores, row_count // max_rows))
    task_sizes = [
        sum(bucket_sizes.get(n, 0) for n in range(task, num_buckets, num_tasks))
        for task in range(num_tasks)
    ]

    assigned_df = df.withColumn("_task", bucket % num_tasks)
    skewed_tasks = [
        task
        for task, size in enumerate(task_sizes)
        if size > max(max_rows, 2 * row_count / num_tasks)
    ]
    is_skewed = F.col("_task").isin(skewed_tasks)
    groups = OrderedGroups.from_parts(
        assigned_df.where(~is_skewed).repartitionById(num_tasks, "_task"),
        assigned_df.where(is_skewed) if skewed_tasks else None,
        ["_task"],
        [key, *order_by],
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(task_sizes, initial=0)
    )
    global_index = F.expr(f"array({offsets_sql})[_task] + number - 1")
    numbered_df = (
        groups.annotate(number=group_row_number())
        .rows()
        .withColumn("number", global_index)
    )
    return NumberedRows(numbered_df.drop("_task"), row_count)
