"""Exact percentiles for groups that are too large for a single task.

Spark's built-in `percentile` collects all of a group's values in one aggregation buffer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import OrderedGroups, group_sum, running_sum


def describe(
    df: DataFrame, keys: list[str], value: Column, **quantiles: float
) -> DataFrame:
    """Compute `value_cnt`, `null_cnt`, `mean` and the named interpolated percentiles per group."""
    value_counts_df = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("row_cnt"), F.count(value).alias("weight")
    )
    weight = F.col("weight")
    ranked = OrderedGroups.of(materialize(value_counts_df), keys, ["value"]).annotate(
        through=running_sum(weight), size=group_sum(weight)
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.expr("through - weight") <= index, F.col("value")))

    def percentile(quantile: float) -> Column:
        index = F.expr("size - 1") * quantile
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    agg_exprs = [
        F.expr("sum(weight) AS value_cnt"),
        F.expr("sum(row_cnt - weight) AS null_cnt"),
        F.expr("try_divide(sum(value * weight), sum(weight)) AS mean"),
        *(percentile(quantile).alias(name) for name, quantile in quantiles.items()),
    ]
    return ranked.rows().groupBy(*keys).agg(*agg_exprs)
