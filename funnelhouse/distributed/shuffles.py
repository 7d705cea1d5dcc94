"""Partitioning and join helpers for data that is skewed by tenant or key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.session import set_default

_SMALL_INPUT_BYTES = 64 * 1024**2


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_to_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core, for work that is expensive regardless of data size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_if_small(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Input that is large, or already has a split per core, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    full_parallelism_bytes = cores * _get_sql_conf(df).filesMaxPartitionBytes()
    is_small = _estimate_input_bytes(df) <= min(
        full_parallelism_bytes, _SMALL_INPUT_BYTES
    )
    return repartition_to_cores(df, *id_cols) if is_small else df


def repartition_evenly(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition evenly across all cores, for work that costs far more than a shuffle.

    Input size does not reveal how rows are distributed: filtered rows may come from only a few
    files, and a join on tenant puts a large tenant in one partition. Call this after filters and
    joins, immediately before the expensive step.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        _estimate_input_bytes(df) // _SMALL_INPUT_BYTES + 1,
        get_shuffle_partitions(df) // cores,
    )
    return df.repartition(cores * max(1, tasks_per_core), *id_cols)


def by_tenant(df: DataFrame) -> DataFrame:
    """Repartition by tenant before writing."""
    return rebalance_by_partition_column(df, "client_id")


def rebalance_by_partition_column(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by an output partition column, using one shuffle and no sampling pass.

    Rebalancing coalesces small partitions and splits large ones. It would also coalesce a small
    input into one task that writes every partition's file sequentially, so small inputs are
    repartitioned across all cores instead.
    """
    if _estimate_input_bytes(df) <= _SMALL_INPUT_BYTES:
        return repartition_to_cores(df, partition_col)
    return df.hint("rebalance", partition_col)


def get_latest_records(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the latest record for each key, ranked by `order_by` descending.

    Spark also applies the rank limit before the shuffle, so even a hot key shuffles only one row
    per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per join key.

    Lookup tables grow with the number of tenants, so no broadcast hint is used: Spark broadcasts
    them while they are under `spark.sql.autoBroadcastJoinThreshold`. Above that, adaptive query
    execution splits skewed keys, but only if both sides come directly from a shuffle. The rebalance
    hint ensures this even when the lookup table is itself an aggregate over the join keys.
    """
    if _fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    # Otherwise Spark skips skew handling if a downstream step can reuse the join's partitioning.
    set_default(df.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return df.join(lookup_df.hint("rebalance"), keys, how)


def _fits_broadcast(df: DataFrame) -> bool:
    """Apply the planner's broadcast size check, which PySpark does not expose."""
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the planner's total size estimate for the DataFrame's source relations."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
