"""ETL health metrics: outages, missed changes and data freshness."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.ordered import OrderedGroups, split_skewed_groups
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.times import MINUTE, SECOND, elapsed, from_epoch, instant
from funnelhouse.operators.cursors import attributable_runs
from funnelhouse.operators.facts import has_valid_id
from funnelhouse.schemas import LEAD_KEY, SYNC_KEY

_LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of each quantile is at most 1 / _LAG_ACCURACY.
_LAG_ACCURACY = 2000


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per outage (consecutive failed syncs), with its recovery time."""
    order_cols = ["run_at", "run_id"]
    run_log = attributable_runs(runs).selectExpr(
        *SYNC_KEY, *order_cols, "outcome = 'failed' AS failed"
    )
    non_skewed, skewed = split_skewed_groups(run_log, SYNC_KEY)
    timelines = OrderedGroups.from_parts(
        non_skewed.repartition(*SYNC_KEY).distinct(),
        None if skewed is None else skewed.distinct(),
        SYNC_KEY,
        order_cols,
    )
    streaks = timelines.runs("failed").where("failed")
    return streaks.selectExpr(
        *SYNC_KEY,
        "first.run_id AS first_run_id",
        "first.run_at AS started_at",
        "last.run_at AS last_failed_at",
        "row_cnt AS failed_cnt",
        "next.run_at AS recovered_at",
    )


def changes_behind_cursor(
    raw_leads: DataFrame,
    version_log: DataFrame,
    sync_bounds: DataFrame,
    until: datetime,
) -> DataFrame:
    """Count, per tenant, the leads that an incremental sync would leave permanently stale.

    Their latest change has not been loaded but predates the sync's lower bound.
    `overlap_needed_minutes` is the minimum overlap that would capture all of them.
    """
    changed_at = from_epoch(F.col("updated_at"))
    source_changes = raw_leads.where(
        has_valid_id("id") & (changed_at <= instant(until))
    ).select("client_id", F.col("id").alias("lead_id"), changed_at.alias("changed_at"))
    outdated = (
        source_changes.unionByName(
            version_log.select(*LEAD_KEY, "version"), allowMissingColumns=True
        )
        .groupBy(*LEAD_KEY)
        .agg(
            F.max("changed_at").alias("changed_at"), F.max("version").alias("stored_at")
        )
        .where("stored_at IS NULL OR stored_at < changed_at")
    )
    lag_minutes = F.ceil(elapsed("changed_at", "watermark_updated_at", MINUTE))
    missed = join_lookup(outdated, sync_bounds, ["client_id"], "inner").where(
        "changed_at < since"
    )
    return missed.groupBy("client_id").agg(
        F.count("*").alias("lead_cnt"),
        F.count_if(F.isnull("stored_at")).alias("never_loaded_cnt"),
        F.min("changed_at").alias("oldest_change_at"),
        F.max(lag_minutes).alias("overlap_needed_minutes"),
    )


def load_lag_quantiles(version_log: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag from a change to its first load, per tenant and overall."""
    lags = (
        version_log.where("updated_at IS NOT NULL")
        .groupBy(*LEAD_KEY, "updated_at")
        .agg(F.min("etl_loaded_at").alias("loaded_at"))
        .withColumn("lag", elapsed("updated_at", "loaded_at", SECOND))
    )
    lag_stats = lags.rollup("client_id").agg(
        F.count("*").alias("change_cnt"),
        F.percentile_approx("lag", list(_LAG_QUANTILES.values()), _LAG_ACCURACY).alias(
            "quantiles"
        ),
        F.max("lag").alias("max_seconds"),
    )
    quantiles = (
        F.get("quantiles", idx).alias(name) for idx, name in enumerate(_LAG_QUANTILES)
    )
    return lag_stats.select("client_id", "change_cnt", *quantiles, "max_seconds")
