"""Funnel progression metrics, all computed from the lead version log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.ordered import OrderedGroups, lag_non_null
from funnelhouse.distributed.percentiles import describe
from funnelhouse.distributed.shuffles import join_lookup, get_latest_records
from funnelhouse.functions.deals import (
    as_money_total,
    budget,
    is_closed,
    is_lost,
    is_won,
    safe_divide,
)
from funnelhouse.functions.times import SECOND, elapsed, local_date
from funnelhouse.operators.versions import deduplicate_versions, lead_history
from funnelhouse.schemas import FUNNEL_KEY, LEAD_KEY, MONEY_TYPE, STATUS_KEY
from funnelhouse.settings import LOST_STATUS_ID, WON_STATUS_ID

_STAGE_KEY = ["pipeline_id", "status_id"]
_ORIGIN_KEY = ["client_id", "from_pipeline_id", "from_status_id"]
TRANSITION_KEY = [*_ORIGIN_KEY, "to_pipeline_id", "to_status_id"]


def stage_entries(version_log: DataFrame) -> DataFrame:
    """Return one row per stage entry. The `from_` columns are null for a lead's first stage."""
    stage = F.struct(*_STAGE_KEY)
    return (
        _history_with_stage(version_log)
        .annotate(origin=lag_non_null(stage))
        .rows()
        .where(~stage.eqNullSafe(F.col("origin")))
        .selectExpr(
            *LEAD_KEY,
            *(f"origin.{name} AS from_{name}" for name in _STAGE_KEY),
            *(f"{name} AS to_{name}" for name in _STAGE_KEY),
        )
    )


def status_transitions(version_log: DataFrame) -> DataFrame:
    """Count each stage transition and compute its share of all transitions from the same origin."""
    transitions = (
        stage_entries(version_log)
        .where("from_status_id IS NOT NULL")
        .groupBy(*TRANSITION_KEY)
        .agg(
            F.count("*").alias("move_cnt"),
            F.count_distinct("lead_id").alias("lead_cnt"),
        )
    )
    origin_total = F.sum("move_cnt").over(Window.partitionBy(*_ORIGIN_KEY))
    return transitions.withColumn("share", safe_divide(F.col("move_cnt"), origin_total))


def time_in_status(version_log: DataFrame) -> DataFrame:
    """Summarise completed interval durations and count ongoing intervals for each open status."""
    intervals = _history_with_stage(version_log).runs(*_STAGE_KEY).where(~is_closed())
    seconds = elapsed("first.version", "next.version", SECOND)
    return describe(
        intervals, STATUS_KEY, seconds, median_seconds=0.5, max_seconds=1.0
    ).selectExpr(
        *STATUS_KEY,
        "value_cnt AS finished_cnt",
        "null_cnt AS ongoing_cnt",
        "mean AS avg_seconds",
        "median_seconds",
        "max_seconds",
    )


def stage_reach(version_log: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count leads that reached or passed each stage, with the stage-to-stage conversion rate."""
    by_funnel = Window.partitionBy(*FUNNEL_KEY)
    stages = (
        statuses.where(~is_lost())
        .groupBy(*STATUS_KEY)
        .agg(F.min("sort").alias("sort"))
        .select(
            *STATUS_KEY,
            F.row_number().over(by_funnel.orderBy("sort", "status_id")).alias("step"),
        )
    )
    max_step_counts = (
        join_lookup(deduplicate_versions(version_log), stages, STATUS_KEY, "inner")
        .groupBy(*FUNNEL_KEY, "lead_id")
        .agg(F.max("step").alias("step"))
        .groupBy(*FUNNEL_KEY, "step")
        .agg(F.count("*").alias("stopped_cnt"))
    )
    by_step_desc = by_funnel.orderBy(F.desc("step"))
    conversion_rate = safe_divide(
        F.col("reached_cnt"), F.lead("reached_cnt").over(by_step_desc)
    )
    return (
        stages.join(max_step_counts, [*FUNNEL_KEY, "step"], "left")
        .withColumn(
            "reached_cnt", F.expr("sum(coalesce(stopped_cnt, 0))").over(by_step_desc)
        )
        .select(*STATUS_KEY, "step", "reached_cnt", conversion_rate.alias("step_rate"))
    )


def open_backlog(version_log: DataFrame) -> DataFrame:
    """Return each funnel's end-of-day open lead count and value, for days when either changed.

    Each open interval emits a positive delta on its start date and a negative one on its end date,
    so leads are never exploded into a row per open day. Both windows hold at most one row per day.
    """
    with_day = version_log.withColumn("day", local_date("version"))
    open_intervals = (
        get_latest_records(with_day, [*LEAD_KEY, "day"], ["version", "load_seq"])
        .withColumn(
            "until", F.lead("day").over(Window.partitionBy(*LEAD_KEY).orderBy("day"))
        )
        .where(F.isnotnull("pipeline_id") & ~is_closed())
        .withColumn("budget", F.coalesce(budget(), F.lit(0)))
    )
    daily_deltas = (
        open_intervals.selectExpr(
            *FUNNEL_KEY, "budget", "stack(2, day, 1, until, -1) AS (day, sign)"
        )
        .where("day IS NOT NULL")
        .groupBy(*FUNNEL_KEY, "day")
        .agg(
            F.expr("sum(sign) AS cnt_change"),
            F.expr("sum(sign * budget) AS sum_change"),
        )
        .where("cnt_change != 0 OR sum_change != 0")
    )
    cumulative_window = Window.partitionBy(*FUNNEL_KEY).orderBy("day")
    return daily_deltas.select(
        *FUNNEL_KEY,
        "day",
        F.sum("cnt_change").over(cumulative_window).alias("open_cnt"),
        as_money_total(F.sum("sum_change").over(cumulative_window)).alias("open_sum"),
    )


def reopened_leads(version_log: DataFrame) -> DataFrame:
    """Find reopened leads, with the revenue recovered from those lost and eventually won."""
    status_history = (
        lead_history(version_log, "status_id", "price")
        .where(F.isnotnull("status_id"))
        .annotate(before=lag_non_null(F.col("status_id")))
        .rows()
    )
    is_reopened = F.col("before").isin(WON_STATUS_ID, LOST_STATUS_ID) & ~is_closed()
    leads = status_history.groupBy(*LEAD_KEY).agg(
        F.count_if(is_reopened).alias("reopen_cnt"),
        F.min(F.when(is_reopened, F.col("version"))).alias("first_reopened_at"),
        F.bool_or(is_reopened & (F.col("before") == LOST_STATUS_ID)).alias("was_lost"),
        F.max_by("status_id", "version").alias("status_id"),
        F.max_by("price", "version").alias("price"),
    )
    recovered_price = F.coalesce(
        F.when(F.col("was_lost") & is_won(), budget()), F.lit(0)
    )
    return leads.where("reopen_cnt > 0").select(
        *LEAD_KEY,
        "reopen_cnt",
        "first_reopened_at",
        F.col("status_id").alias("final_status_id"),
        recovered_price.cast(MONEY_TYPE).alias("recovered_price"),
    )


def _history_with_stage(version_log: DataFrame) -> OrderedGroups:
    """Return each lead's history, excluding versions with a null funnel or status."""
    return lead_history(version_log, *_STAGE_KEY).where(
        F.isnotnull("pipeline_id") & F.isnotnull("status_id")
    )
