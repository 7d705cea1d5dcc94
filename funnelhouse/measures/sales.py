"""Revenue by manager, day, campaign and cohort. All functions take the current lead snapshot."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.percentiles import describe
from funnelhouse.functions.deals import (
    as_money_total,
    budget_total,
    is_closed,
    is_won,
    safe_divide,
    sales_aggregates,
    summed,
    win_rate,
)
from funnelhouse.functions.text import normalise_for_comparison
from funnelhouse.functions.times import (
    DAY,
    HOUR,
    elapsed,
    instant,
    local_date,
    elapsed_whole_units,
)
from funnelhouse.schemas import LEAD_KEY, STATUS_KEY

_CAMPAIGN_LEVELS = ["source", "utm_source", "utm_campaign"]


def stale_open_leads(
    leads: DataFrame, now: datetime, min_idle_days: int = 14, per_manager: int = 10
) -> DataFrame:
    """Return each manager's highest-value open leads not updated for at least `min_idle_days`."""
    rank_window = Window.partitionBy("client_id", "manager_id").orderBy(
        F.desc_nulls_last("price"), "version", "lead_id"
    )
    return (
        leads.withColumn(
            "idle_days", elapsed_whole_units("version", instant(now), DAY).cast("int")
        )
        .where(
            ~is_closed()
            & F.expr("is_deleted = 0")
            & (F.col("idle_days") >= min_idle_days)
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= per_manager)
        .select(
            *LEAD_KEY,
            "manager_id",
            "pipeline_id",
            "status_id",
            "price",
            "idle_days",
            "rank",
        )
    )


def manager_leaderboard(leads: DataFrame) -> DataFrame:
    """Rank each tenant's managers by monthly revenue; ties share a rank."""
    month = F.trunc(local_date("closed_at"), "month").alias("month")
    closed_leads = leads.where(is_closed() & F.isnotnull("closed_at"))
    manager_totals = closed_leads.groupBy("client_id", month, "manager_id").agg(
        *sales_aggregates()
    )
    month_window = Window.partitionBy("client_id", "month")
    return manager_totals.withColumns(
        {
            "win_rate": win_rate(),
            "revenue_share": safe_divide(
                F.col("won_sum"), F.sum("won_sum").over(month_window)
            ),
            "rank": F.rank().over(month_window.orderBy(F.desc("won_sum"))),
        }
    )


def sales_cycle_percentiles(leads: DataFrame) -> DataFrame:
    """Compute mean, median and p90 hours from lead creation to close, per funnel and outcome."""
    closed_leads = leads.where(is_closed()).where("closed_at >= created_at")
    hours = elapsed("created_at", "closed_at", HOUR)
    return describe(
        closed_leads, STATUS_KEY, hours, p50_hours=0.5, p90_hours=0.9
    ).selectExpr(
        *STATUS_KEY,
        "value_cnt AS lead_cnt",
        "mean AS avg_hours",
        "p50_hours",
        "p90_hours",
    )


def rolling_revenue(leads: DataFrame) -> DataFrame:
    """Compute revenue, rolling totals and the week-over-week ratio for each day with a sale."""
    daily_revenue = (
        leads.where(is_won())
        .where("price > 0 AND closed_at IS NOT NULL")
        .groupBy("client_id", local_date("closed_at").alias("day"))
        .agg(as_money_total(F.sum("price")).alias("won_sum"))
    )
    date_window = Window.partitionBy("client_id").orderBy(F.unix_date("day"))
    month_window = Window.partitionBy("client_id", F.trunc("day", "month")).orderBy(
        "day"
    )

    def rolling_sum(start: int, end: int) -> Column:
        return as_money_total(
            F.sum("won_sum").over(date_window.rangeBetween(start, end))
        )

    totals = {
        "sum_7d": rolling_sum(-6, 0),
        "sum_28d": rolling_sum(-27, 0),
        "month_to_date": as_money_total(F.sum("won_sum").over(month_window)),
        "prev_7d": rolling_sum(-13, -7),
    }
    week_ratio = safe_divide(F.col("sum_7d"), F.col("prev_7d"))
    return daily_revenue.withColumns(totals).withColumn("week_ratio", week_ratio)


def campaign_rollup(leads: DataFrame) -> DataFrame:
    """Roll up sales metrics by source, UTM source and campaign; `level` is the grouping depth."""
    # Pre-aggregate by campaign so that the grouping sets do not duplicate every lead per level.
    campaigns = (
        leads.groupBy("client_id", *_CAMPAIGN_LEVELS)
        .agg(F.count("*").alias("lead_cnt"), *sales_aggregates())
        .withColumns(
            {name: normalise_for_comparison(name) for name in _CAMPAIGN_LEVELS}
        )
    )
    grouping_sets = [
        ["client_id", *_CAMPAIGN_LEVELS[:n]] for n in range(len(_CAMPAIGN_LEVELS) + 1)
    ]
    level = len(_CAMPAIGN_LEVELS) - F.bit_count(F.grouping_id())
    metrics = ["lead_cnt", "won_cnt", "lost_cnt", "won_sum"]
    return (
        campaigns.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(level.alias("level"), *summed(metrics))
        .select(
            "client_id",
            "level",
            *_CAMPAIGN_LEVELS,
            *metrics,
            win_rate().alias("win_rate"),
        )
    )


def weekly_cohorts(leads: DataFrame) -> DataFrame:
    """Compute wins and cumulative conversion rate by creation-week cohort and week offset."""
    cohort_key = ["client_id", "cohort_week"]
    weeks_to_close = F.floor(
        F.datediff(local_date("closed_at"), "cohort_week") / 7
    ).cast("int")
    win_offset = F.when(is_won() & F.expr("closed_at >= created_at"), weeks_to_close)
    is_won_in_week = F.expr("win_offset = week_offset")
    weekly_totals = (
        leads.where("created_at IS NOT NULL")
        .withColumn("cohort_week", F.trunc(local_date("created_at"), "week"))
        .withColumn("win_offset", win_offset)
        .withColumn(
            "week_offset",
            F.expr("explode(array_distinct(array(0, nvl(win_offset, 0))))"),
        )
        .groupBy(*cohort_key, "week_offset")
        .agg(
            F.expr("count_if(week_offset = 0) AS joined_cnt"),
            F.count_if(is_won_in_week).alias("won_cnt"),
            budget_total(is_won_in_week).alias("won_sum"),
        )
    )
    running_window = Window.partitionBy(*cohort_key).orderBy("week_offset")
    cohort_size = F.sum("joined_cnt").over(running_window)
    return weekly_totals.select(
        *cohort_key,
        "week_offset",
        cohort_size.alias("cohort_size"),
        "won_cnt",
        "won_sum",
        safe_divide(F.sum("won_cnt").over(running_window), cohort_size).alias(
            "cumulative_rate"
        ),
    )
