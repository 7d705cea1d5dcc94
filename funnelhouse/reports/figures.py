"""Daily report metrics, computed for all tenants, funnels and days at once.

All functions that take `leads` expect current leads, one row per lead. Deleted leads are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.functions.deals import (
    as_money_total,
    budget,
    budget_total,
    is_lost,
    is_won,
    summed,
)
from funnelhouse.functions.times import local_date
from funnelhouse.operators.labels import has_no_reason, label_loss_reason
from funnelhouse.reports.days import ReportDays
from funnelhouse.schemas import FUNNEL_KEY
from funnelhouse.settings import DEFAULT_TIMEZONE

FUNNEL_DAY_KEY = [*FUNNEL_KEY, "day"]
TENANT_DAY_KEY = ["client_id", "day"]
SALES_METRICS = ["won_cnt", "won_sum", "lost_cnt"]
LOSS_METRICS = ["lost_sum", "lost_budget_unknown_cnt"]
METRICS = ["inbound_cnt", *SALES_METRICS, *LOSS_METRICS]


def count_inbound_by_source(
    leads: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Count and rank new leads by funnel, day and source, excluding leads without a source."""
    eligible = leads.where(
        "pipeline_id IS NOT NULL AND created_at IS NOT NULL AND source != ''"
    )
    grouped = eligible.groupBy(
        *FUNNEL_KEY, local_date("created_at", zone).alias("day"), "source"
    )
    return rank_sources(grouped.agg(F.count("*").alias("cnt")))


def rank_sources(counts: DataFrame) -> DataFrame:
    """Rank sources within each funnel and day by descending lead count."""
    window = Window.partitionBy(*FUNNEL_DAY_KEY).orderBy(F.desc("cnt"), "source")
    return counts.withColumn("rank", F.row_number().over(window))


def aggregate_loss_reasons(
    leads: DataFrame, reasons: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate and rank lost lead counts and budgets by funnel, close date and reason."""
    loss_totals = (
        leads.where(is_lost())
        .where("pipeline_id IS NOT NULL AND closed_at IS NOT NULL")
        .groupBy(
            *FUNNEL_KEY, local_date("closed_at", zone).alias("day"), "loss_reason_id"
        )
        .agg(F.count("*").alias("lost_cnt"), F.sum(budget()).alias("lost_sum"))
    )
    return rank_loss_reasons(loss_totals, reasons)


def rank_loss_reasons(loss_totals: DataFrame, reasons: DataFrame) -> DataFrame:
    """Aggregate per-id totals by reason name and rank them by descending count, then budget.

    Missing reasons are grouped into a separate row, flagged with `is_blank`.
    """
    window = Window.partitionBy(*FUNNEL_DAY_KEY).orderBy(
        F.desc("cnt"), F.desc("sum_price"), "reason", "is_blank"
    )
    return (
        label_loss_reason(loss_totals, reasons)
        .groupBy(*FUNNEL_DAY_KEY, has_no_reason().alias("is_blank"), "reason")
        .agg(
            F.sum("lost_cnt").alias("cnt"),
            as_money_total(F.sum("lost_sum")).alias("sum_price"),
        )
        .withColumn("rank", F.row_number().over(window))
    )


def aggregate_daily_activity(
    leads: DataFrame,
    days: ReportDays,
    metric_names: Sequence[str] = METRICS,
    itemized: bool = False,
) -> DataFrame:
    """Aggregate metrics for each funnel and day on which a lead was created or closed.

    With `itemized`, also group new leads by `source` and lost leads by `loss_reason_id`.
    This is the report's only pass over the leads; later steps read the small materialized result.
    """
    is_new = F.col("basis") == "created"
    won = ~is_new & is_won()
    lost = ~is_new & is_lost()
    aggregates = {
        "inbound_cnt": F.count("source"),
        "won_cnt": F.count_if(won),
        "won_sum": budget_total(won),
        "lost_cnt": F.count_if(lost),
        "lost_sum": budget_total(lost),
        "lost_budget_unknown_cnt": F.count_if(lost & F.isnull(budget())),
    }
    dimensions = {
        "source": F.when(is_new, F.expr("nullif(source, '')")),
        "loss_reason_id": F.when(lost, F.col("loss_reason_id")),
    }
    events = days.events(leads).withColumns(dimensions)
    grouped = events.groupBy(*FUNNEL_DAY_KEY, *(dimensions if itemized else ()))
    return materialize(
        grouped.agg(*(aggregates[name].alias(name) for name in metric_names))
    )


def compute_funnel_metrics(
    activity: DataFrame, funnels: DataFrame, days: ReportDays
) -> DataFrame:
    """Sum activity metrics for every configured funnel and report day, filling gaps with 0."""
    metric_names = [name for name in METRICS if name in activity.columns]
    funnel_keys = funnels.select(*FUNNEL_KEY)
    yesterday_keys = days.with_yesterday(funnel_keys).selectExpr(
        "client_id", "yesterday AS day"
    )
    date_spine = funnel_keys.join(
        activity.select(*TENANT_DAY_KEY).union(yesterday_keys).distinct(), "client_id"
    )
    return (
        date_spine.join(activity, FUNNEL_DAY_KEY, "left")
        .groupBy(*FUNNEL_DAY_KEY)
        .agg(*summed(metric_names))
    )


def with_tenant_totals(metrics: DataFrame) -> DataFrame:
    """Add a total row, with a null `pipeline_id`, to the funnel metrics of each tenant and day."""
    return metrics.groupingSets([FUNNEL_DAY_KEY, TENANT_DAY_KEY], *FUNNEL_DAY_KEY).agg(
        *summed(METRICS)
    )
