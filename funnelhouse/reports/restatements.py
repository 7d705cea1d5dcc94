"""Detect days whose metrics have changed since they were first reported."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import get_latest_records
from funnelhouse.functions.deals import budget_total, is_closed, is_lost, is_won
from funnelhouse.functions.times import to_micros, local_date
from funnelhouse.reports.figures import SALES_METRICS, TENANT_DAY_KEY
from funnelhouse.schemas import LEAD_KEY


def report_restatements(
    fact_log: DataFrame, send_offset: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return the originally reported and current sales metrics for days on which they differ.

    A day's report is sent the next day, `send_offset` after midnight UTC. To avoid replaying the
    log once per day, each row gets a validity interval: the report days for which it was its
    lead's current version.
    """
    shifted_load_micros = F.unix_micros("etl_loaded_at") - (to_micros(send_offset) + 1)
    dated_log = fact_log.withColumn(
        "known_from", local_date(F.timestamp_micros(shifted_load_micros), "UTC")
    )
    # Deduplicate to one row per lead and day, which bounds the size of the window below.
    daily_latest = get_latest_records(
        dated_log, [*LEAD_KEY, "known_from"], ["version", "load_seq"]
    )
    newer_rows_window = (
        Window.partitionBy(*LEAD_KEY)
        .orderBy(F.desc("version"), F.desc("load_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closed_versions = (
        daily_latest.withColumn(
            "replaced_from", F.min("known_from").over(newer_rows_window)
        )
        .where(is_closed() & F.isnotnull("closed_at"))
        .withColumn("day", local_date("closed_at"))
    )
    validity_filters = {
        "first": F.expr(
            "known_from <= day AND (replaced_from IS NULL OR day < replaced_from)"
        ),
        "final": F.isnull("replaced_from"),
    }
    metric_specs = {
        "won_cnt": (F.count_if, is_won()),
        "won_sum": (budget_total, is_won()),
        "lost_cnt": (F.count_if, is_lost()),
    }
    daily_metrics = closed_versions.groupBy(*TENANT_DAY_KEY).agg(
        *(
            aggregate(validity_filter & outcome_filter).alias(f"{prefix}_{name}")
            for name, (aggregate, outcome_filter) in metric_specs.items()
            for prefix, validity_filter in validity_filters.items()
        )
    )
    return daily_metrics.where(
        " OR ".join(f"first_{name} != final_{name}" for name in SALES_METRICS)
    )
