"""Write reports as the final step of the daily pipeline."""

from pyspark.sql import DataFrame

from funnelhouse.distributed.shuffles import repartition_to_cores
from funnelhouse.plans.lead_sync import SyncOptions, sync_leads
from funnelhouse.plans.maintenance import publish
from funnelhouse.reports.days import ReportDays
from funnelhouse.reports.figures import (
    TENANT_DAY_KEY,
    aggregate_daily_activity,
    compute_funnel_metrics,
    with_tenant_totals,
)
from funnelhouse.reports.text import render_daily_reports
from funnelhouse.sources.warehouse import Warehouse


def write_reports(
    leads: DataFrame,
    funnels: DataFrame,
    loss_reasons: DataFrame,
    days: ReportDays,
    folder: str,
    text_files: bool = False,
) -> DataFrame:
    """Write one report per tenant and day as a table in `<folder>/table`, and return that table.

    If `text_files` is set, also write each report to `<folder>/text/client_id=<id>/day=<day>`.
    """
    reports = publish(
        render_daily_reports(leads, funnels, loss_reasons, days), f"{folder}/table"
    )
    if text_files:
        repartition_to_cores(reports, *TENANT_DAY_KEY).write.partitionBy(
            *TENANT_DAY_KEY
        ).text(f"{folder}/text")
    return reports


def sync_then_report(
    warehouse: Warehouse,
    pages: DataFrame,
    context: DataFrame,
    options: SyncOptions,
    funnels: DataFrame,
    days: ReportDays,
    folder: str,
) -> DataFrame:
    """Sync leads, then publish report metrics from the updated fact log.

    Metrics for failed or skipped tenants are computed from their existing rows.
    """
    sync_leads(warehouse, pages, context, options)
    activity = aggregate_daily_activity(
        days.current_leads(warehouse.lead_facts.read()), days
    )
    return publish(
        with_tenant_totals(compute_funnel_metrics(activity, funnels, days)), folder
    )
