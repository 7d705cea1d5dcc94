"""Queries for the daily report and its sections, covering yesterday and all days with activity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.distributed.folders import new_scratch_path
from funnelhouse.operators.labels import lost_leads
from funnelhouse.plans.daily_report import write_reports
from funnelhouse.queries.rehearsal import REPORT_TIME, read_current, read_log
from funnelhouse.reports import days, figures, restatements, text
from funnelhouse.sources.snapshot import Snapshot

_REPORT_DAYS = days.ReportDays(REPORT_TIME, with_history=True)


def leads_of_local_day(
    spark: SparkSession, folder: str, at: datetime = REPORT_TIME
) -> DataFrame:
    """Return leads created or closed yesterday in their tenant's time zone."""
    tenants = Snapshot(spark, folder)["tenants"]
    return days.leads_of_local_day(read_log(spark, folder), tenants, at)


def label_lost_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return lost leads with their loss reason names."""
    return lost_leads(
        read_current(spark, folder), Snapshot(spark, folder)["loss_reason_dim"]
    )


def daily_inbound_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked inbound lead counts by day, funnel and source."""
    return figures.count_inbound_by_source(read_current(spark, folder))


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate won deals, revenue and lost deals per configured funnel and day."""
    return _compute_funnel_figures(spark, folder, figures.SALES_METRICS)


def daily_lost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum lost revenue and count lost deals without a budget, per configured funnel and day."""
    return _compute_funnel_figures(spark, folder, figures.LOSS_METRICS)


def daily_loss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rank loss reasons per funnel and day."""
    loss_reasons = Snapshot(spark, folder)["loss_reason_dim"]
    return figures.aggregate_loss_reasons(read_current(spark, folder), loss_reasons)


def daily_funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all six metrics per configured funnel and day, with per-tenant totals."""
    return figures.with_tenant_totals(
        _compute_funnel_figures(spark, folder, figures.METRICS)
    )


def report_funnel_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Render the report section for each configured funnel and day."""
    tables = Snapshot(spark, folder)
    leads = read_current(spark, folder)
    funnels = tables["report_funnels"]
    loss_reasons = tables["loss_reason_dim"]
    sections = text.render_funnel_sections(leads, funnels, loss_reasons, _REPORT_DAYS)
    return sections.select(*figures.FUNNEL_DAY_KEY, "section")


def report_closing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Render the totals section for each tenant and day."""
    return text.render_closing_totals(
        _compute_funnel_figures(spark, folder, figures.METRICS)
    )


def daily_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full report for each tenant and day to scratch space and read it back."""
    tables = Snapshot(spark, folder)
    leads = read_current(spark, folder)
    funnels = tables["report_funnels"]
    loss_reasons = tables["loss_reason_dim"]
    return write_reports(
        leads, funnels, loss_reasons, _REPORT_DAYS, new_scratch_path(spark, "reports")
    )


def morning_reports(
    spark: SparkSession, folder: str, at: datetime = REPORT_TIME
) -> DataFrame:
    """Render the report sent to each tenant, covering yesterday in that tenant's time zone."""
    tables = Snapshot(spark, folder)
    yesterday = days.ReportDays(at, zone=tables["tenants"])
    leads = yesterday.current_leads(tables["lead_facts"])
    return text.render_daily_reports(
        leads, tables["report_funnels"], tables["loss_reason_dim"], yesterday
    )


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose sales metrics changed after the report was sent."""
    return restatements.report_restatements(read_log(spark, folder))


def _compute_funnel_figures(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    activity = figures.aggregate_daily_activity(
        read_current(spark, folder), _REPORT_DAYS, names
    )
    return figures.compute_funnel_metrics(
        activity, Snapshot(spark, folder)["report_funnels"], _REPORT_DAYS
    )
