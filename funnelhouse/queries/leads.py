"""Queries over the lead version log and the tables derived from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import new_scratch_path
from funnelhouse.distributed.shuffles import repartition_if_small
from funnelhouse.functions.deals import as_money_total, is_closed
from funnelhouse.operators import versions
from funnelhouse.operators.facts import build_lead_facts
from funnelhouse.operators.tenants import with_tenant_slug
from funnelhouse.plans import maintenance
from funnelhouse.plans.offboarding import TENANT_DATA_TABLES, Offboarding
from funnelhouse.queries.rehearsal import (
    LOAD_TIME,
    read_context,
    read_current,
    read_log,
    create_scratch_warehouse,
)
from funnelhouse.schemas import LEAD_KEY
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog

AUDIT_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def current_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Write each lead's current state to a table and read it back."""
    return maintenance.publish(
        read_current(spark, folder), new_scratch_path(spark, "current-leads")
    )


def lead_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validity intervals of each lead's states to a table and read it back."""
    intervals = versions.history_intervals(read_log(spark, folder))
    return maintenance.publish(intervals, new_scratch_path(spark, "lead-history"))


def leads_as_known_at(
    spark: SparkSession, folder: str, at: datetime = AUDIT_TIME
) -> DataFrame:
    """Return a point-in-time view of the leads in the warehouse as of `at`."""
    return versions.leads_as_of(read_log(spark, folder), at)


def publish_lead_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized table of current leads for BI tools and read it back."""
    snapshot = Snapshot(spark, folder)
    return maintenance.publish_lead_mart(
        read_current(spark, folder),
        snapshot["tenants"],
        snapshot["status_dim"],
        snapshot["loss_reason_dim"],
        new_scratch_path(spark, "lead-mart"),
    )


def compact_lead_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact log and return per-tenant statistics with row counts before and after."""
    fact_log = read_log(spark, folder)
    compacted = FactLog(spark, new_scratch_path(spark, "compacted"))
    maintenance.compact_log(fact_log, compacted)
    counts_before = fact_log.groupBy("client_id").agg(F.count("*").alias("rows_before"))
    return counts_before.join(_summarize_fact_log(compacted), "client_id").selectExpr(
        "client_id",
        "rows_before",
        "row_cnt AS rows_after",
        "lead_cnt",
        "price_sum",
        "closed_row_cnt",
    )


def reload_tenant_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full reload from the change feed and summarize each tenant's stored facts."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "lead_facts").lead_facts
    reloaded = maintenance.reload_leads(
        table, snapshot["raw_leads"], read_context(snapshot), LOAD_TIME
    )
    tenant_stats = _summarize_fact_log(table).join(reloaded, "client_id", "left")
    return tenant_stats.selectExpr(
        "client_id",
        "rows_written IS NOT NULL AS replaced",
        "row_cnt",
        "lead_cnt",
        "sourced_cnt",
        "price_sum",
        "max_version",
    )


def merge_current_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the current-state table and return each lead with its `action`."""
    snapshot = Snapshot(spark, folder)
    table = maintenance.CurrentLeadsTable(
        spark, new_scratch_path(spark, "current-leads")
    )
    table.create(read_current(spark, folder))
    feed = with_tenant_slug(
        repartition_if_small(snapshot["raw_leads"], "record_id"), snapshot["tenants"]
    )
    merged = table.merge(
        build_lead_facts(feed, LOAD_TIME, keep=["record_id"]), ["record_id"]
    )
    state_columns = [
        "version",
        "pipeline_id",
        "status_id",
        "price",
        "closed_at",
        "is_deleted",
    ]
    return merged.select(*LEAD_KEY, "action", *state_columns, "name", "source", "phone")


def offboard_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Offboard disabled tenants and report row counts and destinations per tenant and table."""
    snapshot = Snapshot(spark, folder)
    tables = {
        name: snapshot[name]
        for name in ("tenants", "integrations", *TENANT_DATA_TABLES)
    }
    job = Offboarding(tables, new_scratch_path(spark, "archive"))
    return job.run(new_scratch_path(spark, "successor"))


def _summarize_fact_log(table: FactLog) -> DataFrame:
    by_tenant = table.read().groupBy("client_id")
    return by_tenant.agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct("lead_id").alias("lead_cnt"),
        F.expr("count_if(source != '') AS sourced_cnt"),
        as_money_total(F.sum("price")).alias("price_sum"),
        F.count_if(is_closed()).alias("closed_row_cnt"),
        F.max("version").alias("max_version"),
    )
