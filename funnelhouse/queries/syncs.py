"""Queries for the tenant registry, sync cursors and loads from landed API responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.times import instant
from funnelhouse.operators import cursors
from funnelhouse.operators.versions import current_leads
from funnelhouse.plans import backfill, complete_sync, daily_report, dimension_refresh
from funnelhouse.plans.lead_sync import (
    SyncOptions,
    apply_runs,
    load_batches,
    prepare_batches,
    sync_leads,
)
from funnelhouse.plans.refresh import refresh
from funnelhouse.queries.rehearsal import (
    LOAD_TIME,
    read_appended_facts,
    save_findings,
    read_context,
    create_scratch_warehouse,
)
from funnelhouse.reports.days import ReportDays
from funnelhouse.schemas import LEAD_KEY
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import TenantTable
from funnelhouse.sources.warehouse import STORED_TABLES, Warehouse

_INCREMENTAL_OPTIONS = SyncOptions(LOAD_TIME)
_MID_MONTH = datetime(2024, 2, 16, tzinfo=UTC)
_FULL_REFRESH_OPTIONS = SyncOptions(LOAD_TIME, full_refresh=True)


def tenant_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's CRM account, time zone and readiness for loading."""
    return read_context(Snapshot(spark, folder))


def sync_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mode (full or incremental) and lower bound of each loadable tenant's next sync."""
    bounds = _get_sync_bounds(Snapshot(spark, folder))
    return bounds.select("client_id", "mode", "watermark_updated_at", "since")


def changed_leads_feed(
    spark: SparkSession, folder: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Return each tenant's raw leads that changed since its cursor, numbered in update order."""
    snapshot = Snapshot(spark, folder)
    return cursors.changed_leads(
        snapshot["raw_leads"], _get_sync_bounds(snapshot), until=at
    )


def parse_since_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the manually entered lower bounds of logged runs into UTC timestamps."""
    return cursors.parse_since_bounds(Snapshot(spark, folder)["sync_runs"])


def apply_sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the logged runs into the sync state and return the result."""
    snapshot = Snapshot(spark, folder)
    state = create_scratch_warehouse(snapshot, "sync_state").sync_state
    apply_runs(state, snapshot["sync_runs"])
    return state.read()


def preview_lead_sync(
    spark: SparkSession, folder: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Dry-run the next sync and return each tenant's row counts, outcome and error."""
    snapshot = Snapshot(spark, folder)
    state = snapshot["sync_state"]
    pages = snapshot["lead_pages"]
    return prepare_batches(
        state, pages, read_context(snapshot), SyncOptions(at)
    ).outcomes


def sync_leads_full(spark: SparkSession, folder: str) -> DataFrame:
    """Force a full sync of all tenants and return the appended fact rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    outcomes = sync_leads(
        warehouse, snapshot["lead_pages"], read_context(snapshot), _FULL_REFRESH_OPTIONS
    )
    save_findings(outcomes, "lead-sync")
    return read_appended_facts(warehouse.lead_facts, snapshot)


def sync_leads_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental sync and return each tenant's outcome, row counts and sync state."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    outcomes = sync_leads(
        warehouse, snapshot["lead_pages"], read_context(snapshot), _INCREMENTAL_OPTIONS
    )
    save_findings(outcomes, "lead-sync")
    return _with_sync_state(outcomes, warehouse)


def keep_page_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the pages landed by mid-February, then all pages, and return the page ledger."""
    snapshot = Snapshot(spark, folder)
    pages = snapshot["lead_pages"]
    context = read_context(snapshot)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    early_pages = pages.where(F.col("fetched_at") < instant(_MID_MONTH))
    for landed_pages, options in (early_pages, SyncOptions(_MID_MONTH)), (
        pages,
        _INCREMENTAL_OPTIONS,
    ):
        save_findings(
            sync_leads(warehouse, landed_pages, context, options), "lead-sync"
        )
        warehouse = Warehouse(spark, warehouse.root)
    return warehouse.page_ledger.read().select(
        "page_id",
        "client_id",
        F.when(F.col("first_run_at") == instant(_MID_MONTH), 1)
        .otherwise(2)
        .alias("first_run"),
        *("is_broken", "lead_cnt", "min_updated_at", "max_updated_at"),
        (F.col("in_bounds") & (F.col("last_run_at") == instant(LOAD_TIME))).alias(
            "in_bounds"
        ),
        "rows_appended",
    )


def backfill_missed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill landed lead versions that future syncs would skip, and return those appended."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    pages = snapshot["lead_pages"]
    context = read_context(snapshot)
    missed_versions = backfill.backfill_leads(
        warehouse, pages, context, _INCREMENTAL_OPTIONS
    )
    appended_keys = read_appended_facts(warehouse.lead_facts, snapshot).select(
        *backfill.VERSION_KEY
    )
    return appended_keys.join(missed_versions, backfill.VERSION_KEY, "left")


def sync_complete_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Sync like `sync_leads_incremental`, but reject tenants with a pagination gap in any extract."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    pages = snapshot["lead_pages"]
    context = read_context(snapshot)
    result = complete_sync.sync_complete_extracts(
        warehouse, pages, context, _INCREMENTAL_OPTIONS
    )
    save_findings(result.incomplete, "incomplete-extracts")
    return _with_sync_state(result.outcomes, warehouse, "extract_cnt", "incomplete_cnt")


def sync_leads_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun a sync interrupted before its cursor commit, and return current leads and cursors."""
    snapshot = Snapshot(spark, folder)
    pages = snapshot["lead_pages"]
    context = read_context(snapshot)
    interrupted_warehouse = create_scratch_warehouse(
        snapshot, "lead_facts", "sync_state"
    )
    load_batches(interrupted_warehouse, pages, context, _INCREMENTAL_OPTIONS)
    warehouse = Warehouse(spark, interrupted_warehouse.root)
    sync_leads(warehouse, pages, context, _INCREMENTAL_OPTIONS)
    leads = current_leads(warehouse.lead_facts.read()).select(
        *LEAD_KEY,
        "version",
        "pipeline_id",
        "status_id",
        "price",
        "closed_at",
        "name",
        "source",
    )
    return join_lookup(
        leads, cursors.lead_cursors(warehouse.sync_state.read()), ["client_id"]
    )


def sync_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental sync, then compute report metrics and totals for all days."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, "lead_facts", "sync_state")
    return daily_report.sync_then_report(
        warehouse,
        snapshot["lead_pages"],
        read_context(snapshot),
        _INCREMENTAL_OPTIONS,
        snapshot["report_funnels"],
        ReportDays(LOAD_TIME, with_history=True),
        f"{warehouse.root}/report_figures",
    )


def refresh_loss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the loss-reason dimension from the landed responses and return it."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "loss_reason_dim").loss_reason_dim
    responses = snapshot["dictionary_pages"]
    context = read_context(snapshot)
    save_findings(
        dimension_refresh.refresh_loss_reasons(table, responses, context), "reasons"
    )
    return table.read()


def refresh_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the status dimension from the landed responses and return it."""
    snapshot = Snapshot(spark, folder)
    table = create_scratch_warehouse(snapshot, "status_dim").status_dim
    responses = snapshot["dictionary_pages"]
    context = read_context(snapshot)
    save_findings(
        dimension_refresh.refresh_statuses(table, responses, context), "statuses"
    )
    return table.read()


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh dimensions and facts, and return each tenant's outcome, row counts and cursor."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(snapshot, *STORED_TABLES)
    report = refresh(warehouse, snapshot, "all", _INCREMENTAL_OPTIONS)
    save_findings(report, "refresh")
    tenants = report.select("client_id", "outcome")
    tenants = _with_row_count(tenants, warehouse.loss_reason_dim, "reason_rows")
    tenants = _with_row_count(tenants, warehouse.status_dim, "status_rows")
    tenants = _with_row_count(tenants, warehouse.lead_facts, "fact_rows")
    return tenants.join(
        cursors.lead_cursors(warehouse.sync_state.read()), "client_id", "left"
    )


def _get_sync_bounds(snapshot: Snapshot) -> DataFrame:
    return cursors.sync_bounds(read_context(snapshot), snapshot["sync_state"])


def _with_sync_state(
    outcomes: DataFrame, warehouse: Warehouse, *count_columns: str
) -> DataFrame:
    return (
        _with_row_count(outcomes, warehouse.lead_facts, "rows_stored")
        .join(cursors.lead_state(warehouse.sync_state.read()), "client_id", "left")
        .selectExpr(
            "client_id",
            "mode",
            "outcome",
            *count_columns,
            "rows_appended",
            "rows_stored",
            "watermark_updated_at",
            "last_success_at",
            "last_error IS NOT NULL AS has_error",
        )
    )


def _with_row_count(tenants: DataFrame, table: TenantTable, name: str) -> DataFrame:
    counts = table.read().groupBy("client_id").agg(F.count("*").alias(name))
    return tenants.join(counts, "client_id", "left").fillna(0, [name])
