"""Shared helpers for the built-in queries: default timestamps, input readers and scratch tables."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.distributed.folders import new_scratch_path
from funnelhouse.operators.tenants import tenant_context
from funnelhouse.operators.versions import current_leads
from funnelhouse.schemas import LEAD_FACT
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import (
    FactLog,
    KeyedTable,
    TenantTable,
    get_next_load_seq,
)
from funnelhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default timestamps are fixed so that results are reproducible.
REPORT_TIME = datetime(2024, 1, 16, 6, tzinfo=UTC)
LOAD_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lead version log from the snapshot."""
    return Snapshot(spark, folder)["lead_facts"]


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of each lead from the snapshot."""
    return current_leads(read_log(spark, folder))


def read_context(snapshot: Snapshot) -> DataFrame:
    """Build the tenant context from the snapshot's tenants and integrations."""
    return tenant_context(snapshot["tenants"], snapshot["integrations"])


def create_scratch_warehouse(snapshot: Snapshot, *table_names: str) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the named tables.

    Tables are copied in the background while the job reads and validates its input. The first
    access to a table blocks until its copy completes.
    """
    root = new_scratch_path(snapshot.spark, "warehouse")
    warehouse = Warehouse(snapshot.spark, root)
    pool = ThreadPoolExecutor()
    for name in table_names:
        seed = inheritable_thread_target(snapshot.spark)(
            Warehouse(snapshot.spark, root).seed
        )
        copy_future = pool.submit(seed, {name: snapshot[name]})
        setattr(warehouse, name, _PendingTable(warehouse.table(name), copy_future))
    pool.shutdown(wait=False)
    return warehouse


class _PendingTable:
    """Table proxy that blocks attribute access until the background copy completes."""

    def __init__(self, table: TenantTable | KeyedTable, copy_future: Future):
        self._table, self._copying = table, copy_future

    def __getattr__(self, name: str) -> object:
        self._copying.result()
        return getattr(self._table, name)


def read_appended_facts(log_copy: FactLog, snapshot: Snapshot) -> DataFrame:
    """Read the rows that loads have appended to a copy of the snapshot's fact log."""
    first_new_seq = get_next_load_seq(snapshot["lead_facts"])
    return log_copy.read().where(f"load_seq >= {first_new_seq}").select(*LEAD_FACT)


def save_findings(findings: DataFrame, job_name: str) -> None:
    """Save a job's report of counts and rejections, which the query does not return."""
    folder = new_scratch_path(findings.sparkSession, f"{job_name}-findings")
    findings.write.json(folder)
    log.info("%s: findings are in %s", job_name, folder)
