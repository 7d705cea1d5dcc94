"""The four tables maintained by the load jobs, plus the tables that track the pages seen."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.distributed.folders import require_empty
from funnelhouse.schemas import (
    LOSS_REASON_DIM,
    PAGE_CATALOG,
    PAGE_KEY,
    PAGE_LEDGER,
    STATUS_DIM,
    SYNC_KEY,
    SYNC_STATE,
)
from funnelhouse.sources.tables import FactLog, KeyedTable, TenantTable

STORED_TABLES = ("lead_facts", "status_dim", "loss_reason_dim", "sync_state")
_FILE_KEY = ["folder", "path"]


class Warehouse:
    """The tables under one root directory. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.lead_facts = FactLog(spark, f"{root}/lead_facts")
        self.status_dim = TenantTable(spark, f"{root}/status_dim", STATUS_DIM)
        self.loss_reason_dim = TenantTable(
            spark, f"{root}/loss_reason_dim", LOSS_REASON_DIM
        )
        self.sync_state = KeyedTable(spark, f"{root}/sync_state", SYNC_STATE, SYNC_KEY)
        self.page_ledger = KeyedTable(
            spark, f"{root}/page_ledger", PAGE_LEDGER, PAGE_KEY
        )
        self.page_catalog = KeyedTable(
            spark, f"{root}/page_catalog", PAGE_CATALOG, _FILE_KEY
        )

    def table(self, name: str) -> TenantTable | KeyedTable:
        """Return one of the `STORED_TABLES` by name."""
        return getattr(self, name)

    def known_pages(self) -> DataFrame | None:
        """Return the page ledger entries, or None before the first sync."""
        return self.page_ledger.read() if self.page_ledger.is_created() else None

    def seed(self, dumps: Mapping[str, DataFrame]) -> None:
        """Initialize empty tables from dumps of existing rows, keyed by table name."""
        for name in dumps:
            require_empty(self.table(name).spark, self.table(name).path)
        for name, df in dumps.items():
            table = self.table(name)
            if isinstance(table, KeyedTable):
                table.upsert(df)
            else:
                table.append(df)
