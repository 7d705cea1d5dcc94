"""Streaming jobs that maintain one row per key: a lead, a lead version, or a tenant's sync state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.operators.cursors import apply_state_updates, derive_state_updates
from funnelhouse.operators.facts import has_valid_id
from funnelhouse.schemas import LEAD_FACT, LEAD_KEY, RAW_LEADS, to_ddl, select_fields
from funnelhouse.sources.tables import KeyedTable
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.job import StreamJob, drop_repeats

CHANGE_KEY = ["client_id", "id", "updated_at"]
_LEAD_STATE_COLUMNS = [
    "version",
    "pipeline_id",
    "status_id",
    "manager_id",
    "loss_reason_id",
    "price",
    "created_at",
    "closed_at",
    "is_deleted",
    "source",
]
_CURRENT_LEAD_SCHEMA = {
    **select_fields(LEAD_FACT, *LEAD_KEY),
    "first_version": "timestamp",
    **select_fields(LEAD_FACT, *_LEAD_STATE_COLUMNS),
}


class CurrentLeads(StreamJob):
    """Maintains each lead's current state from the stream of loaded versions."""

    name = "current_leads"

    @property
    def table(self) -> KeyedTable:
        """The target table for the stream's upserts."""
        return self._table(self.name, _CURRENT_LEAD_SCHEMA, LEAD_KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        leads = stream.groupBy(*LEAD_KEY).agg(
            F.min("version").alias("first_version"),
            F.max_by(
                F.struct(*_LEAD_STATE_COLUMNS), F.struct("version", "load_seq")
            ).alias("state"),
        )
        updates = leads.select(*LEAD_KEY, "first_version", "state.*")
        return updates.writeStream.outputMode("update").foreachBatch(self.table.upsert)


class ChangeDeduplicator(StreamJob):
    """Deduplicates the raw feed to one full record per lead version, with no lateness limit."""

    name = "lead_changes"

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(RAW_LEADS)).parquet(
            f"{self.folder}/{self.name}"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = drop_repeats(stream.where(has_valid_id("id")), CHANGE_KEY)
        return changes.writeStream.format("parquet").option(
            "path", f"{self.folder}/{self.name}"
        )


class SyncState(StreamJob):
    """Maintains sync state from run outcomes. A late-arriving run never overwrites a newer one."""

    name = "applied_runs"

    @property
    def table(self) -> KeyedTable:
        """The warehouse's sync state table. Existing values persist until a run updates them."""
        return Warehouse(self.spark, self.folder).sync_state

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            derive_state_updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, updates: DataFrame, _batch_id: int) -> None:
        self.table.upsert(apply_state_updates(self.table.read(), updates))
