"""Streaming ingestion of lead pages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.distributed.folders import (
    IterationCheckpointer,
    create_marker,
    exists,
    is_committed,
    list_folder,
)
from funnelhouse.distributed.shuffles import (
    repartition_evenly,
    join_lookup,
    get_latest_records,
)
from funnelhouse.operators.facts import drop_invalid_ids, cast_raw_leads
from funnelhouse.operators.tenants import loadable_tenants, tenant_context
from funnelhouse.schemas import LEAD_FACT, LEAD_KEY, PAGE_KEY, to_ddl
from funnelhouse.settings import DEFAULT_RULES, LeadRules
from funnelhouse.sources.landing import LandingZone
from funnelhouse.sources.lead_pages import has_foreign_stamp, unpack_pages
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog, empty_table
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.job import StreamJob

_ARRIVAL_SCHEMA = {"page_id": "bigint", "ordinal": "int"}
_REJECTED_PAGE_SCHEMA = {"page_id": "bigint", "client_id": "bigint", "cause": "string"}
_START_MARKER_PREFIX = "_BEGUN_AT_"


class PageLoader(StreamJob):
    """Appends leads from loadable tenants' pages to the warehouse's fact log as the pages arrive.

    A page that is malformed or contains another tenant's lead is rejected entirely; the tenant's
    other pages still load. The registry is reloaded for each batch. Facts are timestamped with
    `loaded_at`, defaulting to the batch's processing time. The input stream contains pages or, if
    `landing` is given, notifications from that landing zone.
    """

    name = "refused_pages"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Snapshot,
        loaded_at: datetime | None = None,
        rules: LeadRules = DEFAULT_RULES,
        landing: LandingZone | None = None,
    ):
        super().__init__(spark, folder)
        self.log = FactLog(
            spark, Warehouse(spark, folder).lead_facts.path, provenance=_ARRIVAL_SCHEMA
        )
        self._refused = f"{folder}/{self.name}"
        self._registry = registry
        self._loaded_at = loaded_at
        self._rules = rules
        self._landing = landing
        self._batch_refusals = IterationCheckpointer()

    def read(self) -> DataFrame:
        """Return each lead's latest version. Ties go to the later page, regardless of arrival."""
        order_columns = ["version", *_ARRIVAL_SCHEMA, "load_seq"]
        return get_latest_records(self.log.read(), LEAD_KEY, order_columns).select(
            *LEAD_FACT
        )

    def refused_pages(self) -> DataFrame:
        """Return the rejected pages, each with its `cause`."""
        if not exists(self.spark, self._refused):
            return empty_table(self.spark, _REJECTED_PAGE_SCHEMA)
        rejected_df = self.spark.read.schema(to_ddl(_REJECTED_PAGE_SCHEMA)).parquet(
            self._refused
        )
        return rejected_df.select(*_REJECTED_PAGE_SCHEMA).distinct()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch idempotently.

        The batch's rejected-pages directory is created first and committed last. Each attempt
        records its starting `load_seq` there. A retry skips leads written by failed attempts,
        reading the log only from the earliest recorded `load_seq` to find them.
        """
        batch_path = f"{self._refused}/batch={batch_id}"
        if is_committed(self.spark, batch_path):
            return
        markers = (
            name
            for name in list_folder(self.spark, batch_path)
            if name.startswith(_START_MARKER_PREFIX)
        )
        first_attempt_seq = min(
            (int(marker.removeprefix(_START_MARKER_PREFIX)) for marker in markers),
            default=None,
        )
        create_marker(
            self.spark, f"{batch_path}/{_START_MARKER_PREFIX}{self.log.next_load_seq()}"
        )
        pages = self._landing.pages(batch_df) if self._landing else batch_df
        staged_df = self._staged(pages.select("client_id", "page_id", "body")).persist()
        try:
            rejected_df = (
                staged_df.where("cause IS NOT NULL")
                .select(*_REJECTED_PAGE_SCHEMA)
                .distinct()
            )
            # Checkpointing populates the cache first. Otherwise both sides of the join would parse
            # the pages concurrently, and every pass of the load would recompute the rejections.
            rejected_df = self._batch_refusals.store(rejected_df)
            facts = drop_invalid_ids(staged_df).join(
                rejected_df, ["client_id", "page_id"], "anti"
            )
            if first_attempt_seq is not None:
                existing_df = self.log.read().where(
                    F.col("load_seq") >= first_attempt_seq
                )
                facts = facts.join(existing_df, ["client_id", *_ARRIVAL_SCHEMA], "anti")
            self.log.load(facts, [*_ARRIVAL_SCHEMA])
            rejected_df.write.mode("append").parquet(batch_path)
        finally:
            staged_df.unpersist()

    def _staged(self, pages: DataFrame) -> DataFrame:
        context = tenant_context(
            self._registry["tenants"], self._registry["integrations"]
        )
        pages = join_lookup(pages, loadable_tenants(context), ["client_id"], "inner")
        cause = F.when(F.col("is_broken"), "broken").when(
            has_foreign_stamp(), "foreign_stamp"
        )
        raw_leads = unpack_pages(repartition_evenly(pages, *PAGE_KEY)).withColumn(
            "cause", cause
        )
        loaded_at = self._loaded_at or datetime.now(UTC)
        return cast_raw_leads(
            raw_leads, loaded_at, self._rules, keep=[*_ARRIVAL_SCHEMA, "cause"]
        )
