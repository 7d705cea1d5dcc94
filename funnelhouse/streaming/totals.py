"""Streaming lead totals that retract a lead's previous contribution when it changes.

Spark cannot chain streaming aggregations in update mode. Instead, the stream maintains each lead's
state, and the sink adjusts the totals by the delta from the lead's stored contribution.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.functions.deals import (
    as_money_total,
    budget,
    is_closed,
    is_lost,
    is_won,
    summed,
)
from funnelhouse.functions.times import HOUR, floor_to, from_epoch, local_date
from funnelhouse.operators.facts import has_valid_id
from funnelhouse.operators.flatten import enrich_leads
from funnelhouse.schemas import LEAD_KEY, MONEY_TOTAL_TYPE, Schema
from funnelhouse.settings import DEFAULT_RULES, LeadRules
from funnelhouse.streaming.job import StreamJob


class LeadTotals(StreamJob):
    """Sums the metrics in `figures` per `group`, counting each lead once."""

    group: Schema
    figures: Schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        totals_schema = self.group | self.figures
        contribution_schema = totals_schema | {"lead_id": "bigint"}
        self._contributions = self._table(
            f"{self.name}_by_lead", contribution_schema, LEAD_KEY, LEAD_KEY
        )
        self._totals = self._table(
            self.name, totals_schema, list(self.group), list(self.group)
        )

    def read(self) -> DataFrame:
        """Return the totals for groups that still contain at least one lead."""
        return self._totals.read().where(
            " OR ".join(f"{name} != 0" for name in self.figures)
        )

    @abstractmethod
    def _lead_states(self, stream: DataFrame) -> DataFrame:
        """Return a streaming aggregate with one row per lead."""

    @abstractmethod
    def _contribution(self, leads: DataFrame) -> DataFrame:
        """Add each lead's grouping keys and metrics. A null key excludes it from the totals."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._lead_states(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    def _update(self, leads: DataFrame, batch_id: int) -> None:
        """Update both tables from their pre-batch state, so replaying a batch is idempotent."""
        self._contributions.upsert(self._contribution(leads), batch_id)
        additions = self._contributions.read_revision(batch_id)
        retractions = self._contributions.read(
            before=batch_id, matching=additions
        ).withColumns({name: F.negative(name) for name in self.figures})
        deltas = self._summed(
            additions.unionByName(retractions).dropna(subset=list(self.group))
        )
        deltas.persist()
        try:
            previous_totals = self._totals.read(before=batch_id, matching=deltas)
            self._totals.upsert(
                self._summed(previous_totals.unionByName(deltas)), batch_id
            )
        finally:
            deltas.unpersist()

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.group).agg(*summed(self.figures))


class DailySales(LeadTotals):
    """Won and lost deals per funnel and closing day, from the stream of loaded versions."""

    name = "daily_sales"
    group = {"client_id": "bigint", "pipeline_id": "bigint", "day": "date"}
    figures = {
        "won_cnt": "bigint",
        "won_sum": MONEY_TOTAL_TYPE,
        "lost_cnt": "bigint",
        "lost_sum": MONEY_TOTAL_TYPE,
    }

    def _lead_states(self, stream: DataFrame) -> DataFrame:
        state = F.struct("pipeline_id", "status_id", "price", "closed_at")
        latest_state = F.max_by(state, F.struct("version", "load_seq")).alias("state")
        return stream.groupBy(*LEAD_KEY).agg(latest_state).select(*LEAD_KEY, "state.*")

    def _contribution(self, leads: DataFrame) -> DataFrame:
        return leads.withColumns(
            {
                "day": F.when(is_closed(), local_date("closed_at")),
                "won_cnt": is_won().cast("bigint"),
                "won_sum": as_money_total(F.when(is_won(), budget())),
                "lost_cnt": is_lost().cast("bigint"),
                "lost_sum": as_money_total(F.when(is_lost(), budget())),
            }
        )


class InboundBySource(LeadTotals):
    """Inbound lead counts per UTC hour and attributed source, using each lead's first raw record."""

    name = "hourly_inbound"
    group = {"client_id": "bigint", "hour_start": "timestamp", "source": "string"}
    figures = {"cnt": "bigint"}

    def __init__(
        self, spark: SparkSession, folder: str, rules: LeadRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules

    def _lead_states(self, stream: DataFrame) -> DataFrame:
        # Attribute before aggregating, so state holds a few bytes per lead, not the whole record.
        valid_records = stream.where(has_valid_id("id"))
        first_record = F.min_by(F.struct("created_at", "source"), "record_id").alias(
            "first"
        )
        return (
            enrich_leads(valid_records, self._rules)
            .groupBy("client_id", F.col("id").alias("lead_id"))
            .agg(first_record)
        )

    def _contribution(self, leads: DataFrame) -> DataFrame:
        return leads.withColumns(
            {
                "hour_start": floor_to(from_epoch(F.col("first.created_at")), HOUR),
                "source": F.expr("nullif(first.source, '')"),
                "cnt": F.expr("1L"),
            }
        )
