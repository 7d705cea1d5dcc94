"""Data quality and ingestion audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.distributed.shuffles import repartition_if_small
from funnelhouse.measures import operations, quality
from funnelhouse.operators import page_chains
from funnelhouse.operators.cursors import sync_bounds
from funnelhouse.plans.dimension_refresh import build_status_snapshots
from funnelhouse.queries.rehearsal import (
    LOAD_TIME,
    read_context,
    read_current,
    read_log,
)
from funnelhouse.sources.dictionaries import filter_accepted_entries
from funnelhouse.sources.snapshot import Snapshot


def fact_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in each tenant's current leads."""
    return quality.fact_quality_profile(read_current(spark, folder))


def dimension_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in current leads with no match in the tenant registry or dimensions."""
    tables = Snapshot(spark, folder)
    lookup_tables = tables["tenants"], tables["status_dim"], tables["loss_reason_dim"]
    return quality.dimension_orphans(read_current(spark, folder), *lookup_tables)


def status_dictionary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the changes a refresh would make to the status dimension."""
    tables = Snapshot(spark, folder)
    latest_statuses = filter_accepted_entries(
        build_status_snapshots(tables["dictionary_pages"], read_context(tables))
    )
    return quality.status_changes(tables["status_dim"], latest_statuses)


def custom_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness of custom fields in the change feed."""
    return quality.custom_field_census(
        repartition_if_small(Snapshot(spark, folder)["raw_leads"], "record_id")
    )


def attribution_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each attribution rule is applied and how often it overrides the source field."""
    return quality.attribution_audit(
        repartition_if_small(Snapshot(spark, folder)["raw_leads"], "record_id")
    )


def changes_behind_cursor(
    spark: SparkSession, folder: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Find tenants whose sync overlap window misses pending changes, and the overlap required."""
    tables = Snapshot(spark, folder)
    bounds = sync_bounds(read_context(tables), tables["sync_state"])
    change_feed = tables["raw_leads"]
    fact_log = tables["lead_facts"]
    return operations.changes_behind_cursor(change_feed, fact_log, bounds, until=at)


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each paginated extract for completeness."""
    return page_chains.audit_pagination(Snapshot(spark, folder)["lead_pages"])


def sync_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive failures in the sync run log."""
    return operations.failure_streaks(Snapshot(spark, folder)["sync_runs"])


def approx_load_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the lag between a change and its load into the warehouse."""
    return operations.load_lag_quantiles(read_log(spark, folder))
