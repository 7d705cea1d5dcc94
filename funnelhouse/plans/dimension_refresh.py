"""Refresh the loss-reason and status dimensions from landed dictionary responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.operators.dimensions import typed_loss_reason, typed_status
from funnelhouse.operators.tenants import loadable_tenants
from funnelhouse.sources.dictionaries import (
    filter_accepted_entries,
    flatten_loss_reasons,
    flatten_statuses,
    get_latest_responses,
    summarize_snapshot_findings,
)
from funnelhouse.sources.tables import TenantTable


def refresh_loss_reasons(
    table: TenantTable, responses: DataFrame, context: DataFrame
) -> DataFrame:
    """Overwrite the loss reasons of each loadable tenant whose latest response is valid.

    Returns `row_cnt` and any validation `problem` per tenant. Tenants whose response is rejected
    keep their existing rows.
    """
    return _replace(table, build_loss_reason_snapshots(responses, context))


def refresh_statuses(
    table: TenantTable, responses: DataFrame, context: DataFrame
) -> DataFrame:
    """Overwrite funnel statuses using the same rules and result as `refresh_loss_reasons`."""
    return _replace(table, build_status_snapshots(responses, context))


def build_loss_reason_snapshots(responses: DataFrame, context: DataFrame) -> DataFrame:
    """Cast and validate the entries in each loadable tenant's latest loss-reason response."""
    latest_responses = get_latest_responses(
        responses, "reasons", loadable_tenants(context)
    )
    return _validate_entries(
        flatten_loss_reasons(latest_responses).withColumns(typed_loss_reason())
    )


def build_status_snapshots(responses: DataFrame, context: DataFrame) -> DataFrame:
    """Cast and validate the entries in each loadable tenant's latest status response."""
    latest_responses = get_latest_responses(
        responses, "statuses", loadable_tenants(context)
    )
    # The `updated_at` string has only second precision; clear it to use the exact `fetched_at`.
    statuses = flatten_statuses(latest_responses).withColumn("updated_at", F.lit(""))
    return _validate_entries(
        statuses.withColumns(typed_status(default_time=F.col("fetched_at")))
    )


def _validate_entries(entries: DataFrame) -> DataFrame:
    problem = F.expr(
        "coalesce(problem, if(is_entry AND NOT is_valid, 'bad_value', NULL))"
    )
    return materialize(entries.withColumn("problem", problem))


def _replace(table: TenantTable, entries: DataFrame) -> DataFrame:
    table.replace_tenants(filter_accepted_entries(entries))
    return summarize_snapshot_findings(entries)
