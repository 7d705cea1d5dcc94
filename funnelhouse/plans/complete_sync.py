"""Lead sync that rejects incomplete extracts, so a cursor never advances past a missing lead."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.operators.cursors import sync_bounds
from funnelhouse.operators.page_chains import (
    EXTRACT_KEY,
    audit_extracts,
    resolve_page_numbers,
)
from funnelhouse.operators.tenants import loadable_tenants, select_tenant
from funnelhouse.plans.lead_sync import SyncOptions, commit_cursors, sync_leads
from funnelhouse.sources.warehouse import Warehouse

_FAILURE_REASON_SQL = """concat_ws('; ',
    if(missing_cnt > 0, printf('pages missing or broken: %d', missing_cnt), NULL),
    if(open_end, 'the last page links to a further one', NULL))"""


class CompleteSyncResult(NamedTuple):
    """Result of a `sync_complete_extracts` run."""

    # The outcomes of `sync_leads`, or 'incomplete', with `extract_cnt` and `incomplete_cnt`.
    outcomes: DataFrame
    # One row per incomplete extract, with its `cause`.
    incomplete: DataFrame


def sync_complete_extracts(
    warehouse: Warehouse, pages: DataFrame, context: DataFrame, options: SyncOptions
) -> CompleteSyncResult:
    """Audit pagination, then sync the tenants whose extracts are all complete.

    Duplicate pages are loaded from their latest valid copy only. A tenant with an incomplete
    extract loads nothing, records an error and keeps its cursor.
    """
    tenants = select_tenant(context, options.slug)
    tenant_pages = join_lookup(
        pages, loadable_tenants(tenants), ["client_id"], "left_semi"
    )
    page_numbers = materialize(
        resolve_page_numbers(tenant_pages, warehouse.known_pages())
    )
    extracts = audit_extracts(page_numbers).withColumn(
        "cause", F.expr(_FAILURE_REASON_SQL)
    )
    counts = extracts.groupBy("client_id").agg(
        F.count("*").alias("extract_cnt"),
        F.count_if(~F.col("is_complete")).alias("incomplete_cnt"),
    )
    state = warehouse.sync_state
    bounds = sync_bounds(
        tenants, state.read(), options.overlap_minutes, options.full_refresh
    )
    modes = bounds.select("client_id", "mode")
    audited = materialize(modes.join(counts, "client_id", "left").fillna(0))

    rejected = audited.where("incomplete_cnt > 0").selectExpr(
        "*",
        "'incomplete' AS outcome",
        "printf('incomplete extracts: %d of %d', incomplete_cnt, extract_cnt) AS error",
        "timestamp(NULL) AS batch_max",
        "0L AS rows_appended",
    )
    commit_cursors(
        state, rejected.withColumn("outcome", F.lit("failed")), options.run_at
    )

    valid_pages = join_lookup(
        pages, page_numbers.select("page_id"), ["page_id"], "left_semi"
    )
    remaining_tenants = tenants.join(rejected, "client_id", "left_anti")
    synced = sync_leads(
        warehouse, valid_pages, remaining_tenants, replace(options, slug=None)
    )
    synced = synced.join(audited.drop("mode"), "client_id")
    return CompleteSyncResult(
        synced.unionByName(rejected, allowMissingColumns=True),
        extracts.where("NOT is_complete").select(*EXTRACT_KEY, "cause"),
    )
