"""Backfill late-arriving lead versions that their tenant's cursor has already passed.

A sync reads only leads updated since its lower bound, so a change that the CRM delivers after the
overlap window is never loaded. A full refresh would pick it up, but would also re-append every
other lead. A backfill appends only the versions missing from the fact log and moves no cursors.

Only version keys are shuffled for the comparison with the log. The few pages that contain a missing
version are then re-read, and only those leads are cleaned.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import repartition_evenly, join_lookup
from funnelhouse.functions.times import from_epoch, instant
from funnelhouse.operators.cursors import sync_bounds
from funnelhouse.operators.facts import cast_raw_leads
from funnelhouse.operators.page_ledger import pages_that_may, pages_to_read
from funnelhouse.operators.tenants import select_tenant
from funnelhouse.plans.lead_sync import SyncOptions
from funnelhouse.schemas import LEAD_KEY, PAGE_KEY
from funnelhouse.sources.lead_pages import has_foreign_stamp, unpack_pages
from funnelhouse.sources.page_catalog import with_bodies
from funnelhouse.sources.warehouse import Warehouse

VERSION_KEY = [*LEAD_KEY, "version"]

_ARRIVAL_ORDER = ["page_id", "ordinal"]


def backfill_leads(
    warehouse: Warehouse,
    pages: DataFrame,
    context: DataFrame,
    options: SyncOptions,
    since: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Append landed versions that predate their tenant's sync bound and are missing from the log.

    Each version is loaded once, from its latest copy. Returns these versions with that copy's
    `page_id`, and `is_current` if the version becomes its lead's current state. An interrupted run
    is safe to retry: it appends only what is still missing. If `since` is set, earlier versions are
    ignored, and pages that the ledger shows to contain only earlier versions are pruned.

    Tenants without a cursor are left to their initial sync. Pages that are malformed or contain
    another tenant's lead are skipped, as are leads without a valid id and update time.
    """
    tenants = select_tenant(context, options.slug)
    bounds = sync_bounds(tenants, warehouse.sync_state.read(), options.overlap_minutes)
    bounds = materialize(
        bounds.where("since IS NOT NULL")["client_id", "client_slug", "since"]
    )
    page_filter = F.col("lead_cnt") > 0
    version_filter = F.lit(True)
    if since is not None:
        page_filter = F.col("max_updated_at") >= F.unix_seconds(instant(since))
        version_filter = F.col("version") >= instant(since)
    pages = join_lookup(pages, bounds, ["client_id"], "left_semi")
    landed = _versions_before_bound(
        pages_that_may(pages, warehouse.known_pages(), page_filter), bounds
    )
    missing = materialize(
        _find_missing_versions(
            warehouse.lead_facts.read(), landed.where(version_filter)
        )
    )
    if not dry_run and not missing.isEmpty():
        warehouse.lead_facts.load(
            materialize(_build_backfill_facts(missing, pages, bounds, options)),
            _ARRIVAL_ORDER,
        )
    return missing.drop("ordinal")


def _unpack_leads(pages: DataFrame, bounds: DataFrame) -> DataFrame:
    bodies = join_lookup(
        with_bodies(pages).select(*PAGE_KEY, "body"), bounds, ["client_id"], "inner"
    )
    return unpack_pages(repartition_evenly(bodies, *PAGE_KEY)).where("is_lead")


def _versions_before_bound(pages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the key and position of each landed copy of a version older than its sync bound."""
    keys = _unpack_leads(pages, bounds).select(
        "client_id",
        *_ARRIVAL_ORDER,
        F.col("id").alias("lead_id"),
        from_epoch(F.col("updated_at")).alias("version"),
        has_foreign_stamp().alias("is_foreign"),
        "since",
    )
    keys = materialize(
        keys.where("is_foreign OR lead_id > 0 AND version < since").drop("since")
    )
    rejected_pages = keys.where("is_foreign").select(*PAGE_KEY).distinct()
    return join_lookup(keys, rejected_pages, PAGE_KEY, "left_anti")


def _find_missing_versions(log: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest copy of each landed version that is missing from the log.

    Log rows older than the oldest landed version are skipped.
    """
    latest_position = F.max(F.struct(*_ARRIVAL_ORDER)).alias("place")
    versions = materialize(landed.groupBy(*VERSION_KEY).agg(latest_position))
    (min_version,) = versions.agg(F.min(F.unix_micros("version"))).first()
    recent = log.where(
        F.col("version") >= F.timestamp_micros(F.lit(min_version).cast("bigint"))
    )
    existing = recent.select(*VERSION_KEY).distinct()
    missing = versions.join(existing, VERSION_KEY, "left_anti")
    all_versions = existing.union(versions.select(*VERSION_KEY))
    latest = all_versions.groupBy(*LEAD_KEY).agg(F.max("version").alias("latest"))
    joined = join_lookup(missing, latest, LEAD_KEY)
    return joined.selectExpr(*VERSION_KEY, "place.*", "version = latest AS is_current")


def _build_backfill_facts(
    missing: DataFrame, pages: DataFrame, bounds: DataFrame, options: SyncOptions
) -> DataFrame:
    read_plan = missing.selectExpr(*PAGE_KEY, "true AS must_read").distinct()
    join_keys = ["client_id", *_ARRIVAL_ORDER]
    leads = _unpack_leads(pages_to_read(pages, read_plan), bounds)
    missing_leads = join_lookup(
        leads, missing.select(*join_keys), join_keys, "left_semi"
    )
    return cast_raw_leads(
        missing_leads, options.run_at, options.rules, keep=_ARRIVAL_ORDER
    )
