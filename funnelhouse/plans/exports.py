"""Export per-tenant files for BI tools and standalone loaders. Each export needs a new folder."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize, require_empty
from funnelhouse.distributed.shuffles import join_lookup, repartition_if_small
from funnelhouse.distributed.tenant_buckets import needs_bucketing
from funnelhouse.functions.times import instant
from funnelhouse.operators.cursors import updated_between
from funnelhouse.operators.flatten import flatten_leads
from funnelhouse.operators.json_checks import (
    accepted_records,
    parse_raw_leads,
    validate_deliveries,
    set_record_tenant,
)
from funnelhouse.operators.quarantine import find_invalid_values
from funnelhouse.operators.tenants import loadable_tenants, with_tenant_slug
from funnelhouse.schemas import LOSS_REASON_DIM, NESTED_LEAD, STATUS_DIM, Schema
from funnelhouse.settings import DEFAULT_RULES, LeadRules
from funnelhouse.sources.csv_files import write_shared_csv, write_tenant_csv
from funnelhouse.sources.dictionaries import (
    filter_accepted_entries,
    flatten_loss_reasons,
    flatten_statuses,
    get_latest_responses,
    summarize_snapshot_findings,
)
from funnelhouse.sources.json_files import write_json_export
from funnelhouse.sources.lead_pages import lead_members, unpack_pages
from funnelhouse.sources.tables import TenantTable

STATUS_FILE_SCHEMA = dict.fromkeys(STATUS_DIM, "string") | {"client_id": "bigint"}
LOSS_REASON_FILE_SCHEMA = dict.fromkeys(LOSS_REASON_DIM, "string") | {
    "client_id": "bigint"
}
_PAGE_COLUMNS = ["client_id", "batch_id", "page_no", "page_id"]


def export_lead_pages(
    pages: DataFrame,
    context: DataFrame,
    folder: str,
    updated_range: tuple[datetime, datetime] | None = None,
    unbroken_tenants_only: bool = False,
    may_share: bool = False,
) -> DataFrame:
    """Export leads as nested JSON, preserving any tenant fields, and return the malformed pages.

    `updated_range` limits the export to leads updated in that (start, end) range. `may_share`
    allows shared files when there are many tenants; use it only for intermediate output, not for
    files that tenants' own tools read.
    """
    unpacked = unpack_pages(repartition_if_small(pages, "page_id"))
    should_export = F.col("is_lead") & (
        updated_between(*map(instant, updated_range)) if updated_range else True
    )
    record_json = F.to_json(
        F.struct(*NESTED_LEAD, "stamp.*"), {"ignoreNullFields": "false"}
    )
    record_column = F.when(should_export, record_json).alias("record")
    unpacked = materialize(
        unpacked.select(
            *_PAGE_COLUMNS, "is_broken", "is_first", "ordinal", record_column
        )
    )
    page_summary = unpacked.where("is_first").select(*_PAGE_COLUMNS, "is_broken")
    if unbroken_tenants_only or may_share:
        # Both options need only one row per page; materialize it to avoid rescanning the leads.
        page_summary = materialize(page_summary)
    leads = unpacked.where("record IS NOT NULL")
    malformed_pages = page_summary.where("is_broken").select(*_PAGE_COLUMNS)
    if unbroken_tenants_only:
        leads = join_lookup(
            leads,
            malformed_pages.select("client_id").distinct(),
            ["client_id"],
            "left_anti",
        )
    leads = join_lookup(
        leads, context.select("client_id", "client_slug"), ["client_id"]
    )
    use_shared_files = may_share and needs_bucketing(page_summary)
    write_json_export(
        leads.withColumnRenamed("page_id", "origin"), folder, use_shared_files
    )
    return malformed_pages


def export_quarantine(pages: DataFrame, table: TenantTable) -> DataFrame:
    """Write invalid lead values to a new quarantine table and return the malformed pages."""
    require_empty(table.spark, table.path)
    leads = materialize(
        lead_members(
            repartition_if_small(pages.select(*_PAGE_COLUMNS, "body"), "page_id")
        )
    )
    table.append(find_invalid_values(leads), tenants=leads)
    return leads.where("is_broken").select(*_PAGE_COLUMNS)


def export_stamped_json(raw_records: DataFrame, folder: str) -> DataFrame:
    """Export valid deliveries as JSON with tenant fields set, and return all validation findings.

    Each record identifies its tenant, so files are shared when there are many tenants.
    """
    records, findings, tenants = _validate_deliveries(raw_records)
    write_json_export(
        accepted_records(records, findings), folder, shared=needs_bucketing(tenants)
    )
    return findings


def export_flattened_json(
    raw_records: DataFrame,
    folder: str,
    rules: LeadRules = DEFAULT_RULES,
    may_share: bool = False,
) -> DataFrame:
    """Export leads from valid deliveries as flat CSV and return all validation findings.

    `may_share` allows shared files when there are many tenants; use it only for loader input, not
    for files that tenants' own tools read.
    """
    records, findings, tenants = _validate_deliveries(raw_records)
    leads = parse_raw_leads(
        accepted_records(repartition_if_small(records, "origin", "ordinal"), findings)
    )
    use_shared_files = may_share and needs_bucketing(tenants)
    write_csv = write_shared_csv if use_shared_files else write_tenant_csv
    write_csv(flatten_leads(leads, rules), folder)
    return findings


def export_flat_leads(
    leads: DataFrame, tenants: DataFrame, folder: str, rules: LeadRules = DEFAULT_RULES
) -> None:
    """Clean and attribute registered tenants' raw leads, and export them as 32-column CSV."""
    leads_with_slug = with_tenant_slug(
        repartition_if_small(leads, "record_id"), tenants
    )
    write_tenant_csv(flatten_leads(leads_with_slug, rules), folder)


def export_statuses(responses: DataFrame, context: DataFrame, folder: str) -> DataFrame:
    """Export each loadable tenant's latest statuses as CSV; return `row_cnt` and any `problem`."""
    latest_responses = get_latest_responses(
        responses, "statuses", loadable_tenants(context)
    )
    return _export_dictionary(
        flatten_statuses(latest_responses), STATUS_FILE_SCHEMA, folder
    )


def export_loss_reasons(
    responses: DataFrame, context: DataFrame, folder: str
) -> DataFrame:
    """Export loss reasons like `export_statuses`, rejecting tenants with any invalid timestamp."""
    latest_responses = get_latest_responses(
        responses, "reasons", loadable_tenants(context)
    )
    return _export_dictionary(
        flatten_loss_reasons(latest_responses), LOSS_REASON_FILE_SCHEMA, folder
    )


def _validate_deliveries(
    raw_records: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the records with tenant fields set, per-delivery findings, and the target tenants.

    The findings are materialized, so records are scanned once for validation and once for writing.
    The planner also sees how few deliveries are rejected and can exclude them without shuffling
    the records.
    """
    records = materialize(set_record_tenant(raw_records))
    findings = materialize(validate_deliveries(records))
    return records, findings.drop("targets"), findings.select(F.inline("targets"))


def _export_dictionary(entries: DataFrame, schema: Schema, folder: str) -> DataFrame:
    entries = materialize(entries)
    write_tenant_csv(filter_accepted_entries(entries).select(*schema), folder)
    return summarize_snapshot_findings(entries)
