"""Queries that export files and that validate and load staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize, new_scratch_path
from funnelhouse.functions.json_values import MEMBERS_TYPE, parse_json_in_python
from funnelhouse.functions.text import empty_to_null, strip
from funnelhouse.operators import csv_checks, json_checks
from funnelhouse.operators.csv_checks import (
    CSV_KINDS,
    LEADS_CSV,
    REASONS_CSV,
    STATUSES_CSV,
    CsvKind,
    staged_lines,
)
from funnelhouse.operators.tenants import resolve_slugs
from funnelhouse.plans import csv_loads, exports
from funnelhouse.plans.file_chain import load_via_files
from funnelhouse.queries.rehearsal import (
    LOAD_TIME,
    read_appended_facts,
    save_findings,
    read_context,
    create_scratch_warehouse,
)
from funnelhouse.schemas import FLAT_LEAD, LEAD_SCALARS, QUARANTINE
from funnelhouse.sources.csv_files import read_tenant_csv
from funnelhouse.sources.json_files import (
    profile_fields,
    get_json_files,
    profile_json,
    read_json_export,
)
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import TenantTable


def export_lead_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Export leads from all landed pages as JSON and read them back."""
    tables = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "page-leads")
    malformed_pages = exports.export_lead_pages(
        tables["lead_pages"], read_context(tables), output_path
    )
    save_findings(malformed_pages, "page-export")
    return json_checks.parse_raw_leads(read_json_export(spark, output_path)).selectExpr(
        "origin AS page_id",
        "int(ordinal) AS ordinal",
        "client_id",
        *LEAD_SCALARS,
        "coalesce(array_size(custom_fields_values), 0) AS field_cnt",
        "coalesce(array_size(_embedded.tags), 0) AS tag_cnt",
    )


def quarantine_lead_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write landed lead values that a load would drop to a quarantine table and read it back."""
    table = TenantTable(spark, new_scratch_path(spark, "quarantine"), QUARANTINE)
    malformed_pages = exports.export_quarantine(
        Snapshot(spark, folder)["lead_pages"], table
    )
    save_findings(malformed_pages, "quarantine")
    return table.read()


def stamp_staged_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export single-tenant staged JSON files with tenant fields set and read the records back."""
    output_path = new_scratch_path(spark, "stamped")
    save_findings(
        exports.export_stamped_json(_read_staged_records(spark, folder), output_path),
        "stamping",
    )
    members = parse_json_in_python(F.col("record"), MEMBERS_TYPE)
    records = read_json_export(spark, output_path).withColumn("members", members)
    return records.selectExpr(
        "origin AS file_id",
        "int(ordinal) AS ordinal",
        "bigint(members.client_id.text) AS client_id",
        "members.client_slug.text AS client_slug",
        "members.id.text AS id_text",
        "members.name.text AS name",
        "size(members) AS key_cnt",
    )


def flatten_staged_json(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten single-tenant staged JSON files to CSV and read the leads back."""
    output_path = new_scratch_path(spark, "flattened")
    save_findings(
        exports.export_flattened_json(_read_staged_records(spark, folder), output_path),
        "flattening",
    )
    return read_tenant_csv(spark, output_path, FLAT_LEAD)


def export_flat_leads_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the change feed as flat 32-column CSV and read it back."""
    tables = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "flat-leads")
    exports.export_flat_leads(tables["raw_leads"], tables["tenants"], output_path)
    return read_tenant_csv(spark, output_path, FLAT_LEAD)


def export_statuses_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each loadable tenant's latest statuses as CSV and read them back."""
    tables = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "statuses")
    findings = exports.export_statuses(
        tables["dictionary_pages"], read_context(tables), output_path
    )
    save_findings(findings, "status-export")
    return read_tenant_csv(spark, output_path, exports.STATUS_FILE_SCHEMA)


def export_loss_reasons_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each loadable tenant's latest loss reasons as CSV and read them back."""
    tables = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "loss-reasons")
    findings = exports.export_loss_reasons(
        tables["dictionary_pages"], read_context(tables), output_path
    )
    save_findings(findings, "loss-reason-export")
    return read_tenant_csv(spark, output_path, exports.LOSS_REASON_FILE_SCHEMA)


def resolve_file_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the target tenant of each staged file."""
    tables = Snapshot(spark, folder)
    files = tables["staged_files"].select("file_id", "client_slug")
    return resolve_slugs(files, read_context(tables))


def profile_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the structure of each staged JSON document."""
    return profile_json(get_json_files(Snapshot(spark, folder)["staged_files"]))


def staged_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the field names and data types in each tenant's staged JSON records."""
    staged_files = Snapshot(spark, folder)["staged_files"]
    files_with_slug = staged_files.withColumn(
        "target_slug", empty_to_null(strip("client_slug"))
    )
    return profile_fields(get_json_files(files_with_slug), "target_slug")


def check_json_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged JSON file holds records stamped for another tenant."""
    tables = Snapshot(spark, folder)
    return json_checks.check_json_tenants(
        get_json_files(tables["staged_files"]), read_context(tables)
    )


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each staged CSV file has the required columns and at least one row."""
    return csv_checks.check_files(
        staged_lines(Snapshot(spark, folder)["staged_files"], *CSV_KINDS)
    )


def check_csv_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other tenants referenced in each staged CSV file with a known target tenant."""
    resolved_files = _inspect_csv_files(Snapshot(spark, folder)).where(
        "client_id IS NOT NULL"
    )
    return resolved_files.select(
        "file_id", "client_id", "foreign_id_cnt", "foreign_slug_cnt", "passed"
    )


def preview_csv_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the load action for each staged CSV file without writing anything."""
    findings = _inspect_csv_files(Snapshot(spark, folder))
    return findings.select(
        "file_id", "target_table", "client_id", "target_slug", "row_cnt", "action"
    )


def csv_batch_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest update timestamp in each staged lead file."""
    lines = staged_lines(Snapshot(spark, folder)["staged_files"], LEADS_CSV)
    return csv_checks.batch_cursors(lines)


def load_leads_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged lead files and return the appended fact rows."""
    tables = Snapshot(spark, folder)
    table = create_scratch_warehouse(tables, "lead_facts").lead_facts
    lines = materialize(staged_lines(tables["staged_files"], LEADS_CSV))
    findings = csv_loads.load_leads_csv(table, lines, read_context(tables), LOAD_TIME)
    save_findings(findings, LEADS_CSV.name)
    return read_appended_facts(table, tables)


def load_leads_via_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-based pipeline on pages and staged JSON, and return the appended fact rows."""
    tables = Snapshot(spark, folder)
    table = create_scratch_warehouse(tables, "lead_facts").lead_facts
    inputs = (
        tables["lead_pages"],
        get_json_files(tables["staged_files"]),
        read_context(tables),
    )
    report = load_via_files(
        table, *inputs, new_scratch_path(spark, "file-chain"), LOAD_TIME
    )
    save_findings(report, "file-chain")
    return read_appended_facts(table, tables)


def load_statuses_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged status files and return the updated status dimension."""
    tables = Snapshot(spark, folder)
    return _load_dimension(
        tables, create_scratch_warehouse(tables, "status_dim").status_dim, STATUSES_CSV
    )


def load_loss_reasons_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged loss-reason files and return the updated loss-reason dimension."""
    tables = Snapshot(spark, folder)
    table = create_scratch_warehouse(tables, "loss_reason_dim").loss_reason_dim
    return _load_dimension(tables, table, REASONS_CSV)


def _read_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    tables = Snapshot(spark, folder)
    return json_checks.staged_records(
        get_json_files(tables["staged_files"]), read_context(tables)
    )


def _load_dimension(tables: Snapshot, table: TenantTable, kind: CsvKind) -> DataFrame:
    lines = materialize(staged_lines(tables["staged_files"], kind))
    findings = csv_loads.load_dimension_csv(
        table, lines, kind, read_context(tables), LOAD_TIME
    )
    save_findings(findings, kind.name)
    return table.read()


def _inspect_csv_files(tables: Snapshot) -> DataFrame:
    lines = staged_lines(tables["staged_files"], *CSV_KINDS)
    return csv_checks.validate_files(lines, read_context(tables), *CSV_KINDS)
