"""Load manually uploaded CSV files into the fact log and dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup, get_latest_records
from funnelhouse.functions.times import instant
from funnelhouse.operators.csv_checks import LEADS_CSV, CsvKind, validate_files
from funnelhouse.operators.facts import cast_flat_leads
from funnelhouse.sources.tables import FactLog, TenantTable


def load_leads_csv(
    table: FactLog,
    lines: DataFrame,
    context: DataFrame,
    loaded_at: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Append valid lead files to the fact log and return validation findings for all files.

    No rows are loaded from a rejected file, and an empty increment is skipped.
    """
    findings = validate_files(lines, context, LEADS_CSV)
    if dry_run:
        return findings
    findings = materialize(findings)
    targets = _filter_accepted_files(findings, LEADS_CSV).select("file_id", "client_id")
    order_columns = ["file_id", "row_no"]
    facts = cast_flat_leads(
        _select_target_rows(targets, lines), loaded_at, keep=order_columns
    )
    table.load(materialize(facts), order_columns)
    return findings


def load_dimension_csv(
    table: TenantTable,
    lines: DataFrame,
    kind: CsvKind,
    context: DataFrame,
    loaded_at: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Overwrite each tenant's dimension rows with its latest valid file.

    Returns validation findings for all files. Tenants without a valid file are left unchanged.
    """
    findings = validate_files(lines, context, kind)
    if dry_run:
        return findings
    findings = materialize(findings)
    latest_files = get_latest_records(
        _filter_accepted_files(findings, kind), ["client_id"], ["staged_at", "file_id"]
    )
    targets = latest_files.selectExpr(
        "file_id", "client_id", "target_slug AS client_slug"
    )
    entries = _select_target_rows(targets, lines).withColumns(
        kind.typed(instant(loaded_at))
    )
    table.replace_tenants(materialize(entries.select(*kind.columns)))
    return findings


def _filter_accepted_files(findings: DataFrame, kind: CsvKind) -> DataFrame:
    return findings.where(F.col("action") == kind.action)


def _select_target_rows(targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Join data rows to `targets` on `file_id`. Target columns override same-named CSV columns."""
    data_rows = lines.where("row_no > 0").drop(*targets.drop("file_id").columns)
    return join_lookup(data_rows, targets, ["file_id"], "inner")
