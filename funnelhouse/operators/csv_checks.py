"""Pre-load validation of CSV files.

Each check takes the lines of any number of files, as read by `sources.csv_files`, and makes a
single pass over them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import extract_full_match
from funnelhouse.functions.text import empty_to_null, strip
from funnelhouse.functions.times import parse_leading_time
from funnelhouse.operators.dimensions import typed_loss_reason, typed_status
from funnelhouse.operators.tenants import resolve_slugs
from funnelhouse.schemas import FLAT_LEAD, LOSS_REASON_DIM, STATUS_DIM, Schema
from funnelhouse.sources.csv_files import FILE_COLUMNS, read_staged_csv


@dataclass(frozen=True)
class CsvKind:
    """Schema and load configuration for one of the three kinds of CSV file."""

    name: str
    target_table: str
    action: str
    columns: Schema
    required: tuple[str, ...]
    # Takes the load time and returns the strictly typed columns and `is_valid`.
    typed: Callable[[Column], dict[str, Column]]


LEADS_CSV = CsvKind(
    name="leads_csv",
    target_table="lead_facts",
    action="append",
    columns=FLAT_LEAD,
    # A lead file is rejected if any of these columns is missing.
    required=(
        "id",
        "created_dt",
        "updated_dt",
        "closed_dt",
        "status_id",
        "pipeline_id",
        "account_id",
        "responsible_user_id",
        "client_slug",
        "name",
    ),
    typed=lambda _: {"is_valid": F.lit(True)},
)
STATUSES_CSV = CsvKind(
    name="statuses_csv",
    target_table="status_dim",
    action="replace",
    columns=STATUS_DIM,
    required=tuple(STATUS_DIM),
    typed=typed_status,
)
REASONS_CSV = CsvKind(
    name="reasons_csv",
    target_table="loss_reason_dim",
    action="replace",
    columns=LOSS_REASON_DIM,
    required=tuple(LOSS_REASON_DIM),
    typed=lambda _: typed_loss_reason(),
)
CSV_KINDS = (LEADS_CSV, STATUSES_CSV, REASONS_CSV)


def staged_lines(staged_files: DataFrame, *kinds: CsvKind) -> DataFrame:
    """Read the lines of the staged files of the given kinds."""
    columns = sorted({name for kind in kinds for name in kind.columns})
    kind_filter = F.col("kind").isin([kind.name for kind in kinds])
    return read_staged_csv(staged_files.where(kind_filter), columns)


def check_files(lines: DataFrame) -> DataFrame:
    """Check each file for required columns and data rows. Incremental lead files may have no rows."""
    files = lines.groupBy(*FILE_COLUMNS).agg(*_structure_aggregates())
    return files.select(
        "file_id", "row_cnt", "missing_columns", _structure_verdict().alias("verdict")
    )


def validate_files(lines: DataFrame, context: DataFrame, *kinds: CsvKind) -> DataFrame:
    """Run all checks on files of the given kinds and determine each file's load `action`.

    The tenant check is lenient: values that identify no tenant (blank, zero, malformed) pass, and
    only other tenants' ids and slugs are counted. Exports are checked by id alone, since a tenant
    may also have a legacy slug. Both loads and dry runs use this result.
    """
    # The load time is only a default for blank values, so any timestamp works for validation.
    is_valid = _value_by_kind(
        lambda kind: kind.typed(F.col("staged_at"))["is_valid"], kinds
    )
    # Compare ids as strings, so that one that overflows bigint still counts as a tenant mismatch.
    row_client_id = F.regexp_replace(
        extract_full_match("client_id", r"\+?[0-9]++"), "^[+0]+", ""
    )
    partial_counts = lines.groupBy(
        *FILE_COLUMNS,
        empty_to_null(row_client_id).alias("named_id"),
        F.when(F.isnull("owner_id"), empty_to_null(strip("client_slug"))).alias(
            "named_slug"
        ),
    ).agg(
        *_structure_aggregates(),
        F.count_if(F.expr("row_no > 0") & ~is_valid).alias("invalid_cnt"),
    )
    tenant_columns = ["target_slug", "client_id"]
    file_stats = (
        resolve_slugs(
            partial_counts.withColumn("client_slug", F.col("typed_slug")), context
        )
        .withColumn("client_id", F.coalesce("owner_id", "client_id"))
        .groupBy(*FILE_COLUMNS, *tenant_columns)
        .agg(
            F.expr("sum(row_cnt) AS row_cnt"),
            F.expr("max(missing_columns) AS missing_columns"),
            F.expr("sum(invalid_cnt) AS invalid_cnt"),
            F.expr(
                "count(DISTINCT nullif(named_id, CAST(client_id AS string))) AS foreign_id_cnt"
            ),
            F.expr(
                "count(DISTINCT nullif(named_slug, target_slug)) AS foreign_slug_cnt"
            ),
        )
    )
    action = (
        F.when(F.isnull("client_id"), "unknown_tenant")
        .when(F.expr("verdict != 'ok'"), "bad_file")
        .when(F.expr("row_cnt = 0"), "skip")
        .when(F.expr("invalid_cnt > 0"), "bad_value")
        .when(F.expr("NOT passed"), "mixed_tenant")
        .otherwise(_value_by_kind(lambda kind: kind.action))
    )
    tenant_check_passed = F.expr("foreign_id_cnt + foreign_slug_cnt = 0")
    return (
        file_stats.withColumns(
            {"verdict": _structure_verdict(), "passed": tenant_check_passed}
        )
        .withColumns(
            {
                "target_table": _value_by_kind(lambda kind: kind.target_table),
                "action": action,
            }
        )
        .drop("kind", "typed_slug", "owner_id", "is_incremental", "is_empty")
    )


def batch_cursors(lines: DataFrame) -> DataFrame:
    """Return each lead file's latest parseable update time: the cursor its load would set."""
    update_times = lines.select(
        "file_id", parse_leading_time("updated_dt").alias("updated")
    )
    return update_times.groupBy("file_id").agg(
        F.count("updated").alias("readable_cnt"), F.max("updated").alias("batch_max")
    )


def _value_by_kind(
    get_value: Callable[[CsvKind], Column | str], kinds: tuple[CsvKind, ...] = CSV_KINDS
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, get_value(kind)) for kind in kinds)
    )


def _structure_aggregates() -> list[Column]:
    """Build the per-file aggregate expressions for `row_cnt` and `missing_columns`."""
    required = F.split(
        _value_by_kind(lambda kind: ",".join(sorted(kind.required))), ","
    )
    missing = F.when(
        F.expr("row_no = 0"), F.array_join(F.array_except(required, "header"), ",")
    )
    return [
        F.expr("count_if(row_no > 0) AS row_cnt"),
        F.max(missing).alias("missing_columns"),
    ]


def _structure_verdict() -> Column:
    may_be_empty = F.col("is_incremental") & (F.col("kind") == LEADS_CSV.name)
    return (
        F.when(F.col("is_empty"), "empty_file")
        .when(F.expr("missing_columns != ''"), "missing_columns")
        .when(F.expr("row_cnt = 0") & ~may_be_empty, "no_rows")
        .otherwise("ok")
    )
