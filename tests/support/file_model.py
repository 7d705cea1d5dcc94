"""Pure-Python reference model that computes the expected validation results per staged file."""

import csv
import io
import re
from contextlib import suppress
from datetime import UTC, datetime

from funnelhouse.schemas import FLAT_LEAD, LOSS_REASON_DIM, STATUS_DIM
from tests.support.lead_model import LOAD_TIME
from tests.support.load_model import (
    INVALID,
    parse_integer,
    has_tenant_mismatch,
    parse_json,
    run_named_query,
    parse_dictionary_entry,
)
from tests.support.tables import read_snapshot

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
REQUIRED_LEAD_COLUMNS = (
    "id created_dt updated_dt closed_dt status_id pipeline_id account_id responsible_user_id"
    " client_slug name"
).split()


def parse_time(text, *formats, otherwise=None):
    for fmt in formats:
        with suppress(ValueError):
            return datetime.strptime(text, fmt).replace(tzinfo=UTC)
    return otherwise


def typed_status(cells):
    text = cells["updated_at"]
    updated_at = parse_time(
        text.split("+")[0].strip().replace("T", " "), TIME_FORMAT, otherwise=INVALID
    )
    return parse_dictionary_entry(
        cells, updated_at=updated_at if text.strip() else LOAD_TIME
    )


def typed_reason(cells):
    timestamps = {
        name: parse_time(
            text, TIME_FORMAT, "%d.%m.%Y %H:%M", otherwise=INVALID if text else None
        )
        for name, text in cells.items()
        if name in ("created_at", "updated_at")
    }
    return parse_dictionary_entry(cells, **timestamps)


def parse_lead_time(text):
    return parse_time(
        re.sub(r"(Z|[+-]\d\d:\d\d)$", "", text.strip()).replace("T", " "), TIME_FORMAT
    )


# File kind -> (target table, schema, required columns, row parser).
_CSV_KINDS = {
    "leads_csv": ("lead_facts", FLAT_LEAD, REQUIRED_LEAD_COLUMNS, dict),
    "statuses_csv": ("status_dim", STATUS_DIM, STATUS_DIM, typed_status),
    "reasons_csv": ("loss_reason_dim", LOSS_REASON_DIM, LOSS_REASON_DIM, typed_reason),
}


def _read_files_with_targets(folder):
    targets = {
        row["file_id"]: row for row in run_named_query(folder, "resolve_file_tenants")
    }
    return [
        file
        | targets[file["file_id"]]
        | {"text": (file["body"] or "").removeprefix("\ufeff")}
        for file in read_snapshot(folder)["staged_files"]
    ]


def inspect_csv_files(folder):
    """Return each CSV file with its parsed `rows` and validation results."""
    return [
        _validate_csv(file)
        for file in _read_files_with_targets(folder)
        if file["kind"] in _CSV_KINDS
    ]


def _validate_csv(file):
    table, schema, required_columns, parse_row = _CSV_KINDS[file["kind"]]
    lines = list(
        filter(None, csv.reader(io.StringIO(file["text"], newline=""), delimiter=";"))
    )
    header = lines[0] if lines else []
    raw_rows = [
        dict.fromkeys(schema, "") | dict(zip(header, line)) for line in lines[1:]
    ]
    rows = list(map(parse_row, raw_rows))
    missing_columns = sorted(set(required_columns) - set(header))
    foreign_ids = {
        max(parse_integer(row["client_id"], bits=999) or 0, 0) for row in raw_rows
    }
    foreign_ids -= {0, file["client_id"]}
    foreign_slugs = {row["client_slug"].strip() for row in raw_rows} - {
        "",
        file["target_slug"],
    }
    verdict = _first_matching_condition(
        empty_file=not file["body"],
        missing_columns=missing_columns,
        no_rows=not rows and not (table == "lead_facts" and file["is_incremental"]),
        ok=True,
    )
    action = _first_matching_condition(
        unknown_tenant=file["client_id"] is None,
        bad_file=verdict != "ok",
        skip=not rows,
        bad_value=None in rows,
        mixed_tenant=foreign_ids or foreign_slugs,
        append=table == "lead_facts",
        replace=True,
    )
    return file | {
        "rows": rows,
        "row_cnt": len(rows),
        "missing_columns": ",".join(missing_columns),
        "verdict": verdict,
        "foreign_id_cnt": len(foreign_ids),
        "foreign_slug_cnt": len(foreign_slugs),
        "passed": not (foreign_ids or foreign_slugs),
        "target_table": table,
        "action": action,
    }


def inspect_json_files(folder):
    """Return each JSON file with its `root`, `lists`, `records` and tenant validation results."""
    return [
        _validate_json(file)
        for file in _read_files_with_targets(folder)
        if file["kind"] == "leads_json"
    ]


def _validate_json(file):
    root = parse_json(file["text"])
    candidates = root.values() if isinstance(root, dict) else [root]
    arrays = [value for value in candidates if isinstance(value, list)]
    records = [item for array in arrays for item in array if isinstance(item, dict)]
    foreign_cnt = sum(
        has_tenant_mismatch(row, file["client_id"], file["target_slug"])
        for row in records
    )
    verdict = _first_matching_condition(
        unknown_tenant=file["client_id"] is None,
        invalid_json=root is INVALID,
        mixed_tenant=foreign_cnt,
        ok=True,
    )
    include_counts = verdict in ("ok", "mixed_tenant")
    return file | {
        "root": root,
        "lists": arrays,
        "records": records,
        "record_cnt": len(records) if include_counts else None,
        "foreign_cnt": foreign_cnt if include_counts else None,
        "verdict": verdict,
    }


def _first_matching_condition(**conditions):
    return next(name for name, is_met in conditions.items() if is_met)
