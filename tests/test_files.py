"""Test file validation, loads and exports against the per-file reference model."""

import json

import pytest

from funnelhouse.operators.json_checks import check_json_tenants
from funnelhouse.queries import files
from funnelhouse.queries.rehearsal import read_context
from funnelhouse.schemas import FLAT_LEAD, NESTED_LEAD, TIME_COLUMN_ALIASES
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.text_files import TextFiles
from tests.support import file_model, lead_model, load_model
from tests.support.file_model import TIME_FORMAT
from tests.support.tables import assert_same_rows, read_snapshot

JSON_TYPES = {
    list: "array",
    dict: "object",
    str: "string",
    int: "number",
    load_model.JsonFloatLiteral: "number",
    bool: "boolean",
    type(None): "null",
    object: "invalid",
}


@pytest.mark.parametrize("query", [files.check_csv_files, files.preview_csv_loads])
def test_csv_checks(spark, snapshot, query):
    assert_same_rows(query(spark, snapshot), file_model.inspect_csv_files(snapshot))


def test_csv_tenant_check(spark, snapshot):
    expected = [
        file
        for file in file_model.inspect_csv_files(snapshot)
        if file["client_id"] is not None
    ]
    assert_same_rows(files.check_csv_tenants(spark, snapshot), expected)


def test_batch_cursors(spark, snapshot):
    expected = []
    for file in file_model.inspect_csv_files(snapshot):
        if file["kind"] == "leads_csv":
            raw_timestamps = (row["updated_dt"].strip()[:19] for row in file["rows"])
            timestamps = list(
                filter(
                    None,
                    (file_model.parse_time(t, TIME_FORMAT) for t in raw_timestamps),
                )
            )
            cursor = {
                "readable_cnt": len(timestamps),
                "batch_max": max(timestamps, default=None),
            }
            expected.append(file | cursor)
    assert_same_rows(files.csv_batch_cursors(spark, snapshot), expected)


def test_lead_load(spark, snapshot):
    numeric_columns = {
        name: dtype for name, dtype in FLAT_LEAD.items() if dtype != "string"
    }
    typed_rows = [
        raw_row
        | {
            name: load_model.parse_number(raw_row[name], dtype)
            for name, dtype in numeric_columns.items()
        }
        | {
            name: file_model.parse_lead_time(raw_row[alias])
            for name, alias in TIME_COLUMN_ALIASES.items()
        }
        | {"is_deleted": int(raw_row["is_deleted"].lower() in ("1", "true"))}
        | {"client_id": file["client_id"]}
        for file in file_model.inspect_csv_files(snapshot)
        if file["action"] == "append"
        for raw_row in file["rows"]
    ]
    expected = [
        lead_model.to_fact_row(row) for row in typed_rows if lead_model.has_id(row)
    ]
    assert_same_rows(files.load_leads_csv(spark, snapshot), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (files.load_statuses_csv, "status_dim"),
        (files.load_loss_reasons_csv, "loss_reason_dim"),
    ],
)
def test_dimension_load(spark, snapshot, query, table):
    accepted_files = [
        file
        for file in file_model.inspect_csv_files(snapshot)
        if (file["target_table"], file["action"]) == (table, "replace")
    ]
    new_rows = [
        row | {"client_id": file["client_id"], "client_slug": file["target_slug"]}
        for file in lead_model.get_latest_by_key(
            accepted_files, ["client_id"], "staged_at", "file_id"
        ).values()
        for row in file["rows"]
    ]
    expected = load_model.replace_tenant_rows(read_snapshot(snapshot)[table], new_rows)
    assert_same_rows(query(spark, snapshot), expected)


def flat_row(lead):
    row = lead_model.flat(lead)
    for name, alias in TIME_COLUMN_ALIASES.items():
        row[name] = row[alias] = lead_model.format_timestamp(
            lead_model.epoch_to_datetime(lead[name])
        )
    return row | {
        "is_deleted": "" if lead["is_deleted"] is None else str(lead["is_deleted"])
    }


def test_flat_export_round_trip(spark, snapshot):
    expected = map(flat_row, lead_model.get_registered_leads(read_snapshot(snapshot)))
    assert_same_rows(files.export_flat_leads_csv(spark, snapshot), expected)


def test_staged_json_flattening_matches_feed_flattening(spark, snapshot):
    expected = [
        flat_row(load_model.cast_raw_lead(record))
        | {"client_id": file["client_id"], "client_slug": file["target_slug"]}
        for file in file_model.inspect_json_files(snapshot)
        if file["verdict"] == "ok"
        for record in file["records"]
    ]
    assert_same_rows(files.flatten_staged_json(spark, snapshot), expected)


def test_file_load_matches_full_sync_plus_staged_records(spark, snapshot):
    sync_results = load_model.simulate_sync(snapshot, full=True).values()
    staged_leads = [
        load_model.cast_raw_lead(record)
        | {"client_id": file["client_id"], "client_slug": file["target_slug"]}
        for file in file_model.inspect_json_files(snapshot)
        if file["verdict"] == "ok"
        for record in file["records"]
    ]
    expected = [
        fact for tenant_result in sync_results for fact in tenant_result["facts"]
    ]
    expected += map(lead_model.fact, filter(lead_model.has_id, staged_leads))
    assert_same_rows(files.load_leads_via_files(spark, snapshot), expected)


def test_large_json_file_passes_tenant_check(spark, awkward):
    record_sql = "'{\"id\":1,\"name\":\"' || repeat('x', 7500) || '\"},'"
    body_sql = f"'[' || repeat({record_sql}, int(id)) || '{{}}]' AS body"
    metadata_exprs = "id AS file_id", "'studio_1' AS client_slug"
    file_df = spark.range(20_000, 20_001).selectExpr(*metadata_exprs, body_sql)
    result_df = check_json_tenants(
        TextFiles.in_table(file_df), read_context(Snapshot(spark, awkward))
    )
    assert result_df.collect() == [(20_000, 20_001, 0, "ok")]


def get_quarantine_cause(lead, field, value):
    if field in NESTED_LEAD and value is not None and lead[field] is None:
        return "unfit"
    if field == "id" and not lead_model.has_id(lead):
        return "no_id"
    if (
        field in TIME_COLUMN_ALIASES
        and value is not None
        and not lead_model.epoch_to_datetime(lead[field])
    ):
        return "bad_time"
    is_known = field in (*NESTED_LEAD, "client_id", "client_slug")
    return None if is_known or value is None else "unknown_key"


def test_quarantine_captures_all_values_dropped_by_schema_enforcement(spark, snapshot):
    expected = {}
    for page in read_snapshot(snapshot)["lead_pages"]:
        for lead in load_model.parse_page_leads(page):
            lead_key = lead["client_id"], (
                lead["id"] if lead_model.has_id(lead) else None
            )
            for field, value in ({"id": None} | lead["landed"]).items():
                if cause := get_quarantine_cause(lead, field, value):
                    expected[
                        page["page_id"], lead["ordinal"], field, *lead_key, cause
                    ] = value
    quarantined = files.quarantine_lead_values(spark, snapshot).collect()
    assert len(quarantined) == len(expected) and {
        row[:-1] for row in quarantined
    } == set(expected)
    for *key, raw_value in quarantined:
        value = expected[tuple(key)]
        assert value == (
            raw_value if isinstance(value, str | None) else json.loads(raw_value)
        )


def test_json_tenant_check(spark, snapshot):
    assert_same_rows(
        files.check_json_tenants(spark, snapshot),
        file_model.inspect_json_files(snapshot),
    )


def test_stamping_adds_tenant_fields(spark, snapshot):
    def to_text(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )

    expected = [
        file
        | {"ordinal": ordinal, "client_slug": file["target_slug"]}
        | {"id_text": to_text(record.get("id")), "name": to_text(record.get("name"))}
        | {"key_cnt": len({*record, "client_id", "client_slug"})}
        for file in file_model.inspect_json_files(snapshot)
        if file["verdict"] == "ok"
        for ordinal, record in enumerate(file["records"], 1)
    ]
    assert_same_rows(files.stamp_staged_json(spark, snapshot), expected)


def test_json_profile(spark, snapshot):
    expected = []
    for file in file_model.inspect_json_files(snapshot):
        root = file["root"]
        candidates = (
            load_model.get_nested(root, k)
            for k in ("records", "items", "leads", "data", "result")
        )
        known_arrays = [
            value for value in (root, *candidates) if isinstance(value, list)
        ]
        records = [*known_arrays, *file["lists"], []][0]
        first_type = JSON_TYPES[type(records[0])] if records else None
        profile = {
            "root_type": JSON_TYPES[type(root)],
            "known_cnt": len(records) if known_arrays else 0,
            "record_cnt": len(records),
            "first_type": first_type,
            "first_keys": (
                ",".join(sorted(records[0])[:40]) if first_type == "object" else None
            ),
        }
        expected.append(file | profile)
    assert_same_rows(files.profile_json_files(spark, snapshot), expected)
