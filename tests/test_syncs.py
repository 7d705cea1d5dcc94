"""Verify that loads from landed API responses match the per-tenant reference model."""

import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime

import pytest

from funnelhouse.queries import audits, files, leads, syncs
from funnelhouse.queries.sql import load_statements
from funnelhouse.schemas import LEAD_KEY, STATUS_KEY
from tests.support import lead_model, load_model
from tests.support.file_model import TIME_FORMAT, parse_time, typed_reason
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_snapshot,
    run_sql,
    write_snapshot,
)


def get_new_facts(results):
    return [row for result in results.values() for row in result["facts"]]


def get_valid_dictionary_entries(snapshot_dir, kind):
    """Return parsed entries for tenants whose latest dictionary has no invalid entries."""
    valid_entries = []
    for rows in group_rows(
        load_model.export_dictionary_rows(snapshot_dir, kind), "client_id"
    ).values():
        if kind == "statuses":
            parsed = [
                load_model.parse_dictionary_entry(row, updated_at=row["fetched_at"])
                for row in rows
            ]
        else:
            parsed = list(map(typed_reason, rows))
        valid_entries += [] if None in parsed else parsed
    return valid_entries


def test_full_sync(spark, snapshot):
    expected = get_new_facts(load_model.simulate_sync(snapshot, full=True))
    assert_same_rows(syncs.sync_leads_full(spark, snapshot), expected)


def with_row_counts(snapshot_dir, results):
    stored_counts = Counter(
        row["client_id"] for row in read_snapshot(snapshot_dir)["lead_facts"]
    )
    return [
        result
        | {
            "rows_appended": (count := len(result["facts"])),
            "rows_stored": stored_counts[client_id] + count,
        }
        for client_id, result in results.items()
    ]


def test_incremental_sync(spark, snapshot):
    expected = with_row_counts(snapshot, load_model.simulate_sync(snapshot))
    assert {row["outcome"] for row in expected} == {"loaded", "empty", "failed"}
    assert_same_rows(syncs.sync_leads_incremental(spark, snapshot), expected)


def test_sync_loads_only_complete_extracts(spark, snapshot):
    extracts = get_audited_extracts(snapshot)
    results = load_model.simulate_sync(
        snapshot, landed=[page for extract in extracts for page in extract["used"]]
    )
    for client_id, result in results.items():
        complete_flags = [
            extract["is_complete"]
            for extract in extracts
            if extract["client_id"] == client_id
        ]
        result |= {
            "extract_cnt": len(complete_flags),
            "incomplete_cnt": complete_flags.count(False),
        }
        if not all(complete_flags):
            result |= load_model.get_stored_state(snapshot, client_id)
            result |= {"outcome": "incomplete", "facts": [], "has_error": True}
    expected = with_row_counts(snapshot, results)
    assert_same_rows(syncs.sync_complete_extracts(spark, snapshot), expected)


def test_sync_preview(spark, snapshot):
    page_counts = Counter(
        page["client_id"] for page in read_snapshot(snapshot)["lead_pages"]
    )
    expected = [
        result
        | {"rows_appended": len(result["facts"]), "page_cnt": page_counts[client_id]}
        for client_id, result in load_model.simulate_sync(snapshot).items()
    ]
    preview_df = syncs.preview_lead_sync(spark, snapshot)
    assert_same_rows(
        preview_df["client_id", "mode", "outcome", "page_cnt", "rows_appended"],
        expected,
    )


def test_restarted_sync_matches_uninterrupted_sync(spark, snapshot):
    results = load_model.simulate_sync(snapshot)
    current_leads = load_model.get_current_leads_after_append(
        snapshot, get_new_facts(results)
    )
    client_ids = {lead["client_id"] for lead in current_leads}
    states = {
        client_id: load_model.get_stored_state(snapshot, client_id)
        for client_id in client_ids
    } | results
    expected = [lead | states[lead["client_id"]] for lead in current_leads]
    assert_same_rows(syncs.sync_leads_restart(spark, snapshot), expected)


def test_report_after_sync(spark, snapshot, tmp_path):
    synced_snapshot = write_snapshot(
        tmp_path,
        lead_facts=load_model.get_current_leads_after_append(
            snapshot, get_new_facts(load_model.simulate_sync(snapshot))
        ),
        report_funnels=read_snapshot(snapshot)["report_funnels"],
    )
    statement = load_statements()["daily_funnel_totals"].replace(
        "2024-01-15", "2024-02-29"
    )
    assert_same_rows(
        syncs.sync_then_report(spark, snapshot),
        run_sql(synced_snapshot, statement).to_pylist(),
    )


@pytest.mark.parametrize(
    ("query", "kind", "table"),
    [
        (syncs.refresh_statuses, "statuses", "status_dim"),
        (syncs.refresh_loss_reasons, "reasons", "loss_reason_dim"),
    ],
)
def test_dimension_refresh(spark, snapshot, query, kind, table):
    expected = load_model.replace_tenant_rows(
        read_snapshot(snapshot)[table], get_valid_dictionary_entries(snapshot, kind)
    )
    assert_same_rows(query(spark, snapshot), expected)


def test_refresh_all(spark, snapshot):
    tables = read_snapshot(snapshot)
    results = load_model.simulate_sync(snapshot)

    def count_by_tenant(rows):
        return Counter(row["client_id"] for row in rows)

    reason_counts, status_counts = (
        count_by_tenant(get_valid_dictionary_entries(snapshot, kind))
        for kind in ("reasons", "statuses")
    )
    stored_counts = {
        "reason_rows": count_by_tenant(tables["loss_reason_dim"]),
        "status_rows": count_by_tenant(tables["status_dim"]),
        "fact_rows": count_by_tenant(tables["lead_facts"]),
    }

    def build_expected_row(client_id):
        row = load_model.get_stored_state(snapshot, client_id) | {
            column: counts[client_id] for column, counts in stored_counts.items()
        }
        if client_id not in results:
            return row | {"outcome": "skipped"}
        if not reason_counts[client_id]:
            return row | {"outcome": "reasons_failed"}
        row["reason_rows"] = reason_counts[client_id]
        if not status_counts[client_id]:
            return row | {"outcome": "statuses_failed"}
        row["status_rows"] = status_counts[client_id]
        row["fact_rows"] += len(results[client_id]["facts"])
        leads_failed = results[client_id]["outcome"] == "failed"
        return (
            row
            | results[client_id]
            | {"outcome": "leads_failed" if leads_failed else "ok"}
        )

    expected = [build_expected_row(tenant["id"]) for tenant in tables["tenants"]]
    assert_same_rows(syncs.refresh_all(spark, snapshot), expected)


def test_status_dictionary_changes(spark, snapshot):
    stored = read_snapshot(snapshot)["status_dim"]
    refreshed = load_model.replace_tenant_rows(
        stored, get_valid_dictionary_entries(snapshot, "statuses")
    )
    versions = {
        "old": group_rows(stored, *STATUS_KEY),
        "new": group_rows(refreshed, *STATUS_KEY),
    }
    expected = []
    for key in versions["old"] | versions["new"]:
        row = dict(zip(STATUS_KEY, key))
        for version, statuses in versions.items():
            for suffix, column in {"name": "status_name", "sort": "sort"}.items():
                values = {status[column] for status in statuses.get(key, [])} - {None}
                row[f"{version}_{suffix}"] = min(values, default=None)
        changes = {
            "added": key not in versions["old"],
            "removed": key not in versions["new"],
            "renamed": row["old_name"] != row["new_name"],
            "reordered": row["old_sort"] != row["new_sort"],
        }
        expected += [
            row | {"change": change} for change, detected in changes.items() if detected
        ][:1]
    assert_same_rows(audits.status_dictionary_changes(spark, snapshot), expected)


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (files.export_statuses_csv, "statuses"),
        (files.export_loss_reasons_csv, "reasons"),
    ],
)
def test_dictionary_export(spark, snapshot, query, kind):
    assert_same_rows(
        query(spark, snapshot), load_model.export_dictionary_rows(snapshot, kind)
    )


def test_page_export(spark, snapshot):
    expected = [
        lead
        | {"field_cnt": len(lead["custom_fields_values"] or [])}
        | {"tag_cnt": len(load_model.items(lead, "_embedded", "tags"))}
        for page in read_snapshot(snapshot)["lead_pages"]
        for lead in load_model.parse_page_leads(page)
    ]
    assert_same_rows(files.export_lead_pages(spark, snapshot), expected)


def get_audited_extracts(snapshot_dir):
    extracts = []
    for pages in group_rows(
        read_snapshot(snapshot_dir)["lead_pages"], "client_id", "batch_id"
    ).values():
        valid_pages = [page for page in pages if not load_model.is_broken(page)]
        latest_pages = lead_model.get_latest_by_key(valid_pages, ["page_no"], "page_id")
        last_page_body = (
            load_model.parse_json(latest_pages[max(latest_pages)]["body"])
            if latest_pages
            else None
        )
        has_next_link = bool(
            (
                load_model.get_nested(last_page_body, "_links", "next", "href") or ""
            ).strip()
        )
        page_numbers = range(1, max(page["page_no"] for page in pages) + 1)
        missing_cnt = sum((page_no,) not in latest_pages for page_no in page_numbers)
        audit = {
            "landed_cnt": len(pages),
            "broken_cnt": len(pages) - len(valid_pages),
            "page_cnt": len(latest_pages),
            "lead_cnt": sum(
                len(load_model.parse_page_leads(page)) for page in latest_pages.values()
            ),
            "missing_cnt": missing_cnt,
            "open_end": has_next_link,
            "is_complete": not (missing_cnt or has_next_link),
        }
        extracts.append(pages[0] | audit | {"used": list(latest_pages.values())})
    return extracts


def test_pagination_audit(spark, snapshot):
    assert_same_rows(
        audits.page_chain_audit(spark, snapshot), get_audited_extracts(snapshot)
    )


def test_reload_tenant_leads(spark, snapshot):
    tables = read_snapshot(snapshot)
    loadable_tenants = load_model.get_loadable_slugs(snapshot)
    new_facts = [
        row
        for row in lead_model.build_feed_facts(tables)
        if row["client_id"] in loadable_tenants
    ]
    reloaded_facts = load_model.replace_tenant_rows(tables["lead_facts"], new_facts)
    expected = [
        {
            "client_id": client_id,
            "replaced": "record_id" in rows[0],
            "row_cnt": len(rows),
            "lead_cnt": len({row["lead_id"] for row in rows}),
            "sourced_cnt": sum(bool(row["source"]) for row in rows),
            "price_sum": sum(row["price"] or 0 for row in rows),
            "max_version": max(row["version"] for row in rows),
        }
        for (client_id,), rows in group_rows(reloaded_facts, "client_id").items()
    ]
    assert_same_rows(leads.reload_tenant_leads(spark, snapshot), expected)


def test_merge_current_leads(spark, snapshot):
    tables = read_snapshot(snapshot)
    stored = lead_model.get_latest_by_key(
        tables["lead_facts"], LEAD_KEY, "version", "load_seq"
    )
    incoming = lead_model.get_latest_by_key(
        lead_model.build_feed_facts(tables), LEAD_KEY, "version", "record_id"
    )
    merged = {key: row | {"action": "untouched"} for key, row in stored.items()}
    for key, row in incoming.items():
        if key in stored and row["version"] < stored[key]["version"]:
            merged[key] = stored[key] | {"action": "stale"}
        else:
            merged[key] = row | {"action": "updated" if key in stored else "inserted"}
    assert_same_rows(leads.merge_current_leads(spark, snapshot), merged.values())


def since(text):
    if re.fullmatch("[0-9]+", text):
        return lead_model.epoch_to_datetime(int(text))
    if "T" not in text and (timestamp := parse_time(text[:19], TIME_FORMAT)):
        return timestamp
    if re.fullmatch(r".{4}-..-..([T ]..:..(:..(\.\d{1,6})?)?(Z|[+-]..:..)?)?", text):
        with suppress(ValueError, OverflowError):
            iso_timestamp = datetime.fromisoformat(text)
            return iso_timestamp.replace(tzinfo=iso_timestamp.tzinfo or UTC).astimezone(
                UTC
            )
    return None


def test_parse_since_bounds(spark, snapshot):
    runs = read_snapshot(snapshot)["sync_runs"]
    raw_bounds = {
        run["run_id"]: run["since_text"]
        for run in runs
        if run["since_text"] is not None
    }
    bounds = {run_id: since(text.strip()) for run_id, text in raw_bounds.items()}
    expected = [
        {"run_id": k, "since": v, "is_valid": v is not None} for k, v in bounds.items()
    ]
    assert_same_rows(syncs.parse_since_bounds(spark, snapshot), expected)
