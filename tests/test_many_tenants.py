"""Check that tenants sharing bucket files are read, overwritten and validated independently."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import SCRATCH_DIR_CONF
from funnelhouse.distributed.tenant_buckets import (
    TENANT_BUCKETS_CONF,
    MAX_TENANT_FOLDERS_CONF,
)
from funnelhouse.operators.csv_checks import LEADS_CSV, validate_files
from funnelhouse.queries.catalog import all_queries
from funnelhouse.queries.rehearsal import LOAD_TIME, read_context
from funnelhouse.schemas import FLAT_LEAD
from funnelhouse.sources.csv_files import read_csv_location, write_shared_csv
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import TenantTable
from tests.support.tables import at, create_dataframe, collect_rows, write_snapshot

TENANTS = range(1, 81)
NUM_BUCKETS = 3
NOTES_SCHEMA = {"client_id": "bigint", "note": "string"}
STORED_AT = at("2024-02-01")
CHANGED_AT = at("2024-02-10")


@pytest.fixture(autouse=True)
def few_buckets(configure):
    configure({TENANT_BUCKETS_CONF: str(NUM_BUCKETS), MAX_TENANT_FOLDERS_CONF: "4"})


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a snapshot of synthetic tenants, each with lead 1 stored and leads 2 to 5 pending."""

    def make_tenant_rows(make_row):
        return [
            {"client_id": n, "client_slug": f"shop_{n}"} | make_row(n) for n in TENANTS
        ]

    def make_response(**embedded):
        return {"body": json.dumps({"_embedded": embedded}), "fetched_at": CHANGED_AT}

    epoch = int(CHANGED_AT.timestamp())
    lead = {
        "pipeline_id": 7,
        "source": "fair",
        "created_at": epoch,
        "updated_at": epoch,
    }
    won_fields = {"id": 2, "status_id": 142, "closed_at": epoch}
    timestamps = dict.fromkeys(["created_at", "version", "etl_loaded_at"], STORED_AT)
    stored_lead = lead | timestamps | {"lead_id": 1, "is_deleted": 0}
    page = {"batch_id": 1, "page_no": 1} | make_response(leads=[lead | won_fields])
    staged_file = {"staged_at": CHANGED_AT, "is_incremental": False}
    csv_body = (
        f"{';'.join(LEADS_CSV.required)}\n4{';' * (len(LEADS_CSV.required) - 1)}\n"
    )
    reasons = {"kind": "reasons"} | make_response(
        loss_reasons=[{"id": 2, "name": "new"}]
    )
    funnel = {
        "id": 7,
        "name": "sales",
        "_embedded": {"statuses": [{"id": 1, "name": "new"}]},
    }
    statuses = {"kind": "statuses"} | make_response(pipelines=[funnel])
    return write_snapshot(
        tmp_path_factory.mktemp("crowd"),
        tenants=make_tenant_rows(lambda n: {"id": n, "is_enabled": True}),
        integrations=make_tenant_rows(
            lambda n: {"id": n, "account_domain": "crm.example"}
        ),
        report_funnels=make_tenant_rows(
            lambda n: {"pipeline_id": 7, "position": 1, "title": "sales"}
        ),
        lead_facts=make_tenant_rows(lambda n: stored_lead | {"load_seq": n}) * 2,
        loss_reason_dim=make_tenant_rows(lambda n: {"loss_reason_id": 1, "sort": 0}),
        lead_pages=make_tenant_rows(lambda n: page | {"page_id": n}),
        raw_leads=make_tenant_rows(
            lambda n: lead | {"record_id": n, "id": 5, "fetched_at": CHANGED_AT}
        )[::2],
        dictionary_pages=make_tenant_rows(lambda n: reasons | {"response_id": n})[::2]
        + make_tenant_rows(lambda n: statuses | {"response_id": -n}),
        staged_files=make_tenant_rows(
            lambda n: staged_file
            | {"file_id": n, "kind": "leads_csv", "body": csv_body}
        )
        + make_tenant_rows(
            lambda n: staged_file
            | {"file_id": -n, "kind": "leads_json", "body": '[{"id": 3}]'}
        ),
    )


@pytest.fixture
def run(spark, crowd):
    """Return a query runner that collects columns and asserts no per-tenant files were written."""

    def run_query(query_name, *columns):
        scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONF))
        existing_paths = set(scratch_dir.iterdir())
        rows = collect_rows(
            all_queries()[query_name](spark, crowd).select("client_id", *columns)
        )
        files = [
            file
            for path in set(scratch_dir.iterdir()) - existing_paths
            for file in path.rglob("part-*")
        ]
        file_counts = Counter(file.parent.name.partition("=")[0] for file in files)
        assert file_counts["client_id"] == file_counts["tenant"] == 0
        assert 0 < file_counts["tenant_bucket"] <= 6 * NUM_BUCKETS
        return sorted(tuple(row.values()) for row in rows)

    return run_query


def create_notes_df(spark, client_ids, note):
    return create_dataframe(
        spark, [{"client_id": n, "note": note} for n in client_ids], NOTES_SCHEMA
    )


def collect_sorted_pairs(df):
    return sorted(map(tuple, df.fillna(-1).collect()))


def test_tenants_stay_isolated_after_table_switches_to_buckets(
    spark, tmp_path, configure
):
    table = TenantTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    table.append(create_notes_df(spark, range(3), "old"))
    table.append(create_notes_df(spark, [3, None], "old"))
    configure({TENANT_BUCKETS_CONF: "50"})
    table.append(create_notes_df(spark, range(4, 30), "old"))
    assert len([*Path(table.path).glob("*=*")]) == 3 + NUM_BUCKETS

    table.replace_tenants(create_notes_df(spark, [1, 9, 9, 77, None], "new"))
    table.replace_tenants(create_notes_df(spark, [], "none"))
    with pytest.raises(PySparkException):
        table.replace_tenants(
            table.read().withColumn("note", F.raise_error("note").cast("string"))
        )
    unchanged = [(n, "old") for n in range(30) if n not in (1, 9)]
    expected = sorted([*unchanged, *((n, "new") for n in (-1, 1, 9, 9, 77))])
    assert collect_sorted_pairs(table.read()) == expected
    assert collect_sorted_pairs(table.read(client_id=9)) == [(9, "new")] * 2
    assert (
        len({file.split("/")[-2] for file in table.read(client_id=9).inputFiles()}) == 1
    )
    assert table.read(client_id=1000).isEmpty()

    writer = table.stream().writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/streamed").awaitTermination()
    assert collect_sorted_pairs(spark.read.parquet(f"{tmp_path}/streamed")) == expected


def test_shared_csv_is_validated_per_tenant(spark, crowd, tmp_path):
    output_dir = tmp_path / "flat"
    leads_df = create_dataframe(
        spark, [{"client_id": n, "id": 1} for n in TENANTS], FLAT_LEAD
    )
    write_shared_csv(leads_df, str(output_dir))
    first_file, second_file, *_ = output_dir.glob("*/*.csv")
    header, valid_row, *_ = first_file.read_text().splitlines()
    # Synthetic data: a valid row, a row from another bucket, and a row with no tenant.
    misplaced_row = second_file.read_text().splitlines()[1]
    first_file.with_name("edited.csv").write_text(
        "\n".join([header, valid_row, misplaced_row, "junk"])
    )

    metadata = {"kind": LEADS_CSV.name, "slug": None, "staged_at": LOAD_TIME}
    lines_df = read_csv_location(spark, str(output_dir), LEADS_CSV.columns, **metadata)
    validation_df = validate_files(
        lines_df, read_context(Snapshot(spark, crowd)), LEADS_CSV
    )
    accepted = [
        (n, 1, "append") for n in sorted([*TENANTS, int(valid_row.partition(";")[0])])
    ]
    actual = collect_sorted_pairs(validation_df["client_id", "row_cnt", "action"])
    assert actual == [(-1, 2, "unknown_tenant"), *accepted]


def test_load_leads_via_files(run):
    expected = [(n, lead_id, f"shop_{n}") for n in TENANTS for lead_id in (2, 3)]
    assert run("load_leads_via_files", "lead_id", "client_slug") == expected


def test_keep_page_ledger(run):
    assert run("keep_page_ledger", "page_id", "first_run") == [
        (n, n, 1) for n in TENANTS
    ]


def test_sync_leads_restart(run):
    expected = [(n, lead_id, CHANGED_AT) for n in TENANTS for lead_id in (1, 2)]
    assert run("sync_leads_restart", "lead_id", "watermark_updated_at") == expected


def test_refresh_all(run):
    expected = [
        (n, "ok", 1, 3) if n % 2 else (n, "reasons_failed", 0, 2) for n in TENANTS
    ]
    assert run("refresh_all", "outcome", "status_rows", "fact_rows") == expected


def test_quarantine_lead_values(run):
    assert run("quarantine_lead_values", "field") == [(n, "source") for n in TENANTS]


def test_sync_then_report(run):
    report_rows = run("sync_then_report", "day", "won_cnt")
    # Each tenant has two rows: one for the funnel and one for the tenant total.
    assert [row for row in report_rows if row[2]] == sorted(
        [(n, CHANGED_AT.date(), 1) for n in TENANTS] * 2
    )


def test_stamp_staged_json(run):
    assert run("stamp_staged_json", "file_id", "id_text") == [
        (n, -n, "3") for n in TENANTS
    ]


def test_sync_leads_incremental(run):
    expected = [(n, "loaded", 3) for n in TENANTS]
    assert run("sync_leads_incremental", "outcome", "rows_stored") == expected


def test_load_leads_csv(run):
    assert run("load_leads_csv", "lead_id") == [(n, 4) for n in TENANTS]


def test_reload_preserves_other_tenants_in_bucket(run):
    expected = [(n, 1, CHANGED_AT) if n % 2 else (n, 2, STORED_AT) for n in TENANTS]
    assert run("reload_tenant_leads", "row_cnt", "max_version") == expected


def test_compact_lead_facts(run):
    assert run("compact_lead_facts", "rows_before", "rows_after") == [
        (n, 2, 1) for n in TENANTS
    ]


def test_sync_complete_extracts(run):
    expected = [(n, "loaded", 3) for n in TENANTS]
    assert run("sync_complete_extracts", "outcome", "rows_stored") == expected


def test_sync_leads_full(run):
    assert run("sync_leads_full", "lead_id") == [(n, 2) for n in TENANTS]


def test_refresh_loss_reasons_preserves_other_tenants_in_bucket(run):
    assert run("refresh_loss_reasons", "loss_reason_id") == [
        (n, 1 + n % 2) for n in TENANTS
    ]
