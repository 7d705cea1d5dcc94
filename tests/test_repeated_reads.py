"""Check how often loads scan their input, and that fewer scans do not change validation results."""

import json
from pathlib import Path

import pytest

from funnelhouse.distributed.folders import SCRATCH_DIR_CONF
from funnelhouse.distributed.tenant_buckets import MAX_TENANT_FOLDERS_CONF
from funnelhouse.plans import exports
from funnelhouse.queries.rehearsal import LOAD_TIME
from funnelhouse.schemas import FACT_LOG, LEAD_PAGES, to_ddl
from funnelhouse.sources.csv_files import read_csv_location
from funnelhouse.sources.json_files import read_json_export
from funnelhouse.sources.tables import FactLog
from funnelhouse.streaming.page_loader import PageLoader
from tests.support.landed import make_two_tenant_snapshot
from tests.support.tables import assert_same_rows, create_dataframe

DELIVERY_SCHEMA = """delivery string, origin bigint, ordinal bigint, client_id bigint,
    client_slug string, is_invalid boolean, record string"""


def track_row_reads(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def stored_reads(monkeypatch):
    """Track the rows read from each DataFrame an export materializes, in materialization order."""
    original_materialize = exports.materialize
    accumulators = []

    def materialize_and_track(df):
        tracked_df, rows_read = track_row_reads(original_materialize(df))
        accumulators.append(rows_read)
        return tracked_df

    monkeypatch.setattr(exports, "materialize", materialize_and_track)
    return accumulators


def assert_rows_match_tuples(df, expected):
    assert_same_rows(df, [dict(zip(df.columns, row)) for row in expected])


def make_page(client_id, page_id, *leads):
    body = json.dumps({"_embedded": {"leads": leads}})
    return {"client_id": client_id, "page_id": page_id, "body": body}


def get_partition_columns(directory):
    return {path.name.partition("=")[0] for path in directory.glob("*=*")}


@pytest.mark.parametrize(("limit", "kind"), [(3, "client_id"), (2, "tenant_bucket")])
def test_fact_log_append_reads_input_twice(spark, tmp_path, configure, limit, kind):
    configure({MAX_TENANT_FOLDERS_CONF: str(limit)})
    pairs = [(1, 4), (1, 4), (2, None), (None, 9)]
    facts_df = create_dataframe(
        spark,
        [{"client_id": client_id, "load_seq": n} for client_id, n in pairs],
        FACT_LOG,
    )
    fact_log = FactLog(spark, str(tmp_path))
    fact_log.append(facts_df.limit(0))
    assert fact_log.next_load_seq() == 1

    facts_df, rows_read = track_row_reads(facts_df)
    fact_log.append(facts_df)
    assert (fact_log.next_load_seq(), get_partition_columns(tmp_path)) == (10, {kind})
    assert_rows_match_tuples(fact_log.read().select("client_id", "load_seq"), pairs)
    assert rows_read.value == 2 * len(pairs)


def test_exported_leads_are_read_twice(spark, tmp_path, configure, stored_reads):
    configure({MAX_TENANT_FOLDERS_CONF: "3"})
    # Synthetic data: a truncated page delivered twice, and pages with a null body or tenant.
    malformed_pages = [make_page(2, 5) | {"body": "{"}] * 2 + [
        make_page(None, 6) | {"body": None}
    ]
    valid_pages = [
        make_page(1, 1, None, {"id": 1}),
        make_page(2, 2, {"id": 2}),
        make_page(3, 3),
        make_page(None, 4, {}),
    ]
    context_df = spark.createDataFrame(
        [(1, "shop")], "client_id bigint, client_slug string"
    )
    pages_df = create_dataframe(spark, valid_pages + malformed_pages, LEAD_PAGES)
    output_dir = tmp_path / "exported"

    rejected_df = exports.export_lead_pages(
        pages_df,
        context_df,
        str(output_dir),
        unbroken_tenants_only=True,
        may_share=True,
    )
    assert_rows_match_tuples(
        rejected_df["client_id", "page_id"], [(2, 5), (2, 5), (None, 6)]
    )
    assert_rows_match_tuples(
        read_json_export(spark, str(output_dir))["origin", "ordinal"], [(1, 2), (4, 1)]
    )
    assert get_partition_columns(output_dir) == {"tenant_bucket"}
    assert stored_reads[0].value == 2 * 8


@pytest.mark.parametrize("step", ["stamp", "flatten"])
def test_delivered_records_are_read_twice(
    spark, tmp_path, configure, stored_reads, step
):
    configure({MAX_TENANT_FOLDERS_CONF: "2"})
    rows = [
        ("one name", 1, 1, 1, "a", False, '{"id": 1}'),
        ("one name", 1, 1, 2, "b", False, '{"id": 1}'),
        ("mixed", 2, 1, 1, "a", False, '{"id": 2}'),
        ("mixed", 2, 2, 1, "a", False, '{"id": 2, "client_id": 2}'),
        ("empty", 3, None, 1, "a", False, None),
        ("invalid", 4, None, 1, "a", True, None),
        ("nobody's", 5, 1, None, None, False, '{"id": 5}'),
        (None, 6, 1, 1, "a", False, '{"id": 6}'),
    ]
    deliveries_df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    output_dir = tmp_path / step
    if step == "stamp":
        validation_df = exports.export_stamped_json(deliveries_df, str(output_dir))
        exported_df = read_json_export(spark, str(output_dir))["origin", "client_slug"]
    else:
        validation_df = exports.export_flattened_json(
            deliveries_df, str(output_dir), may_share=True
        )
        csv_df = spark.read.csv(str(output_dir), sep=";", header=True)
        exported_df = csv_df.selectExpr("bigint(id)", "client_slug")

    assert validation_df.columns == ["delivery", "record_cnt", "foreign_cnt", "verdict"]
    rejected = [
        ("invalid", None, None, "invalid_json"),
        ("nobody's", None, None, "unknown_tenant"),
    ]
    accepted = [("one name", 2, 0, "ok"), ("empty", 0, 0, "ok"), (None, 1, 0, "ok")]
    assert_rows_match_tuples(
        validation_df, [("mixed", 2, 1, "mixed_tenant"), *rejected, *accepted]
    )
    assert_rows_match_tuples(exported_df, [(1, "a"), (1, "b"), (6, "a")])
    assert get_partition_columns(output_dir) == {"tenant_bucket"}
    assert stored_reads[0].value == 2 * len(rows)


def test_shared_csv_headers_are_read_in_one_scan(spark, tmp_path, capsys):
    bucket_dir = tmp_path / "tenant_bucket=0of1"
    bucket_dir.mkdir()
    # Synthetic data: duplicate rows, a row with no tenant, a header-only file and an empty file.
    (bucket_dir / "rows.csv").write_text("client_id;id\n1;7\n1;7\n2;8\njunk;9\n")
    (bucket_dir / "header.csv").write_text("id\n")
    (bucket_dir / "empty.csv").write_text("")
    metadata = {"kind": "leads_csv", "slug": None, "staged_at": LOAD_TIME}
    lines_df = read_csv_location(spark, str(tmp_path), ["client_id", "id"], **metadata)

    header_rows = [
        (client_id, 0, "client_id;id", "", False) for client_id in (1, 2, None)
    ]
    header_rows += [(None, 0, "id", "", False), (None, 0, "", "", True)]
    lead_keys = [(1, "7"), (1, "7"), (2, "8"), (None, "9")]
    data_rows = [
        (client_id, n, None, lead_id, False)
        for n, (client_id, lead_id) in enumerate(lead_keys, start=1)
    ]
    actual_df = lines_df.selectExpr(
        "owner_id", "row_no", "array_join(header, ';')", "id", "is_empty"
    )
    assert_rows_match_tuples(actual_df, header_rows + data_rows)
    lines_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_stream_computes_rejected_pages_once_per_batch(spark, tmp_path, monkeypatch):
    loader = PageLoader(
        spark,
        f"{tmp_path}/job",
        make_two_tenant_snapshot(spark, tmp_path / "data"),
        LOAD_TIME,
    )
    original_load, cache_scans = FactLog.load, []

    def count_scans_and_load(fact_log, facts_df, arrival):
        leaves = facts_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        node_names = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        cache_scans.append(node_names.count("InMemoryRelation"))
        original_load(fact_log, facts_df, arrival)

    monkeypatch.setattr(FactLog, "load", count_scans_and_load)
    # Synthetic data: duplicate page ids, tenant mismatches, and pages with a null id, body or tenant.
    pages = [make_page(1, 1, {"id": 1}, {"id": 0})] * 2 + [
        make_page(None, 4, {"id": 6})
    ]
    pages += [make_page(1, 2, {"id": 2}), make_page(1, 2) | {"body": None}]
    pages += [
        make_page(2, 3, {"id": 3}, {"id": 4, "client_id": 1}),
        make_page(2, None, {"id": 5}),
    ]
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONF))
    existing_paths = set(scratch_dir.iterdir())
    for batch in pages, []:
        create_dataframe(spark, batch, LEAD_PAGES).write.mode("append").parquet(
            f"{tmp_path}/pages"
        )
        loader.catch_up(
            spark.readStream.schema(to_ddl(LEAD_PAGES)).parquet(f"{tmp_path}/pages")
        )

    assert_rows_match_tuples(
        loader.log.read()["page_id", "lead_id"], [(1, 1), (1, 1), (None, 5)]
    )
    assert_rows_match_tuples(
        loader.refused_pages(), [(2, 1, "broken"), (3, 2, "foreign_stamp")]
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) <= 1
    assert cache_scans == [1, 1]
