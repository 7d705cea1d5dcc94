"""End-to-end CLI tests that run jobs in sequence against a persistent warehouse."""

import json

import pytest

from funnelhouse.cli import main
from funnelhouse.operators.csv_checks import LEADS_CSV
from funnelhouse.operators.cursors import lead_state
from funnelhouse.plans.refresh import refresh
from funnelhouse.schemas import LEAD_FACT
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.page_loader import PageLoader
from funnelhouse.streaming.totals import DailySales
from tests.support import lead_model
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_column_by_key,
    read_snapshot,
    collect_rows,
    write_snapshot,
)

NOON = at("2024-02-29 12:00")


@pytest.fixture
def site(spark, tmp_path):
    """Set up a small deployment with two tenants, where 'alpha' has a watermark at noon."""

    class Site:
        data = write_snapshot(
            tmp_path / "data",
            tenants=[
                {"id": 1, "client_slug": "alpha", "is_enabled": True},
                {"id": 2, "client_slug": "beta", "is_enabled": True},
            ],
            integrations=[
                {"id": n, "client_id": n, "account_domain": "a.example"} for n in (1, 2)
            ],
            report_funnels=[
                {"client_id": 1, "pipeline_id": 10, "title": "Мойка", "position": 1}
            ],
            sync_state=[
                {"client_id": 1, "entity": "leads", "watermark_updated_at": NOON}
            ],
            tenant_rules=[{"client_id": 2, "site_marker": "beta.example"}],
        )
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        pages = tmp_path / "pages"
        places = f"--data {data} --warehouse {warehouse.root}"

        def land(self, client_id, page_id, *leads, page_no=1, arrival="first"):
            file = self.pages / f"{arrival}/{client_id}/1/{page_no}-{page_id}.json"
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(json.dumps({"_embedded": {"leads": leads}}, indent=2))

        def sync(self, options=""):
            source_args = f"--pages {self.pages} --at 2024-03-01"
            return run(f"refresh leads {self.places} {source_args} {options}")

        def state(self, client_id):
            state_df = lead_state(self.warehouse.sync_state.read()).where(
                f"client_id = {client_id}"
            )
            return next(iter(collect_rows(state_df)), None)

    assert run(f"init {Site.places}") == 0
    return Site()


def run(command):
    return main(command.split())


def read_lines(directory):
    files = directory.rglob("part-*")
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def make_lead(lead_id, minutes_after_noon, **overrides):
    epoch = int(NOON.timestamp()) + 60 * minutes_after_noon
    return {
        "id": lead_id,
        "pipeline_id": 10,
        "created_at": epoch,
        "updated_at": epoch,
        **overrides,
    }


def test_sync_one_tenant_then_report(site, tmp_path, capsys):
    won_lead = make_lead(
        3,
        5,
        name="Сделка #3",
        status_id=142,
        price=2500,
        closed_at=int(NOON.timestamp()),
    )
    site.land(1, 1, make_lead(1, -11), make_lead(2, -10), won_lead)
    site.land(2, 2, make_lead(1, 0))
    assert site.sync("--tenant alpha") == 0
    assert collect_column_by_key(
        site.warehouse.lead_facts.read(), "lead_id", "client_id"
    ) == {2: 1, 3: 1}
    assert site.state(1)["watermark_updated_at"] == at("2024-02-29 12:05")
    assert site.state(2) is None

    output_dir = tmp_path / "reports"
    assert (
        run(
            f"report {site.places} --out {output_dir} --tenant alpha --at 2024-03-01 --text-files"
        )
        == 0
    )
    (file,) = output_dir.glob("text/client_id=1/day=2024-02-29/*.txt")
    report = file.read_text(encoding="utf-8")
    assert report.startswith(
        "📊 Отчёт за 29.02\n\n📌 Мойка\n\nОбращения:\n• оффлайн — 1\n"
    )
    assert "✅ Успешно: 1 сделок, выручка 2 500 ₽" in report
    assert capsys.readouterr().out.endswith(report)


def test_failed_tenant_keeps_watermark_and_does_not_block_others(site, tmp_path):
    site.land(1, 1, make_lead(1, 1), make_lead(2, 2, client_id=2))
    site.land(2, 2, make_lead(7, 0))
    assert site.sync(f"--findings {tmp_path}/findings") == 1
    assert collect_column_by_key(
        site.warehouse.lead_facts.read(), "lead_id", "client_id"
    ) == {7: 2}
    assert site.state(1)["watermark_updated_at"] == NOON
    assert "another tenant" in site.state(1)["last_error"]
    assert any(
        "leads_failed" in file.read_text() for file in tmp_path.glob("findings/*.json")
    )


def test_zero_byte_page_fails_tenant_sync_and_is_quarantined_by_stream(spark, site):
    site.land(1, 1, make_lead(1, 1))
    (site.pages / "first/1/1/2-2.json").touch()
    site.land(1, 3, make_lead(3, 3), page_no=3)
    assert site.sync("--tenant alpha") == 1
    assert site.state(1)["watermark_updated_at"] == NOON
    assert site.state(1)["last_error"] == "broken pages: 1 of 3"

    assert run(f"announce {site.pages} first") == 0
    assert run(f"stream pages {site.places} --pages {site.pages}") == 0
    loader = PageLoader(spark, site.warehouse.root, Snapshot(spark, site.data))
    assert loader.refused_pages().collect() == [(2, 1, "broken")]


def test_pagination_gap_rejects_only_affected_tenant(site, tmp_path):
    site.land(1, 1, make_lead(1, 1), page_no=2)
    for page_id in (2, 3):
        site.land(2, page_id, make_lead(7, 0, name="from Beta.example"))
    options = f"--pages {site.pages} --tenant-rules --findings {tmp_path}/findings"
    assert run(f"sync-complete {site.places} {options}") == 1
    assert [row.source for row in site.warehouse.lead_facts.read().collect()] == [
        "заявка с сайта"
    ]
    assert site.state(1)["watermark_updated_at"] == NOON
    assert any(
        "pages missing or broken: 1" in line
        for line in read_lines(tmp_path / "findings")
    )


def test_failed_write_is_recorded_without_advancing_watermark(site, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage failure made up for the test")

    site.land(1, 1, make_lead(1, 1))
    monkeypatch.setattr(FactLog, "load", raise_storage_error)
    with pytest.raises(OSError):
        site.sync()
    assert site.state(1)["watermark_updated_at"] == NOON
    assert "storage failure" in site.state(1)["last_error"]


@pytest.mark.parametrize(
    "options",
    [
        "",
        "leads --overlap-minutes -1",
        "leads --overlap-minutes 1.5",
        "all --tenant gamma",
    ],
)
def test_invalid_arguments_write_nothing(spark, awkward, tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        run(f"refresh --data {awkward} --warehouse {tmp_path} {options}")
    assert exc_info.value.code == 2 and not any(tmp_path.iterdir())


def test_dimension_refresh_is_idempotent(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    run(f"refresh dims --data {awkward} --warehouse {tmp_path}")
    first_run_rows = collect_rows(warehouse.status_dim.read())
    run(f"refresh dims --data {awkward} --warehouse {tmp_path}")
    assert first_run_rows and warehouse.lead_facts.read().isEmpty()
    assert_same_rows(warehouse.status_dim.read(), first_run_rows)


def test_loading_flat_export_matches_building_facts_directly(spark, awkward, tmp_path):
    assert run(f"export flat-leads --data {awkward} --out {tmp_path}/csv") == 0
    load_args = f"{tmp_path}/csv/tenant=2 --data {awkward} --table {tmp_path}/facts --at 2024-03-01"
    assert run(f"load-csv leads studio_3 {load_args}") == 1
    assert run(f"load-csv leads studio_2 {load_args} --dry-run") == 0
    assert not (tmp_path / "facts").exists()
    assert run(f"load-csv leads studio_2 {load_args}") == 0
    expected_facts = [
        row
        for row in lead_model.build_feed_facts(read_snapshot(awkward))
        if row["client_id"] == 2
    ]
    assert_same_rows(
        FactLog(spark, f"{tmp_path}/facts").read().select(*LEAD_FACT), expected_facts
    )


def test_dimension_csv_loads_valid_file_and_rejects_invalid_files(site, tmp_path):
    header = "sort;client_id;client_slug;loss_reason_id;loss_reason_name;created_at;updated_at\r\n"
    file = tmp_path / "reasons.csv"
    table = site.warehouse.loss_reason_dim

    def load_csv(content):
        file.write_bytes(content.encode("utf-8-sig") if content else b"")
        return run(
            f"load-csv reasons alpha {file} --data {site.data} --table {table.path}"
        )

    assert load_csv(header + ';;;7;"a;""b""";5.1.2024 8:07\r\n\r\n') == 0
    assert [
        load_csv(invalid_csv) for invalid_csv in (header + ";;;7.0;x;;\r\n", header, "")
    ] == [1, 1, 1]
    assert [tuple(row.values()) for row in collect_rows(table.read())] == [
        (1, "alpha", 7, 'a;"b"', at("2024-01-05 08:07"), None, 0)
    ]


def test_each_lead_csv_in_directory_is_parsed_with_its_own_header(site, tmp_path):
    input_dir = tmp_path / "hand made"
    table = site.warehouse.lead_facts
    input_dir.mkdir()
    wide_header = [*(f"extra_{n}" for n in range(70)), *reversed(LEADS_CSV.required)]
    for lead_id, header in enumerate([LEADS_CSV.required, wide_header, ["id"]], 1):
        cells = [
            {"id": str(lead_id), "name": f"lead {lead_id}"}.get(name, "")
            for name in header
        ]
        (input_dir / f"{lead_id}.csv").write_text(
            f"{';'.join(header)}\n{';'.join(cells)}\n"
        )
    (input_dir / "empty.csv").touch()
    path_args = (
        f"--data {site.data} --table {table.path} --findings {tmp_path}/findings"
    )
    assert main(["load-csv", "leads", "alpha", str(input_dir), *path_args.split()]) == 1
    assert collect_column_by_key(table.read(), "lead_id", "name") == {
        1: "lead 1",
        2: "lead 2",
    }
    verdicts = sorted(
        json.loads(line)["verdict"] for line in read_lines(tmp_path / "findings")
    )
    assert verdicts == ["empty_file", "missing_columns", "ok", "ok"]


def test_adding_tenant_fields_preserves_values_and_output_can_be_reconverted(
    spark, site, tmp_path
):
    json_fields = f'"id": 12.0, "big": {10**42 + 1}, "far": 1e400, "in": {{"client_id": [1.50, null]}}'
    source = tmp_path / "leads.json"
    source.write_text(
        f'{{"leads": [5, {{{json_fields},\n"client_id": null}}]}}', encoding="utf-8-sig"
    )

    def convert(output_format, slug, input_path, output_name):
        path_args = f"--data {site.data} --out {tmp_path}/{output_name}"
        return run(
            f"convert-json {output_format} {slug} {input_path} {path_args}"
        ), read_lines(tmp_path / output_name)

    status, [line] = convert("stamped", "alpha", source, "once")
    assert (
        status == 0
        and f'[{{"client_id":1,"client_slug":"alpha",{json_fields}}}]' in line
    )
    assert convert("stamped", "alpha", tmp_path / "once", "twice") == (0, [line])
    status, [_, row] = convert("flat", "alpha", tmp_path / "twice/tenant=1", "flat")
    assert status == 0 and row.startswith("1;alpha;12;")

    source.write_text(line)
    assert convert("stamped", "beta", source, "mixed") == (1, [])


def test_inspect_json_writes_every_profile(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for count in range(60):
        (tmp_path / f"in/{count}.json").write_text(
            json.dumps([{}] * count) if count else ""
        )
    assert run(f"inspect-json {tmp_path}/in --findings {tmp_path}/out") == 0
    counts = [json.loads(line)["record_cnt"] for line in read_lines(tmp_path / "out")]
    assert sorted(counts) == list(range(60))


def test_inspect_json_fields_reports_type_drift(spark, tmp_path, capsys):
    (tmp_path / "leads.json").write_text('[{"price": 1}, {"price": 2}, {"price": "3"}]')
    assert run(f"inspect-json {tmp_path} --fields") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|price|number|true|2|1|" in stdout and "|price|string|true|1|1|" in stdout


def test_export_pages_filters_by_tenant_and_start_time(site, tmp_path):
    site.land(
        1, 1, make_lead(1, -1), make_lead(2, 0, _embedded={"tags": [{"name": "vip"}]})
    )
    site.land(2, 2, make_lead(3, 0))
    command = (
        f"export pages --data {site.data} --pages {site.pages} --out {tmp_path}/out"
    )
    assert run(f"{command} --tenant alpha --since 2024-02-29T17:00+05:00") == 0
    [[record]] = (json.loads(line)["records"] for line in read_lines(tmp_path / "out"))
    assert (record["id"], record["_embedded"]) == (2, {"tags": [{"name": "vip"}]})


def test_queries_and_streams_read_live_tables(spark, site, tmp_path):
    site.land(
        1, 1, make_lead(1, 0, status_id=142, price=900, closed_at=int(NOON.timestamp()))
    )
    shared_dir_args = f"--data {site.data} --warehouse {site.data}"
    assert (
        run(f"refresh leads {shared_dir_args} --pages {site.pages} --tenant alpha") == 0
    )

    command = f"query leads_of_local_day --data {site.data} --at 2024-03-01 --out {tmp_path}/out"
    assert run(command) == 0
    assert collect_column_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "basis", "lead_id"
    ) == {
        "created": 1,
        "closed": 1,
    }
    assert run(f"stream daily-sales {shared_dir_args}") == 0
    assert collect_column_by_key(
        DailySales(spark, site.data).read(), "day", "won_sum"
    ) == {NOON.date(): 900}


def test_page_stream_loads_old_leads_from_late_arriving_tenant(site):
    command = f"stream pages {site.places} --pages {site.pages}"
    site.land(1, 1, make_lead(1, 0))
    assert run(f"announce {site.pages} first") == run(command) == 0
    site.land(2, 2, make_lead(5, -60 * 24 * 40), arrival="late")
    assert run(f"announce {site.pages} late") == run(command) == 0
    facts_df = site.warehouse.lead_facts.read()
    assert sorted(map(tuple, facts_df["client_id", "lead_id"].collect())) == [
        (1, 1),
        (2, 5),
    ]


@pytest.mark.parametrize(
    ("command", "status"),
    [
        ("publish mart {places} --out {out}", 0),
        ("publish history {places} --out {out}", 0),
        ("compact --warehouse {warehouse} --out {out}", 0),
        ("reload {places} --tenant studio_2 --findings {out}", 0),
        ("query sync_bounds --data {data} --out {out}", 0),
        ("stream sync-state --data {data} --warehouse {out}", 0),
        ("export pages --data {data} --out {out}", 1),
        ("export quarantine --data {data} --out {out}", 1),
        ("export reasons --data {data} --out {out}", 1),
    ],
)
def test_other_commands_write_their_output(spark, awkward, tmp_path, command, status):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "out"
    path_args = f"--data {awkward} --warehouse {warehouse_dir}"
    Warehouse(spark, str(warehouse_dir)).seed(
        {"lead_facts": Snapshot(spark, awkward)["lead_facts"]}
    )
    assert (
        run(
            command.format(
                places=path_args, data=awkward, warehouse=warehouse_dir, out=output_dir
            )
        )
        == status
    )
    assert any(file.stat().st_size for file in output_dir.rglob("part-*"))
