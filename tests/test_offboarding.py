"""Check that the archive and successor snapshot together equal the input, despite interruptions."""

from collections import Counter
from pathlib import Path

import pytest

from funnelhouse.cli import main
from funnelhouse.plans.offboarding import TENANT_DATA_TABLES, Offboarding
from funnelhouse.schemas import TABLES
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.warehouse import Warehouse
from tests.support.tables import collect_rows, write_snapshot


def collect_row_multiset(df, table_name):
    return Counter(map(repr, collect_rows(df.select(*TABLES[table_name]))))


def set_up_tenants(spark, directory, *bodies):
    """Create three tenants, each with one page per body. Only the first tenant is disabled."""
    enabled_by_id = {1: False, 2: True, 3: None}
    write_snapshot(
        directory,
        tenants=[
            {"id": n, "client_slug": f"shop_{n}", "is_enabled": enabled_by_id[n]}
            for n in enabled_by_id
        ],
        integrations=[
            {"id": n, "client_id": n, "account_domain": "a.example"}
            for n in enabled_by_id
        ],
        sync_state=[{"client_id": n, "entity": "leads"} for n in enabled_by_id],
        lead_pages=[
            {"client_id": n, "body": body} for n in enabled_by_id for body in bodies
        ],
    )
    return Snapshot(spark, str(directory)).present()


def test_restart_after_archiving_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path
):
    tables = Snapshot(spark, awkward).present()
    Offboarding(tables, str(tmp_path / "archive")).write_archive()
    job = Offboarding(tables, str(tmp_path / "archive"))
    assert not job.run(str(tmp_path / "next")).where("rows_archived > 0").isEmpty()
    successor = Snapshot(spark, str(tmp_path / "next")).present()
    assert successor.keys() == tables.keys()
    for name in TENANT_DATA_TABLES:
        archived = collect_row_multiset(job.archived(name).read(), name)
        retained = collect_row_multiset(successor[name], name)
        assert archived + retained == collect_row_multiset(tables[name], name)


def test_drop_requires_complete_archive_and_rerun_archives_late_rows(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    successor_dir = str(tmp_path / "next")
    Offboarding(
        set_up_tenants(spark, tmp_path / "before", "old", "twice"), archive_dir
    ).write_archive()
    job = Offboarding(
        set_up_tenants(spark, tmp_path / "after", "twice", "twice", "late"), archive_dir
    )
    with pytest.raises(ValueError, match="lead_pages lacks 2 rows of tenant 1"):
        job.write_successor(successor_dir)
    assert not Path(successor_dir).exists()
    job.write_archive()
    bodies = [page.body for page in job.archived("lead_pages").read(1).collect()]
    assert sorted(bodies) == ["late", "old", "twice", "twice"]


def test_cli_offboards_single_tenant(spark, tmp_path, capsys):
    tables = set_up_tenants(spark, tmp_path / "data", "page")
    Warehouse(spark, str(tmp_path / "live")).seed({"sync_state": tables["sync_state"]})
    dir_options = {
        "data": "data",
        "warehouse": "live",
        "archive": "archive",
        "out": "next",
    }
    command = [
        "offboard",
        *(f"--{option}={tmp_path / name}" for option, name in dir_options.items()),
    ]
    assert main([*command, "--tenant=shop_2"]) == 0
    with pytest.raises(SystemExit):
        main([*command, "--tenant=shop_3"])
    assert "choose a new folder" in capsys.readouterr().err
    for name in ("lead_pages", "sync_state"):
        retained = Snapshot(spark, str(tmp_path / "next"))[name].collect()
        assert sorted(row.client_id for row in retained) == [1, 3]
