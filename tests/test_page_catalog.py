"""Tests for syncing from a landing zone, which lists each delivery once and only to read a page.

Files are deliberately corrupted or misplaced to reveal which ones are listed and opened.
"""

import os

import pytest

from funnelhouse.cli import main
from funnelhouse.sources.warehouse import Warehouse
from tests.support.landed import land, make_two_tenant_snapshot
from tests.support.lead_model import LOAD_TIME


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def announce(landing_dir, delivery_path, mtime_offset=0):
    notice_file = (
        landing_dir / f"notices/{delivery_path.replace('/', '-')}-{mtime_offset}.txt"
    )
    notice_file.parent.mkdir(exist_ok=True)
    notice_file.write_text(delivery_path)
    os.utime(notice_file, (0, 1_700_000_000 + mtime_offset))
    return notice_file


def test_syncs_complete_extracts_from_landing_zone(spark, root, warehouse, tmp_path):
    make_two_tenant_snapshot(spark, tmp_path / "data")
    command = [
        "sync-complete",
        "--data",
        str(tmp_path / "data"),
        "--warehouse",
        warehouse.root,
    ]
    land(root / "monday", 1, 1, 1, 2)
    land(root / "monday", 2, 2, 3)
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--landing", str(root)])
    announce(root, "monday")
    assert main([*command, "--landing", str(root)]) == 1
    assert sorted(warehouse.lead_facts.read()["client_id", "lead_id"].collect()) == [
        (1, 1),
        (1, 2),
    ]
