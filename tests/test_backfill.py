"""Test that a backfill appends exactly the versions skipped by sync cursors. Data is synthetic."""

import json

from funnelhouse.cli import main
from funnelhouse.operators.versions import current_leads
from funnelhouse.plans.backfill import backfill_leads
from funnelhouse.sources.landing import LandingZone
from funnelhouse.sources.warehouse import Warehouse
from tests.support.landed import land, corrupt_checksum, make_two_tenant_snapshot
from tests.support.lead_model import LOAD_TIME
from tests.support.tables import at


def make_lead(lead_id, day, **fields):
    return {
        "id": lead_id,
        "updated_at": int(at(f"2024-02-{day:02}").timestamp()),
        **fields,
    }


def land_leads(folder, client_id, page_id, *leads):
    land(folder, client_id, page_id).write_text(
        json.dumps({"_embedded": {"leads": leads}})
    )


def test_backfill_with_since_does_not_read_older_pages(spark, tmp_path):
    make_two_tenant_snapshot(spark, tmp_path / "data")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_root = tmp_path / "landing"
    common_args = [
        "--data",
        f"{tmp_path}/data",
        "--warehouse",
        warehouse.root,
        "--landing",
        str(landing_root),
    ]
    old_page = land(landing_root / "first", 1, 1, 1)
    land(landing_root / "first", 1, 2, 20)
    LandingZone(spark, str(landing_root)).announce("first")
    assert main(["refresh", "leads", *common_args, "--tenant", "shop_1"]) == 0

    corrupt_checksum(old_page)
    land(landing_root / "late", 1, 3, 9, 10)
    LandingZone(spark, str(landing_root)).announce("late")
    assert main(["backfill", *common_args, "--since", "2024-02-10T00:00:00Z"]) == 0
    assert sorted(row.lead_id for row in warehouse.lead_facts.read().collect()) == [
        1,
        10,
        20,
    ]
