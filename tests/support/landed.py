"""Helpers for writing synthetic landing page files for two tenants."""

import json

from funnelhouse.sources.snapshot import Snapshot
from tests.support.tables import at, write_snapshot


def make_two_tenant_snapshot(spark, folder):
    """Create a snapshot in which tenants 1 and 2 are registered and loadable."""
    tenants = [
        {"id": n, "client_slug": f"shop_{n}", "is_enabled": True} for n in (1, 2)
    ]
    integrations = [
        {"id": n, "client_id": n, "account_domain": "a.example"} for n in (1, 2)
    ]
    return Snapshot(
        spark, write_snapshot(folder, tenants=tenants, integrations=integrations)
    )


def land(folder, client_id, page_id, *days):
    """Write a page file with one lead updated on each of the given days of February 2024."""
    leads = [
        {"id": day, "updated_at": int(at(f"2024-02-{day:02}").timestamp())}
        for day in days
    ]
    path = folder / f"{client_id}/1/{page_id}-{page_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"_embedded": {"leads": leads}}))
    return path


def corrupt_checksum(path):
    """Write an invalid checksum so that reading the file fails but listing it still succeeds."""
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4096))
