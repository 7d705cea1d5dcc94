"""Pure-Python reference model that computes the expected API load results per tenant."""

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from funnelhouse.queries.sql import load_statements
from funnelhouse.schemas import LEAD_KEY, LEAD_SCALARS, MONEY_TYPE
from tests.support.lead_model import (
    LOAD_TIME,
    fact,
    has_id,
    get_latest_by_key,
    epoch_to_datetime,
    format_timestamp,
)
from tests.support.tables import group_rows, read_snapshot, run_sql

INVALID = object()
FLAGS = ["is_final", "is_won", "is_lost"]


class JsonFloatLiteral(float):
    """A JSON number with a decimal point or exponent whose `str()` is the original literal."""

    def __init__(self, text):
        self.text = text

    def __str__(self):
        return self.text


def parse_json(body):
    try:
        return json.loads(body, parse_float=JsonFloatLiteral)
    except (TypeError, ValueError):
        return INVALID


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value, *keys):
    nested_value = get_nested(value, *keys)
    return nested_value if isinstance(nested_value, list) else []


def parse_integer(text, bits=64, suffix=""):
    match = re.fullmatch(rf"([+-]?[0-9]+)({suffix})?", text.strip())
    return (
        int(match[1]) if match and -(2**bits) <= 2 * int(match[1]) < 2**bits else None
    )


def parse_number(text, data_type):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    value = Decimal(text.strip())
    if data_type == MONEY_TYPE:
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if value.copy_abs() < 10**16
            else None
        )
    if data_type == "double":
        return float(value) if math.isfinite(float(value)) else None
    if value.copy_abs() >= 2**63 or (data_type == "whole" and value != int(value)):
        return None
    return int(value)


def parse_flag(text):
    return int(text.strip().lower() in ("1", "true", "yes", "y"))


def has_tenant_mismatch(record, client_id, slug):
    record_client_id = record.get("client_id")
    is_id_valid = record_client_id is None or (
        type(record_client_id) in (int, JsonFloatLiteral)
        and record_client_id == client_id
    )
    return not is_id_valid or record.get("client_slug") not in (None, slug)


def _cast_to_schema(value, schema):
    """Cast a JSON value to a schema: a type name, a one-element list (array) or a dict (struct)."""
    if isinstance(schema, dict):
        is_object = isinstance(value, dict)
        return (
            {
                k: _cast_to_schema(value.get(k), field_schema)
                for k, field_schema in schema.items()
            }
            if is_object
            else None
        )
    if isinstance(schema, list):
        return (
            [_cast_to_schema(item, schema[0]) for item in value]
            if isinstance(value, list)
            else None
        )
    if value is None or isinstance(value, (list, dict)):
        return None
    if schema in ("string", "boolean"):
        return value if isinstance(value, str if schema == "string" else bool) else None
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if schema == "scalar":
        return text
    return parse_number(text, "whole" if schema == "bigint" else schema)


_LEAD_SCHEMA = LEAD_SCALARS | {
    "name": "scalar",
    "custom_fields_values": [
        {
            "field_code": "string",
            "field_name": "scalar",
            "values": [{"value": "scalar"}],
        }
    ],
    "_embedded": {"tags": [{"name": "scalar"}]},
}


def cast_raw_lead(landed):
    return _cast_to_schema(landed, _LEAD_SCHEMA)


def is_broken(page):
    return not isinstance(parse_json(page["body"]), dict)


def parse_page_leads(page):
    """Return a page's typed leads, each with its position and its raw JSON object (`landed`)."""
    return [
        cast_raw_lead(landed)
        | {"page_id": page["page_id"], "client_id": page["client_id"]}
        | {"ordinal": ordinal, "landed": landed}
        for ordinal, landed in enumerate(
            items(parse_json(page["body"]), "_embedded", "leads"), 1
        )
        if isinstance(landed, dict)
    ]


def run_named_query(folder, query_name):
    """Run the named query's SQL statement and return its rows."""
    return run_sql(folder, load_statements()[query_name]).to_pylist()


def get_loadable_slugs(folder):
    tenants = run_named_query(folder, "tenant_context")
    return {
        tenant["client_id"]: tenant["client_slug"]
        for tenant in tenants
        if tenant["loadable"]
    }


def simulate_sync(folder, full=False, landed=None, run_at=LOAD_TIME):
    """Return the sync outcome, new `facts` and resulting state for each loadable tenant."""
    slugs = get_loadable_slugs(folder)
    landed = read_snapshot(folder)["lead_pages"] if landed is None else landed
    pages_by_tenant = group_rows(
        sorted(landed, key=lambda page: page["page_id"]), "client_id"
    )
    results = {}
    for bound in run_named_query(folder, "sync_bounds"):
        client_id, since = bound["client_id"], None if full else bound["since"]
        tenant_pages = pages_by_tenant.get((client_id,), [])
        batch = [
            lead | {"client_slug": slugs[client_id]}
            for page in tenant_pages
            for lead in parse_page_leads(page)
            if not since
            or (
                (updated_at := epoch_to_datetime(lead["updated_at"]))
                and since <= updated_at <= run_at
            )
        ]
        failed = (
            any(map(is_broken, tenant_pages))
            or any(
                has_tenant_mismatch(lead["landed"], client_id, slugs[client_id])
                for lead in batch
            )
            or not (batch or since)
        )
        max_updated_at = max(
            filter(None, (epoch_to_datetime(lead["updated_at"]) for lead in batch)),
            default=None,
        )
        state = get_stored_state(folder, client_id)
        if failed:
            state |= {"has_error": True}
        elif max_updated_at or not batch:
            state |= {"has_error": False, "last_success_at": run_at}
            state["watermark_updated_at"] = (
                max_updated_at or state["watermark_updated_at"]
            )
        results[client_id] = state | {
            "mode": "incremental" if since else "full",
            "outcome": "failed" if failed else "loaded" if batch else "empty",
            "facts": [] if failed else [fact(lead) for lead in batch if has_id(lead)],
        }
    return results


def simulate_streaming_load(folder):
    """Return the current leads after a page-by-page load that skips only the invalid pages."""
    slugs, facts = get_loadable_slugs(folder), []
    for page in read_snapshot(folder)["lead_pages"]:
        client_id, leads = page["client_id"], parse_page_leads(page)
        slug = slugs.get(client_id)
        if slug is None or any(
            has_tenant_mismatch(lead["landed"], client_id, slug) for lead in leads
        ):
            continue
        facts += [fact(lead | {"client_slug": slug}) for lead in leads if has_id(lead)]
    return list(
        get_latest_by_key(facts, LEAD_KEY, "version", "page_id", "ordinal").values()
    )


def get_stored_state(folder, client_id):
    states = group_rows(read_snapshot(folder)["sync_state"], "client_id", "entity")
    row = states.get((client_id, "leads"), [{}])[0]
    timestamps = {
        name: row.get(name) for name in ("watermark_updated_at", "last_success_at")
    }
    return timestamps | {
        "client_id": client_id,
        "has_error": row.get("last_error") is not None,
    }


def get_current_leads_after_append(folder, new_facts):
    """Return the latest version of each lead after appending `new_facts` in the given order."""
    existing_facts = sorted(
        read_snapshot(folder)["lead_facts"], key=lambda row: row["load_seq"]
    )
    return list(
        get_latest_by_key(existing_facts + new_facts, LEAD_KEY, "version").values()
    )


def _format_cell(value):
    return "" if value is None else str(value)


def _extract_status_rows(response):
    return [
        {
            "pipeline_id": _format_cell(get_nested(funnel, "id")),
            "pipeline_name": _format_cell(get_nested(funnel, "name")),
        }
        | {
            "status_id": _format_cell(get_nested(status, "id")),
            "status_name": _format_cell(get_nested(status, "name")),
        }
        | {name: _format_cell(get_nested(status, name)) for name in ["sort", *FLAGS]}
        | {
            "updated_at": format_timestamp(response["fetched_at"]),
            "fetched_at": response["fetched_at"],
        }
        for funnel in items(parse_json(response["body"]), "_embedded", "pipelines")
        for status in items(funnel, "_embedded", "statuses")
    ]


def _extract_reason_rows(response):
    rows = []
    for reason in items(parse_json(response["body"]), "_embedded", "loss_reasons"):
        row = {
            f"loss_reason_{name}": _format_cell(get_nested(reason, name))
            for name in ("id", "name")
        }
        for name in ("created_at", "updated_at"):
            epoch = _format_cell(get_nested(reason, name))
            row[name] = format_timestamp(
                epoch_to_datetime(parse_integer(epoch, suffix="[.,][0-9]*"))
            )
            if epoch and not row[name]:
                return []
        rows.append(row | {"sort": _format_cell(get_nested(reason, "sort"))})
    return rows


def export_dictionary_rows(folder, kind):
    """Flatten each loadable tenant's latest response of the given kind into rows of strings."""
    responses = [
        row for row in read_snapshot(folder)["dictionary_pages"] if row["kind"] == kind
    ]
    latest_responses = get_latest_by_key(
        responses, ["client_id"], "fetched_at", "response_id"
    )
    flatten = _extract_status_rows if kind == "statuses" else _extract_reason_rows
    return [
        row | {"client_id": client_id, "client_slug": slug}
        for client_id, slug in get_loadable_slugs(folder).items()
        if (client_id,) in latest_responses
        for row in flatten(latest_responses[client_id,])
    ]


def parse_dictionary_entry(cells, **timestamps):
    """Cast the IDs, sort and flags of a status or reason; return None if any value is invalid."""
    id_columns = [
        name for name in ("pipeline_id", "status_id", "loss_reason_id") if name in cells
    ]
    numbers = {name: parse_integer(cells[name]) for name in id_columns}
    numbers["sort"] = parse_integer(cells["sort"].strip() or "0", bits=32)
    if None in numbers.values() or INVALID in timestamps.values():
        return None
    return (
        cells
        | numbers
        | timestamps
        | {name: parse_flag(cells[name]) for name in FLAGS if name in cells}
    )


def replace_tenant_rows(existing_rows, new_rows):
    client_ids = {row["client_id"] for row in new_rows}
    return new_rows + [
        row for row in existing_rows if row["client_id"] not in client_ids
    ]
