"""Pure-Python, row-by-row reference model of the raw lead transformations."""

import html
import re
from collections import Counter
from contextlib import suppress
from datetime import timedelta

from funnelhouse.schemas import LEAD_FACT, TIME_COLUMN_ALIASES, UTM_COLUMNS
from tests.support.tables import at

LOAD_TIME = at("2024-03-01")
# Phone number pattern and channel keywords used to parse lead names.
PHONE_PATTERN = re.compile(r"\+?\d[\d\s\-()]{8,}\d")
CHANNELS = {"whatsapp": "WhatsApp", "telegram": "Telegram", "звон": "Call"}
# Defaults used unless a lead has tenant-specific `name_prefixes` and `site_marker` values.
PREFIXES = ["Новый лид ", "Новый лид: ", "Сделка по звонку "]
SITE_MARKER = "shop.example"


def repair_text(text):
    if text and {"Ð", "Ñ"} & set(text):
        with suppress(ValueError):
            return bytes(map(ord, text)).decode()
    return text


def clean_text(text):
    return repair_text(
        " ".join(re.sub("<[^>]+>", " ", html.unescape(text or "")).split())
    )


def phone(text):
    digits = "".join(filter(str.isdecimal, clean_text(text)))
    return "+7" + digits[1:] if len(digits) == 11 and digits[0] in "78" else digits


def epoch_to_datetime(seconds):
    with suppress(TypeError, OverflowError):
        return at("1970-01-01") + timedelta(seconds=seconds)
    return None


def format_timestamp(timestamp):
    return timestamp.isoformat(" ")[:19] if timestamp else ""


def parse_lead_name(lead):
    name = clean_text(clean_text(lead["name"]))
    phone_matches = PHONE_PATTERN.findall(name)
    prefixes = PREFIXES if lead.get("name_prefixes") is None else lead["name_prefixes"]
    stripped_name = name.removeprefix(
        next(filter(name.startswith, filter(None, prefixes)), "")
    ).strip()
    return {
        "channel": next(
            (label for keyword, label in CHANNELS.items() if keyword in name.lower()),
            "",
        ),
        "phone_from_name": phone(phone_matches[0]) if phone_matches else "",
        "name_clean": (
            " ".join(PHONE_PATTERN.sub("", stripped_name).split())
            if phone_matches
            else stripped_name
        ),
    }


def fields(lead):
    """Return a normalized (code, name, values) tuple for each custom field."""
    return [
        (
            (field["field_code"] or "").upper(),
            clean_text(field["field_name"]).lower(),
            [
                text
                for item in field["values"] or []
                if (text := clean_text(item and item["value"]))
            ],
        )
        for field in lead["custom_fields_values"] or []
        if field is not None
    ]


def pivot_custom_fields(lead):
    pivoted = dict.fromkeys(["phone", "email", "source", *UTM_COLUMNS], "")
    for code, name, values in fields(lead):
        empty_columns = [column for column, value in pivoted.items() if not value]
        code_matches = [
            column
            for column in empty_columns
            if column in ("phone", "email") and column.upper() == code
        ]
        name_matches = [
            column
            for column in empty_columns
            if column in UTM_COLUMNS and column in name
        ][:1]
        name_matches += ["source"] * (
            "source" in empty_columns and (name == "source" or "источник" in name)
        )
        for column in code_matches or name_matches:
            pivoted[column] = (phone if column == "phone" else str)("; ".join(values))
    return pivoted


def extract_tags(lead):
    tags = (lead["_embedded"] or {}).get("tags") or []
    return sorted(
        {clean_text(tag["name"]).lower() for tag in tags if tag and tag["name"]}
    )


def flat(lead):
    """Return the lead with all derived columns added."""
    row = lead | parse_lead_name(lead) | pivot_custom_fields(lead)
    row |= {"name": clean_text(lead["name"]), "tags": "; ".join(extract_tags(lead))}

    def get_normalized(column):
        return clean_text(row[column]).lower()

    marker_columns = ["name", "source", *UTM_COLUMNS, "channel", "name_clean", "tags"]
    marker = (lead.get("site_marker") or "").strip().lower() or SITE_MARKER
    overrides = {
        "deal_number": (["name"], r"\A\s*сделка\s*#\s*\d+\s*\Z", ["source"], "оффлайн"),
        "call_name": (["name"], "по звонку|звонок", ["source", "channel"], "звонок"),
        "site_marker": (
            marker_columns,
            re.escape(marker),
            ["source", "channel"],
            "заявка с сайта",
        ),
        "instagram_tag": (
            ["tags"],
            r"(\A|;)\s*instagram\s*(;|\Z)",
            ["source"],
            "instagram",
        ),
    }
    row["source_rule"] = "source_field" if get_normalized("source") else "none"
    for rule, (search_columns, pattern, target_columns, label) in overrides.items():
        if any(re.search(pattern, get_normalized(column)) for column in search_columns):
            row |= dict.fromkeys(target_columns, label) | {"source_rule": rule}
    return row | {
        "source": re.sub(r"(?i)sip|\bva\b", "звонок", clean_text(row["source"])).lower()
    }


def fact(lead):
    """Build the fact row for a raw lead that already has its tenant columns."""
    timestamps = {name: epoch_to_datetime(lead[name]) for name in TIME_COLUMN_ALIASES}
    return to_fact_row(
        flat(lead) | timestamps | {"is_deleted": int(lead["is_deleted"] is True)}
    )


def to_fact_row(row):
    row = row | {alias: row[name] for name, alias in TIME_COLUMN_ALIASES.items()}
    row |= {
        name: row[name] or None
        for name, data_type in LEAD_FACT.items()
        if data_type == "string"
    }
    return row | {
        "lead_id": row["id"],
        "manager_id": row["responsible_user_id"],
        "etl_loaded_at": LOAD_TIME,
        "version": row["updated_at"] or LOAD_TIME,
    }


def has_id(lead):
    return (lead["id"] or 0) > 0


def get_registered_leads(tables):
    """Return the raw leads of registered tenants, with `client_slug` added."""
    slugs = {tenant["id"]: tenant["client_slug"] for tenant in tables["tenants"]}
    return [
        lead | {"client_slug": slugs[lead["client_id"]]}
        for lead in tables["raw_leads"]
        if lead["client_id"] in slugs
    ]


def build_feed_facts(tables):
    return [fact(lead) for lead in get_registered_leads(tables) if has_id(lead)]


def get_latest_by_key(rows, keys, *order_by):
    """Return the latest row per key by the `order_by` columns; ties go to the last input row."""
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order_by])
    return {tuple(row[key] for key in keys): row for row in sorted_rows}


def count_hourly_inbound(records):
    """Count leads per tenant, hour and source, using the first record of each lead."""
    newest_first = sorted(
        filter(has_id, records), key=lambda record: -record["record_id"]
    )
    counts = Counter(
        (lead["client_id"], created_at.replace(minute=0, second=0), source)
        for lead in get_latest_by_key(newest_first, ["client_id", "id"]).values()
        if (created_at := epoch_to_datetime(lead["created_at"]))
        and (source := flat(lead)["source"])
    )
    columns = ["client_id", "hour_start", "source", "cnt"]
    return [dict(zip(columns, [*key, cnt])) for key, cnt in counts.items()]
