"""Test column functions against hand-computed expected values.

Phone numbers and domains are fictitious, and the mojibake is intentional.
"""

import html
from decimal import Decimal
from functools import partial
from html.entities import html5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelhouse.functions import contacts, numbers, text, times
from funnelhouse.functions.binding import let
from funnelhouse.functions.entities import decode_entities_sql
from funnelhouse.functions.json_values import with_parsed_json
from funnelhouse.operators.flatten import enrich_leads
from funnelhouse.schemas import MONEY_TYPE, RAW_LEADS
from funnelhouse.settings import DEFAULT_RULES, LeadRules
from tests.support import lead_model
from tests.support.awkward import TEXT_FRAGMENTS
from tests.support.tables import at, create_dataframe, collect_rows

TEN_O_CLOCK = at("2024-01-05 10:00")
CASES = {
    "mojibake": (
        text.repair_mojibake,
        {"Ð´Ð°": "да", "ESPAÑA": "ESPAÑA", "Ð´Ð° нет": "Ð´Ð° нет", None: None},
    ),
    "cleaning": (
        text.clean_text,
        {
            "<b>a</b>&nbsp; b": "a b",
            "&lt;i&gt;x": "x",
            "&amp;lt;": "&lt;",
            None: "",
            "Ð\xa0": "Ð",
        },
    ),
    "phone": (
        contacts.normalize_phone,
        {
            "8 (900) 000-00-01": "+79000000001",
            "+1 202 555 0100": "12025550100",
            "n/a": "",
        },
    ),
    "domain": (
        contacts.normalize_domain,
        {
            "crm.example/": "https://crm.example",
            "HTTP://a.example": "HTTP://a.example",
            "/": None,
        },
    ),
    "flag": (numbers.coerce_flag, {"Yes": 1, " y ": 1, "t": 0, "": 0, None: 0}),
    "strict integer": (
        numbers.strict_integer,
        {" +12 ": 12, "12.0": None, "9" * 20: None},
    ),
    "lenient integer": (
        partial(numbers.coerce_number, data_type="bigint"),
        {
            "12.0": 12,
            "-12.9": -12,
            "1e3": 1000,
            "False": None,
            "9223372036854775807": 2**63 - 1,
        },
    ),
    "integer near a boundary": (
        partial(numbers.coerce_number, data_type="bigint"),
        {
            "0." + "9" * 20: 0,
            "0e50": 0,
            "-1e-999999999": 0,
            "1e19": None,
            "-.0125e3": -12,
        },
    ),
    "whole number": (
        numbers.whole_number,
        {
            "1.7e9": 1_700_000_000,
            "1200E-2": 12,
            "12.": 12,
            "1.25e1": None,
            "1e-999999999": None,
        },
    ),
    "price": (
        partial(numbers.coerce_number, data_type=MONEY_TYPE),
        {
            "1.005": Decimal("1.01"),
            "1e16": None,
            "1,5": None,
            "1e-999999999": 0,
            "0e50": 0,
        },
    ),
    "money": (
        lambda amount: numbers.format_money(amount.cast(MONEY_TYPE)),
        {"1234567.5": "1 234 568 ₽", "2.5": "2 ₽", "-0.4": "0 ₽", None: "0 ₽"},
    ),
    "epoch": (
        lambda epoch: times.format_utc(
            times.from_epoch(numbers.parse_truncated_integer(epoch))
        ),
        {
            "0": "1970-01-01 00:00:00",
            "1700000000,9": "2023-11-14 22:13:20",
            "1710037800": "2024-03-10 02:30:00",
            "-62135596800": "0001-01-01 00:00:00",
            "253402300799": "9999-12-31 23:59:59",
            "253402300800": "",
            "abc": "",
        },
    ),
    "lead time": (
        times.parse_lead_time,
        {
            "2024-01-05T10:00:00-03:00": TEN_O_CLOCK,
            "2024-01-05": None,
            "2024-02-30 10:00:00": None,
        },
    ),
    "status time": (
        times.parse_status_time,
        {"2024-01-05T10:00:00+05:00": TEN_O_CLOCK, "2024-01-05T10:00:00-05:00": None},
    ),
    "reason time": (
        times.parse_reason_time,
        {
            "05.01.2024 8:07": at("2024-01-05 08:07"),
            "5.1.2024 10:0": TEN_O_CLOCK,
            "5.1.2024": None,
        },
    ),
    "since": (
        times.parse_since,
        {
            "2024-01-05T15:00:00+05:00": TEN_O_CLOCK,
            "2024-01-05 10:00:00+05:00": TEN_O_CLOCK,
        },
    ),
    "zone": (
        times.zone_or_default,
        {"Europe/Berlin": "Europe/Berlin", "+05:00": "Asia/Yekaterinburg"},
    ),
}


def apply_to_texts(spark, column_fn, texts):
    df = create_dataframe(
        spark, [{"text": value} for value in texts], {"text": "string"}
    ).repartition(1)
    results = collect_rows(df.withColumn("result", column_fn(F.col("text"))))
    return {row["text"]: row["result"] for row in results}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, expected = CASES[name]
    assert apply_to_texts(spark, column_fn, expected) == expected


def test_entity_decoding_matches_html_unescape(spark):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x10FFFF,
        0x110000,
        2**70,
    ]
    texts = [f"&{name}{suffix}" for name in html5 for suffix in ("", "x;")]
    texts += [
        template.format(code)
        for code in code_points
        for template in ("&#{};", "&#00{}z", "&#X{:x};")
    ]
    decoded = apply_to_texts(
        spark, lambda x: let("x", x, decode_entities_sql("x")), texts
    )
    assert decoded == {entity: html.unescape(entity) for entity in texts}


FRAGMENTS = st.sampled_from(TEXT_FRAGMENTS) | st.text(
    st.characters(codec="utf-8"), max_size=3
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS, max_size=6).map("".join), min_size=40, max_size=80))
def test_clean_text_matches_reference_model(spark, texts):
    assert apply_to_texts(spark, text.clean_text, texts) == {
        t: lead_model.clean_text(t) for t in texts
    }


def test_clean_text_does_not_truncate_long_input(spark):
    unclosed_brackets = "<3" * 500_000
    (cleaned,) = apply_to_texts(
        spark, text.clean_text, ["a &amp; <i>x</i> " * 50_000 + unclosed_brackets]
    ).values()
    assert cleaned == "a & x " * 50_000 + unclosed_brackets


def test_local_hour_supports_all_accepted_timezones(spark):
    def get_local_hour(zone):
        return times.local_hour(times.instant(TEN_O_CLOCK), times.zone_or_default(zone))

    hours = apply_to_texts(spark, get_local_hour, times.available_timezones())
    assert (hours["UTC"], hours["Asia/Kathmandu"]) == (10, 15)


def test_json_parsing_requires_a_single_complete_value(spark):
    invalid_inputs = [
        "",
        "{",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {"a": 1}',
        "{'a': 1}",
        "[]",
        None,
    ]
    expected = {
        ' {"a": 1}\n': {"a": 1},
        '{"a": 1, "a": 2}': {"a": 2},
        '{"a": []}': {"a": None},
    }
    expected |= dict.fromkeys(invalid_inputs)
    input_df = create_dataframe(
        spark, [{"text": text} for text in expected], {"text": "string"}
    )
    parsed = collect_rows(
        with_parsed_json(input_df, "result", F.col("text"), "struct<a int>")
    )
    assert {row["text"]: row["result"] for row in parsed} == expected


def enrich_test_leads(spark, leads, columns, rules=DEFAULT_RULES):
    """Enrich leads given as (name, [(code, field name, *values)], tags) and return `columns`."""
    rows = [
        {
            "record_id": record_id,
            "name": name,
            "custom_fields_values": [
                {
                    "field_code": code,
                    "field_name": field_name,
                    "values": [{"value": v} for v in values],
                }
                for code, field_name, *values in fields
            ],
            "_embedded": {"tags": [{"name": tag} for tag in tags]},
        }
        for record_id, (name, fields, tags) in enumerate(leads)
    ]
    result_df = enrich_leads(create_dataframe(spark, rows, RAW_LEADS), rules).select(
        "record_id", *columns
    )
    return [row[1:] for row in sorted(result_df.collect())]


def test_lead_name_parsing(spark):
    cases = {
        "Новый лид звонок с +79000000001": ("+79000000001", "звонок с"),
        "Сделка по звонку 89000000001": ("+79000000001", ""),
        "Новый лид - Telegram": ("", "- Telegram"),
        "визит 2024-01-05": ("20240105", "визит"),
    }
    leads = [(name, [], []) for name in cases]
    assert enrich_test_leads(spark, leads, ["phone_from_name", "name_clean"]) == list(
        cases.values()
    )


def test_source_and_channel_attribution(spark):
    cases = {
        ("Сделка #12", "ads", ""): ("оффлайн", ""),
        ("Сделка #12", "shop.example", ""): ("оффлайн", ""),
        ("Новый лид звонок с +79000000001", "", ""): ("звонок", "звонок"),
        ("Сделка по звонку 89000000001", "", "instagram"): ("instagram", "звонок"),
        ("звонок с shop.example", "", ""): ("заявка с сайта", "заявка с сайта"),
        ("Новый лид - Telegram, WhatsApp", "VA", ""): ("звонок", "WhatsApp"),
        ("перезвонить", "Gossip", "instagram ads"): ("gosзвонок", "Call"),
        ("визит", "", ""): ("", ""),
    }
    leads = [(name, [(None, "Источник", source)], [tag]) for name, source, tag in cases]
    assert enrich_test_leads(spark, leads, ["source", "channel"]) == list(
        cases.values()
    )


def test_custom_field_and_tag_extraction(spark):
    ambiguous_utm_name = "utm_source utm_medium"
    leads = [
        ("", [("PHONE", "", "89000000001", "89000000002")], ["B", "a", "b", None]),
        (
            "",
            [("PHONE", "источник", "n/a"), ("phone", "", "89000000001")],
            ["<br>", "a"],
        ),
        ("", [("PHONE", "", "1"), ("PHONE", "источник", "2")], []),
        ("", [(None, ambiguous_utm_name, "a"), (None, ambiguous_utm_name, "b")], []),
        ("", [(None, "Источник (utm_source)", "x")], []),
    ]
    assert enrich_test_leads(
        spark, leads, ["phone", "source", "utm_source", "utm_medium", "tags"]
    ) == [
        ("8900000000189000000002", "", "", "", "a; b"),
        ("+79000000001", "", "", "", "; a"),
        ("1", "2", "", "", ""),
        ("", "", "a", "b", ""),
        ("", "x", "x", "", ""),
    ]


def test_rules_are_configurable(spark):
    rules = LeadRules(site_marker="My.Site", name_prefixes=("New (web) ", "New "))
    leads = [("New (web) from my.site", [], []), ("New from myxsite", [], [])]
    assert enrich_test_leads(spark, leads, ["source", "name_clean"], rules) == [
        ("заявка с сайта", "from my.site"),
        ("", "from myxsite"),
    ]
