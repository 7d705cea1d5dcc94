"""Generate a small snapshot dominated by edge cases.

All names, numbers and addresses are synthetic, and the malformed text, JSON and CSV are
intentional. Values are sampled from short lists to force duplicate keys and timestamp ties.
"""

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal

from funnelhouse.schemas import FLAT_LEAD, LOSS_REASON_DIM, STATUS_DIM
from tests.support.tables import at

TEXT_FRAGMENTS = [
    *[
        "Новый лид ",
        "Новый лид: ",
        "Сделка по звонку ",
        "Сделка #12",
        "СДЕЛКА # ٣",
        "перезвонить",
    ],
    *[
        "WhatsApp",
        "TELEGRAM",
        "звонок",
        "Shop.Example",
        "shop&#46;example",
        "shop&amp;#46;example",
    ],
    *[
        "VA",
        "va_",
        "éva",
        "Gossip",
        "instagram",
        "Instagram ;",
        "ΟΔΟΣ",
        "İ",
        "🔥",
        "ｖｉｐ",
        "a",
    ],
    *[
        "8 (900) 000-00-01",
        "+79000000002",
        "2024-01-05",
        "٨٩٠٠٠٠٠٠٠٠٣",
        "8٩٠٠٠٠٠٠٠٠٣",
        "n/a",
    ],
    *[
        "<b>",
        "</b>",
        "<",
        ">",
        "<>",
        "&lt;i&gt;",
        "&amp;lt;",
        "&copy",
        "&notit;",
        "&nosuch;",
        "&",
    ],
    *[
        "&#x1F525;",
        "&#128;",
        "&#0;",
        "&#xD800;",
        "&#99999999999;",
        "&#1;",
        "&#",
        "&nbsp;",
    ],
    *[
        "Ð´Ð°",
        "Ð\xa0Ð¾",
        "ESPAÑA",
        "Ñ",
        "Ã\x90Â´",
        " ",
        "  ",
        "\t",
        "\r\n",
        "\x1c",
        "\u2003",
    ],
    *[";", '"', "\\", "%s", ""],
]
FIELD_NAMES = [
    *[
        "utm_source",
        "UTM_MEDIUM",
        "utm_source utm_medium",
        "utm_term utm_campaign utm_content",
    ],
    *[
        "Источник (utm_source)",
        " Source ",
        "lead source",
        "<i>utm_term</i>",
        "Телефон",
        "",
        None,
    ],
]
TENANT_IDS = range(1, 15)
SLUGS = {client_id: f"studio_{client_id}" for client_id in TENANT_IDS} | {5: "studio_4"}
PRICES = [
    None,
    "0",
    "-5",
    "0.5",
    "2.5",
    "3.5",
    "1200.49",
    "1234567.5",
    "9999999999999999.99",
]
EXTREME_NUMERALS = [
    "1e-999999999",
    "1e2147483647",
    "0.99999999999999999999",
    "0e50",
    "1.7e9",
]
CURSOR = at("2024-02-10 12:00")
# Epoch seconds around the boundaries of an incremental batch, plus some invalid values.
EPOCHS = [
    *(int(CURSOR.timestamp()) + offset for offset in (-601, -600, 0, 0, 300, 86_400)),
    *[1_709_251_200, 1_709_251_201, 0, -1, 1_707_566_400_000, None],
]
# Local midnights, with offsets that fall exactly on session and lookback window boundaries.
TIMESTAMPS = [
    at("2023-11-14 19:00") + timedelta(days=days, minutes=minutes, microseconds=micros)
    for days in (0, 1, 7, 16, 29, 30, 31, 34, 47, 48, 56, 60, 61, 62)
    for minutes, micros in ((0, -1), (0, 0), (30, 0), (60, 1), (660, 0), (660, 1))
]


def generate_edge_case_tables(seed=7):
    """Generate all snapshot tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_registry(rng),
        **_make_dimensions(rng),
        "lead_facts": _make_lead_facts(rng),
        "raw_leads": [
            {
                "record_id": n,
                "client_id": rng.choice([*TENANT_IDS, 99]),
                "fetched_at": CURSOR,
            }
            | _make_raw_lead(rng)
            for n in range(700)
        ],
        "lead_pages": _make_lead_pages(rng),
        "dictionary_pages": _make_dictionary_pages(rng),
        "staged_files": _make_staged_files(rng),
        "sync_runs": _make_sync_runs(rng),
        "tenant_rules": _make_tenant_rules(),
    }


def _random_list(rng, factory, max_length):
    return [factory() for _ in range(rng.randint(0, max_length))]


def _maybe_replace(rng, value, replacements, probability=0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_text(rng):
    return _maybe_replace(
        rng, "".join(_random_list(rng, lambda: rng.choice(TEXT_FRAGMENTS), 4)), [None]
    )


def _random_price(rng):
    text = rng.choice(PRICES)
    return text and Decimal(text)


def _registry(rng):
    timezones = [
        "Europe/Berlin",
        "Pacific/Kiritimati",
        "Pacific/Pago_Pago",
        "Asia/Kathmandu",
    ]
    timezones += [None, "", "europe/berlin", " UTC", "+05:00"]
    domains = {7: " / ", 8: None, 1: "\u2003HTTP://A.example//", 2: "httpd.example/ "}
    return {
        "tenants": [
            {
                "id": n,
                "client_slug": SLUGS[n],
                "client_name": _random_text(rng),
                "is_enabled": {9: False, 10: None}.get(n, True),
                "timezone": timezones[(n - 1) % len(timezones)],
            }
            for n in TENANT_IDS
        ],
        "integrations": [
            {
                "id": 100 - n,
                "client_id": n,
                "account_domain": domains.get(n, "crm.example"),
            }
            for n in TENANT_IDS
            if n != 6
        ]
        + [{"id": 200, "client_id": 8, "account_domain": "later.example"}],
        "report_funnels": [
            {
                "client_id": n,
                "pipeline_id": p,
                "title": f"{{%s}} {p}",
                "position": p % 20,
            }
            for n in (1, 2, 3, 50)
            for p in (10, 20, 40)
        ],
        "sync_state": [
            {
                "client_id": n,
                "entity": " leads" if n == 4 else "leads",
                "watermark_updated_at": None if n == 3 else CURSOR,
                "last_success_at": rng.choice([None, CURSOR]),
                "last_error": rng.choice([None, "earlier failure"]),
            }
            for n in (1, 2, 3, 4, 9, 11, 13, 99)
        ],
    }


def _make_tenant_rules():
    markers = [" WhatsApp\u2003", "a a", "s.op", " ", None, "%s", "(900)"]
    prefixes = [
        [],
        None,
        [None, "", "Новый", "Новый лид "],
        ["."],
        ["8 (", "сделка", "a"],
    ]
    return [
        {
            "client_id": n,
            "site_marker": markers[n % 7],
            "name_prefixes": prefixes[n % 5],
        }
        for n in TENANT_IDS[:-2]
    ]


def _make_dimensions(rng):
    names = [None, "", "a", "B", "ｚ", "🔥", "Причины отказов не заполнены"]
    tenants = [
        {"client_id": n, "client_slug": SLUGS[n]} for n in (1, 2, 3, 5, 9, 11, 12)
    ]
    return {
        "status_dim": [
            rng.choice(tenants)
            | {
                "pipeline_id": rng.choice([10, 20]),
                "status_id": rng.choice([1, 2, 3, 142, 143]),
            }
            | {"pipeline_name": rng.choice(names), "status_name": rng.choice(names)}
            | {"sort": rng.randint(0, 3), "is_final": 0, "is_won": 0, "is_lost": 0}
            | {"updated_at": CURSOR}
            for _ in range(90)
        ],
        "loss_reason_dim": [
            rng.choice(tenants)
            | {
                "loss_reason_id": rng.randint(0, 3),
                "loss_reason_name": rng.choice(names),
            }
            | {"sort": 0}
            for _ in range(30)
        ],
    }


def _make_lead_facts(rng):
    nullable_timestamps = [*TIMESTAMPS, None, None, None]
    phones = [None, "", "123", "+70000000000", *(f"+7900000{n:04}" for n in range(60))]
    rows = []
    for load_seq in rng.sample(range(-50, 5000), 1500):
        # Skew the data: about a third of the rows share one lead key.
        random_key = rng.choice([1, 1, 2, 3, 4, 99]), rng.randint(1, 90)
        lead_key = _maybe_replace(rng, random_key, [(1, 7)], 0.33)
        version = rng.choice(TIMESTAMPS)
        rows.append(
            {
                "load_seq": load_seq,
                "client_id": lead_key[0],
                "lead_id": lead_key[1],
                "created_at": rng.choice(nullable_timestamps),
                "updated_at": _maybe_replace(rng, version, [None]),
                "closed_at": rng.choice(nullable_timestamps),
                "status_id": rng.choice([1, 2, 3, 4, 142, 142, 143, 143, None]),
                "pipeline_id": rng.choice([10, 10, 10, 20, 30, None]),
                "loss_reason_id": rng.choice([None, 0, 1, 2, 3, 4]),
                "price": _random_price(rng),
                "created_by": rng.choice([None, 0, 1]),
                "updated_by": rng.choice([None, 0, -1, 1, 1, 2]),
                "manager_id": rng.choice([None, 1, 1, 1, 2]),
                "is_deleted": _maybe_replace(rng, 0, [1]),
                "name": _random_text(rng),
                "source": rng.choice([None, "", " ", "a", "A", "a\u2003", "ｚ", "🔥"]),
                "utm_source": rng.choice([None, "", "X", "x "]),
                "utm_campaign": rng.choice([None, "\t", "spring"]),
                "utm_term": rng.choice([None, " ", "Wax", "wax", "polish"]),
                "phone": _maybe_replace(rng, rng.choice(phones), phones[:4], 0.4),
                "phone_from_name": _maybe_replace(rng, None, phones, 0.4),
                "email": _maybe_replace(
                    rng, None, [" ", " A@mail.example", "a@mail.example", phones[5]]
                ),
                "etl_loaded_at": rng.choice(TIMESTAMPS),
                "version": version,
            }
        )
    return rows + rng.choices(rows, k=60) + [rows[0]] * 60


def _make_raw_lead(rng):
    def make_custom_field():
        values = _random_list(
            rng, lambda: _maybe_replace(rng, {"value": _random_text(rng)}, [None]), 3
        )
        field = {
            "field_code": rng.choice(["PHONE", "phone", "Email", "OTHER", None, None]),
            "field_name": rng.choice(FIELD_NAMES),
            "values": _maybe_replace(rng, values, [None]),
        }
        return _maybe_replace(rng, field, [None], 0.05)

    tags = _random_list(
        rng,
        lambda: _maybe_replace(rng, {"name": rng.choice(TEXT_FRAGMENTS)}, [None, {}]),
        4,
    )
    return {
        "id": _maybe_replace(rng, rng.randint(1, 20), [None, 0, -3]),
        "name": _random_text(rng),
        "pipeline_id": rng.choice([10, 20, None]),
        "status_id": rng.choice([1, 142, 143, None]),
        "price": _random_price(rng),
        **{
            name: rng.choice(EPOCHS)
            for name in ("created_at", "updated_at", "closed_at")
        },
        "responsible_user_id": rng.choice([None, 1, 2**63 - 1]),
        "is_deleted": rng.choice([None, True, False]),
        "loss_reason_id": rng.choice([None, 0, 1]),
        "score": rng.choice([None, 0.1, 1e21, -2.5e-7]),
        "custom_fields_values": _maybe_replace(
            rng, _random_list(rng, make_custom_field, 7), [None]
        ),
        "_embedded": _maybe_replace(rng, {"tags": tags}, [None, {"tags": None}]),
    }


def _to_json_with_corruption(rng, document, corruption_rate):
    text = json.dumps(
        document,
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
        default=str,
    )
    corrupt_variants = [
        None,
        "",
        text[:-1],
        text + "x",
        text + "]",
        text + "," + text,
        "{'a': 1}",
    ]
    return _maybe_replace(rng, text, corrupt_variants, corruption_rate)


def _make_landed_lead(rng, tenant_fields):
    dirty_values = [
        "12",
        " 12 ",
        "1e2",
        "n/a",
        "",
        12.5,
        True,
        [],
        {"a": 1},
        10**42,
        12.0,
    ]
    dirty_values += EXTREME_NUMERALS
    lead = _make_raw_lead(rng)
    for name in rng.sample(sorted(lead), 2):
        lead[name] = _maybe_replace(rng, lead[name], dirty_values, 0.5)
    if isinstance(lead["custom_fields_values"], list):
        values = [
            {"value": rng.choice([12.0, 10000000.5, 1e-07, 7, False, {"a": 1}])},
            5,
        ]
        lead["custom_fields_values"] += [
            {"field_name": "utm_content", "values": values},
            "x",
        ]
    return _maybe_replace(
        rng, lead | rng.choice(tenant_fields), [None, 5, "{}", [{}], {}]
    )


def _make_lead_pages(rng):
    pages = []
    for page_id in rng.sample(range(10**17, 10**18), 70):
        client_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 9, 11, 12, 99])
        tenant_fields = [{}, {"client_id": None}, {"client_id": float(client_id)}]
        tenant_fields.append({"client_slug": SLUGS.get(client_id)})
        if client_id == 11:
            tenant_fields += [
                {"client_id": "11"},
                {"client_id": 0},
                {"client_slug": ""},
            ]
        leads = [
            _make_landed_lead(rng, tenant_fields) for _ in range(rng.randint(0, 12))
        ]
        document = {
            "_links": rng.choice(
                [None, {"next": {"href": "/2"}}, {"next": {"href": "\u2003"}}]
            ),
            "_embedded": _maybe_replace(
                rng, {"leads": leads}, [None, 5, {"leads": "none"}]
            ),
        }
        allow_corruption = client_id in (12, 99)
        pages.append(
            {
                "page_id": page_id,
                "client_id": client_id,
                "batch_id": rng.randint(1, 2),
                "page_no": rng.randint(1, 4),
                "fetched_at": CURSOR,
                "body": _to_json_with_corruption(
                    rng,
                    _maybe_replace(rng, document, [[], 5], 0.2 * allow_corruption),
                    0.5 * allow_corruption,
                ),
            }
        )
    return pages


def _make_dictionary_pages(rng):
    def make_entry(**extra_fields):
        return {
            "id": _maybe_replace(
                rng, rng.choice([1, 2, " 3 ", "142"]), [None, 2.0, "x", True], 0.04
            ),
            "name": _maybe_replace(rng, _random_text(rng), [5, False]),
            "sort": _maybe_replace(
                rng, rng.choice([None, "", " ", 1, "-2"]), [2**40, 1.5], 0.03
            ),
            **extra_fields,
        }

    def make_status():
        flags = [None, True, False, 1, 1.0, " Y ", "t"]
        return make_entry(is_final=rng.choice(flags), is_won=rng.choice(flags))

    def make_reason():
        epochs = [None, "", 0, -1.5, "1700000000,9", 1_700_000_000.9]
        created_at = _maybe_replace(
            rng, rng.choice(epochs), ["once", " ", 1_700_000_000_000], 0.05
        )
        return make_entry(created_at=created_at, updated_at=rng.choice(epochs))

    def make_funnel():
        return make_entry(
            _embedded=_maybe_replace(
                rng, {"statuses": _random_list(rng, make_status, 3)}, [None]
            )
        )

    specs_by_kind = {
        "statuses": ("pipelines", make_funnel),
        "reasons": ("loss_reasons", make_reason),
    }
    responses = []
    for response_id in range(80):
        kind = rng.choice(sorted(specs_by_kind))
        key, factory = specs_by_kind[kind]
        responses.append(
            {
                "response_id": response_id,
                "client_id": rng.choice([*TENANT_IDS, 99]),
                "kind": kind,
                "fetched_at": rng.choice(TIMESTAMPS[:3]),
                "body": _to_json_with_corruption(
                    rng, {"_embedded": {key: _random_list(rng, factory, 5)}}, 0.08
                ),
            }
        )
    return responses


def _make_csv_cell(rng, column, is_lead, client_id):
    timestamps = ["2024-01-05 10:00:00", "2023-02-28 23:59:59", ""]
    dirty_timestamps = [
        *[
            "2024-01-05T10:00:00+05:00",
            " 2024-01-05 10:00:00 ",
            "2024-01-05 10:00:00-03:00",
            " ",
        ],
        *[
            "5.1.2024 8:07",
            "31.02.2024 08:00",
            "2024-02-30 10:00:00",
            "2024-01-05",
            "soon",
        ],
    ]
    dirty_numbers = [
        "",
        " ",
        "12.0",
        "-12.9",
        "1.005",
        "1.5e3",
        "1,5",
        "1e400",
        "9" * 25,
        "NaN",
        "0",
    ]
    dirty_numbers += EXTREME_NUMERALS
    dirty_rate = 0.4 if is_lead else 0.04
    if column == "client_id":
        return _maybe_replace(
            rng,
            rng.choice([client_id, f" +0{client_id}", "", "0", "-1", "x"]),
            [77],
            0.03,
        )
    if column == "client_slug":
        return _maybe_replace(
            rng, rng.choice([f"studio_{client_id} ", "", " "]), ["Studio_1"], 0.03
        )
    if column.endswith(("_at", "_dt")):
        return _maybe_replace(
            rng, rng.choice(timestamps), dirty_timestamps, 2 * dirty_rate
        )
    if column.startswith("is_"):
        return rng.choice(["", "1", "TRUE", " true", " yes", "t", "False"])
    if column.endswith(("id", "_by")) or column in ("price", "score", "sort"):
        return _maybe_replace(
            rng, rng.choice(["1", " 2 ", "+3"]), dirty_numbers, dirty_rate
        )
    return _random_text(rng) or ""


def _make_csv(rng, schema, client_id):
    header = rng.sample(
        [*schema, "extra"], len(schema) + _maybe_replace(rng, 1, [0, -3])
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=";",
        lineterminator=rng.choice(["\r\n", "\n", "\r\n\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 5)):
        cells = [
            _make_csv_cell(rng, column, schema is FLAT_LEAD, client_id)
            for column in header
        ]
        writer.writerow(_maybe_replace(rng, cells, [cells[:-2], [*cells, "surplus"]]))
    text = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return _maybe_replace(rng, text, [None, "", text[:-9], text.rstrip()], 0.15)


def _make_staged_json(rng, client_id):
    tenant_fields = [{}] * 20 + [
        {"client_id": client_id},
        {"client_id": True},
        {"client_slug": "other"},
    ]
    tenant_fields.append(
        {f"key_{n}": None for n in range(45)} | {"ｚ": 1, "Key_1": {"deep": [None]}}
    )

    def make_records():
        return _random_list(rng, lambda: _make_landed_lead(rng, tenant_fields), 4)

    root_variants = [
        {"z": make_records(), "total": 3, "a": make_records()},
        {
            "first": make_records(),
            "records": None,
            "data": make_records(),
            "items": make_records(),
        },
        *[{}, {"_embedded": {"leads": make_records()}}, None, "text", 1.5, False],
    ]
    text = _to_json_with_corruption(
        rng, _maybe_replace(rng, make_records(), root_variants, 0.6), 0.1
    )
    return text and rng.choice(["", "\ufeff"]) + text


def _make_staged_files(rng):
    schemas = {
        "leads_csv": FLAT_LEAD,
        "statuses_csv": STATUS_DIM,
        "reasons_csv": LOSS_REASON_DIM,
    }
    files = []
    for file_id in range(280):
        kind = rng.choice([*schemas, "leads_json"])
        client_id = rng.choice([1, 2, 3, 4, 7, 9, 11])
        dirty_slugs = [
            None,
            " ",
            "legacy_studio",
            "STUDIO_1",
            f"\x1fstudio_{client_id}\n",
        ]
        is_csv = kind in schemas
        files.append(
            {
                "file_id": file_id,
                "client_slug": _maybe_replace(
                    rng, f"studio_{client_id}", dirty_slugs, 0.2
                ),
                "kind": kind,
                "staged_at": rng.choice(TIMESTAMPS[:3]),
                "is_incremental": rng.random() < 0.5,
                "body": (
                    _make_csv(rng, schemas[kind], client_id)
                    if is_csv
                    else _make_staged_json(rng, client_id)
                ),
            }
        )
    return files


def _make_sync_runs(rng):
    since_values = [
        *[
            None,
            "",
            "0",
            " 1700000000\n",
            "1700000000000",
            "9" * 30,
            "-5",
            "١٢٣",
            "yesterday",
        ],
        *[
            "2024-01-05",
            "2024-01-05 10:00",
            "2024-01-05T10:00Z",
            "2024-01-05 10:00+05:00",
        ],
        *[
            "2024-01-05 10:00:00+05:00",
            "2024-01-05 10:00:00 UTC",
            "2024-01-05 10:00:00.25 or so",
        ],
        *[
            "2024-01-05T10:00:00.250-03:30",
            "2024-01-05T10:00:00.000001",
            "2024-01-05T24:00",
        ],
        *[
            "2024-02-30",
            "2024-1-5",
            "0000-01-01",
            "9999-12-31T23:59-05:00",
            "2024-01-05Z",
        ],
    ]
    runs = [
        {
            "run_id": run_id,
            "client_id": _maybe_replace(
                rng, rng.choice([*TENANT_IDS, 0, -1, 77]), [1], 0.3
            ),
            "entity": rng.choice(["leads", "leads", "\u2003leads ", "contacts", " "]),
            "run_at": rng.choice(TIMESTAMPS[:12]),
            "since_text": rng.choice(since_values),
            "outcome": rng.choice(["loaded", "empty", "failed", "failed", "cancelled"]),
            "batch_max": rng.choice([None, *TIMESTAMPS[:3]]),
            "error": rng.choice(
                [None, " timeout\n", "🔥" * 10_000 + " ", "🔥" * 10_001]
            ),
        }
        for run_id in range(300)
    ]
    return runs + rng.choices(runs, k=40)
