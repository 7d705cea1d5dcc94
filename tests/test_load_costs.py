"""Check that per-lead load optimizations are applied and do not change the results."""

import random

import pyarrow.parquet as pq
import pytest

from funnelhouse.distributed.folders import materialize
from funnelhouse.operators.custom_fields import PIVOTED_COLUMNS, pivot_custom_fields
from funnelhouse.operators.flatten import enrich_leads
from funnelhouse.schemas import FACT_LOG, RAW_LEADS
from funnelhouse.settings import LeadRules
from funnelhouse.sources.tables import FactLog
from tests.support import lead_model
from tests.support.tables import at, create_dataframe, collect_rows

# Synthetic data: phone numbers, email addresses, and markers that only match after text cleaning.
CODES = [None, None, "PHONE", "phone", "EMAIL", "NOTE"]
LABELS = [
    None,
    "Заметка",
    " Source ",
    "Источник utm_term",
    "utm_medium utm_source",
    "UTM&#95;term",
]
LABELS += [
    "utm_source",
    "utm_content, utm_campaign, utm_medium",
    "sources",
    "utm_other",
]
TEXTS = [
    None,
    "",
    "<br>",
    "n/a",
    "8 900 000-00-01",
    "a@b.example",
    "Instagram",
    "my",
    "shop",
]
TEXTS += [
    "SHOP&amp;#46;example",
    "my&amp;nbsp;shop",
    "sip",
    "Сделка #7",
    "по звонку 89000000002",
]


def generate_leads(count):
    rng = random.Random(7)

    def generate_nullable_list(make_item, max_length):
        items = [
            make_item() if rng.random() < 0.9 else None
            for _ in range(rng.randint(0, max_length))
        ]
        return items if rng.random() < 0.95 else None

    def generate_custom_field():
        values = generate_nullable_list(lambda: {"value": rng.choice(TEXTS)}, 2)
        code = rng.choice(CODES)
        label = rng.choice(LABELS)
        return {"field_code": code, "field_name": label, "values": values}

    return [
        {
            "record_id": record_id,
            "name": rng.choice(TEXTS),
            "custom_fields_values": generate_nullable_list(generate_custom_field, 8),
            "_embedded": {
                "tags": generate_nullable_list(lambda: {"name": rng.choice(TEXTS)}, 2)
            },
        }
        for record_id in range(count)
    ]


@pytest.mark.parametrize("marker", ["shop.example", "my shop"])
def test_enrichment_of_random_leads_matches_reference_model(spark, marker):
    leads = generate_leads(3000)
    columns = [
        *PIVOTED_COLUMNS,
        "channel",
        "source_rule",
        "phone_from_name",
        "name_clean",
    ]
    enriched_df = enrich_leads(
        create_dataframe(spark, leads, RAW_LEADS), LeadRules(site_marker=marker)
    )
    actual = {
        row.pop("record_id"): row
        for row in collect_rows(enriched_df.select("record_id", *columns))
    }
    expected = (lead_model.flat(lead | {"site_marker": marker}) for lead in leads)
    assert actual == {
        row["record_id"]: {name: row[name] for name in columns} for row in expected
    }


def test_pivot_does_not_add_a_projection_per_column(spark, capsys):
    pivot_custom_fields(
        materialize(create_dataframe(spark, generate_leads(3), RAW_LEADS))
    ).explain()
    assert capsys.readouterr().out.count("Project [") == 2


def test_dictionary_encoding_is_disabled_only_for_timestamps(spark, tmp_path):
    lead = {"client_id": 1, "source": "fair", "version": at("2024-01-05")}
    facts_df = create_dataframe(
        spark, [lead | {"load_seq": n, "lead_id": n} for n in range(500)], FACT_LOG
    )
    fact_log = FactLog(spark, str(tmp_path))
    fact_log.append(facts_df)
    for df in fact_log.read(), materialize(facts_df.coalesce(1)):
        (file,) = df.inputFiles()
        chunks = (
            pq.read_metadata(file.removeprefix("file:"))
            .row_group(0)
            .to_dict()["columns"]
        )
        encoded_columns = {
            chunk["path_in_schema"] for chunk in chunks if chunk["has_dictionary_page"]
        }
        assert "source" in encoded_columns and "version" not in encoded_columns
        assert collect_rows(df.select(*lead)) == [lead] * 500
