"""Validate the tenant of JSON documents and set the tenant fields on accepted records.

Each input row holds the `record` as a JSON string, the target `client_id` and `client_slug`, its
`origin` and `ordinal`, and the `delivery` it belongs to. A delivery (one staged file or one
tenant's entire export) is accepted or rejected as a whole. Rows with a null `record` are
placeholders for deliveries with no records; `is_invalid` flags malformed JSON.

Validation never parses a full record: tenant fields are read and removed at the top level only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.json_text import JSON_WHITESPACE
from funnelhouse.functions.json_values import split_json_members, with_parsed_json
from funnelhouse.functions.stamps import TENANT_STAMP_KEYS, is_tenant_mismatch
from funnelhouse.operators.tenants import resolve_slugs
from funnelhouse.sources.json_documents import explode_list_elements
from funnelhouse.sources.json_files import ENVELOPE_COLUMNS
from funnelhouse.sources.landed_leads import (
    LANDED_LEAD,
    raw_lead_columns,
    scalars_as_text,
)
from funnelhouse.sources.text_files import TextFiles

_CONTENT_EXPRS = (
    "root_type = 'invalid' AS is_invalid",
    "if(ordinal > 0, element, NULL) AS record",
)


def staged_records(
    files: TextFiles, context: DataFrame, named_by: str = "file_id"
) -> DataFrame:
    """Extract records from staged files, resolving tenants from their manually entered slugs."""
    return explode_list_elements(
        files.describe(lambda df: resolve_slugs(df, context))
    ).selectExpr(
        f"string({named_by}) AS delivery",
        "file_id AS origin",
        "ordinal",
        "client_id",
        "target_slug AS client_slug",
        *_CONTENT_EXPRS,
    )


def exported_records(export: DataFrame) -> DataFrame:
    """Revalidate an export's records, assigning each to the tenant it was exported for."""
    lines = export.selectExpr(
        "origin",
        "ordinal - 1 AS before",
        *TENANT_STAMP_KEYS,
        "'[' || record || ']' AS body",
    )
    return explode_list_elements(TextFiles(lines)).selectExpr(
        "'export of tenant ' || client_id AS delivery",
        "origin",
        "before + ordinal AS ordinal",
        *TENANT_STAMP_KEYS,
        *_CONTENT_EXPRS,
    )


def check_json_tenants(files: TextFiles, context: DataFrame) -> DataFrame:
    """Per file, how many records it has, how many of them name another tenant, and a verdict."""
    results = validate_deliveries(set_record_tenant(staged_records(files, context)))
    return results.selectExpr(
        "bigint(delivery) AS file_id", "* EXCEPT (delivery, targets)"
    )


def set_record_tenant(records: DataFrame) -> DataFrame:
    """Set the target tenant's id and slug on each `record`, preserving other fields verbatim.

    A non-null `problem` on any row causes its delivery to be rejected.
    """
    df = records.select(
        "*", F.inline(F.array(split_json_members(F.col("record"), TENANT_STAMP_KEYS)))
    )
    tenant_fields = (F.col("taken")[key] for key in TENANT_STAMP_KEYS)
    problem = (
        F.when(F.isnull("client_id") | F.isnull("client_slug"), "unknown_tenant")
        .when(F.col("is_invalid"), "invalid_json")
        .when(
            is_tenant_mismatch(*tenant_fields, *map(F.col, TENANT_STAMP_KEYS)),
            "mixed_tenant",
        )
    )
    record = _json_with_tenant(F.btrim("rest", F.lit(f"{JSON_WHITESPACE},")))
    return df.select(
        "delivery", problem.alias("problem"), *ENVELOPE_COLUMNS, record.alias("record")
    )


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Return `record_cnt`, `foreign_cnt` and `verdict` for each `delivery`.

    The counts are null if the delivery was not read. `targets` holds the target `client_id`, and
    has multiple entries only when files share a name.
    """
    summary = records.groupBy("delivery").agg(
        F.count("ordinal").alias("record_cnt"),
        F.expr("count_if(problem = 'mixed_tenant') AS foreign_cnt"),
        F.expr("coalesce(min(problem), 'ok') AS verdict"),
        # Wrap the id in a struct so that collect_set keeps nulls.
        F.collect_set(F.struct("client_id")).alias("targets"),
    )
    was_read = F.col("verdict").isin("ok", "mixed_tenant")
    counts = {
        name: F.when(was_read, F.col(name)) for name in ("record_cnt", "foreign_cnt")
    }
    return summary.withColumns(counts)


def accepted_records(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the records from deliveries that passed `validate_deliveries`."""
    rejected = validation_results.where("verdict != 'ok'").select("delivery")
    return join_lookup(
        records.where("record IS NOT NULL"), rejected, ["delivery"], "left_anti"
    )


def parse_raw_leads(records: DataFrame) -> DataFrame:
    """Parse each record into a typed raw lead, with the `ENVELOPE_COLUMNS` first."""
    parsed = with_parsed_json(
        records, "record", scalars_as_text(F.col("record")), LANDED_LEAD
    )
    return parsed.select(*ENVELOPE_COLUMNS, *raw_lead_columns("record"))


def _json_with_tenant(members: Column) -> Column:
    tenant_prefix = F.btrim(F.to_json(F.struct(*TENANT_STAMP_KEYS)), F.lit("}"))
    return F.concat(
        tenant_prefix, F.when(members != "", ",").otherwise(""), members, F.lit("}")
    )
