"""Find values in landed leads that a load would silently set to null or drop."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import whole_number
from funnelhouse.functions.stamps import TENANT_STAMP_KEYS
from funnelhouse.functions.times import from_epoch
from funnelhouse.schemas import NESTED_LEAD, TIME_COLUMN_ALIASES
from funnelhouse.sources.landed_leads import fits


def find_invalid_values(leads: DataFrame) -> DataFrame:
    """Return one row per invalid top-level `field` in `members`, with the first matching `cause`:

    - 'unfit': the value does not match the field's declared type;
    - 'no_id': the id is missing, null or not positive, so the entire lead is dropped;
    - 'bad_time': an epoch falls outside years 1 to 9999;
    - 'unknown_key': the key is not in the schema and its value is not null.

    `raw_value` is the content of a string, or the raw JSON of any other value, never truncated.
    """
    lead_id = whole_number(F.col("members.id.text"))
    key_columns = ["page_id", "ordinal", "client_id"]
    null_id_entry = F.expr(
        "map('id', named_struct('kind', 'null', 'text', string(NULL)))"
    )
    members = F.when(F.map_contains_key("members", "id"), F.col("members")).otherwise(
        F.map_concat("members", null_id_entry)
    )
    values = leads.select(
        *key_columns, lead_id.alias("id"), members.alias("members")
    ).selectExpr(
        *key_columns,
        "if(id > 0, id, NULL) AS lead_id",
        "explode(members) AS (field, value)"
    )
    # A generator blocks predicate pushdown, so each cause is evaluated only once.
    cause = F.explode(
        F.array_compact(F.array(_quarantine_cause(F.col("field"), F.col("value"))))
    )
    return values.withColumn("cause", cause).selectExpr(
        "page_id",
        "ordinal",
        "field",
        "client_id",
        "lead_id",
        "cause",
        "value.text AS raw_value",
    )


def _quarantine_cause(field: Column, value: Column) -> Column:
    has_value = F.isnotnull(value["text"])
    number = whole_number(value["text"])
    by_type = groupby(sorted(NESTED_LEAD, key=NESTED_LEAD.get), NESTED_LEAD.get)
    matches_type = F.coalesce(
        *(F.when(field.isin(*names), fits(value, dtype)) for dtype, names in by_type)
    )
    is_invalid_epoch = F.isnotnull(number) & F.isnull(from_epoch(number))
    return (
        F.when(has_value & ~matches_type, "unfit")
        .when((field == "id") & F.isnull("lead_id"), "no_id")
        .when(field.isin(*TIME_COLUMN_ALIASES) & is_invalid_epoch, "bad_time")
        .when(has_value & ~field.isin(*NESTED_LEAD, *TENANT_STAMP_KEYS), "unknown_key")
    )
