"""Flatten, clean and attribute nested CRM leads without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.contacts import (
    channel_from_name,
    phone_from_name,
    short_name,
)
from funnelhouse.functions.text import clean_text
from funnelhouse.functions.times import from_epoch, format_utc
from funnelhouse.operators.attribution import attribute_sources
from funnelhouse.operators.custom_fields import pivot_custom_fields
from funnelhouse.operators.tenants import with_lead_rules
from funnelhouse.schemas import FLAT_LEAD, TIME_COLUMN_ALIASES
from funnelhouse.settings import DEFAULT_RULES, LeadRules


def tag_list() -> Column:
    """Return a raw lead's tags, cleaned, lowercased, deduplicated and sorted by code point.

    Empty names are dropped before cleaning, so a name that cleaning makes empty is kept as ''.
    """
    names = F.expr("filter(coalesce(_embedded.tags.name, array()), name -> name != '')")
    return F.sort_array(
        F.array_distinct(F.transform(names, lambda x: F.lower(clean_text(x))))
    )


def normalize_tags(leads: DataFrame) -> DataFrame:
    """Add `tags` as a semicolon-delimited string, and the tag count `tag_cnt`."""
    tagged = leads.withColumn("tags", tag_list())
    return tagged.withColumns(
        {"tags": F.array_join("tags", "; "), "tag_cnt": F.size("tags")}
    )


def parse_names(leads: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Clean `name` and derive `channel`, `phone_from_name` and `name_clean` from it.

    The derived columns use a second cleaning pass, as does `name_lowered`, which rules match
    against. Also adds the tenant's rule columns.
    """
    name = F.col("_name")
    derived_columns = {
        "name_lowered": F.lower(name),
        "phone_from_name": phone_from_name(name),
        "name_clean": short_name(name, F.col("name_prefixes")),
    }
    return (
        with_lead_rules(leads, rules)
        .withColumn("name", clean_text("name"))
        .withColumn("_name", clean_text("name"))
        .withColumns(derived_columns)
        .withColumn("channel", channel_from_name(F.col("name_lowered")))
        .drop("_name")
    )


def convert_epochs(leads: DataFrame) -> DataFrame:
    """Add the `*_dt` columns as UTC strings, and count invalid epochs in `rejected_cnt`."""
    epochs = [F.col(name) for name in TIME_COLUMN_ALIASES]
    formatted = [format_utc(from_epoch(epoch)) for epoch in epochs]
    rejected = [F.when(F.isnull(from_epoch(epoch)), epoch) for epoch in epochs]
    return leads.withColumns(
        {
            **dict(zip(TIME_COLUMN_ALIASES.values(), formatted)),
            "rejected_cnt": F.size(F.array_compact(F.array(*rejected))),
        }
    )


def enrich_leads(leads: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Add all columns derived from a lead's name, custom fields and tags."""
    return attribute_sources(
        normalize_tags(pivot_custom_fields(parse_names(leads, rules)))
    )


def flatten_leads(leads: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Flatten raw leads into the 32-column export schema. Requires the tenant slug."""
    flag = F.expr(
        "CASE is_deleted WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END"
    )
    time_columns = {name: F.col(alias) for name, alias in TIME_COLUMN_ALIASES.items()}
    enriched = convert_epochs(enrich_leads(leads, rules))
    return enriched.withColumns({**time_columns, "is_deleted": flag}).select(*FLAT_LEAD)
