"""Build typed, versioned fact rows from raw leads or the flat CSV."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.numbers import coerce_number
from funnelhouse.functions.text import empty_to_null
from funnelhouse.functions.times import from_epoch, instant, parse_lead_time
from funnelhouse.operators.flatten import enrich_leads
from funnelhouse.schemas import LEAD_FACT, TIME_COLUMN_ALIASES
from funnelhouse.settings import DEFAULT_RULES, LeadRules

_COLUMN_RENAMES = {"id": "lead_id", "responsible_user_id": "manager_id"}
_TEXT_COLUMNS = [name for name, data_type in LEAD_FACT.items() if data_type == "string"]
_CSV_NUMERIC_TYPES = {
    name: data_type
    for name, data_type in LEAD_FACT.items()
    if data_type not in ("string", "timestamp")
    and name not in ("client_id", "is_deleted")
}


def build_lead_facts(
    leads: DataFrame,
    loaded_at: datetime,
    rules: LeadRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per raw lead with a valid id, with the `keep` columns first."""
    return drop_invalid_ids(cast_raw_leads(leads, loaded_at, rules, keep))


def cast_raw_leads(
    leads: DataFrame, loaded_at: datetime, rules: LeadRules, keep: Sequence[str]
) -> DataFrame:
    """Clean, attribute and cast raw leads without validating ids. Requires the tenant slug."""
    typed = enrich_leads(leads, rules).withColumns(
        {
            **{name: from_epoch(F.col(name)) for name in TIME_COLUMN_ALIASES},
            "is_deleted": F.expr("if(is_deleted, 1, 0)"),
        }
    )
    return _to_fact_rows(typed.withColumnsRenamed(_COLUMN_RENAMES), loaded_at, keep)


def cast_flat_leads(
    leads: DataFrame, loaded_at: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per flat lead with a valid id. Unparseable values become null.

    All input columns are strings except `client_id`, which identifies the target tenant.
    """
    typed = leads.withColumnsRenamed(_COLUMN_RENAMES).withColumns(
        {
            **{
                name: coerce_number(name, data_type)
                for name, data_type in _CSV_NUMERIC_TYPES.items()
            },
            **{
                name: parse_lead_time(alias)
                for name, alias in TIME_COLUMN_ALIASES.items()
            },
            "is_deleted": F.expr("if(lower(is_deleted) IN ('1', 'true'), 1, 0)"),
        }
    )
    return drop_invalid_ids(_to_fact_rows(typed, loaded_at, keep))


def has_valid_id(column_name: str = "lead_id") -> Column:
    """Check whether a lead id is valid for loading. CRM ids are always positive."""
    return F.col(column_name) > 0


def drop_invalid_ids(facts: DataFrame) -> DataFrame:
    """Drop rows whose lead id is null or not positive."""
    return facts.where(has_valid_id())


def assign_version(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add `etl_loaded_at` and `version` (the update time, falling back to the load time)."""
    load_ts = instant(loaded_at)
    return df.withColumns(
        {"etl_loaded_at": load_ts, "version": F.coalesce("updated_at", load_ts)}
    )


def _to_fact_rows(
    leads: DataFrame, loaded_at: datetime, keep: Sequence[str]
) -> DataFrame:
    aliases = {alias: F.col(name) for name, alias in TIME_COLUMN_ALIASES.items()}
    strings = {name: empty_to_null(name) for name in _TEXT_COLUMNS}
    return (
        assign_version(leads, loaded_at)
        .withColumns(aliases | strings)
        .select(*keep, *LEAD_FACT)
    )
