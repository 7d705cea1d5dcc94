"""Per-tenant cursors for incremental extraction: read bounds and sync state updates.

The cursor is not a streaming watermark. It is scoped to one tenant and never drops data: late
changes are captured by re-reading an overlap window, and the version log tolerates the duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import OrderedGroups, group_row_number
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.text import null_to_empty, strip
from funnelhouse.functions.times import (
    MINUTE,
    from_epoch,
    to_micros,
    instant,
    parse_since,
)
from funnelhouse.operators.tenants import loadable_tenants
from funnelhouse.schemas import SYNC_KEY
from funnelhouse.settings import DEFAULT_OVERLAP_MINUTES, LEADS_ENTITY

MAX_ERROR_LENGTH = 10_000
_STATE_COLUMNS = ["watermark_updated_at", "last_success_at", "last_error"]


def validate_overlap(minutes: int) -> None:
    """Raise ValueError unless the overlap is a non-negative integer number of minutes."""
    if isinstance(minutes, bool) or not isinstance(minutes, int) or minutes < 0:
        raise ValueError(
            f"the overlap must be whole minutes, 0 or more, not {minutes!r}"
        )


def sync_bounds(
    context: DataFrame,
    state: DataFrame,
    overlap_minutes: int = DEFAULT_OVERLAP_MINUTES,
    full_refresh: bool = False,
) -> DataFrame:
    """Return each loadable tenant's sync `mode` and, if incremental, its lower bound `since`."""
    validate_overlap(overlap_minutes)
    cursor = F.unix_micros("watermark_updated_at")
    since = F.when(
        F.lit(not full_refresh), cursor - to_micros(overlap_minutes * MINUTE)
    )
    return (
        loadable_tenants(context)
        .join(lead_cursors(state), "client_id", "left")
        .withColumn("since", F.timestamp_micros(since))
        .withColumn("mode", F.expr("if(since IS NULL, 'full', 'incremental')"))
    )


def lead_state(state: DataFrame) -> DataFrame:
    """Return the lead sync state, one row per tenant."""
    return state.where(F.col("entity") == LEADS_ENTITY).drop("entity")


def lead_cursors(state: DataFrame) -> DataFrame:
    """Return the lead cursor for each tenant that has sync state."""
    return lead_state(state).select("client_id", "watermark_updated_at")


def updated_between(since: Column, until: Column) -> Column:
    """Check whether a raw lead's update time is valid and within the inclusive range."""
    return F.coalesce(
        from_epoch(F.col("updated_at")).between(since, until), F.lit(False)
    )


def is_within_bounds(until: datetime) -> Column:
    """Check whether a raw lead, joined with its tenant's `since`, belongs in the batch."""
    return F.isnull("since") | updated_between(F.col("since"), instant(until))


def changed_leads(leads: DataFrame, bounds: DataFrame, until: datetime) -> DataFrame:
    """Return raw leads within their tenant's bounds, ranked by update time, id and arrival."""
    with_bounds = join_lookup(
        leads, bounds.select("client_id", "since"), ["client_id"], "inner"
    )
    columns = ["record_id", "client_id", "id", "updated_at"]
    changed = materialize(with_bounds.where(is_within_bounds(until)).select(*columns))
    nulls_last = changed.withColumns(
        {"undated": F.isnull("updated_at"), "no_id": F.isnull("id")}
    )
    order_by = ["undated", "updated_at", "no_id", "id", "record_id"]
    tenant_groups = OrderedGroups.of(nulls_last, ["client_id"], order_by)
    return (
        tenant_groups.annotate(rank=group_row_number()).rows().select(*columns, "rank")
    )


def parse_since_bounds(runs: DataFrame) -> DataFrame:
    """Parse `since_text` into a timestamp for each run that specifies a lower bound."""
    raw_bounds = (
        runs.where("since_text IS NOT NULL").select("run_id", "since_text").distinct()
    )
    parsed = raw_bounds.select(
        "run_id", parse_since(F.col("since_text")).alias("since")
    )
    return parsed.withColumn("is_valid", F.isnotnull("since"))


def attributable_runs(runs: DataFrame) -> DataFrame:
    """Trim `entity` and keep the runs with a positive tenant id and a non-empty entity."""
    return runs.withColumn("entity", strip("entity")).where(
        "client_id > 0 AND entity != ''"
    )


def derive_state_updates(runs: DataFrame) -> DataFrame:
    """Return the latest run to set each state column, and its `value`, per tenant and entity.

    A load moves the cursor, even backwards. A load or an empty run counts as a success and clears
    the error. A failure only sets the error. Each column is a maximum over run time, so the
    aggregation is unaffected by run order or duplicates and works for both batch and streaming.
    """
    loaded = F.expr("outcome = 'loaded' AND batch_max IS NOT NULL")
    succeeded = loaded | F.expr("outcome = 'empty'")
    failed = F.expr("outcome = 'failed'")

    def get_latest(condition: Column, value: Column) -> Column:
        return F.max(
            F.when(condition, F.struct("run_at", "run_id", value.alias("value")))
        )

    return (
        attributable_runs(runs)
        .where(succeeded | failed)
        .groupBy(*SYNC_KEY)
        .agg(
            get_latest(loaded, F.col("batch_max")).alias("new_watermark_updated_at"),
            get_latest(succeeded, F.col("run_at")).alias("new_last_success_at"),
            get_latest(F.lit(True), F.when(failed, _truncate_error("error"))).alias(
                "new_last_error"
            ),
        )
    )


def apply_state_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the state rows to upsert. Columns that no run set keep their current values."""
    columns = (
        f"if(new_{c} IS NULL, {c}, new_{c}.value) AS {c}" for c in _STATE_COLUMNS
    )
    return updates.join(state, SYNC_KEY, "left").selectExpr(*SYNC_KEY, *columns)


def _truncate_error(column_name: str) -> Column:
    message = strip(null_to_empty(column_name))
    truncated = F.concat(F.substring(message, 1, MAX_ERROR_LENGTH - 3), F.lit("..."))
    return F.when(F.length(message) > MAX_ERROR_LENGTH, truncated).otherwise(message)
