"""Views over the append-only log of lead versions.

Status, funnel and closing time change between versions. Filter on them only after applying these
views: filtering first could return a stale version.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.ordered import OrderedGroups, split_skewed_groups
from funnelhouse.distributed.shuffles import get_latest_records
from funnelhouse.functions.times import instant
from funnelhouse.schemas import LEAD_KEY

TRACKED_COLUMNS = ["pipeline_id", "status_id", "manager_id", "price"]


def current_leads(log: DataFrame) -> DataFrame:
    """Return the latest version of each lead, breaking ties by the most recent load."""
    return get_latest_records(log, LEAD_KEY, ["version", "load_seq"]).drop("load_seq")


def deduplicate_versions(log: DataFrame) -> DataFrame:
    """Remove duplicates caused by overlaps and retries, keeping each version's latest load."""
    return get_latest_records(log, [*LEAD_KEY, "version"], ["load_seq"])


def lead_history(log: DataFrame, *columns: str) -> OrderedGroups:
    """Return each lead's deduplicated versions in order, with the given columns."""
    regular, skewed = split_skewed_groups(
        log.select(*LEAD_KEY, "version", "load_seq", *columns), LEAD_KEY
    )
    return OrderedGroups.from_parts(
        # Repartition by lead so that deduplication and all later windows share one shuffle.
        deduplicate_versions(regular.repartition(*LEAD_KEY)),
        None if skewed is None else deduplicate_versions(skewed),
        LEAD_KEY,
        ["version"],
    )


def history_intervals(log: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each lead's funnel, status, manager and price."""
    runs = lead_history(log, *TRACKED_COLUMNS).runs(*TRACKED_COLUMNS)
    return runs.select(
        *LEAD_KEY,
        F.col("first.version").alias("valid_from"),
        F.col("next.version").alias("valid_to"),
        *TRACKED_COLUMNS,
        F.col("row_cnt").alias("version_cnt"),
    )


def leads_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot by load time; `superseded` if a newer version now exists."""
    state = F.struct("version", *TRACKED_COLUMNS, "closed_at", "source")
    sort_key = F.when(
        F.col("etl_loaded_at") <= instant(as_of), F.struct("version", "load_seq")
    )
    return (
        log.groupBy(*LEAD_KEY)
        .agg(
            F.max_by(state, sort_key).alias("known"),
            F.max("version").alias("last_version"),
        )
        .where("known IS NOT NULL")
        .selectExpr(*LEAD_KEY, "known.*", "last_version > known.version AS superseded")
    )
