"""Which local day an event belongs to, and which days are reported."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.distributed.skipping import build_lower_bound_filter
from funnelhouse.functions.times import HOUR, instant, local_date
from funnelhouse.operators.tenants import with_tenant_zone
from funnelhouse.operators.versions import current_leads
from funnelhouse.schemas import LEAD_KEY
from funnelhouse.settings import DEFAULT_TIMEZONE

# No zone's yesterday began longer ago than this, even across a change of the clocks.
_MAX_LOOKBACK = 51 * HOUR


@dataclass(frozen=True)
class ReportDays:
    """Yesterday as of `now`, which is reported even if nothing happened on it."""

    now: datetime
    # Also report every day on which one of the tenant's leads was created or closed.
    with_history: bool = False
    # One zone for everybody, or the tenants table to give each tenant its own.
    zone: str | DataFrame = DEFAULT_TIMEZONE

    def with_yesterday(self, rows: DataFrame) -> DataFrame:
        """Add the `zone` of each row's tenant, and the date of `yesterday` there."""
        if isinstance(self.zone, str):
            zoned = rows.withColumn("zone", F.lit(self.zone))
        else:
            zoned = with_tenant_zone(rows, self.zone)
        today = local_date(instant(self.now), F.col("zone"))
        return zoned.withColumn("yesterday", F.date_sub(today, 1))

    def current_leads(self, log: DataFrame) -> DataFrame:
        """The current state of every lead that can count on a reported day.

        For yesterday these are the leads of which some version was created or closed lately. A
        later version may have undone that, so the log is read again, but only from those versions
        on: no older one can be current.
        """
        if self.with_history:
            return current_leads(log)
        # Once stored, their true size is known, and if it is small the log need not be shuffled.
        recent = log.where(self._is_recent()).groupBy(*LEAD_KEY)
        candidates = materialize(recent.agg(F.max("version").alias("version")))
        can_be_current = build_lower_bound_filter(
            candidates, "lead_id", "version", self.now - _MAX_LOOKBACK
        )
        keys = candidates.select(*LEAD_KEY)
        return current_leads(
            join_lookup(log.where(can_be_current), keys, LEAD_KEY, "left_semi")
        )

    def events(self, leads: DataFrame) -> DataFrame:
        """Each creation and closing on a reported day: the lead with `basis`, `event_at`, `day`."""
        if not self.with_history:
            leads = leads.where(self._is_recent())
        both = (
            "stack(2, 'created', created_at, 'closed', closed_at) AS (basis, event_at)"
        )
        events = (
            self.with_yesterday(leads)
            .selectExpr("*", both)
            .where("event_at IS NOT NULL")
            .withColumn("day", local_date("event_at", F.col("zone")))
        )
        return events if self.with_history else events.where("day = yesterday")

    def _is_recent(self) -> Column:
        """A plain range, which reaches the scan where a test of the local date would not."""
        span = instant(self.now - _MAX_LOOKBACK), instant(self.now)
        return F.col("created_at").between(*span) | F.col("closed_at").between(*span)


def leads_of_local_day(log: DataFrame, tenants: DataFrame, now: datetime) -> DataFrame:
    """A row for each lead created, and each lead closed, yesterday in its tenant's own zone."""
    yesterday = ReportDays(now, zone=tenants)
    events = yesterday.events(yesterday.current_leads(log))
    return events.select(
        *LEAD_KEY, "basis", "day", "event_at", "pipeline_id", "status_id", "price"
    )
