"""Contact-level metrics, with contacts identified by phone and e-mail within a tenant.

Placeholder phone numbers can be shared by any number of leads. To avoid skew, no function
self-joins leads on phone or collects all leads for a phone number in one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.components import connected_components
from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.ordered import (
    OrderedGroups,
    group_row_number,
    lag_non_null,
    running_sum,
)
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.deals import as_money_total, budget, is_won
from funnelhouse.functions.text import normalise_for_comparison
from funnelhouse.functions.times import (
    SECOND,
    to_micros,
    local_date,
    elapsed_whole_units,
)
from funnelhouse.schemas import LEAD_KEY
from funnelhouse.settings import WON_STATUS_ID

MIN_PHONE_LENGTH = 10
_CALLER_KEY = ["client_id", "caller"]
# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def repeat_enquiries(leads: DataFrame) -> DataFrame:
    """Link each current lead to the previous lead with the same phone number.

    The repeat is classified as 'duplicate' if the previous lead was still open, 'returning_buyer'
    if it was won, and 'retry' otherwise.
    """
    enquiry_cols = ["lead_id", "created_at", "closed_at", "status_id"]
    with_phone = leads.where("created_at IS NOT NULL AND phone != ''")
    enquiries = materialize(with_phone.select("client_id", "phone", *enquiry_cols))
    by_phone = OrderedGroups.of(
        enquiries, ["client_id", "phone"], ["created_at", "lead_id"]
    )
    with_previous = by_phone.annotate(
        before=lag_non_null(F.struct(*enquiry_cols)), enquiry_no=group_row_number()
    ).rows()
    repeat_kind = (
        F.when(
            F.expr("before.closed_at IS NULL OR before.closed_at > created_at"),
            "duplicate",
        )
        .when(F.col("before.status_id") == WON_STATUS_ID, "returning_buyer")
        .otherwise("retry")
    )
    return with_previous.where("enquiry_no > 1").select(
        *LEAD_KEY,
        F.col("before.lead_id").alias("previous_lead_id"),
        "enquiry_no",
        elapsed_whole_units("before.created_at", "created_at", SECOND).alias(
            "gap_seconds"
        ),
        repeat_kind.alias("kind"),
    )


def touch_attribution(
    leads: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution.

    A sale's touches are the won lead and the caller's enquiries in the preceding `lookback` window.
    Two passes over each caller's timeline avoid a range join of sales to touches: the first counts
    each sale's touches, and the second sums the shares of the sales whose window covers each lead.
    """
    enquiries = leads.where("created_at IS NOT NULL").select(
        *LEAD_KEY,
        F.coalesce(
            _phone_contact("phone", 1), F.expr("concat('lead:', lead_id)")
        ).alias("caller"),
        F.expr("nullif(source, '') AS source"),
        F.unix_micros("created_at").alias("created"),
        F.when(is_won(), budget()).alias("revenue"),
    )
    touch_counts = _count_touches(materialize(enquiries), lookback)
    # Use decimals so that adding and later subtracting a share cancels exactly.
    share_delta = F.expr(
        "CAST(coalesce(revenue * opens / touch_cnt, 0) AS decimal(38,16))"
    )
    running_totals = _caller_timelines(touch_counts, lookback).annotate(
        covering_cnt=running_sum(F.col("opens")), shares=running_sum(share_delta)
    )
    touches = running_totals.rows().where(
        "opens = 0 AND (covering_cnt > 0 OR revenue IS NOT NULL)"
    )
    last_and_linear_credits = touches.selectExpr(
        "client_id",
        "source",
        "revenue AS last_touch",
        "shares + coalesce(revenue / touch_cnt, 0) AS linear",
    )
    first_touch_credits = touch_counts.where("revenue IS NOT NULL").selectExpr(
        "client_id",
        "if(touch_cnt > 1, first_source, source) AS source",
        "revenue AS first_touch",
    )
    return (
        last_and_linear_credits.unionByName(
            first_touch_credits, allowMissingColumns=True
        )
        .groupBy("client_id", "source")
        .agg(
            as_money_total(F.sum("first_touch")).alias("first_touch_sum"),
            as_money_total(F.sum("last_touch")).alias("last_touch_sum"),
            F.sum("linear").cast("double").alias("linear_sum"),
        )
    )


def contact_clusters(leads: DataFrame) -> DataFrame:
    """Cluster current leads into customers by transitively matching phones and e-mail addresses.

    Each shared contact is represented by an anchor, its lowest lead id. Only leads with multiple
    distinct anchors add edges, so connected components runs on a graph far smaller than the table.
    """
    contacts = F.array(
        _phone_contact("phone", MIN_PHONE_LENGTH),
        _phone_contact("phone_from_name", MIN_PHONE_LENGTH),
        F.concat(F.lit("mail:"), normalise_for_comparison("email")),
    )
    lead_contacts = materialize(
        leads.select(*LEAD_KEY, F.array_compact(contacts).alias("contacts"))
    )
    exploded = lead_contacts.selectExpr(
        *LEAD_KEY, "explode(array_distinct(contacts)) AS contact"
    )
    anchors = (
        exploded.groupBy("client_id", "contact")
        .agg(F.min("lead_id").alias("anchor"), F.count("*").alias("lead_cnt"))
        .where("lead_cnt > 1")
    )
    lead_anchors = materialize(
        join_lookup(exploded, anchors, ["client_id", "contact"], "inner")
        .groupBy(*LEAD_KEY)
        .agg(F.min("anchor").alias("node"), F.collect_set("anchor").alias("anchors"))
    )
    edges = lead_anchors.selectExpr(
        "client_id", "explode(anchors) AS high", "node AS low"
    )
    roots = connected_components(edges.where("high > low"), "client_id")
    members = join_lookup(lead_anchors, roots, ["client_id", "node"]).selectExpr(
        *LEAD_KEY, "coalesce(root, node) AS cluster_id"
    )
    sizes = members.groupBy("client_id", "cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = join_lookup(members, sizes, ["client_id", "cluster_id"])
    return lead_contacts.join(clustered, LEAD_KEY, "left").selectExpr(
        *LEAD_KEY,
        "coalesce(cluster_id, lead_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def approx_distinct_contacts(version_log: DataFrame) -> DataFrame:
    """Estimate distinct phone numbers per tenant and month, per tenant, and overall.

    The log is read once, into a HyperLogLog sketch per tenant and month; totals merge the sketches.
    """
    monthly_sketches = (
        version_log.where("created_at IS NOT NULL AND phone != ''")
        .groupBy("client_id", F.trunc(local_date("created_at"), "month").alias("month"))
        .agg(F.hll_sketch_agg("phone", _SKETCH_BITS).alias("phones"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("phones"))
    return monthly_sketches.rollup("client_id", "month").agg(
        estimate.alias("contact_cnt")
    )


def _phone_contact(col_name: str, min_length: int) -> Column:
    return F.when(F.length(col_name) >= min_length, F.concat(F.lit("tel:"), col_name))


def _caller_timelines(enquiries: DataFrame, lookback: timedelta) -> OrderedGroups:
    """Order each caller's leads newest first, with boundary markers for each sale's lookback.

    `opens` is 0 for a lead, 1 where a window opens and -1 where it closes. Markers sort after leads
    with the same timestamp, so a window excludes its newer boundary and includes its older one.
    """
    lookback_micros = to_micros(lookback)
    events = enquiries.selectExpr(
        "*",
        f"stack(3, -created, 0, -created, 1, {lookback_micros} - created, -1) AS (age, opens)",
    ).where("opens = 0 OR revenue IS NOT NULL")
    with_sort_keys = events.withColumns(
        {"is_mark": F.expr("opens != 0"), "reverse_id": F.bitwise_not("lead_id")}
    )
    return OrderedGroups.of(
        with_sort_keys, _CALLER_KEY, ["age", "is_mark", "reverse_id"]
    )


def _count_touches(enquiries: DataFrame, lookback: timedelta) -> DataFrame:
    """Add each sale's `touch_cnt` and the source of the oldest lead in its lookback window."""
    timelines = _caller_timelines(enquiries, lookback).annotate(
        leads_passed=running_sum(F.expr("if(opens = 0, 1, 0)")),
        oldest=lag_non_null(F.expr("if(opens = 0, struct(source), NULL)")),
    )
    by_lead = timelines.rows().groupBy(*enquiries.columns)
    return materialize(
        by_lead.agg(
            F.expr("1 - sum(opens * leads_passed) AS touch_cnt"),
            F.expr("max(if(opens = -1, oldest.source, NULL)) AS first_source"),
        )
    )
