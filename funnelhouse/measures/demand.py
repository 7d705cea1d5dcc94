"""Demand metrics: inbound lead volume over time, search terms and tag co-occurrence."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import (
    join_lookup,
    get_latest_records,
    repartition_to_cores,
)
from funnelhouse.functions.deals import is_won, safe_divide
from funnelhouse.functions.text import normalise_for_comparison
from funnelhouse.functions.times import local_date, local_hour
from funnelhouse.operators.facts import has_valid_id
from funnelhouse.operators.flatten import tag_list
from funnelhouse.operators.tenants import with_tenant_zone

# A sketch with this many counters overcounts by at most 0.04% of all leads.
_MAX_TRACKED_TERMS = 10_000


def daily_inbound(leads: DataFrame) -> DataFrame:
    """Count current leads by tenant and local creation date. Days with no leads are omitted."""
    with_day = leads.where("created_at IS NOT NULL").withColumn(
        "day", local_date("created_at")
    )
    return with_day.groupBy("client_id", "day").agg(F.count("*").alias("cnt"))


def inbound_by_local_hour(leads: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count current leads by creation weekday (Monday is 1) and hour in the tenant's time zone."""
    time_zone = F.col("zone")
    hourly_counts = (
        with_tenant_zone(leads.where("created_at IS NOT NULL"), tenants)
        .groupBy(
            "client_id",
            (F.weekday(local_date("created_at", time_zone)) + 1).alias("weekday"),
            local_hour("created_at", time_zone).alias("hour"),
        )
        .agg(F.count("*").alias("lead_cnt"), F.count_if(is_won()).alias("won_cnt"))
    )
    tenant_total = F.sum("lead_cnt").over(Window.partitionBy("client_id"))
    return hourly_counts.withColumn(
        "share", safe_divide(F.col("lead_cnt"), tenant_total)
    )


def inbound_spikes(leads: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute daily lead count z-scores against a trailing baseline; missing days count as 0."""
    day_window = Window.partitionBy("client_id").orderBy(F.unix_date("day"))
    baseline = day_window.rangeBetween(-baseline_days, -1)
    # Use decimals so that the variance of a constant baseline is exactly 0.
    count = F.col("cnt").cast("decimal(13,0)")
    total, sum_sq = (
        F.coalesce(F.sum(x).over(baseline), F.lit(0)) for x in (count, count * count)
    )
    stats = daily_inbound(leads).withColumns(
        {
            "age": F.datediff("day", F.min("day").over(day_window)),
            "baseline_mean": total.cast("double") / baseline_days,
            "baseline_sd": F.sqrt(sum_sq * baseline_days - total * total)
            / baseline_days,
        }
    )
    z_score = F.expr("try_divide(cnt - baseline_mean, baseline_sd)")
    return (
        stats.where(F.col("age") >= baseline_days)
        .drop("age")
        .withColumn("z_score", z_score)
    )


def frequent_search_terms(leads: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find search terms used by at least `min_share` of the current leads that have a term.

    Terms have a very long tail, so tasks exchange fixed-size sketches rather than counts. The
    sketch never undercounts, so there are no false negatives.
    """
    terms = leads.select(normalise_for_comparison("utm_term").alias("term")).where(
        "term IS NOT NULL"
    )
    top_k = 2 * math.ceil(1 / min_share)
    summary = terms.agg(
        F.expr(f"approx_top_k(term, {top_k}, {max(top_k, _MAX_TRACKED_TERMS)}) AS top"),
        F.count("*").alias("total_cnt"),
    )
    term_counts = summary.selectExpr("inline(top) AS (term, lead_cnt)", "total_cnt")
    return term_counts.where(F.expr("lead_cnt / total_cnt") >= min_share)


def tag_pair_lift(raw_leads: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of tags on the same lead.

    Leads are pre-aggregated by tag set, so pairs are generated once per distinct set.
    """
    latest = get_latest_records(
        raw_leads.where(has_valid_id("id")), ["client_id", "id"], ["record_id"]
    )
    tag_sets = materialize(
        latest.groupBy(
            "client_id", F.array_remove(tag_list(), "").alias("tags")
        ).count()
    )
    exploded_tags = tag_sets.selectExpr("*", "posexplode(tags) AS (place, tag)")
    pairs = (
        # Repartition to spread pair generation for a very long tag list across tasks.
        repartition_to_cores(exploded_tags, "client_id", "tag")
        .selectExpr("*", "explode(slice(tags, place + 2, size(tags))) AS tag_b")
        .groupBy("client_id", F.col("tag").alias("tag_a"), "tag_b")
        .agg(F.sum("count").alias("pair_cnt"))
    )
    tag_counts = exploded_tags.groupBy("client_id", "tag").agg(
        F.sum("count").alias("cnt")
    )
    for side in "ab":
        side_counts = tag_counts.selectExpr(
            "client_id", f"tag AS tag_{side}", f"cnt AS {side}_cnt"
        )
        pairs = join_lookup(pairs, side_counts, ["client_id", f"tag_{side}"])
    tenant_totals = tag_sets.groupBy("client_id").agg(F.sum("count").alias("lead_cnt"))
    return join_lookup(pairs, tenant_totals, ["client_id"]).selectExpr(
        "client_id",
        "tag_a",
        "tag_b",
        "pair_cnt",
        "a_cnt",
        "b_cnt",
        "double(pair_cnt) * lead_cnt / (double(a_cnt) * b_cnt) AS lift",
    )
