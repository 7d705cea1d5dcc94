"""Data quality checks for issues that silently distort reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.deals import budget, is_closed, is_lost, is_won, safe_divide
from funnelhouse.operators.custom_fields import cleaned_fields
from funnelhouse.operators.flatten import enrich_leads
from funnelhouse.operators.labels import has_no_reason
from funnelhouse.schemas import FUNNEL_KEY, REASON_KEY, STATUS_KEY
from funnelhouse.settings import DEFAULT_RULES, LeadRules


def fact_quality_profile(leads: DataFrame) -> DataFrame:
    """Count the current leads that fail each data quality check, per tenant."""
    checks = {
        "no_source_cnt": F.expr("coalesce(source, '') = ''"),
        "no_funnel_cnt": F.expr("pipeline_id IS NULL OR status_id IS NULL"),
        "no_created_cnt": F.isnull("created_at"),
        "undated_close_cnt": is_closed() & F.isnull("closed_at"),
        "closed_early_cnt": F.expr("closed_at < created_at"),
        "unpriced_won_cnt": is_won() & F.isnull(budget()),
        "no_reason_cnt": is_lost() & has_no_reason(),
        "deleted_cnt": F.expr("is_deleted = 1"),
    }
    counts = (F.count_if(condition).alias(name) for name, condition in checks.items())
    return leads.groupBy("client_id").agg(F.count("*").alias("lead_cnt"), *counts)


def dimension_orphans(
    leads: DataFrame, tenants: DataFrame, statuses: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Find tenant, funnel, status and loss reason keys in current leads with no dimension row."""
    usage = leads.groupBy(*STATUS_KEY, "loss_reason_id").agg(
        F.count("*").alias("lead_cnt"), F.max("version").alias("last_version")
    )
    dimensions = {
        "has_tenant": (tenants.withColumnRenamed("id", "client_id"), ["client_id"]),
        "has_funnel": (statuses, FUNNEL_KEY),
        "has_status": (statuses, STATUS_KEY),
        "has_reason": (reasons, REASON_KEY),
    }
    for flag, (table, keys) in dimensions.items():
        usage = join_lookup(
            usage, table.select(*keys).distinct().withColumn(flag, F.lit(True)), keys
        )
    orphan_checks = """stack(4,
        'tenant', NULL, client_id, has_tenant IS NULL,
        'funnel', NULL, pipeline_id, has_funnel IS NULL,
        'status', pipeline_id, status_id, has_funnel AND has_status IS NULL,
        'loss_reason', NULL, loss_reason_id, loss_reason_id != 0 AND has_reason IS NULL
    ) AS (kind, pipeline_id, missing_id, is_missing)"""
    return (
        usage.selectExpr("client_id", "lead_cnt", "last_version", orphan_checks)
        .where("is_missing AND missing_id IS NOT NULL")
        .groupBy("client_id", "kind", "pipeline_id", "missing_id")
        .agg(
            F.sum("lead_cnt").alias("lead_cnt"),
            F.max("last_version").alias("last_version"),
        )
    )


def status_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return added, removed, renamed and reordered statuses for each tenant in `incoming`."""

    def deduplicate_statuses(statuses: DataFrame, prefix: str) -> DataFrame:
        return statuses.groupBy(*STATUS_KEY).agg(
            F.min("status_name").alias(f"{prefix}_name"),
            F.min("sort").alias(f"{prefix}_sort"),
        )

    to_replace = join_lookup(
        existing, incoming.select("client_id").distinct(), ["client_id"], "left_semi"
    )
    change_type = """CASE
        WHEN old_sort IS NULL THEN 'added'
        WHEN new_sort IS NULL THEN 'removed'
        WHEN old_name IS DISTINCT FROM new_name THEN 'renamed'
        WHEN old_sort != new_sort THEN 'reordered'
    END AS change"""
    return (
        deduplicate_statuses(to_replace, "old")
        .join(deduplicate_statuses(incoming, "new"), STATUS_KEY, "full")
        .selectExpr(
            *STATUS_KEY, change_type, "old_name", "new_name", "old_sort", "new_sort"
        )
        .where("change IS NOT NULL")
    )


def attribution_audit(
    raw_leads: DataFrame, rules: LeadRules = DEFAULT_RULES
) -> DataFrame:
    """Count each tenant's records by the attribution rule that determined their source.

    `overruled_cnt` counts records where the rule overrode a non-empty source field, which helps
    identify rules that match too broadly for a tenant.
    """
    is_overruled = (
        "source_rule != 'source_field' AND lower(source_field) NOT IN ('', source)"
    )
    rule_counts = (
        enrich_leads(raw_leads, rules)
        .groupBy("client_id", "source_rule")
        .agg(
            F.count("*").alias("record_cnt"),
            F.count_if(F.expr(is_overruled)).alias("overruled_cnt"),
        )
    )
    tenant_total = F.sum("record_cnt").over(Window.partitionBy("client_id"))
    return rule_counts.withColumn(
        "share", safe_divide(F.col("record_cnt"), tenant_total)
    )


def custom_field_census(raw_leads: DataFrame) -> DataFrame:
    """Profile the usage and completeness of each tenant's custom fields."""
    # Sorting makes duplicate fields within a record adjacent, with populated ones first. Counting
    # only the first occurrence avoids two distinct counts of records in the aggregation.
    flagged_fields = """inline(transform(fields, (field, i) -> struct(
        field.code AS field_code,
        field.name AS field_name,
        field.values AS values,
        i = 0 OR field.code != fields[i - 1].code OR field.name != fields[i - 1].name AS is_first
    )))"""
    field_key = ["client_id", "field_code", "field_name"]
    return (
        raw_leads.select(
            "client_id", F.sort_array(cleaned_fields(), asc=False).alias("fields")
        )
        .selectExpr("client_id", flagged_fields)
        .selectExpr(
            *field_key, "is_first", "posexplode_outer(values) AS (place, value)"
        )
        .groupBy(*field_key)
        .agg(
            F.expr("count_if(is_first AND coalesce(place, 0) = 0) AS record_cnt"),
            F.expr("count_if(is_first AND place = 0) AS filled_cnt"),
            F.expr("count(DISTINCT value) AS distinct_value_cnt"),
            F.expr("coalesce(max(length(value)), 0) AS max_length"),
        )
    )
