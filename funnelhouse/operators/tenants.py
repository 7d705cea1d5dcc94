"""Tenant registry lookups: load eligibility, id resolution and time zones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.contacts import normalize_domain
from funnelhouse.functions.text import empty_to_null, normalise_for_comparison, strip
from funnelhouse.functions.times import zone_or_default
from funnelhouse.settings import DEFAULT_TIMEZONE, FALLBACK_TENANTS, LeadRules


def tenant_context(tenants: DataFrame, integrations: DataFrame) -> DataFrame:
    """Return each tenant's CRM account, time zone and any `problem` that blocks loading.

    If a tenant has multiple integrations, the one with the lowest id is used.
    """
    accounts = integrations.groupBy("client_id").agg(
        F.min("id").alias("integration_id"),
        F.min_by("account_domain", "id").alias("domain"),
    )
    problem = (
        F.when(F.isnull("integration_id"), "no_integration")
        .when(F.isnull("account_domain"), "blank_domain")
        .when(F.expr("is_enabled IS NOT TRUE"), "disabled")
    )
    return (
        tenants.withColumnRenamed("id", "client_id")
        .join(accounts, "client_id", "left")
        .select(
            "client_id",
            "client_slug",
            "integration_id",
            normalize_domain("domain").alias("account_domain"),
            zone_or_default(F.col("timezone")).alias("timezone"),
            "is_enabled",
        )
        .withColumns({"problem": problem, "loadable": F.isnull(problem)})
        .drop("is_enabled")
    )


def loadable_tenants(context: DataFrame) -> DataFrame:
    """Return the id and slug of each tenant that is eligible for loading."""
    return context.where("loadable").select("client_id", "client_slug")


def resolve_slugs(
    df: DataFrame, context: DataFrame, fallback: Mapping[str, int] = FALLBACK_TENANTS
) -> DataFrame:
    """Replace a user-entered `client_slug` with `target_slug`, `client_id` and the id's `origin`.

    Slugs are looked up first among tenants with a CRM account, enabled or not, and then in the
    fallback map. Unmatched slugs get a null id.
    """
    registry = (
        context.where("account_domain IS NOT NULL")
        .groupBy(F.col("client_slug").alias("target_slug"))
        .agg(F.min("client_id").alias("registry_id"))
    )
    fallback_map = F.map_from_arrays(
        F.lit(list(fallback)).cast("array<string>"),
        F.lit(list(fallback.values())).cast("array<bigint>"),
    )
    fallback_id = F.try_element_at(fallback_map, "target_slug")
    origin = (
        F.when(F.isnotnull("registry_id"), "registry")
        .when(F.isnotnull(fallback_id), "fallback")
        .otherwise("unresolved")
    )
    normalized = df.withColumn("target_slug", empty_to_null(strip("client_slug")))
    return join_lookup(normalized, registry, ["target_slug"]).select(
        *(name for name in df.columns if name != "client_slug"),
        "target_slug",
        F.coalesce("registry_id", fallback_id).alias("client_id"),
        origin.alias("origin"),
    )


def resolve_tenant_id(context: DataFrame, slug: str) -> int:
    """Return the tenant id for a slug, raising ValueError if the slug is unknown."""
    slug_df = context.sparkSession.range(1).select(F.lit(slug).alias("client_slug"))
    client_id = resolve_slugs(slug_df, context).first().client_id
    if client_id is None:
        raise ValueError(f"unknown tenant slug: {slug!r}")
    return client_id


def select_tenant(context: DataFrame, slug: str | None) -> DataFrame:
    """Filter the context to the tenant with this slug, or return it unchanged if `slug` is None."""
    if slug is None:
        return context
    return context.where(F.col("client_id") == resolve_tenant_id(context, slug))


def with_tenant_slug(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add `client_slug` from the registry, dropping rows of unregistered tenants."""
    slugs = tenants.selectExpr("id AS client_id", "client_slug")
    return join_lookup(df, slugs, ["client_id"], "inner")


def with_lead_rules(df: DataFrame, rules: LeadRules) -> DataFrame:
    """Add `site_marker` (lowercased) and `name_prefixes` from tenant overrides or the defaults."""
    defaults = {
        "site_marker": F.lit(rules.site_marker.lower()),
        "name_prefixes": F.lit(list(rules.name_prefixes)).cast("array<string>"),
    }
    if rules.by_tenant is None:
        return df.withColumns(defaults)
    overrides = rules.by_tenant.select(
        "client_id",
        normalise_for_comparison("site_marker").alias("site_marker"),
        "name_prefixes",
    )
    resolved = {name: F.coalesce(name, default) for name, default in defaults.items()}
    return join_lookup(df, overrides, ["client_id"]).withColumns(resolved)


def with_tenant_zone(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the tenant's time `zone`, using the default if it has no valid one or is unregistered."""
    zones = tenants.select(
        F.col("id").alias("client_id"), zone_or_default(F.col("timezone")).alias("zone")
    )
    return join_lookup(df, zones, ["client_id"]).fillna(DEFAULT_TIMEZONE, ["zone"])
