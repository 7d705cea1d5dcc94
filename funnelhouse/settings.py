"""Business constants and deployment-specific rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The CRM's two terminal statuses, shared by every funnel.
WON_STATUS_ID = 142
LOST_STATUS_ID = 143

DEFAULT_TIMEZONE = "Asia/Yekaterinburg"
DEFAULT_OVERLAP_MINUTES = 10
LEADS_ENTITY = "leads"

# Maps legacy slugs that predate the tenant registry to their tenant ids.
FALLBACK_TENANTS = {"legacy_studio": 1}


@dataclass(frozen=True)
class LeadRules:
    """Text patterns used for lead name parsing and source attribution."""

    # The website domain. Leads that mention it are attributed to the website form.
    site_marker: str = "shop.example"
    # Prefixes that the CRM adds to the names of auto-created leads.
    name_prefixes: tuple[str, ...] = ("Новый лид ", "Новый лид: ", "Сделка по звонку ")
    # Per-tenant overrides by `client_id`. A blank marker or null list falls back to the value above.
    by_tenant: DataFrame | None = None


DEFAULT_RULES = LeadRules()
