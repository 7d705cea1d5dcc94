"""Look up display names for the dimension ids on leads.

Dimension keys are not guaranteed to be unique. Each lookup is first deduplicated to the minimum
name per key, so that duplicate rows cannot fan out the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.deals import is_closed, is_lost, is_won
from funnelhouse.functions.times import local_date
from funnelhouse.schemas import FUNNEL_KEY, LEAD_KEY, REASON_KEY, STATUS_KEY

# Fallback labels shown in reports for a missing or unknown loss reason.
REASON_NOT_FILLED = "Причины отказов не заполнены"
REASON_NOT_FOUND = "Причина не найдена в справочнике"


def has_no_reason() -> Column:
    """Check whether the loss reason is unset, which the CRM sends as null or 0."""
    return F.expr("coalesce(loss_reason_id, 0) = 0")


def with_name(
    df: DataFrame, dimension: DataFrame, join_keys: list[str], column: str
) -> DataFrame:
    """Join one name column from a dimension; null if the key is unmatched or has no name."""
    return join_lookup(
        df, dimension.groupBy(*join_keys).agg(F.min(column).alias(column)), join_keys
    )


def label_loss_reason(df: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add `reason`: the tenant's name for the `loss_reason_id`, or a fallback label."""
    reason = F.when(has_no_reason(), REASON_NOT_FILLED).otherwise(
        F.coalesce("loss_reason_name", F.lit(REASON_NOT_FOUND))
    )
    joined = with_name(df, reasons, REASON_KEY, "loss_reason_name")
    return joined.select(*df.columns, reason.alias("reason"))


def lost_leads(leads: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return the current leads that are lost, labeled with their loss reason."""
    columns = [*LEAD_KEY, "pipeline_id", "closed_at", "price", "loss_reason_id"]
    return label_loss_reason(leads.where(is_lost()).select(*columns), reasons)


def lead_mart(
    leads: DataFrame, tenants: DataFrame, statuses: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Denormalize current leads. `outcome` uses the status id because the flags are rarely set."""
    df = join_lookup(
        leads, tenants.selectExpr("id AS client_id", "client_name"), ["client_id"]
    )
    df = with_name(df, statuses, FUNNEL_KEY, "pipeline_name")
    df = with_name(df, statuses, STATUS_KEY, "status_name")
    df = with_name(df, reasons, REASON_KEY, "loss_reason_name")
    return df.select(
        *LEAD_KEY,
        "client_name",
        "pipeline_name",
        "status_name",
        "loss_reason_name",
        F.when(is_won(), "won")
        .when(is_lost(), "lost")
        .when(~is_closed(), "open")
        .alias("outcome"),
        local_date("created_at").alias("created_day"),
        local_date("closed_at").alias("closed_day"),
        "price",
        "source",
    )
