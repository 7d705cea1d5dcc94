"""Definitions of won deals, lost deals and revenue, shared by all reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.schemas import MONEY_TOTAL_TYPE
from funnelhouse.settings import LOST_STATUS_ID, WON_STATUS_ID


def is_won() -> Column:
    """Return whether the lead was closed as won."""
    return F.col("status_id") == WON_STATUS_ID


def is_lost() -> Column:
    """Return whether the lead was closed as lost."""
    return F.col("status_id") == LOST_STATUS_ID


def is_closed() -> Column:
    """Return whether the lead is won or lost. A null status gives null: neither closed nor open."""
    return F.col("status_id").isin(WON_STATUS_ID, LOST_STATUS_ID)


def budget() -> Column:
    """Return the lead's price if positive, else null. Zero or negative means none was entered."""
    return F.when(F.col("price") > 0, F.col("price"))


def as_money_total(amount: Column) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def budget_total(condition: Column) -> Column:
    """Sum the budgets of the leads that match the condition, defaulting to 0."""
    return as_money_total(F.sum(F.when(condition, budget())))


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions for `won_cnt`, `lost_cnt` and `won_sum`."""
    return [
        F.count_if(is_won()).alias("won_cnt"),
        F.count_if(is_lost()).alias("lost_cnt"),
        budget_total(is_won()).alias("won_sum"),
    ]


def summed(metric_cols: Iterable[str]) -> list[Column]:
    """Sum each count or `*_sum` money column, keeping its name and defaulting to 0."""
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in metric_cols}
    return [
        (as_money_total(total) if name.endswith("_sum") else total).alias(name)
        for name, total in totals.items()
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def win_rate() -> Column:
    """Return the fraction of closed deals that were won, using the `sales_aggregates` columns."""
    return safe_divide(F.col("won_cnt"), F.col("won_cnt") + F.col("lost_cnt"))
