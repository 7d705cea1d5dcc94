"""Short-term forecast of each tenant's daily inbound leads."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.measures.demand import daily_inbound

_DAYS_PER_WEEK = 7


def forecast_inbound(
    leads: DataFrame,
    first_day: date,
    days: int = _DAYS_PER_WEEK,
    half_life_days: float = 42,
) -> DataFrame:
    """Forecast daily lead counts from the history before `first_day`, alongside the actual counts.

    The forecast is the tenant's exponentially weighted daily mean since its first lead, multiplied
    by a weekday factor. Most tenants have too little data to estimate weekly seasonality, so the
    factors are pooled across all tenants.
    """
    decay = 0.5 ** (1 / half_life_days)
    age = F.datediff(F.lit(first_day), "day")
    counts = materialize(daily_inbound(leads).withColumn("age", age))
    history = counts.where("age > 0").withColumn(
        "weighted", F.col("cnt") * F.pow(decay, "age")
    )
    weight_sum = _total_weight(decay, F.greatest(F.max("age"), F.lit(_DAYS_PER_WEEK)))
    levels = history.groupBy("client_id").agg(
        (F.sum("weighted") / (decay * weight_sum)).alias("level")
    )
    factors = F.lit(_weekday_factors(history, decay))
    horizon = F.lit([first_day + timedelta(days=offset) for offset in range(days)])
    return (
        levels.withColumn("day", F.explode(horizon))
        .join(counts.where("age <= 0"), ["client_id", "day"], "left")
        .select(
            "client_id",
            "day",
            F.expr("coalesce(cnt, 0) AS actual_cnt"),
            (F.col("level") * F.get(factors, F.pmod(age - 1, _DAYS_PER_WEEK))).alias(
                "forecast_cnt"
            ),
        )
    )


def _total_weight(decay: float, num_terms: Column | int) -> Column | float:
    """Sum the first `num_terms` terms of the geometric series 1, decay, decay**2, ..."""
    return (1 - decay**num_terms) / (1 - decay)


def _weekday_factors(history: DataFrame, decay: float) -> list[float]:
    """Return each weekday's weighted mean relative to the weekly mean, ordered by age (1 to 7)."""
    by_weekday = history.groupBy((F.col("age") - 1) % _DAYS_PER_WEEK + 1).agg(
        F.sum("weighted"), F.max("age")
    )
    rows = by_weekday.take(_DAYS_PER_WEEK)
    max_age = max((age for *_, age in rows), default=0)
    totals = {first_age: total for first_age, total, _ in rows}
    if max_age < _DAYS_PER_WEEK or not any(totals.values()):
        return [1.0] * _DAYS_PER_WEEK
    means = [
        totals.get(age, 0)
        / decay**age
        / _total_weight(decay**_DAYS_PER_WEEK, (max_age - age) // _DAYS_PER_WEEK + 1)
        for age in range(1, _DAYS_PER_WEEK + 1)
    ]
    return [mean / fmean(means) for mean in means]
