"""Imputation of missing lead budgets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.deals import budget
from funnelhouse.models.holdout import ModelResult, split_role
from funnelhouse.schemas import FUNNEL_KEY, LEAD_KEY

# The lead count at which a group's or word's observed mean has the same weight as its prior.
_GROUP_PRIOR_WEIGHT = 3
_WORD_PRIOR_WEIGHT = 100


def estimate_budgets(leads: DataFrame, cutoff: datetime) -> ModelResult:
    """Estimate prices, training on current leads with a price that were created before the cutoff.

    Log price is modelled as a funnel baseline plus the effects of the words in the lead's name and
    search term. Funnel baselines are shrunk towards the tenant's, and tenant baselines towards the
    global mean. Parameters stay in DataFrames, so the model scales without being collected.
    """
    words = F.expr(
        r"regexp_extract_all(lower(concat_ws(' ', name, utm_term)), r'\p{L}+', 0)"
    )
    lead_features = materialize(
        leads.select(
            *LEAD_KEY,
            "pipeline_id",
            split_role(budget(), cutoff).alias("role"),
            budget().alias("actual_price"),
            F.array_distinct(words).alias("words"),
        ).where("role IS NOT NULL")
    )
    leads_with_baseline = materialize(_with_price_level(lead_features))
    predictions = materialize(
        leads_with_baseline.where("role != 'train'")
        .join(_word_effects(leads_with_baseline), LEAD_KEY, "left")
        .withColumn("estimated_price", F.expr("exp(level + coalesce(effect, 0))"))
        .select(*LEAD_KEY, "role", "actual_price", "estimated_price")
    )
    metrics = predictions.where("role = 'test'").selectExpr(
        "count(*) AS test_cnt",
        "avg(abs(ln(estimated_price / actual_price))) AS mean_log_error",
    )
    return ModelResult(predictions, metrics)


def _with_price_level(leads: DataFrame) -> DataFrame:
    training = leads.where("role = 'train'").withColumn(
        "log_price", F.ln("actual_price")
    )
    global_mean = training.agg(F.avg("log_price")).first()[0]
    leads = leads.withColumn("level", F.lit(global_mean or 0.0))
    aggregates = F.sum("log_price").alias("total"), F.count("*").alias("cnt")
    smoothed_mean = F.expr(
        f"(nvl(total, 0) + {_GROUP_PRIOR_WEIGHT} * level) / (nvl(cnt, 0) + {_GROUP_PRIOR_WEIGHT})"
    )
    for keys in (["client_id"], FUNNEL_KEY):
        group_stats = training.groupBy(*keys).agg(*aggregates)
        leads = (
            join_lookup(leads, group_stats, keys)
            .withColumn("level", smoothed_mean)
            .drop("total", "cnt")
        )
    return leads


def _word_effects(leads_with_baseline: DataFrame) -> DataFrame:
    """Sum each non-training lead's most positive and most negative word effects as `effect`.

    Summing over all words would let a very long name dominate the estimate.
    """
    lead_words = leads_with_baseline.withColumn("word", F.explode("words"))
    effects = (
        lead_words.where("role = 'train'")
        .groupBy("word")
        .agg(
            F.expr(
                f"sum(ln(actual_price) - level) / (count(*) + {_WORD_PRIOR_WEIGHT}) AS effect"
            )
        )
    )
    return (
        join_lookup(lead_words.where("role != 'train'"), effects, ["word"], "inner")
        .groupBy(*LEAD_KEY)
        .agg(F.expr("greatest(max(effect), 0) + least(min(effect), 0) AS effect"))
    )
