"""Prediction of marketing sources for leads that the attribution rules left blank."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.binding import let
from funnelhouse.functions.text import (
    empty_to_null,
    normalise_for_comparison,
    null_to_empty,
)
from funnelhouse.models.holdout import ModelResult, split_role
from funnelhouse.schemas import LEAD_KEY

# Column combinations used as features, in addition to the words and bigrams of the lead's name.
_FEATURE_GROUPS = [
    ("channel",),
    ("channel", "utm_source"),
    ("channel", "utm_source", "utm_medium"),
    ("channel", "utm_campaign"),
    ("channel", "client_id"),
]
# Pseudocount added to the confidence denominator to penalise rare features.
_CONFIDENCE_SMOOTHING = 5
# Fallback for an empty training set.
_DEFAULT_PREDICTION = {"predicted_source": "unknown", "confidence": 0.0}


def infer_sources(leads: DataFrame, cutoff: datetime) -> ModelResult:
    """Predict sources with a decision list trained on current leads created before the cutoff.

    Each feature maps to its most frequent source, and a lead uses its highest-confidence rule. The
    rules stay in a DataFrame, so the model scales to any number of sources, campaigns and tenants.
    """
    source = empty_to_null("source")
    lead_features = materialize(
        leads.select(
            *LEAD_KEY,
            split_role(source, cutoff).alias("role"),
            source.alias("actual_source"),
            _extract_features().alias("clues"),
        )
    )
    training = lead_features.where("role = 'train'")
    majority_rule = _rules(training.withColumn("clue", F.lit(0))).drop("clue").first()
    candidates = join_lookup(
        lead_features.where("role != 'train'").withColumn("clue", F.explode("clues")),
        _rules(training.withColumn("clue", F.explode("clues"))),
        ["clue"],
    ).fillna(majority_rule.asDict() if majority_rule else _DEFAULT_PREDICTION)
    group_columns = [*LEAD_KEY, "role", "actual_source"]
    predictions = materialize(
        candidates.groupBy(*group_columns)
        .agg(F.max(F.struct("confidence", "predicted_source")).alias("best"))
        .select(*group_columns, "best.predicted_source", "best.confidence")
    )
    metrics = predictions.where("role = 'test'").selectExpr(
        "count(*) AS test_cnt", "avg(int(predicted_source = actual_source)) AS accuracy"
    )
    return ModelResult(predictions, metrics)


def _extract_features() -> Column:
    columns = {
        "client_id": F.col("client_id"),
        **{
            name: normalise_for_comparison(name)
            for name in ("channel", "utm_source", "utm_medium", "utm_campaign")
        },
    }
    group_hashes = (
        F.xxhash64(*(part for name in group for part in (F.lit(name), columns[name])))
        for group in _FEATURE_GROUPS
    )
    words = F.split(
        F.regexp_replace(F.lower(null_to_empty("name")), r"\p{Nd}+", "0"), " "
    )
    ngram_hashes_sql = """flatten(transform(words, (word, place) -> array(
        xxhash64('word', word, lower(channel)),
        xxhash64('pair', get(words, place - 1), word),
        xxhash64('pair', get(words, place - 1), word, 'in', lower(channel)))))"""
    return F.array_union(F.array(*group_hashes), let("words", words, ngram_hashes_sql))


def _rules(examples: DataFrame) -> DataFrame:
    return (
        examples.groupBy("clue", "actual_source")
        .agg(F.count("*").alias("cnt"))
        .groupBy("clue")
        .agg(
            F.expr("max(struct(cnt, actual_source)).actual_source AS predicted_source"),
            F.expr(f"max(cnt) / (sum(cnt) + {_CONFIDENCE_SMOOTHING}) AS confidence"),
        )
    )
