"""Win probability of a new lead, predicted from the features available at creation."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.functions.binding import let
from funnelhouse.functions.deals import is_closed, is_won
from funnelhouse.functions.text import normalise_for_comparison, null_to_empty
from funnelhouse.functions.times import instant
from funnelhouse.models.holdout import ModelResult
from funnelhouse.schemas import LEAD_KEY

_CATEGORICAL_FEATURES = ["source", "channel", "utm_source", "utm_medium"]
_BINARY_FEATURES = {
    "has_phone": "phone != ''",
    "has_email": "email != ''",
    "has_budget": "price > 0",
    "is_automatic": "created_by = 0",
}
_FEATURES = [*_CATEGORICAL_FEATURES, *_BINARY_FEATURES]
_HASH_BUCKETS = 4096
# Divided by the number of training leads, so it regularises rare sources but weakens as data grows.
_L2_PENALTY = 5.0
_SCORE_BINS = 1000


def predict_wins(log: DataFrame, cutoff: datetime) -> ModelResult:
    """Fit a logistic regression to the closed leads created before the cutoff; score later ones.

    Features come from each lead's earliest version to avoid target leakage from later edits.
    """
    leads = materialize(_initial_features_with_outcome(log))
    is_recent = F.col("created_at") >= instant(cutoff)
    # Aggregate identical examples into weighted rows so each optimiser iteration scans less data.
    closed_leads = leads.where(~is_recent & F.isnotnull("actual_won"))
    examples = materialize(closed_leads.groupBy(*_FEATURES, "actual_won").count())
    scored = _train_and_score(leads.where(is_recent), examples)
    predictions = scored.select(*LEAD_KEY, "actual_won", "win_probability")
    return ModelResult(
        predictions, _evaluate_scores(predictions.where("actual_won IS NOT NULL"))
    )


def _initial_features_with_outcome(log: DataFrame) -> DataFrame:
    version_order = F.struct("version", "load_seq")
    flags = (
        F.expr(f"({condition}) IS TRUE AS {name}")
        for name, condition in _BINARY_FEATURES.items()
    )
    features = F.struct(*_CATEGORICAL_FEATURES, *flags)
    outcome = F.struct("created_at", F.when(is_closed(), is_won()).alias("actual_won"))
    return (
        log.groupBy(*LEAD_KEY)
        .agg(
            F.min_by(features, version_order).alias("first"),
            F.max_by(outcome, version_order).alias("last"),
        )
        .select(*LEAD_KEY, "first.*", "last.*")
        .withColumns(
            {
                name: null_to_empty(normalise_for_comparison(name))
                for name in _CATEGORICAL_FEATURES
            }
        )
    )


def _train_and_score(leads: DataFrame, examples: DataFrame) -> DataFrame:
    class_counts = dict(examples.groupBy("actual_won").sum("count").take(2))
    num_won = class_counts.get(True, 0)
    num_lost = class_counts.get(False, 0)
    if not (num_won and num_lost):
        return leads.withColumn(
            "win_probability", F.lit((num_won + 1) / (num_won + num_lost + 2))
        )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / (num_won + num_lost),
        standardization=False,
        tol=1e-4,
    )
    labelled = examples.withColumn("label", F.col("actual_won").cast("double"))
    model = estimator.fit(hasher.transform(labelled))
    return hasher.transform(leads).withColumn(
        "win_probability", _predict_probability(model, "features")
    )


def _predict_probability(
    model: LogisticRegressionModel, sparse_features_col: str
) -> Column:
    """Score with inlined weights, since the model holds a session that is not always serialisable."""
    weights = ", ".join(
        f"{weight!r}D" for weight in model.coefficients.toArray().tolist()
    )
    terms = f"zip_with(x.indices, x.values, (place, value) -> array({weights})[place] * value)"
    logit = f"aggregate({terms}, {model.intercept!r}D, (total, term) -> total + term)"
    return 1 / (1 + F.exp(-let("x", F.unwrap_udt(sparse_features_col), logit)))


def _evaluate_scores(closed_leads: DataFrame) -> DataFrame:
    """Compute calibration metrics and an approximate ROC AUC from binned scores."""
    bins = closed_leads.groupBy(
        F.floor(F.col("win_probability") * _SCORE_BINS).alias("band")
    ).agg(
        F.expr("count_if(actual_won) AS won"),
        F.expr("count_if(NOT actual_won) AS lost"),
        F.expr("sum(win_probability) AS expected"),
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(band, won, lost))),
        struct(0D AS lost, 0D AS pairs),
        (below, x) -> struct(below.lost + x.lost, below.pairs + x.won * (below.lost + x.lost / 2))
    ).pairs"""
    return bins.selectExpr(
        "coalesce(sum(won + lost), 0) AS test_cnt",
        "sum(won) / sum(won + lost) AS won_share",
        "sum(expected) / sum(won + lost) AS mean_probability",
        f"try_divide({concordant_pairs}, double(sum(won)) * sum(lost)) AS area_under_roc",
    )
