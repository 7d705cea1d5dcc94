"""Classification of tenant-specific, free-text loss reasons into shared themes.

The classifier is trained on manually labelled texts. Features are character n-grams of length 3 to
5 that span word boundaries, which tolerates inflections and typos and keeps a negation attached to
its word. Each n-gram votes for the themes it occurred with in training. The votes stay in a
DataFrame, so the model scales to any number of texts and themes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.functions.deals import as_money_total, budget, is_lost, safe_divide
from funnelhouse.functions.text import empty_to_null, null_to_empty, strip
from funnelhouse.models.holdout import ModelResult
from funnelhouse.schemas import REASON_KEY

# Fallback themes for a reason with no words and for a low-confidence prediction, respectively.
UNSPECIFIED = "unspecified"
UNASSIGNED = "unassigned"

# Pseudocounts that down-weight rare n-grams and lower the confidence of texts with few votes.
_NGRAM_SMOOTHING = 2
_TEXT_SMOOTHING = 3


def harmonize_loss_reasons(
    reasons: DataFrame, leads: DataFrame, labels: DataFrame, min_confidence: float = 0.1
) -> ModelResult:
    """Predict a `theme` for each listed reason (with its loss totals) and each holdout label.

    `role` is 'reason' or 'test' accordingly. Both are classified from `wording` alone by the same
    model, which is trained without the holdout labels. Only texts with almost no signal stay
    unassigned, and these count as errors in the accuracy metric.
    """
    valid_labels = labels.where((strip("wording") != "") & (strip("theme") != ""))
    votes = materialize(_fit_ngram_votes(valid_labels.where("NOT is_holdout")))
    reason_totals = _with_loss_totals(
        reasons.withColumnRenamed("loss_reason_name", "wording"), leads, "left"
    )
    holdout = valid_labels.where("is_holdout").selectExpr(
        "label_id", "wording", "theme AS actual_theme"
    )
    texts = reason_totals.withColumn("role", F.lit("reason")).unionByName(
        holdout.withColumn("role", F.lit("test")), allowMissingColumns=True
    )
    predictions = materialize(_predict_theme(materialize(texts), votes, min_confidence))
    metrics = predictions.where("role = 'test'").selectExpr(
        "count(*) AS test_cnt", "avg(int(theme = actual_theme)) AS accuracy"
    )
    output_columns = [
        "label_id",
        "wording",
        "theme",
        "actual_theme",
        "lost_cnt",
        "lost_sum",
    ]
    return ModelResult(
        predictions.select("role", *REASON_KEY, *output_columns), metrics
    )


def compare_loss_themes(
    reasons: DataFrame,
    leads: DataFrame,
    labels: DataFrame,
    min_confidence: float = 0.35,
) -> ModelResult:
    """Compare per-tenant and overall theme shares, leaving low-confidence reasons unassigned.

    Returns one row per reason that is listed or referenced by a lost current lead; id 0 means no
    reason was set. `confidence` is the top theme's share of the votes. `tenant_share` is the
    theme's share of the tenant's lost leads, `overall_share` its share of all tenants' lost leads,
    and `theme_tenant_cnt` the number of tenants with a reason in it. Holdout labels are used only
    for evaluation.
    """
    valid_labels = labels.where(
        (_normalize_words("wording") != "") & (F.col("theme") != "")
    )
    votes = materialize(_fit_ngram_votes(valid_labels.where("NOT is_holdout")))
    holdout = valid_labels.where("is_holdout").withColumnRenamed("theme", "label")
    metrics = _predict_theme(holdout, votes, min_confidence).selectExpr(
        "count(*) AS test_cnt",
        f"avg(int(theme != '{UNASSIGNED}')) AS assigned_share",
        f"avg(int(theme = label)) FILTER (WHERE theme != '{UNASSIGNED}') AS accuracy",
    )
    reason_texts = reasons.withColumn("wording", empty_to_null("loss_reason_name"))
    reason_totals = materialize(
        _with_loss_totals(reason_texts, leads.fillna(0, ["loss_reason_id"]), "full")
    )
    predictions = _predict_theme(reason_totals, votes, min_confidence).selectExpr(
        *REASON_KEY,
        "wording AS loss_reason_name",
        f"if(words = '', '{UNSPECIFIED}', theme) AS theme",
        *("confidence", "lost_cnt", "lost_sum"),
    )
    return ModelResult(_with_theme_shares(materialize(predictions)), metrics)


def _with_loss_totals(reasons: DataFrame, leads: DataFrame, how: str) -> DataFrame:
    reason_texts = reasons.groupBy(*REASON_KEY).agg(F.min("wording").alias("wording"))
    loss_totals = (
        leads.where(is_lost())
        .groupBy(*REASON_KEY)
        .agg(F.count("*").alias("lost_cnt"), F.sum(budget()).alias("lost_sum"))
    )
    return reason_texts.join(loss_totals, REASON_KEY, how).withColumns(
        {
            "lost_cnt": F.expr("coalesce(lost_cnt, 0)"),
            "lost_sum": as_money_total(F.col("lost_sum")),
        }
    )


def _with_theme_shares(predictions: DataFrame) -> DataFrame:
    total_lost = F.lit(predictions.agg(F.sum("lost_cnt")).first()[0])
    theme_stats = predictions.groupBy("theme").agg(
        safe_divide(F.sum("lost_cnt"), total_lost).alias("overall_share"),
        F.count_distinct("client_id").alias("theme_tenant_cnt"),
    )
    tenant_theme_total, tenant_total = (
        F.sum("lost_cnt").over(Window.partitionBy(*keys))
        for keys in (["client_id", "theme"], ["client_id"])
    )
    shares = predictions.withColumn(
        "tenant_share", safe_divide(tenant_theme_total, tenant_total)
    )
    return join_lookup(shares, theme_stats, ["theme"]).select(
        *shares.columns, "overall_share", "theme_tenant_cnt"
    )


def _normalize_words(column_name: str) -> Column:
    """Normalise text to lower-case words without digits or punctuation; null becomes ''."""
    lowercased = F.translate(F.lower(null_to_empty(column_name)), "ё", "е")
    return F.trim(F.regexp_replace(lowercased, r"\P{L}+", " "))


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), "words", F.lit(" "))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))")) for size in (3, 4, 5)
    )
    return texts.withColumn("run", F.explode(F.array_distinct(F.concat(*ngrams))))


def _fit_ngram_votes(labelled: DataFrame) -> DataFrame:
    """Compute each n-gram's `votes`: its squared class-balanced theme shares, with smoothing."""
    examples = labelled.select(
        _normalize_words("wording").alias("words"), "theme"
    ).distinct()
    with_class_counts = join_lookup(
        examples, examples.groupBy("theme").count(), ["theme"]
    )
    ngram_stats = (
        _explode_ngrams(with_class_counts)
        .groupBy("run", "theme")
        .agg(F.count("*").alias("seen"), F.sum(1 / F.col("count")).alias("rate"))
    )
    total_count, total_rate = (
        F.sum(name).over(Window.partitionBy("run")) for name in ("seen", "rate")
    )
    shrinkage = total_count / (total_count + _NGRAM_SMOOTHING)
    weighted = ngram_stats.withColumn(
        "vote", shrinkage * (F.col("rate") / total_rate) ** 2
    )
    return weighted.groupBy("run").agg(
        F.collect_list(F.struct("theme", "vote")).alias("votes")
    )


def _predict_theme(
    texts: DataFrame, votes: DataFrame, min_confidence: float
) -> DataFrame:
    texts = texts.withColumn("words", _normalize_words("wording"))
    matched_votes = join_lookup(
        _explode_ngrams(texts.select("words").distinct()), votes, ["run"], "inner"
    )
    top_themes = (
        matched_votes.select("words", F.inline("votes"))
        .groupBy("words", "theme")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("words")
        .agg(
            F.expr("max(struct(vote, theme)).theme AS theme"),
            (F.max("vote") / (F.sum("vote") + _TEXT_SMOOTHING)).alias("confidence"),
        )
    )
    theme = F.when(F.col("confidence") >= min_confidence, F.col("theme")).otherwise(
        UNASSIGNED
    )
    return (
        join_lookup(texts, top_themes, ["words"])
        .withColumn("theme", theme)
        .fillna(0, ["confidence"])
    )
