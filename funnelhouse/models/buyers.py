"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.functions.deals import as_money_total, is_won
from funnelhouse.functions.times import DAY, elapsed, instant

_RFM_FEATURES = ["recency_days", "ln(deal_cnt)", "ln(revenue)"]
# About one run in four converges to a poor local optimum, so keep the best of several.
_NUM_RESTARTS = 4
# A standard deviation below this is floating-point error on a constant feature.
_MIN_STDDEV = 1e-9


def segment_buyers(leads: DataFrame, now: datetime, num_segments: int = 4) -> DataFrame:
    """Cluster buyers across all tenants using k-means on standardised RFM features.

    Buyers are keyed by tenant and phone number. Segments are numbered by ascending revenue.
    """
    sales = leads.where(is_won()).where(
        "price > 0 AND closed_at IS NOT NULL AND phone != ''"
    )
    buyers = materialize(
        sales.groupBy("client_id", "phone").agg(
            F.count("*").alias("deal_cnt"),
            as_money_total(F.sum("price")).alias("revenue"),
            elapsed(F.max("closed_at"), instant(now), DAY).alias("recency_days"),
        )
    )
    feature_stats = buyers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}))" for x in _RFM_FEATURES)
    ).first()
    scaling_params = [
        (mean, sd if sd and sd > _MIN_STDDEV else None) for mean, sd in feature_stats
    ]
    if not any(sd for _, sd in scaling_params):
        return buyers.withColumn("segment", F.lit(0))
    z_scores = (
        (F.expr(x) - mean) / sd if sd else F.lit(0.0)
        for x, (mean, sd) in zip(_RFM_FEATURES, scaling_params)
    )
    features = buyers.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = features.select("features").distinct().limit(num_segments).count()
    models = (
        KMeans(k=num_clusters, seed=seed, tol=1e-2).fit(features)
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres_by_revenue = sorted(
        enumerate(best_model.clusterCenters()), key=lambda centre: centre[1][-1]
    )
    rank = F.array_position(
        F.lit([cluster_id for cluster_id, _ in centres_by_revenue]), F.col("prediction")
    )
    return best_model.transform(features).select(
        *buyers.columns, (rank - 1).cast("int").alias("segment")
    )
