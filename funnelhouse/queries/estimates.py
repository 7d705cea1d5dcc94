"""Model queries that train on leads created before `at` and score later leads."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.models import buyers, loss_themes, status_odds
from funnelhouse.models.budgets import estimate_budgets
from funnelhouse.models.forecast import forecast_inbound
from funnelhouse.models.holdout import ModelResult
from funnelhouse.models.lead_sources import infer_sources
from funnelhouse.models.lead_win import predict_wins
from funnelhouse.queries.rehearsal import REPORT_TIME, read_current, read_log
from funnelhouse.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2023, 12, 18, tzinfo=UTC)
FORECAST_START = datetime(2024, 1, 9, tzinfo=UTC)


def predict_lead_win(
    spark: SparkSession, folder: str, at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the win probability of each recent lead."""
    return _report_estimates(predict_wins(read_log(spark, folder), at), "wins")


def estimate_missing_budgets(
    spark: SparkSession, folder: str, at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing lead budgets, and score recent leads for holdout evaluation."""
    return _report_estimates(
        estimate_budgets(read_current(spark, folder), at), "budgets"
    )


def infer_missing_sources(
    spark: SparkSession, folder: str, at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing lead sources, and score recent leads for holdout evaluation."""
    return _report_estimates(infer_sources(read_current(spark, folder), at), "sources")


def forecast_daily_inbound(
    spark: SparkSession, folder: str, at: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual inbound lead counts for the week starting on the date of `at`."""
    return forecast_inbound(read_current(spark, folder), at.date())


def segment_buyers(
    spark: SparkSession, folder: str, at: datetime = REPORT_TIME
) -> DataFrame:
    """Assign each buyer to one of four segments."""
    return buyers.segment_buyers(read_current(spark, folder), at)


def status_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a lead in each open status is eventually won."""
    return status_odds.status_win_probability(read_log(spark, folder))


def harmonize_loss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Classify tenants' loss reasons into shared themes, including holdout texts for evaluation."""
    return _report_estimates(
        loss_themes.harmonize_loss_reasons(*_read_theme_inputs(spark, folder)), "themes"
    )


def compare_loss_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each theme's share of a tenant's losses with its share across all tenants."""
    return _report_estimates(
        loss_themes.compare_loss_themes(*_read_theme_inputs(spark, folder)), "themes"
    )


def _read_theme_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Snapshot(spark, folder)
    return (
        tables["loss_reason_dim"],
        read_current(spark, folder),
        tables["loss_reason_labels"],
    )


def _report_estimates(result: ModelResult, model_name: str) -> DataFrame:
    log.info("held-out quality of %s: %s", model_name, result.quality.first().asDict())
    return result.rows
