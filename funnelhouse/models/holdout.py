"""Time-based holdout: models are trained on earlier leads and evaluated on later ones."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.times import instant


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and a single row of evaluation metrics on the holdout set."""

    rows: DataFrame
    quality: DataFrame


def split_role(target: Column, cutoff: datetime) -> Column:
    """Return 'missing' for a null target, else 'train' before the cutoff and 'test' from it on."""
    created_at = F.col("created_at")
    return (
        F.when(F.isnull(target), "missing")
        .when(created_at < instant(cutoff), "train")
        .when(F.isnotnull(created_at), "test")
    )
