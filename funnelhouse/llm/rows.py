"""Helpers for computing decisions on narrow projections and joining them back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate IDs; identical rows share it."""
    return F.concat_ws(":", "doc_id", F.xxhash64(F.struct("*").cast("string"))).alias(
        "row_key"
    )


def select_rows_by_key(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one document per `row_key` in `decisions`, with the decision columns added.

    Identical rows are deduplicated before the only shuffle of the text data.
    """
    decision_columns = [name for name in decisions.columns if name != "row_key"]
    deduplicated = docs.select(row_key(), row_struct()).dropDuplicates(["row_key"])
    joined = deduplicated.join(decisions, "row_key")
    if decision_columns:
        joined = joined.withColumn("row", F.col("row").dropFields(*decision_columns))
    return joined.select("row.*", *decision_columns)
