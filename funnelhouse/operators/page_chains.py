"""Check that paginated extracts have no missing or malformed pages and no unfollowed next link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.page_ledger import outlines

EXTRACT_KEY = ["client_id", "batch_id"]


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Return page and lead counts, pagination gaps and `is_complete` for each extract."""
    return audit_extracts(resolve_page_numbers(pages))


def resolve_page_numbers(
    pages: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return one row per extract and page number, with its latest valid `page_id`, if any."""
    return (
        outlines(pages, ledger)
        .withColumn("usable_id", F.expr("if(is_broken, NULL, page_id)"))
        .groupBy(*EXTRACT_KEY, "page_no")
        .agg(
            F.max("usable_id").alias("page_id"),
            F.count("*").alias("landed_cnt"),
            F.count_if("is_broken").alias("broken_cnt"),
            F.max_by("lead_cnt", "usable_id").alias("lead_cnt"),
            F.max_by("has_next", "usable_id").alias("has_next"),
        )
    )


def audit_extracts(page_numbers: DataFrame) -> DataFrame:
    """Compute the `audit_pagination` result from the output of `resolve_page_numbers`."""
    page_numbers = page_numbers.withColumn(
        "used_no", F.expr("if(page_id IS NULL, NULL, page_no)")
    )
    extracts = page_numbers.groupBy(*EXTRACT_KEY).agg(
        F.expr("sum(landed_cnt) AS landed_cnt"),
        F.expr("sum(broken_cnt) AS broken_cnt"),
        F.expr("count(used_no) AS page_cnt"),
        F.expr("coalesce(sum(lead_cnt), 0) AS lead_cnt"),
        F.expr("greatest(max(page_no), 0) - count_if(used_no > 0) AS missing_cnt"),
        F.expr("coalesce(max_by(has_next, used_no), false) AS open_end"),
    )
    return extracts.withColumn(
        "is_complete", F.expr("missing_cnt = 0 AND NOT open_end")
    )
