"""Flatten landed snapshots of the CRM's status and loss reason dictionaries into string columns.

Both flatten functions return at least one row per tenant. `is_entry` flags the rows that are
dictionary entries, and `problem` holds the validation error for a response or an entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.shuffles import get_latest_records, repartition_to_cores
from funnelhouse.functions.json_values import (
    cast_json,
    json_boolean,
    quote_numbers,
    with_parsed_json,
)
from funnelhouse.functions.numbers import parse_truncated_integer
from funnelhouse.functions.text import null_to_empty
from funnelhouse.functions.times import from_epoch, format_utc
from funnelhouse.schemas import REASON_TIME_COLUMNS, STATUS_FLAGS

_STATUSES_SCHEMA = """struct<_embedded struct<pipelines array<struct<
    id variant, name variant, _embedded struct<statuses array<struct<
        id variant, name variant, sort variant, is_final variant, is_won variant, is_lost variant
    >>>
>>>>"""
_REASONS_SCHEMA = """struct<_embedded struct<loss_reasons array<struct<
    id variant, name variant, sort variant, created_at string, updated_at string
>>>>"""
_PASSTHROUGH_COLUMNS = ["client_id", "client_slug", "fetched_at", "problem"]


def get_latest_responses(
    responses: DataFrame, kind: str, tenants: DataFrame
) -> DataFrame:
    """Return each tenant with its latest response of the given kind, or nulls if it has none.

    Never falls back to older responses, as they would restore entries that have since been deleted.
    """
    filtered_df = responses.where(F.col("kind") == kind)
    latest_df = get_latest_records(
        filtered_df, ["client_id"], ["fetched_at", "response_id"]
    )
    return repartition_to_cores(
        tenants.join(latest_df, "client_id", "left"), "client_id"
    )


def flatten_statuses(responses: DataFrame) -> DataFrame:
    """Flatten responses to one entry per pipeline status. `updated_at` is the extraction time."""
    pipelines = _parse_responses(responses, _STATUSES_SCHEMA).select(
        *_PASSTHROUGH_COLUMNS,
        F.explode_outer("document._embedded.pipelines").alias("funnel"),
    )
    statuses = pipelines.select(
        *_PASSTHROUGH_COLUMNS,
        _field_as_string("funnel.id").alias("pipeline_id"),
        _field_as_string("funnel.name").alias("pipeline_name"),
        F.col("funnel._embedded.statuses"),
    ).select("*", F.posexplode_outer("statuses").alias("place", "status"))
    return statuses.select(
        *_PASSTHROUGH_COLUMNS,
        F.isnotnull("place").alias("is_entry"),
        "pipeline_id",
        "pipeline_name",
        _field_as_string("status.id").alias("status_id"),
        _field_as_string("status.name").alias("status_name"),
        *(
            _field_as_string(f"status.{name}").alias(name)
            for name in ["sort", *STATUS_FLAGS]
        ),
        format_utc("fetched_at").alias("updated_at"),
    )


def flatten_loss_reasons(responses: DataFrame) -> DataFrame:
    """Flatten responses to one entry per loss reason, flagging non-empty but invalid epochs."""
    reasons = _parse_responses(responses, _REASONS_SCHEMA).select(
        *_PASSTHROUGH_COLUMNS,
        F.posexplode_outer("document._embedded.loss_reasons").alias("place", "reason"),
    )
    time_columns = {
        name: format_utc(from_epoch(parse_truncated_integer(f"reason.{name}")))
        for name in REASON_TIME_COLUMNS
    }
    has_invalid_time = F.expr(
        " OR ".join(
            f"(reason.{name} != '' AND {name} = '')" for name in REASON_TIME_COLUMNS
        )
    )
    return (
        reasons.withColumns(time_columns)
        .withColumn(
            "problem", F.coalesce("problem", F.when(has_invalid_time, "bad_time"))
        )
        .select(
            *_PASSTHROUGH_COLUMNS,
            F.isnotnull("place").alias("is_entry"),
            _field_as_string("reason.id").alias("loss_reason_id"),
            _field_as_string("reason.name").alias("loss_reason_name"),
            *REASON_TIME_COLUMNS,
            _field_as_string("reason.sort").alias("sort"),
        )
    )


def summarize_snapshot_findings(entries: DataFrame) -> DataFrame:
    """Return each tenant's `row_cnt` and its snapshot's rejection reason (`problem`), if any."""
    row_cnt = F.count_if("is_entry")
    problem = F.coalesce(F.min("problem"), F.when(row_cnt == 0, "empty_dictionary"))
    return entries.groupBy("client_id").agg(
        row_cnt.alias("row_cnt"), problem.alias("problem")
    )


def filter_accepted_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of tenants whose snapshot has no validation errors."""
    rejected_tenants = (
        entries.where("problem IS NOT NULL").select("client_id").distinct()
    )
    return entries.where("is_entry").join(rejected_tenants, "client_id", "left_anti")


def _parse_responses(responses: DataFrame, document_schema: str) -> DataFrame:
    body = quote_numbers(F.col("body"), ["id", "name", "sort", *STATUS_FLAGS])
    problem = F.when(F.isnull("response_id"), "no_response").when(
        F.isnull("document"), "invalid_json"
    )
    return with_parsed_json(responses, "document", body, document_schema).withColumn(
        "problem", problem
    )


def _field_as_string(name: str) -> Column:
    value = F.col(name)
    boolean_string = F.initcap(json_boolean(value).cast("string"))
    return null_to_empty(F.coalesce(boolean_string, cast_json(value, "string")))
