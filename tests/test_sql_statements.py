"""Verify that each query with a SQL equivalent matches its reference SQL statement."""

from datetime import timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest

from funnelhouse.distributed.ordered import MAX_GROUP_ROWS_CONF
from funnelhouse.queries.catalog import all_queries
from funnelhouse.queries.rehearsal import REPORT_TIME
from funnelhouse.queries.sql import load_statements
from funnelhouse.settings import DEFAULT_TIMEZONE
from tests.support.tables import assert_same_rows, run_sql

SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.date32(): "date",
    pa.decimal128(18, 2): "decimal(18,2)",
    pa.decimal128(28, 2): "decimal(28,2)",
}


@pytest.mark.parametrize("name", load_statements())
def test_query_matches_reference_sql(spark, snapshot, name):
    result_df = all_queries()[name](spark, snapshot)
    expected = run_sql(snapshot, load_statements()[name])
    assert result_df.dtypes == [
        (
            field.name,
            (
                "timestamp"
                if pa.types.is_timestamp(field.type)
                else SPARK_TYPES[field.type]
            ),
        )
        for field in expected.schema
    ]
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize(
    "name",
    [
        "changed_leads_feed",
        "lead_history_intervals",
        "reopened_leads",
        "repeat_enquiries",
        "sales_cycle_percentiles",
        "status_transitions",
        "sync_failure_streaks",
        "time_in_status",
        "touch_attribution_revenue",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, awkward, configure, name):
    configure({MAX_GROUP_ROWS_CONF: "5"})
    expected = run_sql(awkward, load_statements()[name]).to_pylist()
    assert_same_rows(all_queries()[name](spark, awkward), expected)


def test_morning_reports_use_tenant_timezone(spark, snapshot):
    tenants = run_sql(snapshot, load_statements()["tenant_context"]).to_pylist()
    timezones = {tenant["client_id"]: tenant["timezone"] for tenant in tenants}
    expected = []
    for tz in {DEFAULT_TIMEZONE, *timezones.values()}:
        day = REPORT_TIME.astimezone(ZoneInfo(tz)).date() - timedelta(days=1)
        statement = load_statements()["daily_report_text"].replace(DEFAULT_TIMEZONE, tz)
        expected += [
            report
            for report in run_sql(
                snapshot, statement.replace("2024-01-15", str(day))
            ).to_pylist()
            if report["day"] == day
            and timezones.get(report["client_id"], DEFAULT_TIMEZONE) == tz
        ]
    assert_same_rows(all_queries()["morning_reports"](spark, snapshot), expected)
