"""Check the physical plan properties that behaviour at scale depends on."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from funnelhouse.distributed.numbering import number_rows
from funnelhouse.distributed.ordered import (
    MAX_GROUP_ROWS_CONF,
    OrderedGroups,
    group_row_number,
)
from funnelhouse.distributed.shuffles import join_lookup
from funnelhouse.operators.facts import build_lead_facts
from funnelhouse.queries import daily, syncs
from funnelhouse.queries.rehearsal import LOAD_TIME
from funnelhouse.reports import days
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog
from tests.support.tables import at, write_snapshot


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_flattening_uses_no_shuffle_or_python_udf(spark, awkward, plan_of):
    leads_df = Snapshot(spark, awkward)["raw_leads"].withColumn(
        "client_slug", F.lit("studio")
    )
    plan = plan_of(build_lead_facts(leads_df, LOAD_TIME))
    assert "Exchange" not in plan and "Python" not in plan
    assert "GreaterThan(id,0)" in plan


def test_old_versions_are_dropped_before_the_shuffle(spark, awkward, plan_of):
    plan = plan_of(daily.daily_inbound_by_source(spark, awkward))
    assert re.search(
        r"hashpartitioning\(client_id#\d+L, lead_id.*\n.*Limit.*Partial", plan
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    required_columns = {
        "load_seq",
        "client_id",
        "lead_id",
        "created_at",
        "pipeline_id",
        "source",
        "version",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


@pytest.mark.parametrize("query", [daily.leads_of_local_day, daily.morning_reports])
def test_date_filter_is_pushed_down_to_fact_log_scan(
    spark, awkward, plan_of, monkeypatch, query
):
    monkeypatch.setattr(days, "materialize", Mock(wraps=days.materialize))
    monkeypatch.setattr(days, "current_leads", Mock(wraps=days.current_leads))
    query(spark, awkward)
    candidates_plan = plan_of(*days.materialize.call_args.args)
    assert re.search(
        r"lead_facts.*PushedFilters: \[.*GreaterThanOrEqual\(created_at",
        candidates_plan,
    )
    versions_plan = plan_of(*days.current_leads.call_args.args)
    assert (
        "LeftSemi" in versions_plan and "Exchange hashpartitioning" not in versions_plan
    )
    assert re.search(
        r"lead_facts.*PushedFilters: \[.*GreaterThanOrEqual\(version", versions_plan
    )


@pytest.mark.parametrize("misdated", [1, 40])
def test_few_misdated_rows_do_not_widen_version_filter(
    spark, tmp_path, plan_of, misdated
):
    new_lead = {"load_seq": 1, "client_id": 1, "created_at": at("2024-01-15 10:00")}
    facts = [
        new_lead | {"lead_id": -n, "version": at(f"{1970 + n}-06-01")}
        for n in range(misdated)
    ]
    facts += [
        new_lead | {"lead_id": n, "version": at("2024-01-15 10:00")} for n in (1, 2)
    ]
    facts_df = Snapshot(spark, write_snapshot(tmp_path, lead_facts=facts))["lead_facts"]
    leads_df = days.ReportDays(at("2024-01-16 06:00")).current_leads(facts_df)
    assert leads_df.count() == len(facts)
    assert ("GreaterThanOrEqual(version,2024" in plan_of(leads_df)) == (misdated == 1)


def test_row_numbering_uses_one_shuffle_without_range_partitioning(spark, plan_of):
    numbered_df, count = number_rows(
        spark.range(999).selectExpr("id % 9 AS key", "id"), "key", ["id"]
    )
    assert count == 999 and plan_of(numbered_df).count("Exchange") == 1
    assert "rangepartitioning" not in plan_of(numbered_df)


def test_excludes_lead_closed_yesterday_and_reopened_today(spark, tmp_path):
    won_lead = {
        "load_seq": 1,
        "client_id": 1,
        "status_id": 142,
        "created_at": at("2023-12-01"),
    }
    won_lead |= {"closed_at": at("2024-01-15 10:00"), "version": at("2024-01-15 10:00")}
    reopened = won_lead | {
        "lead_id": 2,
        "status_id": 1,
        "closed_at": None,
        "version": at("2024-01-16"),
    }
    facts = [won_lead | {"lead_id": 1}, won_lead | {"lead_id": 2}, reopened]
    events_df = daily.leads_of_local_day(
        spark, write_snapshot(tmp_path, lead_facts=facts)
    )
    assert events_df["lead_id", "basis"].collect() == [(1, "closed")]


def test_single_tenant_read_lists_only_its_partition(spark, awkward, tmp_path):
    fact_log = FactLog(spark, str(tmp_path))
    fact_log.append(Snapshot(spark, awkward)["lead_facts"])
    assert {
        file.split("/")[-2] for file in fact_log.read(client_id=2).inputFiles()
    } == {"client_id=2"}


@pytest.mark.parametrize(
    ("limit", "strategy"), [("10MB", "BroadcastHash"), ("-1", "skew=true")]
)
def test_lookup_uses_broadcast_or_skew_join(spark, configure, plan_of, limit, strategy):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": limit,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS text"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id DIV 2 AS key")).count()
    joined_df = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.sum("count"))
    )
    assert len(joined_df.collect()) == 40_001
    assert strategy in plan_of(joined_df)


def test_skewed_group_is_split_into_small_slices(spark, configure):
    configure({MAX_GROUP_ROWS_CONF: "1000"})
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 100) AS key", "id"
    )
    groups = OrderedGroups.of(skewed_df, ["key"], ["id"])
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 1000
    numbered_df = groups.annotate(place=group_row_number()).rows()
    assert numbered_df.count() == 30_000
    assert numbered_df.where("key IS NULL AND place = id / 3 + 1").count() == 10_000


def test_lookup_of_unknown_size_is_not_assumed_small(spark, plan_of):
    unknown_size_df = spark.createDataFrame([(1,)], "id bigint")
    assert "REBALANCE" in plan_of(
        join_lookup(spark.range(10**12), unknown_size_df, ["id"])
    )
    assert "REBALANCE" not in plan_of(
        join_lookup(spark.range(10**12), spark.range(5), ["id"])
    )


def test_sliced_ranks_are_stable_after_shuffle_output_loss(spark, awkward, configure):
    configure({MAX_GROUP_ROWS_CONF: "5"})
    ranked_df = syncs.changed_leads_feed(spark, awkward)
    expected = sorted(ranked_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(ranked_df.collect()) == expected
