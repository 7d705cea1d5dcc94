"""Verify that streaming matches batch results regardless of arrival order, batching or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse.schemas import TABLES
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog, KeyedTable
from funnelhouse.streaming.page_loader import PageLoader
from funnelhouse.streaming.state import SyncState
from funnelhouse.streaming.totals import DailySales, InboundBySource
from tests.support import lead_model, load_model
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    collect_column_by_key,
    read_snapshot,
)


@pytest.fixture
def replay(spark, awkward, tmp_path, monkeypatch, configure):
    """Write a table's rows in random order to two landing files, running the job after each.

    If `crash_after` is a (class, method name) pair, the second run fails after that method has
    been called `crash_on_call` times, and a third run must replay the micro-batch.
    """
    configure({"spark.sql.shuffle.partitions": "2"})

    def replay_table(job_factory, table, crash_after=None, crash_on_call=1):
        rows = list(read_snapshot(awkward)[table])
        random.Random(1).shuffle(rows)
        landing_dir = tmp_path / "landing" / f"{table}.parquet"
        landing_dir.mkdir(parents=True)

        def write_part_file(part):
            pq.write_table(
                to_arrow_table(rows[part::2], TABLES[table]),
                landing_dir / f"{part}.parquet",
            )

        def run_job():
            job = job_factory(spark, str(tmp_path / "job"))
            return job.catch_up(Snapshot(spark, str(landing_dir.parent)).stream(table))

        write_part_file(0)
        run_job()
        write_part_file(1)
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    *crash_after, _inject_crash(getattr(*crash_after), crash_on_call)
                )
                run_job()
        return run_job()

    return replay_table


def _inject_crash(method, crash_on_call):
    remaining_calls = iter(range(crash_on_call - 1, -1, -1))

    def call_then_crash(*args):
        result = method(*args)
        if not next(remaining_calls):
            raise RuntimeError("crash made up for the test")
        return result

    return call_then_crash


def test_inbound_counts_update_for_late_arriving_records(replay, awkward):
    result_df = replay(InboundBySource, "raw_leads")
    assert_same_rows(
        result_df, lead_model.count_hourly_inbound(read_snapshot(awkward)["raw_leads"])
    )


def test_sync_state_matches_batch_after_crash(spark, replay, awkward, tmp_path):
    SyncState(spark, str(tmp_path / "job")).table.upsert(
        Snapshot(spark, awkward)["sync_state"]
    )
    result_df = replay(SyncState, "sync_runs", (KeyedTable, "upsert"))
    assert_same_rows(result_df, load_model.run_named_query(awkward, "apply_sync_runs"))


@pytest.mark.parametrize("crash_after", [(FactLog, "load"), (PageLoader, "_load")])
def test_page_loader_appends_leads_exactly_once(
    spark, replay, awkward, tmp_path, crash_after
):
    def create_loader(session, job_dir):
        return PageLoader(
            session, job_dir, Snapshot(session, awkward), lead_model.LOAD_TIME
        )

    result_df = replay(create_loader, "lead_pages", crash_after)
    assert_same_rows(result_df, load_model.simulate_streaming_load(awkward))
    loader = create_loader(spark, str(tmp_path / "job"))
    assert (
        loader.log.read()
        .groupBy("page_id", "ordinal")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    rejection_causes = collect_column_by_key(
        loader.refused_pages(), "client_id", "cause"
    )
    assert rejection_causes == {11: "foreign_stamp", 12: "broken"}


def test_stream_rejects_existing_table_without_checkpoint(spark, awkward, tmp_path):
    (tmp_path / "daily_sales/changes/revision=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="not empty"):
        DailySales(spark, str(tmp_path)).start(
            Snapshot(spark, awkward).stream("lead_facts")
        )
