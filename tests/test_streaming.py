"""Tests that streaming results are independent of arrival order, batching, restarts and replays."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    SCHEMAS,
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    at_minute,
    create_df,
    build_history_rows,
    collect_rows,
    write_tables,
)
from zonetrail import HistoryStore
from zonetrail.plans import reporting, streams
from zonetrail.plans.catalog import JOBS
from zonetrail.plans.sql import load_statement
from zonetrail.sources.feeds import read_feed
from zonetrail.sources.upserts import UpsertTable
from zonetrail.streaming import bursts, ingest, monitors, transitions

TABLE_JOBS = [
    name for name in JOBS if name.startswith("stream_") and name != "stream_ingest"
]


class FeedFolder:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(
        self, spark, base_dir: Path, job, feed: str = "lookup_results", **tables
    ):
        self.spark = spark
        self.job = job
        self.feed = feed
        self.output = str(base_dir / "output")
        self.folder = write_tables(base_dir / "inbox", **tables)
        self.files = Path(self.folder) / f"{feed}.parquet"
        self.files.unlink()
        self.files.mkdir()

    def deliver(self, rows, days_old=0):
        file = self.files / f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(SCHEMAS[self.feed], rows), file)
        os.utime(file, (time.time(), time.time() - days_old * 86_400))

    def catch_up(self, *deliveries, days_old=0):
        for rows in deliveries:
            self.deliver(rows, days_old)
        return self.job(self.spark, self.folder, self.output)


def result(minute, status="ok", values=(), ttl=30, batch_id=1):
    return (
        minute,
        batch_id,
        "a.test",
        "A",
        status,
        [(value, ttl) for value in values],
        at_minute(minute),
    )


def fail_after(monkeypatch, target, method_name):
    original_method = getattr(target, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(target, method_name, call_then_raise)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_stream_matches_batch_despite_out_of_order_rows_crash_and_old_file(
    strained_spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    feed = "responses" if name == "stream_collapse_retries" else "lookup_results"
    source = FeedFolder(strained_spark, tmp_path, JOBS[name], feed, **tables)
    rows = random.Random(0).sample(tables[feed], len(tables[feed]))

    source.catch_up(rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_after(patch, UpsertTable, "upsert")
        source.catch_up(rows[1::3])
    result_df = source.catch_up(rows[2::3] + rows[:50], days_old=30)
    assert_matches_sql(
        result_df, load_statement(name), write_tables(tmp_path / "whole", **tables)
    )


def test_late_row_updates_subsequent_record_changes(spark, tmp_path):
    source = FeedFolder(spark, tmp_path, streams.stream_record_changes)
    changes_df = source.catch_up([result(0, values="x"), result(600, values="y")])
    assert_rows(
        changes_df.select("result_id", "value", "change"),
        [(600, "x", "removed"), (600, "y", "added")],
    )
    changes_df = source.catch_up([result(300, values="y")])
    assert_rows(
        changes_df.select("result_id", "value", "change"),
        [(300, "x", "removed"), (300, "y", "added")],
    )


def test_record_changes_prunes_archive_partitions_before_late_row(
    spark, tmp_path, monkeypatch
):
    day = 1440
    original_timeline = transitions._timeline
    row_counts = []

    def timeline_spy(*args):
        row_counts.append((df := original_timeline(*args)).count())
        return df

    monkeypatch.setattr(transitions, "_timeline", timeline_spy)
    source = FeedFolder(spark, tmp_path, streams.stream_record_changes)
    source.catch_up(
        [result(minute, values="x") for minute in range(500)]
        + [result(9 * day, values="y")]
    )
    # Corrupt the first day's partition so that any attempt to read it fails.
    for file in min(Path(source.output).glob("archive/version=0/day=*")).glob(
        "*.parquet"
    ):
        file.write_bytes(b"unreadable")

    source.catch_up([result(10 * day, values="y")])
    changes_df = source.catch_up([result(5 * day, values="y")])
    assert row_counts == [501, 2, 4]
    assert_rows(
        changes_df.select("result_id", "value", "change"),
        [(5 * day, "x", "removed"), (5 * day, "y", "added")],
    )


def test_failure_bursts_skips_bursts_that_ended_long_before_batch(
    spark, tmp_path, monkeypatch
):
    original_fn, row_counts = bursts._revised, []
    monkeypatch.setattr(
        bursts,
        "_revised",
        lambda df, *args: row_counts.append(df.count()) or original_fn(df, *args),
    )
    source = FeedFolder(spark, tmp_path, streams.stream_failure_bursts)
    source.catch_up([result(100 * n, "timeout") for n in range(200)])
    bursts_df = source.catch_up(
        [result(minute, "error") for minute in (19_930, 19_931)]
    )
    assert_rows(bursts_df, [("a.test", at_minute(19_900), at_minute(19_931), 3, 0)])
    assert row_counts == [0, 1]


def test_previously_classified_values_skip_history_lookup(spark, tmp_path):
    source = FeedFolder(
        spark,
        tmp_path,
        streams.stream_new_values,
        **build_history_rows([(1, "a.test", "A", "ok", "x")]),
    )
    source.catch_up([result(5, values="xy")])
    # Corrupt the known-values table so that any attempt to read it fails.
    for file in Path(source.output).glob("known/changes/*/*.parquet"):
        file.write_bytes(b"unreadable")
    assert_rows(
        source.catch_up([result(2, values="xy")]),
        [("a.test", "A", "y", True, at_minute(2), 2)],
    )


def test_multi_file_delivery_is_fully_ingested_with_small_batch_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("zonetrail.sources.feeds.MAX_BATCH_BYTES", 1)
    batch_domains = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "d"), (3, "b")]
    source = FeedFolder(spark, tmp_path, streams.stream_ingest)
    stored_df = source.catch_up(
        *(
            [(n, *pair, "A", "ok", [], at_minute(n))]
            for n, pair in enumerate(batch_domains)
        )
    )
    assert_rows(stored_df.select("run_id", "name"), batch_domains)
    assert_rows(
        reporting.run_ledger(spark, source.output).select("run_id", "new_domains"),
        [(1, 3), (2, 1), (3, 0)],
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    source = FeedFolder(spark, tmp_path, streams.stream_failure_bursts)
    assert (
        source.catch_up(
            [result(minute, "timeout") for minute in (0, 1, 2, 62, 63, 64)]
        ).count()
        == 2
    )
    assert_rows(
        source.catch_up([result(32, "nxdomain")]),
        [("a.test", at_minute(0), at_minute(64), 7, 1)],
    )


def test_long_ttl_retracts_fast_flux_alert(spark, tmp_path):
    source = FeedFolder(spark, tmp_path, streams.stream_fast_flux)
    assert source.catch_up([result(0, values="xyz")]).count() == 4
    assert_rows(
        source.catch_up([result(360, values="x", ttl=9000)]),
        [("a.test", at_minute(-18 * 60), 3, 30.0)],
    )


@pytest.mark.parametrize("job", [monitors.status_windows, monitors.fast_flux])
def test_caller_watermark_closes_old_windows(spark, tmp_path, job):
    def run_with_watermark(session, input_dir, output_dir):
        stream_df = read_feed(session, input_dir, "lookup_results").withWatermark(
            "resolved_at", "2 days"
        )
        return job(stream_df, output_dir).catch_up()

    source = FeedFolder(spark, tmp_path, run_with_watermark)
    on_time_rows = collect_rows(
        source.catch_up([result(0, values="xyz"), result(10 * 1440, values="xyz")])
    )
    assert at_minute(0) in {value for row in on_time_rows for value in row}
    assert_rows(source.catch_up([result(1, values="w")]), on_time_rows)


def test_running_query_processes_new_files(spark, tmp_path):
    source = FeedFolder(spark, tmp_path, job=None)
    job = monitors.live_state(
        read_feed(spark, source.folder, "lookup_results"), source.output
    )
    source.deliver([result(5, values="x")])
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver(
            [result(6, values="zy"), result(7, "timeout"), result(4, "nxdomain")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("a.test", "A", "ok", ["y", "z"], at_minute(6))])


@pytest.mark.parametrize("method", ["add", "append_records", "append_log", "complete"])
def test_interrupted_delivery_keeps_run_id_when_rebatched(
    spark, tmp_path, monkeypatch, method
):
    store = HistoryStore.create(spark, str(tmp_path))
    deliveries = [result(n, values="xx", batch_id=10 * n) for n in (1, 2, 3)]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        fail_after(patch, ingest.Staging, method)
        ingest.ingest_deliveries(
            store, create_df(spark, "lookup_results", deliveries[:2])
        )

    ingest.ingest_deliveries(store, create_df(spark, "lookup_results", deliveries[1:]))
    assert_rows(
        store.ledger.dropna().select("id", "delivery"), [(1, 10), (2, 20), (3, 30)]
    )
    assert sorted(collect_rows(store.records, "run_id")) == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert (store.log.count(), store.domains.count()) == (3, 1)


def test_restarted_stream_completes_runs_started_before_crash(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=2)
    source = FeedFolder(spark, tmp_path, streams.stream_ingest)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        fail_after(patch, HistoryStore, "start_runs")
        source.catch_up([row for row in tables["lookup_results"] if row[1] < 5])
    result_df = source.catch_up(
        [row for row in tables["lookup_results"] if row[1] >= 4], days_old=30
    )
    assert_matches_sql(
        result_df,
        load_statement("stream_ingest"),
        write_tables(tmp_path / "whole", **tables),
    )
