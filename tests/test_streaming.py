"""Test that streams converge to the batch result regardless of input order, batching, duplicates and restarts."""

import json
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from doorward.jobs import sql, streams
from doorward.schema import SPECS
from doorward.sources.literals import create_literal_df
from doorward.streaming import login_log, requests, runner, sessions
from doorward.streaming.runner import StreamOptions
from doorward.streaming.sinks import KeyedTable
from tests.support import (
    WRONG_PASSWORD,
    make_arrow_table,
    at,
    make_log_row,
    make_request,
    session,
    make_tables,
    collect_tuples,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class StreamingInput:
    """An export whose `streamed_tables` are directories that receive their rows, shuffled, in three batches."""

    def __init__(self, input_dir, tables, streamed_tables):
        self.folder, self.deliveries = Path(input_dir), 0
        self.waiting = {
            name: random.Random(5).sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        for name in streamed_tables:
            (self.folder / f"{name}.parquet").mkdir(parents=True)
        for name in SPECS.keys() - streamed_tables:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                self.folder / f"{name}.parquet",
            )

    def deliver(self, **overrides):
        for name, rows in self.waiting.items():
            batch = make_arrow_table(
                name, overrides.get(name, rows[self.deliveries :: 3])
            )
            pq.write_table(
                batch, self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet"
            )
        self.deliveries += 1


def run_with_restart(spark, job, source, output_dir, monkeypatch):
    """Fail after the first micro-batch is written but before it is committed, then restart with more input."""

    def failing_for_each_batch(stream_df, directory, batch_handler, *args):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("stopped")

        return runner.for_each_batch(stream_df, directory, process_then_fail, *args)

    source.deliver()
    if job is streams.stream_archive_log:
        job(spark, source.folder, output_dir=output_dir, options=ONE_FILE_PER_BATCH)
    else:
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            for module in (login_log, requests, sessions):
                patcher.setattr(module, "for_each_batch", failing_for_each_batch)
            job(spark, source.folder, output_dir=output_dir, options=ONE_FILE_PER_BATCH)
    source.deliver()
    source.deliver()
    return job(spark, source.folder, output_dir=output_dir, options=ONE_FILE_PER_BATCH)


def test_failure_alerts_handle_empty_input_and_arbitrarily_late_events(spark, tmp_path):
    source = StreamingInput(tmp_path / "in", {"login_logs": []}, ["login_logs"])
    assert streams.stream_failure_alerts(
        spark, source.folder, tmp_path / "out", 1
    ).isEmpty()
    for minutes in ([0], [-30, -600_000]):
        source.deliver(
            login_logs=[
                make_log_row(n, None, at(n), WRONG_PASSWORD, ip_address="192.0.2.1")
                for n in minutes
            ]
        )
        alerts_df = streams.stream_failure_alerts(
            spark, source.folder, tmp_path / "out", 1
        )
    assert collect_tuples(alerts_df, "window_start") == [
        (at(minutes),) for minutes in (-600_005, -600_000, -35, -30, -5, 0)
    ]


def test_keyed_table_rewrites_only_affected_buckets_and_deletes_compacted_parts(
    spark, tmp_path
):
    def to_df(values):
        return create_literal_df(spark, values.items(), "key int, value string")

    expected = dict.fromkeys(range(400), "stored")
    table = KeyedTable(str(tmp_path), ["key"], to_df(expected), filing=col("key") % 4)
    for batch_id in range(30):
        updates = {
            0: f"batch {batch_id}",
            4 * (batch_id % 5) + 396: f"batch {batch_id}",
        }
        table.upsert(to_df(updates), batch_id)
        table.upsert(to_df({0: "retried"}), batch_id)
        expected |= updates
        if batch_id % 7 == 1:
            assert collect_tuples(table.read()) == sorted(expected.items())
    parts = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/bucket=*")
    )
    assert parts == [
        *(f"batch=0/bucket={n}" for n in range(4)),
        *(f"batch={n}/bucket=0" for n in range(26, 30)),
    ]
    assert len(list(tmp_path.glob("batch=*"))) == 5
    assert all(
        "bucket=1" in path
        for path in table.read(table.buckets_of(to_df({5: ""}))).inputFiles()
    )


def test_restarted_keyed_table_retains_files_from_previous_run(spark, tmp_path):
    for batch_ids in ([0], [1, 2, 3, 4]):
        table = KeyedTable(
            str(tmp_path), ["key"], create_literal_df(spark, [], "key int, value int")
        )
        for batch_id in batch_ids:
            table.upsert(
                create_literal_df(spark, [(1, batch_id)], "key int, value int"),
                batch_id,
            )
    assert collect_tuples(table.read()) == [(1, 4)]
    assert sorted(path.name for path in tmp_path.glob("batch=*")) == [
        "batch=0",
        "batch=2",
        "batch=3",
        "batch=4",
    ]


def test_session_tracker_reads_and_rewrites_only_affected_buckets_and_days(
    spark, tmp_path, monkeypatch
):
    def make_events(**rows_by_table):
        tables = make_tables(spark, **rows_by_table)
        return sessions.build_token_events(
            tables.sessions, tables.api_calls, tables.access_requests
        )

    def spy_on_load(table, parts, original_load=KeyedTable._load):
        loaded_df = original_load(table, parts)
        partitions_read.update(
            re.findall(
                r"/states/batch=\d+/bucket=(\d+)_(\d+)/",
                " ".join(loaded_df.inputFiles()),
            )
        )
        return loaded_df

    access_requests = [
        make_request(n, token=f"t-{n % 40}", ts=at(days=n // 40)) for n in range(120)
    ]
    tracker = sessions.SessionTracker(spark, str(tmp_path))
    partitions_read = set()
    tracker.apply(make_events(access_requests=access_requests), 0)
    monkeypatch.setattr(KeyedTable, "_load", spy_on_load)
    tracker.apply(
        make_events(
            api_calls=[make_request(1, token="t-7", endpoint="logout", ts=at(days=2))]
        ),
        1,
    )
    assert len(partitions_read) == 1
    tracker.apply(
        make_events(sessions=[session(7, 1, created_at=None, expires_at=at(days=9))]), 2
    )
    assert (
        len(partitions_read) == 3
        and len({bucket for bucket, _ in partitions_read}) == 1
    )
    assert [len(list(tmp_path.glob(f"states/batch={n}/bucket=*"))) for n in (1, 2)] == [
        1,
        3,
    ]
    known_states_df = (
        sessions.get_session_states_table(spark, str(tmp_path))
        .read()
        .where("state <> 'unknown'")
    )
    assert collect_tuples(known_states_df, "request_id", "state") == [
        (7, "live"),
        (47, "live"),
        (87, "logged_out"),
    ]
