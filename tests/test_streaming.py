"""Streams give the batch result once every file is consumed, and restart cleanly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionlens.operators.actions import quarantine_actions, typed_actions
from sessionlens.operators.activity import hourly_action_counts
from sessionlens.operators.sessions import session_summary
from sessionlens.plans import job
from sessionlens.plans.tasks import task_criteria
from sessionlens.sources.tables import ClickstreamTables
from sessionlens.streaming import jobs as streams

from builders import actions
from compare import rows_of


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The odd action table split into three files by row position, out of time order."""
    t = ClickstreamTables.from_folder(spark, os.path.join(data_dir, "odd"))
    folder = tmp_path_factory.mktemp("landing")
    parts = t.actions.withColumn("_part", F.pmod(F.xxhash64(*t.actions.columns), F.lit(3)))
    files = []
    for k in range(3):
        path = str(folder / f"user_visit_action-{k}.parquet")
        parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return t, str(folder), files


def _stream(spark, folder):
    return streams.action_stream(spark, f"{folder}/user_visit_action*.parquet", files_per_batch=1)


def test_stream_ingest_equals_batch(spark, landing, scratch):
    t, folder, _ = landing
    streams.stream_ingest_actions(_stream(spark, folder), f"{scratch}/typed", f"{scratch}/q", f"{scratch}/cp")
    # A restart with nothing new writes nothing twice.
    streams.stream_ingest_actions(_stream(spark, folder), f"{scratch}/typed", f"{scratch}/q", f"{scratch}/cp")
    assert rows_of(streams.read_ingested(spark, f"{scratch}/typed")) == rows_of(typed_actions(t.actions))
    assert rows_of(spark.read.parquet(f"{scratch}/q")) == rows_of(quarantine_actions(t.actions))


def test_stream_sessions_equal_batch_and_survive_restart(spark, landing, scratch, tmp_path):
    t, folder, files = landing
    staged = tmp_path / "staged"
    staged.mkdir()
    # First run sees one file; the restart sees the other two.
    os.symlink(files[0], staged / "user_visit_action-0.parquet")
    streams.stream_session_summary(_stream(spark, str(staged)), f"{scratch}/s", f"{scratch}/cp")
    for k in (1, 2):
        os.symlink(files[k], staged / f"user_visit_action-{k}.parquet")
    streams.stream_session_summary(_stream(spark, str(staged)), f"{scratch}/s", f"{scratch}/cp")
    got = streams.read_stream_sessions(spark, f"{scratch}/s")
    assert rows_of(got) == rows_of(session_summary(t.actions))
    compacted = streams.compact_sessions(spark, f"{scratch}/s", f"{scratch}/compact")
    assert rows_of(compacted) == rows_of(got)


def test_stream_hourly_counts_equal_batch(spark, landing, scratch):
    t, folder, _ = landing
    streams.stream_hourly_counts(_stream(spark, folder), f"{scratch}/h", f"{scratch}/cp")
    want = rows_of(hourly_action_counts(t.actions))
    assert rows_of(streams.read_stream_hourly_counts(spark, f"{scratch}/h")) == want
    assert rows_of(streams.compact_hourly_counts(spark, f"{scratch}/h", f"{scratch}/hc")) == want


def test_stream_task_report_equals_batch(spark, landing, data_dir, scratch):
    t, folder, _ = landing
    tasks = ClickstreamTables.from_folder(spark, os.path.join(data_dir, "odd")).tasks
    full = ClickstreamTables(actions=t.actions, users=t.users, tasks=tasks)
    criteria = task_criteria(tasks, 1)
    streams.stream_task_report(
        _stream(spark, folder), t.users, criteria, 1, f"{scratch}/s", f"{scratch}/r", f"{scratch}/cp"
    )
    assert rows_of(streams.read_stream_report(spark, f"{scratch}/r")) == rows_of(job.task_report(full, 1))


def test_stream_task_report_survives_restart(spark, landing, data_dir, scratch, tmp_path):
    t, _, files = landing
    tasks = ClickstreamTables.from_folder(spark, os.path.join(data_dir, "odd")).tasks
    full = ClickstreamTables(actions=t.actions, users=t.users, tasks=tasks)
    criteria = task_criteria(tasks, 1)
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = (f"{scratch}/s", f"{scratch}/r", f"{scratch}/cp")
    os.symlink(files[0], staged / "user_visit_action-0.parquet")
    streams.stream_task_report(_stream(spark, str(staged)), t.users, criteria, 1, *paths)
    for k in (1, 2):
        os.symlink(files[k], staged / f"user_visit_action-{k}.parquet")
    streams.stream_task_report(_stream(spark, str(staged)), t.users, criteria, 1, *paths)
    assert rows_of(streams.read_stream_report(spark, paths[1])) == rows_of(job.task_report(full, 1))


def test_stream_task_report_before_any_row_in_range(spark, landing, scratch):
    t, folder, _ = landing
    from sessionlens.functions.criteria import Criteria

    later = Criteria(start_date="2099-01-01")
    streams.stream_task_report(_stream(spark, folder), t.users, later, 5, f"{scratch}/s", f"{scratch}/r", f"{scratch}/cp")
    row = streams.read_stream_report(spark, f"{scratch}/r").collect()[0]
    assert row.task_id == 5 and row.session_count == 0 and row.visit_length_30m_ratio is None


def test_unpaid_alerts_open_close_and_survive_restarts(spark, scratch, tmp_path):
    def land(name, *rows):
        made = [{"user_id": u, "action_time": f"2025-05-0{day} {time}", column: ids} for u, day, time, column, ids in rows]
        actions(spark, made).coalesce(1).write.parquet(str(tmp_path / f"user_visit_action-{name}.parquet"))
        streams.stream_unpaid_alerts(_stream(spark, str(tmp_path)), f"{scratch}/a", f"{scratch}/cp")
        return {(r.user_id, r.product_id, str(r.order_time)[8:16]) for r in streams.read_unpaid_alerts(spark, f"{scratch}/a").collect()}

    order, pay = "order_product_ids", "pay_product_ids"
    # The clock has not reached the first order's alert yet.
    assert land(1, (1, 1, "23:50:00", order, "7,8"), (2, 1, "23:55:00", order, "7"), (None, 2, "0:19:59", pay, "7")) == set()
    # One second later it has; the second order is paid for on the next day, in time.
    assert land(2, (None, 2, "0:20:00", order, "7"), (2, 2, "0:10:00", pay, "7")) == {(1, 7, "01 23:50"), (1, 8, "01 23:50")}
    # A late payment closes one alert, and a late order opens another.
    assert land(3, (1, 2, "0:20:00", pay, "7"), (3, 1, "9:00:00", order, "9"), (3, 1, "9:30:01", pay, "9")) == {(1, 8, "01 23:50"), (3, 9, "01 09:00")}
    # Replayed rows and other news change nothing and raise nothing again.
    assert land(4, (3, 1, "9:00:00", order, "9"), (3, 3, "9:00:00", pay, "1")) == {(1, 8, "01 23:50"), (3, 9, "01 09:00")}
    changes = streams.read_partials(spark, f"{scratch}/a/alerts").groupBy("is_open").count().collect()
    assert {tuple(r) for r in changes} == {(True, 3), (False, 1)}


def test_streams_over_a_log_without_rows_give_empty_tables(spark, scratch, tmp_path):
    actions(spark, []).coalesce(1).write.parquet(str(tmp_path / "user_visit_action-0.parquet"))
    for run, read in (
        (streams.stream_session_summary, streams.read_stream_sessions),
        (streams.stream_hourly_counts, streams.read_stream_hourly_counts),
        (streams.stream_unpaid_alerts, streams.read_unpaid_alerts),
    ):
        run(_stream(spark, str(tmp_path)), f"{scratch}/{run.__name__}", f"{scratch}/{run.__name__}-cp")
        assert read(spark, f"{scratch}/{run.__name__}").collect() == []
