"""Stored tables lose no rows, and malformed text is told from good text."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import actions, tables
from sessionlens.functions import criteria, times
from sessionlens.operators.sessions import session_summary
from sessionlens.plans import job
from sessionlens.sources.sinks import ParquetTarget
from sessionlens.streaming import jobs as streams


def rows(n: int, start: int = 0) -> list[dict]:
    return [{"date": "2025-05-05", "session_id": f"s{i}", "user_id": 1, "action_time": "2025-05-05 1:02:03"} for i in range(start, start + n)]


def test_a_second_load_of_a_day_adds_its_rows(spark, scratch):
    typed, rejected = f"{scratch}/typed", f"{scratch}/rejected"
    job.ingest_action_log(actions(spark, rows(5)), typed, rejected, load="morning")
    job.ingest_action_log(actions(spark, rows(3, 5)), typed, rejected, load="late rows")
    again = job.ingest_action_log(actions(spark, rows(3, 5)), typed, rejected, load="late rows")
    assert sorted(r.session_id for r in again.collect()) == [f"s{i}" for i in range(8)]


def test_an_attempt_cut_short_is_not_read(spark, scratch):
    path = f"{scratch}/partials"
    half = spark.createDataFrame([("a", 0, "0")], "session_id string, batch_id long, attempt string")
    half.write.partitionBy("batch_id", "attempt").parquet(path)
    streams._write_partial(spark.createDataFrame([("a",), ("b",)], "session_id string"), path, 0)
    assert sorted(r.session_id for r in streams.read_partials(spark, path).collect()) == ["a", "b"]


def test_all_tasks_restart_on_an_empty_report_and_ignore_earlier_reruns(spark, scratch):
    users = [(1, "u", "n", 30, "nurse", "Oslo", "female")]
    t = tables(spark, rows(2), users, {1: '{"startDate":["2025-05-01"]}', 2: '{"startDate":["2025-05-06"]}'})
    target = ParquetTarget(f"{scratch}/report", {"task_id": "task"})
    spark.createDataFrame([], job.REPORT_SCHEMA).limit(0).write.parquet(f"{scratch}/other")
    job.run_task(t, 1, target)
    job.run_task(t, 1, target)
    for _ in range(2):
        got = job.run_all_tasks(t, target, f"{scratch}/invalid")
        assert sorted((r.task, r.session_count) for r in got.collect()) == [(1, 2), (2, 0)]


def test_malformed_task_parameters(spark):
    texts = ['{"startDate":["2025-05-05"]}', '{"startDate":["2025-05-05"]} trailing', '{"startDate":["x"]}]', '{"startDate":"[\\"2025-05-05\\"]"}']
    df = spark.createDataFrame([(t,) for t in texts], "p string").select(criteria.invalid_reason(F.col("p")).alias("reason"))
    assert [r.reason for r in df.collect()] == [None, "unparseable_param", "unparseable_param", "missing_start_date"]


def test_time_fields_have_one_or_two_digits(spark):
    texts = ["2025-05-01 0:05:07", "2025-05-01 010:05:07", "+12025-05-01 1:1:1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(times.parse_action_time("t").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False]


def test_durations_do_not_depend_on_summer_time(spark):
    both = [{"date": "2025-03-09", "session_id": "s", "action_time": f"2025-03-09 {t}"} for t in ("1:59:50", "3:00:10")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert session_summary(actions(spark, both), "2025-03-01", None).first().visit_length == 3620
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
