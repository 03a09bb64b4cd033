"""Stored tables are written and read in tasks that do not each hold a whole table or day."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import actions
from sessionlens.plans import job
from sessionlens.sources.sinks import append_version, latest_versions
from sessionlens.streaming import jobs as streams

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture()
def small_tasks(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def log(small_tasks):
    """A made-up log of ten days that one task reads."""
    rows = [{"date": f"2025-05-{d:02d}", "session_id": f"s{d}-{i}", "user_id": i, "page_id": i % 7, "action_time": f"2025-05-{d:02d} 10:00:00"} for d in range(1, 11) for i in range(200)]
    return actions(small_tasks, rows).coalesce(1)


def writing_tasks(path: str) -> set[str]:
    return {file.name.split("-")[1] for file in Path(path).rglob("part-*.parquet")}


def test_versions_are_read_where_they_lie(small_tasks, scratch):
    rows = small_tasks.range(0, 1000, 1, 4).withColumn("key", F.lit("a"))
    for _ in range(2):
        append_version(rows, f"{scratch}/table", ("key",))
    newest = latest_versions(small_tasks.read.parquet(f"{scratch}/table"), ("key",))
    assert newest.count() == 1000
    assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()


def test_ingested_days_are_written_by_several_tasks(log, scratch):
    assert job.ingest_action_log(log, f"{scratch}/typed", f"{scratch}/rejected", "load").count() == 2000
    assert len(writing_tasks(f"{scratch}/typed")) > 1


def test_streamed_days_are_written_by_several_tasks(log, small_tasks, scratch):
    log.write.parquet(f"{scratch}/log")
    stream = streams.action_stream(small_tasks, f"{scratch}/log", bytes_per_batch=1 << 20)
    streams.stream_ingest_actions(stream, f"{scratch}/typed", f"{scratch}/rejected", f"{scratch}/checkpoints")
    assert streams.read_ingested(small_tasks, f"{scratch}/typed").count() == 2000
    assert len(writing_tasks(f"{scratch}/typed")) > 1
