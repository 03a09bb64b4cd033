"""A key that holds half of all rows is dealt to several tasks when it is joined."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlens.operators.actions import action_offsets
from sessionlens.operators.categories import matching_session_actions

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture()
def log(spark):
    """A made-up log in which one session holds half of the rows; no side is small enough to broadcast."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    session = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 5000).cast("string")))
    yield spark.range(0, 400_000, 1, 16).select(session.alias("session_id"), F.timestamp_seconds(F.col("id") * 7919 % 400_000).alias("action_time"))
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("job", [action_offsets, lambda log: matching_session_actions(log, log.select("session_id").distinct())])
def test_a_hot_session_is_spread(log, job):
    found = job(log).select("session_id", "action_time", F.spark_partition_id().alias("task")).toPandas()
    assert len(found) == 400_000
    assert found[found.session_id == "hot"].task.nunique() > 1
