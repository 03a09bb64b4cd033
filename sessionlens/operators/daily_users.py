"""Distinct users of any range of days, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its users: 16 KB however many
there are.  Sketches of several days merge into that of their union, so a
user active on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import parse_log_date
from sessionlens.sources.sinks import run_id

#: Base-2 logarithm of a sketch's number of registers; 14 keeps the standard error below 1%.
PRECISION = 14


def daily_users(actions: DataFrame) -> DataFrame:
    """``day, users``: one sketch per readable log date; rows without a date or a user are left out."""
    rows = actions.select(parse_log_date("date").alias("day"), "user_id").dropna()
    return rows.groupBy("day").agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def store_daily_users(actions: DataFrame, path: str) -> None:
    """Append the summaries of the days in ``actions``, each of which must be complete.

    A day stored before gets a newer summary, which readers see instead of
    the old one; other days are left alone.
    """
    daily_users(actions).withColumn("run_id", F.lit(run_id())).write.mode("append").parquet(path)


def current_days(stored: DataFrame) -> DataFrame:
    """``day, users``: the newest stored summary of each day."""
    return stored.groupBy("day").agg(F.max_by("users", "run_id").alias("users"))


def active_users_by_range(days: DataFrame) -> DataFrame:
    """``first_day, last_day, users``: the estimated distinct users of every range between two known days.

    From each first day on, one sketch takes in day after day, so a range
    costs one merge however long it is.
    """
    starts = days.select(F.col("day").alias("first_day")).repartition("first_day")
    # A summary has a fixed size and there is one per calendar day: 20 years take 120 MB.
    ranges = starts.join(F.broadcast(days), F.col("day") >= F.col("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return ranges.select("first_day", F.col("day").alias("last_day"), users.cast("double").alias("users"))
