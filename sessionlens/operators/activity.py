"""Activity statistics and data-quality findings over the action and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.times import parse_action_time
from sessionlens.sources.schemas import USER_COLUMNS

# Relative standard deviation of the distinct-count sketches: about 1%, so
# an estimate is almost never more than 5% away from the exact count.
DISTINCT_RSD = 0.01


def keyword_session_stats(sessions: DataFrame) -> DataFrame:
    """Per exact keyword text: sessions using it, their distinct users, mean duration."""
    per_keyword = sessions.select(
        F.explode("search_keywords").alias("keyword"), "user_id", "visit_length"
    )
    return per_keyword.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("visit_length").alias("avg_visit_length"),
    )


def user_session_stats(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, steps, total duration, first and last action time."""
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("step_length").alias("steps"),
            F.coalesce(F.sum("visit_length"), F.lit(0)).cast("bigint").alias("visit_seconds"),
            F.min("start_time").alias("first_time"),
            F.max("end_time").alias("last_time"),
        )
    )


def daily_active_users_approx(actions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per stored log date: estimated distinct users and sessions, exact action count.

    HyperLogLog++ sketches are merged across tasks, so a date's distinct
    values are never gathered in one place.
    """
    return (
        actions.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("action_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
            F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
        )
    )


def action_kind_counts() -> list:
    """Counts of all rows and of each kind of action, for one aggregate."""

    def filled(c: str):
        return F.nullif(F.col(c), F.lit("")).isNotNull()

    return [
        F.count(F.lit(1)).alias("actions"),
        F.count_if(filled("search_keyword")).alias("searches"),
        F.count_if(F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull()).alias("clicks"),
        F.count_if(filled("order_category_ids") | filled("order_product_ids")).alias("orders"),
        F.count_if(filled("pay_category_ids") | filled("pay_product_ids")).alias("payments"),
    ]


def with_hour_start(actions: DataFrame) -> DataFrame:
    """Rows with a parseable action time, with the clock hour they fall in."""
    hour = F.date_trunc("hour", parse_action_time("action_time"))
    return actions.withColumn("hour_start", hour).where(F.col("hour_start").isNotNull())


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Per clock hour of action time: actions, sessions, users and action kinds."""
    kinds = action_kind_counts()
    return (
        with_hour_start(actions)
        .groupBy("hour_start")
        .agg(
            kinds[0],
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            *kinds[1:],
        )
    )


def duplicate_users(users: DataFrame) -> DataFrame:
    """User ids with two or more rows, how many differ, and whether they conflict.

    Rows are first grouped on all seven columns (NULLs group together), so
    the second aggregate counts distinct rows without a distinct expansion.
    """
    distinct_rows = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_user = distinct_rows.groupBy("user_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_user.where(F.col("rows") >= 2).select(
        "user_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )
