"""Session summaries and their joins to the user dimension.

Sessions come from the logged ``session_id``, not from an inactivity gap.
The summary is one ``groupBy("session_id").agg(...)``: Spark aggregates
partially on the map side (sets are deduplicated before the shuffle), so a
session with very many rows still arrives at its reducer as one partial row
per map task.  Unused aggregates are pruned by Catalyst, so the narrower
views below (keywords only, categories only, ...) cost only what they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.times import parse_action_time, whole_seconds_between
from sessionlens.operators.actions import actions_by_date
from sessionlens.operators.linking import join_splitting_hot_keys
from sessionlens.sources.schemas import PROFILE_ATTRIBUTES, SESSION_COLUMNS, USER_COLUMNS


def _in_range(actions: DataFrame, start: str | None, end: str | None) -> DataFrame:
    if start is None and end is None:
        return actions
    return actions_by_date(actions, start, end)


def _session_inputs(actions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The columns a summary reads, with the time parsed once per row."""
    return actions.where(F.col("session_id").isNotNull()).select(
        *keys,
        "user_id",
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        "click_category_id",
        parse_action_time("action_time").alias("t"),
    )


def summarize(actions: DataFrame, keys: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Summarise actions grouped by ``keys`` into the session columns."""
    out = (
        _session_inputs(actions, keys)
        .groupBy(*keys)
        .agg(
            F.min("user_id").alias("user_id"),
            F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
            F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
            F.min("t").alias("start_time"),
            F.max("t").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
        )
    )
    out = out.withColumn("visit_length", whole_seconds_between(F.col("start_time"), F.col("end_time")))
    extra = [k for k in keys if k != "session_id"]
    return out.select(*extra, *SESSION_COLUMNS)


def partial_summary(actions: DataFrame, keys: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Mergeable summaries of some of a session's rows, grouped by ``keys``.

    Keys usually add the log date or a micro-batch to ``session_id``; the
    partials of one session then combine with :func:`merge_partials` into
    exactly the summary of all their rows (min, max, sum and set union).
    """
    return (
        _session_inputs(actions, keys)
        .groupBy(*keys)
        .agg(
            F.min("user_id").alias("user_id"),
            F.collect_set("search_keyword").alias("search_keywords"),
            F.collect_set("click_category_id").alias("click_category_ids"),
            F.min("t").alias("start_time"),
            F.max("t").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
        )
    )


def merge_partials(partials: DataFrame, keys: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Combine partial summaries into one session summary row per ``keys``."""
    merged = partials.groupBy(*keys).agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_keywords")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("click_category_ids")))).alias("click_category_ids"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").cast("bigint").alias("step_length"),
    )
    merged = merged.withColumn("visit_length", whole_seconds_between(F.col("start_time"), F.col("end_time")))
    extra = [k for k in keys if k != "session_id"]
    return merged.select(*extra, *SESSION_COLUMNS)


def session_summary(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per session: user, keywords, categories, start, end, duration, steps.

    * ``user_id``: the smallest non-NULL user id of the session's rows;
    * ``search_keywords``: distinct non-empty keywords, exact text, sorted by
      code point; ``click_category_ids``: distinct clicked ids, ascending;
    * ``start_time``/``end_time``: earliest and latest parsed action time;
      ``visit_length``: their distance in whole seconds;
    * ``step_length``: the number of rows, repeats and untimed rows included.

    ``start``/``end`` restrict the stored log dates first, so a session that
    crosses the edge of the range is cut short.
    """
    return summarize(_in_range(actions, start, end))


def session_keywords(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return session_summary(actions, start, end).select("session_id", "search_keywords")


def session_categories(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return session_summary(actions, start, end).select("session_id", "click_category_ids")


def session_visit_length(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return session_summary(actions, start, end).select("session_id", "start_time", "end_time", "visit_length")


def session_step_length(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    return session_summary(actions, start, end).select("session_id", "step_length")


def sessions_join_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner equi-join of sessions to every user column on ``user_id``.

    A session whose user is NULL or unknown vanishes; a user id with k rows
    repeats the session k times.  Spark picks the strategy at run time:
    broadcast when the user side is measured small, otherwise a sort-merge
    join whose skewed partitions adaptive execution splits.
    """
    user_cols = [c for c in USER_COLUMNS if c != "user_id"]
    return sessions.join(users.select(*USER_COLUMNS), "user_id", "inner").select(*SESSION_COLUMNS, *user_cols)


def session_profiles(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions joined to the age, profession, city and sex of their user."""
    attrs = users.select("user_id", *PROFILE_ATTRIBUTES)
    return sessions.join(attrs, "user_id", "inner").select(*SESSION_COLUMNS, *PROFILE_ATTRIBUTES)


def historical_session_profiles(sessions: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """As :func:`session_profiles`, with each attribute as it stood when the session began.

    ``users`` holds the state before all ``changes``.  The changes of a user
    become spans of time with the latest value of each attribute; a session
    falls into one span at most, so it never multiplies.  Of changes made at
    the same moment the one of largest ``change_id`` counts.
    """
    in_order = Window.partitionBy("user_id").orderBy("changed_at", "change_id")
    latest = [F.last(c, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"new_{c}") for c in PROFILE_ATTRIBUTES]
    spans = changes.dropna(subset=["user_id", "changed_at"]).select(
        F.col("user_id").alias("changed_user"), "changed_at", F.lead("changed_at").over(in_order).alias("until"), *latest
    )
    began = F.col("start_time")
    then = (F.col("user_id") == F.col("changed_user")) & (began >= F.col("changed_at")) & (F.col("until").isNull() | (began < F.col("until")))
    return session_profiles(sessions, users).join(spans, then, "left").select(
        *SESSION_COLUMNS, *[F.coalesce(f"new_{c}", c).alias(c) for c in PROFILE_ATTRIBUTES]
    )


def orphan_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions the user join drops: NULL user (``no_user``) or unknown (``unknown_user``)."""
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    orphans = join_splitting_hot_keys(sessions, known, "user_id", "left_anti")
    reason = F.when(F.col("user_id").isNull(), F.lit("no_user")).otherwise(F.lit("unknown_user"))
    return orphans.select("session_id", "user_id", "step_length", reason.alias("reason"))


def multi_user_sessions(actions: DataFrame) -> DataFrame:
    """Sessions whose rows carry two or more different non-NULL user ids."""
    out = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.array_sort(F.collect_set("user_id")).alias("user_ids"),
            F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        )
        .where(F.size("user_ids") >= 2)
    )
    return out.select("session_id", "user_ids", F.col("user_ids")[0].alias("chosen_user_id"), "null_user_rows")


def session_preview(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` profiles in binary ``session_id`` order (a top-n, not a sort)."""
    return profiles.orderBy("session_id").limit(n)
