"""Row-level jobs over the action log: date selection, typing, time keys.

All of these are narrow transformations (no shuffle) except
:func:`action_offsets`, which needs each session's start.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_list
from sessionlens.functions.times import (
    blank_to_null,
    parse_action_time,
    parse_log_date,
    whole_seconds_between,
)
from sessionlens.operators.linking import join_splitting_hot_keys
from sessionlens.sources.schemas import ACTION_COLUMNS

_TEXT_COLUMNS = (
    "session_id",
    "search_keyword",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
ID_LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def actions_by_date(actions: DataFrame, start: str | None, end: str | None = None) -> DataFrame:
    """Actions whose stored ``date`` text lies in ``[start, end]``.

    The comparison is on the stored text, so it is a plain predicate on the
    scanned column: Parquet row groups are skipped by their statistics and,
    in a table partitioned by ``date``, whole partitions are pruned.  With
    ``end`` unset there is no upper limit.  A missing start is an error.
    """
    if not start:
        raise ValueError("a start date is required")
    cond = F.col("date") >= F.lit(start)
    if end:
        cond = cond & (F.col("date") <= F.lit(end))
    return actions.where(cond)


def typed_columns(actions: DataFrame) -> dict[str, Column]:
    """Typed forms of the raw columns: parsed date and time, empty text NULL."""
    out: dict[str, Column] = {c: F.col(c) for c in ACTION_COLUMNS}
    out["date"] = parse_log_date("date")
    out["action_time"] = parse_action_time("action_time")
    for c in _TEXT_COLUMNS:
        out[c] = blank_to_null(c)
    return out


def normalize_actions(actions: DataFrame) -> DataFrame:
    """The raw action log with typed dates and times; bad values become NULL.

    One row per input row, repeats kept, columns in input order.
    """
    typed = typed_columns(actions)
    return actions.select(*[typed[c].alias(c) for c in ACTION_COLUMNS])


def time_keys(normalized: DataFrame, time_col: str = "action_time") -> DataFrame:
    """Add day, hour, minute and day-key text from a parsed time column.

    The keys come from the time, not from the stored date, so late rows get
    their true day.  All four are NULL when the time is NULL.
    """
    t = F.col(time_col)
    return normalized.withColumns(
        {
            "action_day": F.date_format(t, "yyyy-MM-dd"),
            "action_hour": F.date_format(t, "yyyy-MM-dd_HH"),
            "action_minute": F.date_format(t, "yyyyMMddHHmm"),
            "day_key": F.date_format(t, "yyyyMMdd"),
        }
    )


def with_time_offset(df: DataFrame, a: str, b: str, prefix: str = "") -> DataFrame:
    """Compare two timestamp columns: ``a`` before ``b``, after ``b``, seconds apart.

    When either time is NULL the comparisons are false and the distance 0.
    """
    ta, tb = F.col(a), F.col(b)
    return df.withColumns(
        {
            f"{prefix}is_before": F.coalesce(ta < tb, F.lit(False)),
            f"{prefix}is_after": F.coalesce(ta > tb, F.lit(False)),
            f"{prefix}seconds_from_start": F.coalesce(whole_seconds_between(tb, ta), F.lit(0)),
        }
    )


def action_offsets(normalized: DataFrame) -> DataFrame:
    """Place each action relative to the start of its session.

    The session start is an aggregate joined back on ``session_id`` rather
    than a window, which would put a whole session in one task.
    """
    rows = normalized.where(F.col("session_id").isNotNull()).select("session_id", "action_time")
    starts = rows.groupBy("session_id").agg(F.min("action_time").alias("session_start"))
    joined = join_splitting_hot_keys(rows, starts, "session_id")
    return with_time_offset(joined, "action_time", "session_start").select(
        "session_id",
        "action_time",
        "session_start",
        "is_before",
        "is_after",
        "seconds_from_start",
    )


def relative_day_actions(actions: DataFrame, as_of: _dt.date | str, days_ago: int = 0) -> DataFrame:
    """Actions filed on the calendar day ``days_ago`` days before ``as_of``.

    The day is computed on the driver so the filter is a literal that reaches
    the scan (and prunes date partitions).
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    day = (as_of - _dt.timedelta(days=days_ago)).isoformat()
    return actions.where(F.col("date") == F.lit(day))


def lag_days() -> Column:
    """The stored date minus the day of the action time; NULL when either cannot be read."""
    return F.datediff(parse_log_date("date"), F.to_date(parse_action_time("action_time")))


def late_actions(actions: DataFrame) -> DataFrame:
    """Actions filed under a log date other than the day they happened, with ``lag_days``."""
    return actions.withColumn("lag_days", lag_days()).where(F.col("lag_days") != 0)


def rejection_reason(actions: DataFrame) -> Column:
    """Why ingestion rejects a raw row, or NULL when it is accepted."""
    return F.when(F.col("session_id").isNull(), F.lit("no_session")).when(
        parse_log_date("date").isNull(), F.lit("bad_date")
    )


def quarantine_actions(actions: DataFrame) -> DataFrame:
    """Raw rows without a session or a valid log date, with the reason."""
    return actions.withColumn("reason", rejection_reason(actions)).where(F.col("reason").isNotNull())


def typed_actions(actions: DataFrame) -> DataFrame:
    """Accepted rows in the typed layout of the ingested table.

    Id lists become ``array<bigint>``; the other columns are typed as in
    :func:`normalize_actions`.
    """
    typed = typed_columns(actions)
    for c in ID_LIST_COLUMNS:
        typed[c] = id_list(c)
    accepted = actions.where(F.col("session_id").isNotNull() & parse_log_date("date").isNotNull())
    return accepted.select(*[typed[c].alias(c) for c in ACTION_COLUMNS])
