"""Looks up what was last or next known at a moment, and what follows from it.

Rows are first folded into moments, one per user and second.  Moments are
sorted an hour at a time, and what an hour ends with is then carried over to
later hours, so a user with very many rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_pieces
from sessionlens.functions.times import blank_to_null, parse_action_time, whole_seconds_between
from sessionlens.sources.schemas import ACTION_COLUMNS
from sessionlens.sources.sinks import stored


def nearest_known(moments: DataFrame, value: Column, name: str, later: bool = False, itself: bool = True) -> DataFrame:
    """Adds column ``name``: the user's latest non-NULL ``value`` up to each moment (``later``: the next one from it on).

    ``moments`` holds one row per ``user_id`` and ``t``.  Without ``itself``
    a moment's own value does not count for it.  NULL when there is none.
    """
    rows = moments.withColumns({"known_value": value, "known_hour": F.date_trunc("hour", "t")})
    order, pick = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    start = Window.unboundedPreceding
    within = Window.partitionBy("user_id", "known_hour").orderBy(order("t")).rowsBetween(start, Window.currentRow if itself else -1)
    hours = rows.groupBy("user_id", "known_hour").agg(pick("known_value", F.when(F.col("known_value").isNotNull(), F.col("t"))).alias("at_end"))
    passed = Window.partitionBy("user_id").orderBy(order("known_hour")).rowsBetween(start, -1)
    carried = hours.select("user_id", "known_hour", F.last("at_end", ignorenulls=True).over(passed).alias("carried"))
    found = rows.withColumn(name, F.last("known_value", ignorenulls=True).over(within)).join(carried, ["user_id", "known_hour"])
    return found.withColumn(name, F.coalesce(name, "carried")).drop("known_value", "known_hour", "carried")


def search_payments(actions: DataFrame) -> DataFrame:
    """Credits each payment to the user's latest search at or before it: ``keyword, searches, payments, payers, rate``.

    Of several searches in that second the smallest keyword counts.  Replayed
    rows count once; rows without a user or a readable time are left out.
    Payments without an earlier search stand under a NULL keyword.
    """
    rows = actions.select(*ACTION_COLUMNS).distinct().select(
        "user_id",
        parse_action_time("action_time").alias("t"),
        blank_to_null("search_keyword").alias("keyword"),
        F.coalesce(F.size(id_pieces("pay_product_ids")) > 0, F.lit(False)).alias("pays"),
    )
    rows = rows.dropna(subset=["user_id", "t"]).where("keyword IS NOT NULL OR pays")
    moments = rows.groupBy("user_id", "t").agg(F.min("keyword").alias("searched"), F.count_if("pays").alias("payments"))
    credited = nearest_known(moments, F.col("searched"), "keyword").where("payments > 0")
    # One row per keyword and user first, so that payers are counted without keeping sets of users.
    paid = credited.groupBy("keyword", "user_id").agg(F.sum("payments").alias("payments"))
    searched = rows.where("keyword IS NOT NULL").groupBy("keyword").agg(F.count("*").alias("searches"))
    none = F.lit(0).cast("long")
    both = searched.select("keyword", "searches", none.alias("payments"), none.alias("payers")).union(
        paid.select("keyword", none, "payments", F.lit(1).cast("long"))
    )
    totals = both.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ("searches", "payments", "payers")])
    return totals.withColumn("rate", F.when(F.col("searches") > 0, F.col("payments").cast("double") / F.col("searches")))


def restore_session_ids(actions: DataFrame, gap: int = 1800) -> DataFrame:
    """Rows without a session id, put into the session nearest in time or into new ones; ``is_new`` tells which.

    A row takes the session id of the same user's nearest action that has
    one, if at most ``gap`` seconds lie between them; of two equally near the
    earlier counts, then the smaller id.  The rest form new sessions that end
    where a user is silent for more than ``gap`` seconds, named by the user
    and the session's first time.  Repeated rows are kept; rows without a user
    or a readable time cannot be placed and are left out.
    """
    timed = actions.select(*ACTION_COLUMNS, parse_action_time("action_time").alias("t")).dropna(subset=["user_id", "t"])
    # Only actions within the gap of a lost row can tell its session; most of the log goes here.
    stretch = F.floor(F.unix_seconds("t") / gap)
    lost = timed.where("session_id IS NULL").select("user_id", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")).distinct()
    close = timed.withColumn("stretch", stretch).join(lost, ["user_id", "stretch"], "left_semi")
    # Both tables are read several times below, so each is worked out once and stored.
    moments = stored(close.groupBy("user_id", "t").agg(F.min("session_id").alias("known"), F.count_if(F.col("session_id").isNull()).alias("lost")), "moments")
    known = F.when(F.col("known").isNotNull(), F.struct("t", "known"))
    around = nearest_known(nearest_known(moments, known, "before"), known, "after", later=True).where("lost > 0")
    since, until = whole_seconds_between(F.col("before.t"), F.col("t")), whole_seconds_between(F.col("t"), F.col("after.t"))
    nearest = F.when((since <= gap) & (until.isNull() | (since <= until)), F.col("before.known")).when(until <= gap, F.col("after.known"))
    placed = stored(around.select("user_id", "t", nearest.alias("found")), "placed-moments")

    others = nearest_known(placed.where("found IS NULL"), F.col("t"), "previous", itself=False)
    silent = whole_seconds_between(F.col("previous"), F.col("t")) > gap
    begins = F.when(F.col("previous").isNull() | silent, F.col("t"))
    sessions = nearest_known(others, begins, "start")
    named = F.concat_ws("-", F.col("user_id").cast("string"), F.date_format("start", "yyyyMMddHHmmss"))
    ids = placed.where("found IS NOT NULL").select("user_id", "t", "found", F.lit(False).alias("is_new")).union(
        sessions.select("user_id", "t", named, F.lit(True))
    )
    restored = timed.where("session_id IS NULL").join(ids, ["user_id", "t"])
    return restored.select(*[F.col("found" if c == "session_id" else c).alias(c) for c in ACTION_COLUMNS], "is_new")
