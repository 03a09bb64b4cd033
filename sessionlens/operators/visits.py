"""How visitors move between pages and come back on later days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_pieces
from sessionlens.functions.times import parse_action_time
from sessionlens.operators.actions import lag_days
from sessionlens.sources.schemas import ACTION_COLUMNS
from sessionlens.sources.sinks import stored


def page_views(actions: DataFrame) -> DataFrame:
    """``session_id, page_id, t, hour``: one row per view; replayed rows are one view.

    Replays are told by a hash of the columns that no report on pages reads,
    so only the others are shuffled.  Rows are dealt by session and hour, as
    everything that orders a session's views needs them.
    """
    others = [c for c in ACTION_COLUMNS if c not in ("session_id", "page_id")]
    # The hash skips NULL, so whether a column is NULL goes in as well.
    rest = F.xxhash64(*[part for c in others for part in (F.col(c), F.col(c).isNull())])
    t = parse_action_time("action_time")
    views = actions.select("session_id", "page_id", t.alias("t"), rest.alias("rest")).dropna()
    views = views.withColumn("hour", F.floor(F.unix_seconds("t") / 3600)).repartition("session_id", "hour")
    return views.distinct().drop("rest")


def page_steps(actions: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """``session_id, from_page, to_page, marked``: each view's page and the next one in its session, NULL after the last.

    Views are ordered by time, then page id.  Sessions are ordered an hour at
    a time, and each hour's last view is then tied to the next hour's first,
    so a session of very many rows is not sorted in one task.  The last step
    of a session is ``marked`` when its id is among those of ``marked``.
    """
    views = page_views(actions)
    within = Window.partitionBy("session_id", "hour").orderBy("t", "page_id")
    moves = views.select("session_id", F.col("page_id").alias("from_page"), F.lead("page_id").over(within).alias("to_page")).where("to_page IS NOT NULL")
    view = F.struct("t", "page_id")
    hours = views.groupBy("session_id", "hour").agg(F.min(view)["page_id"].alias("first_page"), F.max(view)["page_id"].alias("from_page"))
    if marked is not None:
        hours = hours.unionByName(marked.select("session_id"), allowMissingColumns=True)
    # A mark is a row without an hour, which comes before the session's hours.
    session = Window.partitionBy("session_id")
    after = F.lead("first_page").over(session.orderBy("hour"))
    has_mark = F.max(F.col("hour").isNull()).over(session)
    ends = hours.select("session_id", "hour", "from_page", after.alias("to_page"), has_mark.alias("has_mark")).where("hour IS NOT NULL")
    return moves.withColumn("marked", F.lit(False)).union(
        ends.select("session_id", "from_page", "to_page", (F.col("has_mark") & F.col("to_page").isNull()).alias("marked"))
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """How often a view of one page is followed by a view of another in the same session.

    Replayed rows are one view.
    """
    # A session's last view has no next page; it still counts as a view of its page.
    per_session = page_steps(actions).groupBy("from_page", "to_page", "session_id").agg(F.count("*").alias("n"))
    counts = per_session.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))
    counts = counts.withColumn("from_views", F.sum("transitions").over(Window.partitionBy("from_page")))
    return counts.where("to_page IS NOT NULL").withColumn("rate", F.col("transitions").cast("double") / F.col("from_views"))


def page_payment_credit(actions: DataFrame, most_pages: int = 5000) -> DataFrame:
    """How many paying sessions are owed to each page: ``page_id, removal_effect, credit``.

    Sessions are walks from page to page that end in a payment or without one.
    A page's removal effect is the share of payments lost if every walk that
    comes to it ended there, with all steps as likely as they are now.
    Credit divides the paying sessions by these effects.  Both are NULL when
    no session pays.

    Walks that reach payment through a page are those that ever come to it
    times the chance of payment from there, so one matrix inverse serves all
    pages.  Only counts of steps between pages reach the driver; a site with
    more than ``most_pages`` pages is refused, since the inverse would not fit.
    """
    paying = actions.where(F.size(id_pieces("pay_product_ids")) > 0).select("session_id").distinct()
    steps = page_steps(actions, paying).groupBy("from_page", "to_page").agg(F.count("*").alias("n"), F.count_if("marked").alias("paid"))
    steps = stored(steps, "page-steps")
    pages = steps.groupBy(F.col("from_page").alias("page_id")).agg(F.sum("n").alias("views"), F.sum("paid").alias("paid"))
    known = pages.orderBy("page_id").limit(most_pages + 1).toPandas()
    if len(known) > most_pages:
        raise ValueError(f"more than {most_pages} pages")
    schema = "page_id long, removal_effect double, credit double"
    paid = int(known["paid"].sum())
    if not paid:
        return pages.select("page_id", F.lit(None).cast("double").alias("removal_effect"), F.lit(None).cast("double").alias("credit"))

    moves = steps.where("to_page IS NOT NULL").select("from_page", "to_page", "n").toPandas()
    at = {page: i for i, page in enumerate(known["page_id"])}
    begin, end = moves["from_page"].map(at), moves["to_page"].map(at)
    stay = np.eye(len(known))
    stay[begin, end] -= moves["n"] / known["views"].to_numpy()[begin]
    visits = np.linalg.inv(stay)  # expected views of each page on walks that begin at each page
    pays_from = visits @ (known["paid"] / known["views"])
    # Views of a page over those that follow a first one give the walks that come to it.
    through = known["views"] / np.diag(visits) * pays_from
    effect = through / paid
    result = known[["page_id"]].assign(removal_effect=effect, credit=effect / effect.sum() * paid)
    return actions.sparkSession.createDataFrame(result, schema)


def page_sequences(actions: DataFrame, one_in: int = 20) -> DataFrame:
    """Sequences of two or more pages that at least one session ``one_in`` views in that order: ``pages, sessions, share``.

    Other views may lie in between.  Sequences grow page by page: for each
    session and known sequence only the place where the sequence is first
    complete is kept, and the session's later views offer the next page.
    Growing stops when no longer sequence is frequent.  No session is ever
    held as one list, and a very long one is dealt to several tasks.

    Sessions without a readable view count for nothing; an empty log gives no rows.
    """
    views = page_views(actions)
    in_hour = F.row_number().over(Window.partitionBy("session_id", "hour").orderBy("t", "page_id"))
    # Hours times 2^36 leave room for the views of an hour, so places order a session's views.
    views = views.select("session_id", "page_id", (F.shiftleft("hour", 36) + in_hour).alias("place"))
    # Where the session viewed the page before tells, for any place, the first view of the page after it.
    before = F.lag("place").over(Window.partitionBy("session_id", "page_id").orderBy("place"))
    views = stored(views.withColumn("before", before), "page-views")
    first = views.where("before IS NULL")
    total = views.select("session_id").distinct().count()

    def frequent(grown: DataFrame) -> DataFrame:
        return stored(grown.groupBy("pages").agg(F.count("*").alias("sessions")).where(F.col("sessions") * one_in >= total), "page-sequences")

    known = stored(first.select("session_id", F.array("page_id").alias("pages"), "place"), "page-sequences-met")
    common = frequent(known)
    views = views.join(common.select(F.col("pages")[0].alias("page_id")), "page_id", "left_semi")
    found = common.limit(0)
    while not common.isEmpty():
        met = known.join(common, "pages", "left_semi").withColumnRenamed("place", "end")
        longer = met.join(views, "session_id").where("place > end AND (before IS NULL OR before <= end)")
        known = stored(longer.select("session_id", F.array_append("pages", F.col("page_id")).alias("pages"), "place"), "page-sequences-met")
        common = frequent(known)
        found = found.union(common)
    return found.withColumn("share", F.col("sessions") / F.lit(float(total or 1)))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, the share active again each number of days later.

    Days are those of the action times.  A user's days are made distinct
    first, so a very active account is a handful of rows.
    """
    day = F.to_date(parse_action_time("action_time")).alias("day")
    active = actions.select("user_id", day).dropna().distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_day", cohort).groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("active_users"))
    users = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "days_after", users.alias("cohort_users"), "active_users").withColumn(
        "retention", F.col("active_users").cast("double") / F.col("cohort_users")
    )


def log_quality_report(actions: DataFrame) -> DataFrame:
    """Per stored log date: rows, repeats, and rows that lack or garble what reports need.

    Equal rows are folded into one with their number first, so every check
    runs once per different row.
    """
    rows = actions.groupBy(*ACTION_COLUMNS).agg(F.count("*").alias("n"))
    texts = ("search_keyword", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
    no_payload = F.coalesce("click_category_id", "click_product_id").isNull()
    for c in texts:
        no_payload = no_payload & (F.coalesce(c, F.lit("")) == "")
    checks = {
        "no_session": F.col("session_id").isNull(),
        "no_user": F.col("user_id").isNull(),
        "no_time": parse_action_time("action_time").isNull(),
        "misdated": F.coalesce(lag_days() != 0, F.lit(False)),
        "no_payload": no_payload,
    }
    return rows.groupBy(F.col("date").alias("log_date")).agg(
        F.sum("n").alias("action_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        *[F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in checks.items()],
    )
