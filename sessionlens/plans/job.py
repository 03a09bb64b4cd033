"""The session report job and the other end-to-end plans.

One task's report is one Catalyst plan: date filter on the stored column
(pushed into the scan, pruning date partitions), one aggregation by session,
one join to the user dimension (user predicates pushed into the user scan),
the whole-session predicates, and one global aggregate that yields the count
and all fifteen band counts.  Only the task's criteria and the one report row
cross the driver.

Many tasks run as one plan, not a loop: sessions are summarised once for all
date ranges, and the criteria of each task are joined in as columns and
counted before anything is shuffled again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sessionlens.functions.criteria import PARAM_KEYS, Criteria, criteria_columns_predicate
from sessionlens.functions.times import whole_seconds_between
from sessionlens.operators.actions import actions_by_date, quarantine_actions, typed_actions
from sessionlens.operators.categories import (
    matching_session_actions,
    rank_categories,
    session_category_counts,
    top_categories_of_sessions,
)
from sessionlens.operators.filters import filter_sessions
from sessionlens.operators.report import (
    band_count_aggregates,
    band_ratio_report,
    ratio_columns,
    ratios_from_counts,
    session_ratio_report,
)
from sessionlens.operators.sessions import partial_summary, session_profiles, session_summary, summarize
from sessionlens.plans.tasks import invalid_tasks, task_criteria, valid_task_criteria
from sessionlens.sources.schemas import (
    ACTION_COLUMNS,
    INGESTED_ACTION_SCHEMA,
    PROFILE_ATTRIBUTES,
    PROFILE_COLUMNS,
    SESSION_SCHEMA,
    USER_COLUMNS,
    USER_SCHEMA,
)
from sessionlens.sources.sinks import (
    JdbcTarget,
    ParquetTarget,
    append_version,
    latest_versions,
    read_if_exists,
    read_parquet_if_exists,
)
from sessionlens.sources.tables import ClickstreamTables


REPORT_SCHEMA = StructType(
    [StructField("task_id", LongType()), StructField("session_count", LongType())]
    + [StructField(c, DoubleType()) for c in ratio_columns()]
)


# ---------------------------------------------------------------------------
# One task


def sessions_in_range(tables: ClickstreamTables, criteria: Criteria) -> DataFrame:
    """Session summaries of the actions filed in the task's date range."""
    if not criteria.start_date:
        raise ValueError("a task needs a start date")
    return session_summary(tables.actions, criteria.start_date, criteria.end_date)


def selected_sessions(tables: ClickstreamTables, criteria: Criteria) -> DataFrame:
    """The task's session profiles that meet all of its set criteria."""
    profiles = session_profiles(sessions_in_range(tables, criteria), tables.users)
    return filter_sessions(profiles, criteria)


def task_report(tables: ClickstreamTables, task_id: int) -> DataFrame:
    """The report row of one task (lazy): count and fifteen band ratios."""
    criteria = task_criteria(tables.require("analysis_task"), task_id)
    return session_ratio_report(selected_sessions(tables, criteria), task_id)


def run_task(tables: ClickstreamTables, task_id: int, target: ParquetTarget | JdbcTarget) -> DataFrame:
    """Run one task end to end and append its report row to ``target``.

    Raises for an absent task, invalid criteria or a failed write.  The row is
    computed once, brought to the driver (17 values), appended, and returned.
    """
    report = task_report(tables, task_id)
    spark = report.sparkSession
    row = spark.createDataFrame(report.collect(), REPORT_SCHEMA)
    target.append(row)
    return row


def stage_counts(tables: ClickstreamTables, task_id: int) -> DataFrame:
    """Row counts of one task after the date filter, the summary, the join and the criteria.

    One scan of the actions.  Sessions are counted per user, and users per id,
    before the two meet; so the join is one-to-one, an account with very many
    sessions is one row in it, and ``profiles`` and ``matched`` are sums of
    products.  Rows without a session count as actions in range only.
    """
    criteria = task_criteria(tables.require("analysis_task"), task_id)
    in_range = actions_by_date(tables.actions, criteria.start_date, criteria.end_date)
    in_session = F.col("session_id").isNotNull()
    sessions = in_range.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_set(F.when(in_session, F.nullif(F.col("search_keyword"), F.lit(""))))).alias("search_keywords"),
        F.array_sort(F.collect_set(F.when(in_session, F.col("click_category_id")))).alias("click_category_ids"),
        F.count(F.lit(1)).alias("step_length"),
    )
    user_test = session_test = F.lit(True)
    for t in criteria.user_predicates():
        user_test = user_test & t
    for t in criteria.session_predicates():
        session_test = session_test & t
    user_sessions = sessions.groupBy("user_id").agg(
        F.sum("step_length").alias("actions"),
        F.count("session_id").alias("sessions"),
        F.count_if(in_session & session_test).alias("passing_sessions"),
    )
    user_rows = tables.users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_rows"), F.count_if(user_test).alias("passing_rows")
    )
    counts = user_sessions.join(user_rows, "user_id", "left").agg(
        F.sum("actions").alias("actions_in_range"),
        F.sum("sessions").alias("sessions"),
        F.sum(F.col("sessions") * F.col("user_rows")).alias("profiles"),
        F.sum(F.col("passing_sessions") * F.col("passing_rows")).alias("matched"),
    )
    return counts.select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actions_in_range", "sessions", "profiles", "matched")],
    )


def task_matching_actions(tables: ClickstreamTables, task_id: int) -> DataFrame:
    """The action rows, in the task's range, of the sessions the task selects."""
    criteria = task_criteria(tables.require("analysis_task"), task_id)
    in_range = actions_by_date(tables.actions, criteria.start_date, criteria.end_date)
    return matching_session_actions(in_range, selected_sessions(tables, criteria))


def task_top_categories(tables: ClickstreamTables, task_id: int, n: int = 10) -> DataFrame:
    """The ``n`` leading categories among the task's matching actions.

    Mentions are counted per (session, category) before they meet the
    selected sessions, so the semi join never shuffles raw action rows.
    """
    criteria = task_criteria(tables.require("analysis_task"), task_id)
    in_range = actions_by_date(tables.actions, criteria.start_date, criteria.end_date)
    return top_categories_of_sessions(in_range, selected_sessions(tables, criteria), task_id, n)


def top_sessions_per_category(tables: ClickstreamTables, task_id: int, n: int = 10) -> DataFrame:
    """For each of a task's ``n`` leading categories, the ``n`` selected sessions that clicked it most."""
    criteria = task_criteria(tables.require("analysis_task"), task_id)
    in_range = actions_by_date(tables.actions, criteria.start_date, criteria.end_date)
    selected = selected_sessions(tables, criteria)
    top = top_categories_of_sessions(in_range, selected, task_id, n).select("task_id", F.col("rank").alias("category_rank"), "category_id")
    clicks = in_range.groupBy("session_id", F.col("click_category_id").alias("category_id")).agg(F.count(F.lit(1)).alias("click_count"))
    # The leading categories are n rows at most.
    clicks = clicks.join(F.broadcast(top), "category_id").join(selected.select("session_id"), "session_id", "left_semi")
    order = Window.partitionBy("category_id").orderBy(F.desc("click_count"), "session_id")
    ranked = clicks.withColumn("session_rank", F.row_number().over(order)).where(F.col("session_rank") <= n)
    return ranked.select("task_id", "category_rank", "category_id", "session_rank", "session_id", "click_count")


# ---------------------------------------------------------------------------
# Many tasks in one plan


_CRITERIA_PREFIX = "c_"


def log_dates(actions: DataFrame) -> DataFrame:
    """The distinct stored log dates, one row per day.

    Only the ``date`` column is read, combined map-side; on a table
    partitioned by ``date`` no data column is read at all.
    """
    return actions.select("date").where(F.col("date").isNotNull()).distinct()


def with_date_range(tasks: DataFrame) -> DataFrame:
    """Decoded tasks with ``date_range``, one text for start and end date; tasks of equal dates share it."""
    return tasks.withColumn("date_range", F.concat_ws("/", "start_date", "end_date"))


def session_spans(actions: DataFrame) -> DataFrame:
    """Session summaries over each run of a session's log dates, from ``first_date`` to ``last_date``.

    A task's date range cuts such a run out of every session it touches, so
    these are all the summaries that any range can ask for.  Nearly all
    sessions have one log date and so one row, however many ranges there are.
    ``date_before`` and ``date_after`` are the session's nearest dates outside
    the run, NULL where it has none.
    """
    daily = partial_summary(actions.where(F.col("date").isNotNull()), ("date", "session_id"))
    day = F.struct("date", *[c for c in daily.columns if c not in ("date", "session_id")])
    days = daily.groupBy("session_id").agg(F.array_sort(F.collect_list(day)).alias("days"))
    starts = days.select("session_id", "days", F.explode(F.sequence(F.lit(1), F.size("days"))).alias("i"))
    runs = starts.select("session_id", "days", "i", F.explode(F.sequence("i", F.size("days"))).alias("j")).select(
        "session_id",
        F.get("days", F.col("i") - 2)["date"].alias("date_before"),
        F.get("days", F.col("j"))["date"].alias("date_after"),
        F.slice("days", F.col("i"), F.col("j") - F.col("i") + 1).alias("run"),
    )
    spans = runs.select(
        "session_id",
        "date_before",
        "date_after",
        F.array_min("run.date").alias("first_date"),
        F.array_max("run.date").alias("last_date"),
        F.array_min("run.user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten("run.search_keywords"))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.flatten("run.click_category_ids"))).alias("click_category_ids"),
        F.array_min("run.start_time").alias("start_time"),
        F.array_max("run.end_time").alias("end_time"),
        F.aggregate("run.step_length", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("step_length"),
    )
    return spans.withColumn("visit_length", whole_seconds_between(F.col("start_time"), F.col("end_time")))


def match_tasks(profiles: DataFrame, tasks: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of ``profiles`` (session spans with user attributes) for each task whose range and criteria they meet.

    Tasks are entered by people and log dates are bounded by the calendar, so
    both are broadcast; sessions stay where they are, and what a caller counts
    per task is summed before anything is shuffled.
    """
    tasks = with_date_range(tasks)
    start, end = F.col("start_date"), F.col("end_date")
    in_range = (F.col("date") >= start) & (end.isNull() | (F.col("date") <= end))
    ranges = tasks.select("date_range", "start_date", "end_date").distinct().join(F.broadcast(dates), in_range)
    before, after = F.col("date_before"), F.col("date_after")
    # The range holds the whole run of dates and no other date of the session.
    cut = (before.isNull() | (before < start)) & (end.isNull() | (F.col("last_date") <= end)) & (after.isNull() | (after > end))
    criteria = tasks.select("task_id", "date_range", *[F.col(c).alias(_CRITERIA_PREFIX + c) for c in PARAM_KEYS])
    spans = profiles.join(F.broadcast(ranges), (F.col("first_date") == F.col("date")) & cut)
    return spans.join(F.broadcast(criteria), "date_range").where(criteria_columns_predicate(_CRITERIA_PREFIX))


def all_task_reports(tables: ClickstreamTables, tasks: DataFrame | None = None) -> DataFrame:
    """Report rows of every valid task (or of the given decoded tasks), in one plan."""
    valid = valid_task_criteria(tables.require("analysis_task")) if tasks is None else tasks
    profiles = session_spans(tables.actions).join(tables.users.select("user_id", *PROFILE_ATTRIBUTES), "user_id")
    counts = match_tasks(profiles, valid, log_dates(tables.actions)).groupBy("task_id").agg(*band_count_aggregates())
    # Tasks without a matching session still get a row: count 0, NULL ratios.
    complete = valid.select("task_id").join(counts, "task_id", "left").na.fill(0)
    return ratios_from_counts(complete, ["task_id"])


def run_all_tasks(tables: ClickstreamTables, target: ParquetTarget | JdbcTarget, invalid_path: str) -> DataFrame:
    """Append the report row of every valid task not yet in ``target``.

    Invalid tasks are appended with their reason to the Parquet folder
    ``invalid_path``, each (task, reason) once however often the job runs.  A task
    whose row the target already holds is skipped, so a restart after a stop
    appends only the missing tasks, none twice; each append is one write job,
    committed as a whole.  Returns one row of the target for each valid task,
    also where single runs have added more.
    """
    spark = tables.actions.sparkSession
    tasks = tables.require("analysis_task")
    invalid = invalid_tasks(tasks)
    listed = read_parquet_if_exists(spark, invalid_path)
    if listed is not None:
        invalid = invalid.join(listed, ["task_id", "reason"], "left_anti")
    invalid.write.mode("append").parquet(invalid_path)
    valid = valid_task_criteria(tasks)
    key = (target.column_map or {}).get("task_id", "task_id")
    stored = read_if_exists(spark, target)
    pending = valid if stored is None else valid.join(stored.select(F.col(key).alias("task_id")), "task_id", "left_anti")
    target.append(all_task_reports(tables, pending))
    return target.read(spark).join(valid.select(F.col("task_id").alias(key)), key, "left_semi").dropDuplicates([key])


def top_categories_per_task(tables: ClickstreamTables, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of every valid task, ranked within each task.

    Mentions are counted per (log date, session, category) and gathered per
    session.  They go with the session to the tasks that select it and are
    summed per (task, category) there, so no row is shuffled for each task.
    """
    valid = valid_task_criteria(tables.require("analysis_task"))
    counted = ("click_count", "order_count", "pay_count")
    daily = session_category_counts(tables.actions.where(F.col("date").isNotNull()), "date")
    mentions = daily.groupBy("session_id").agg(F.collect_list(F.struct("date", "category_id", *counted)).alias("mentions"))
    sessions = session_spans(tables.actions).join(mentions, "session_id")
    attributes = tables.users.select("user_id", *PROFILE_ATTRIBUTES).distinct()
    several = attributes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id")
    dates = log_dates(tables.actions)

    def selected(users: DataFrame) -> DataFrame:
        in_run = F.filter("mentions", lambda m: m["date"].between(F.col("first_date"), F.col("last_date")))
        return match_tasks(sessions.join(users, "user_id"), valid, dates).select("task_id", "session_id", in_run.alias("mentions"))

    # A session may be selected through several rows of its user, but counts once.
    once = selected(attributes.join(several, "user_id", "left_anti")).union(
        selected(attributes.join(several, "user_id", "left_semi")).dropDuplicates(["task_id", "session_id"])
    )
    sums = [F.sum(c).alias(c) for c in counted]
    counts = once.select("task_id", F.inline("mentions")).groupBy("task_id", "category_id").agg(*sums)
    return rank_categories(counts, n, by=("task_id",)).select(
        "task_id", "rank", "category_id", "click_count", "order_count", "pay_count"
    )


def store_user_version(users: DataFrame, path: str) -> DataFrame:
    """Append ``users`` as a new version of the user table at ``path``; return the newest version."""
    append_version(users, path)
    return read_user_version(users.sparkSession, path)


def read_user_version(spark, path: str) -> DataFrame:
    """The newest stored version of the user table."""
    schema = StructType(list(USER_SCHEMA.fields) + [StructField("run_id", StringType())])
    return latest_versions(spark.read.schema(schema).parquet(path)).select(*USER_COLUMNS)


# ---------------------------------------------------------------------------
# Reports by day and by segment


def daily_session_report(actions: DataFrame) -> DataFrame:
    """Per stored log date: that day's sessions and their band shares.

    A session spanning two log dates counts once on each, cut at the edge.
    """
    sessions = summarize(actions.where(F.col("date").isNotNull()), keys=("date", "session_id"))
    report = band_ratio_report(sessions, ["date"])
    return report.withColumnRenamed("date", "action_date")


def segment_session_report(profiles: DataFrame) -> DataFrame:
    """Per (sex, professional) as stored: profile rows and their band shares."""
    return band_ratio_report(profiles, ["sex", "professional"])


# ---------------------------------------------------------------------------
# Stored tables


def persist_session_profiles(tables: ClickstreamTables, start: str, end: str | None, path: str) -> DataFrame:
    """Store the session profiles of a date range once, for many tasks to reuse.

    The table is partitioned by ``range_start``/``range_end`` and by version;
    a rerun for the same range appends a newer version, which replaces the
    range's profiles for every reader and leaves other ranges alone.  Returns
    the stored rows read back.
    """
    profiles = session_profiles(session_summary(tables.actions, start, end), tables.users)
    tagged = profiles.withColumns({"range_start": F.lit(start), "range_end": F.lit(end or "open")})
    append_version(tagged, path, ("range_start", "range_end"))
    return stored_profiles(tables.actions.sparkSession, path, start, end)


def stored_profiles(spark, path: str, start: str, end: str | None) -> DataFrame:
    """The stored profiles of one date range; the range prunes partitions."""
    schema = StructType(
        list(SESSION_SCHEMA.fields)
        + [StructField(c, IntegerType() if c == "age" else StringType()) for c in ("age", "professional", "city", "sex")]
        + [StructField(c, StringType()) for c in ("range_start", "range_end", "run_id")]
    )
    stored = spark.read.schema(schema).parquet(path)
    hit = (F.col("range_start") == F.lit(start)) & (F.col("range_end") == F.lit(end or "open"))
    return latest_versions(stored.where(hit), ("range_start", "range_end")).select(*PROFILE_COLUMNS)


def load_label(actions: DataFrame) -> str:
    """Names a load by the files it reads, so that loading the same files again is a rerun."""
    return hashlib.sha256("\n".join(sorted(actions.inputFiles())).encode()).hexdigest()[:16]


def ingest_action_log(actions: DataFrame, typed_path: str, quarantine_path: str, load: str | None = None) -> DataFrame:
    """Load the raw log into a typed table partitioned by log date.

    Rows without a session or a valid date go to the quarantine table, with
    the reason, partitioned by the date text they were filed under.  Both
    tables are also partitioned by load and run.  Another load of a stored day
    adds its rows; a rerun of the same load appends a newer version, which
    replaces that load's rows for readers, so none count twice and nothing
    stored is deleted.  ``load`` names the load; by default the files read do.
    Rows are dealt by date into tasks of bounded size, since each task sorts
    its rows to write them.  Returns the typed table read back.
    """
    label = F.lit(load or load_label(actions))
    typed = typed_actions(actions).withColumn("load_id", label).hint("rebalance", F.col("date"))
    run = append_version(typed, typed_path, ("date", "load_id"))
    rejected = quarantine_actions(actions).withColumn("filed_date", F.coalesce(F.col("date"), F.lit("none")))
    append_version(rejected.withColumn("load_id", label), quarantine_path, ("filed_date", "load_id"), version=run)
    return read_typed_actions(actions.sparkSession, typed_path)


def read_typed_actions(spark, path: str) -> DataFrame:
    """The ingested typed action table (newest run of each date and load), columns in declared order."""
    schema = StructType(list(INGESTED_ACTION_SCHEMA.fields) + [StructField(c, StringType()) for c in ("load_id", "run_id")])
    return latest_versions(spark.read.schema(schema).parquet(path), ("date", "load_id")).select(*ACTION_COLUMNS)


def read_quarantine(spark, path: str) -> DataFrame:
    """The quarantined raw rows (newest run of each filing date and load) with their reason."""
    stored = spark.read.parquet(path)
    stored = stored.withColumns({c: F.col(c).cast("string") for c in ("filed_date", "load_id")})
    return latest_versions(stored, ("filed_date", "load_id")).select(*ACTION_COLUMNS, "reason")
