"""Ready-to-run jobs over a folder of clickstream tables.

Each function takes a ``SparkSession`` and a folder holding
``<table>.parquet`` for each table (``user_visit_action``, ``user_info``,
``product_info``, ``analysis_task``, ``user_profile_changes``,
``packed_session_records``), plus the job's own parameters, and returns a
DataFrame.  Jobs that store tables write them under a fresh folder inside the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.

These are thin: each reads the tables and calls the operators of
:mod:`sessionlens.operators` and :mod:`sessionlens.plans`, which take and
return DataFrames and can be composed directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import activity, categories, daily_users, dimensions, keywords, linking, moments, recommendations, records, shopping, visits
from sessionlens.operators import actions as action_ops
from sessionlens.operators import filters, report, sessions
from sessionlens.plans import job, tasks
from sessionlens.sources import sinks
from sessionlens.sources.tables import ACTIONS, ClickstreamTables, catalog_scan as _catalog_scan
from sessionlens.sources.tables import register_tables as _register_tables
from sessionlens.sources.tables import user_scan as _user_scan
from sessionlens.streaming import jobs as streams

DEFAULT_TASK = 1


def _tables(spark: SparkSession, folder: str) -> ClickstreamTables:
    return ClickstreamTables.from_folder(spark, folder)


def _criteria(t: ClickstreamTables, task_id: int):
    return tasks.task_criteria(t.require("analysis_task"), task_id)


# --- sources ---------------------------------------------------------------


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Conform and register the action, user and product tables; return the actions."""
    return _register_tables(_tables(spark, folder))


def catalog_scan(spark: SparkSession, folder: str, name: str = ACTIONS) -> DataFrame:
    """Register the folder's tables, then resolve ``name`` in the catalog."""
    _register_tables(_tables(spark, folder))
    return _catalog_scan(spark, name)


def actions_by_date(spark: SparkSession, folder: str, start: str = "2025-05-05", end: str | None = "2025-05-25"):
    """Actions whose stored log date text lies in [start, end]; ``end=None`` leaves it open."""
    return action_ops.actions_by_date(_tables(spark, folder).actions, start, end)


def user_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole user dimension, repeated rows and repeated user ids kept."""
    return _user_scan(_tables(spark, folder).users)


def task_lookup(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """The task row; an absent id raises."""
    t = _tables(spark, folder).require("analysis_task")
    tasks.fetch_task(t, task_id)
    return tasks.task_lookup(t, task_id)


def stats_sink(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, target: str | None = None):
    """Append task ``task_id``'s report row to a Parquet report table and read it back."""
    out = sinks.ParquetTarget(target or sinks.new_folder(spark, "session_aggr_stat"))
    return sinks.stats_sink(job.task_report(_tables(spark, folder), task_id), out)


# --- preparation -----------------------------------------------------------


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with typed dates and times; bad values and empty text become NULL."""
    return action_ops.normalize_actions(_tables(spark, folder).actions)


def time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised actions with day, hour, minute and day-key text of the action time, for grouping."""
    return action_ops.time_keys(action_ops.normalize_actions(_tables(spark, folder).actions))


def action_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each timed action placed against its session's first action: before, after, seconds apart."""
    return action_ops.action_offsets(action_ops.normalize_actions(_tables(spark, folder).actions))


def relative_day_actions(spark: SparkSession, folder: str, as_of: str = "2025-05-20", days_ago: int = 0):
    """Actions filed ``days_ago`` days before ``as_of`` (0: that day, 1: the day before)."""
    return action_ops.relative_day_actions(_tables(spark, folder).actions, as_of, days_ago)


def late_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions filed under a log date other than the day they happened, with the lag in days."""
    return action_ops.late_actions(_tables(spark, folder).actions)


def quarantine_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows ingestion rejects (no session, or no real log date), with the reason."""
    return action_ops.quarantine_actions(_tables(spark, folder).actions)


def ingest_action_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ingest the raw log into a typed, date-partitioned table; return it read back."""
    base = target or sinks.new_folder(spark, "ingested")
    return job.ingest_action_log(_tables(spark, folder).actions, f"{base}/actions", f"{base}/quarantine")


def unpack_records(spark: SparkSession, folder: str) -> DataFrame:
    """Packed ``key=value`` session records read into typed columns."""
    return records.unpack_records(_tables(spark, folder).require("packed_session_records"))


def pack_records(spark: SparkSession, folder: str) -> DataFrame:
    """Session profiles of the whole log exported as packed ``key=value`` records."""
    t = _tables(spark, folder)
    return records.pack_records(sessions.session_profiles(sessions.session_summary(t.actions), t.users))


def set_packed_field(spark: SparkSession, folder: str, key: str = "sex", value: str = "unknown") -> DataFrame:
    """Packed records with the first ``key`` entry rewritten to ``key=value``; keys are never added."""
    return records.set_packed_field(_tables(spark, folder).require("packed_session_records"), key, value)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Products with the JSON status in ``extend_info`` decoded to an integer."""
    return dimensions.product_catalog(_tables(spark, folder).require("product_info"))


def apply_user_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the change feed and store the result as a new version of the user table."""
    t = _tables(spark, folder)
    path = target or sinks.new_folder(spark, "user_info")
    return job.store_user_version(dimensions.apply_user_changes(t.users, t.require("user_profile_changes")), path)


# --- sessions --------------------------------------------------------------


def session_summary(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """One row per session: user, keywords, clicked categories, first and last time, duration, steps."""
    return sessions.session_summary(_tables(spark, folder).actions, start, end)


def session_keywords(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """Each session's distinct non-empty search keywords, sorted."""
    return sessions.session_keywords(_tables(spark, folder).actions, start, end)


def session_categories(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """Each session's distinct clicked category ids, ascending."""
    return sessions.session_categories(_tables(spark, folder).actions, start, end)


def session_visit_length(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """Each session's first and last parsed action time and duration in seconds."""
    return sessions.session_visit_length(_tables(spark, folder).actions, start, end)


def session_step_length(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """Each session's number of action rows of every kind."""
    return sessions.session_step_length(_tables(spark, folder).actions, start, end)


def session_profiles(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None):
    """Session summaries joined to the age, profession, city and sex of each user row."""
    t = _tables(spark, folder)
    return sessions.session_profiles(sessions.session_summary(t.actions, start, end), t.users)


def sessions_join_users(spark: SparkSession, folder: str) -> DataFrame:
    """Session summaries joined to every column of each matching user row."""
    t = _tables(spark, folder)
    return sessions.sessions_join_users(sessions.session_summary(t.actions), t.users)


def historical_session_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """All sessions with their user's attributes as they stood when the session began."""
    t = _tables(spark, folder)
    return sessions.historical_session_profiles(sessions.session_summary(t.actions), t.users, t.require("user_profile_changes"))


def orphan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions the user join drops, because their user is NULL or unknown."""
    t = _tables(spark, folder)
    return sessions.orphan_sessions(sessions.session_summary(t.actions), t.users)


def multi_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose rows carry two or more user ids: a data-quality finding."""
    return sessions.multi_user_sessions(_tables(spark, folder).actions)


def persist_session_profiles(
    spark: SparkSession, folder: str, start: str = "2025-05-05", end: str | None = "2025-05-25", target: str | None = None
) -> DataFrame:
    """Store the profiles of a date range for reuse by many tasks; return them read back."""
    path = target or sinks.new_folder(spark, "session_profiles")
    return job.persist_session_profiles(_tables(spark, folder), start, end, path)


# --- users -----------------------------------------------------------------


def filter_age_range(spark: SparkSession, folder: str, lo: int | None = 20, hi: int | None = 30):
    """Users aged ``lo`` to ``hi`` inclusive; with either bound unset every user passes."""
    return filters.filter_age_range(_tables(spark, folder).users, lo, hi)


def filter_in_list(spark: SparkSession, folder: str, column: str = "professional", values: str = "teacher,nurse"):
    """Users whose profession or city is exactly one of a comma-joined list."""
    return filters.filter_in_list(_tables(spark, folder).users, column, values)


def filter_equal(spark: SparkSession, folder: str, sex: str | None = "male") -> DataFrame:
    """Users whose sex equals the text exactly; unset or empty text passes every user."""
    return filters.filter_equal(_tables(spark, folder).users, sex)


def filter_any_overlap(
    spark: SparkSession, folder: str, key_words: str | None = "coffee,hotel,sushi", category_ids: str | None = "3,07,12"
) -> DataFrame:
    """Sessions sharing a keyword and a clicked category with the given lists (unset lists pass)."""
    return filters.filter_any_overlap(
        sessions.session_summary(_tables(spark, folder).actions), key_words, category_ids
    )


def duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """User ids with several rows, which multiply joined sessions, and whether the rows conflict."""
    return activity.duplicate_users(_tables(spark, folder).users)


# --- tasks -----------------------------------------------------------------


def task_params(spark: SparkSession, folder: str) -> DataFrame:
    """Every task's JSON criteria decoded into typed columns, with whether the task is valid."""
    return tasks.task_params(_tables(spark, folder).require("analysis_task"))


def invalid_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks whose criteria cannot drive a report, with the first reason that applies."""
    return tasks.invalid_tasks(_tables(spark, folder).require("analysis_task"))


def filter_sessions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """The session profiles of task ``task_id`` that meet all its set criteria."""
    t = _tables(spark, folder)
    return job.selected_sessions(t, _criteria(t, task_id))


def session_count(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """How many profile rows task ``task_id`` selects."""
    t = _tables(spark, folder)
    return report.session_count(job.selected_sessions(t, _criteria(t, task_id)), task_id)


def visit_length_histogram(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """Task ``task_id``'s selected sessions per duration band, empty bands included."""
    t = _tables(spark, folder)
    return report.visit_length_histogram(job.selected_sessions(t, _criteria(t, task_id)), task_id)


def step_length_histogram(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """Task ``task_id``'s selected sessions per action-count band, empty bands included."""
    t = _tables(spark, folder)
    return report.step_length_histogram(job.selected_sessions(t, _criteria(t, task_id)), task_id)


def visit_length_quantiles(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """Median, 90th and 99th percentile duration of the task's selected sessions (1% rank error)."""
    t = _tables(spark, folder)
    return report.visit_length_quantiles(job.selected_sessions(t, _criteria(t, task_id)), task_id)


def session_ratio_report(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """Task ``task_id``'s report row: selected session count and the fifteen band shares."""
    return job.task_report(_tables(spark, folder), task_id)


def stage_counts(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """Task ``task_id``'s row counts after the date filter, the summary, the user join and the criteria."""
    return job.stage_counts(_tables(spark, folder), task_id)


def session_preview(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, n: int = 10) -> DataFrame:
    """The first ``n`` selected profiles of a task in session id order, for a quick look."""
    t = _tables(spark, folder)
    return sessions.session_preview(job.selected_sessions(t, _criteria(t, task_id)), n)


def matching_session_actions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK) -> DataFrame:
    """The in-range action rows of the sessions task ``task_id`` selects, never multiplied."""
    return job.task_matching_actions(_tables(spark, folder), task_id)


def top_categories(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of a task's matching actions, by clicks, orders, payments."""
    return job.task_top_categories(_tables(spark, folder), task_id, n)


def top_sessions_per_category(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, n: int = 10) -> DataFrame:
    """For each of a task's leading categories, the selected sessions that clicked it most."""
    return job.top_sessions_per_category(_tables(spark, folder), task_id, n)


def top_categories_per_task(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of every valid task, in one plan."""
    return job.top_categories_per_task(_tables(spark, folder), n)


def run_task(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, target: str | None = None):
    """Run one task and append its row to a Parquet ``session_aggr_stat`` table."""
    out = sinks.ParquetTarget(target or sinks.new_folder(spark, "session_aggr_stat"))
    return job.run_task(_tables(spark, folder), task_id, out)


def run_all_tasks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run every valid task; return the report table read back."""
    base = target or sinks.new_folder(spark, "all_tasks")
    out = sinks.ParquetTarget(f"{base}/session_aggr_stat")
    return job.run_all_tasks(_tables(spark, folder), out, f"{base}/invalid_tasks")


# --- reports and statistics -----------------------------------------------


def daily_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored log date: that day's session count and band shares."""
    return job.daily_session_report(_tables(spark, folder).actions)


def segment_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per (sex, profession) segment as stored: profile count and band shares."""
    t = _tables(spark, folder)
    return job.segment_session_report(sessions.session_profiles(sessions.session_summary(t.actions), t.users))


def keyword_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact keyword: sessions and users that searched it, and their mean duration."""
    return activity.keyword_session_stats(sessions.session_summary(_tables(spark, folder).actions))


def keyword_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each searched keyword with the spelling that most sessions use for it."""
    return keywords.keyword_corrections(_tables(spark, folder).actions)


def user_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sessions, steps, total duration, first and last action time."""
    return activity.user_session_stats(sessions.session_summary(_tables(spark, folder).actions))


def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per log date: estimated distinct users and sessions (within 5%), exact action count."""
    return activity.daily_active_users_approx(_tables(spark, folder).actions)


def hourly_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour of action time: actions, sessions, users and each kind of action."""
    return activity.hourly_action_counts(_tables(spark, folder).actions)


def category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: sessions that clicked, ordered and paid for it, and the step rates."""
    return categories.category_funnel(_tables(spark, folder).actions)


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: click, order and payment mentions, with its catalog name when known."""
    t = _tables(spark, folder)
    return categories.product_funnel(t.actions, t.require("product_info"))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users ordered and have not paid for since, to send reminders."""
    return shopping.unpaid_orders(_tables(spark, folder).actions)


def search_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Which searches lead to payments: each payment counts for the user's last search before it."""
    return moments.search_payments(_tables(spark, folder).actions)


def recommend_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For each user the ``n`` products likeliest to interest them among those new to them."""
    t = _tables(spark, folder)
    return recommendations.recommend_products(t.actions, t.require("product_info"), n)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often two products are ordered together, and how far that exceeds chance."""
    return shopping.products_bought_together(_tables(spark, folder).actions)


def city_top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most clicked products of each city, with their catalog names."""
    t = _tables(spark, folder)
    return shopping.city_top_products(t.actions, t.require("product_info"), n)


# --- visits ----------------------------------------------------------------


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors move from page to page within a session."""
    return visits.page_transitions(_tables(spark, folder).actions)


def page_payment_credit(spark: SparkSession, folder: str) -> DataFrame:
    """How many paying sessions the site owes to each page, by what would be lost without it."""
    return visits.page_payment_credit(_tables(spark, folder).actions)


def page_sequences(spark: SparkSession, folder: str, one_in: int = 20) -> DataFrame:
    """The sequences of pages that at least one session in ``one_in`` goes through."""
    return visits.page_sequences(_tables(spark, folder).actions, one_in)


def restore_session_ids(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Rows logged without a session id, put back into their sessions or into new ones."""
    return moments.restore_session_ids(_tables(spark, folder).actions, gap)


def active_users_by_range(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store a summary of each day's users, and estimate the users of every range of days from the summaries."""
    path = target or sinks.new_folder(spark, "daily_users")
    daily_users.store_daily_users(_tables(spark, folder).actions, path)
    return daily_users.active_users_by_range(daily_users.current_days(spark.read.parquet(path)))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on each day, the share active again on each later day."""
    return visits.user_retention(_tables(spark, folder).actions)


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, incomplete, unreadable and misdated rows per log date, to judge the log before use."""
    return visits.log_quality_report(_tables(spark, folder).actions)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of user accounts that shared sessions tie together."""
    return linking.linked_accounts(_tables(spark, folder).actions)


# --- streams ---------------------------------------------------------------


def _action_source(folder: str) -> str:
    """Every action file landing in ``folder``: the table file itself, a folder
    of part files, or further ``user_visit_action*.parquet`` files as they arrive."""
    return f"{folder.rstrip('/')}/{ACTIONS}*.parquet"


def stream_ingest_actions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the action files into the typed table; return it once all are consumed."""
    base = target or sinks.new_folder(spark, "stream_ingest")
    stream = streams.action_stream(spark, _action_source(folder), bytes_per_batch=512 << 20)
    streams.stream_ingest_actions(stream, f"{base}/actions", f"{base}/quarantine", f"{base}/_checkpoints")
    return streams.read_ingested(spark, f"{base}/actions")


def stream_session_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the action files into a session summary table; return it once all are consumed."""
    base = target or sinks.new_folder(spark, "stream_sessions")
    stream = streams.action_stream(spark, _action_source(folder))
    streams.stream_session_summary(stream, f"{base}/sessions", f"{base}/_checkpoint")
    return streams.read_stream_sessions(spark, f"{base}/sessions")


def stream_task_report(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK, target: str | None = None):
    """Stream the action files and keep task ``task_id``'s report row current; return the final row."""
    t = _tables(spark, folder)
    criteria = _criteria(t, task_id)
    base = target or sinks.new_folder(spark, "stream_report")
    stream = streams.action_stream(spark, _action_source(folder))
    streams.stream_task_report(
        stream, t.users, criteria, task_id, f"{base}/sessions", f"{base}/report", f"{base}/_checkpoint"
    )
    return streams.read_stream_report(spark, f"{base}/report")


def stream_hourly_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the action files into hourly counts; return them once all are consumed."""
    base = target or sinks.new_folder(spark, "stream_hourly")
    stream = streams.action_stream(spark, _action_source(folder))
    streams.stream_hourly_counts(stream, f"{base}/hourly", f"{base}/_checkpoint")
    return streams.read_stream_hourly_counts(spark, f"{base}/hourly")


def stream_unpaid_alerts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the action files and alert on orders unpaid after 30 minutes; return the alerts open at the end."""
    base = target or sinks.new_folder(spark, "stream_alerts")
    stream = streams.action_stream(spark, _action_source(folder))
    streams.stream_unpaid_alerts(stream, base, f"{base}/_checkpoint")
    return streams.read_unpaid_alerts(spark, base)
