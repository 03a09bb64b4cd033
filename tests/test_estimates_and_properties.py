"""Estimates stay within their bounds; results do not depend on layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.criteria import Criteria
from sessionlens.operators.activity import daily_active_users_approx
from sessionlens.operators.sessions import session_summary
from sessionlens.plans import job
from sessionlens.plans.tasks import task_criteria
from sessionlens.sources.tables import ClickstreamTables

from compare import rows_of


@pytest.fixture(scope="module")
def sf01(spark, data_dir):
    return ClickstreamTables.from_folder(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return ClickstreamTables.from_folder(spark, os.path.join(data_dir, "odd"))


def test_distinct_estimates_within_five_percent(sf01):
    est = {r.action_date: r for r in daily_active_users_approx(sf01.actions).collect()}
    exact = (
        sf01.actions.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("u"), F.count_distinct("session_id").alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        e = est[r.date]
        assert abs(e.users - r.u) <= 0.05 * r.u and abs(e.sessions - r.s) <= 0.05 * r.s and e.actions == r.n


def test_summary_ignores_row_order_and_partitioning(odd):
    base = rows_of(session_summary(odd.actions))
    shuffled = odd.actions.repartition(7, F.rand(seed=3))
    assert rows_of(session_summary(shuffled)) == base
    assert rows_of(session_summary(odd.actions.coalesce(1))) == base


def test_adding_a_criterion_never_adds_sessions(sf01):
    base = Criteria(start_date="2025-05-05", end_date="2025-05-25")
    narrower = [
        Criteria(start_date="2025-05-05", end_date="2025-05-25", sex="male"),
        Criteria(start_date="2025-05-05", end_date="2025-05-25", sex="male", start_age=10, end_age=50),
        Criteria(start_date="2025-05-05", end_date="2025-05-25", sex="male", start_age=10, end_age=50, category_ids=("1", "2", "3")),
    ]
    counts = [job.selected_sessions(sf01, c).count() for c in [base, *narrower]]
    assert counts == sorted(counts, reverse=True)


def test_stage_counts_agree_with_the_stages(sf01):
    row = job.stage_counts(sf01, 1).collect()[0]
    criteria = task_criteria(sf01.tasks, 1)
    in_range = sf01.actions.where((F.col("date") >= criteria.start_date) & (F.col("date") <= criteria.end_date))
    sessions = session_summary(sf01.actions, criteria.start_date, criteria.end_date)
    from sessionlens.operators.sessions import session_profiles

    assert row.actions_in_range == in_range.count()
    assert row.sessions == sessions.count()
    assert row.profiles == session_profiles(sessions, sf01.users).count()
    assert row.matched == job.selected_sessions(sf01, criteria).count()
    assert row.matched <= row.profiles


def test_report_uses_no_python_and_pushes_the_date_filter(sf01):
    plan = job.task_report(sf01, 1)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-05-05), LessThanOrEqual(date,2025-05-25)" in plan
    assert plan.count("user_visit_action.parquet") == 1


def test_user_criteria_reach_the_user_scan(sf01):
    plan = job.task_report(sf01, 1)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(age,10), LessThanOrEqual(age,50), EqualTo(sex" in plan
