"""Reports of many tasks at once equal those of single tasks, and shuffle no row per date range."""

from __future__ import annotations

import json
import re

import pytest

from builders import tables
from sessionlens.plans import job

DAYS = ["2025-05-01", "2025-05-03", "2025-05-04", "2025-05-07"]


@pytest.fixture()
def log(spark):
    """Made-up sessions over one to four log dates, a user with two rows, and tasks whose ranges cut them everywhere."""
    actions = [
        {"date": day, "session_id": f"s{s}", "user_id": s % 3, "action_time": f"{day} 10:00:{s + k:02d}", "search_keyword": f"k{k}", "click_category_id": (s + k) % 5, "order_category_ids": f"{k},{s}"}
        for s in range(16)
        for k, day in enumerate(DAYS)
        if not s or s >> k & 1
    ]
    users = [(0, "u0", "n", 30, "nurse", "a", "male"), (1, "u1", "n", 40, "clerk", "b", "female"), (1, "u1", "n", 41, "clerk", "b", "female")]
    ranges = [(a, b) for a in range(1, 8) for b in [*range(a, 9), None]]
    params = {i: {"startDate": [f"2025-05-0{a}"]} | ({"endDate": [f"2025-05-0{b}"]} if b else {}) | ({"keyWords": ["k1,k2"]} if i % 2 else {}) for i, (a, b) in enumerate(ranges)}
    return tables(spark, actions, users, {i: json.dumps(p) for i, p in params.items()})


def test_all_reports_equal_single_ones(log):
    found = {r.task_id: r for r in job.all_task_reports(log).collect()}
    assert len(found) == log.tasks.count()
    for task in (0, 1, 4, 9, 12, 17, 22, 31):
        assert found[task] == job.task_report(log, task).first()


def test_leading_categories_equal_single_ones(log):
    found = job.top_categories_per_task(log, 3).collect()
    for task in (0, 1, 4, 9, 12, 17, 22, 31):
        assert sorted(r for r in found if r.task_id == task) == sorted(job.task_top_categories(log, task, 3).collect())


@pytest.mark.parametrize("report", [job.all_task_reports, job.top_categories_per_task])
def test_sessions_are_not_shuffled_for_each_range(log, report):
    plan = report(log)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(session_id" in plan
    assert not re.search(r"hashpartitioning\(date_range#\d+, session_id", plan)
