"""A hand-worked case: six sessions, eight tasks, every quirk of the report.

The rows are made up for the test.  Times are unordered within a session,
hours are not zero-padded, one keyword contains another, one category id
is a prefix of another, a session crosses the end of the date range, one
user has no age and one session's user is unknown.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sessionlens.operators.sessions import session_summary
from sessionlens.plans import job
from sessionlens.plans.tasks import task_criteria

from builders import tables

USERS = [
    (1, "u1", "n1", 25, "professional1", "city1", "male"),
    (2, "u2", "n2", 40, "professional2", "city2", "female"),
    (3, "u3", "n3", None, "professional1", "city1", "male"),
]


def _a(date, user, session, time, keyword=None, click=None, order=None, pay=None):
    return dict(
        date=date,
        user_id=user,
        session_id=session,
        action_time=time,
        search_keyword=keyword,
        click_category_id=click,
        order_category_ids=order,
        pay_category_ids=pay,
    )


ACTIONS = [
    _a("2024-01-01", 1, "s1", "2024-01-01 5:00:03", keyword="新辣道鱼火锅"),
    _a("2024-01-01", 1, "s1", "2024-01-01 5:00:00", keyword="火锅"),
    _a("2024-01-01", 1, "s2", "2024-01-01 9:59:50", click=12),
    _a("2024-01-01", 1, "s2", "2024-01-01 10:00:00", click=1),
    _a("2024-01-01", 1, "s2", "2024-01-01 10:00:10", order="1,12"),
    _a("2024-01-01", 1, "s2", "2024-01-01 10:00:20", pay="12"),
    _a("2024-01-02", 2, "s3", "2024-01-02 8:00:00", click=1),
    _a("2024-01-02", 2, "s4", "2024-01-02 23:29:00", keyword="温泉"),
    _a("2024-01-02", 2, "s4", "2024-01-02 23:59:00", keyword="温泉"),
    _a("2024-01-03", 2, "s4", "2024-01-03 0:10:00", click=7),
    _a("2024-01-02", 3, "s5", "2024-01-02 12:00:00"),
    _a("2024-01-02", 3, "s5", "2024-01-02 12:30:01"),
    _a("2024-01-02", 9, "s6", "2024-01-02 7:00:00", click=5),
]

RANGE = {"startDate": ["2024-01-01"], "endDate": ["2024-01-02"]}
TASKS = {
    1: {},
    2: {"startAge": ["0"], "endAge": ["25"]},
    3: {"startAge": ["30"]},
    4: {"keyWords": ["火锅,温泉"]},
    5: {"categoryIds": ["0,1"]},
    6: {"cities": ["city2", "city1"]},
    7: {"sex": ["male"], "professionals": ["professional1"], "cities": [""], "keyWords": []},
    8: {"cities": ["city9"]},
}
EXPECTED = {
    1: {"s1", "s2", "s3", "s4", "s5"},
    2: {"s1", "s2"},
    3: {"s1", "s2", "s3", "s4", "s5"},
    4: {"s1", "s4"},
    5: {"s2", "s3"},
    6: {"s3", "s4"},
    7: {"s1", "s2", "s5"},
    8: set(),
}


@pytest.fixture(scope="module")
def golden(spark):
    params = {tid: json.dumps({**RANGE, **extra}) for tid, extra in TASKS.items()}
    return tables(spark, ACTIONS, USERS, params)


def test_session_summaries(golden):
    rows = {r.session_id: r for r in session_summary(golden.actions, "2024-01-01", "2024-01-02").collect()}
    assert set(rows) == {"s1", "s2", "s3", "s4", "s5", "s6"}
    assert rows["s1"].search_keywords == ["新辣道鱼火锅", "火锅"]
    assert (rows["s1"].visit_length, rows["s1"].step_length) == (3, 2)
    assert rows["s2"].click_category_ids == [1, 12]
    assert (rows["s2"].visit_length, rows["s2"].step_length) == (30, 4)
    assert rows["s2"].start_time == dt.datetime(2024, 1, 1, 9, 59, 50)
    assert (rows["s3"].visit_length, rows["s3"].step_length) == (0, 1)
    assert rows["s4"].search_keywords == ["温泉"]
    assert (rows["s4"].visit_length, rows["s4"].step_length) == (1800, 2)
    assert rows["s5"].click_category_ids == []
    assert rows["s5"].visit_length == 1801


@pytest.mark.parametrize("task_id", sorted(TASKS))
def test_selected_sessions(golden, task_id):
    criteria = task_criteria(golden.tasks, task_id)
    got = {r.session_id for r in job.selected_sessions(golden, criteria).collect()}
    assert got == EXPECTED[task_id]


def test_report_of_all_sessions(golden):
    row = job.task_report(golden, 1).collect()[0].asDict()
    assert row["task_id"] == 1 and row["session_count"] == 5
    expected = {
        "visit_length_1s_3s_ratio": 0.2,
        "visit_length_10s_30s_ratio": 0.2,
        "visit_length_10m_30m_ratio": 0.2,
        "visit_length_30m_ratio": 0.2,
        "step_length_1_3_ratio": 0.8,
        "step_length_4_6_ratio": 0.2,
    }
    for name, value in row.items():
        if name.endswith("_ratio"):
            assert value == expected.get(name, 0.0), name


def test_report_without_sessions(golden):
    row = job.task_report(golden, 8).collect()[0].asDict()
    assert row["session_count"] == 0
    assert all(v is None for k, v in row.items() if k.endswith("_ratio"))


def test_top_categories_counts(golden):
    got = {r.category_id: (r.rank, r.click_count, r.order_count, r.pay_count) for r in job.task_top_categories(golden, 1).collect()}
    assert got[1] == (1, 2, 1, 0)
    assert got[12] == (2, 1, 1, 1)
    # s4's click on 7 was filed on 2024-01-03, outside the range.
    assert 7 not in got


def test_all_tasks_in_one_plan_equal_one_by_one(golden):
    together = {r.task_id: r.asDict() for r in job.all_task_reports(golden).collect()}
    assert set(together) == set(TASKS)
    for task_id in TASKS:
        alone = job.task_report(golden, task_id).collect()[0].asDict()
        assert together[task_id] == alone


def test_top_categories_per_task_equal_one_by_one(golden):
    together = sorted(tuple(r) for r in job.top_categories_per_task(golden).collect())
    alone = sorted(tuple(r) for t in TASKS for r in job.task_top_categories(golden, t).collect())
    assert together == alone


def test_matching_actions_not_multiplied(spark, golden):
    twice = golden.users.unionByName(golden.users)
    doubled = type(golden)(actions=golden.actions, users=twice, tasks=golden.tasks)
    once = job.task_matching_actions(golden, 1).count()
    assert job.task_matching_actions(doubled, 1).count() == once == 11
    assert job.task_report(doubled, 1).collect()[0].session_count == 10
