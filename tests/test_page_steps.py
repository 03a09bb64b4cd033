"""Steps between pages: replays, marks, and what is shuffled for them."""

from __future__ import annotations

from builders import actions
from sessionlens.operators import visits
from sessionlens.operators.visits import page_sequences, page_steps, page_transitions, page_views


def view(session: str, page: int, time: str, **more) -> dict:
    return {"date": "2025-05-01", "session_id": session, "page_id": page, "action_time": f"2025-05-01 {time}"} | more


def test_only_equal_rows_are_replays(spark):
    """Made-up rows that differ only in which column holds the 5 are two views."""
    rows = [view("a", 1, "10:00:00", click_category_id=5), view("a", 1, "10:00:00", click_product_id=5), view("a", 1, "10:00:00", click_product_id=5)]
    assert page_views(actions(spark, rows)).count() == 2


def test_the_last_step_of_a_marked_session_is_marked(spark):
    rows = [view("a", 1, "10:59:00"), view("a", 2, "11:01:00"), view("b", 1, "10:00:00"), view("b", 3, "10:01:00")]
    marked = spark.createDataFrame([("a",), ("none",)], "session_id string")
    found = page_steps(actions(spark, rows), marked).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 1, 2, False), ("a", 2, None, True), ("b", 1, 3, False), ("b", 3, None, False)], key=str)


def test_rows_are_not_shuffled_whole(spark):
    plan = page_transitions(actions(spark, [view("a", 1, "10:00:00")]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(session_id" in plan
    assert "hashpartitioning(date" not in plan


def test_longer_sequences_are_not_gathered_in_memory(spark, monkeypatch):
    """Each view is tied to the sequences it is the next one for, so no task collects all later views of its sessions."""
    plans, store = [], visits.stored

    def noted(df, name):
        if name == "page-sequences-met":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(visits, "stored", noted)
    rows = [view(s, page, f"10:0{k}:00") for s in "ab" for k, page in enumerate([1, 2, 1, 3, 2])]
    found = {tuple(r.pages): r.sessions for r in page_sequences(actions(spark, rows), 1).collect()}
    assert found[1, 2, 1, 3, 2] == 2 and (3, 1) not in found
    assert len(plans) > 2 and not any("Aggregate(" in plan for plan in plans)
