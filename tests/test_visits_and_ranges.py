"""Page sequences, distinct users of ranges, credited payments and restored sessions on small made-up logs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from sessionlens.operators import daily_users, moments, visits

from builders import actions


def _log(seed: int, sessions: int = 60) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for s in range(sessions):
        for _ in range(rng.choice([1, 2, 4, 7])):
            at = f"2025-05-01 {rng.randint(9, 12)}:0{rng.randint(0, 3)}:00"
            rows.append({"session_id": f"s{s}", "page_id": rng.choice([1, 1, 2, 3, 40]), "action_time": at, "city_id": rng.randint(1, 9)})
    # A replayed row, and rows without a session, a page or a readable time.
    return rows + [rows[0]] + [rows[1] | {k: None} for k in ("session_id", "page_id", "action_time")]


@pytest.mark.parametrize("one_in", [3, 5, 20])
def test_page_sequences_equal_all_subsequences_counted(spark, one_in):
    rows = _log(one_in)
    views: dict[str, list] = {}
    for r in {tuple(sorted(r.items(), key=lambda x: x[0])) for r in rows}:
        r = dict(r)
        if None not in r.values():
            hour, minute, _ = r["action_time"].split()[1].split(":")
            views.setdefault(r["session_id"], []).append((int(hour), int(minute), r["page_id"]))
    counts: dict[tuple, int] = {}
    for seen in views.values():
        pages = [p for *_, p in sorted(seen)]
        for found in {c for n in range(2, len(pages) + 1) for c in combinations(pages, n)}:
            counts[found] = counts.get(found, 0) + 1
    want = {(p, n, n / len(views)) for p, n in counts.items() if n * one_in >= len(views)}
    got = visits.page_sequences(actions(spark, rows), one_in)
    assert got.columns == ["pages", "sessions", "share"]
    assert {(tuple(r.pages), r.sessions, r.share) for r in got.collect()} == want and want


def test_page_sequences_of_an_empty_log(spark):
    assert visits.page_sequences(actions(spark, [])).collect() == []


def test_a_frequent_sequence_of_many_pages_is_found_whole(spark):
    rows = [{"session_id": s, "page_id": p, "action_time": f"2025-05-01 10:00:0{p}"} for s in "ab" for p in range(7)]
    found = {tuple(r.pages) for r in visits.page_sequences(actions(spark, rows), 1).collect()}
    assert tuple(range(7)) in found and len(found) == 2**7 - 8


def test_page_credit_equals_removing_each_page(spark):
    rows = _log(8)
    rng = random.Random(1)
    rows += [{"session_id": f"s{rng.randint(0, 59)}", "pay_product_ids": rng.choice(["7", "x,"])} for _ in range(30)]
    payers = {r["session_id"] for r in rows if r.get("pay_product_ids") == "7"}
    paths: dict[str, set] = {}
    for r in rows:
        if r.get("page_id") and r["session_id"] and r["action_time"]:
            hour, minute, _ = r["action_time"].split()[1].split(":")
            paths.setdefault(r["session_id"], set()).add((int(hour), int(minute), r["page_id"], r["city_id"]))
    steps = Counter()
    for s, seen in paths.items():
        walk = ["start", *[p for *_, p, _ in sorted(seen)], "paid" if s in payers else "left"]
        steps.update(zip(walk, walk[1:]))
    out = Counter()
    for (a, _), n in steps.items():
        out[a] += n

    def chance(removed=None):
        value = dict.fromkeys([*out, "left"], 0.0) | {"paid": 1.0}
        for _ in range(2000):
            value |= {a: 0.0 if a == removed else sum(n / out[a] * value[b] for (x, b), n in steps.items() if x == a) for a in out}
        return value["start"]

    effects = {p: 1 - chance(p) / chance() for p in out if p != "start"}
    paid = sum(n for (_, b), n in steps.items() if b == "paid")
    got = {r.page_id: (r.removal_effect, r.credit) for r in visits.page_payment_credit(actions(spark, rows)).collect()}
    assert got == {p: (pytest.approx(e), pytest.approx(e / sum(effects.values()) * paid)) for p, e in effects.items()}


def test_page_credit_without_payments_is_null(spark):
    assert {tuple(r) for r in visits.page_payment_credit(actions(spark, _log(1))).collect()} == {(p, None, None) for p in (1, 2, 3, 40)}
    assert visits.page_payment_credit(actions(spark, [])).collect() == []
    with pytest.raises(ValueError):
        visits.page_payment_credit(actions(spark, _log(1)), most_pages=3)


def _days(spark, users_by_day: dict[str, range]):
    return actions(spark, [{"date": d, "user_id": u} for d, users in users_by_day.items() for u in users for _ in range(2)] + [{"date": "2025-02-30", "user_id": 1}, {"date": "2025-05-01"}])


def test_active_users_of_every_range(spark, scratch):
    users = {"2025-05-01": range(3000), "2025-05-02": range(2500, 4000), "2025-05-04": range(10)}
    daily_users.store_daily_users(_days(spark, users), f"{scratch}/days")

    def check():
        got = {(str(r.first_day), str(r.last_day)): r.users for r in daily_users.active_users_by_range(daily_users.current_days(spark.read.parquet(f"{scratch}/days"))).collect()}
        ranges = {(a, b): len(set().union(*[u for d, u in users.items() if a <= d <= b])) for a in users for b in users if a <= b}
        assert got.keys() == ranges.keys()
        assert all(abs(got[r] - n) <= 0.05 * n for r, n in ranges.items()), (got, ranges)

    check()
    # A day loaded again replaces its summary and no other.
    users["2025-05-02"] = range(9000, 9100)
    daily_users.store_daily_users(_days(spark, {"2025-05-02": users["2025-05-02"]}).where("date = '2025-05-02'"), f"{scratch}/days")
    check()


def test_payments_are_credited_to_the_last_search(spark):
    day = "2025-05-0{} {}"
    rows = [
        {"user_id": 1, "session_id": "a", "action_time": day.format(1, "9:00:00"), "search_keyword": "tea"},
        {"user_id": 1, "session_id": "a", "action_time": day.format(1, "9:00:00"), "search_keyword": "cup"},
        {"user_id": 1, "session_id": "b", "action_time": day.format(3, "9:00:00"), "pay_product_ids": "7, x"},
        {"user_id": 1, "session_id": "b", "action_time": day.format(3, "9:00:00"), "pay_product_ids": "x,"},
        {"user_id": 1, "session_id": "b", "action_time": day.format(3, "9:00:01"), "search_keyword": "tea", "pay_product_ids": "7"},
        {"user_id": 2, "session_id": "b", "action_time": day.format(3, "9:00:01"), "pay_product_ids": "7"},
        {"user_id": None, "session_id": "b", "action_time": day.format(3, "9:00:01"), "pay_product_ids": "7"},
    ]
    got = moments.search_payments(actions(spark, rows + rows[2:3])).collect()
    assert {tuple(r) for r in got} == {("cup", 1, 1, 1, 1.0), ("tea", 2, 1, 1, 0.5), (None, 0, 1, 1, None)}
    assert moments.search_payments(actions(spark, [])).collect() == []


def test_rows_without_a_session_join_the_nearest_or_form_new_ones(spark):
    def row(session, time, user=1):
        return {"user_id": user, "session_id": session, "action_time": f"2025-05-01 {time}", "date": "odd"}

    rows = [row("late", "11:00:00"), row("a", "10:00:00"), row("early", "10:00:00"), row(None, "10:30:00"), row(None, "10:30:01"), row(None, "11:30:00")]
    alone = [row(None, "11:30:01"), row(None, "12:00:01"), row(None, "12:30:02"), row(None, "12:30:02"), row(None, "9:00:00", 2), row(None, "9:00:00", None), row(None, "27:00:00")]
    got = moments.restore_session_ids(actions(spark, rows + alone)).collect()
    assert sorted((r.action_time[11:], r.session_id, r.is_new) for r in got) == [
        ("10:30:00", "a", False),
        ("10:30:01", "late", False),
        ("11:30:00", "late", False),
        ("11:30:01", "1-20250501113001", True),
        ("12:00:01", "1-20250501113001", True),
        ("12:30:02", "1-20250501123002", True),
        ("12:30:02", "1-20250501123002", True),
        ("9:00:00", "2-20250501090000", True),
    ]
