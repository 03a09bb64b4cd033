"""Recommended products are new, known and complete in number, and beat a share of what bestsellers achieve."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from sessionlens.operators.recommendations import numbered, recommend_products
from sessionlens.sources.tables import ClickstreamTables

from builders import actions


def _met(rows) -> dict[int, set]:
    out = defaultdict(set)
    for r in rows:
        if r.user_id is not None:
            ids = [r.click_product_id, *(p.strip() for text in (r.order_product_ids, r.pay_product_ids) for p in (text or "").split(","))]
            out[r.user_id] |= {int(i) for i in ids if i is not None and str(i).isdigit()}
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_recommendations_of_later_clicks(spark, data_dir, name):
    t = ClickstreamTables.from_folder(spark, os.path.join(data_dir, name))
    catalog = {r.product_id for r in t.require("product_info").select("product_id").collect()}
    earlier = t.actions.where("date < '2025-05-25'").collect()
    met = _met(earlier)
    candidates = set().union(*met.values()) & catalog
    got = defaultdict(list)
    for r in recommend_products(t.actions.where("date < '2025-05-25'"), t.require("product_info")).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], r.product_id, r.score))
    assert got.keys() == {u for u, seen in met.items() if seen & candidates and candidates - seen}
    for u, found in got.items():
        new = candidates - met[u]
        assert [k for k, *_ in found] == list(range(1, min(10, len(new)) + 1))
        assert {p for _, p, _ in found} <= new and len({p for _, p, _ in found}) == len(found)
        assert [s for *_, s in found] == sorted((s for *_, s in found), reverse=True)

    clicks = Counter(r.click_product_id for r in earlier if r.click_product_id in candidates)
    bestsellers = [p for p, _ in clicks.most_common()]
    before = {(r.user_id, r.click_product_id) for r in earlier}
    later = {(r.user_id, r.click_product_id) for r in t.actions.where("date >= '2025-05-25'").collect()} - before
    popular = sum((u, p) in later for u in got for p in [p for p in bestsellers if p not in met[u]][:10])
    hits = sum((u, p) in later for u, found in got.items() for _, p, _ in found)
    print("hits", hits, "of bestsellers", popular)
    assert hits >= 0.6 * popular


def test_a_user_who_met_nearly_everything_gets_the_rest(spark):
    rows = [{"user_id": 1 << 40, "click_product_id": p} for p in range(20)] + [{"user_id": 2, "order_product_ids": "20, 21, x"}, {"user_id": 3, "click_product_id": 99}, {"click_product_id": 98}]
    products = spark.createDataFrame([(p % 30,) for p in range(60)], "product_id long")
    got = defaultdict(set)
    for r in recommend_products(actions(spark, rows), products).collect():
        got[r.user_id].add(r.product_id)
    assert got.keys() == {1 << 40, 2} and got[1 << 40] == {20, 21} and len(got[2]) == 10
    assert recommend_products(actions(spark, []), products).collect() == []


def test_numbers_have_no_gaps(spark):
    found = numbered(spark.range(5, 1005, 1, 7), "number").collect()
    assert sorted(r.number for r in found) == list(range(1000))
