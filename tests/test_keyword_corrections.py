"""Misspelt keywords against a comparison of all pairs, on made-up words and on the odd log."""

from __future__ import annotations

import os
import random

from sessionlens import jobs
from sessionlens.operators import keywords

from builders import actions


def _one_edit(a: str, b: str) -> bool:
    if len(a) != len(b):
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))
    differing = [k for k in range(len(a)) if a[k] != b[k]]
    if len(differing) == 2:
        i, j = differing
        return j == i + 1 and a[i] == b[j] and a[j] == b[i]
    return len(differing) == 1


def _by_all_pairs(rows) -> set[tuple]:
    searched = {(s, k) for s, k in rows if s is not None and k}
    form = {k: k.strip(" ").lower() for _, k in searched}
    uses: dict[str, set] = {}
    for s, k in searched:
        uses.setdefault(form[k], set()).add(s)
    n = {f: len(s) for f, s in uses.items()}
    correct = {}
    for f in n:
        better = [g for g in n if n[g] >= 10 * n[f] and len(f) >= 5 and _one_edit(f, g)]
        if better:
            correct[f] = min(better, key=lambda g: (-n[g], g))

    def end(f):
        return end(correct[f]) if f in correct else f

    return {(k, sum(x == k for _, x in searched), end(form[k])) for k in form.keys()}


def test_corrections_on_made_up_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("ab茶", k=rng.randint(3, 6))): rng.choice([1, 1, 2, 3, 10, 25, 110]) for _ in range(250)}
    words |= {"teapots": 120, "teapost": 12, "teapst": 1, "x" * 3000: 10, "x" * 2999 + "y": 1, "  ": 1, "": 3}
    rows = [(f"s{i}", w) for w, n in words.items() for i in range(n)] + [("s1", " TeaPots "), ("s900", "TEAPOTS"), (None, "teapots"), ("s2", None), ("s1", "teapots")]
    got = keywords.keyword_corrections(actions(spark, [{"session_id": s, "search_keyword": k} for s, k in rows]))
    found = {tuple(r) for r in got.collect()}
    assert found == _by_all_pairs(rows)
    assert ("teapst", 1, "teapots") in found and ("x" * 2999 + "y", 1, "x" * 3000) in found


def test_corrections_on_the_odd_log(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{folder}/user_visit_action.parquet").select("session_id", "search_keyword").collect()
    assert {tuple(r) for r in jobs.keyword_corrections(spark, folder).collect()} == _by_all_pairs([tuple(r) for r in rows])


def test_corrections_of_an_empty_log(spark):
    assert keywords.keyword_corrections(actions(spark, [])).collect() == []
