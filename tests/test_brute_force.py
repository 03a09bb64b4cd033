"""Jobs without an SQL statement, checked against plain Python over the odd tables.

Each helper here restates a job's rules row by row, independently of the
Spark expressions, and the two must agree on every row of the odd folder,
which holds NULLs, malformed text and repeated keys in every table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest

from sessionlens import jobs

INTEGER = re.compile(r"-?[0-9]+")


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd folder is missing")
    return folder


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


# --- packed records -------------------------------------------------------


def _field(record, key):
    if record is None:
        return None
    for entry in record.split("|"):
        stripped = entry.rstrip("=")
        if stripped.startswith(key + "="):
            value = stripped[len(key) + 1:]
            if value and "=" not in value:
                return None if value == "null" else value
    return None


def _int(text, bits=64):
    if text is None or not INTEGER.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _trim_one_comma(text):
    if text.startswith(","):
        text = text[1:]
    if text.endswith(","):
        text = text[:-1]
    return text


def test_unpack_records(spark, odd):
    want = Counter()
    for r in _table(spark, odd, "packed_session_records"):
        kw = _field(r.record, "searchKeyWords")
        cats = _field(r.record, "clickCategoryIds")
        want[(
            r.record_id,
            _field(r.record, "sessionid"),
            None if kw is None else tuple(_trim_one_comma(kw).split(",")),
            None if cats is None else tuple(x for x in (_int(p) for p in _trim_one_comma(cats).split(",")) if x is not None),
            _int(_field(r.record, "visitLength")),
            _int(_field(r.record, "stepLength")),
            _int(_field(r.record, "age"), 32),
            _field(r.record, "professional"),
            _field(r.record, "city"),
            _field(r.record, "sex"),
        )] += 1
    got = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in jobs.unpack_records(spark, odd).collect()
    )
    assert got == want


def _set_field(record, key, value):
    if record is None:
        return None
    parts = record.split("|")
    for i, e in enumerate(parts):
        if e.startswith(key + "="):
            parts[i] = f"{key}={value}"
            break
    return "|".join(parts)


def test_set_packed_field(spark, odd):
    want = Counter((r.record_id, _set_field(r.record, "sex", "unknown")) for r in _table(spark, odd, "packed_session_records"))
    got = Counter(tuple(r) for r in jobs.set_packed_field(spark, odd).collect())
    assert got == want


# --- products and tasks ---------------------------------------------------


def _status(info):
    try:
        obj = json.loads(info) if info is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict) or "product_status" not in obj:
        return None
    v = obj["product_status"]
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v) if int(v) < 2**31 else None
    return None


def test_product_catalog(spark, odd):
    want = Counter((r.product_id, r.product_name, _status(r.extend_info)) for r in _table(spark, odd, "product_info"))
    got = Counter(tuple(r) for r in jobs.product_catalog(spark, odd).collect())
    assert got == want


KEYS = {
    "start_date": "startDate", "end_date": "endDate", "start_age": "startAge", "end_age": "endAge",
    "professionals": "professionals", "cities": "cities", "sex": "sex", "key_words": "keyWords",
    "category_ids": "categoryIds",
}


def _decode(param):
    try:
        obj = json.loads(param) if param is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        reason = "missing_param" if param is None else "unparseable_param"
        return reason, {k: None for k in KEYS}
    out = {}
    for name, key in KEYS.items():
        v = obj.get(key)
        first = v[0] if isinstance(v, list) and v else None
        first = None if first is None or first == "" else (first if isinstance(first, str) else json.dumps(first))
        if name in ("start_age", "end_age"):
            out[name] = _int(first, 32) if first is not None else None
        elif name in ("professionals", "cities", "key_words", "category_ids"):
            out[name] = None if first is None else tuple(first.split(","))
        else:
            out[name] = first
    bad_age = any(
        (obj.get(KEYS[n]) or [None])[0] not in (None, "") and out[n] is None
        for n in ("start_age", "end_age")
        if isinstance(obj.get(KEYS[n]), list)
    )
    reason = "missing_start_date" if out["start_date"] is None else ("bad_age" if bad_age else None)
    return reason, out


def test_task_params_and_invalid_tasks(spark, odd):
    rows = _table(spark, odd, "analysis_task")
    want_params, want_invalid = Counter(), Counter()
    for r in rows:
        reason, out = _decode(r.task_param)
        want_params[(r.task_id, reason is None, *out.values())] += 1
        if reason is not None:
            want_invalid[(r.task_id, reason)] += 1
    got_params = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in jobs.task_params(spark, odd).collect()
    )
    assert got_params == want_params
    assert Counter(tuple(r) for r in jobs.invalid_tasks(spark, odd).collect()) == want_invalid


# --- ingestion --------------------------------------------------------------


def _log_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _action_time(text):
    if text is None:
        return None
    text = re.sub(r"[.][0-9]+$", "", text)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _ids(text):
    if text is None or text == "":
        return None
    out = []
    for piece in text.split(","):
        v = _int(piece.strip())
        if v is not None:
            out.append(v)
    return tuple(out)


def _blank(text):
    return None if text == "" else text


def test_ingest_and_quarantine(spark, odd):
    typed, rejected = Counter(), Counter()
    for r in _table(spark, odd, "user_visit_action"):
        d = _log_date(r.date)
        if r.session_id is None or d is None:
            rejected[(*r, "no_session" if r.session_id is None else "bad_date")] += 1
            continue
        typed[(
            d, r.user_id, _blank(r.session_id), r.page_id, _action_time(r.action_time), _blank(r.search_keyword),
            r.click_category_id, r.click_product_id, _ids(r.order_category_ids), _ids(r.order_product_ids),
            _ids(r.pay_category_ids), _ids(r.pay_product_ids), r.city_id,
        )] += 1
    got = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in jobs.ingest_action_log(spark, odd).collect()
    )
    assert got == typed
    assert Counter(tuple(r) for r in jobs.quarantine_actions(spark, odd).collect()) == rejected


# --- preview ----------------------------------------------------------------


def test_session_preview_is_the_first_ten(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    everything = jobs.filter_sessions(spark, folder).collect()
    preview = jobs.session_preview(spark, folder).collect()
    ids = sorted(r.session_id.encode("utf-8") for r in everything)
    assert len(preview) == min(10, len(everything))
    assert sorted(r.session_id.encode("utf-8") for r in preview) == ids[: len(preview)]
    full = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in everything)
    for r in preview:
        assert full[tuple(tuple(v) if isinstance(v, list) else v for v in r)] > 0
