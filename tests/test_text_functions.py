"""Time parsing, id lists, packed records and task criteria."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_list
from sessionlens.functions.packed import field, set_field
from sessionlens.functions.times import parse_action_time, parse_log_date
from sessionlens.operators.dimensions import product_catalog
from sessionlens.operators.records import pack_records, set_packed_field, unpack_records
from sessionlens.plans.tasks import invalid_tasks, task_params

from builders import tasks


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0].out


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01 5:03:09", dt.datetime(2024, 1, 1, 5, 3, 9)),
        ("2024-01-01 05:03:09", dt.datetime(2024, 1, 1, 5, 3, 9)),
        ("2024-1-1 5:3:9", dt.datetime(2024, 1, 1, 5, 3, 9)),
        ("2024-01-01 05:03:09.999", dt.datetime(2024, 1, 1, 5, 3, 9)),
        ("2024-02-30 05:03:09", None),
        ("2024-01-01 27:03:09", None),
        ("", None),
        ("null", None),
        (None, None),
    ],
)
def test_parse_action_time(spark, text, expected):
    assert _one(spark, parse_action_time, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2025-05-01", dt.date(2025, 5, 1)), ("2025-02-30", None), ("2025-5-1", None), ("", None), ("x", None)],
)
def test_parse_log_date(spark, text, expected):
    assert _one(spark, parse_log_date, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1,12", [1, 12]), ("3, 07,", [3, 7]), ("5,5", [5, 5]), ("a,2", [2]), ("", None), (None, None), (",", [])],
)
def test_id_list(spark, text, expected):
    assert _one(spark, id_list, text) == expected


@pytest.mark.parametrize(
    "record,expected",
    [("a=1|a=2", "1"), ("a=|a=2", "2"), ("a=1=", "1"), ("a=1=2", None), ("ba=1", None), ("a=null", None), (None, None)],
)
def test_packed_field(spark, record, expected):
    assert _one(spark, lambda c: field(c, "a"), record) == expected


@pytest.mark.parametrize(
    "record,expected",
    [
        ("sex=male|age=3", "sex=unknown|age=3"),
        ("age=3|sex=a|sex=b", "age=3|sex=unknown|sex=b"),
        ("age=3", "age=3"),
        ("sexy=1|sex", "sexy=1|sex"),
        (None, None),
    ],
)
def test_set_packed_field(spark, record, expected):
    assert _one(spark, lambda c: set_field(c, "sex", "unknown"), record) == expected


def test_unpack_records(spark):
    # Packed records made up for the test, with malformed entries on purpose.
    rows = [
        (1, dt.datetime(2025, 5, 1), "sessionid=x|searchKeyWords=,a,b ,|clickCategoryIds=1,2s,3|visitLength=12s|stepLength=4|age=20|sex=null"),
        (2, dt.datetime(2025, 5, 1), None),
    ]
    packed = spark.createDataFrame(rows, "record_id bigint, exported_at timestamp, record string")
    got = {r.record_id: r for r in unpack_records(packed).collect()}
    assert got[1].session_id == "x"
    assert got[1].search_keywords == ["a", "b "]
    assert got[1].click_category_ids == [1, 3]
    assert got[1].visit_length is None and got[1].step_length == 4 and got[1].age == 20
    assert got[1].sex is None and got[1].city is None
    assert got[2].session_id is None


def test_pack_then_unpack_round_trip(spark):
    profiles = spark.createDataFrame(
        [("s1", 7, ["k1", "k2"], [3, 12], None, None, 40, 5, 30, "teacher", "c1", "male"),
         ("s2", 8, [], [], None, None, None, 1, None, None, "c2", "female")],
        "session_id string, user_id bigint, search_keywords array<string>, click_category_ids array<bigint>, "
        "start_time timestamp, end_time timestamp, visit_length bigint, step_length bigint, age int, "
        "professional string, city string, sex string",
    )
    packed = pack_records(profiles)
    records = {r.session_id: r.record for r in packed.collect()}
    assert records["s2"] == "sessionid=s2|stepLength=1|city=c2|sex=female"
    table = packed.select(F.monotonically_increasing_id().alias("record_id"), F.current_timestamp().alias("exported_at"), "record")
    back = {r.session_id: r for r in unpack_records(table).collect()}
    assert back["s1"].search_keywords == ["k1", "k2"] and back["s1"].click_category_ids == [3, 12]
    assert (back["s1"].visit_length, back["s1"].step_length, back["s1"].age) == (40, 5, 30)
    assert back["s2"].search_keywords is None and back["s2"].visit_length is None


def test_set_packed_field_rejects_separators(spark):
    packed = spark.createDataFrame([(1, None, "a=1")], "record_id bigint, exported_at timestamp, record string")
    with pytest.raises(ValueError):
        set_packed_field(packed, "a|b", "x")


def test_task_params_and_reasons(spark):
    # Task criteria made up for the test, some deliberately broken.
    params = {
        1: '{"startDate":["2025-05-05"],"endDate":["2025-05-25"],"startAge":["10"],"endAge":["50"],"sex":["male"]}',
        2: None,
        3: '{"startDate":["2025-05-05"],"endDate":["2025-',
        4: '{"StartDate":["2025-05-05"]}',
        5: '{"startDate":["2025-05-05"],"startAge":["26","x"],"endAge":["old"]}',
        6: '{"startDate":["2025-05-05","2025-06-01"],"cities":["a, b,c"],"categoryIds":["07,1"],"keyWords":[""],"sex":[]}',
        7: '{"startDate":[]}',
        8: '[1,2]',
    }
    t = tasks(spark, params)
    decoded = {r.task_id: r for r in task_params(t).collect()}
    assert decoded[1].valid and decoded[1].start_age == 10 and decoded[1].sex == "male"
    assert decoded[6].valid and decoded[6].cities == ["a", " b", "c"] and decoded[6].category_ids == ["07", "1"]
    assert decoded[6].key_words is None and decoded[6].sex is None and decoded[6].end_date is None
    assert not decoded[5].valid and decoded[5].start_age == 26 and decoded[5].end_age is None
    assert decoded[3].start_date is None and not decoded[3].valid
    reasons = {r.task_id: r.reason for r in invalid_tasks(t).collect()}
    assert reasons == {
        2: "missing_param",
        3: "unparseable_param",
        4: "missing_start_date",
        5: "bad_age",
        7: "missing_start_date",
        8: "unparseable_param",
    }


def test_product_status(spark):
    # Product rows made up for the test, some with broken JSON.
    rows = [
        (1, "a", '{"product_status": 0}'),
        (2, "b", '{"product_status": "1"}'),
        (3, "c", '{"product_status": 1, "x": 2}'),
        (4, "d", "{}"),
        (5, "e", '{"product_status": 1'),
        (6, "f", None),
        (7, "g", '{"product_status": 1.5}'),
        (8, "h", '{"product_status": "one"}'),
    ]
    products = spark.createDataFrame(rows, "product_id bigint, product_name string, extend_info string")
    got = {r.product_id: r.product_status for r in product_catalog(products).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: None, 8: None}
