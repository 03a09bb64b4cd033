"""Table jobs over packed ``key=value`` session records (import and export)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.packed import (
    field,
    integer,
    integer_list,
    list_value,
    pack,
    set_field,
    text_list,
)


def unpack_records(packed: DataFrame) -> DataFrame:
    """Packed session records as typed columns, one row per record."""
    r = F.col("record")
    keywords = field(r, "searchKeyWords")
    categories = field(r, "clickCategoryIds")
    return packed.select(
        "record_id",
        field(r, "sessionid").alias("session_id"),
        F.when(keywords.isNotNull(), text_list(keywords)).alias("search_keywords"),
        F.when(categories.isNotNull(), integer_list(categories)).alias("click_category_ids"),
        integer(field(r, "visitLength")).alias("visit_length"),
        integer(field(r, "stepLength")).alias("step_length"),
        integer(field(r, "age"), "int").alias("age"),
        field(r, "professional").alias("professional"),
        field(r, "city").alias("city"),
        field(r, "sex").alias("sex"),
    )


def pack_records(profiles: DataFrame) -> DataFrame:
    """Session profiles exported as packed records.

    Entries whose value is NULL or an empty list are left out; lists are
    comma-joined in their stored order and numbers written in plain decimal.
    """
    record = pack(
        [
            ("sessionid", F.col("session_id")),
            ("searchKeyWords", list_value(F.col("search_keywords"))),
            ("clickCategoryIds", list_value(F.col("click_category_ids"))),
            ("visitLength", F.col("visit_length").cast("string")),
            ("stepLength", F.col("step_length").cast("string")),
            ("age", F.col("age").cast("string")),
            ("professional", F.col("professional")),
            ("city", F.col("city")),
            ("sex", F.col("sex")),
        ]
    )
    return profiles.select("session_id", record.alias("record"))


def set_packed_field(packed: DataFrame, key: str, value: str) -> DataFrame:
    """Rewrite the first ``key`` entry of every record to ``key=value``; never add a key."""
    if "|" in key or "=" in key or "|" in value:
        raise ValueError("a key may not hold '|' or '=', and a value may not hold '|'")
    return packed.select("record_id", set_field(F.col("record"), key, value).alias("record"))
