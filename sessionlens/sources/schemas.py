"""Declared schemas of the clickstream tables and of the report rows."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The raw action log: one row per search, click, order or payment.  The kind
# of action shows only in which payload columns are set.
ACTION_SCHEMA = _struct(
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)

ACTION_COLUMNS = tuple(ACTION_SCHEMA.fieldNames())

USER_SCHEMA = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("city", StringType()),
    ("sex", StringType()),
)

USER_COLUMNS = tuple(USER_SCHEMA.fieldNames())

PRODUCT_SCHEMA = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("extend_info", StringType()),
)

TASK_SCHEMA = _struct(
    ("task_id", LongType()),
    ("task_name", StringType()),
    ("create_time", StringType()),
    ("start_time", StringType()),
    ("finish_time", StringType()),
    ("task_type", StringType()),
    ("task_status", StringType()),
    ("task_param", StringType()),
)

USER_CHANGE_SCHEMA = _struct(
    ("change_id", LongType()),
    ("user_id", LongType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("city", StringType()),
    ("sex", StringType()),
    ("changed_at", TimestampType()),
)

PACKED_RECORD_SCHEMA = _struct(
    ("record_id", LongType()),
    ("exported_at", TimestampType()),
    ("record", StringType()),
)

# Actions after typing: dates and times parsed, text kept as stored.
TYPED_ACTION_SCHEMA = _struct(
    ("date", DateType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", TimestampType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)

# Actions as stored by ingestion: id lists read into arrays of ids.
INGESTED_ACTION_SCHEMA = _struct(
    *[
        (f.name, ArrayType(LongType()) if f.name.endswith("_ids") else f.dataType)
        for f in TYPED_ACTION_SCHEMA.fields
    ]
)

SESSION_SCHEMA = _struct(
    ("session_id", StringType()),
    ("user_id", LongType()),
    ("search_keywords", ArrayType(StringType())),
    ("click_category_ids", ArrayType(LongType())),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("visit_length", LongType()),
    ("step_length", LongType()),
)

SESSION_COLUMNS = tuple(SESSION_SCHEMA.fieldNames())

PROFILE_ATTRIBUTES = ("age", "professional", "city", "sex")
PROFILE_COLUMNS = SESSION_COLUMNS + PROFILE_ATTRIBUTES
