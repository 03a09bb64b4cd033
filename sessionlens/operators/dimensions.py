"""Maintenance of the user and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.criteria import json_is_object
from sessionlens.sources.schemas import USER_COLUMNS

CHANGEABLE = ("age", "professional", "city", "sex")
_INTEGER_TEXT = r"^-?[0-9]+$"
_DIGITS = r"^[0-9]+$"


def latest_changes(changes: DataFrame, columns: tuple[str, ...] = CHANGEABLE) -> DataFrame:
    """Per user, the latest non-NULL value of each column in a change feed.

    Latest means largest ``changed_at``, then largest ``change_id``.  The
    maximum of a (changed_at, change_id, value) struct is idempotent, so
    replayed change rows need no deduplication, and the aggregate combines
    map-side, so a user with very many changes costs one partial row per task.
    """
    aggs = []
    for c in columns:
        stamped = F.struct(F.col("changed_at"), F.col("change_id"), F.col(c).alias("value"))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), stamped)).getField("value").alias(c))
    return changes.groupBy("user_id").agg(*aggs)


def keyed_update(target: DataFrame, changes: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Set ``columns`` of ``target`` rows from a table holding one change row per ``key``.

    NULL in a change leaves the old value.  Keys absent from ``target`` add
    nothing (an update, not an insert); the result is a new table with the
    rows and column order of ``target``.
    """
    renamed = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(renamed, key, "left")
    out = [
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The user dimension with the change feed applied as keyed updates.

    Applying the same feed twice gives the same table.
    """
    return keyed_update(users.select(*USER_COLUMNS), latest_changes(changes), "user_id", CHANGEABLE)


def product_catalog(products: DataFrame) -> DataFrame:
    """Products with ``extend_info``'s ``product_status`` decoded to an integer.

    The status counts when ``extend_info`` is a JSON object holding it as a
    JSON integer or as a string of decimal digits; otherwise it is NULL.
    """
    info = F.col("extend_info")
    is_object = json_is_object(info)
    as_number = F.from_json(info, "struct<product_status:bigint>").getField("product_status")
    raw = F.get_json_object(info, "$.product_status")
    # A JSON integer reads as a number; a quoted status must be digits only.
    is_int_token = as_number.isNotNull() & raw.rlike(_INTEGER_TEXT)
    status = F.when(is_object & (is_int_token | raw.rlike(_DIGITS)), raw.try_cast("int"))
    return products.select("product_id", "product_name", status.alias("product_status"))
