"""Category and product mentions: drill-down, top-k and funnels.

An action row mentions a category by its ``click_category_id`` (a click) and
by each readable piece of ``order_category_ids`` (an order) or
``pay_category_ids`` (a payment); products likewise by ``click_product_id``,
``order_product_ids`` and ``pay_product_ids``.  Mentions are unfolded with a
single ``explode`` of one array of (id, kind) structs per row, and counted with
``count_if`` per kind in one aggregate, so map-side partial aggregation
collapses a hot category before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_pieces
from sessionlens.operators.linking import join_splitting_hot_keys

CLICK, ORDER, PAY = "click", "order", "pay"


def _mention(id_col: Column, kind: str) -> Column:
    return F.struct(id_col.alias("id"), F.lit(kind).alias("kind"))


def mention_array(click: str, order: str, pay: str) -> Column:
    """All (id, kind) mentions of one row; empty when the row mentions nothing."""
    clicks = F.when(F.col(click).isNotNull(), F.array(_mention(F.col(click), CLICK))).otherwise(
        F.array().cast(f"array<struct<id:bigint,kind:string>>")
    )
    orders = F.transform(F.coalesce(id_pieces(order), F.array().cast("array<bigint>")), lambda i: _mention(i, ORDER))
    pays = F.transform(F.coalesce(id_pieces(pay), F.array().cast("array<bigint>")), lambda i: _mention(i, PAY))
    return F.concat(clicks, orders, pays)


def category_mentions(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per category mention: ``keep`` columns, ``category_id``, ``kind``."""
    m = mention_array("click_category_id", "order_category_ids", "pay_category_ids")
    return actions.select(*keep, F.explode(m).alias("m")).select(
        *keep, F.col("m.id").alias("category_id"), F.col("m.kind").alias("kind")
    )


def product_mentions(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per product mention: ``keep`` columns, ``product_id``, ``kind``."""
    m = mention_array("click_product_id", "order_product_ids", "pay_product_ids")
    return actions.select(*keep, F.explode(m).alias("m")).select(
        *keep, F.col("m.id").alias("product_id"), F.col("m.kind").alias("kind")
    )


def kind_counts(prefix: str = "", suffix: str = "_count") -> list[Column]:
    """Mentions of each kind: ``click_count``, ``order_count``, ``pay_count``."""
    return [
        F.count_if(F.col("kind") == F.lit(k)).alias(f"{prefix}{k}{suffix}") for k in (CLICK, ORDER, PAY)
    ]


def matching_session_actions(actions_in_range: DataFrame, selected: DataFrame) -> DataFrame:
    """The action rows of the selected sessions, each exactly as often as stored.

    A left semi join never multiplies an action, even when its session was
    selected through several user rows.
    """
    return join_splitting_hot_keys(actions_in_range, selected.select("session_id"), "session_id", "left_semi").select(*actions_in_range.columns)


def rank_categories(counts: DataFrame, n: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Rank category counts: clicks, orders, payments descending, then id ascending.

    Without ``by`` this is a global top-n (``TakeOrderedAndProject`` keeps n
    rows per task); with ``by`` it ranks within each group.
    """
    order = [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]
    if not by:
        top = counts.orderBy(*order).limit(n)
        # At most n rows remain, so this window runs on a handful of rows.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def session_category_counts(actions: DataFrame, *keys: str) -> DataFrame:
    """Mention counts per (``keys``, session, category), rows without a session dropped.

    Counting before any join to selected sessions shrinks the join's input
    from one row per action to one row per session and category.
    """
    with_session = actions.where(F.col("session_id").isNotNull())
    return (
        category_mentions(with_session, *keys, "session_id")
        .groupBy(*keys, "session_id", "category_id")
        .agg(*kind_counts())
    )


def top_categories_of_sessions(
    actions_in_range: DataFrame, selected: DataFrame, task_id: int, n: int = 10
) -> DataFrame:
    """As :func:`top_categories` over the in-range actions of the selected sessions."""
    counts = session_category_counts(actions_in_range).join(
        selected.select("session_id"), "session_id", "left_semi"
    )
    totals = counts.groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")]
    )
    return rank_categories(totals, n).select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        "rank",
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked, ordered and paid for it, with step rates.

    Distinct (category, kind, session) triples are formed first, so the
    three session counts need no ``count(DISTINCT ...)`` expansion.  A
    category mentioned only by rows without a session still gets a row.
    """
    triples = category_mentions(actions, "session_id").select("category_id", "kind", "session_id").distinct()
    has_session = F.col("session_id").isNotNull()
    counts = triples.groupBy("category_id").agg(
        *[F.count_if((F.col("kind") == F.lit(k)) & has_session).alias(f"{k}_sessions") for k in (CLICK, ORDER, PAY)]
    )
    return counts.select(
        "category_id",
        "click_sessions",
        "order_sessions",
        "pay_sessions",
        F.try_divide(F.col("order_sessions").cast("double"), F.col("click_sessions")).alias("order_rate"),
        F.try_divide(F.col("pay_sessions").cast("double"), F.col("order_sessions")).alias("pay_rate"),
    )


def product_funnel(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks, orders and payments per product, with its catalog name when known.

    Mentions are counted before the catalog join, so the join sees one row
    per product on each side.
    """
    counts = product_mentions(actions).groupBy("product_id").agg(
        F.count_if(F.col("kind") == F.lit(CLICK)).alias("clicks"),
        F.count_if(F.col("kind") == F.lit(ORDER)).alias("orders"),
        F.count_if(F.col("kind") == F.lit(PAY)).alias("payments"),
    )
    catalog = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    joined = counts.join(catalog.withColumn("in_catalog", F.lit(True)), "product_id", "left")
    return joined.select(
        "product_id",
        "clicks",
        "orders",
        "payments",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        "product_name",
    )
