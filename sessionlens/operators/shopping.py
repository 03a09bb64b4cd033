"""What visitors order, pay for and click, by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.idlists import id_pieces
from sessionlens.functions.times import parse_action_time
from sessionlens.operators.categories import ORDER, PAY, product_mentions
from sessionlens.sources.schemas import ACTION_COLUMNS


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products a user ordered and has not paid for at or after the latest order, in any session.

    ``order_times`` counts the different times of ordering, so a replayed row
    adds nothing.  Rows without a user or a readable time are left out.
    """
    timed = actions.withColumn("t", parse_action_time("action_time")).dropna(subset=["user_id", "t"])
    events = product_mentions(timed, "user_id", "t").where(F.col("kind").isin(ORDER, PAY)).distinct()
    ordered = F.when(F.col("kind") == ORDER, F.col("t"))
    history = events.groupBy("user_id", "product_id").agg(
        F.count(ordered).alias("order_times"),
        F.min(ordered).alias("first_order_time"),
        F.max(ordered).alias("last_order_time"),
        F.max(F.when(F.col("kind") == PAY, F.col("t"))).alias("last_payment"),
    )
    open_orders = history.where("order_times > 0 AND (last_payment IS NULL OR last_payment < last_order_time)")
    return open_orders.drop("last_payment")


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the lift over ordering them independently.

    An order is an action row with a readable product id; replayed rows are
    one order.  Pairs are formed inside each row from its own short list, so
    no two rows ever meet.
    """
    products = F.array_sort(F.array_distinct(id_pieces("order_product_ids")))
    orders = actions.select(*ACTION_COLUMNS).where(F.length("order_product_ids") > 0).distinct().select(products.alias("ids")).where(F.size("ids") > 0)
    total = orders.agg(F.count("*").alias("n"))
    single = orders.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("orders"))
    pairs = F.flatten(
        F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    )
    together = orders.select(F.explode(pairs).alias("p")).groupBy("p.product_a", "p.product_b").agg(F.count("*").alias("orders_together"))
    sides = [single.select(F.col("id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")) for s in "ab"]
    # The total is one row.
    joined = together.join(sides[0], "product_a").join(sides[1], "product_b").join(F.broadcast(total))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def city_top_products(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked products of each city where actions happen, with their catalog names.

    Clicks are counted before ranking and naming, so a hot city or product
    and repeated catalog rows neither pile up nor multiply anything.
    """
    clicks = actions.dropna(subset=["city_id", "click_product_id"]).groupBy("city_id", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("clicks"))
    order = Window.partitionBy("city_id").orderBy(F.desc("clicks"), "product_id")
    top = clicks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    names = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"), F.lit(True).alias("known"))
    return top.join(names, "product_id", "left").select(
        "city_id", "rank", "product_id", "clicks", F.coalesce("known", F.lit(False)).alias("in_catalog"), "product_name"
    )
