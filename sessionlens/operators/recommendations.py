"""Recommends products to users from what similar users look at.

Users and products get factors by alternating least squares on how often a
user clicked, ordered or paid for a product.  Both sides of the factorisation
are spread over the cluster.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.categories import product_mentions
from sessionlens.sources.sinks import stored


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """``ids`` (one column, distinct) with gapless numbers from 0 in column ``name``, as the factorisation needs small ones."""
    marked = stored(ids.withColumn("mark", F.monotonically_increasing_id()), "numbered-ids")
    # A mark is the task's number times 2^33 plus the row's place in the task.
    task, place = F.shiftright("mark", 33), F.col("mark").bitwiseAND((1 << 33) - 1)
    sizes = marked.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    # One row per task.
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("start"))
    return marked.withColumn("task", task).join(F.broadcast(starts), "task").select(*ids.columns, (F.col("start") + place).cast("int").alias(name))


def recommend_products(actions: DataFrame, products: DataFrame, n: int = 10, rank: int = 8, rounds: int = 8) -> DataFrame:
    """``user_id, rank, product_id, score``: for each user the ``n`` likeliest catalog products among those new to them.

    Only products that some user has met are recommended.  Users who met no
    catalog product get no rows, and users who have met nearly all get what is
    left.  ``rank`` factors are fitted in ``rounds`` rounds, held back strongly:
    most users have met few products, so weaker bounds fit chance.
    """
    met = product_mentions(actions.where("user_id IS NOT NULL"), "user_id").groupBy("user_id", "product_id").agg(F.count("*").alias("times"))
    met = stored(met.join(products.select("product_id").distinct(), "product_id", "left_semi"), "met-products")
    users = stored(numbered(met.select("user_id").distinct(), "user"), "numbered-users")
    items = stored(numbered(met.select("product_id").distinct(), "item"), "numbered-products")
    ratings = stored(met.join(users, "user_id").join(items, "product_id").select("user", "item", F.log1p("times").cast("float").alias("weight")), "ratings")
    if ratings.isEmpty():
        return met.select("user_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    model = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, maxIter=rounds, regParam=1.0, alpha=1.0, seed=1).fit(ratings)

    # A user who met m products needs the best n + m to be sure of n new ones; users are served by the power of two above m.
    sizes = stored(ratings.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("power")), "met-counts")
    best = None
    for (power,) in sorted(sizes.select("power").distinct().collect()):
        some = model.recommendForUserSubset(sizes.where(F.col("power") == power), n + (1 << power))
        best = some if best is None else best.union(some)
    scored = best.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", F.col("r.rating").cast("double").alias("score"))
    new = scored.join(ratings, ["user", "item"], "left_anti")
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))).where(F.col("rank") <= n)
    return ranked.join(users, "user").join(items, "item").select("user_id", "rank", "product_id", "score")
