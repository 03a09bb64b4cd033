"""Joins and groups that stay spread over tasks when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.sources.sinks import discard, stored


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` in which the rows of one hot key of ``left`` can be dealt to several tasks.

    Adaptive execution splits a hot partition only when both sides are
    shuffled for the join itself.  A side that was just aggregated by the key
    would be used as it lies, so both sides join on the key wrapped in a
    struct, which costs one more shuffle of the aggregated side.  NULL keys
    match nothing.
    """
    wrapped = F.struct(F.col(key).alias("k"))
    other = right.where(F.col(key).isNotNull()).withColumn("join_key", wrapped)
    joined = left.withColumn("join_key", wrapped).join(other.drop(key), "join_key", how)
    return joined.drop("join_key")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node of ``a, b`` can reach.

    Each round every node points its larger neighbours, and then its smaller
    ones, to the smallest it knows; long chains fold up in a few rounds.
    Rounds are written to the checkpoint folder, so no plan grows with them.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        turned = stored(small.select("u", F.col("m").alias("v")).union(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        if not turned.exceptAll(edges).limit(1).count() and not edges.exceptAll(turned).limit(1).count():
            discard(turned)
            break
        discard(edges)
        edges = turned
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def linked_accounts(actions: DataFrame) -> DataFrame:
    """User accounts that shared sessions tie together: ``user_id, group_id, group_size``.

    Each session links its smallest user id to its others, which ties the
    same accounts as all pairs would.  A group is named by its smallest
    member; accounts without a link do not appear.
    """
    seen = actions.dropna(subset=["session_id", "user_id"]).select("session_id", "user_id").distinct()
    shared = seen.groupBy("session_id").agg(F.min("user_id").alias("a"), F.max("user_id").alias("last")).where("a < last")
    links = join_splitting_hot_keys(seen, shared.select("session_id", "a"), "session_id").select("a", F.col("user_id").alias("b"))
    groups = components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
