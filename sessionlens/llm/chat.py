"""Chat formatting: reply trees become one training text per chosen branch.

The template is ``<|role|>text<|end|>`` for each turn.  Inside roles and texts
``&`` and the opening ``<|`` are escaped, so no text can imitate a turn, and
the formatted string can be read back exactly.

Messages without a conversation or node id are left out, as are messages that
answer themselves in a circle.  A message whose parent is missing begins a
branch.  Of rows that repeat a node id the smallest by parent, role, text and
score counts.  NULL roles and texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.sources.sinks import stored


def linear_replies(turns: DataFrame) -> DataFrame:
    """Turn-by-turn logs (``conv_id, turn, role, text``) as reply trees: each row answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select("conv_id", node.alias("node"), "role", "text").withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)
    ).withColumn("score", F.lit(0.0))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``conv_id, leaf, path, score``: the node ids from the root to each leaf, and the sum of their scores.

    Each round joins the paths to themselves and doubles their length, so a
    thread of a thousand replies takes ten rounds.
    """
    sizes = messages.groupBy("conv_id").agg(F.count("*").alias("n_messages"))
    paths = stored(
        messages.join(sizes, "conv_id").select("conv_id", "node", F.col("parent").alias("up"), F.array("node").alias("path"), F.coalesce("score", F.lit(0.0)).alias("score"), "n_messages"),
        "paths",
    )
    while paths.filter("up IS NOT NULL").limit(1).count():
        above = paths.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"), F.col("score").alias("gained"))
        longer = paths.join(above, ["conv_id", "up"], "left").select(
            "conv_id",
            "node",
            F.col("next").alias("up"),
            F.concat(F.coalesce("more", F.array().cast("array<bigint>")), "path").alias("path"),
            (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"),
            "n_messages",
        )
        paths = stored(longer.filter(F.size("path") <= F.col("n_messages")), "paths")
    parents = messages.select("conv_id", F.col("parent").alias("node")).dropna().distinct()
    return paths.join(parents, ["conv_id", "node"], "left_anti").select("conv_id", F.col("node").alias("leaf"), "path", "score")


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&bar;"), F.lit("|")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen branch: ``conv_id, leaf, branch_rank, formatted, loss_spans``.

    Branches are ranked by total score, ties by leaf id; ``branches`` of them
    are kept for each conversation, all when None.  ``loss_spans`` lists the
    first character (from 1) and the length of every assistant text inside
    ``formatted``: the characters a model learns from.
    """
    one = messages.dropna(subset=["conv_id", "node"]).groupBy("conv_id", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
    messages = stored(one.select("conv_id", "node", "m.*"), "messages")
    ranked = root_to_leaf_paths(messages).withColumn(
        "branch_rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    )
    if branches is not None:
        ranked = ranked.filter(F.col("branch_rank") <= branches)
    head = F.concat(F.lit("<|"), F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("|"), F.lit("&bar;")), F.lit("|>"))
    turns = (
        ranked.select("conv_id", "leaf", "branch_rank", F.posexplode("path").alias("at", "node"))
        .join(messages, ["conv_id", "node"])
        .select("conv_id", "leaf", "branch_rank", "at", "role", head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit("<|end|>")))
    )
    before = Window.partitionBy("conv_id", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head") + 1
    placed = turns.withColumn("span", F.when(F.col("role") == "assistant", F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))))
    whole = placed.groupBy("conv_id", "leaf", "branch_rank").agg(F.sort_array(F.collect_list(F.struct("at", "turn", "span"))).alias("t"))
    return whole.select("conv_id", "leaf", "branch_rank", F.array_join("t.turn", "").alias("formatted"), F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, in order."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>", 1)
        return F.struct(
            unescaped(F.substr(head, F.lit(3))).alias("role"),
            unescaped(F.substr(part, F.length(head) + 3)).alias("text"),
        )

    return F.transform(parts, turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, end to end."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turn-by-turn logs and describe, for each, what reading the result back gives."""
    read = format_branches(linear_replies(turns)).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
