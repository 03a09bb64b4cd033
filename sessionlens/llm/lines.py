"""Removal of lines that many documents share, by per-document keep bitmaps.

Only 16-byte hashes of lines travel through the shuffle.  They are laid out in
ranges of hash and slice, sorted by document and position inside each, so a
line that a third of all documents hold is spread over many tasks and each
task streams over its part.  What comes back to the documents is a compressed
bitmap, not text.

Every row counts as a document of its own.  NULL text is one empty line; blank
lines are never removed; rows without an id keep their NULL id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.shared import BLANKS, let, lower_ascii, row_key
from sessionlens.sources.sinks import stored

#: Parts into which the occurrences of one line are dealt.
SLICES = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_occurrences(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: its hash, document and position, and whether it is new to that document.

    Lines are compared without ASCII blanks at either end and without regard
    to the case of A-Z.
    """
    keys = F.posexplode(F.transform(_lines(F.col("text")), lambda line: F.btrim(lower_ascii(line), F.lit(BLANKS))))
    found = docs.select(*row_key(), keys.alias("position", "key")).filter("key <> ''")
    hashed = found.select(
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit("line"), "key").alias("hash2"),
        F.pmod(F.xxhash64("doc", "body"), F.lit(SLICES)).alias("slice"),
        "doc",
        "body",
        "position",
    )
    in_order = Window.partitionBy("hash", "hash2", "slice").orderBy("doc", "body", "position")
    before = F.lag(F.struct("doc", "body")).over(in_order)
    return hashed.repartitionByRange("hash", "hash2", "slice").withColumn(
        "new_here", F.when(before == F.struct("doc", "body"), 0).otherwise(1)
    )


def drop_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines each document loses, as the 64-line words of a bitmap that have a bit set.

    A line found in ``min_docs`` documents or more is lost everywhere, or with
    ``keep_first`` everywhere but at its first occurrence by document id and
    position.  Documents that keep all their lines have no row.
    """
    lines = stored(line_occurrences(docs), "lines")
    shared = (
        lines.groupBy("hash", "hash2")
        .agg(F.sum("new_here").alias("n_docs"), F.min(F.struct("doc", "body", "position")).alias("first"))
        .filter(F.col("n_docs") >= min_docs)
        .select("hash", "hash2", "first")
    )
    lost = lines.join(stored(shared, "shared-lines"), ["hash", "hash2"])
    if keep_first:
        lost = lost.filter(F.struct("doc", "body", "position") != F.col("first"))
    words = (
        lost.select("doc", "body", F.expr("position div 64").alias("word"), F.expr("shiftleft(1L, position % 64)").alias("bit"))
        .groupBy("doc", "body", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    return words.groupBy("doc", "body").agg(F.collect_list(F.struct("word", "bits")).alias("dropped"))


def without_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_lines``, ``n_dropped`` and its remaining ``kept_text``."""
    rows = docs.select(*row_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    marked = rows.join(drop_bitmaps(docs, min_docs, keep_first), ["doc", "body"], "left")
    text = F.col("row.text")

    def remaining(lines: Column) -> Column:
        sparse = F.map_from_entries("dropped")
        dense = F.transform(F.sequence(F.lit(0), F.expr("(n_lines - 1) div 64").cast("int")), lambda w: F.coalesce(F.try_element_at(sparse, w.cast("long")), F.lit(0).cast("long")))
        return let(dense, lambda bits: F.array_join(F.filter(lines, lambda _, i: F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 0), "\n"))

    counted = marked.withColumn("n_lines", (F.length(F.coalesce(text, F.lit(""))) - F.length(F.translate(F.coalesce(text, F.lit("")), "\n", "")) + 1).cast("long"))
    return counted.select(
        "row",
        "n_lines",
        F.coalesce(F.aggregate("dropped", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w["bits"])), F.lit(0).cast("long")).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(let(_lines(text), remaining)).alias("kept_text"),
    )
