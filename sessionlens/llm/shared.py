"""Helpers that the text operators share: column expressions, stored tables and fixed-size bit sets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources.sinks import discard, stored

#: White space that separates words: the ASCII blanks only.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII blanks; none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def bits_for(n: int) -> int:
    """The ``bits`` of a bit set of ``n`` values that takes at most one in 32 others for members; 64 MB at most."""
    return min(max(15, (32 * n).bit_length()), 29)


def bit_set(values: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bit set of ``2**bits`` bits that marks the lowest bits of every value.

    The executors build it in pieces of 32,768 bits, so ``2**bits / 8`` bytes
    reach the driver, whatever the number of values.  Members are always
    found; other values are taken for members now and then, so it serves as a
    filter before an exact step.
    """
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    pieces = values.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(((1 << bits) // 32768, 4096), dtype=np.uint8)
    pieces = stored(pieces, "bit-set")
    for piece, found in pieces.toLocalIterator():
        out[piece - 1] = np.frombuffer(found, dtype=np.uint8)
    discard(pieces)
    return out.reshape(-1).view(np.uint64)


def in_bit_set(bit_words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values the bit set marks."""
    slot = values.view(np.uint64) & np.uint64(len(bit_words) * 64 - 1)
    return (bit_words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def row_key() -> list[Column]:
    """``doc`` and ``body`` name a row by its id and text, so rows that repeat an id stay apart; never NULL."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("body")]
