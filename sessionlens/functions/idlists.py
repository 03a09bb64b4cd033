"""Comma-joined id lists, such as ``order_category_ids``.

The log writes lists with ``,`` or ``, `` separators, sometimes with a
trailing comma, repeated ids or leading zeros.  A list is read by splitting on
commas, trimming spaces from each piece and reading the piece as a decimal
integer, so ``07`` is 7.  Empty or unreadable pieces are dropped; order and
repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_pieces(c: Column | str) -> Column:
    """The readable ids of a list as ``array<bigint>``; NULL text gives NULL."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    readable = F.filter(pieces, lambda p: p.rlike(_INTEGER_TEXT))
    ids = F.transform(readable, lambda p: p.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def id_list(c: Column | str) -> Column:
    """As :func:`id_pieces`, but NULL or empty text gives NULL."""
    text = _col(c)
    return F.when(F.nullif(text, F.lit("")).isNotNull(), id_pieces(text))
