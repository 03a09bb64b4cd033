"""Packed ``key=value`` records, the text format of exported session profiles.

A record is entries joined by ``|``; an entry is ``key=value``.  Reading is
forgiving: the value of a key comes from the first entry that, after its
trailing ``=`` signs are dropped, is exactly ``key=value`` with a non-empty
value holding no ``=``.  So ``a=1|a=2`` gives 1, ``a=|a=2`` gives 2, ``a=1=``
gives 1, and ``a=1=2`` or ``ba=1`` give nothing.  The text ``null`` is NULL.

All functions here are column expressions (``split``, ``filter``,
``transform``, ``regexp_extract``), so they run inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entries(record: Column | str) -> Column:
    """The ``|``-separated entries of a record."""
    return F.split(_col(record), r"\|")


def field(record: Column | str, key: str) -> Column:
    """The value of ``key`` in a packed record, or NULL."""
    pattern = f"^{re.escape(key)}=([^=]+)=*$"
    first = F.get(F.filter(entries(record), lambda e: e.rlike(pattern)), 0)
    value = F.regexp_extract(first, pattern, 1)
    return F.nullif(value, F.lit("null"))


def trim_one_comma(text: Column) -> Column:
    """Drop at most one comma at each end."""
    return F.regexp_replace(text, "^,|,$", "")


def text_list(text: Column) -> Column:
    """A comma list as ``array<string>``, pieces verbatim after one outer comma is dropped."""
    return F.split(trim_one_comma(text), ",")


def integer(text: Column, dtype: str = "bigint") -> Column:
    """Decimal integer text as a number; anything else (``12s``) is NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))


def integer_list(text: Column) -> Column:
    """A comma list of integers; pieces that are not integers are dropped."""
    numbers = F.transform(text_list(text), lambda p: integer(p))
    return F.filter(numbers, lambda n: n.isNotNull())


def pack(pairs: list[tuple[str, Column]]) -> Column:
    """Join ``key=value`` entries with ``|``; entries whose value is NULL are left out."""
    return F.concat_ws("|", *[F.concat(F.lit(f"{k}="), v) for k, v in pairs])


def list_value(values: Column) -> Column:
    """A list as comma-joined text; NULL for a NULL or empty list."""
    return F.when(F.size(values) > 0, F.array_join(values.cast("array<string>"), ","))


def set_field(record: Column | str, key: str, value: str) -> Column:
    """Replace the first entry whose text before its first ``=`` is ``key``.

    Later entries with that key stay, a missing key is never added, all
    entries are rejoined with ``|``, and a NULL record stays NULL.
    """
    parts = entries(record)
    hits = F.transform(parts, lambda e: e.startswith(F.lit(f"{key}=")))
    first = F.array_position(hits, F.lit(True))
    replaced = F.transform(
        parts, lambda e, i: F.when(i + 1 == first, F.lit(f"{key}={value}")).otherwise(e)
    )
    return F.when(_col(record).isNotNull(), F.array_join(replaced, "|"))
