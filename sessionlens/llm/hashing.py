"""Words and word sequences of Arrow text batches as 64-bit hashes, computed on whole arrays.

Texts are handled half a megabyte at a time, so memory is bounded by the
longest single text rather than by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
_RATIO = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64 bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _RATIO), ("down", pow(_RATIO, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins (one more at the end); NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``most`` text bytes; a longer text stands alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_bytes(batch.column(column))[1])
        start = 0
        total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)


@dataclass
class Words:
    """All words of a run of texts: their hashes, where each text's words begin, and their byte ranges."""

    hashes: np.ndarray
    texts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``length`` words that begin at each word, and which lie inside one text."""
        n = len(self.hashes)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(length):
            out[: n - k] += self.hashes[k:] * np.uint64((_RATIO * (2 * k + 3)) % (1 << 64) | 1)
        inside = np.arange(n) + length <= np.repeat(self.texts[1:], np.diff(self.texts))
        return mix(out), inside


def hashed_words(column: pa.Array) -> Words:
    """Split texts at ASCII blanks, lower-case A-Z and hash each word."""
    raw, offsets = text_bytes(column)
    n = len(raw)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, raw, offsets)
    up, down = _power_tables(n + 1)
    solid = ~_BLANK[raw]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | cut[1:n]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | cut[1:n]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[raw]] * up[:n], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * down[begins]
    return Words(mix(hashes), np.searchsorted(begins, offsets), begins, ends, raw, offsets)


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from end-to-end values and where each list begins."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
