"""Token counts of whole texts by a byte-level BPE tokenizer compiled to a finite-state machine.

Byte-level BPE first cuts a text into words and then merges bytes inside each
word.  The cuts follow from the characters around them.  Inside a word the
merges are compiled to a deterministic transducer: a state holds what the
bytes read so far mean for any token that may still grow, and each transition
carries by how much the number of tokens changes.  States are compiled when a
text first needs them and kept for the next texts, up to a fixed number.

Texts are run as blocks of equal length, all blocks at once.  Each block is
first mapped from the state at the beginning of a word.  The maps are then
composed: a block entered in another state is run again only until it meets
the path already known, which it does at its next word at the latest.
"""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks, text_bytes

OTHER, LETTER, NUMBER, WHITE = range(4)
#: Unicode's white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stand alone after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
BLOCK = 256
#: Texts are run in slices of about so many bytes.
SLICE = 2_000_000
_NEVER = 1 << 30
_APOSTROPHE, _SPACE = ord("'"), 32


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(chr(c) for c in range(0x110000))
    for kind, runs in ((LETTER, regex.finditer(r"\p{L}+", every)), (NUMBER, regex.finditer(r"\p{N}+", every))):
        for run in runs:
            kinds[run.start() : run.end()] = kind
    kinds[WHITE_SPACE] = WHITE
    return kinds


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token numbers, the rank and result of each merge, and whole-text tokens."""

    tokens: dict[bytes, int]
    merges: dict[tuple[int, int], int]
    #: Per token: the two tokens it is merged from and the rank of that merge; -1 for single bytes.
    parts: list[tuple[int, int, int]]
    special: list[bytes]
    kinds: np.ndarray

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a tokenizer's JSON file; one that works otherwise than described above raises ``ValueError``."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, cut = config["model"], config["pre_tokenizer"] or {}
        unusual = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")]
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or config["normalizer"] or any(unusual):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        added = config["added_tokens"]
        if any(a["single_word"] or a["lstrip"] or a["rstrip"] or re.search(r"\s", a["content"]) for a in added):
            raise ValueError(f"special tokens with white space or conditions are not supported: {path}")

        letters = byte_letters()
        spelled = {t: bytes(letters[c] for c in t) for t in model["vocab"] if all(c in letters for c in t)}
        tokens = {b: k for k, b in enumerate(spelled.values())}
        parts, merges = [(-1, -1, -1)] * len(tokens), {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, whole = (tokens[spelled[t]] for t in (a, b, a + b))
            merges[left, right] = rank
            if parts[whole][2] < 0:
                parts[whole] = (left, right, rank)
        return Vocabulary(tokens, merges, parts, [a["content"].encode() for a in added], character_kinds())


class Transducer:
    """The machine inside words: ``step`` follows one byte from each of many states."""

    def __init__(self, vocabulary: Vocabulary, most_states: int = 250_000):
        self.vocabulary = vocabulary
        self.most_states = most_states
        self.growing = {t[:k] for t in vocabulary.tokens for k in range(1, len(t))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states; state 0 is the beginning of a word."""
        self.states = [self._pack(b"", [(-1, 0)])]
        self.numbers = {self.states[0]: 0}
        # Transitions by state * 256 + byte, in a table with linear probing.
        self.bits = 16
        # The value is the state after times 65,536 plus the change plus 32,768.
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.int64)
        self.filled = 0

    @staticmethod
    def _pack(window: bytes, cells: list[tuple[int, int] | None]) -> bytes:
        flat = array("i", [x for cell in cells for x in (cell or (-2, 0))])
        return len(window).to_bytes(2, "little") + window + flat.tobytes()

    @staticmethod
    def _unpack(state: bytes) -> tuple[bytes, list[tuple[int, int] | None]]:
        size = int.from_bytes(state[:2], "little")
        flat = array("i", state[2 + size :])
        return state[2 : 2 + size], [(a, n) if a > -2 else None for a, n in zip(flat[::2], flat[1::2])]

    def _stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are: no merge across the edge comes before those inside them."""
        known = self.pairs.get((left, right))
        if known is None:
            merges, parts = self.vocabulary.merges, self.vocabulary.parts
            known, x, x_until = True, left, _NEVER
            while known and x >= 0:
                y, y_until = right, _NEVER
                while y >= 0:
                    # Of equal merges the leftmost comes first.
                    rank = merges.get((x, y), _NEVER)
                    if rank < x_until and rank <= y_until and rank < _NEVER:
                        known = False
                        break
                    y, _, y_until = parts[y]
                _, x, x_until = parts[x]
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after a byte, and by how much the number of tokens changes.

        A state's cells stand for the places from which a token may still grow
        over the end: the last token before each place, and how many tokens
        more or less there are up to it than up to the end.
        """
        window, cells = self._unpack(self.states[state])
        window += bytes([byte])
        tokens = self.vocabulary.tokens
        for at, cell in enumerate(cells):
            last = tokens.get(window[at:]) if cell else None
            if last is not None and (cell[0] < 0 or self._stable(cell[0], last)):
                change = cell[1] + 1
                break
        cells = [(cell[0], cell[1] - change) if cell and window[at:] in self.growing else None for at, cell in enumerate(cells)]
        cells.append((last, 0))
        first = next(k for k, cell in enumerate(cells) if cell)
        packed = self._pack(window[first:], cells[first:])
        number = self.numbers.setdefault(packed, len(self.states))
        if number == len(self.states):
            self.states.append(packed)
        return number, change

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.filled += len(keys)
        if 2 * self.filled > len(self.keys):
            old = self.keys >= 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            while 4 * self.filled > 1 << self.bits:
                self.bits += 1
            self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            # Of several keys for one free slot the last one written has it.
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = (x[~placed] for x in (keys, values, slots))
            slots = (slots + 1) & (len(self.keys) - 1)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and the places of those not compiled yet."""
        slots = self._slots(keys)
        other = np.flatnonzero(self.keys[slots] != keys)
        missing = [other[:0]]
        while len(other):
            free = self.keys[slots[other]] < 0
            missing.append(other[free])
            other = other[~free]
            slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
            other = other[self.keys[slots[other]] != keys[other]]
        return self.values[slots], np.concatenate(missing)

    def step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one byte each, and the changes in the number of tokens."""
        keys = states.astype(np.int64) * 256 + read
        values, missing = self._find(keys)
        if len(missing):
            new = np.unique(keys[missing])
            made = np.array([self._compile(k >> 8, k & 255) for k in new.tolist()])
            self._insert(new, (made[:, 0] << 16) + made[:, 1] + 32768)
            values, _ = self._find(keys)
        return (values >> 16).astype(np.int32), ((values & 65535) - 32768).astype(np.int16)

    def changes(self, raw: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """How each byte changes the number of tokens; words begin where ``begins`` is set."""
        if len(self.states) > self.most_states:
            self.reset()
        lanes = -(-len(raw) // BLOCK)
        room = np.zeros((2, lanes * BLOCK), np.uint8)
        room[0, : len(raw)], room[1, : len(raw)] = raw, begins
        read, fresh = (np.ascontiguousarray(x.reshape(lanes, BLOCK).T) for x in room)
        fresh = fresh.astype(bool)
        path, change = np.zeros((BLOCK, lanes), np.int32), np.zeros((BLOCK, lanes), np.int16)
        state = np.zeros(lanes, np.int32)
        for k in range(BLOCK):
            state, change[k] = self.step(np.where(fresh[k], 0, state), read[k])
            path[k] = state

        # Compose the blocks: each is entered in the state in which the one before ends.
        assumed = np.zeros(lanes, np.int32)
        while True:
            entered = np.concatenate([[0], path[-1, :-1]]).astype(np.int32)
            open_lanes = np.flatnonzero((entered != assumed) & ~fresh[0])
            if not len(open_lanes):
                break
            assumed[open_lanes] = state = entered[open_lanes]
            for k in range(BLOCK):
                going = ~fresh[k, open_lanes]
                open_lanes, state = open_lanes[going], state[going]
                if not len(open_lanes):
                    break
                state, change[k, open_lanes] = self.step(state, read[k, open_lanes])
                going = path[k, open_lanes] != state
                path[k, open_lanes] = state
                open_lanes, state = open_lanes[going], state[going]
        return change.T.reshape(-1)[: len(raw)]


def word_begins(raw: np.ndarray, text_begins: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """At which bytes a word begins.

    A word is a run of letters, of numbers or of other signs, with one space
    before it if there is one; an ending such as 's; or white space.  The last
    white space before a word stands apart from a longer run.
    """
    heads = np.flatnonzero((raw & 0xC0) != 0x80)
    more = np.concatenate([raw, np.zeros(3, np.uint8)]).astype(np.int32)
    b0, b1, b2, b3 = (more[heads + k] for k in range(4))
    low = [b & 0x3F for b in (b1, b2, b3)]
    code = np.select(
        [b0 < 0x80, b0 < 0xE0, b0 < 0xF0],
        [b0, (b0 & 0x1F) << 6 | low[0], (b0 & 0x0F) << 12 | low[0] << 6 | low[1]],
        (b0 & 0x07) << 18 | low[0] << 12 | low[1] << 6 | low[2],
    )
    kind = kinds[code]
    n = len(heads)
    first = np.zeros(n + 4, dtype=bool)
    first[np.searchsorted(heads, text_begins)] = True
    first[n:] = True
    before, code_before = np.concatenate([[OTHER], kind[:-1]]), np.concatenate([[0], code[:-1]])
    word_follows = np.concatenate([kind[1:] != WHITE, [False]]) & ~first[1 : n + 1]
    white, white_before = kind == WHITE, before == WHITE
    begins = np.where(white, ~white_before | word_follows, np.where(white_before, code_before != _SPACE, kind != before)) | first[:n]

    coming = np.concatenate([code, np.zeros(3, code.dtype)])
    begins = np.concatenate([begins, np.zeros(4, dtype=bool)])
    marks = np.flatnonzero(begins[:n] & (code == _APOSTROPHE))
    for ending in ENDINGS:
        size = len(ending)
        fits = np.ones(len(marks), dtype=bool)
        for k, letter in enumerate(ending, 1):
            fits &= (coming[marks + k] == ord(letter)) & ~first[marks + k]
        for k in range(1, size + 1):
            begins[marks[fits] + k] = False
        begins[marks[fits] + size + 1] = True
    out = np.zeros(len(raw), dtype=bool)
    out[heads[begins[:n]]] = True
    return out


def _slices(raw: np.ndarray, most: int) -> list[int]:
    """Where to cut bytes into slices of about ``most``: between a printing ASCII character and a space, where a word ends for sure."""
    cuts, ascii_white = [0], [9, 10, 11, 12, 13, 32]
    while len(raw) - cuts[-1] > most:
        at = cuts[-1] + most
        while at < len(raw):
            near = raw[at - 1 : at + 4096]
            found = np.flatnonzero(np.isin(near[1:], ascii_white) & (near[:-1] > 32) & (near[:-1] < 127))
            if len(found):
                break
            at += 4096
        else:
            break
        cuts.append(at + int(found[0]))
    return [*cuts, len(raw)]


def count_tokens(machine: Transducer, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of tokens of each text; ``raw`` holds the texts end to end, text ``k`` from ``offsets[k]`` on."""
    special = re.compile(b"|".join(map(re.escape, sorted(machine.vocabulary.special, key=len, reverse=True))) or b"(?!)")
    sums = np.zeros(len(raw) + 1, np.int64)
    cuts = _slices(raw, SLICE)
    for a, b in zip(cuts, cuts[1:]):
        part = raw[a:b]
        inside = offsets[(offsets >= a) & (offsets < b)] - a
        whole = []
        for found in special.finditer(part.tobytes()):
            # Two texts may only look like a special token where they meet.
            if not np.any((inside > found.start()) & (inside < found.end())):
                whole.append(found.span())
        text_begins = np.unique(np.concatenate([[0], inside, *whole]).astype(np.int64))
        change = machine.changes(part, word_begins(part, text_begins[text_begins < len(part)], machine.vocabulary.kinds)) if len(part) else np.zeros(0, np.int16)
        for start, end in whole:
            change[start:end] = 0
            change[start] = 1
        sums[a + 1 : b + 1] = sums[a] + np.cumsum(change, dtype=np.int64)
    return sums[offsets[1:]] - sums[offsets[:-1]]


#: The machine of the worker process, kept between tasks for the states it has compiled.
_machines: dict[int, Transducer] = {}


def _machine(vocabulary: Vocabulary) -> Transducer:
    key = hash((len(vocabulary.merges), *vocabulary.special, *list(vocabulary.tokens)[::97]))
    if key not in _machines:
        _machines.clear()
        _machines[key] = Transducer(vocabulary)
    return _machines[key]


def count_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``; its other columns play no part.

    NULL and empty texts have no tokens.  Rows are independent, so repeated
    rows give repeated results.  A special token's own text counts as that token.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        machine = _machine(shipped.value)
        for batch in chunks(batches, most=SLICE):
            raw, offsets = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(count_tokens(machine, raw, offsets))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
