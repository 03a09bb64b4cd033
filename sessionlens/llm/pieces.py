"""SentencePiece BPE encoding and decoding as a streaming Viterbi search.

At every character the search keeps the last piece of the best segmentation
that ends there.  For a BPE vocabulary a segmentation is the model's own
exactly when merging each neighbouring pair of pieces by itself gives back
that pair, so the step from one position to the next needs only the piece
before.  No piece is longer than the longest of the vocabulary, which bounds
the window; as soon as the paths of all positions in the window meet, the ids
up to that boundary are final and their states are dropped.

Ids equal those of the SentencePiece library.  The one exception is the block
character U+2581, which the library turns into a blank: here its bytes are
encoded, so that decoding returns every text exactly.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks

SPACE = "▁"
#: Lengths that any characters may end.
_SHORT = (2, 1)
#: Pieces never join a blank to what stands before it, so a text falls apart into these runs.
_RUN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


_NEVER = float("-inf")
#: Runs of at most so many characters are remembered.
_SHORT_RUN = 64


def _path(last: list[str], at: int) -> list[str]:
    """The pieces of the best segmentation that ends at ``at``."""
    path = []
    while at > 0:
        path.append(last[at])
        at -= len(last[at])
    return path[::-1]


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback: ids, merge scores, and each id's bytes.

    Pieces are spelled with plain blanks: strings without the block character take less memory and time.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    first_byte: int
    spelled: list[bytes]

    @staticmethod
    def load(path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        scores, ids, spelled = {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                spelled.append(piece.encode())
                scores[piece], ids[piece] = model.get_score(i), i
        return PieceModel(scores, ids, model.piece_to_id("<0x00>"), spelled)


class Encoder:
    """Encodes texts with a :class:`PieceModel`; remembers the runs and pairs it has met, up to a fixed number.

    Both are short, so that the default number takes about 130 MB of a worker.
    """

    def __init__(self, model: PieceModel, remembered: int = 400_000, commit_after: int = 64):
        self.model = model
        self.longest = max(map(len, model.ids), default=1)
        #: The lengths of the pieces that can end in three given characters, longest first.
        self.endings: dict[str, tuple[int, ...]] = {}
        for size in sorted({len(p) for p in model.ids if len(p) > 2}):
            for end in {p[-3:] for p in model.ids if len(p) == size}:
                self.endings[end] = (size, *self.endings.get(end, _SHORT))
        self.remembered = remembered
        self.commit_after = commit_after
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: By both pieces with a null character between them, which no piece of the vocabulary contains.
        self.pairs: dict[str, bool] = {}

    def _stable(self, left: str, right: str) -> bool:
        """Whether merging the characters of the two pieces gives back the two pieces."""
        known = self.pairs.get(f"{left}\0{right}")
        if known is None:
            parts, edge, score = [*left, *right], len(left), self.model.scores.get
            joined = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            # The best merge comes first, the leftmost of equals; one across the edge undoes the pair.
            while joined and (best := max(joined)) > _NEVER and (at := joined.index(best)) != edge - 1:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                edge -= at < edge
                del joined[at]
                if at:
                    joined[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
                if at < len(joined):
                    joined[at] = score(parts[at] + parts[at + 1], _NEVER)
            if len(self.pairs) >= self.remembered:
                self.pairs.clear()
            known = self.pairs[f"{left}\0{right}"] = parts == [left, right] and joined == [_NEVER]
        return known

    def _search(self, run: str, last: list[str], done: int, until: int) -> None:
        """Add to ``last``, the last pieces of the best segmentations from ``done`` on, up to the end ``until``."""
        ids, endings, pairs = self.model.ids, self.endings, self.pairs
        # Blanks stand only at the beginning of a run.
        if run[:1] == SPACE:
            run = run.replace(SPACE, " ")
        for end in range(done + len(last), until + 1):
            for size in endings.get(run[max(end - 3, 0) : end], _SHORT):
                begin = end - size - done
                if begin < 0:
                    continue
                piece = run[end - size : end]
                if size == 1 or piece in ids:
                    before = last[begin]
                    known = pairs.get(f"{before}\0{piece}") if before else True
                    if known or known is None and self._stable(before, piece):
                        break
            last.append(piece)

    def segments(self, run: str) -> Iterator[str]:
        """The pieces of a run of characters, each given out as soon as it is final."""
        run, last, done, ahead = run.replace(SPACE, " "), [""], 0, self.commit_after
        while done < len(run):
            end = min(done + ahead + self.longest, len(run))
            self._search(run, last, done, end)
            live = {end - done} if end == len(run) else set(range(len(last) - self.longest, len(last)))
            while len(live) > 1:
                far = max(live)
                live.remove(far)
                live.add(far - len(last[far]))
            meet = live.pop()
            yield from _path(last, meet)
            # Paths that have not met yet are followed further ahead.
            last, done, ahead = last[meet:], done + meet, self.commit_after if meet else 2 * ahead

    def _ids(self, pieces: list[str]) -> bytes:
        ids, out = self.model.ids, []
        if all(map(ids.__contains__, pieces)):
            return array("i", map(ids.__getitem__, pieces)).tobytes()
        for piece in pieces:
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.model.first_byte + b for b in piece.replace(" ", SPACE).encode()]
        return array("i", out).tobytes()

    def _learn(self, runs: set[str]) -> None:
        """Remember the ids of short runs: in sorted order, each search goes on where the run leaves the one before.

        Once half of those remembered are new, the others are forgotten unless they were used meanwhile.
        """
        unseen = runs - self.runs.keys()
        if len(self.runs) + len(unseen) > self.remembered // 2:
            self.older, self.runs, unseen = self.runs, {}, runs
        again = unseen & self.older.keys()
        self.runs.update(zip(again, map(self.older.pop, again)))
        before, last = "", [""]
        for run in sorted(unseen - again):
            same = 0
            for a, b in zip(before, run):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            self._search(run, last, 0, len(run))
            self.runs[run] = self._ids(_path(last, len(run)))
            before = run

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers end to end."""
        literal = array("i", [self.model.first_byte + b for b in SPACE.encode()]).tobytes()
        parts = [[_RUN.findall((SPACE if not k else "") + part.replace(" ", SPACE)) for k, part in enumerate(t.split(SPACE))] if t else [] for t in texts]
        every = {run for text in parts for part in text for run in part}
        long = {run for run in every if len(run) > _SHORT_RUN}
        self._learn(every - long)
        for run in long:
            self.runs[run] = self._ids(list(self.segments(run)))
        found = [literal.join([b"".join(map(self.runs.__getitem__, part)) for part in text]) for text in parts]
        for run in long:
            del self.runs[run]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts before it."""
        raw = b"".join(map(self.model.spelled.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode(errors="replace")


#: The encoder of the worker process, kept between tasks for what it remembers.
_encoders: dict[int, Encoder] = {}


def _encoder(model: PieceModel) -> Encoder:
    key = hash((len(model.ids), *model.spelled[::97]))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(model)
    return _encoders[key]


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, ids, n_ids, restored`` for every row: the ids and whether decoding them gives back the text.

    NULL and empty texts have no ids.  Rows are independent, so repeated rows
    give repeated results.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = _encoder(shipped.value)
        for batch in chunks(batches, most=2_000_000):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            packed = encoder.encode(texts)
            ids = [np.frombuffer(p, dtype=np.int32) for p in packed]
            restored = [encoder.decode(i) == t for i, t in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(np.diff(ends)), pa.array(restored, pa.bool_())],
                ["doc_id", "ids", "n_ids", "restored"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, restored boolean")
