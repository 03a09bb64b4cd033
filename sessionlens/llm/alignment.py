"""Aligns the tokens of two tokenizers on the same text by the bytes where both end a token.

Each tokenizer gives, per text, a dictionary from the byte offsets where its
tokens end to the tokens' places.  The offsets that both know, in order, cut
the two id lists into groups that cover the same bytes, and in each group the
two last tokens end together: they are linked.

Of two linked tokens one is the end of the other, because both spell the bytes
before the same offset.  The id pairs that can ever be linked are thus known
from the vocabularies alone, whatever the corpus.  They are numbered, links are
stored as these numbers, and corpus-wide counts fit in one small table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks
from sessionlens.llm.token_counts import byte_letters
from sessionlens.sources.sinks import stored

#: How a byte-level tokenizer cuts texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Latin and the basic Chinese characters, which every version of Unicode sorts alike into letters and others.
_SETTLED = re.compile("[\0-\u024F\u2010-\u2027\u3001-\u3003\u4E00-\u9FA5\uFF01-\uFF0F]*")


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer as its file's content, and the bytes each id spells; special ids spell nothing.

    Both kinds read a text behind one space: byte-level tokenizers are given
    it, SentencePiece models put it there themselves.
    """

    content: str | bytes
    spelled: list[bytes]

    @staticmethod
    def byte_level(path: str) -> Tokenizer:
        """A byte-level tokenizer for the library ``tokenizers``, from its JSON file."""
        import tokenizers

        with open(path, encoding="utf-8") as file:
            content = file.read()
        library, letters = tokenizers.Tokenizer.from_str(content), byte_letters()
        special = library.get_added_tokens_decoder()
        size = 1 + max(library.get_vocab(with_added_tokens=True).values())
        return Tokenizer(content, [b"" if i in special else bytes(letters[c] for c in library.id_to_token(i) or "") for i in range(size)])

    @staticmethod
    def sentence_piece(path: str) -> Tokenizer:
        """A SentencePiece model from its file."""
        import sentencepiece

        with open(path, "rb") as file:
            content = file.read()
        library = sentencepiece.SentencePieceProcessor(model_proto=content)
        spelled = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                spelled.append(bytes([int(piece[3:5], 16)]))
            else:
                spelled.append(b"" if library.is_control(i) or library.is_unknown(i) else piece.replace("▁", " ").encode())
        return Tokenizer(content, spelled)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))

    def _ranked_encoder(self) -> Callable[[str], list[int]] | None:
        """The same tokenizer in the library ``tiktoken``, several times as fast.

        It merges by ids, so ids must follow the order of merges; None if they do not.
        """
        import tiktoken

        model = json.loads(self.content)["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != list(range(256, 256 + len(ids))):
            return None
        ranks = {spelled: i for i, spelled in enumerate(self.spelled) if spelled}
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """A function from texts to ids, without special tokens; their names inside texts are plain text."""
        if isinstance(self.content, str):
            import tokenizers

            # Spark runs a task on each core already.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            library = tokenizers.Tokenizer.from_str(self.content)
            library.no_truncation()
            library.no_padding()
            library.encode_special_tokens = True
            fast = self._ranked_encoder()

            def encode(texts: list[str]) -> list[list[int]]:
                if fast is None:
                    return [e.ids for e in library.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
                return [fast(" " + t) if t.isascii() or _SETTLED.fullmatch(t) else library.encode(" " + t, add_special_tokens=False).ids for t in texts]

            return encode
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        return lambda texts: model.encode(texts, num_threads=1)


def linkable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All id pairs, as ``a * len(b) + b`` in ascending order, of which one spells the end of the other."""
    ending = defaultdict(list)
    exact = defaultdict(list)
    for j, spelled in enumerate(b):
        if spelled:
            exact[spelled].append(j)
            for k in range(1, len(spelled)):
                ending[spelled[k:]].append(j)
    pairs = []
    for i, spelled in enumerate(a):
        found = ending.get(spelled, []) if spelled else []
        pairs += [i * len(b) + j for j in found]
        pairs += [i * len(b) + j for k in range(len(spelled)) for j in exact.get(spelled[k:], ())]
    return np.unique(np.array(pairs, dtype=np.int64))


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side each group ends after, given the offsets where the tokens of both end."""
    # Offsets are small numbers, so an array serves as the dictionary from offsets to places.
    places_a, places_b = np.zeros((2, 1 + max(ends_a[-1], ends_b[-1])), np.int64)
    places_a[ends_a], places_b[ends_b] = np.arange(1, len(ends_a) + 1), np.arange(1, len(ends_b) + 1)
    common = np.flatnonzero((places_a > 0) & (places_b > 0))
    return places_a[common], places_b[common]


def describe_groups(a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, np.ndarray], names: list[str]) -> str:
    """The groups as text: ids joined by commas, both sides by a bar, groups by semicolons.

    ``names[3 * i + k]`` is id ``i`` followed by the ``k``-th of these three signs.
    """
    last_a, last_b = groups
    begins_b = np.concatenate([[0], last_b[:-1]])
    out = np.zeros(len(a) + len(b), np.int64)
    # A group's ids of one side follow its ids of the other.
    sizes_a, sizes_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
    out[np.arange(len(a)) + np.repeat(begins_b, sizes_a)] = 3 * a
    out[np.arange(len(b)) + np.repeat(last_a, sizes_b)] = 3 * b
    out[last_a + begins_b - 1] += 1
    out[last_a + last_b - 1] += 2
    return "".join(map(names.__getitem__, out.tolist()))[:-1]


def align_documents(docs: DataFrame, first: Tokenizer, second: Tokenizer) -> DataFrame:
    """For every row of ``docs`` (``doc_id, text``) its groups and how common its links are in all of ``docs``.

    ``n_a, n_b`` count tokens, ``n_groups`` and ``n_links`` groups and links.  A
    link's count is how many links of the corpus have the same two ids:
    ``count_sum`` adds up the counts, and ``n_best`` counts the links of which no
    link with the same second id has a higher count.  ``groups_sha256`` is a
    digest of the groups' ids.

    NULL and empty texts have no tokens; neither has a text that one of the
    tokenizers changes, as its offsets would mean different bytes.  Rows are
    independent, so repeated rows count repeatedly; other columns play no part.
    """
    spark = docs.sparkSession
    width = len(second.spelled)
    known = linkable_pairs(first.spelled, second.spelled)
    shipped = spark.sparkContext.broadcast((first, second, known))

    def link(batches):
        first, second, known = shipped.value
        encode_a, encode_b = first.encoder(), second.encoder()
        sizes_a, sizes_b = (np.array(list(map(len, t.spelled))) for t in (first, second))
        names = [f"{i}{sign}" for i in range(max(len(sizes_a), len(sizes_b))) for sign in ",|;"]
        for batch in chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, a, b in zip(texts, encode_a(texts), encode_b(texts)):
                if not text or not first.spell(a) == b" " + text.encode() == second.spell(b):
                    rows.append((0, 0, "", np.zeros(0, np.int64)))
                    continue
                a, b = np.array(a), np.array(b)
                groups = align(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
                digest = hashlib.sha256(describe_groups(a, b, groups, names).encode()).hexdigest()
                rows.append((len(a), len(b), digest, a[groups[0] - 1] * width + b[groups[1] - 1]))
            n_a, n_b, digests, links = zip(*rows)
            ends = np.cumsum([0, *map(len, links)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.searchsorted(known, np.concatenate(links)), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(digests), listed], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, "doc_id long, n_a long, n_b long, groups_sha256 string, links array<int>")
    aligned = stored(aligned, "aligned-tokens")

    def tally(batches):
        n = np.zeros(len(shipped.value[2]), np.int64)
        for batch in batches:
            n += np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["pair", "n"])

    # At most one row per pair that the vocabularies allow.
    counted = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known), np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, known % width, counts)
    totals = spark.sparkContext.broadcast((counts, counts == highest[known % width]))

    def rate(batches):
        counts, best = totals.value
        for batch in batches:
            links = batch.column("links")
            ends = np.asarray(links.offsets)
            at = links.flatten().to_numpy()
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, counts)]
            n_links = pa.array(np.diff(ends).astype(np.int64))
            per_text = [pa.array(np.diff(s[ends - ends[0]])) for s in sums]
            columns = [batch.column(c) for c in ("doc_id", "n_a", "n_b")]
            yield pa.RecordBatch.from_arrays(
                [*columns, n_links, n_links, *per_text, batch.column("groups_sha256")], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            )

    return aligned.mapInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
