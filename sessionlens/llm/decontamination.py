"""Benchmark items inside training texts: shared word sequences find them, local alignment judges them.

The three-word sequences of an item are its seeds, however common they are in
the corpus: copies of an item make its own sequences common.  Where two seeds
of an item stand in a text about as far apart as in the item, the passage
around them is aligned with the item word by word (Smith-Waterman), which also
finds edited and reworded copies.

Items with fewer than three words have no seeds and are never found.  Texts or
items that are NULL or empty match nothing.  Rows that repeat an item id are
separate texts of one item; every row of ``docs`` is a document of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks, hashed_words
from sessionlens.llm.shared import bit_set, in_bit_set, row_key
from sessionlens.sources.sinks import stored

SEED_WORDS = 3
BITS = 26
MATCH, MISMATCH, GAP = 2, -1, 1


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and where in ``passage`` it ends."""
    slope = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # A gap in the item costs the same for each word, so a running maximum settles the whole row.
        row = np.maximum.accumulate(new + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _sequences(table: DataFrame, ids: list[str], wanted: np.ndarray | None = None) -> DataFrame:
    """``seed, at, n_words`` and the id columns for the three-word sequences of each text, or those in a bit set."""
    shipped = None if wanted is None else table.sparkSession.sparkContext.broadcast(wanted)

    def find(batches):
        for batch in chunks(batches):
            w = hashed_words(batch.column("text"))
            seeds, keep = w.sequences(SEED_WORDS)
            if shipped is not None:
                keep &= in_bit_set(shipped.value, seeds)
            n = np.diff(w.texts)
            row = np.repeat(np.arange(len(n)), n)[keep]
            at = (np.arange(len(seeds)) - np.repeat(w.texts[:-1], n))[keep]
            own = [batch.column(c).take(pa.array(row)) for c in ids]
            yield pa.RecordBatch.from_arrays([*own, pa.array(seeds[keep].view(np.int64)), pa.array(at), pa.array(n[row])], [*ids, "seed", "at", "n_words"])

    kinds = ", ".join(f"{c} long" for c in [*ids, "seed", "at", "n_words"])
    return table.select(*ids, "text").mapInArrow(find, kinds)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for every item found in a document.

    ``score`` is 1 for a whole copy; items that reach ``least`` count as found.
    The words are counted from 0, and name the best copy of the item.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.monotonically_increasing_id().alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = stored(items, "benchmark-items")
    texts = docs.select(*row_key(), F.coalesce("text", F.lit("")).alias("text"))
    of_items = stored(_sequences(items, ["item"]), "item-sequences")
    hits = stored(_sequences(texts, ["doc", "body"], bit_set(of_items, "seed", BITS)).drop("n_words"), "sequence-hits")

    seeds = of_items.select("item", "seed", F.col("at").alias("item_at"), "n_words")

    # Seeds of one copy lie within one item's length of each other's place; overlapping strips catch them together.
    strip = F.floor((F.col("at") - F.col("item_at")) / F.col("n_words"))
    near = hits.join(seeds, "seed").select("doc", "body", "item", "n_words", "seed", F.explode(F.array(strip, strip + 1)).alias("strip"))
    places = near.groupBy("doc", "body", "item", "n_words", "strip").agg((F.min("seed") < F.max("seed")).alias("several")).filter(F.col("several") | (F.col("n_words") <= 2 * SEED_WORDS))
    around = places.join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")
    around = around.groupBy("doc", "body").agg(F.collect_list(F.struct("item_id", "item_text", "n_words", "strip")).alias("places"))
    around = stored(around, "candidate-passages")

    keyed = F.xxhash64("doc", "body")
    marked = docs.sparkSession.sparkContext.broadcast(bit_set(around.select(keyed.alias("row")), "row", BITS))

    def with_candidates(batches):
        for batch in batches:
            yield batch.filter(pa.array(in_bit_set(marked.value, batch.column("row").to_numpy())))

    some = docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", keyed)
    # Stored, so that no task runs both functions: each would keep a Python process of its own, and its memory, on every core.
    some = stored(some.mapInArrow(with_candidates, "doc long, body long, doc_id long, text string, row long"), "candidate-texts")
    marked.destroy()

    def judge(batches):
        for batch in chunks(batches):
            w = hashed_words(batch.column("text"))
            found = []
            for i, places in enumerate(batch.column("places").to_pylist()):
                words = w.hashes[w.texts[i] : w.texts[i + 1]]
                item_words = hashed_words(pa.array([p["item_text"] for p in places]))
                best: dict[int, tuple] = {}
                for k, place in enumerate(places):
                    item, n = item_words.hashes[item_words.texts[k] : item_words.texts[k + 1]], place["n_words"]
                    # The strip before this one counts too, and an edited copy may run a little longer.
                    begin = max(0, (place["strip"] - 1) * n - n // 4)
                    passage = words[begin : (place["strip"] + 2) * n + n // 4]
                    score, end = align(item, passage)
                    if score >= least * MATCH * n and score / n > best.get(place["item_id"], (0,))[0]:
                        back = align(item[::-1], passage[:end][::-1])[1]
                        best[place["item_id"]] = (score / n, begin + end - back, begin + end - 1)
                found += [(batch.column("doc_id")[i].as_py(), item, score / MATCH, a, b) for item, (score, a, b) in best.items()]
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "score", "first_word", "last_word"])

    return some.join(around, ["doc", "body"]).select("doc_id", "text", "places").mapInArrow(judge, "doc_id long, item_id long, score double, first_word long, last_word long")
