"""Near-duplicate documents by the Jaccard similarity of their word sequences, exact at every size.

A document stands for its set of five-word sequences (shingles).  Equal sets
form one class, so copies cost nothing further.  Classes that may be linked
are found in two ways, by the size of their sets:

* Small sets are taken apart into all subsets of the size that a linked pair
  must share.  Two sets that meet in such a subset are linked for certain.
* Large sets are entered in inverted lists under their rarest shingles, as
  many as it takes for linked sets to meet in at least one list.  Pairs from
  a list are then verified on their whole sets.

The size where one way takes over from the other is where the subsets would
cost more than reading the lists.

Only groups of linked documents are wanted, not all pairs in them.  So each
list is first compared with a few of its own members; large groups of copies
fall together after that, and only members that still lie in different groups
are compared pair by pair.

Every row is a document of its own.  A document without words is linked with
nothing; one with fewer than five words has one shingle, the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks, hashed_words, lists, mix
from sessionlens.llm.shared import bit_set, bits_for, in_bit_set, row_key
from sessionlens.operators.linking import components
from sessionlens.sources.sinks import discard, stored

WORDS = 5
#: Linked sets share at least this part of their union.
SHARE, OF = 3, 4
#: Lists longer than each of these make a shingle more common; sets are listed under their rarest ones.
COMMON = (4, 16, 64, 256, 2048, 16384)
#: Slots of the sketch that rules out most pairs before their whole sets are compared.
SLOTS = 2048


def overlap(a: int, b: int) -> int:
    """How many shingles two linked sets of these sizes share at least."""
    return -(-SHARE * (a + b) // (SHARE + OF))


def partner_sizes(n: int) -> range:
    """Sizes of sets that can be linked with a set of ``n`` shingles."""
    return range(-(-SHARE * n // OF), OF * n // SHARE + 1)


@dataclass
class Sets:
    """Sets of hashes end to end, and where each begins (one more at the end)."""

    values: np.ndarray
    begins: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[a:b] for a, b in zip(self.begins, self.begins[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.begins)

    def as_lists(self) -> pa.Array:
        return lists(self.values.view(np.int64), self.begins, pa.int64())


def _ends(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def shingle_sets(column: pa.Array) -> Sets:
    """The distinct shingle hashes of each text, sorted."""
    w = hashed_words(column)
    hashes, inside = w.sequences(WORDS)
    n_words = np.diff(w.texts)
    for i in np.flatnonzero((n_words > 0) & (n_words < WORDS)):
        whole = n_words[i : i + 1].astype(np.uint64)
        for h in w.hashes[w.texts[i] : w.texts[i + 1]]:
            whole = mix((whole ^ h) * np.uint64(0x9E3779B97F4A7C15))
        hashes[w.texts[i]], inside[w.texts[i]] = whole[0], True
    every = Sets(hashes[inside], _ends(inside)[w.texts])
    for s in every:
        s.sort()
    new = np.ones(len(every.values), dtype=bool)
    new[1:] = every.values[1:] != every.values[:-1]
    new[every.begins[:-1][every.sizes > 0]] = True
    return Sets(every.values[new], _ends(new)[every.begins])


def _class_ids(sets: Sets) -> np.ndarray:
    """One number for each set: equal for equal sets."""
    sums = np.zeros(len(sets.values) + 1, dtype=np.uint64)
    np.cumsum(mix(sets.values ^ np.uint64(0x5DEECE66D)), out=sums[1:])
    return mix(np.diff(sums[sets.begins]) + sets.sizes.astype(np.uint64)).view(np.int64)


def _probe_length(n: int) -> int:
    """How many of its first shingles a set is listed under, in any order that all sets share."""
    return n - -(-SHARE * n // OF) + 1


def _map_sets(docs: DataFrame, make, schema: str) -> DataFrame:
    """``make(ids, sets)`` gives the columns of ``schema`` for a run of documents."""
    names = schema.replace(",", "").split()[::2]

    def run(batches):
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(make(batch.column("doc_id"), shingle_sets(batch.column("text"))), names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_counts(docs: DataFrame) -> DataFrame:
    """``shingle, count``: in how many documents each shingle stands.

    Counts are added up within a run of texts, which thins out the common
    shingles.  Most others stand in one document only, so they are shuffled as
    they are: an aggregate before the shuffle would merge next to nothing.
    """
    def every(batches):
        for batch in chunks(batches):
            found, n = np.unique(shingle_sets(batch.column("text")).values, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    return docs.select("text").mapInArrow(every, "shingle long, n long").repartition("shingle").groupBy("shingle").agg(F.sum("n").alias("count"))


def _first_shingles(sets: Sets, common: list[np.ndarray], boundary: int) -> Sets:
    """The shingles each set is listed under: the least common first, then by hash.

    Sets that are linked only with sets of at most ``boundary`` shingles are not listed.
    """
    rank = np.zeros(len(sets.values), dtype=np.int64)
    at = np.arange(len(rank))
    for bits in common:
        at = at[in_bit_set(bits, sets.values[at])]
        rank[at] += 1
    owner = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    order = np.argsort(owner * (len(common) + 1) + rank, kind="stable")
    listed = np.where(OF * sets.sizes > SHARE * boundary, _probe_length(sets.sizes), 0)
    first = np.arange(len(rank)) - sets.begins[owner] < listed[owner]
    return Sets(sets.values[order[first]], _ends(listed))


def choose_boundary(mean_list: float, most: int = 24) -> int:
    """The largest set size whose subsets cost no more than reading the lists it would be found in."""
    def subsets(n: int) -> int:
        return sum(comb(n, overlap(n, m)) for m in partner_sizes(n))

    return max((n for n in range(1, most) if subsets(n) <= _probe_length(n) * max(mean_list, 2)), default=0)


def _subset_links(classes: DataFrame, boundary: int) -> DataFrame:
    """Links among sets of at most ``boundary`` shingles, as stars around one of the smaller sets of each subset."""
    def subsets(batches):
        for batch in batches:
            keys, nodes, low = [], [], []
            for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
                n, values = len(shingles), np.array(shingles, dtype=np.int64).view(np.uint64)
                for m in partner_sizes(n):
                    if m > boundary:
                        continue
                    a, b = sorted((n, m))
                    chosen = np.array(list(combinations(range(n), overlap(a, b))))
                    found = mix(mix(values[chosen]).sum(axis=1) + np.uint64(a * 1_000_003 + b))
                    keys.append(found)
                    nodes.append(np.full(len(found), node))
                    low.append(np.full(len(found), n == a))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(low))], ["subset", "node", "low"])

    entries = classes.filter(F.size("shingles") <= boundary).select("node", "shingles").mapInArrow(subsets, "subset long, node long, low boolean")
    centres = entries.groupBy("subset").agg(F.min(F.when(F.col("low"), F.col("node"))).alias("a"), F.min("node").alias("first"), F.max("node").alias("last"))
    centres = centres.filter("a IS NOT NULL AND first < last").select("subset", "a")
    return entries.select("subset", F.col("node").alias("b")).join(centres, "subset").filter("a <> b").select("a", "b").distinct()


def _sketches(sets: DataFrame) -> DataFrame:
    """``node, size, sketch``: for each of 2,048 slots, whether an odd number of the set's shingles falls into it."""
    def fold(batches):
        for batch in batches:
            column = batch.column("shingles")
            at, values = np.asarray(column.offsets), np.asarray(column.values).view(np.uint64)
            slot = (mix(values) % np.uint64(SLOTS)).astype(np.int64)
            found = [np.packbits((np.bincount(slot[a:b], minlength=SLOTS) & 1).astype(np.uint8)).tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(np.diff(at).astype(np.int64)), pa.array(found, pa.binary())], ["node", "size", "sketch"])

    return sets.select("node", "shingles").mapInArrow(fold, "node long, size long, sketch binary")


def _close_enough(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that can still be linked: sets differ in at least as many shingles as their sketches do in slots."""
    sides = [sketches.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("sketch").alias(f"sketch_{n}")) for n in "ab"]

    def compare(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            both = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            keep = pa.array((SHARE + OF) * (both - apart) >= 2 * SHARE * both)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(keep)

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))

    def compare(batches):
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            ax, ay = (np.asarray(c.offsets) for c in (x, y))
            vx, vy = (np.asarray(c.values) for c in (x, y))
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                s, t = vx[ax[i] : ax[i + 1]], vy[ay[i] : ay[i + 1]]
                both = np.concatenate([s, t])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked[i] = OF * shared >= SHARE * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    close = stored(_close_enough(pairs, sketches), "close-pairs")
    return close.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _with_components(entries: DataFrame, links: DataFrame) -> DataFrame:
    grouped = components(links)
    return entries.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _fits(n: str, m: str) -> Column:
    """Whether sets of these sizes can be linked at all."""
    return OF * F.least(n, m) >= SHARE * F.greatest(n, m)


def _pivot_pairs(pivots: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Pairs of each list's ``members`` with four of its ``pivots``, picked by hash."""
    picked = F.array(*[F.min_by(F.struct("node", "n"), F.xxhash64("node", F.lit(k))) for k in range(4)])
    chosen = pivots.groupBy("shingle").agg(picked.alias("picked")).select("shingle", F.explode(F.array_distinct("picked")).alias("p"))
    pairs = (pivots if members is None else members).join(chosen, "shingle").filter(_fits("n", "p.n") & (F.col("node") != F.col("p.node")))
    return pairs.select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b")).distinct()


def _groups_apart(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of lists whose members lie in several components, with the most common component as ``top``."""
    grouped = stored(_with_components(entries, links), "grouped-entries")
    sizes = grouped.groupBy("shingle", "component").count()
    top = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("top"), F.count("*").alias("groups"))
    apart = stored(grouped.join(top.filter("groups > 1").drop("groups"), "shingle"), "groups-apart")
    discard(grouped)
    return apart


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; the component is named by its smallest document id."""
    def describe(ids, sets):
        return [ids, pa.array(_class_ids(sets)), pa.array(sets.sizes)]

    described = stored(_map_sets(docs, describe, "doc_id long, node long, n long"), "shingle-classes")
    lengths = stored(document_counts(docs).filter("count > 1"), "list-lengths")
    cost, *longer = lengths.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count"), *[F.count_if(F.col("count") > n) for n in COMMON]).first()
    common = [bit_set(lengths.filter(F.col("count") > n), "shingle", bits_for(k)) for n, k in zip(COMMON, longer)]
    discard(lengths)
    boundary = choose_boundary(min(cost or 2, COMMON[2]))
    shared_words = docs.sparkSession.sparkContext.broadcast(common)

    def listed(ids, sets):
        return [pa.array(_class_ids(sets)), pa.array(sets.sizes), _first_shingles(sets, shared_words.value, boundary).as_lists()]

    entered = _map_sets(docs, listed, "node long, n long, first array<long>").select(F.explode("first").alias("shingle"), "node", "n")
    ends = entered.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    ends = stored(ends.select("shingle"), "shared-lists")
    shared_lists = docs.sparkSession.sparkContext.broadcast(bit_set(ends, "shingle", bits_for(ends.count())))

    # ``left`` counts the set's shingles from this one on, in the order that all sets share.
    def met(ids, sets):
        first = _first_shingles(sets, shared_words.value, boundary)
        rows = np.repeat(np.arange(len(first.sizes)), first.sizes)
        left = sets.sizes[rows] - np.arange(len(rows)) + first.begins[rows]
        keep = in_bit_set(shared_lists.value, first.values)
        rows = rows[keep]
        return [pa.array(first.values[keep].view(np.int64)), pa.array(_class_ids(sets)[rows]), pa.array(sets.sizes[rows]), pa.array(left[keep])]

    entries = _map_sets(docs, met, "shingle long, node long, n long, left long").distinct()
    entries = stored(entries.join(ends, "shingle", "left_semi"), "list-entries")
    shared_words.destroy()
    shared_lists.destroy()
    discard(ends)

    # One document speaks for each class that needs its whole set; ``doc`` names it even where it has no id.
    doc = row_key()[0]
    needed = entries.select("node").union(described.filter(F.col("n").between(1, boundary)).select("node")).distinct()
    speakers = stored(described.select("node", doc).groupBy("node").agg(F.min("doc").alias("doc")).join(needed, "node"), "speakers")
    speaking = docs.sparkSession.sparkContext.broadcast(bit_set(speakers, "doc", bits_for(speakers.count())))

    def whole(batches):
        for batch in chunks(batches):
            some = batch.filter(pa.array(in_bit_set(speaking.value, batch.column("doc").to_numpy())))
            if some.num_rows:
                sets = shingle_sets(some.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(_class_ids(sets)), sets.as_lists()], ["node", "shingles"])

    sets = docs.select(doc, "text").mapInArrow(whole, "node long, shingles array<long>")
    # A document that the bit set takes for a speaker repeats its class's set or adds one that no pair asks for.
    sets = stored(sets.dropDuplicates(["node"]), "whole-sets")
    speaking.destroy()
    discard(speakers)

    sketches = stored(_sketches(sets), "sketches")
    links = _subset_links(sets, boundary)
    links = stored(links.union(_verified(_pivot_pairs(entries), sets, sketches)), "links")
    apart = _groups_apart(entries, links)
    closer = _pivot_pairs(apart.filter("component = top"), apart.filter("component <> top"))
    first_links, links = links, stored(links.union(_verified(closer, sets, sketches)), "links")
    discard(first_links, apart)

    # What is still apart in a list: its smaller groups against all its other members.
    # At the first shingle that two linked sets share, enough of both is left for all that they must share,
    # so other pairs of the list need no look here.
    apart = _groups_apart(entries, links)
    others = apart.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"), F.col("left").alias("left_b"), F.col("component").alias("other"))
    rest = apart.filter("component <> top").select("shingle", F.col("node").alias("a"), "n", "left", "component", "top")
    once = (F.col("other") == F.col("top")) | (F.col("a") < F.col("b"))
    enough = (SHARE + OF) * F.least("left", "left_b") >= SHARE * (F.col("n") + F.col("m"))
    late = rest.join(others, "shingle").filter(enough & (F.col("component") != F.col("other")) & once).select("a", "b").distinct()
    all_links = stored(links.union(_verified(late, sets, sketches)), "links")
    discard(links, apart, entries, sketches, sets)

    found = _with_components(described.select("doc_id", "node", "n"), all_links)
    # Documents without words share a class but no link.
    found = stored(found.select("doc_id", "n", F.when(F.col("n") > 0, F.col("component")).alias("component")), "components")
    discard(described, all_links)
    names = found.dropna(subset=["component"]).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
