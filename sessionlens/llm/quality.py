"""A quality classifier by co-training: one view reads the text, the other only the page's metadata.

Both views start from the same labelled documents.  In each round a view marks
the unlabelled documents it is sure about, and the other view learns from
those marks.  Afterwards each view is calibrated on labelled documents that
neither has seen, and the two calibrated views are combined to score every
document.

The views are fitted on a bounded sample; every document is scored.  Labels
that are NULL or belong to no document are ignored; a document with several
labels counts as good only if all of them say so.  Without labels of both
kinds there is nothing to learn: every document then scores 1 and is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import chunks, hashed_words

WORD_BUCKETS = 64
SOURCE_BUCKETS = 64
_KINDS = ("#*$%&|<>", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:!?", "\n")
METADATA = ("lang", "source", "n_chars")


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, repetition, length, and hashed words."""
    w = hashed_words(column)
    n_texts, n_words, n_bytes = len(column), np.diff(w.texts), np.diff(w.offsets)
    of_text = np.repeat(np.arange(n_texts), n_bytes)
    shares = [np.bincount(of_text, np.isin(w.raw, list(kind.encode())), n_texts) / np.maximum(n_bytes, 1) for kind in _KINDS]
    threes, inside = w.sequences(3)
    repeated, varied = np.zeros(n_texts), np.ones(n_texts)
    for i, (a, b) in enumerate(zip(w.texts, w.texts[1:])):
        if b - a > 3:
            runs = threes[a:b][inside[a:b]]
            repeated[i] = 1 - len(np.unique(runs)) / len(runs)
            varied[i] = len(np.unique(w.hashes[a:b])) / (b - a) ** 0.8
    bucket = np.repeat(np.arange(n_texts), n_words) * WORD_BUCKETS + (w.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bag = np.bincount(bucket, minlength=n_texts * WORD_BUCKETS).reshape(n_texts, -1) / np.maximum(n_words, 1)[:, None]
    mean_word = np.bincount(np.repeat(np.arange(n_texts), n_words), w.ends - w.begins, n_texts) / np.maximum(n_words, 1)
    own = [np.log1p(n_words) / 5, np.minimum(mean_word, 40) / 5, 3 * repeated, varied, *[np.minimum(10 * s, 3) for s in shares]]
    return np.column_stack([*own, np.sqrt(bag)])


def metadata_features(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """One row per document: hashed language and source, and the stated length; never the text."""
    def hashed(values: pa.Array, buckets: int) -> np.ndarray:
        ids = pd.util.hash_array(np.array([v or "" for v in values.to_pylist()], dtype=object), categorize=True) % buckets
        return np.eye(buckets)[ids.astype(int)]

    length = np.log1p(np.maximum(np.nan_to_num(n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False)), 0)) / 10
    return np.column_stack([hashed(lang, 16), hashed(source, SOURCE_BUCKETS), length, length**2])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


@dataclass
class QualityModel:
    """Weights of both views, of their calibration and of their combination; empty when there was nothing to learn."""

    views: list[np.ndarray] = field(default_factory=list)
    calibration: list[np.ndarray] = field(default_factory=list)
    combination: np.ndarray | None = None

    def view_logits(self, views: list[np.ndarray]) -> list[np.ndarray]:
        return [logit(logit(x, w)[:, None], c) for x, w, c in zip(views, self.views, self.calibration)]

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of good quality by the text view, by the metadata view, and by both."""
        if self.combination is None:
            return [np.ones(len(views[0]))] * 3
        z = self.view_logits(views)
        return [*map(chance, z), chance(logit(np.column_stack(z), self.combination))]


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray], rounds: int = 4, sure: float = 0.97) -> QualityModel:
    """Fit both views; ``labels`` are 0 or 1.  Every fourth labelled document serves only to calibrate.

    In each round a view hands over at most a fifth of the pool, its surest
    marks first, and only those with a calibrated chance of ``sure`` or more.
    """
    if len(set(labels)) < 2:
        return QualityModel()
    held = np.arange(len(labels)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held = np.ones(len(labels), dtype=bool)
    learn = ~held if not held.all() else held
    marks = [np.full(len(pool[0]), -1.0) for _ in views]
    model = QualityModel()
    for k in range(rounds + 1):
        model.views = [
            fit_logistic(np.vstack([x[learn], p[m >= 0]]), np.concatenate([labels[learn], m[m >= 0]])) for x, p, m in zip(views, pool, marks)
        ]
        model.calibration = [fit_logistic(logit(x[held], w)[:, None], labels[held], 1e-2) for x, w in zip(views, model.views)]
        if k == rounds or not len(pool[0]):
            break
        for giver, z in enumerate(model.view_logits(pool)):
            taker = marks[1 - giver]
            p = np.where(taker < 0, chance(z), 0.5)
            certain = np.maximum(p, 1 - p)
            chosen = np.argsort(-certain, kind="stable")[: max(1, len(p) // 5)]
            chosen = chosen[certain[chosen] >= sure]
            taker[chosen] = p[chosen] > 0.5
    model.combination = fit_logistic(np.column_stack(model.view_logits([x[held] for x in views])), labels[held], 1e-2)
    return model


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [text_features(batch.column("text")), metadata_features(*[batch.column(c) for c in METADATA])]


def _readable(docs: DataFrame) -> list:
    return [F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars").cast("double").alias("n_chars")]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, max_pool: int = 6000) -> QualityModel:
    """Fit the classifier on at most ``max_labelled`` labelled and ``max_pool`` other documents, chosen by a hash of their ids."""
    order = F.xxhash64("doc_id")
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    some = known.orderBy(order).limit(max_labelled)
    ids = docs.select("doc_id").dropna().distinct().orderBy(order).limit(max_pool)
    wanted = ids.join(known, "doc_id", "left_anti").withColumn("label", F.lit(-1.0)).unionByName(some)

    def features(batches):
        for batch in chunks(batches):
            a, b = _views(batch)
            rows = [pa.array(list(x), pa.list_(pa.float64())) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *rows], ["doc_id", "label", "a", "b"])

    # Both samples are bounded by the parameters, and so is this broadcast.
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_readable(docs)).join(F.broadcast(wanted), "doc_id")
    rows = chosen.mapInArrow(features, "doc_id long, label double, a array<double>, b array<double>").toPandas().sort_values(["label", "doc_id"], kind="stable")
    rows = rows.sample(frac=1, random_state=0)
    marked = rows["label"].to_numpy() >= 0
    if not marked.any():
        return QualityModel()
    both = [np.vstack(rows[c].to_list()) for c in ("a", "b")]
    return co_train([x[marked] for x in both], rows["label"].to_numpy()[marked], [x[~marked] for x in both])


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the chances by text, by metadata and by both, and whether it is kept."""
    names = ["text_score", "metadata_score", "score"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_readable(docs))

    def judge(batches):
        for batch in chunks(batches):
            scores = model.scores(_views(batch))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, scores), pa.array(scores[-1] >= threshold)], ["row", *names, "kept"])

    kinds = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in names) + ", kept boolean"
    return rows.mapInArrow(judge, kinds)
