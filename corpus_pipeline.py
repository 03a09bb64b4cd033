"""Prepares a text corpus for training: from the table ``documents`` to token ids.

Each stage takes the documents its predecessor kept, with all their columns,
and every stage but the last returns the same columns.  Between stages the
documents are written to the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import decontamination, jaccard, lines, pieces, quality
from sessionlens.llm.shared import read_table
from sessionlens.sources.sinks import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is among ``ids``; rows without an id stay."""
    return docs.join(stored(ids.select("doc_id").distinct(), "left-out"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from the folder's ``labels``."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).filter("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    left = lines.without_shared_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return left.select(
        *[
            F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c)
            for c in docs.columns
        ]
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near copies."""
    return _without(docs, jaccard.near_duplicates(docs).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark``."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, by the BPE model in the folder that TOKENIZER_DIR names."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
