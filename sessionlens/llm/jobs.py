"""Ready-to-run text jobs over a folder that holds ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import alignment, decontamination, jaccard, licenses, lines, pieces, quality, rules, substrings, suffix_tree, token_counts
from sessionlens.llm.shared import read_table


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    left = lines.without_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the cascade of quality rules keeps it."""
    judged = rules.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text carries or refers to."""
    return licenses.find_licences(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document's text, checked by decoding them.

    ``model_file`` is a BPE model with byte fallback; by default the one named
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = pieces.PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(read_table(spark, folder, "documents"), model)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer meet in each document, and how common their links are.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default the one that TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    first = alignment.Tokenizer.byte_level(os.path.join(files, "byte_bpe_50k.json"))
    second = alignment.Tokenizer.sentence_piece(os.path.join(files, "piece_bpe_32k.model"))
    return alignment.align_documents(read_table(spark, folder, "documents"), first, second)


def token_counts_of_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is a byte-level BPE tokenizer; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = token_counts.Vocabulary.load(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = token_counts.count_documents(read_table(spark, folder, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of good quality by text, by metadata and by both, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    judged = quality.score(docs, quality.train(docs, read_table(spark, folder, "labels")))
    return judged.select("row.doc_id", "text_score", "metadata_score", "score", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a suffix tree learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tree = suffix_tree.grow(docs.filter(~held_out))
    scored = suffix_tree.score(docs, tree)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of five-word shingles and the group of near copies it belongs to."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that start earlier in the corpus."""
    left = substrings.without_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return left.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, whole, in part or edited, with where they stand."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
