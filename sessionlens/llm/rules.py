"""Quality rules as a short-circuit cascade, ordered by what each rejects for its cost.

A rule is a named condition that rejects a document.  The order of the cascade
changes how soon a poor document is given up, never whether it is rejected.
Rows with NULL text count as empty documents.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.shared import BLANKS, let, words
from sessionlens.sources.sinks import stored

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``rejects`` holds (NULL does not reject)."""

    name: str
    rejects: Column


def _repeated_words(parts: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(found: Column) -> Column:
            def same(o: Column, k: Column) -> Column:
                return F.coalesce(F.get(found, k)["h"] == o["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(found, lambda o, k: same(o, k - 1) | same(o, k + 1)), lambda o: o["i"]))

        def steps(at: Column) -> Column:
            return F.transform(at, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - s, F.lit(3))))

        return F.aggregate(let(let(by_hash, starts), steps), F.lit(0).cast("long"), lambda n, s: n + s)

    windows = F.transform(F.sequence(F.lit(0), F.size(parts) - 3), lambda i: F.xxhash64(F.get(parts, i), F.get(parts, i + 1), F.get(parts, i + 2)))
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(parts) > 3, some).otherwise(F.lit(0).cast("long"))


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts the rules read: words, their characters, symbols, repeated lines and words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = let(words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return rows.select(
        "*",
        counted.alias("counted"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "counted.n_words", "word_chars", "n_symbols", "n_dup_lines", "counted.n_repeat_words")


def base_failed() -> Column:
    """Too short to judge, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Rules over the columns of :func:`with_measures` for prose in Latin script."""
    n = F.col("n_words")
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n"))),
        Rule("few_letters", 10 * letters < 6 * F.col("word_chars")),
    ]


def sample_rows(docs: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` documents, chosen by a hash of their ids."""
    ids = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id")).limit(rows).collect()
    return docs.filter(F.col("doc_id").isin([r.doc_id for r in ids])).limit(rows)


def order_rules(measured: DataFrame, rules: list[Rule], rows: int = 500) -> list[Rule]:
    """The rules by documents rejected for each second they take, on a sample of ``rows`` documents."""
    sample = stored(sample_rows(measured, rows), "rule-sample")

    def judged(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        return time.perf_counter() - began, rejected

    value = {}
    for rule in rules:
        judged(rule)  # compiles the expression, so that the next run times the rule alone
        seconds, rejected = judged(rule)
        value[rule.name] = rejected / seconds
    return sorted(rules, key=lambda r: -value[r.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a document, or NULL; later rules are not evaluated."""
    return F.coalesce(*[F.when(rule.rejects, F.lit(rule.name)) for rule in rules])


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``rejected_by`` and ``kept``."""
    rules = default_rules() if rules is None else rules
    cascade = first_rejection(order_rules(with_measures(sample_rows(docs, 500)), rules)) if rules else F.lit(None).cast("string")
    judged = with_measures(docs).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade))
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("text")
