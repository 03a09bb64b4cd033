"""Groups spelling variants: each rare word under the much more frequent word one edit away.

Candidate pairs come from asymmetric chunks.  The shorter word of a pair is cut
into two disjoint chunks.  One edit can touch only one of them, so the other
one is found in the longer word, at its own place or moved by one character.
The longer word therefore offers its positional grams of the chunk lengths,
and an equi-join on chunk, place and length finds every pair, which is then
verified.  All steps are joins and groups on words, so nothing depends on how
many words share a chunk but the pairs to verify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.shared import lower_ascii
from sessionlens.sources.sinks import stored

#: Latin letters with and without accents.
LETTERS = "[A-Za-z\u00C0-\u00FF]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in the whole texts, A-Z lower-cased; NULL texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` of the words (column ``word``) that are long and frequent enough; NULL is no word."""
    return words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _piece(begin: Column, length: Column) -> Column:
    return F.substring(F.col("word"), begin + 1, length)


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` for every pair of different words that one inserted, deleted or replaced character separates.

    ``words`` has one row per ``word``.  Each pair appears once, with the
    shorter word (of equal lengths, the smaller one) as ``a``.
    """
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    chunks = F.array(*[F.struct(begin.alias("place"), size.alias("size"), _piece(begin, length).alias("chunk")) for begin, length in ((F.lit(0), half), (half, size - half))])
    grams = []
    for longer in (0, 1):
        short = size - longer
        cut = F.floor(short / 2).cast("int")
        # What stands before an edit keeps its place; what stands after it moves by the difference in length.
        for place, begin, length in ((F.lit(0), F.lit(0), cut), (cut, cut + longer, short - cut)):
            grams.append(F.struct(place.alias("place"), short.alias("size"), _piece(begin, length).alias("chunk")))
    left = words.select(F.col("word").alias("a"), F.explode(chunks).alias("key"))
    right = words.select(F.col("word").alias("b"), F.explode(F.array(*grams)).alias("key"))
    same_size = F.char_length("a") == F.char_length("b")
    one_edit = (F.levenshtein("a", "b", 1) == 1) & (~same_size | (F.col("a") < F.col("b")))
    # A pair that shares both chunks counts at the first.
    cut = F.floor(F.char_length("a") / 2).cast("int")
    first = (F.col("key.place") == 0) | (F.substring(F.col("a"), F.lit(1), cut) != F.substring(F.col("b"), F.lit(1), cut))
    return left.join(right, "key").filter(one_edit & first).select("a", "b")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each row of ``words`` (``word, n``, one row per word).

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (of equals, the first by code point) if it occurs at least ``times``
    (2 or more) times as often as the word, else NULL.  ``root`` is where
    following forms ends: the word itself if it has no form.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words.select("word", "n"), "word-counts")
    pairs = stored(near_words(words), "near-words")
    either = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = either.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count comes first, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    nearest = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(nearest, "word", "left")
    is_form = -F.col("best.order") >= times * F.col("n")
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")),
        "word-forms",
    )

    # Each round doubles how far every word sees; counts grow at every step, so few rounds reach all ends.
    steps = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
