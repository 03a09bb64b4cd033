"""Groups misspelt search keywords under the spelling that most sessions use.

A form is a keyword in lower case without outer spaces.  Two forms that are
one edit apart become equal once a character is taken out of one or both, so
forms meet in an equi-join on what is left (a deletion neighbourhood).  Where
the characters were taken out tells whether the two really are one edit apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.sources.sinks import stored


def _without(form: str, place: Column) -> Column:
    """The form without its character at ``place`` (from 1); 0 takes out none."""
    text = F.col(form)
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text)))


def _remainders(forms: DataFrame, side: str) -> DataFrame:
    """What is left of each form after taking out no character or any one, as a hash, with its place and the character."""
    places = F.sequence(F.lit(0), F.char_length("form"))
    left = F.transform(places, lambda i: F.struct(F.xxhash64(_without("form", i)).alias("rest"), i.alias("place"), F.substring(F.col("form"), i, F.sign(i).cast("int")).alias("taken")))
    rows = forms.select("id", F.explode(left).alias("x"))
    return rows.select("x.rest", F.col("id").alias(f"{side}_id"), F.col("x.place").alias(f"{side}_place"), F.col("x.taken").alias(f"{side}_taken"))


def misspelt_forms(forms: DataFrame, least_length: int = 5, times: int = 10) -> DataFrame:
    """``form, correct``: forms one edit away from one with at least ``times`` their ``uses``.

    An edit adds, removes or replaces a character or swaps two neighbours.  Of
    several such forms the most used counts, then the smallest.  Forms are
    known by number in the join, so a very long keyword costs a few bytes for
    each of its characters.
    """
    forms = stored(forms.withColumn("id", F.monotonically_increasing_id()), "keyword-forms")
    rare = _remainders(forms.where(F.char_length("form") >= least_length), "rare")
    used = _remainders(forms.where(F.col("uses") >= times), "used")
    i, j = F.col("rare_place"), F.col("used_place")
    swapped = (F.col("rare_taken") == F.col("used_taken")) & (F.abs(i - j) == 1)
    met = rare.join(used, "rest").where("rare_id <> used_id").where((i == j) | (i == 0) | (j == 0) | swapped)
    sides = [forms.select(F.col("id").alias(f"{s}_id"), F.col("form").alias(f"{s}_form"), F.col("uses").alias(f"{s}_uses")) for s in ("rare", "used")]
    pairs = met.join(sides[0], "rare_id").join(sides[1], "used_id").where(F.col("used_uses") >= F.col("rare_uses") * times)
    # Equal hashes are not yet equal texts.
    pairs = pairs.where(_without("rare_form", i) == _without("used_form", j))
    best = F.min(F.struct(-F.col("used_uses"), "used_form"))
    return pairs.groupBy(F.col("rare_form").alias("form")).agg(best["used_form"].alias("correct"))


def follow_corrections(corrections: DataFrame) -> DataFrame:
    """Replaces a correction that is itself corrected until none is; each round doubles the steps taken."""
    steps = stored(corrections, "keyword-corrections")
    while True:
        onward = steps.select(F.col("form").alias("correct"), F.col("correct").alias("further"))
        if steps.join(onward, "correct", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "correct", "left").select("form", F.coalesce("further", "correct").alias("correct")), "keyword-corrections")


def keyword_corrections(actions: DataFrame) -> DataFrame:
    """``keyword, sessions, correct_form``: each searched keyword with the form that its misspellings lead to.

    A keyword counts once in a session; rows without a session or keyword are
    left out.  A form that is no misspelling stands for itself.
    """
    searched = actions.where("session_id IS NOT NULL AND search_keyword <> ''").select("session_id", F.col("search_keyword").alias("keyword"))
    form = F.lower(F.trim("keyword"))
    keywords = searched.distinct().groupBy("keyword").agg(F.count("*").alias("sessions")).withColumn("form", form)
    forms = searched.select("session_id", form.alias("form")).distinct().groupBy("form").agg(F.count("*").alias("uses"))
    corrected = keywords.join(follow_corrections(misspelt_forms(forms)), "form", "left")
    return corrected.select("keyword", "sessions", F.coalesce("correct", "form").alias("correct_form"))
