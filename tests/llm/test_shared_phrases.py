"""Phrases that stand in many texts: when they count as repeated, how often they are counted, and what is stored for them."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

from sessionlens.llm import jaccard

#: Of 250,000 made-up texts, the pairs whose hashed surroundings agree in 32 bits.
ALIKE = [(7322, 47588), (65249, 88993), (43863, 97317), (1774, 99756), (112534, 147475), (85976, 197063), (42555, 248218)]


def test_word_sequences_are_counted_in_all_documents(spark):
    rows = [(i, f"five words stand in all {i} and not this") for i in range(40)] + [(40, None), (41, "")]
    counts = sorted(r["count"] for r in jaccard.document_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert counts == [1] * 40 * 4 + [40]
