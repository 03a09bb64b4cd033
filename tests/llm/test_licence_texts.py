"""Licences in texts of very many blank or empty comment lines, and licences known by short references."""

from __future__ import annotations

from sessionlens.llm import licenses

SCHEMA = "doc_id long, text string, licence string"


def test_many_lines_without_words_take_no_time_and_hide_nothing(spark):
    notice = "Released under the\n  MIT License."
    rows = ["\n" * 100_000, "\n#" * 100_000, "\n---" * 100_000, "\n; " * 100_000, " \r\n\t" * 100_000, ". " * 100_000]
    docs = [(i, f"First words{r}\n{notice}{r}\nlast words", "own") for i, r in enumerate(rows)]
    found = licenses.find_licences(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id, r.licence, r.found) for r in found) == [(i, "MIT", "reference") for i in range(len(rows))]


def test_a_lower_case_sentence_begins_after_a_line_of_signs_only(spark):
    known, rules = {"use": ["you may use this file"]}, [("Own", "text", ["use"])]
    texts = ["as long as\n----\nyou may use this file", "as long as\n\n\nyou may use this file", "as long as\n;\nyou may use this file"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in licenses.find_licences(docs, known, rules).collect()) == [0, 2]


def test_each_rule_finds_its_licence(spark):
    texts = ["\n".join(licenses.SENTENCES[s][0] for s in ids) for _, _, ids in licenses.RULES]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.licence, r.found) for r in licenses.find_licences(docs).collect()}
    assert got == {(i, licence, found) for i, (licence, found, _) in enumerate(licenses.RULES)}
