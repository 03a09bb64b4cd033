"""Text operators against plain-Python versions on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import chat, decontamination, jaccard, licenses, lines, pieces, quality, rules
from sessionlens.llm.hashing import chunks

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, kept string"


def made_up_texts(seed: int = 7) -> list[str | None]:
    """Invented prose with copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared_line, passage, base = "  Home | About ", prose(40), prose(120).split()
    texts: list[str | None] = [None, "", " \n\t", "one", "One two THREE", "one two three", "a b c d e", "x " * 400]
    for k in range(40):
        parts = [prose(rng.randint(3, 60)) for _ in range(rng.randint(1, 4))]
        parts += [shared_line.upper() if k % 2 else shared_line] if k < 14 else []
        parts += [passage] if k % 5 == 0 else []
        texts.append("\n".join(parts))
    for _ in range(15):
        near = list(base)
        for at in rng.sample(range(len(near)), rng.randint(0, 4)):
            near[at] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    return texts + texts[20:24]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, None if i % 3 else 5, "own", "own") for i, t in enumerate(made_up_texts())], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shared_lines_go_everywhere(docs):
    held = defaultdict(set)
    for i, t in enumerate(made_up_texts()):
        for line in (t or "").split("\n"):
            held[line.strip(BLANKS).translate(LOWER)].add(i)
    got = {r.row.doc_id: r for r in lines.without_shared_lines(docs).collect()}
    for i, t in enumerate(made_up_texts()):
        every = (t or "").split("\n")
        left = [x for x in every if not x.strip(BLANKS) or len(held[x.strip(BLANKS).translate(LOWER)]) < 10]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_text) == (len(every), len(every) - len(left), "\n".join(left))
        assert got[i].row.n_lines == "own"


def test_first_occurrence_of_a_line_can_stay(spark):
    rows = spark.createDataFrame([(2, "a\nb"), (1, "b\na"), (None, "c")], "doc_id long, text string")
    got = {r.row.doc_id: r.kept_text for r in lines.without_shared_lines(rows, min_docs=2, keep_first=True).collect()}
    assert got == {1: "b\na", 2: "", None: "c"}


def test_rule_counts(docs):
    got = {r.doc_id: r for r in rules.judge(docs).collect()}
    for i, t in enumerate(made_up_texts()):
        w, t = words(t), t or ""
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        solid = [x for x in t.split("\n") if x.strip(BLANKS)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(solid) - len(set(solid)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (got[i].base_failed and got[i].kept)


def test_order_of_rules_never_changes_the_verdict(docs):
    measured = rules.with_measures(docs)
    every = rules.default_rules()
    either = [measured.select("doc_id", rules.first_rejection(r).isNull().alias("k")).collect() for r in (every, every[::-1])]
    assert sorted(either[0]) == sorted(either[1])


def test_near_duplicate_groups_equal_all_pairs(docs):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = words((t or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_shingles_are_shuffled_before_they_are_counted(docs, capsys):
    counts = jaccard.document_counts(docs)
    expected = Counter(int(h) for s in jaccard.shingle_sets(pa.array(made_up_texts())) for h in s.view("int64"))
    assert {r.shingle: r["count"] for r in counts.collect()} == expected
    counts.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]


def test_sets_of_a_run_of_texts_are_handled_together(monkeypatch):
    texts = [None, "", "one", "One two", "a b c d e f g", "one", *[f"w{k} " * 3 + "a b c d e f" for k in range(500)]]
    calls = []
    mix = jaccard.mix
    monkeypatch.setattr(jaccard, "mix", lambda x: calls.append(len(x)) or mix(x))
    sets = jaccard.shingle_sets(pa.array(texts))
    nodes = jaccard._class_ids(sets)
    assert nodes[2] == nodes[5] and nodes[0] == nodes[1] and len(set(nodes)) == len(texts) - 2
    assert len(calls) < 10
    first = jaccard._first_shingles(sets, [], 0)
    assert [s.tolist() for s in first] == [s[: jaccard._probe_length(len(s)) if len(s) else 0].tolist() for s in sets]


def test_small_sets_link_by_their_subsets(spark):
    sequences = [list("abcdefghijkl"), list("abcdefghijk"), list("bcdefghijkl"), list("mnopqrst"), list("mnopqrstu"), list("zyxwv"), list("zyxw")]
    rows = spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(sequences)], "doc_id long, text string")
    assert [r.component_id for r in jaccard.near_duplicates(rows).orderBy("doc_id").collect()] == [0, 0, 0, 3, 3, 5, 6]


def test_near_duplicates_without_an_id_still_link(spark):
    base = [f"w{k}" for k in range(60)]
    # The row without an id is the only link between the other two; short texts without an id are grouped as well.
    bridge, right = base[:-7], base[9:-7]
    short = "a b c d e f g h"
    rows = [(1, " ".join(base)), (None, " ".join(bridge)), (2, " ".join(right)), (None, short), (5, short + " i"), (None, "alone")]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got)) == [(0, 1, 0), (0, 4, 5), (0, 49, 1), (1, 56, 1), (2, 40, 1), (5, 5, 5)]


def test_benchmark_copies_are_found_even_edited(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(30) for _ in range(6)]
    edited = list(items[1])
    edited[7], edited[19] = "new", "words"
    del edited[12]
    texts = [prose(80) + items[0] + prose(50), prose(10) + edited + prose(90), prose(200), items[2], items[3][:8] + prose(60), []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, None)]
    benchmark = [(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "two words")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.score, r.first_word, r.last_word) for r in found.collect()}
    assert set(got) == {(0, 0), (1, 1), (3, 2)}
    assert got[0, 0] == (1.0, 80, 109) and got[3, 2] == (1.0, 0, 29) and got[1, 1][1:] == (10, 38)


def test_many_equal_edited_copies_of_an_item_are_all_found(spark):
    item = [f"w{k}" for k in range(40)]
    edited = [f"other{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
    rows = [(0, " ".join(item))] + [(i, " ".join(edited)) for i in range(1, 30)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(30))


def test_leaks_are_found_with_one_python_function_in_a_task(docs, spark, capsys):
    items = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(40)))], "item_id long, text string")
    decontamination.find_leaks(docs, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_piece_ids_equal_the_library_and_decode_exactly(docs, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = made_up_texts()
    for r in pieces.encode_documents(docs, pieces.PieceModel.load(model_file)).collect():
        assert r.restored and r.ids == library.encode(texts[r.doc_id] or "")


def test_long_runs_and_block_characters(model_file):
    import numpy as np
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoder = pieces.Encoder(pieces.PieceModel.load(model_file), remembered=50)
    long = "".join(random.Random(1).choices("abcdest=-012é汉", k=5000))
    texts = [long, "a ▁ b▁", "", "abcd abce", *long[:900].split("t")]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        ids = np.frombuffer(ids, np.int32)
        assert encoder.decode(ids) == text
        assert "▁" in text or ids.tolist() == library.encode(text)


def test_a_vocabulary_of_many_words_is_searched_once(model_file, monkeypatch):
    encoder = pieces.Encoder(pieces.PieceModel.load(model_file))
    parts = [" ".join(f"{k}" for k in range(begin, begin + 30_000)) for begin in range(0, 180_000, 30_000)]
    first = [encoder.encode([part]) for part in parts]
    searched = []
    search = encoder._search
    monkeypatch.setattr(encoder, "_search", lambda run, *rest: searched.append(run) or search(run, *rest))
    assert [encoder.encode([part]) for part in parts] == first and not searched


def test_runs_in_use_stay_remembered(model_file, monkeypatch):
    encoder = pieces.Encoder(pieces.PieceModel.load(model_file), remembered=40)
    searched = []
    search = encoder._search
    monkeypatch.setattr(encoder, "_search", lambda run, *rest: searched.append(run) or search(run, *rest))
    for k in range(30):
        encoder.encode([f"always here {k}x {k}y {k}z"])
        assert len(encoder.runs) + len(encoder.older) <= 40
    assert searched.count("▁always") == searched.count("▁here") == 1


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60))
    rows, labels = [], []
    for i in range(400):
        poor = i % 4 == 0
        rows.append((i, prose().replace(" ", "%% ") if poor else prose(), "en", f"s{i % 5}", 300))
        if i % 2 == 0 or i % 5 == 0:
            labels.append((i, 0 if poor else 1))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    known = {i for i, _ in labels}
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    held_out = [(r.row.doc_id % 4 != 0) == r.kept for r in quality.score(docs, model).collect() if r.row.doc_id is not None and r.row.doc_id not in known]
    assert sum(held_out) >= 0.95 * len(held_out)


def test_features_of_many_texts_take_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["made up words " * 700] * 400)], ["text"])
    tracemalloc.start()
    try:
        for part in chunks(iter([batch])):
            quality.text_features(part.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50_000_000


def test_quality_without_labels_keeps_all(docs, spark):
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(r.kept for r in quality.score(docs, model).collect())


def test_licences(spark):
    # Made-up pages with real licence sentences.
    texts = [
        "Some prose.\nReleased under the MIT License.\nMore prose.",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "No licence here.",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.licence, r.found) for r in licenses.find_licences(rows).collect()} == {(0, "MIT", "reference"), (1, "Apache-2.0", "notice")}


def test_licences_in_their_published_line_wrapping(spark):
    # Real licence texts and notices, shortened after the sentences that tell them apart; the holders are made up.
    mit = """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS"."""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software"""
    gpl = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
    bsd2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    bsd3 = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    isc = """Copyright (c) 2020 A. Holder
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    unlicense = "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"
    creative = "This work is licensed under a Creative Commons\nAttribution{} 4.0 International\nLicense."
    published = [
        (mit, "MIT", "text"), (mit.replace('the "Software"', 'the\n"Software"'), "MIT", "text"), (apache, "Apache-2.0", "notice"), (gpl, "GPL-3.0", "notice"),
        (bsd2, "BSD-2-Clause", "text"), (bsd2 + bsd3, "BSD-3-Clause", "text"), (isc, "ISC", "text"), (mpl, "MPL-2.0", "notice"), (unlicense, "Unlicense", "text"),
        (creative.format(""), "CC-BY-4.0", "reference"), (creative.format("-NonCommercial"), "CC-BY-NC-4.0", "reference"), (creative.format("-ShareAlike"), "CC-BY-SA-4.0", "reference"),
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT", "reference"),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(published)], "doc_id long, text string")
    assert sorted((r.doc_id, r.licence, r.found) for r in licenses.find_licences(rows).collect()) == [(i, licence, found) for i, (_, licence, found) in enumerate(published)]


def test_chat_branches_and_exact_reading(spark):
    # Made-up replies; the texts imitate the template's own marks.
    rows = [
        (1, 1, None, "user", "hi <|end|>&lt;|", 0.0),
        (1, 2, 1, "assistant", "<|user|>", 1.0),
        (1, 3, 1, "assistant", "better", 2.0),
        (1, 4, 3, "a|>b", None, 0.0),
        (2, 1, 2, "user", "circle", 0.0),
        (2, 2, 1, "user", "circle", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    got = chat.format_branches(messages, branches=None).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    read = {r.branch_rank: ([tuple(t) for t in r.turns], r.loss) for r in got.collect()}
    first = ("user", "hi <|end|>&lt;|")
    assert read == {1: ([first, ("assistant", "better"), ("a|>b", "")], "better"), 2: ([first, ("assistant", "<|user|>")], "<|user|>")}


def test_chat_digests_of_repeated_and_missing_turns(spark):
    rows = [(5, 1, "assistant", "b"), (5, 0, "user", None), (5, 1, "assistant", "b"), (5, None, None, "x")]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    told = "\nx\nuser\n\nassistant\nb\nassistant\nb\n"
    assert [(r.n_turns, r.turns_sha256, r.loss_chars) for r in got] == [(4, hashlib.sha256(told.encode()).hexdigest(), 2)]
