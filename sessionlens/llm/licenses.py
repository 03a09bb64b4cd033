"""Licence recognition: known sentences become identifiers, and ordered rules match their sequence.

A document is searched for the sentences that licences are made of, from a
small table.  Only their letters and digits count, in any case, so a sentence
is found however its lines are wrapped, indented or marked as a comment; it
must begin and end where a sentence can.  A rule names a licence and the sentences it needs, in order, with
other text allowed between them.  Rules are tried from top to bottom, so the
full text of a licence is told from a mere reference to it.

Documents without a known sentence, and those with NULL or empty text, have no
row.  Rows that repeat an id are reported together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-reference": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-reference": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");", "SPDX-License-Identifier: Apache-2.0"],
    "apache-compliance": ["you may not use this file except in compliance with the License."],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl3-reference": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "cc-by-nc-reference": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-reference": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-reference": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "mpl-reference": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "spdx-bsd3": ["SPDX-License-Identifier: BSD-3-Clause"],
    "spdx-bsd2": ["SPDX-License-Identifier: BSD-2-Clause"],
    "spdx-mpl": ["SPDX-License-Identifier: MPL-2.0"],
    "spdx-isc": ["SPDX-License-Identifier: ISC"],
    "gpl2-free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "gpl2-reference": ["SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "lgpl21-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "lgpl21-reference": ["SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl3-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl3-reference": ["SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "zlib-origin": ["The origin of this software must not be misrepresented; you must not claim that you wrote the original software."],
    "epl2-reference": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "cc0-reference": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}

#: Licence, what was found of it, and the sentences needed in order; the first rule that matches a licence counts.
RULES = [
    ("MIT", "text", ["mit-grant", "mit-notice"]),
    ("MIT", "reference", ["mit-reference"]),
    ("Apache-2.0", "notice", ["apache-reference", "apache-compliance", "apache-copy"]),
    ("Apache-2.0", "reference", ["apache-reference"]),
    ("GPL-3.0", "notice", ["gpl-free", "gpl-warranty"]),
    ("GPL-3.0", "reference", ["gpl3-reference"]),
    ("GPL-3.0", "reference", ["gpl-free"]),
    ("BSD-3-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", "text", ["isc-grant"]),
    ("MPL-2.0", "notice", ["mpl-reference"]),
    ("Unlicense", "text", ["unlicense-grant"]),
    ("BSD-3-Clause", "reference", ["spdx-bsd3"]),
    ("BSD-2-Clause", "reference", ["spdx-bsd2"]),
    ("MPL-2.0", "reference", ["spdx-mpl"]),
    ("ISC", "reference", ["spdx-isc"]),
    ("GPL-2.0", "notice", ["gpl2-free", "gpl-warranty"]),
    ("GPL-2.0", "reference", ["gpl2-reference"]),
    ("GPL-2.0", "reference", ["gpl2-free"]),
    ("LGPL-2.1", "reference", ["lgpl21-free"]),
    ("LGPL-2.1", "reference", ["lgpl21-reference"]),
    ("AGPL-3.0", "notice", ["agpl3-free", "gpl-warranty"]),
    ("AGPL-3.0", "reference", ["agpl3-free"]),
    ("AGPL-3.0", "reference", ["agpl3-reference"]),
    ("Zlib", "text", ["zlib-grant", "zlib-origin"]),
    ("EPL-2.0", "reference", ["epl2-reference"]),
    ("CC0-1.0", "reference", ["cc0-reference"]),
    ("CC-BY-NC-4.0", "reference", ["cc-by-nc-reference"]),
    ("CC-BY-SA-4.0", "reference", ["cc-by-sa-reference"]),
    ("CC-BY-4.0", "reference", ["cc-by-reference"]),
]

#: A sentence ends at a blank after its last mark, or at a line break that no lower-case letter follows.
SENTENCE_BREAK = r"(?<=[.!?;:])\s+(?=\p{Lu})|(?<=[.!?;])\s*\n\s*|\n(?![\s#*/;]*[a-z])"


def sentence_pattern(known: dict[str, list[str]]) -> str:
    """A pattern for the known sentences, the longest first, with anything but letters and digits between their words.

    A sentence begins after a break, and ends before one or at the end of any line.
    """
    spelt = {tuple(re.findall(r"[^\W_]+", text)) for texts in known.values() for text in texts}
    gap = r"[^\p{L}\p{N}]"
    either = "|".join(f"{gap}++".join(w) for w in sorted(spelt, key=lambda w: (-len(w), w)))
    return rf"(?:\A|{SENTENCE_BREAK}){gap}*+(?iu:{either})(?={gap}*?(?:\z|\n|{SENTENCE_BREAK}))"


def sentences(text: Column, known: dict[str, list[str]]) -> Column:
    """The known sentences in a text, in order, with their words as written there.

    Many blank lines or lines of mere signs would each be tried as a beginning
    and read to their end, so such a run of lines becomes a single break first.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"\n[\s#*/]++", "\n")
    # Where lines still hold only other signs, one of them breaks the text in any case.
    text = F.regexp_replace(text, r"\n[^\p{L}\p{N}]*\n", ".\n")
    return F.regexp_extract_all(text, F.lit(sentence_pattern(known)), F.lit(0))


def normalised(sentence: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_table(spark: SparkSession, known: dict[str, list[str]]) -> DataFrame:
    """Normalised sentences and their identifiers; as many rows as the given lists hold."""
    rows = [(name, text) for name, texts in known.items() for text in texts]
    return spark.createDataFrame(rows, "sentence_id string, text string").select("sentence_id", normalised(F.col("text")).alias("sentence")).distinct()


def find_licences(docs: DataFrame, known: dict[str, list[str]] | None = None, rules: list[tuple[str, str, list[str]]] | None = None) -> DataFrame:
    """``doc_id, licence, found, sentence_ids``: one row per document and licence.

    Where a text licence contains all sentences of a shorter one, the longer
    one alone is reported.
    """
    spark = docs.sparkSession
    known, rules = known or SENTENCES, rules or RULES
    table = sentence_table(spark, known)
    hits = (
        docs.select("doc_id", F.posexplode(sentences(F.col("text"), known)).alias("at", "sentence"))
        .select("doc_id", "at", normalised(F.col("sentence")).alias("sentence"))
        .join(F.broadcast(table), "sentence")
    )
    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "sentence_id")))["sentence_id"].alias("sentence_ids"))
    told = found.withColumn("sequence", F.array_join(F.transform("sentence_ids", lambda s: F.concat(F.lit(" "), s, F.lit(" "))), ""))
    ordered = spark.createDataFrame(
        [(i, licence, what, ids[0], "%".join(["", *[f" {x} " for x in ids], ""]), len(ids)) for i, (licence, what, ids) in enumerate(rules)],
        "rule int, licence string, found string, sentence_id string, pattern string, length int",
    )
    matched = (
        told.select("doc_id", "sentence_ids", "sequence", F.explode(F.array_distinct("sentence_ids")).alias("sentence_id"))
        .join(F.broadcast(ordered), "sentence_id")
        .filter(F.like("sequence", F.col("pattern")))
        .groupBy("doc_id", "sentence_id", "sentence_ids")
        .agg(F.min(F.struct("rule", "licence", "found")).alias("m"))
    )
    return matched.groupBy("doc_id", F.col("m.licence").alias("licence"), "sentence_ids").agg(F.min(F.struct("m.rule", "m.found")).alias("m")).select(
        "doc_id", "licence", F.col("m.found").alias("found"), "sentence_ids"
    )
