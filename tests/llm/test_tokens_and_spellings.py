"""Token counts, token alignment and spelling variants against plain-Python versions on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sessionlens.llm import alignment, spellings, token_counts
from sessionlens.llm.hashing import text_bytes

SCHEMA = "doc_id long, text string, n_tokens string, word string"


def _file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def made_up_texts() -> list[str | None]:
    """Invented texts out of pieces on which tokenizers differ, with repeated and very long ones."""
    rng = random.Random(3)
    parts = ["'s", "'re", "'", "'ll", " ", "  ", "\n", "\t", "\xa0", "　", "a", "the", " the", "é", "ß", "中", "文", "9", "12", "!", "...", "<|endoftext|>", "</s>", "😀", "▁", "ve"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    long = ["a" * 3000, "ab" * 900, "中" * 700, " " * 999, "".join(rng.choices("abcdefgh", k=5000)), "the cat's hat " * 3000]
    return [None, "", "<|endof", "text|>", *texts, *long, *texts[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i % 50 else None, t, "own", "own") for i, t in enumerate(made_up_texts())], SCHEMA)


@pytest.fixture(scope="module")
def library():
    import tokenizers

    return tokenizers.Tokenizer.from_file(_file("byte_bpe_50k.json"))


def test_token_counts_equal_the_library(docs, library):
    got = token_counts.count_documents(docs, token_counts.Vocabulary.load(_file("byte_bpe_50k.json"))).collect()
    want = [(i if i % 50 else None, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(made_up_texts())]
    assert Counter(map(tuple, got)) == Counter(want)


def test_slices_and_forgotten_states_change_no_count(library, monkeypatch):
    machine = token_counts.Transducer(token_counts.Vocabulary.load(_file("byte_bpe_50k.json")), most_states=50)
    monkeypatch.setattr(token_counts, "SLICE", 700)
    texts = made_up_texts()
    got = token_counts.count_tokens(machine, *text_bytes(pa.array(texts)))
    assert got.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.Vocabulary.load(_file("word_bpe_49k.json"))


def _by_hand(texts, library, model):
    """Tokens, groups and links of each text, found by walking along both token lists."""
    letters = token_counts.byte_letters()
    library.encode_special_tokens = True
    out = []
    for t in texts:
        whole = (" " + (t or "")).encode()
        a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i in model.encode(t or "") for p in [model.id_to_piece(i)]]
        if not t or any(b"".join(s for _, s in side) != whole for side in (a, b)):
            out.append((0, 0, [], ""))
            continue
        groups, sides, ends, at = [], ([], []), [0, 0], [0, 0]
        while at[0] < len(a) or at[1] < len(b):
            k = 0 if ends[0] <= ends[1] and at[0] < len(a) else 1
            token, spelled = (a, b)[k][at[k]]
            sides[k].append(token)
            ends[k] += len(spelled)
            at[k] += 1
            if ends[0] == ends[1]:
                groups.append(sides)
                sides = ([], [])
        named = ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)
        out.append((len(a), len(b), [(x[-1], y[-1]) for x, y in groups], hashlib.sha256(named.encode()).hexdigest()))
    return out


def test_token_alignment(docs, library):
    import sentencepiece

    model_file = _file("piece_bpe_32k.model")
    found = _by_hand(made_up_texts(), library, sentencepiece.SentencePieceProcessor(model_file=model_file))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [
        (i if i % 50 else None, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, (n_a, n_b, links, digest) in enumerate(found)
    ]
    first, second = alignment.Tokenizer.byte_level(_file("byte_bpe_50k.json")), alignment.Tokenizer.sentence_piece(model_file)
    got = alignment.align_documents(docs, first, second).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert alignment.align_documents(docs.limit(0), first, second).collect() == []


def test_linked_tokens_are_known_from_the_vocabularies():
    pairs = alignment.linkable_pairs([b"", b"ab", b"b", b"c"], [b"b", b"xab", b"", b"d"])
    assert pairs.tolist() == [4, 5, 8, 9] and pairs.dtype == np.int64


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))): rng.choice([4, 5, 6, 30, 31, 200, 1100]) for _ in range(500)}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)] * 9
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in kept if _one_edit(w, x)] for w in kept}
    form = {w: min(found, key=lambda x: (-kept[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in form.items() if kept[x] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()}
    counted = spellings.count_words(spark.createDataFrame(rows, "word string"))
    assert {tuple(r) for r in spellings.group_variants(counted).collect()} == want
    assert any(w in form and form[w] in form for w in form)
    assert spellings.group_variants(counted.limit(0)).collect() == []


def test_letter_runs(spark):
    rows = spark.createDataFrame([(1, "Ab-É9ß x", "own"), (2, None, "own"), (3, "", "own")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spellings.letter_runs(rows).collect()] == [(1, "ab"), (1, "É"), (1, "ß"), (1, "x")]
