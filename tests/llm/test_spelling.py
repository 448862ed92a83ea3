"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from mirrorsync.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def brute_force(texts: list) -> dict:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    uses = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in uses.items() if len(w) >= 7 and k >= 2}
    near = {w: [u for u in n if abs(len(u) - len(w)) < 2 and one_edit(w, u)] for w in n}
    form = {w: min(us, key=lambda u: (-n[u], u)) if us else None for w, us in near.items()}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    """Random words of few letters, with edits at every place; long runs; accents, capitals and odd texts."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcé"), n)) for n in rng.integers(5, 10, 300)]
    base = ["Straßenbahn", "gardens", "mountains", "ÉCOLIERS", "aaaaaaaaaa"]
    for size in (31, 32, 33, 34, 200):
        base.append("".join(rng.choice(list("xyz"), size)))
    for word in base:
        for place in range(len(word) + 1) if len(word) < 20 else (0, 1, len(word) // 2, len(word) - 1, len(word)):
            words += [word[:place] + word[place + 1 :], word[:place] + "q" + word[place:], word[:place] + "é" + word[place + 1 :]]
    uses = [w for i, w in enumerate(words) for _ in range(1 + i % 4)] + base * 12 + ["gardenss"] * 250 + ["gardensss"] * 2600
    rng.shuffle(uses)
    return [" ".join(uses[i : i + 50]) for i in range(0, len(uses), 50)] + [None, "", "short words", "gardens,gardens\U0001f600gardens1gardens_x"]


def test_variants_match_all_pairs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, word string, n int").repartition(3)
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    assert found == brute_force([*texts, texts[0]])


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, "a few tiny words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
