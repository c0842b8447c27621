"""Spelling variants against a comparison of all pairs. All words are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from rillet.llm import spelling_variants

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def expected(texts):
    counts = Counter(w.translate(CAPITALS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        others = sorted((o for o in counts if near(word, o)), key=lambda o: (-counts[o], o))
        form = others[0] if others and counts[others[0]] >= 2 * n else None
        rows[word] = [n, len(others), form, counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    return rows


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    return {r["word"]: [r["n"], r["n_near"], r["form"], r["form_n"], r["root"]]
            for r in spelling_variants.spelling_variants(docs).collect()}


@pytest.mark.parametrize("block", [spelling_variants.BLOCK, 20])
def test_variants_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants.grow, "__defaults__", (0, block))
    rng = np.random.default_rng(6)
    drawn = ["".join(rng.choice(list("abcÉé"), rng.integers(5, 7))) for _ in range(400)]  # few letters: many are near, many anagrams
    often = 1 / np.arange(1, 401)
    texts = [" ".join(rng.choice(drawn, 1500, p=often / often.sum())) for _ in range(8)] + [None, "", "Ab, abcde-abcde ABCDE", "color colour " * 3 + "colour " * 9]
    want = expected(texts)
    assert len(want) > 200 and any(r[4] != r[2] for r in want.values() if r[2])
    assert found(spark, texts) == want


def test_equal_letters_in_large_numbers():
    # 720 orders of six letters cannot be parted by counts, so their block is dealt over parts.
    points = np.repeat(spelling_variants.letter_counts(spelling_variants.code_points(["abcdef"])), 720, axis=0)
    blocks = spelling_variants.grow(points, 720, 5, 100)
    assert [(b.first, b.parts) for b in blocks] == [(5, 7)]


def test_without_words(spark):
    assert found(spark, []) == {} and found(spark, [None, "a b c"]) == {}
