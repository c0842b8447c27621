"""Shared passages against a plain comparison of word runs. All texts are made up."""

import re

import numpy as np

from rillet.llm import decontamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items):
    """Words of a text, words inside an occurring window, and the items that have one."""
    ours, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        width = min(10, len(theirs))
        windows = {tuple(theirs[i:i + width]) for i in range(len(theirs) - width + 1)} if width else set()
        at = [i for i in range(len(ours) - width + 1) if tuple(ours[i:i + width]) in windows]
        hit.update(k for i in at for k in range(i, i + width))
        if at and item is not None:
            found.add(str(item))
    return len(ours), len(hit), sorted(found)


def check(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, items string, id string")
    index = decontamination.benchmark_index(spark.createDataFrame(items, "item_id long, text string"))
    rows = decontamination.find_passages(docs, index).orderBy("doc_id").collect()
    got = [(r["n_words"], r["n_hit"], r["items"]) for r in rows]
    assert got == [expected(t, items) for t in texts]
    return rows


def test_passages_against_all_windows(spark):
    rng = np.random.default_rng(4)
    draw = lambda n: " ".join(rng.choice(["a", "b", "É", "é", "c1", "d"], n))  # few words, so that runs repeat
    items = [(i, draw(int(rng.integers(10, 40)))) for i in range(12)] + [(5, draw(12)), (None, draw(15))]
    texts = [draw(60) for _ in range(20)]
    for n in (9, 10, 11, 14):  # the start, the middle and the end of an item
        texts += [f"x {' '.join(words(items[3][1])[k:][:n]).upper()}! y" for k in (0, 2)] + [" ".join(words(items[4][1])[-n:])]
    assert any(r["n_hit"] for r in check(spark, texts, items))


def test_short_items_occur_as_a_whole(spark):
    items = [(1, "To be, or not"), (2, "Five words are in here"), (3, "one"), (4, None), (5, " !"), (6, "a b c d e f g h i")]
    check(spark, [None, "", "...", "to BE or not to be", "to be or", "one, five words are in here one", "a b c d e f g h", "a b c d e f g h i j"], items)


def test_without_rows(spark):
    check(spark, ["some text"], [])
    check(spark, [], [(1, "some text")])


def test_spans_and_repeated_rows(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {item} so"), (1, f"so {item} so"), (None, "so")], "doc_id long, text string")
    rows = decontamination.find_passages(docs, decontamination.benchmark_index(
        spark.createDataFrame([(7, item)], "item_id long, text string"))).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_hit"], [tuple(s) for s in r["spans"]]) for r in rows] == [(None, 0, []), (1, 11, [(1, 12)])]
