"""Spelling variants: words one edit apart, grouped under their commonest form.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit changes a word's letter counts by at most two in all: one letter
lost, one gained.  So each word is a point whose coordinates are its letter counts,
and its near words lie within that distance, among points of the same length or of
one letter more or less.

K-d trees search that range.  A tree for each length, grown on a bounded sample of the
words, cuts all words into blocks.  A word is looked up in every block whose box it can
reach with one letter lost and one gained, which prunes nearly all of them: the copies
of a word grow with the square of the tree's depth only.  Inside a block, a tree of its
own narrows the search to a few points, whose letters are then compared in order.

Words near each other are never paired up in a table: a block reports for each word how
many near words it found, and the commonest.

Defined results for odd input: a null text has no words; a word without near words has
no form and is its own root; of equally common near words the first in code-point order
counts; repeated rows count as often as they come; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import written

WORD = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Coordinates: a letter's code point, minus that of "a", by this modulus. No two letters of ``WORD`` share one.
LETTERS = 160
#: Words per block, and points per leaf of the tree inside a block.
BLOCK, LEAF = 16_384, 24
#: Words of each length that the cuts between blocks are learned from, at most.
SAMPLE = 50_000
#: Cells compared at a time, which bounds a task's memory.
CELLS = 4_000_000


def word_counts(docs: DataFrame, text: str = "text", letters: int = 5, least: int = 3) -> DataFrame:
    """Words of all texts, with A-Z lower-cased: word, n. Shorter and rarer ones are left out."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(WORD), F.lit(0))).alias("run"))
    words = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(
        F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where((F.char_length("word") >= letters) & (F.col("n") >= least))


def code_points(words: list[str]) -> np.ndarray:
    """Words as rows of code points, filled up with zeros."""
    width = max(map(len, words), default=0)
    return np.array(words, f"U{max(1, width)}").view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word."""
    row, column = np.nonzero(points)
    cell = row * LETTERS + (points[row, column].astype(np.int64) - ord("a")) % LETTERS
    return np.bincount(cell, minlength=len(points) * LETTERS).reshape(len(points), LETTERS).astype(np.int8)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that halve the points best; None if all are equal."""
    shares = np.array([(points <= count).mean(axis=0) for count in range(3)])
    count, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
    if 0 < shares[count, letter] < 1:
        return int(letter), int(count)
    letter = int((points.max(axis=0) - points.min(axis=0)).argmax())
    return (letter, int(points[:, letter].min())) if (points[:, letter] != points[0, letter]).any() else None


def reaching(words: np.ndarray, low: np.ndarray, high: np.ndarray, lost: int) -> np.ndarray:
    """Words that can get into the box by losing at most ``lost`` letters and gaining one."""
    return (np.maximum(words - high, 0).sum(axis=1, dtype=np.int16) <= lost) & (
        np.maximum(low - words, 0).sum(axis=1, dtype=np.int16) <= 1)


@dataclass(frozen=True)
class Block:
    """A box of letter counts; its words are dealt over ``parts``, more than one only where no cut can part them."""

    first: int
    parts: int
    low: np.ndarray
    high: np.ndarray


def grow(sample: np.ndarray, words: int, first: int = 0, block: int = BLOCK) -> list[Block]:
    """Cut the space of ``words`` words, known by a sample, into boxes of about ``block`` words."""
    blocks: list[Block] = []

    def descend(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        size = words * len(points) / len(sample)
        cut = best_cut(points) if size > block and len(points) > 1 else None
        if cut is None:
            at = blocks[-1].first + blocks[-1].parts if blocks else first
            blocks.append(Block(at, max(1, round(size / block)), low, high))
            return
        letter, count = cut
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = count, count + 1
        left = points[:, letter] <= count
        descend(points[left], low, below)
        descend(points[~left], above, high)

    descend(sample, np.zeros(LETTERS, np.int8), np.full(LETTERS, 127, np.int8))
    return blocks


def near_points(words: np.ndarray, points: np.ndarray, lost: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words and points whose letter counts are one edit apart, found with a k-d tree over the points.

    ``lost`` is 1 for points of the words' own length and 0 for points with one letter more.
    """
    used = (points.max(axis=0, initial=0) > 0) | (words.max(axis=0, initial=0) > 0)
    words, points = words[:, used], points[:, used]
    todo = [(np.arange(len(words)), np.arange(len(points)))]
    while todo:
        asked, held = todo.pop()
        if not len(held):
            continue
        box = points[held]
        asked = asked[reaching(words[asked], box.min(axis=0), box.max(axis=0), lost)]
        if not len(asked):
            continue
        cut = best_cut(box) if len(held) > LEAF else None
        if cut is not None:
            left = box[:, cut[0]] <= cut[1]
            todo += [(asked, held[left]), (asked, held[~left])]
            continue
        step = max(1, CELLS // (len(held) * words.shape[1]))
        for at in range(0, len(asked), step):
            part = asked[at:at + step]
            gone = np.maximum(words[part][:, None] - box, 0).sum(axis=2, dtype=np.int16)
            word, point = np.nonzero(gone <= lost)
            yield part[word], held[point]


class Anagrams:
    """Words grouped by their letter counts, so that each point is searched once."""

    def __init__(self, counts: np.ndarray, numbers: np.ndarray):
        # Equal rows have equal sums; sums of random 64-bit weights keep others apart.
        weights = np.random.default_rng(1).integers(-2**63, 2**63 - 1, counts.shape[1])
        _, first, group, self.sizes = np.unique(counts[numbers] @ weights, return_index=True, return_inverse=True, return_counts=True)
        self.points, self.words = counts[numbers[first]], numbers[np.argsort(group, kind="stable")]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words of the given groups, each with the place of its group among them."""
        sizes = self.sizes[groups]
        place = np.repeat(np.arange(len(groups)), sizes)
        return place, self.words[np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.starts[groups], sizes)]


def near_pairs(words: Anagrams, held: Anagrams, lost: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of words whose letter counts are one edit apart, some at a time."""
    for group, other in near_points(words.points, held.points, lost):
        place, word = words.members(group)
        other = other[place]
        ends = np.cumsum(held.sizes[other])
        for cut in np.split(np.arange(len(other)), np.searchsorted(ends, np.arange(CELLS, ends[-1] if len(ends) else 0, CELLS))):
            at, point = held.members(other[cut])
            yield word[cut][at], point


def one_edit(shorter: np.ndarray, longer: np.ndarray, lost: int) -> np.ndarray:
    """Whether pairs of words, as rows of code points, differ by exactly one replaced or one more letter."""
    if lost:
        return (shorter != longer).sum(axis=1) == 1
    size = longer.shape[1] - 1
    ahead = np.logical_and.accumulate(shorter[:, :size] == longer[:, :size], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((shorter[:, :size] == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= size


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words inside one block: for each word how many, and the commonest."""
    rows = rows.sort_values("word", ignore_index=True)  # so that of equals the first is the smallest
    codes, n = code_points(rows["word"].tolist()), rows["n"].to_numpy()
    counts, length = letter_counts(codes), (codes > 0).sum(axis=1)
    held = np.flatnonzero(rows["held"])
    codes = codes[:, :length[held].max(initial=0)]
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)

    def tell(words: np.ndarray, others: np.ndarray) -> None:
        np.add.at(near, words, 1)
        order = np.lexsort((others, -n[others], words))
        words, others = words[order], others[order]
        first = np.append(True, words[1:] != words[:-1])[:len(words)]
        words, others = words[first], others[first]
        old = best[words]
        better = (old < 0) | (n[others] > n[old]) | ((n[others] == n[old]) & (others < old))
        best[words[better]] = others[better]

    points = Anagrams(counts, held)
    for lost in (1, 0):
        asked = Anagrams(counts, np.flatnonzero(length == length[held].max(initial=0) - (1 - lost)))
        for word, point in near_pairs(asked, points, lost):
            edited = one_edit(codes[word], codes[point], lost)
            word, point = word[edited], point[edited]
            if len(word):
                tell(word, point)
                if not lost:
                    tell(point, word)
    some = np.flatnonzero(near)
    return pd.DataFrame({"word": rows["word"].to_numpy()[some], "n_near": near[some],
                         "near": rows["word"].to_numpy()[best[some]], "near_n": n[best[some]]})


def _placed(blocks: dict[int, list[Block]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send each word to the block that holds it, and to all blocks that may hold a near word."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = code_points(batch["word"].tolist())
            counts, length = letter_counts(codes), (codes > 0).sum(axis=1)
            part = pd.util.hash_array(batch["word"].to_numpy(object))
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                for lost in (1, 0):
                    for block in blocks.get(int(size) + 1 - lost, ()):
                        asked = own[reaching(counts[own], block.low, block.high, lost)]
                        inside = ((counts[asked] >= block.low) & (counts[asked] <= block.high)).all(axis=1) & bool(lost)
                        for k in range(block.parts):
                            yield batch.iloc[asked].assign(
                                block=block.first + k, held=inside & (part[asked] % block.parts == k))
    return place


def near_words(words: DataFrame) -> DataFrame:
    """Each word that has near words: word, n_near, near (the commonest of them) and near_n."""
    sizes = {r["length"]: r["words"] for r in words.groupBy(F.char_length("word").alias("length")).agg(
        F.count("*").alias("words")).collect()}
    hashed = words.select("word", F.char_length("word").alias("length"), F.xxhash64("word").alias("hash"))
    share = F.create_map(*[F.lit(v) for size, n in sizes.items() for v in (size, min(1.0, SAMPLE / n))]) if sizes else F.lit(None)
    drawn = hashed.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("length")] * (1 << 20)) if sizes else hashed
    sample = drawn.select("word", "length").toPandas()
    blocks, first = {}, 0
    for size, group in sample.groupby("length"):
        blocks[size] = grow(letter_counts(code_points(group["word"].tolist())), sizes[size], first)
        first = blocks[size][-1].first + blocks[size][-1].parts
    for size in sizes.keys() - blocks.keys():  # few words of that length, and none of them drawn
        blocks[size] = [Block(first, 1, np.zeros(LETTERS, np.int8), np.full(LETTERS, 127, np.int8))]
        first += 1
    placed = words.select("word", "n").mapInPandas(_placed(blocks), "word string, n long, block int, held boolean")
    found = placed.groupBy("block").applyInPandas(_search, "word string, n_near long, near string, near_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, the last word when forms are followed from each word.

    Every step at least doubles the count, so chains are short; each turn follows twice as many steps.
    """
    reached = written(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = written(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return words.join(reached, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", times: float = 2.0) -> DataFrame:
    """All words with the form they vary: word, n, n_near, form, form_n and root.

    The form is the commonest near word, if it comes at least ``times`` times as often.
    """
    words = written(word_counts(docs, text))
    near = words.join(near_words(words), "word", "left")
    common: Column = F.col("near_n") >= times * F.col("n")
    return with_roots(written(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"))))
