"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent character n-grams (one to
three characters of a word with a blank on each side), most frequent first.  A
document gets its own list, and the language whose profile is nearest wins: the
distance adds up how many places each n-gram is out of place, with the full
length of a profile for an n-gram that is missing there.

Profiles are learned from all labelled texts given.  Only the text decides a
prediction.

Defined results for odd input: a null text, or one without a letter, is ``und``
with score 0, as is every text when there are no labelled ones; ties go to the
n-gram or language that sorts first; repeated rows are predicted alike.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
_BITS = 21  # of a code point


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, as numbers, with their counts; none without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    letter = np.concatenate([[False], _letters()[codes], [False, False]])
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.where(letter, np.concatenate([[0], codes, [0, 0]]), 32).astype(np.uint64)
    one, two, three = codes[:-2], codes[1:-1], codes[2:]
    here, then = letter[:-2], letter[1:-1]
    bits = np.uint64(_BITS)
    pairs = (one << bits) | two
    grams = np.concatenate([one[here], pairs[here | then], ((pairs << bits) | three)[then]])
    return np.unique(grams, return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.lexsort((grams, -counts))[:size]]


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict[str, list[int]]:
    """Profiles from all rows with a language: n-grams are counted per batch, then summed and ranked by Spark."""
    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                found = [ngrams(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([c for _, c in found]), len(grams))
                yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": sums.astype(np.int64)})

    rows = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    counted = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.where(F.col("rank") <= size).collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class _Ranks:
    """The place of every known n-gram in every profile."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = list(profiles), size
        self.grams = np.unique(np.concatenate([np.array(p, np.uint64) for p in profiles.values()]))
        self.places = np.full((len(self.grams) + 1, len(profiles)), -1)
        for k, profile in enumerate(profiles.values()):
            self.places[np.searchsorted(self.grams, np.array(profile, np.uint64)), k] = np.arange(len(profile))

    def nearest(self, text: str | None) -> tuple[str, float]:
        grams = _top(*ngrams(text), self.size)
        if not len(grams):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, grams)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != grams)] = len(self.grams)
        places = self.places[at]
        far = np.where(places < 0, self.size, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(np.argmin(far))
        return self.names[best], 1 - float(far[best]) / (self.size * len(grams))


def predict(text: Column, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """struct<lang, score>: the nearest language, and 1 minus the distance as a share of the largest possible."""
    ranks = _Ranks(profiles, size) if profiles else None

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ranks.nearest(t) if ranks else (UNKNOWN, 0.0) for t in texts], columns=["lang", "score"])

    return nearest(text)
