"""Benchmark decontamination: find which texts hold passages of benchmark items.

Texts are cut into words and every run of five words is hashed.  Winnowing keeps the
smallest hash of each window of six runs, about two of seven, as fingerprints.  Two
texts that share ten words in a row share all runs inside them, so they also share
the smallest one: no shared passage of that length can be missed.  Fingerprints of
the texts are joined with those of the items, and each hit is extended word by word
to both sides; it counts if at least ten words in a row are equal.

An item of fewer than ten words must occur as a whole; runs of just its length are
looked up for it.

The texts are read once.  Each fingerprint carries the few words around it that an
extension can need, so texts are never shuffled or joined.

Defined results for odd input: a null text, or one without words, has no words and
no hits, and an item like that is never found; a row repeated with the same id and
text is reported once; items that share an id are one item; an item without an id
marks words, but is not listed; without items, no word is hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import written
from rillet.llm.text_stats import let

#: Words of a passage that counts, and of a hashed run.
PASSAGE, RUN = 10, 5
#: How far an extension can have to go: every passage around a run lies within so many more words.
REACH = PASSAGE - RUN
#: Hashes and ids of an index, 8 bytes each, that are broadcast; larger ones are joined by shuffle.
MOST_RUNS = 5_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that are neither letters nor digits.
_SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of digits, letters with A-Z lower-cased, and non-ASCII characters."""
    spaced = F.translate(text, _CAPITALS + _SIGNS, _CAPITALS.lower() + " " * len(_SIGNS))
    return F.transform(F.filter(F.split(F.coalesce(spaced, F.lit("")), " "), lambda word: word != ""),
                       lambda word: F.xxhash64(word))


def _runs(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))


def _entry(run: Column, length: int, at: Column, before: Column, after: Column) -> Column:
    """One fingerprint; ``length`` is how many words in a row make it a hit."""
    return F.struct(run.alias("run"), F.lit(length).alias("length"), at.cast("int").alias("at"),
                    before.alias("before"), after.alias("after"))


def fingerprints(words: Column) -> Column:
    """The runs kept by winnowing, each with its place and up to five words before it, nearest first, and after it."""
    def lowest(runs: Column) -> Column:
        windows = F.slice(runs, 1, F.greatest(F.size(runs) - REACH, F.lit(0)))
        return F.transform(windows, lambda _, i: F.least(*[F.get(runs, i + k) for k in range(REACH + 1)]))

    def kept(runs: Column, low: Column) -> Column:
        # A run is the smallest of a window exactly if the largest of its windows' minima is its own hash.
        places = F.filter(F.transform(runs, lambda run, i: F.when(
            F.greatest(*[F.get(low, i - k) for k in range(REACH + 1)]) == run, i)), lambda i: i.isNotNull())
        return F.transform(places, lambda i: _entry(
            F.get(runs, i), PASSAGE, i, F.reverse(F.slice(words, F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH)))),
            F.slice(words, i + RUN + 1, F.lit(REACH))))

    return let(_runs(words, RUN), lambda runs: let(lowest(runs), lambda low: kept(runs, low)))


def whole_runs(words: Column, length: int) -> Column:
    """Every run of ``length`` words, as entries like those of ``fingerprints``."""
    nothing = F.array().cast("array<bigint>")
    return F.transform(_runs(words, length), lambda run, i: _entry(run, length, i, nothing, nothing))


def benchmark_index(items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """Fingerprints of all items, with the sorted ids of the items that hold each."""
    words = items.select(F.col(f"`{key}`").cast("string").alias("item"), word_hashes(F.col(f"`{text}`")).alias("words"))
    entries = F.when(F.size("words") >= PASSAGE, fingerprints(F.col("words")))
    for length in range(1, PASSAGE):
        entries = entries.when(F.size("words") == length, whole_runs(F.col("words"), length))
    told = words.select("item", F.explode(entries).alias("e")).select("item", "e.*")
    return written(told.groupBy("run", "length", "before", "after").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _equal(ours: str, theirs: str) -> Column:
    """How many words of two lists are equal before the first difference."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(span["stop"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("words"),
        F.greatest(seen["end"], span["stop"]).alias("end")))["words"]


def find_passages(docs: DataFrame, index: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_words, n_hit (words inside shared passages), spans and items (sorted ids).

    A span is a passage that the text shares with an item, from word ``start``
    up to, but not including, ``stop``.
    """
    size = index.agg(F.count("*").alias("rows"), F.sum(F.size("before") + F.size("after") + F.size("items")).alias("values"),
                     F.collect_set(F.when(F.col("length") < PASSAGE, F.col("length"))).alias("short")).first()
    words = docs.select(F.col(f"`{key}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("digest"),
                        word_hashes(F.col(f"`{text}`")).alias("words"))
    # One more entry stands for the text itself, so that texts without a hit stay.
    nothing = F.lit(None).cast("array<bigint>")
    itself = F.array(_entry(F.xxhash64("id", "digest"), 0, F.size("words"), nothing, nothing))
    entries = F.concat(itself, fingerprints(F.col("words")), *[whole_runs(F.col("words"), length) for length in sorted(size["short"])])
    told = words.select("id", "digest", F.explode(entries).alias("e")).select("id", "digest", "e.*")

    # Nearly all fingerprints meet no item: they are dropped by their hash alone.
    known = index.select("run", "length").distinct().withColumn("known", F.lit(True))
    known = F.broadcast(known) if size["rows"] <= MOST_RUNS else known
    met = told.join(known, ["run", "length"], "left").where("known OR length = 0").drop("known")
    theirs = index.withColumnsRenamed({"before": "their_before", "after": "their_after"})
    theirs = F.broadcast(theirs) if (size["values"] or 0) <= MOST_RUNS else theirs
    hits = met.join(theirs, ["run", "length"], "left").select(
        "id", "digest", "length", "at", "items", _equal("before", "their_before").alias("left"),
        _equal("after", "their_after").alias("right"))
    start, width = F.col("at") - F.col("left"), F.when(F.col("length") < PASSAGE, F.col("length")).otherwise(RUN)
    stop = F.col("at") + width + F.col("right")
    span = F.when((F.col("length") > 0) & (stop - start >= F.col("length")), F.struct(
        start.cast("int").alias("start"), stop.cast("int").alias("stop")))
    found = hits.select("id", "digest", F.when(F.col("length") == 0, F.col("at")).alias("n_words"), span.alias("span"),
                        F.when(span.isNotNull(), F.col("items")).alias("items"))
    return found.groupBy("id", "digest").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).select(
        F.col("id").alias(key), "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"), "spans", "items")
