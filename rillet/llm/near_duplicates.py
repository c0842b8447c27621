"""Near-duplicate documents by MinHash, with every link confirmed on full shingle sets.

A text is lower-cased (A-Z) and cut into words; its set holds the distinct runs of
five words.  One permutation hashes the set into 128 bins and keeps the smallest
value of each; an empty bin borrows from the first filled one in an order of its
own, the optimal densification.  Four bins make a band, and texts that share a
band meet in a bucket.

Texts with equal sets are one class from the start, so a group of copies costs as
much as one text.  In each bucket, the candidates form a star: everyone is compared
with the smallest id only.  A star can miss a link between two of its rays, so what
a bucket still holds in separate components is compared again: in small buckets all
with all, in large ones with a random member, again and again, until a turn finds no
further link.  That joins large groups of near copies cheaply.  What large buckets
then still hold apart is searched exactly, by rare shingles: two similar texts share
one among the first few of each, with the rarest in front.  Texts that have only a
common passage in common do not meet there, however many they are.

At a similarity of 0.75, two texts share no bucket with a chance of about 1 in
200,000; at 0.85 it is below 1 in 10 billion.

Defined results for odd input: a null text, or one without words, has an empty set
and is linked with nothing; with fewer than five words the whole sequence is the one
shingle; rows that share an id count as one document; a null id is linked with
nothing and kept.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from rillet.llm.components import components
from rillet.llm.tables import bounded, written

WIDTH, PERCENT = 5, 75
BINS, ROWS = 128, 4
#: Up to so many members, all pairs of a bucket are compared.
SMALL = 16
#: Shingles are counted by their first bits, in so many slots.
SLOT_BITS = 20
#: Lower edges of the classes of set sizes, each a tenth above the one before.
_EDGES = np.unique(np.ceil(1.1 ** np.arange(300)).astype(np.int64))
_MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX[1]
    values = (values ^ (values >> np.uint64(27))) * _MIX[2]
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    if not width:
        return hashes
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        joined = joined * _MIX[0] + hashes[at:at + len(joined)]
    return np.unique(_scramble(joined))


@functools.cache
def _lenders() -> np.ndarray:
    """For each bin, the order in which it asks others when it is empty."""
    rng = np.random.default_rng(3)
    return np.array([rng.permutation(BINS) for _ in range(BINS)])


def bands(found: np.ndarray) -> np.ndarray:
    """The band keys of a nonempty shingle set."""
    width = np.uint64(64 - BINS.bit_length() + 1)
    edges = np.searchsorted(found, np.arange(BINS, dtype=np.uint64) << width)
    filled = np.diff(np.append(edges, len(found))) > 0
    lender = np.where(filled, np.arange(BINS), _lenders()[np.arange(BINS), filled[_lenders()].argmax(axis=1)])
    values = found[edges[lender]].reshape(-1, ROWS)
    keys = np.arange(len(values), dtype=np.uint64)
    for column in values.T:
        keys = _scramble(keys * _MIX[0] + column)
    return keys


_SKETCH = (StructType().add("n_shingles", LongType()).add("digest", BinaryType())
           .add("bands", ArrayType(LongType())))


@F.pandas_udf(_SKETCH)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                     bands(found).astype(np.int64)) if len(found) else (0, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])


@F.pandas_udf(BooleanType())
def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' full sets reach the similarity."""
    sets = functools.lru_cache(64)(shingles)

    def linked(a: str, b: str) -> bool:
        one, two = sets(a), sets(b)
        both = len(np.intersect1d(one, two, assume_unique=True))
        return 100 * both >= PERCENT * (len(one) + len(two) - both)

    return pd.Series([linked(a, b) for a, b in zip(left, right)], dtype=bool)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (u, v) whose texts are similar."""
    left = pairs.join(texts.select(F.col("id").alias("v"), F.col("text").alias("right")), "v")
    return left.join(texts.select(F.col("id").alias("u"), F.col("text").alias("left")), "u").where(
        _similar("left", "right")).select("u", "v")


def _apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets that still hold several components, with their component, the bucket's least one and its size."""
    known = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = known.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("other"),
                                        F.count("*").alias("members")).where("main != other").drop("other")
    return written(known.join(split, "bucket"))


def _centres(apart: DataFrame, turn: int) -> DataFrame:
    """Whom the others in a bucket are compared with: in a small one everybody, else one random member.

    In even turns that one belongs to the bucket's least component, where most
    of a large group of near copies is by then.
    """
    pool = apart.where(f"members > {SMALL}")
    pool = pool if turn % 2 else pool.where("component = main")
    one = pool.groupBy("bucket").agg(F.min(F.struct(
        F.xxhash64(F.lit(turn), "bucket", "id").alias("h"), "id", "component", "size")).alias("one"))
    large = one.select("bucket", "one.id", "one.component", "one.size")
    return large if turn else large.unionByName(apart.where(f"members <= {SMALL}").select(large.columns))


def _pairs(centres: DataFrame, apart: DataFrame) -> DataFrame:
    """Pairs from different components of a bucket whose set sizes allow the similarity, each once."""
    a = centres.select("bucket", *[F.col(c).alias(f"a_{c}") for c in ("id", "component", "size")])
    met = a.join(apart, "bucket").where((F.col("a_component") != F.col("component")) & (
        100 * F.least("a_size", "size") >= PERCENT * F.greatest("a_size", "size")))
    return met.select(F.least("a_id", "id").alias("u"), F.greatest("a_id", "id").alias("v")).distinct()


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _entries(found: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Where a text can meet similar ones: rows of shingle, class of the smaller set, whether this is the larger one, reach.

    ``shared`` counts the shingles of each slot, with 0 for those in one component
    only.  All texts sort their shingles by it.  If the first shingle that two texts
    share is at ``i`` of ``n``, they share at most ``n - i``, which bounds the
    other set's size: the reach.
    """
    size, counts = len(found), shared[_slots(found)]
    least = -(-PERCENT * size // 100)
    order = np.lexsort((found, counts))[:size - least + 1]
    reach = (size - np.arange(len(order))) * (100 + PERCENT) // PERCENT - size
    met = counts[order] > 0
    shingle, reach = found[order][met].astype(np.int64), reach[met]
    low, own = np.searchsorted(_EDGES, (least, size), side="right") - 1
    parts = [(own, 0, reach >= size)] + [(c, 1, reach >= max(least, _EDGES[c])) for c in range(low, own + 1)]
    return np.concatenate([np.column_stack([shingle[fits], np.full(fits.sum(), c), np.full(fits.sum(), larger), reach[fits]])
                           for c, larger, fits in parts])


def _by_rare_shingles(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs from different components whose texts can be similar, each once."""
    single = apart.where(f"members > {SMALL}").select("id", "component", "size").distinct()
    weights = single.groupBy("component").agg(F.count("*").alias("weight"))
    searched = written(single.join(weights, "component").join(texts, "id"))
    kinds = {name: searched.schema[name].dataType for name in ("id", "component")}

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for component, text in zip(batch["component"], batch["text"]):
                yield pd.DataFrame({"slot": _slots(shingles(text)), "component": component})

    counted = searched.select("component", "text").mapInPandas(
        slots, StructType().add("slot", LongType()).add("component", kinds["component"]))
    mixed = counted.groupBy("slot").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
    table = mixed.where("a != b").select("slot", "n").toArrow()
    shared = np.zeros(1 << SLOT_BITS, np.int64)
    shared[table["slot"].to_numpy()] = table["n"].to_numpy()

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                told = pd.DataFrame(_entries(shingles(row.text), shared), columns=["shingle", "class", "larger", "reach"])
                yield told.assign(id=row.id, component=row.component, size=row.size, weight=row.weight)

    schema = StructType()
    for name in ("shingle", "class", "larger", "reach"):
        schema.add(name, LongType())
    schema.add("id", kinds["id"]).add("component", kinds["component"]).add("size", LongType()).add("weight", LongType())
    offered = written(searched.mapInPandas(entries, schema))
    # One of each pair is outside the place's heaviest component, so a large group is never paired with itself.
    place = ["shingle", "class"]
    heaviest = offered.groupBy(place).agg(F.max(F.struct("weight", "component")).alias("most"),
                                          F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    outside = offered.join(heaviest.select(*place, F.col("most.component").alias("most")), place).where("component != most")
    a = outside.select(*place, (1 - F.col("larger")).alias("larger"),
                       *[F.col(c).alias(f"a_{c}") for c in ("id", "component", "size", "reach")])
    met = a.join(offered, [*place, "larger"]).where(
        (F.col("a_component") != F.col("component")) & (F.col("a_size") <= F.col("reach")) & (F.col("size") <= F.col("a_reach")))
    return met.select(F.least("a_id", "id").alias("u"), F.greatest("a_id", "id").alias("v")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest id reachable over links), kept.

    One document of each component is kept, the one with the smallest id.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    sketch = written(rows.select("id", _sketch("text").alias("s")).select("id", "s.*"))
    classes = sketch.where("id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.first("n_shingles").alias("size"))
    first = classes.select(F.col("first").alias("id"), "digest", "size")

    buckets = sketch.join(first, ["id", "digest"]).select("id", "size", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head != last")
    members = written(buckets.join(heads.select("bucket", "head"), "bucket"))
    texts = rows.join(bounded(written(members.select("id").distinct()), 2_000_000), "id", "left_semi")

    links = written(_confirmed(members.where("id != head").select(
        F.col("head").alias("u"), F.col("id").alias("v")).distinct(), texts))
    found = components(links)
    turn, exact = 0, False
    while not exact:
        apart = _apart(members, found)
        if apart.isEmpty():
            break
        more = written(_confirmed(_pairs(_centres(apart, turn), apart), texts))
        if more.isEmpty():
            exact = True
            if not apart.where(f"members > {SMALL}").isEmpty():
                more = written(_confirmed(_by_rare_shingles(apart, texts), texts))
        if not more.isEmpty():
            # What is known is a star per component, so only the new links take rounds to settle.
            found = components(found.select(F.col("id").alias("u"), F.col("component").alias("v")).unionByName(more))
        turn += 1

    classed = sketch.select("id", "n_shingles", "digest").join(classes.select("digest", "first"), "digest", "left")
    reached = classed.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    return reached.withColumn("kept", F.coalesce(F.col(f"`{key}`") == F.col("component_id"), F.lit(True)))
