"""Mixing sources to target weights, as shards of whole documents.

Each source gets a target in words.  Its documents are dealt into blocks by a
hash; as many passes over the blocks as fit into the target are taken in full,
then blocks in random order, then single documents of one block, so the words
taken come within less than the smallest document left over of the target.

The blocks of all sources are then split over the output shards.  A tree halves
the shards again and again, and at each node draws how many blocks of every
source go left from the multivariate hypergeometric distribution: the shards get
exactly the source quotas, mixed as if all blocks had been shuffled together.
Every shard takes its own run of each source's permuted blocks, and orders its
documents by a hash.

The driver holds one row per source and shard count per source, never blocks or
documents.  Blocks hold about the square root of a source's documents, so a
source with a third of all rows has no large group.

Defined results for odd input: documents that share an id are taken together; a
null source is one of its own, last in order; texts without words have size zero
and are taken as often as their block; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import bounded, written
from rillet.llm.text_stats import word_count

LEAST_BLOCK = 256
ORDERS_TRIED = 32


def targets(sizes: list[float], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size.

    What a full source cannot take is shared again among the others.
    """
    out = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = min(total, most * sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * share >= most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = weights[i] * share
            break
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in full]
    return out


def shards_for(words: float) -> int:
    """Shards of at least 4 million words, which grow with the root of the mix: so do the shards' number and size."""
    return max(1, math.ceil(words / max(4e6, 40 * math.sqrt(words))))


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Split block quotas exactly over shards: an array of shards by sources."""
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)

    def descend(first: int, count: int, here: np.ndarray) -> None:
        if count == 1:
            out[first] = here
            return
        left = count // 2
        drawn = rng.multivariate_hypergeometric(here, int(here.sum()) * left // count, method="marginals")
        descend(first, left, drawn)
        descend(first + left, count - left, here - drawn)

    descend(0, shards, np.array(quotas, np.int64))
    return out


def _first_fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Ids of one block that fit into the words left, tried in random order.

    Of a few orders, the one that comes nearest counts; the first usually does.
    """
    rest = int(rows["rest"].iloc[0])
    units = rows.sort_values(["order", "key"]).groupby("key", sort=False, dropna=False)["size"].sum()
    keys, sizes = units.index.to_numpy(dtype=object), units.tolist()
    best, chosen = rest + 1, []
    for seed in range(ORDERS_TRIED):
        room, taken = rest, []
        for at in np.random.default_rng(seed).permutation(len(sizes)):
            if sizes[at] <= room:
                taken.append(at)
                room -= sizes[at]
        if room < best:
            best, chosen = room, taken
        if best <= rest // 1000:
            break
    if not chosen:
        return pd.DataFrame()
    return pd.DataFrame({"key": [None if pd.isna(keys[at]) else keys[at] for at in chosen], "_fits": [True] * len(chosen)})


class Mix:
    """A mix of the documents' sources: which blocks and documents it takes, and where they go.

    Sources in code-point order take ``weights`` in turn and share ``share``
    times all words; no target exceeds ``most`` times its source.  Without a
    number of ``shards``, it follows from the words taken.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                 most: float = 2.0, shards: int | None = None, seed: int = 17, text: str = "text", source: str = "source",
                 key: str = "doc_id"):
        self.seed, self.source, self.key = seed, f"`{source}`", f"`{key}`"
        spark = docs.sparkSession
        self.sized = written(docs.select(F.col(self.key).alias("key"), F.col(self.source).alias("source"),
                                         word_count(F.col(f"`{text}`")).alias("size")))
        totals = sorted(self.sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect(),
                        key=lambda r: (r["source"] is None, r["source"] or ""))
        words = [r["words"] for r in totals]
        wanted = targets(words, [weights[i % len(weights)] for i in range(len(totals))], share * sum(words), most)
        self.recipe = spark.createDataFrame(
            [(r["source"], r["words"], float(t), math.ceil(r["n"] / max(LEAST_BLOCK, math.isqrt(r["n"]))))
             for r, t in zip(totals, wanted)], "_source string, source_size long, target double, _blocks long")
        self._choose_blocks(shards or shards_for(sum(wanted)))

    def _order(self, *columns: str) -> Column:
        return F.xxhash64(F.lit(self.seed), *columns)

    def _deal(self, df: DataFrame, source: str, key: str) -> DataFrame:
        """Add each document's source figures and block."""
        return df.join(F.broadcast(self.recipe), F.col(source).eqNullSafe(F.col("_source"))).withColumn(
            "_block", F.pmod(self._order(key), "_blocks"))

    def _choose_blocks(self, shards: int) -> None:
        dealt = self._deal(self.sized, "source", "key")
        in_order = Window.partitionBy("_source").orderBy(self._order("_block"), "_block")
        target, size = F.round("target").cast("long"), F.col("source_size")
        passes = F.when(size > 0, F.floor(target / size)).otherwise(0)
        rest = target - passes * size - F.col("end") + F.col("words")
        blocks = written(
            dealt.groupBy("_source", "_block", "source_size", "target").agg(F.sum("size").alias("words"))
            .withColumn("end", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("_source", "_block", passes.cast("int").alias("_passes"), rest.alias("rest"),
                    ((rest > 0) & (rest >= F.col("words"))).alias("_whole"),
                    ((rest > 0) & (rest < F.col("words"))).alias("_part")))

        crossing = dealt.join(F.broadcast(blocks.where("_part").select("_source", "_block", "rest")),
                              dealt["_source"].eqNullSafe(blocks["_source"]) & (dealt["_block"] == blocks["_block"]))
        self.fitting = written(
            crossing.select(dealt["_source"].alias("source"), "key", "size", "rest", self._order("key").alias("order"))
            .groupBy("source").applyInPandas(_first_fit, f"key {dict(self.sized.dtypes)['key']}, _fits boolean"))

        copies = F.col("_passes") + (F.col("_whole") | F.col("_part")).cast("int")
        drawn = blocks.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        counted = drawn.groupBy("_source").count().collect()
        counted.sort(key=lambda r: (r[0] is None, r[0] or ""))
        ends = np.cumsum(split_quotas([r["count"] for r in counted], shards, self.seed), axis=0) if counted else None
        runs = self.recipe.sparkSession.createDataFrame(
            [(r[0], [int(end) for end in ends[:, i]]) for i, r in enumerate(counted)], "_name string, ends array<long>")
        permuted = Window.partitionBy("_source").orderBy(self._order("copy", "_block"), "copy", "_block")
        self.blocks = written(
            drawn.withColumn("at", F.row_number().over(permuted))
            .join(F.broadcast(runs), F.col("_source").eqNullSafe(F.col("_name")))
            .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("at"))))
            .groupBy("_source", "_block", "_passes", "_whole", "_part")
            .agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("_shards"))
            .withColumnsRenamed({"_source": "_s", "_block": "_b"}))

    def _taken(self, df: DataFrame, source: str, key: str) -> DataFrame:
        """Add ``_shards``: the shard of each copy that the mix takes of a document."""
        blocks, fitting = bounded(self.blocks), bounded(self.fitting.select(F.col("key").alias("_key"), "_fits").distinct())
        return (self._deal(df, source, key)
                .join(blocks, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")), "left")
                .join(fitting, F.col(key).eqNullSafe(F.col("_key")), "left")
                .withColumn("_shards", F.coalesce(F.slice("_shards", F.lit(1), F.col("_passes") + (
                    F.col("_whole") | (F.col("_part") & F.col("_fits").isNotNull())).cast("int")),
                    F.array().cast("array<int>"))))

    def quotas(self) -> DataFrame:
        """One row per document: key, size, source_size, target, taken (words, copies counted), shards."""
        return self._taken(self.sized, "source", "key").select(
            "key", "size", "source_size", "target", (F.col("size") * F.size("_shards")).alias("taken"),
            F.col("_shards").alias("shards"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed documents, copies as rows of their own, shard after shard and shuffled inside each.

        The rows must be those the mix was made of.
        """
        # Numbered names cannot clash with those of the figures joined to them.
        names = {f"`{c}`": f"_c{i}" for i, c in enumerate(docs.columns)}
        source, key = names[self.source], names[self.key]
        mixed = self._taken(docs.toDF(*names.values()), source, key).select(*names.values(), F.posexplode("_shards").alias("_copy", "_shard"))
        return mixed.repartition("_shard").sortWithinPartitions("_shard", self._order(key, "_copy")).select(
            *names.values()).toDF(*docs.columns)
