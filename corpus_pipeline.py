"""A training corpus from raw documents: filter, drop near copies, mask secrets, mix sources, encode.

Each stage takes all documents that the one before it kept.  ``run`` writes every
stage's result as Parquet and reads it back for the next, so a lost executor costs
a re-read of one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import mixing, near_duplicates, quality_rules, secret_scan
from rillet.llm.byte_bpe import ByteBpe
from rillet.llm.queries import RANK_FILE
from rillet.llm.tables import bounded, read, written
from rillet.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality_rules.fit(docs, read(spark, folder, "labels"))
    return quality_rules.judge(docs.withColumn("_text", F.col("text")), rules, "_text").where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each document."""
    repeated = written(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.isEmpty():
        repeated = bounded(repeated, 2_000_000)
        docs = written(docs.join(repeated, "doc_id", "left_anti").unionByName(
            docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns))
    dropped = written(near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id"))
    return docs.join(bounded(dropped, 2_000_000), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.mask_secrets(docs, secret_scan.fit(docs)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight; a document may come twice."""
    return mixing.Mix(docs).documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly its bytes."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = docs.select("doc_id", "source", "text", bpe.encode(F.col("text")).alias("ids"))
    exact = bpe.decode(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stage results go below ``spark.checkpoint.dir``."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
