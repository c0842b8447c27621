"""The operators applied, with production parameters, to whole tables of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, language_profiles, license_scan, mixing, near_duplicates, prefix_forest
from rillet.llm import quality_rules, secret_scan, surrogates, token_alignment
from rillet.llm.byte_bpe import ByteBpe
from rillet.llm.tables import read

#: Rank file of the multilingual vocabulary, inside the folder TOKENIZER_DIR.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Two English vocabularies there, which are compared with each other.
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _bpe(spark: SparkSession, tokenizers: str | None) -> ByteBpe:
    return ByteBpe(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and into which shards."""
    return mixing.Mix(read(spark, folder, "documents")).quotas().withColumnRenamed("key", "doc_id")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each text, with digests of its ids and of the bytes they decode to."""
    bpe = _bpe(spark, tokenizers)
    encoded = read(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether each document is kept, by rules learned from the quality labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.fit(docs, read(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).drop("text")


def private_data_replaced(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Texts with personal data replaced by surrogates.

    The secret key comes from SURROGATE_KEY if not given.  Without that either, a key is
    drawn, so nobody can test guesses, but another run gives other surrogates.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    table = read(spark, folder, "embeddings")
    return prefix_forest.search(table, table.where(F.col("vec_id") % 20 == 0))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each text; a quarter of the documents is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    profiles = language_profiles.learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_profiles.predict(F.col("text"), profiles).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and the one document of it to keep."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in each text."""
    return license_scan.scan(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def secrets_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with their secrets masked, and where these stood."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return secret_scan.mask_secrets(docs, secret_scan.fit(docs))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text stands in benchmark items, and in which."""
    index = decontamination.benchmark_index(read(spark, folder, "benchmark"))
    found = decontamination.find_passages(read(spark, folder, "documents"), index)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each text."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    return token_alignment.token_links(read(spark, folder, "documents"), *files)
