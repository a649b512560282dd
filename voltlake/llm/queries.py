"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Each reads the whole ``documents`` table, runs one operator of this package
on it and returns one row per document, with long results as digests.
"""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import (
    brown_lm, decontaminate, license_scan, packing, pair_bpe, quality_rules, shard_tree, simhash, toxicity,
)
from voltlake.llm.learning import fold

N_SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words, and of which items."""
    found = decontaminate.find_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_leaked").alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (F.col("n_leaked") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, and its shard once there is one more."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = table(spark, folder, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = shard_tree.with_shard(rows, shard_tree.shard_tree(N_SHARDS), "doc_id")
    grown = shard_tree.with_shard(placed, shard_tree.shard_tree(N_SHARDS + 1), "doc_id", "grown_shard")
    return shard_tree.with_slots(grown).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that its lines state, sorted, and each notice found."""
    found = license_scan.find_notices(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
        F.size("notices").cast("long").alias("n_notices"),
        "notices",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them."""

    def digests(encoder: pair_bpe.PairEncoder, ids: bytes) -> tuple:
        text = encoder.decode(ids).decode("utf-8", "replace").encode()
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest()

    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    docs = table(spark, folder, "documents")
    return pair_bpe.encode(docs, keep=["doc_id"], summarise=digests, fields=fields)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of the held-out fifth."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    machine = toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))
    return judged(toxicity.with_toxicity(docs, machine, keep=["doc_id"]), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by rules that have not seen the labels of the held-out fifth."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    ensemble = quality_rules.train(docs, labels.where(fold("doc_id", 5) != 0))
    return judged(quality_rules.with_quality(docs, ensemble, keep=["doc_id"]), 0.3)


def judged(scored: DataFrame, least: float) -> DataFrame:
    held_out = fold("doc_id", 5) == 0
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by a model that has not seen the held-out tenth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    model, counts, n_tokens = brown_lm.train(docs.where(~held_out))
    return brown_lm.with_scores(docs, model, counts, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the tokenised documents with its place in a training sequence."""

    def digest(ids: bytes) -> tuple:
        return (crc32(ids),)

    pieces = packing.cut_documents(
        table(spark, folder, "documents"), keep=["doc_id"], summarise=digest, fields={"ids_crc32": "long"}
    )
    return packing.pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
