"""Documents made ready for training: toxic, poor, repeated and leaked text goes, the rest is tokenised.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run``
writes every stage's result as Parquet in a new folder under the cluster's
shared checkpoint folder and gives it to the next stage, so a stage can be
looked at, and a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm import decontaminate, pair_bpe, quality_rules, simhash, toxicity
from voltlake.llm.queries import table
from voltlake.session import new_work_dir

MOST_TOXIC = 0.5
LEAST_QUALITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier not toxic."""
    machine = toxicity.train(docs, table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, machine).where(F.col("score") < MOST_TOXIC).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality is not clearly poor."""
    ensemble = quality_rules.train(docs, table(spark, folder, "labels"))
    return quality_rules.with_quality(docs, ensemble).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_repeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages, and their new lengths."""
    clean = decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return pair_bpe.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_repeated),
    ("benchmark leaks", cut_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
