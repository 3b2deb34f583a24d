"""Prepare a corpus for training: filter, deduplicate, mask, mix and encode all documents.

Each stage is a function (spark, docs, folder) that returns a DataFrame. ``run``
writes what a stage returns as Parquet under the shared folder and reads it
back for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.llm import credentials, mixing, simhash, tokens, toxicity
from rideflow.llm.common import documents, ready, table
from rideflow.session import new_work_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; it learns from all labels."""
    model = toxicity.train(docs, table(spark, folder, "labels"), F.lit(True))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    ready(spark)
    masked = docs.withColumn("text", credentials.without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each document into piece ids."""
    return tokens.encode_documents(docs, tokens.compile_model(tokens.default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents stored in ``folder``."""
    ready(spark)
    docs, work = documents(spark, folder), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
