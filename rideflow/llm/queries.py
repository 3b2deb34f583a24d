"""The operators of this package applied to a folder of stored tables.

Every function takes (spark, folder) and returns one row for each document,
conversation or neighbour, over whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.llm import (
    alignment, credentials, hosts, licenses, mixing, neighbours, packing, quality, resampling, simhash, tokens, toxicity,
)
from rideflow.llm.common import documents, fold, ready, table
from rideflow.session import new_work_dir


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; every fifth one is held out from learning."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 5) == 0
    ready(spark)
    model = quality.train(docs, table(spark, folder, "labels"), ~held_out)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where its base phrases stand."""
    found = licenses.scan_licenses(documents(spark, folder))
    base = F.filter("detections", lambda d: d["base"])
    return found.select("doc_id", "n_words", "labels", "score", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda d: d["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay after rules on themselves and on their source."""
    return hosts.judge_by_host(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    placed = mixing.with_copies(docs, mixing.mix_sources(docs))
    sized = placed.select("doc.*", "copies", "source_size", "target").withColumn("size", mixing.word_count())
    return sized.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; one third is held out from learning."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    ready(spark)
    found = documents(spark, folder).select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    ready(spark)
    model = tokens.compile_model(tokens.default_model())
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", "text", tokens.piece_ids(F.col("text"), model).alias("ids"))
    # Given the bare column, Spark would nest the two functions and encode every text a second time for the inner one.
    restored = tokens.piece_text(F.coalesce("ids", F.array().cast("array<int>")), model) == F.col("text")
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), restored.alias("restored"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document, and how usual these meetings are in all of them."""
    pair = alignment.default_pair()

    def size(name: str):
        return "bigint", lambda found: found.field(name).value_lengths().cast("int64")

    work = new_work_dir(spark, "alignment")
    alignment.align_documents(documents(spark, folder), pair, {
        "n_a": size("a_ids"), "n_b": size("b_ids"), "n_groups": size("a_sizes"), "groups_sha256": ("string", alignment.digests),
        "links": ("array<int>", lambda found: alignment.link_places(found, pair)),
    }).write.parquet(work)
    counted = alignment.with_link_counts(spark.read.parquet(work), pair)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of every piece."""
    pieces = packing.pack_documents(documents(spark, folder), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark texts."""
    return resampling.resample(documents(spark, folder), table(spark, folder, "benchmark"))
