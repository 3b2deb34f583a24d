"""Draw documents whose word features resemble a target text collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain
tells how much more usual it is in the target than in the documents; it is one
entry of an array, and a document's weight is its features' mean gain. Random
noise (Gumbel) added to the weights turns the highest scores into a draw
without replacement, each document with a chance that follows its weight.

The lowest drawn score is found without sorting all of them: a sketch of
quantiles brackets it, exact counts on both sides prove the bracket or widen
it, and only what lies inside is sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import ready
from rideflow.operators.order import running_sum

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
BUCKETS = 10_000
SCALE = 1000
HASH_RANGE = 1 << 32
SKETCH_ACCURACY = 10_000


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and every pair of neighbours (the CRC-32 of its bytes)."""
    words = [w.encode() for w in WORDS.findall((text or "").translate(LOWER))]
    single = list(map(crc32, words))
    # The checksum of a pair goes on from that of its first word.
    pairs = [crc32(b" " + after, before) for after, before in zip(words[1:], single, strict=False)]
    return len(words), np.array(single + pairs, dtype=np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    # At most one row for each bucket comes back.
    found = docs.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    counts, table = np.zeros(BUCKETS, dtype=np.int64), found.toArrow()
    counts[table["bucket"].to_numpy()] = table["features"].to_numpy()
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target, in thousandths; one is added to every count."""
    here, there = bucket_counts(docs).astype(float), bucket_counts(target).astype(float)
    ratio = (there + 1) * (here.sum() + BUCKETS) / ((here + 1) * (there.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    A text without words, or null, weighs 0. Noise follows from ``seed`` and
    ``doc_id``, so a rerun draws the same, and rows that repeat an id share it
    (those without an id as well).
    """
    texts = docs.select("doc_id", "text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, len(b), int(gains[b].sum()) // max(len(b), 1)) for n, b in map(feature_buckets, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], pa.int64()) for i in range(3))], ["doc_id", "n_words", "n_features", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / HASH_RANGE
    return weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(drawn))))


def lowest_drawn(scores: DataFrame, wanted: int, total: int) -> int:
    """The score of the ``wanted``-th highest of ``total`` rows.

    Scores are whole numbers. The bracket from the sketch is checked by exact
    counts and widened on the side where the score isn't inside.
    """
    rank, slack = 1 - wanted / total, 2 / SKETCH_ACCURACY
    while True:
        ends = [max(rank - slack, 0.0), min(rank + slack, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        if slack >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        slack *= 8
    # Equal scores count as one row, so the bracket holds at most one row per whole number.
    bracket = scores.where(F.col("score").between(low, high)).groupBy("score").count()
    before = running_sum(bracket, [F.desc("score")], F.col("count"), "before").where(F.col("before") < wanted - above)
    return before.agg(F.min("score")).first()[0]


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """All documents with ``n_features``, ``weight``, ``score`` and, if drawn, their ``rank`` from 1 on.

    Drawn are ``percent`` of the documents with at least ``min_words`` words, those
    with the highest scores; of equal scores, the smaller ``doc_id`` comes first
    and a missing one last. Rows that repeat a document count each by itself.
    """
    ready(docs.sparkSession)
    scored = score_documents(docs, bucket_gains(docs, target), seed).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    wanted = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    lowest = lowest_drawn(able.select("score"), wanted, total)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("row")]
    # Rows of the lowest score are told apart by their place in the order.
    first = running_sum(able.where(F.col("score") >= lowest).select("row", "doc_id", "score"), order, F.lit(1), "before")
    ranks = first.where(F.col("before") < wanted).select("row", (F.col("before") + 1).alias("rank"))
    return scored.join(ranks, "row", "left").select(*columns, "rank")
