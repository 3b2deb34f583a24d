"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after learned
rotations. A code is split into substrings. If two codes differ in at most
``radius`` bits, then in one substring they differ in few (the pigeonhole
principle), so it is enough to look up the near values of each substring.
What is within the radius is then ranked by its true distance.

The queries, a stated set, meet all vectors in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rideflow.llm.common import ready

SUBSTRING_BITS = 8
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
MIN_BLOCKS = 32
NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass(frozen=True)
class Codes:
    """Learned rotations and the radius within which neighbours are looked for."""

    centre: np.ndarray
    planes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector; a byte is a substring."""
        return np.packbits((unit(vectors) - self.centre) @ self.planes > 0, axis=1)

    def allowed(self) -> np.ndarray:
        """Bits each substring may differ in: if all differ in more, the codes differ in more than the radius."""
        parts = self.planes.shape[1] // SUBSTRING_BITS
        share, rest = divmod(self.radius + 1, parts)
        return np.array([share + (i < rest) - 1 for i in range(parts)])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotation(rows: np.ndarray, rng: np.random.Generator, steps: int) -> np.ndarray:
    """A rotation after which the rows lie close to the corners of a cube."""
    turn = np.linalg.qr(rng.standard_normal((rows.shape[1], rows.shape[1])))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(rows @ turn > 0, 1.0, -1.0).T @ rows)
        turn = (left @ right).T
    return turn


def learn_codes(sample: np.ndarray, k: int, *, rotations: int, coverage: float, steps: int = 20, seed: int = 5) -> Codes:
    """Fit rotations to a sample, and the radius that holds ``coverage`` of its true neighbours."""
    rng = np.random.default_rng(seed)
    rows = unit(sample)
    centre = rows.mean(axis=0)
    planes = np.hstack([_rotation(rows - centre, rng, steps) for _ in range(rotations)])
    planes = planes[:, : planes.shape[1] // SUBSTRING_BITS * SUBSTRING_BITS] if planes.shape[1] >= SUBSTRING_BITS else np.tile(planes, SUBSTRING_BITS)
    codes = Codes(centre, planes, planes.shape[1])
    if len(sample) <= k:
        return codes
    bits, gaps = codes.encode(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        away = ((sample - sample[i]) ** 2).sum(axis=1)
        away[i] = np.inf
        near = np.argpartition(away, k - 1)[:k]
        gaps.append(np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1))
    return Codes(centre, planes, int(np.quantile(np.concatenate(gaps), coverage, method="higher")))


def _block_neighbours(index: pd.DataFrame, queries: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, vectors = index["vec_id"].to_numpy(), np.stack(index["v"].to_numpy()).astype(float)
    bits, allowed = codes.encode(vectors), codes.allowed()
    order = np.argsort(bits, axis=0, kind="stable")
    # Where the rows with each value of a substring start in the order of that substring.
    starts = np.stack([np.searchsorted(bits[order[:, s], s], np.arange(257)) for s in range(bits.shape[1])])
    asked = np.stack(queries["v"].to_numpy()).astype(float)
    found = []
    for query_id, vector, code in zip(queries["vec_id"].to_numpy(), asked, codes.encode(asked), strict=True):
        probed = np.zeros(len(ids), dtype=bool)
        for s, value in enumerate(code):
            for near in np.flatnonzero(NEAR[value] <= allowed[s]):
                probed[order[starts[s, near]:starts[s, near + 1], s]] = True
        probed &= ids != query_id
        rows = np.flatnonzero(probed)
        rows = rows[np.bitwise_count(bits[rows] ^ code).sum(axis=1) <= codes.radius]
        if len(rows) < k:  # too few within the radius: widen it until it holds enough
            rest = np.flatnonzero(ids != query_id)
            away = np.bitwise_count(bits[rest] ^ code).sum(axis=1)
            rows = rest[away <= np.sort(away)[min(k, len(rest)) - 1]] if len(rest) else rest
        score = np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": score[best]}))
    return pd.concat(found)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can be searched: ``vec_id`` and vector ``v``, without null, zero or non-finite ones."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame, is_query, *, k: int = 10, rotations: int = 4, coverage: float = 0.98, sample_rows: int = 4_000
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and Euclidean ``score`` of the ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``; every other row is a candidate.
    Fewer than ``k`` come back only if there are fewer candidates. Equal
    distances go to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those of another length than
    most. The codes are learned from ``sample_rows`` vectors, drawn by a hash of
    their id; all vectors are indexed.
    """
    spark = ready(vectors.sparkSession)
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == lengths["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    codes = learn_codes(np.array([r.v for r in sample]), k, rotations=rotations, coverage=coverage)
    n_index = max(MIN_BLOCKS, -(-lengths["count"] // ROWS_PER_BLOCK))
    queries = rows.where(is_query)
    n_queries = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    own = F.xxhash64("vec_id")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    index = rows.withColumn("block", F.pmod(own, F.lit(n_index))).withColumn("part", every(n_queries))
    asked = queries.withColumn("part", F.pmod(own, F.lit(n_queries))).withColumn("block", every(n_index))
    found = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        lambda i, q: _block_neighbours(i, q, codes, k), schema
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
