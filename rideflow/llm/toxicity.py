"""Toxicity classifier: learned from confirmed toxic documents plus unlabelled text.

Abuse is a matter of vocabulary, also in languages that build words from
stems, so a document is described by which telling terms occur in it: whole
words and word beginnings that are much more frequent in toxic documents than
in unlabelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm import pu
from rideflow.llm.common import broadcast_if_small, ready
from rideflow.llm.training import learning_rows

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
COUNTED_AT_ONCE = 200_000


def terms(text: str) -> set[str]:
    """Distinct words of a whole text, and their beginnings, marked by a hyphen."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Telling terms with their column numbers, and a classifier over their presence."""

    columns: dict[str, int]
    linear: pu.Linear

    def score(self, texts: Iterable[str]) -> np.ndarray:
        weights, bias = self.linear.weights, self.linear.bias
        known = self.columns.keys()
        z = [bias + sum(weights[self.columns[t]] for t in sorted(known & terms(text))) for text in texts]
        return pu.sigmoid(np.array(z, dtype=float))


def telling_terms(
    docs: DataFrame, labels: DataFrame, learn: Column, n_terms: int, min_docs: int, lift: float
) -> list[str]:
    """The terms that set known toxic documents apart from all documents, strongest first.

    Every document whose ``doc_id`` meets ``learn`` is counted.
    """
    def counted(known: Counter, pool: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"term": list(pool), "known": [known[t] for t in pool], "pool": list(pool.values())},
            pa.schema([("term", pa.string()), ("known", pa.int64()), ("pool", pa.int64())]),
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pool = Counter(), Counter()
        for batch in batches:
            for text, is_known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = terms(text)
                pool.update(found)
                if is_known:
                    known.update(found)
                if len(pool) >= COUNTED_AT_ONCE:
                    yield counted(known, pool)
                    known, pool = Counter(), Counter()
        yield counted(known, pool)

    toxic = labels.where((F.col("toxic") == 1) & learn).select("doc_id").distinct().withColumn("known", F.lit(True))
    rows = docs.where(F.col("doc_id").isNotNull() & learn).select("doc_id", "text").join(broadcast_if_small(toxic), "doc_id", "left")
    rows = rows.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("known", F.lit(False)).alias("known"))
    n_known, n_pool = rows.agg(F.count_if("known"), F.count("*")).first()
    if not n_known or not n_pool:
        return []
    share, base = F.col("known") / n_known, (F.col("pool") + 1) / (n_pool + 1)
    found = (
        rows.mapInArrow(count, "term string, known long, pool long")
        .groupBy("term").agg(F.sum("known").alias("known"), F.sum("pool").alias("pool"))
        .where((F.col("known") >= min_docs) & (share >= lift * base))
        .orderBy((F.col("known") * F.log(share / base)).desc(), "term").limit(n_terms)
    )
    return [r.term for r in found.collect()]


def train(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    *,
    max_rows: int = 20_000,
    n_terms: int = 500,
    min_docs: int = 3,
    lift: float = 4.0,
    prior: float | None = None,
) -> ToxicityModel:
    """Fit the classifier on documents whose ``doc_id`` meets ``learn``.

    Terms are counted in all of them; ``max_rows`` bounds the judged and the
    unlabelled sample for the fit alone. A term counts when at least
    ``min_docs`` toxic documents hold it, ``lift`` times as often as documents
    in general; the ``n_terms`` strongest are kept. ``prior`` is the
    share of toxic documents, estimated from the judged sample if not given.
    """
    ready(docs.sparkSession)
    rows, judgements = learning_rows(docs, labels, "toxic", learn, max_rows)
    names = telling_terms(docs, labels, learn, n_terms, min_docs, lift)
    columns = {term: i for i, term in enumerate(names)}

    def present(texts: pa.Array) -> pa.Array:
        known = columns.keys()
        return pa.array([[columns[t] for t in known & terms(text)] for text in texts.to_pylist()], pa.list_(pa.int32()))

    sample = rows.select("known", "pool", F.arrow_udf(present, "array<int>")("text").alias("x")).collect()

    def matrix(chosen: list) -> tuple[np.ndarray, np.ndarray]:
        """Distinct rows of presence and how often each occurs; most texts hold no telling term at all."""
        distinct = Counter(tuple(sorted(r.x)) for r in chosen)
        out = np.zeros((len(distinct), len(names)), dtype=np.float32)
        for row, found in zip(out, distinct, strict=True):
            row[list(found)] = 1.0
        return out, np.array(list(distinct.values()), dtype=float)

    (known, known_counts), (pool, pool_counts) = matrix([r for r in sample if r.known]), matrix([r for r in sample if r.pool])
    share = prior or pu.estimate_prior(np.array(judgements))
    fitted = pu.fit(known, pool, share, positive_counts=known_counts, unlabelled_counts=pool_counts, standardise=False)
    return ToxicityModel(columns, fitted)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1, higher for toxic ones; a null text scores as an empty one."""
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(t or "" for t in texts.to_pylist()))

    return F.arrow_udf(scores, "double")(text)
