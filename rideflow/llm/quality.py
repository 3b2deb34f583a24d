"""Quality classifier: tell clean prose from junk, learned from trusted good documents and unlabelled web text."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm import pu
from rideflow.llm.common import ready
from rideflow.llm.training import learning_rows

# Classes of byte that are counted in a text.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "shout": b"!",
    "bar": b"|",
    "mark": b"#$%&*+<=>@\\^_`{}~",
    "stop": b",.;:?",
    "other": bytes(range(128, 256)),
}
DELETE = {name: bytes(sorted(set(range(256)) - set(members))) for name, members in CLASSES.items()}
FEATURES = len(CLASSES) + 7


def features(text: str) -> list[float]:
    """Shares that describe how a text is written, not what it is about; all of the text counts."""
    raw = text.encode("utf-8")
    size = max(1, len(raw))
    counts = {name: len(raw.translate(None, DELETE[name])) for name in CLASSES}
    words = raw.split()
    n_words = max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = max(1, counts["lower"] + counts["upper"])
    shares = [counts[name] / size for name in CLASSES]
    shares[1] = counts["upper"] / letters
    tally = Counter(words)
    return [
        *(float(np.sqrt(share)) for share in shares),
        float(np.sqrt(sum(map(eq, words, words[1:])) / n_words)),
        max(tally.values(), default=0) / n_words,
        len(tally) / n_words,
        1.0 - len(set(lines)) / max(1, len(lines)),
        min(size / n_words, 40.0) / 10.0,
        float(np.log1p(n_words)),
        float(not words),
    ]


def measured(text: Column) -> Column:
    """The features of each text as an array column."""
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([features(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(rows, "array<double>")(text)


def train(
    docs: DataFrame, labels: DataFrame, learn: Column, *, max_rows: int = 20_000, prior: float | None = None
) -> pu.Linear:
    """Fit the classifier on documents whose ``doc_id`` meets ``learn``.

    ``max_rows`` bounds the judged and the unlabelled sample; ``prior`` is the
    share of good documents, estimated from the judged sample if not given.
    """
    rows, judgements = learning_rows(docs, labels, "quality", learn, max_rows)
    sample = rows.select("known", "pool", measured(F.col("text")).alias("x")).collect()
    known = np.array([r.x for r in sample if r.known]).reshape(-1, FEATURES)
    pool = np.array([r.x for r in sample if r.pool]).reshape(-1, FEATURES)
    return pu.fit(known, pool, prior or pu.estimate_prior(np.array(judgements)), steps=2000, rate=0.1, ridge=1e-6)


def score_quality(docs: DataFrame, model: pu.Linear) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; a null text scores as an empty one."""
    ready(docs.sparkSession)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t or "") for t in texts.to_pylist()]).reshape(-1, FEATURES)))

    return docs.select("doc_id", F.arrow_udf(scores, "double")("text").alias("score"))
