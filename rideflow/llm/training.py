"""Choose the bounded sample of rows from which a classifier learns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learning_rows(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int
) -> tuple[DataFrame, list[int]]:
    """Texts to learn from, and the judgements from which the class prior is estimated.

    ``learn`` is a condition on ``doc_id``; no other row is used. At most
    ``max_rows`` judged and ``max_rows`` unlabelled documents are taken, in the
    order of a hash of their id, so that a rerun learns the same. The result
    has ``text``, ``known`` (a trusted positive) and ``pool`` (an unlabelled
    row); a document can be both, as unlabelled text holds positives too.
    """
    def first(ids: DataFrame) -> DataFrame:
        return ids.where(F.col("doc_id").isNotNull() & learn).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    judged = first(labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("judged")))
    judgements = [(r.doc_id, r.judged) for r in judged.collect()]
    positives = [doc_id for doc_id, judged_as in judgements if judged_as == 1]
    pool = [r.doc_id for r in first(docs.select("doc_id")).collect()]
    known, drawn = set(positives), set(pool)
    rows = [(i, i in known, i in drawn) for i in sorted(known | drawn)]
    # At most 2 * max_rows ids: small enough to send to every task.
    chosen = docs.sparkSession.createDataFrame(rows, "doc_id bigint, known boolean, pool boolean")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "known", "pool"), [j for _, j in judgements]
