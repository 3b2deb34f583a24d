"""Mix sources to target weights by weighted fair queueing.

Every document of a source waits in a shuffled queue. Its virtual finish time
is the number of words its source has sent up to and with it, divided by the
source's target. Serving all queues in the order of finish times gives each
source its share at every point of the mix; the mix ends when the total budget
is served. A source whose target exceeds its size goes through its queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rideflow.llm.common import broadcast_if_small, ready, split_words
from rideflow.llm.hosts import SPACES

WEIGHTS = (3, 1, 2)
ROWS_PER_BLOCK = 20_000
SLOTS = 4096
NO_SOURCE = ""


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, max_repeats: int) -> DataFrame:
    """``queue``, ``source_size``, its ``rows`` and its ``target`` in words, for each source.

    Sources are weighted in the order of their names, null last, by repeating
    ``weights``. They share ``budget`` times all words; no target exceeds
    ``max_repeats`` times its source, and the excess is shared out anew.
    The work is on one row for each source.
    """
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(W.orderBy(F.col("queue") == NO_SOURCE, "queue")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size"))
    # Sources fill up in the order of cap / weight. Those that are full leave the rest to the
    # others; the first that doesn't fill up shows the level at which the budget is used up.
    order = W.orderBy(F.col("cap") / F.col("weight"), "queue")
    filled = F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy())
    levels = capped.withColumn("level", (budget * total - F.coalesce(filled, F.lit(0))) / open_weight)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    full = F.col("cap").cast("double")
    target = F.least(full, F.coalesce(common.over(W.partitionBy())["level"] * F.col("weight"), full))
    return levels.select("queue", "source_size", "rows", target.alias("target"))


def _running(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``served``: the sum of ``size`` over a group up to and with each row.

    ``block`` cuts a group into consecutive pieces. Only their sums pass through
    a window over the whole group; the rows of a piece are summed by themselves,
    so a group that holds a third of all rows is spread over many tasks.
    """
    keys = [*group, "block"]
    blocks = rows.groupBy(*keys).agg(F.sum("size").alias("sum"))
    earlier = F.sum("sum").over(W.partitionBy(*group).orderBy("block").rowsBetween(W.unboundedPreceding, -1))
    offsets = blocks.select(*keys, F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum("size").over(W.partitionBy(*keys).orderBy(*order).rangeBetween(W.unboundedPreceding, W.currentRow))
    placed = rows.withColumn("within", within).join(offsets, keys)
    return placed.withColumn("served", F.col("earlier") + F.col("within")).drop("earlier", "within")


def mix_sources(
    docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, budget: float = 1.5, max_repeats: int = 2, seed: int = 7
) -> DataFrame:
    """How far each source's queue is served: one row for each source and its words.

    Columns: ``queue`` (see ``queue_name``), ``source_size``, ``target``, and
    ``last``, an array with the highest shuffle key served in each round; a
    document enters once for every round whose key isn't below its own.

    Keys follow from ``doc_id`` and ``seed``, so reruns agree, and rows that
    repeat a ``doc_id`` enter together. Documents without words take no room and
    enter with their neighbours; a source without any word isn't served.
    """
    ready(docs.sparkSession)
    sized = docs.select(queue_name().alias("queue"), word_count().alias("size"), shuffle_key(seed).alias("key")).checkpoint()
    targets = source_targets(sized, weights, budget, max_repeats).checkpoint()
    # Keys are spread evenly, so equal ranges of them hold about equally many rows.
    block = F.floor((F.col("key") / 2.0**64 + 0.5) * F.ceil(F.col("rows") / ROWS_PER_BLOCK))
    queued = _running(sized.join(broadcast_if_small(targets), "queue").where("target > 0").withColumn("block", block), ["queue"], ["key"])
    finish = (F.col("round") * F.col("source_size") + F.col("served")) / F.col("target")
    # By the time 2 the budget is used up: each source has then served its target, or all its rounds.
    waiting = (
        queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn("finish", finish)
        .where("finish <= 2").select("queue", "key", "round", "finish", "size", F.floor(F.col("finish") * SLOTS).alias("block"))
    )
    total = targets.agg(F.sum("target").alias("total"))
    mixed = _running(waiting, [], ["finish", "queue", "key"]).join(F.broadcast(total)).where("served <= total")
    cuts = mixed.groupBy("queue").agg(F.array(*(
        F.max(F.when(F.col("round") == r, F.col("key"))) for r in range(max_repeats)
    )).alias("last"))
    return targets.join(cuts, "queue", "left").select("queue", "source_size", "target", "last").checkpoint()


def queue_name() -> Column:
    """The source's name behind a plus sign; documents without a source share an empty name."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit(NO_SOURCE))


def word_count() -> Column:
    return F.size(split_words(F.coalesce("text", F.lit("")), SPACES)).cast("long")


def shuffle_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def with_copies(docs: DataFrame, cuts: DataFrame, seed: int = 7) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``copies``, ``source_size`` and ``target``.

    Only the small table of sources is joined; no text is shuffled for it.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), queue_name().alias("queue"), shuffle_key(seed).alias("key"))
    copies = F.size(F.filter(F.coalesce("last", F.array().cast("array<bigint>")), lambda last: last >= F.col("key")))
    return rows.join(broadcast_if_small(cuts), "queue").select("doc", copies.alias("copies"), "source_size", "target")


def mixed_documents(docs: DataFrame, *, seed: int = 7, **options) -> DataFrame:
    """The mix itself: every document as often as it enters, with all columns of ``docs``."""
    placed = with_copies(docs, mix_sources(docs, seed=seed, **options), seed)
    return placed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
