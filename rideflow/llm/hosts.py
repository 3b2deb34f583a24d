"""Host-level quality rules: judge documents by their own faults and by those of their host.

Each document is held against fixed rules. The failures of each host are
counted; its rate is drawn towards that of other hosts by a beta prior fitted
to all of them, so a host with few documents isn't condemned for one bad page.
Documents of a host whose shrunken rate is too high go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import broadcast_if_small, let, ready, split_words

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found more than once in the text."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    last = F.size(words) - WINDOW

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.transform(
            F.filter(
                F.transform(s, lambda x, i: F.struct(
                    x["i"].alias("i"),
                    (x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])).alias("twice"),
                )),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        ))
        # Each window adds the words up to the start of the next one, five at most.
        return let(F.array_sort(twice), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n,
        ))

    any_twice = let(let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(last > 0, any_twice).otherwise(0)


def rule_figures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for the whole text of each document; a null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    repeated = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return docs.select(
        "doc_id", "source", let(split_words(text, SPACES), figures).alias("f"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"), repeated.cast("long").alias("n_dup_lines"),
    ).select("doc_id", "source", "f.*", "n_symbols", "n_dup_lines")


def host_verdicts(judged: DataFrame, max_rate: float, min_prior_docs: int = 10) -> DataFrame:
    """``source``, its documents, its ``rate`` of failures after shrinkage, and whether it is ``condemned``.

    The prior's mean and weight follow from the mean and the variance of the
    hosts' rates. If those vary no more than chance would have it, all hosts
    get the common rate. The prior weighs at least as much as ``min_prior_docs``
    documents, however unlike the hosts are.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("docs"), F.count_if("failed").alias("failures"))
    rate = F.col("failures") / F.col("docs")
    spread = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("docs")).alias("per_doc")
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    # Variance of the true rates: what is seen less what sampling adds.
    own = F.col("variance") - chance * F.col("per_doc")
    weight = F.when(own > 0, F.greatest(chance / own - 1, F.lit(float(min_prior_docs))))
    prior = spread.select("mean", weight.alias("weight"))
    shrunk = F.when(
        F.col("weight").isNotNull(), (F.col("failures") + F.col("weight") * F.col("mean")) / (F.col("docs") + F.col("weight"))
    ).otherwise(F.col("mean"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select("source", "docs", shrunk.alias("rate")).withColumn("condemned", F.col("rate") > max_rate)


def judge_by_host(docs: DataFrame, *, min_words: int = 10, max_repeated: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """The rule figures of each document, ``base_failed`` by its own faults, and ``kept``.

    A document fails on fewer than ``min_words`` words or if more than
    ``max_repeated`` percent of them are repeated. It is kept if it doesn't fail
    and its host's shrunken failure rate is at most ``max_host_rate``. Documents
    without a source are judged by themselves alone.
    """
    ready(docs.sparkSession)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    # Figures take long to work out and are small: keep them, as hosts and documents both need them.
    judged = rule_figures(docs).withColumn("failed", failed).checkpoint()
    condemned = host_verdicts(judged.where("source is not null"), max_host_rate).where("condemned").select("source", "rate")
    condemned = broadcast_if_small(condemned.checkpoint())
    found = judged.join(condemned, "source", "left")
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), (~F.col("failed") & F.col("rate").isNull()).alias("kept"),
    )
