"""Licence scan: ordered signature rules over whole texts, with overlapping detections resolved.

Everything runs as built-in column functions. Each text is broken into words
once, and there a rule's pattern runs only if its own keyword occurs.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import let, ready, split_words
from rideflow.llm.license_rules import Rule, rules

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word holds digits, ASCII letters and anything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NEXT_WORD = "(?:#[0-9]+ )"
FOUND = "array<struct<start: int, end: int, priority: int, label: string, confidence: double, base: boolean>>"


def _rule_table(signatures: list[Rule]) -> Column:
    """The rules as a constant array, grouped by keyword."""
    def entry(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.priority).alias("priority"), F.lit(rule.label).alias("label"),
            # A match starts at a word and takes the number and space after its last word.
            F.lit(f"(?<![^ ])(?:{rule.pattern.replace(' ', NEXT_WORD)}){NEXT_WORD}").alias("pattern"),
            F.lit(rule.confidence).alias("confidence"), F.lit(rule.base).alias("base"),
        )

    by_keyword = groupby(sorted(signatures, key=lambda r: r.keyword), key=lambda r: r.keyword)
    return F.array(*(
        F.struct(F.lit(keyword).alias("keyword"), F.array(*map(entry, group)).alias("rules"))
        for keyword, group in by_keyword
    ))


def _numbered(words: Column) -> Column:
    """The words as one text, each followed by its position, so that a match tells where it stands."""
    return F.concat_ws(" ", F.transform(words, lambda word, i: F.concat(word, F.lit("#"), i)), F.lit(""))


def _places(numbered: Column, rule: Column) -> Column:
    """Where a rule matches, as word positions; matches of one rule don't overlap."""
    return F.transform(F.regexp_extract_all(numbered, rule["pattern"], F.lit(0)), lambda match: F.struct(
        F.regexp_extract(match, "#([0-9]+) ", 1).cast("int").alias("start"),
        (F.regexp_extract(match, "#([0-9]+) $", 1).cast("int") + 1).alias("end"),
        rule["priority"].alias("priority"), rule["label"].alias("label"),
        rule["confidence"].alias("confidence"), rule["base"].alias("base"),
    ))


def _detections(words: Column, signatures: list[Rule]) -> Column:
    """All matches of all rules, by start, the longest first, then the most trusted."""
    live = let(F.concat_ws(" ", words), lambda plain: F.flatten(F.transform(
        F.filter(_rule_table(signatures), lambda group: F.contains(plain, group["keyword"])), lambda group: group["rules"]
    )))
    # Texts without any keyword needn't be numbered.
    found = let(live, lambda chosen: F.when(F.size(chosen) == 0, F.array().cast(FOUND)).otherwise(
        let(_numbered(words), lambda numbered: F.flatten(F.transform(chosen, lambda rule: _places(numbered, rule))))))
    order = F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), d["priority"].alias("priority"), d.alias("found")))
    return F.transform(F.array_sort(order), lambda o: o["found"])


def _kept(found: Column, priorities: list[int]) -> Column:
    """Labels and confidence of what is left when covered detections are dropped.

    In this order a detection is covered exactly if one of at least equal trust
    before it ends no earlier, so the farthest end for each priority is enough.
    """
    start = F.struct(
        F.transform(F.array(*map(F.lit, priorities)), lambda p: F.lit(0)).alias("ends"),
        F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"),
    )

    def step(done: Column, d: Column) -> Column:
        covered = F.exists(F.slice(done["ends"], F.lit(1), d["priority"] + 1), lambda end: end >= d["end"])
        after = F.struct(
            F.transform(done["ends"], lambda end, i: F.when(i == d["priority"], F.greatest(end, d["end"])).otherwise(end)).alias("ends"),
            F.array_union(done["labels"], F.array(d["label"])).alias("labels"),
            F.greatest(done["score"], d["confidence"]).alias("score"),
        )
        return F.when(covered & ~d["base"], done).otherwise(after)

    return F.aggregate(found, start, step, lambda done: F.struct(F.array_sort(done["labels"]).alias("labels"), done["score"].alias("score")))


def scan_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """What each text says about its licence; one row for every document.

    * ``n_words``: words of the whole text, in which all positions count from 0;
    * ``detections``: every match of every rule, covered ones too;
    * ``labels``: licences left after covered detections are dropped, sorted;
      base phrases are never dropped;
    * ``score``: confidence of the surest detection left, 0 without any.

    A null text counts as an empty one: no words, no detections.
    """
    ready(docs.sparkSession)
    signatures = signatures or rules()
    text = F.coalesce("text", F.lit(""))
    words = split_words(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)
    found = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _detections(w, signatures).alias("detections")))
    priorities = list(range(1 + max(rule.priority for rule in signatures)))
    return (
        docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
        .select("*", _kept(F.col("detections"), priorities).alias("kept"))
        .select("doc_id", "n_words", "detections", "kept.labels", "kept.score")
    )
