"""Bronze audits: repeated event ids and payload keys outside the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideflow.contract import COMMON_FIELDS, REQUIRED_FIELDS
from rideflow.functions import object_or_null
from rideflow.operators.silver import envelope


def duplicate_event_report(bronze: DataFrame) -> DataFrame:
    """Event ids stored more than once, and how their copies differ.

    Most ids are stored once: a cheap count per id first finds the repeated
    ones, so the distinct counts only ever see the (few) rows of those ids.
    """
    stored = bronze.columns
    rows = envelope(bronze.withColumn("_whole", F.struct(*[F.col(c) for c in stored])))
    repeated = rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("event_id")
    copies = rows.join(repeated, "event_id", "left_semi")
    per_id = copies.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("raw_payload").alias("distinct_payloads"),
        F.count_distinct("event_type").alias("distinct_types"),
        F.count_distinct("source_file").alias("distinct_files"),
        F.count_distinct("run_id").alias("distinct_runs"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("_whole").alias("_distinct_rows"),
    )
    return per_id.select(
        "event_id", "rows", "distinct_payloads", "distinct_types", "distinct_files", "distinct_runs",
        "first_ingested_at", "last_ingested_at", (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
    )


def payload_unknown_keys(latest: DataFrame) -> DataFrame:
    """Per event type, payload keys the contract does not require, with how many latest events carry them."""
    typed = latest.where(F.col("event_type").isNotNull())
    required = F.create_map(*[
        x for etype, fields in REQUIRED_FIELDS.items() for x in (F.lit(etype), F.array(*[F.lit(f) for f in fields]))
    ])
    known = F.concat(F.array(*[F.lit(f) for f in COMMON_FIELDS]),
                     F.coalesce(F.try_element_at(required, F.col("event_type")), F.array().cast("array<string>")))
    entries = F.try_variant_get(object_or_null(F.col("raw_payload")), "$", "map<string,variant>")
    keys = F.array_except(F.coalesce(F.map_keys(entries), F.array().cast("array<string>")), known)
    per_type = typed.groupBy("event_type").agg(F.count(F.lit(1)).alias("_typed"))
    extra = typed.select("event_type", F.explode(keys).alias("key_name"))
    counts = extra.groupBy("event_type", "key_name").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(per_type, "event_type").select(
        "event_type", "key_name", "events", (F.col("events") / F.col("_typed")).alias("share")
    )
