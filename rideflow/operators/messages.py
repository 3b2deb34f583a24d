"""Stream messages: classify, flatten objects into event rows, dead-letter the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow import session
from rideflow.contract import LOCATION_FIELDS, NUMERIC_FIELDS
from rideflow.functions import field_number, field_text, iso_text_now, json_kind, with_json

KINDS = ("object", "not_object", "malformed")

# Reasons recorded for rejected messages.
NOT_OBJECT_ERROR = "valid JSON, but no object: an event needs named fields"
MALFORMED_ERROR = "message is not valid JSON"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``kind``: 'object', 'not_object' or 'malformed', from the text alone."""
    session.prepare(messages.sparkSession)
    return messages.withColumn("kind", json_kind(F.col("value")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """msg_offset and kind of every message."""
    return classify_messages(messages).select("msg_offset", "kind")


def invalid_json_dead_letters(messages: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Messages that are not one JSON object, with their exact text and an error."""
    failed_at = F.current_timestamp() if failed_at is None else failed_at
    rejected = classify_messages(messages).where(F.col("kind") != "object")
    return rejected.select(
        "msg_offset",
        F.col("value").alias("raw_message"),
        F.when(F.col("kind") == "not_object", F.lit(NOT_OBJECT_ERROR)).otherwise(F.lit(MALFORMED_ERROR)).alias("error"),
        failed_at.alias("failed_at"),
    )


def generated_event_id(namespace: Column | str, offset: Column) -> Column:
    """A UUID-shaped id derived from the stream and message position.

    Deterministic, so a replayed micro-batch lands the same ids again.
    """
    ns = F.lit(namespace) if isinstance(namespace, str) else namespace
    h = F.sha2(F.concat_ws("/", ns, offset.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _as_variant(text: Column) -> Column:
    return F.try_variant_get(F.to_variant_object(F.struct(text.alias("v"))), "$.v", "variant")


def flatten_events(messages: DataFrame, namespace: str = "messages", mark_defaults: bool = False) -> DataFrame:
    """One flat event row per JSON-object message.

    Absent ``event_id`` / ``event_ts`` keys are defaulted (a new id, the
    processing time); explicit nulls stay NULL. Numeric fields are coerced to
    double (NULL when not numeric); locations are kept as JSON text; the
    payload with defaulted keys added is kept as ``raw_payload``. With
    ``mark_defaults`` the rows also tell whether ``event_ts`` was defaulted.
    """
    session.prepare(messages.sparkSession)
    obj = with_json(messages, "value", "_parsed").withColumnRenamed("_parsed_obj", "_obj")
    obj = obj.where(F.col("_obj").isNotNull()).drop("_parsed")
    obj = obj.withColumn(
        "_entries", F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")
    )
    absent_id = ~F.map_contains_key(F.col("_entries"), F.lit("event_id"))
    absent_ts = ~F.map_contains_key(F.col("_entries"), F.lit("event_ts"))
    new_id = generated_event_id(namespace, F.col("msg_offset"))
    now_text = iso_text_now()
    defaults = F.map_concat(
        F.when(absent_id, F.create_map(F.lit("event_id"), _as_variant(new_id)))
        .otherwise(F.create_map().cast("map<string,variant>")),
        F.when(absent_ts, F.create_map(F.lit("event_ts"), _as_variant(now_text)))
        .otherwise(F.create_map().cast("map<string,variant>")),
    )
    obj = obj.withColumn("_full", F.map_concat(F.col("_entries"), defaults))

    def value(name: str) -> Column:
        return F.try_element_at(F.col("_full"), F.lit(name))

    def text(name: str) -> Column:
        return field_text(value(name))

    numbers = [field_number(value(n)).alias(n) for n in NUMERIC_FIELDS]
    locations = [text(n).alias(n) for n in LOCATION_FIELDS]
    return obj.select(
        "msg_offset",
        text("event_id").alias("event_id"),
        text("event_type").alias("event_type"),
        text("event_ts").alias("event_ts"),
        F.to_json(F.to_variant_object(F.col("_full"))).alias("raw_payload"),
        *numbers,
        *locations,
        *([absent_ts.alias("event_ts_defaulted")] if mark_defaults else []),
    )
