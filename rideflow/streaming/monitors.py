"""Live monitors over the message stream, kept as upsert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.contract import RIDE_EVENT_TYPES
from rideflow.functions import field, field_text, iso_instant, object_or_null
from rideflow.operators import messages as message_ops
from rideflow.operators.validation import with_verdict
from rideflow.sources import sinks
from rideflow.sources.sinks import Warehouse
from rideflow.streaming import changelog
from rideflow.streaming.sources import message_stream

MINUTE_COLUMNS = ["window_start", "messages", "objects", "not_objects", "malformed"]
STATUS_COLUMNS = ["ride_id", "ride_status", "has_request", "has_start", "has_completion", "first_offset"]

MINUTE_SCHEMA = "window_start timestamp, messages bigint, objects bigint, not_objects bigint, malformed bigint"
WINDOW_SCHEMA = "window_start timestamp, event_type string, events bigint"
STATUS_SCHEMA = ("ride_id string, ride_status string, has_request boolean, has_start boolean, has_completion boolean, "
                 "first_offset bigint")
# Events more than this far behind the latest event time are dropped.
EVENT_LATENESS = "30 minutes"


def _run(frame: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, interval: str):
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def minute_counts(messages: DataFrame) -> DataFrame:
    """Messages of a batch per one-minute window of arrival, by kind."""
    kinds = message_ops.classify_messages(messages)
    counts = kinds.groupBy(F.window("received_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "object").alias("objects"),
        F.count_if(F.col("kind") == "not_object").alias("not_objects"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
    )
    return counts.select(F.col("w.start").alias("window_start"), *MINUTE_COLUMNS[1:])


def run_minute_counts(stream: DataFrame, warehouse: Warehouse, available_now: bool = True,
                      interval: str = "30 seconds"):
    """Store the minute counts of each micro-batch by itself.

    Nothing is kept between batches, so no message is too late to count, and a
    replayed batch replaces its own counts.
    """
    path = f"{warehouse.root}/monitor/minute_message_counts"
    return _run(stream, lambda df, b: changelog.write_batch(minute_counts(df), path, b),
                f"{warehouse.checkpoints}/minute_counts", "append", available_now, interval)


def minute_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The counts of each minute, added up over all micro-batches."""
    parts = changelog.read(spark, f"{warehouse.root}/monitor/minute_message_counts", MINUTE_SCHEMA)
    return parts.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in MINUTE_COLUMNS[1:]))


def valid_events(stream: DataFrame, namespace: str = "messages", mark_defaults: bool = False) -> DataFrame:
    """Flattened object messages that pass the event contract, with their message offset."""
    flat = message_ops.flatten_events(stream, namespace, mark_defaults)
    judged = with_verdict(flat.withColumn("source_file", F.lit(None).cast("string"))).where(F.col("is_valid"))
    return judged.withColumn("ride_id", field_text(field(object_or_null(F.col("raw_payload")), "ride_id")))


def event_type_windows(stream: DataFrame, namespace: str = "messages") -> DataFrame:
    """Ten-minute event-time counts per type; events over thirty minutes behind are dropped."""
    # Only events whose message carried event_ts: a defaulted processing time is no event time.
    events = valid_events(stream, namespace, mark_defaults=True).where(~F.col("event_ts_defaulted"))
    events = events.withColumn("event_time", iso_instant(F.col("event_ts")))
    timed = events.withWatermark("event_time", EVENT_LATENESS)
    counts = timed.groupBy(F.window("event_time", "10 minutes").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(F.col("w.start").alias("window_start"), "event_type", "events")


def run_event_type_windows(stream: DataFrame, warehouse: Warehouse, available_now: bool = True,
                           interval: str = "30 seconds"):
    """Store each window's count once, when events for it are too late to count."""
    path = f"{warehouse.root}/monitor/event_type_windows"
    return _run(event_type_windows(stream), lambda df, b: changelog.write_batch(df, path, b),
                f"{warehouse.checkpoints}/event_type_windows", "append", available_now, interval)


def event_type_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored counts of closed windows and, from the stream's state, those of windows still open."""
    if not sinks.table_exists(spark, f"{warehouse.checkpoints}/event_type_windows/commits/0"):
        return spark.createDataFrame([], WINDOW_SCHEMA)  # no message arrived yet
    state = spark.read.format("statestore").load(f"{warehouse.checkpoints}/event_type_windows")
    window, count = state.schema["key"].dataType.names[0], state.schema["value"].dataType.names[0]
    still_open = state.select(F.col("key")[window]["start"].alias("window_start"), F.col("key.event_type"),
                              F.col("value")[count].alias("events"))
    closed = changelog.read(spark, f"{warehouse.root}/monitor/event_type_windows", WINDOW_SCHEMA)
    return closed.drop("batch_id").unionByName(still_open)


def ride_statuses(events: DataFrame) -> DataFrame:
    """Per ride: its status, which lifecycle events arrived and the first message offset."""
    etype = F.col("event_type")
    rides = events.where(etype.isin(*RIDE_EVENT_TYPES)).groupBy("ride_id").agg(
        F.max(etype == "ride_requested").alias("has_request"),
        F.max(etype == "ride_started").alias("has_start"),
        F.max(etype == "trip_completed").alias("has_completion"),
        F.min("msg_offset").alias("first_offset"),
    )
    return rides.withColumn("ride_status", _status(F.col("has_completion"), F.col("has_start"))).select(*STATUS_COLUMNS)


def _status(has_completion, has_start):
    return F.when(has_completion, F.lit("completed")).when(has_start, F.lit("started")).otherwise(F.lit("requested"))


def run_ride_status(stream: DataFrame, warehouse: Warehouse, namespace: str = "messages",
                    available_now: bool = True, interval: str = "30 seconds"):
    """Upsert the rides that each micro-batch changes.

    The stream's state holds every ride seen, so a micro-batch never reads the
    table it writes to, and its cost doesn't grow with history.
    """
    path = f"{warehouse.root}/monitor/ride_status"
    return _run(ride_statuses(valid_events(stream, namespace)), lambda df, b: changelog.write_batch(df, path, b),
                f"{warehouse.checkpoints}/ride_status", "update", available_now, interval)


# Jobs over the stored message stream -----------------------------------------

def stream_minute_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    run_minute_counts(message_stream(spark, folder), warehouse).awaitTermination()
    return minute_totals(spark, warehouse)


def stream_event_type_windows(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    run_event_type_windows(message_stream(spark, folder), warehouse).awaitTermination()
    return event_type_counts(spark, warehouse)


def stream_ride_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    run_ride_status(message_stream(spark, folder), warehouse).awaitTermination()
    return changelog.current(spark, f"{warehouse.root}/monitor/ride_status", ["ride_id"], STATUS_SCHEMA)
