"""Landing the live message stream as raw batch files and invalid-JSON dead letters."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow.contract import MAX_EVENTS_PER_FILE
from rideflow.operators import messages as message_ops
from rideflow.sources import sinks
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import LANDED_SCHEMA
from rideflow.functions import field, field_text, parse_single_value
from rideflow.streaming.sources import message_stream

OUTCOME_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("event_id", T.StringType()),
])


def landed_rows(classified: DataFrame, namespace: str) -> DataFrame:
    """Object messages flattened into the landed file layout (plus ``msg_offset``)."""
    flat = message_ops.flatten_events(classified.drop("kind"), namespace)
    full = parse_single_value(F.col("raw_payload"))
    staged = flat.withColumn("_full", full)
    text_cols = [c.name for c in LANDED_SCHEMA.fields if c.dataType == T.StringType()]
    present = set(flat.columns)
    cols = []
    for name in text_cols:
        cols.append(F.col(name) if name in present else field_text(field(F.col("_full"), name)).alias(name))
    numbers = [F.col(c.name) for c in LANDED_SCHEMA.fields if c.dataType == T.DoubleType()]
    return staged.select("msg_offset", *cols, *numbers)


def land_batch(batch: DataFrame, batch_id: int, warehouse: Warehouse, namespace: str) -> None:
    """One micro-batch: land object messages (at most 100 per file) and dead-letter the rest."""
    classified = message_ops.classify_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classified.isEmpty():
            return
        events = landed_rows(classified.where(F.col("kind") == "object"), namespace)
        if not events.isEmpty():
            (events.write.mode("overwrite").option("maxRecordsPerFile", MAX_EVENTS_PER_FILE)
             .parquet(f"{warehouse.landing}/pending/batch={batch_id:012d}"))
        dead = message_ops.invalid_json_dead_letters(classified.drop("kind"))
        key = f"batch={batch_id:012d}"
        failed_at = sinks.batch_time(batch.sparkSession, f"{warehouse.checkpoints}/ingest_times", key)
        sinks.write_invalid_json(dead, warehouse.invalid_json, key, failed_at)
    finally:
        classified.unpersist()


def run_ingest(stream: DataFrame, warehouse: Warehouse, namespace: str = "messages",
               available_now: bool = True, interval: str = "60 seconds"):
    """Start landing ``stream``; with ``available_now`` it stops once caught up."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df, batch_id, warehouse, namespace)
    ).option("checkpointLocation", f"{warehouse.checkpoints}/ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def outcomes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per message: 'landed' with its event id, or 'dead_letter'."""
    frames = []
    landed_path = f"{warehouse.landing}/pending"
    if sinks.table_exists(spark, landed_path):
        landed = spark.read.parquet(landed_path).select(
            "msg_offset", F.lit("landed").alias("outcome"), "event_id"
        )
        frames.append(landed)
    if sinks.table_exists(spark, warehouse.invalid_json):
        dead = spark.read.schema("msg_offset bigint").option("recursiveFileLookup", "true").json(
            warehouse.invalid_json
        ).select("msg_offset", F.lit("dead_letter").alias("outcome"), F.lit(None).cast("string").alias("event_id"))
        frames.append(dead)
    if not frames:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the stored message stream until caught up; the outcome of every message."""
    warehouse = Warehouse.fresh(spark)
    query = run_ingest(message_stream(spark, folder), warehouse)
    query.awaitTermination()
    return outcomes(spark, warehouse)
