"""Writing jobs over the stored tables of a folder.

Each function loads or rebuilds into a fresh warehouse under the cluster's
shared folder (never into the input folder) and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow import session
from rideflow.operators import bronze as bronze_ops
from rideflow.operators import messages as message_ops
from rideflow.operators import entities, gold, silver
from rideflow.operators.order import running_sum
from rideflow.plans import jobs, upkeep
from rideflow.plans.layers import Layers
from rideflow.sources import sinks
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import BRONZE_SCHEMA, read_table

SCHEMA_ERRORS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])

INVALID_JSON_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("raw_message", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])


def _replace_and_read(spark: SparkSession, df: DataFrame, layer: str, name: str, partition: str | None) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    path = warehouse.table(layer, name)
    sinks.replace_table(df, path, [partition] if partition else None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Bronze and dead letters ----------------------------------------------------

def bronze_events_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed rows typed as Bronze, without the reload check (nothing is written)."""
    return bronze_ops.bronze_events_valid(read_table(spark, folder, "landed_events"), session.new_run_id())


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files against the stored Bronze; return the appended rows."""
    warehouse = Warehouse.fresh(spark)
    return jobs.load_bronze(spark, read_table(spark, folder, "landed_events"), warehouse,
                            session.new_run_id(), existing=read_table(spark, folder, "events_valid"))


def dlq_schema_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every landed row, write the invalid ones as dead letters, return them as stored."""
    warehouse = Warehouse.fresh(spark)
    judged = bronze_ops.judged_batch(read_table(spark, folder, "landed_events"), session.new_run_id())
    # The emptiness probe and the write both read the verdicts: judge once.
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_schema_errors(bronze_ops.schema_error_rows(judged), warehouse.schema_errors)
    finally:
        judged.unpersist()
    if not sinks.table_exists(spark, warehouse.schema_errors):
        return spark.createDataFrame([], SCHEMA_ERRORS_SCHEMA)
    return spark.read.schema(SCHEMA_ERRORS_SCHEMA).json(warehouse.schema_errors).select(*SCHEMA_ERRORS_SCHEMA.fieldNames())


def dlq_invalid_json(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter messages that are not one JSON object under their failure day; return them as stored."""
    warehouse = Warehouse.fresh(spark)
    dead = message_ops.invalid_json_dead_letters(read_table(spark, folder, "messages"))
    key = f"batch-{session.new_run_id()}"
    failed_at = sinks.batch_time(spark, f"{warehouse.checkpoints}/ingest_times", key)
    sinks.write_invalid_json(dead, warehouse.invalid_json, key, failed_at)
    if not sinks.table_exists(spark, warehouse.invalid_json):
        return spark.createDataFrame([], INVALID_JSON_SCHEMA)
    return spark.read.schema(INVALID_JSON_SCHEMA).option("recursiveFileLookup", "true").json(warehouse.invalid_json)


# Silver ---------------------------------------------------------------------

def _silver(spark: SparkSession, folder: str, name: str, partition: str | None = None) -> DataFrame:
    layers = Layers(read_table(spark, folder, "events_valid"))
    return _replace_and_read(spark, getattr(layers, name), "silver", name, partition)


def silver_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "vehicles")


def silver_services(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "services")


def silver_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "drivers")


def silver_riders(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "riders")


def silver_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "ride_events", "event_date")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "payments", "event_date")


def silver_fare_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "fare_changes", "event_date")


def silver_rides(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "rides")


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all Silver tables from the stored Bronze; row count per table."""
    return jobs.refresh_silver(spark, read_table(spark, folder, "events_valid"), Warehouse.fresh(spark))


# Gold -----------------------------------------------------------------------

def _gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    layers = Layers(read_table(spark, folder, "events_valid"))
    return _replace_and_read(spark, getattr(layers, name), "gold", name, "business_date")


def gold_daily_ride_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "daily_ride_kpis")


def gold_driver_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "driver_performance_daily")


def gold_service_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "service_revenue_daily")


def gold_payment_method_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "payment_method_daily")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver, then the four Gold marts from it; row count per mart."""
    warehouse = Warehouse.fresh(spark)
    jobs.refresh_silver(spark, read_table(spark, folder, "events_valid"), warehouse)
    return jobs.refresh_gold(spark, warehouse)


# Scheduled runs, publishing, restatement --------------------------------------

def _with_ledger(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse that goes on with the stored file ledger."""
    warehouse = Warehouse.fresh(spark)
    sinks.append_table(read_table(spark, folder, "file_ledger"), warehouse.ledger)
    return warehouse


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over all landed files on top of the stored Bronze; the KPIs it wrote."""
    landed = read_table(spark, folder, "landed_events")
    return jobs.medallion_run(spark, landed, _with_ledger(spark, folder), session.new_run_id(),
                              existing_bronze=read_table(spark, folder, "events_valid"))


def run_due_files(spark: SparkSession, folder: str) -> DataFrame:
    """One run that picks its files by the stored ledger and finishes interrupted ones; what became of each."""
    return jobs.run_due_files(spark, read_table(spark, folder, "landed_events"), _with_ledger(spark, folder),
                              existing_bronze=read_table(spark, folder, "events_valid"))


def publish_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store Bronze in the warehouse layout, rebuild Silver and Gold, publish all thirteen tables."""
    warehouse = Warehouse.fresh(spark)
    stored = read_table(spark, folder, "events_valid").select(*BRONZE_SCHEMA.fieldNames())
    sinks.replace_table(stored, warehouse.table("bronze", "events_valid"), ["event_date"])
    jobs.refresh_silver(spark, jobs.bronze_frame(spark, warehouse), warehouse)
    jobs.refresh_gold(spark, warehouse)
    return jobs.publish_all(spark, warehouse)


def _appended(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stored Bronze and the rows a load of all landed files would append to it (not written)."""
    stored = read_table(spark, folder, "events_valid").select(*BRONZE_SCHEMA.fieldNames())
    landed = read_table(spark, folder, "landed_events")
    new_rows = bronze_ops.bronze_events_valid(bronze_ops.unloaded_rows(landed, stored), session.new_run_id())
    return stored, new_rows


def late_event_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Business dates whose ride KPIs change once the landed events are loaded."""
    stored, new_rows = _appended(spark, folder)
    before = gold.comparable_kpis(Layers(stored).rides)
    after = gold.comparable_kpis(Layers(stored.unionByName(new_rows)).rides)
    return jobs.restated_days(before, after)


RIDE_MERGE_COLUMNS = ("ride_id", "rider_id", "driver_id", "service_id", "requested_at", "started_at",
                      "completed_at", "distance_km", "fare", "ride_status")


def _kept_up(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse with Silver and Gold built from the stored Bronze, then kept up through a load of all landed files."""
    warehouse = Warehouse.fresh(spark)
    stored = read_table(spark, folder, "events_valid")
    upkeep.refresh(spark, warehouse, stored)
    jobs.load_bronze(spark, read_table(spark, folder, "landed_events"), warehouse, session.new_run_id(), existing=stored)
    upkeep.refresh(spark, warehouse)
    return warehouse


def incremental_rides_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build rides from the stored Bronze, load the landed files, put together only the rides these touch."""
    return upkeep.read(spark, _kept_up(spark, folder), "rides").select(*RIDE_MERGE_COLUMNS)


MART_TOTALS = {
    "daily_ride_kpis": ("total_rides_requested", "total_revenue"),
    "driver_performance_daily": ("trips_completed", "revenue"),
    "service_revenue_daily": ("trips_completed", "revenue"),
    "payment_method_daily": ("payment_count", "payment_amount"),
}


def mart_totals(name: str, mart: DataFrame) -> DataFrame:
    """Rows, items and amount of a Gold mart per business date."""
    items, amount = MART_TOTALS[name]
    return mart.groupBy(F.lit(name).alias("mart"), "business_date").agg(
        F.count("*").alias("mart_rows"), F.sum(items).alias("items"), F.sum(amount).alias("amount"))


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts from the stored Bronze, load the landed files, rewrite only the days these touch."""
    warehouse = _kept_up(spark, folder)
    return reduce(DataFrame.unionByName, (mart_totals(name, upkeep.read(spark, warehouse, name)) for name in MART_TOTALS))


def incremental_load_sequence(spark: SparkSession, folder: str, loads: int = 3) -> DataFrame:
    """Load the landed files in several runs on one warehouse; daily rides and payments after each.

    Files take turns in the order of their names. Each load starts from the
    tables that the one before it stored.
    """
    warehouse, stored = Warehouse.fresh(spark), read_table(spark, folder, "events_valid")
    landed = read_table(spark, folder, "landed_events")
    names = running_sum(landed.select("source_file").distinct(), [F.col("source_file")], F.lit(1), "earlier")
    turns = names.select("source_file", (F.col("earlier") % loads).alias("turn")).checkpoint()
    upkeep.refresh(spark, warehouse, stored)
    states = []
    for turn in range(loads):
        files = landed.join(turns.where(F.col("turn") == turn).drop("turn"), "source_file", "left_semi")
        jobs.load_bronze(spark, files, warehouse, session.new_run_id(), existing=stored)
        upkeep.refresh(spark, warehouse)
        rides = upkeep.read(spark, warehouse, "daily_ride_kpis").select(
            F.struct("business_date").alias("day"), "total_rides_requested", "total_rides_completed", "total_revenue")
        paid = upkeep.read(spark, warehouse, "payment_method_daily").groupBy(F.struct("business_date").alias("day")).agg(
            F.sum("payment_count").alias("payment_count"), F.sum("payment_amount").alias("payment_amount"))
        states.append(rides.join(paid, "day", "full").select(F.lit(turn + 1).alias("load_number"), "day.business_date", *rides.columns[1:], *paid.columns[1:]))
    return reduce(DataFrame.unionByName, states)


DRIVER_COLUMNS = ("driver_id", "name", "license_number", "rating", "vehicle_id", "effective_at", "versions",
                  "vehicle_type", "model", "license_plate")


def upsert_current_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Build current drivers from the stored Bronze, load the landed files, upsert changed drivers."""
    warehouse = Warehouse.fresh(spark)
    stored = read_table(spark, folder, "events_valid").select(*BRONZE_SCHEMA.fieldNames())
    layers = Layers(stored)
    path = warehouse.table("gold", "current_drivers")
    sinks.replace_table(entities.current_drivers(layers.drivers, layers.vehicles), path)
    new_rows = jobs.load_bronze(spark, read_table(spark, folder, "landed_events"), warehouse,
                                session.new_run_id(), existing=stored)
    current = spark.read.parquet(path).select(*DRIVER_COLUMNS)
    merged = jobs.upsert_drivers(current, layers.drivers, layers.vehicles, stored.unionByName(new_rows), new_rows)
    merged = merged.checkpoint(eager=True)
    sinks.replace_table(merged, path)
    return spark.read.parquet(path).select(*DRIVER_COLUMNS)
