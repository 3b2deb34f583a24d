"""Jobs that write: Bronze loads, Silver and Gold rebuilds, scheduled runs and merges.

Each job takes DataFrames and a ``Warehouse`` (storage root) so it runs the
same over any file system; the functions at the end wire the stored tables of
a folder into them and return what the job wrote, read back from storage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow import session
from rideflow.operators import bronze as bronze_ops
from rideflow.operators import entities, gold, silver
from rideflow.operators import files as file_ops
from rideflow.plans import upkeep
from rideflow.plans.layers import GOLD_TABLES, SILVER_TABLES, Layers
from rideflow.sources import landing, loads, sinks, snapshots
from rideflow.sources.loads import bronze_frame
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import BRONZE_SCHEMA, LANDED_SCHEMA, LEDGER_SCHEMA, flat_schema

log = logging.getLogger(__name__)

KPI_SCHEMA = flat_schema(
    "business_date date, total_rides_requested bigint, total_rides_completed bigint, total_revenue double, "
    "average_fare double, average_distance_km double, completion_rate double, updated_at timestamp"
)
_LINEAGE_DDL = "source_file string, run_id string, event_id string, bronze_ingested_at timestamp, updated_at timestamp"
RIDES_SCHEMA = flat_schema(
    "ride_id string, rider_id string, driver_id string, service_id string, requested_at timestamp, "
    "started_at timestamp, completed_at timestamp, pickup_latitude double, pickup_longitude double, "
    "pickup_address string, dropoff_latitude double, dropoff_longitude double, dropoff_address string, "
    "distance_km double, fare double, source_file string, run_id string, bronze_ingested_at timestamp, "
    "ride_status string, updated_at timestamp"
)
PAYMENTS_SCHEMA = flat_schema(
    "payment_id string, ride_id string, rider_id string, amount double, payment_method string, "
    "event_ts timestamp, event_date date, " + _LINEAGE_DDL
)


# Bronze ---------------------------------------------------------------------

def load_bronze(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, run_id: str,
                existing: DataFrame | None = None, skip_loaded: bool = True) -> DataFrame:
    """Load landed rows into Bronze and return the rows this load appended.

    Files whose name Bronze already holds are skipped whole, unless
    ``skip_loaded`` is off; the rest are validated once, invalid rows go to the
    schema-error dead letters (replaced per file on retry), valid rows are
    appended partitioned by ``event_date``. A load that is stopped halfway
    leaves nothing that counts, so it can simply be tried again.
    """
    started_at = append_bronze(spark, landed, warehouse, run_id, existing, skip_loaded)
    path = warehouse.table("bronze", "events_valid")
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    rows = spark.read.schema(BRONZE_SCHEMA).parquet(path)
    return rows.where((F.col("run_id") == run_id) & (F.col("ingested_at") == started_at)).select(*BRONZE_SCHEMA.fieldNames())


def append_bronze(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, run_id: str,
                  existing: DataFrame | None = None, skip_loaded: bool = True) -> Column:
    """Do what ``load_bronze`` does without looking at the stored table again; return the load's start time."""
    session.prepare(spark)
    loaded = loads.loaded_files(spark, warehouse, existing)
    todo = bronze_ops.unloaded_rows(landed, loaded) if skip_loaded else landed
    started_at = loads.start_time()
    judged = bronze_ops.judged_batch(todo, run_id, started_at).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_schema_errors(bronze_ops.schema_error_rows(judged), warehouse.schema_errors)
        loads.note_load(spark, warehouse, run_id, started_at, finished=False)
        sinks.append_table(bronze_ops.bronze_rows(judged), warehouse.table("bronze", "events_valid"), ["event_date"])
        loads.note_files(judged.where("is_valid"), warehouse)
        loads.note_load(spark, warehouse, run_id, started_at, finished=True)
    finally:
        judged.unpersist()
    return started_at


def load_landing_folder(spark: SparkSession, folder: str, warehouse: Warehouse, root: str | None = None,
                        existing: DataFrame | None = None, schema: T.StructType = LANDED_SCHEMA,
                        run_id: str | None = None) -> DataFrame:
    """Load a landing folder as found into Bronze in one run; one row tells what became of each file.

    ``state`` is 'skipped' for a file whose name Bronze already holds, 'failed'
    for an unreadable one, else 'loaded'; then ``payload_source`` tells whether
    the payloads came from the 'file' or were built from its 'columns', and
    ``valid_rows`` and ``rejected_rows`` count its rows. The file ledger notes
    failed and loaded files. A failure of the storage stops the run.
    """
    session.prepare(spark)
    session.shared_dir(spark)
    run_id = run_id or session.new_run_id()
    # Files are fetched once; the load changes which names count as loaded, so these are settled first.
    found = landing.read_landing_folder(spark, folder, root, schema).checkpoint()
    files = found.groupBy("source_file").agg(F.max("payload_source").alias("payload_source"), F.count_if("is_event").alias("landed_rows"))
    known = bronze_ops.skip_loaded_files(files, loads.loaded_files(spark, warehouse, existing))
    judged = files.join(known.select("source_file", "already_loaded"), "source_file").withColumn(
        "state", F.when(F.col("already_loaded"), "skipped").when(F.col("payload_source").isNull(), "failed").otherwise("loaded")).checkpoint()
    landed = found.where("is_event").drop("is_event", "payload_source")
    stored = load_bronze(spark, landed, warehouse, run_id, existing)
    for state, noted in (("failed", "failed"), ("loaded", "processed")):
        sinks.append_table(file_states(judged.where(F.col("state") == state), noted, run_id), warehouse.ledger)
    counted = judged.join(stored.groupBy("source_file").agg(F.count("*").alias("stored_rows")), "source_file", "left")
    loaded, valid = F.col("state") == "loaded", F.coalesce("stored_rows", F.lit(0))
    return counted.select(
        "source_file", "state", F.when(loaded, F.col("payload_source")).alias("payload_source"),
        F.when(loaded, valid).otherwise(0).alias("valid_rows"), F.when(loaded, F.col("landed_rows") - valid).otherwise(0).alias("rejected_rows"),
    )


def load_apart(load: Callable[[DataFrame], object], landed: DataFrame, files: DataFrame,
               chosen: Column | None = None, level: int = 0) -> Column:
    """Load landed files together and, where that fails, in ever smaller halves.

    One bad file so costs a few more loads and blocks no other one. ``files``
    holds the ``source_file`` of each; the result is the condition on it that
    the files that can't be loaded meet.
    """
    chosen = F.lit(True) if chosen is None else chosen
    try:
        load(landed.where(chosen))
        return F.lit(False)
    except Exception:
        left = files.where(chosen).limit(2).count()
        log.exception("loading landed files failed%s", "" if left < 2 else "; loading them in halves")
        if left < 2:
            return chosen
    half = F.shiftright(F.xxhash64("source_file"), level).bitwiseAND(F.lit(1))
    return (load_apart(load, landed, files, chosen & (half == 0), level + 1)
            | load_apart(load, landed, files, chosen & (half == 1), level + 1))


# Silver and Gold ------------------------------------------------------------

def refresh_silver(spark: SparkSession, bronze: DataFrame | None, warehouse: Warehouse,
                   updated_at: Column | None = None) -> DataFrame:
    """Rebuild the eight Silver tables from all of Bronze; return each table's row count."""
    if bronze is None:
        raise RuntimeError("Bronze table does not exist")
    layers = Layers(bronze, updated_at if updated_at is not None else F.current_timestamp())
    # The extracted latest events feed seven tables: compute them once.
    events = layers.events.persist(StorageLevel.MEMORY_AND_DISK)
    layers.__dict__["events"] = events
    schemas = {}
    try:
        for name, partition in SILVER_TABLES:
            frame = getattr(layers, name)
            schemas[name] = frame.schema
            sinks.replace_table(frame, warehouse.table("silver", name), [partition] if partition else None)
    finally:
        events.unpersist()
    return table_counts(spark, warehouse, "silver", schemas)


def refresh_gold(spark: SparkSession, warehouse: Warehouse, updated_at: Column | None = None) -> DataFrame:
    """Rebuild the four Gold marts from Silver rides and payments; return each mart's row count."""
    rides_path = warehouse.table("silver", "rides")
    if not sinks.table_exists(spark, rides_path):
        raise RuntimeError("Silver rides table does not exist")
    stamp = F.current_timestamp() if updated_at is None else updated_at
    rides = spark.read.schema(RIDES_SCHEMA).parquet(rides_path)
    payments_path = warehouse.table("silver", "payments")
    payments = (spark.read.schema(PAYMENTS_SCHEMA).parquet(payments_path)
                if sinks.table_exists(spark, payments_path) else None)
    marts = {
        "daily_ride_kpis": gold.daily_ride_kpis(rides, stamp),
        "driver_performance_daily": gold.driver_performance_daily(rides, stamp),
        "service_revenue_daily": gold.service_revenue_daily(rides, stamp),
    }
    if payments is not None:
        marts["payment_method_daily"] = gold.payment_method_daily(payments, stamp)
    else:
        empty = spark.createDataFrame([], "business_date date, payment_method string, payment_count bigint, "
                                          "payment_amount double, updated_at timestamp")
        marts["payment_method_daily"] = empty
    for name in GOLD_TABLES:
        sinks.replace_table(marts[name], warehouse.table("gold", name), ["business_date"])
    return table_counts(spark, warehouse, "gold", {n: marts[n].schema for n in GOLD_TABLES})


def table_counts(spark: SparkSession, warehouse: Warehouse, layer: str, tables: dict[str, T.StructType]) -> DataFrame:
    """Row count of each stored table of a layer, as (table_name, row_count).

    Tables are read with their known schema, so a table written empty counts 0.
    """
    frames = [
        spark.read.schema(schema).parquet(warehouse.table(layer, n)).select(F.lit(n).alias("table_name"))
        for n, schema in tables.items()
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names_df = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names_df.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def read_layer(spark: SparkSession, warehouse: Warehouse, layer: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored layer table read with its known schema, columns in declared order."""
    return spark.read.schema(schema).parquet(warehouse.table(layer, name)).select(*schema.fieldNames())


# File ledger and scheduled runs ---------------------------------------------

def file_states(files: DataFrame, state: str, run_id: str | None) -> DataFrame:
    """One ledger row per file of ``files`` (column ``source_file``): name, run, state, now."""
    return files.select(
        bronze_ops.file_name(F.col("source_file")).alias("file_name"),
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(state).alias("state"),
        F.current_timestamp().alias("changed_at"),
    )


def record_states(spark: SparkSession, warehouse: Warehouse, files: DataFrame, state: str,
                  run_id: str | None) -> None:
    """Append the state that all of ``files`` have now to the ledger."""
    file_states(files, state, run_id).write.mode("append").parquet(warehouse.ledger)


def refresh_layers(spark: SparkSession, warehouse: Warehouse, existing_bronze: DataFrame | None = None) -> None:
    """Rebuild Silver, then Gold, from all of Bronze, stamped with one time."""
    stamp = loads.start_time()
    refresh_silver(spark, bronze_frame(spark, warehouse, existing_bronze), warehouse, stamp)
    refresh_gold(spark, warehouse, stamp)


def medallion_run(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, run_id: str | None = None,
                  existing_bronze: DataFrame | None = None, keep_up: bool = False) -> DataFrame:
    """One scheduled run over the given landed files: Bronze, Silver, Gold, under one run id.

    Silver and Gold are rebuilt, or with ``keep_up`` only changed where the new
    rows change them (see ``upkeep``, which then also reads them).

    The ledger gets pending and processing marks first and the processed mark
    only after all layers succeed. A file that can't be loaded is marked failed
    without blocking the rest. Returns the daily ride KPIs the run wrote.
    """
    session.prepare(spark)
    run_id = run_id or session.new_run_id()
    files = landed.select("source_file").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        record_states(spark, warehouse, files, "pending", None)
        record_states(spark, warehouse, files, "processing", run_id)
        failed = load_apart(lambda rows: load_bronze(spark, rows, warehouse, run_id, existing_bronze), landed, files)
        _finish(spark, warehouse, files, failed, run_id, existing_bronze, keep_up)
    finally:
        files.unpersist()
    if keep_up:
        return upkeep.read(spark, warehouse, "daily_ride_kpis")
    return read_layer(spark, warehouse, "gold", "daily_ride_kpis", KPI_SCHEMA)


def _finish(spark: SparkSession, warehouse: Warehouse, files: DataFrame, failed: Column, run_id: str,
            existing_bronze: DataFrame | None, keep_up: bool = False) -> None:
    """Bring the layers above Bronze up to date and note how each file ended."""
    try:
        if keep_up:
            upkeep.refresh(spark, warehouse, existing_bronze)
        else:
            refresh_layers(spark, warehouse, existing_bronze)
    except Exception:
        record_states(spark, warehouse, files, "failed", run_id)
        raise
    sinks.append_table(file_states(files.where(failed), "failed", run_id), warehouse.ledger)
    record_states(spark, warehouse, files.where(~failed), "processed", run_id)


DUE_SCHEMA = ("file_name string, state_before string, action string, valid_rows bigint, rejected_rows bigint, "
              "bronze_rows bigint")


def run_due_files(spark: SparkSession, landed: DataFrame, warehouse: Warehouse,
                  existing_bronze: DataFrame | None = None) -> DataFrame:
    """One unattended run: choose the files that are due, load them and refresh all layers.

    Due are files that the warehouse's ledger holds as pending or not at all, and
    those an earlier run left in processing. What such a run stored of a file is
    withdrawn and the file loaded anew; other files that Bronze already holds are
    only marked. Only one run may be active at a time. Returns one row for each
    due file: its state before, what was done, its valid and rejected rows, and
    the rows Bronze now holds of it.
    """
    session.prepare(spark)
    session.shared_dir(spark)
    run_id = session.new_run_id()
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(warehouse.ledger) if sinks.table_exists(spark, warehouse.ledger)
              else spark.createDataFrame([], LEDGER_SCHEMA))
    before = bronze_frame(spark, warehouse, existing_bronze)
    # The run changes what these choices follow from, so they are settled first.
    due = file_ops.due_files(landed, ledger, before).checkpoint()
    if due.isEmpty():
        return spark.createDataFrame([], DUE_SCHEMA)
    if before is not None:
        loads.withdraw(file_ops.unfinished_claims(due.where("action = 'resumed'"), ledger, before).checkpoint(), warehouse)
    name = bronze_ops.file_name(F.col("source_file"))
    taken = due.where("action != 'skipped'").select("file_name")
    record_states(spark, warehouse, taken.withColumnRenamed("file_name", "source_file"), "processing", run_id)
    todo = landed.withColumn("file_name", name).join(taken, "file_name", "left_semi").drop("file_name")
    # Files of one name stand or fall together.
    names = due.select(F.col("file_name").alias("source_file"))
    by_name = todo.withColumns({"landed_key": F.col("source_file"), "source_file": name})

    def load(rows: DataFrame) -> None:
        whole = rows.withColumn("source_file", F.col("landed_key")).drop("landed_key")
        load_bronze(spark, whole, warehouse, run_id, skip_loaded=False)

    failed = load_apart(load, by_name, names)
    _finish(spark, warehouse, names, failed, run_id, existing_bronze)
    counted = bronze_frame(spark, warehouse, existing_bronze).groupBy(name.alias("file_name")).agg(
        F.count("*").alias("stored"), F.count_if(F.col("run_id") == run_id).alias("valid"))
    read = by_name.where(~failed).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("read"))
    valid = F.coalesce("valid", F.lit(0))
    return due.join(counted, "file_name", "left").join(read, "file_name", "left").select(
        "file_name", "state_before", "action", valid.alias("valid_rows"),
        F.coalesce(F.col("read") - valid, F.lit(0)).alias("rejected_rows"), F.coalesce("stored", F.lit(0)).alias("bronze_rows"),
    )


# Publishing -----------------------------------------------------------------

PUBLISHED = (
    ("bronze", "events_valid", "event_date"),
    *[("silver", n, p) for n, p in SILVER_TABLES],
    *[("gold", n, "business_date") for n in GOLD_TABLES],
)


def _layer_schemas(spark: SparkSession) -> dict[tuple[str, str], T.StructType]:
    """The schema of every layer table, so that a table written empty can be registered too."""
    layers = Layers(spark.createDataFrame([], BRONZE_SCHEMA), F.current_timestamp())
    marts = {
        "daily_ride_kpis": gold.daily_ride_kpis(layers.rides),
        "driver_performance_daily": gold.driver_performance_daily(layers.rides),
        "service_revenue_daily": gold.service_revenue_daily(layers.rides),
        "payment_method_daily": gold.payment_method_daily(layers.payments),
    }
    return (
        {("bronze", "events_valid"): BRONZE_SCHEMA}
        | {("silver", name): getattr(layers, name).schema for name, _ in SILVER_TABLES}
        | {("gold", name): marts[name].schema for name in GOLD_TABLES}
    )


def publish_all(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Register every stored layer table under ``layer.table`` and count its rows through that name.

    Compacted Bronze and tables that are kept up load by load become views of their present state;
    publish them again after a refresh or compaction to move readers on.
    """
    counts, schemas = [], _layer_schemas(spark)
    kept_up, compacted = snapshots.current(spark, warehouse), snapshots.current(spark, warehouse, loads.COMPACTED)
    for layer, name, partition in PUBLISHED:
        if kept_up and layer != "bronze":
            full = sinks.publish_parts(spark, layer, name, kept_up.folders(name), schemas[layer, name])
            counts.append((layer, name, None, spark.table(full).count()))
            continue
        path = warehouse.table(layer, name)
        stored = sinks.table_exists(spark, path)
        if layer == "bronze" and compacted:
            loose = f"parquet.`{path}` WHERE ingested_at > timestamp_micros({compacted.loaded_until})" if stored else None
            full = sinks.publish_parts(spark, layer, name, compacted.folders(name), schemas[layer, name], loose)
            counts.append((layer, name, None, spark.table(full).count()))
            continue
        if not stored:
            continue
        full = sinks.publish(spark, layer, name, path, partition, schemas[layer, name])
        counts.append((layer, name, partition, spark.table(full).count()))
    return spark.createDataFrame(counts, "layer string, table_name string, partition_column string, row_count bigint")


# Incremental maintenance ------------------------------------------------------

def _event_ids(rows: DataFrame) -> DataFrame:
    return silver.envelope(rows).select("event_id").where(F.col("event_id").isNotNull()).distinct()


def upsert_drivers(current: DataFrame, drivers: DataFrame, vehicles: DataFrame, all_bronze: DataFrame,
                   new_rows: DataFrame) -> DataFrame:
    """Upsert current driver profiles from new Bronze rows.

    Drivers with a new or replaced version, and drivers whose current vehicle
    changed, are recomputed from all their versions; others keep their row.
    """
    changed = _event_ids(new_rows)
    fresh = silver.extract_payload(silver.dedup_latest_event(
        silver.envelope(all_bronze).join(changed, "event_id", "left_semi")))
    all_drivers = drivers.join(changed, "event_id", "left_anti").unionByName(
        silver.silver_drivers(fresh).select(*drivers.columns))
    all_vehicles = vehicles.join(changed, "event_id", "left_anti").unionByName(
        silver.silver_vehicles(fresh).select(*vehicles.columns))
    changed_vehicles = (
        vehicles.join(changed, "event_id", "left_semi").select("vehicle_id")
        .unionByName(silver.silver_vehicles(fresh).select("vehicle_id")).distinct()
    )
    touched = (
        drivers.join(changed, "event_id", "left_semi").select("driver_id")
        .unionByName(silver.silver_drivers(fresh).select("driver_id"))
        .unionByName(current.join(changed_vehicles, "vehicle_id", "left_semi").select("driver_id"))
        .where(F.col("driver_id").isNotNull()).distinct()
    )
    recomputed = entities.current_drivers(all_drivers.join(touched, "driver_id", "left_semi"), all_vehicles)
    kept = current.join(touched, "driver_id", "left_anti")
    return kept.unionByName(recomputed.select(*current.columns))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Business dates whose rides, completions or revenue differ between two versions of ``comparable_kpis``."""
    b = before.select(F.col("business_date").alias("_bd"), F.col("total_rides_requested").alias("rides_before"),
                      F.col("total_rides_completed").alias("completed_before"),
                      F.col("total_revenue").alias("revenue_before"), F.col("revenue_parts").alias("_b"), F.lit(True).alias("_in_before"))
    a = after.select(F.col("business_date").alias("_ad"), F.col("total_rides_requested").alias("rides_after"),
                     F.col("total_rides_completed").alias("completed_after"),
                     F.col("total_revenue").alias("revenue_after"), F.col("revenue_parts").alias("_a"), F.lit(True).alias("_in_after"))
    joined = b.join(a, b["_bd"].eqNullSafe(a["_ad"]), "full")
    same = (
        F.col("_in_before").isNotNull() & F.col("_in_after").isNotNull()
        & F.col("rides_before").eqNullSafe(F.col("rides_after"))
        & F.col("completed_before").eqNullSafe(F.col("completed_after"))
        & F.col("_b").eqNullSafe(F.col("_a"))
    )
    return joined.where(~same).select(
        F.when(F.col("_in_before").isNotNull(), F.col("_bd")).otherwise(F.col("_ad")).alias("business_date"),
        "rides_before", "rides_after", "completed_before", "completed_after", "revenue_before", "revenue_after",
    )
