"""Keep Silver and Gold up to date load by load, with the result of a full rebuild.

The latest version of every event is stored by a hash of its id. A load looks
up only the events it brings, works out which rides, days and entities they
change, and rewrites the parts of each table that hold those. All tables switch
to their new state together. A refresh that was stopped is simply run again:
it starts from the last complete state and takes all loads since then.

The number of buckets follows the size of the first build. A load that touches
every bucket rewrites every bucket, so loads should be few and large rather
than many and tiny.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.operators import gold, silver
from rideflow.plans.layers import Layers
from rideflow.sources import loads, snapshots
from rideflow.sources.sinks import Warehouse
from rideflow.sources.snapshots import Snapshot, part_name
from rideflow.sources.tables import BRONZE_SCHEMA

LATEST = "latest_events"
EVENTS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
# Silver tables of single events, and the column whose hash or value names the part of a row.
EVENT_TABLES = {
    "vehicles": (silver.silver_vehicles, "event_id"),
    "services": (silver.silver_services, "event_id"),
    "drivers": (silver.silver_drivers, "event_id"),
    "riders": (silver.silver_riders, "event_id"),
    "ride_events": (silver.silver_ride_events, "ride_id"),
    "payments": (silver.silver_payments, "event_date"),
    "fare_changes": (silver.silver_fare_changes, "event_date"),
}


def _part(column: str, buckets: int) -> Column:
    return F.col(column) if column == "event_date" else F.pmod(F.xxhash64(column), F.lit(buckets))


def _same(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the one column of ``keys``, where NULL equals NULL."""
    name, = keys.columns
    other = keys.withColumnRenamed(name, "_key")
    return rows.join(other, F.col(name).eqNullSafe(F.col("_key")), how)


def _distinct(*frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionAll, frames).distinct().checkpoint()


def schemas(spark: SparkSession) -> dict:
    """Schema of every table kept here."""
    layers = Layers(spark.createDataFrame([], BRONZE_SCHEMA), F.current_timestamp())
    names = (*EVENT_TABLES, "rides", "daily_ride_kpis", "driver_performance_daily", "service_revenue_daily", "payment_method_daily")
    return {LATEST: layers.latest.schema} | {name: getattr(layers, name).schema for name in names}


def refresh(spark: SparkSession, warehouse: Warehouse, existing: DataFrame | None = None) -> Snapshot:
    """Bring the tables up to date with all finished loads, and return their state.

    The first refresh takes all of Bronze, ``existing`` rows stored elsewhere
    included; later ones read only the rows of later loads. After stored rows
    were withdrawn, everything is built anew.
    """
    until, withdrawals = loads.last_start(spark, warehouse), loads.withdrawals(spark, warehouse)
    state = snapshots.current(spark, warehouse)
    anew = state is None or state.withdrawals != withdrawals
    if not anew and until <= state.loaded_until:
        return state
    bronze = loads.bronze_frame(spark, warehouse, existing if anew else None)
    rows = spark.createDataFrame([], BRONZE_SCHEMA) if bronze is None else bronze
    if anew:
        buckets = max(MIN_BUCKETS, -(-rows.count() // EVENTS_PER_BUCKET))
        state = Snapshot(number=state.number if state else 0, buckets=buckets, withdrawals=withdrawals)
    else:
        rows = rows.where(F.col("ingested_at") > F.timestamp_micros(F.lit(state.loaded_until)))
    _apply(spark, warehouse, state, rows, loads.start_time())
    state.loaded_until = until
    state.commit(spark, warehouse)
    return state


def _apply(spark: SparkSession, warehouse: Warehouse, state: Snapshot, new_rows: DataFrame, stamp: Column) -> None:
    """Write every part that the new Bronze rows change."""
    schema, buckets = schemas(spark), state.buckets
    new = silver.envelope(new_rows.select(*BRONZE_SCHEMA.fieldNames()))
    ids = _distinct(new.select("event_id"))
    home = _part("event_id", buckets)
    # At most one row per bucket.
    homes = [r[0] for r in ids.select(part_name(home)).distinct().collect()]
    stored = state.read(spark, LATEST, schema[LATEST], homes)
    replaced = _same(stored, ids, "left_semi")
    versions = replaced.withColumnRenamed("bronze_ingested_at", "ingested_at").select(*new.columns).unionByName(new)
    fresh = silver.extract_payload(silver.dedup_latest_event(versions)).checkpoint()
    before = silver.extract_payload(replaced).checkpoint()

    changed = {name: (table(before, stamp), table(fresh, stamp)) for name, (table, _) in EVENT_TABLES.items()}
    parts = {name: _part(column, buckets) for name, (_, column) in EVENT_TABLES.items()}
    touched = reduce(DataFrame.unionAll, (
        rows.select(F.lit(name).alias("name"), part_name(parts[name]).alias("part")) for name, pair in changed.items() for rows in pair
    )).distinct().groupBy("name").agg(F.collect_list("part").alias("parts"))
    # The parts of seven tables: buckets and days.
    touched = {r["name"]: r["parts"] for r in touched.collect()}

    def replace(name: str, part: Column, held: list[str], rows: DataFrame) -> None:
        others = _same(state.read(spark, name, schema[name], held), ids, "left_anti")
        state.replace(others.unionByName(rows.select(*others.columns)), warehouse, name, part, held)

    _together(partial(replace, LATEST, home, homes, fresh),
              *(partial(replace, name, parts[name], held, changed[name][1]) for name, held in touched.items()))
    marts = []
    if "ride_events" in touched:
        ride_ids = _distinct(*(rows.select("ride_id") for rows in changed["ride_events"]))
        before, after = _apply_rides(spark, warehouse, state, schema, ride_ids, touched["ride_events"], stamp)
        completed = [rows.where("completed_at is not null") for rows in (before, after)]
        marts += [("daily_ride_kpis", gold.daily_ride_kpis, "rides", gold.business_date(after), (before, after)),
                  ("driver_performance_daily", gold.driver_performance_daily, "rides", F.to_date("completed_at"), completed),
                  ("service_revenue_daily", gold.service_revenue_daily, "rides", F.to_date("completed_at"), completed)]
    if "payments" in touched:
        marts.append(("payment_method_daily", gold.payment_method_daily, "payments", F.to_date("event_ts"), changed["payments"]))
    _together(*(partial(_apply_days, spark, warehouse, state, schema, stamp, *mart) for mart in marts))


def _together(*tasks) -> None:
    """Run jobs that don't depend on each other at the same time."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def _apply_rides(spark: SparkSession, warehouse: Warehouse, state: Snapshot, schema: dict, ride_ids: DataFrame, touched: list[str],
                 stamp: Column) -> tuple[DataFrame, DataFrame]:
    """Put together the rides whose events changed; return them as they were and as they are."""
    stored = state.read(spark, "rides", schema["rides"], touched)
    events = state.read(spark, "ride_events", schema["ride_events"], touched)
    after = silver.silver_rides(_same(events, ride_ids, "left_semi"), stamp).checkpoint()
    state.replace(_same(stored, ride_ids, "left_anti").unionByName(after), warehouse, "rides", _part("ride_id", state.buckets), touched)
    return _same(stored, ride_ids, "left_semi"), after


def _apply_days(spark: SparkSession, warehouse: Warehouse, state: Snapshot, schema: dict, stamp: Column,
                name: str, mart: Callable[[DataFrame, Column], DataFrame], source: str, day: Column, changed: tuple[DataFrame, DataFrame]) -> None:
    """Compute anew the days of a mart that changed rows belong or belonged to."""
    days = _distinct(*(rows.select(day.alias("_day")) for rows in changed))
    # One row per calendar day.
    touched = [r[0] for r in days.select(part_name(F.col("_day"))).collect()]
    rows = state.read(spark, source, schema[source]).withColumn("_day", day)
    state.replace(mart(_same(rows, days, "left_semi"), stamp), warehouse, name, F.col("business_date"), touched)


def read(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """A Silver or Gold table as last completed."""
    schema = schemas(spark)[name]
    return (snapshots.current(spark, warehouse) or Snapshot()).read(spark, name, schema)
