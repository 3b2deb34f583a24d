"""Tables kept up load by load: equal to a rebuild, untouched parts left alone, stops survived."""

import json
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from rideflow.plans import jobs, runs, upkeep
from rideflow.plans.layers import Layers
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import read_table

TABLES = (*upkeep.EVENT_TABLES, "rides", "daily_ride_kpis", "driver_performance_daily", "service_revenue_daily", "payment_method_daily")


@pytest.fixture
def warehouse(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rideflow-test-"))
    return Warehouse(tempfile.mkdtemp(prefix="rideflow-test-"))


def rows_of(df):
    """Rows in a fixed order, with sums of doubles rounded, as these depend on the order of addition."""
    kept = sorted(set(df.columns) - {"updated_at"})
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.select(*kept).collect()), key=repr)



def trip(spark, name, *events):
    """Made-up landed events of a file, each given as id, time and fields."""
    rows = [(f"pending/{name}.parquet", json.dumps({"event_id": i, "event_ts": at, **fields})) for i, at, fields in events]
    return spark.createDataFrame(rows, "source_file string, raw_payload string")


def requested(ride):
    return {"event_type": "ride_requested", "ride_id": ride, "rider_id": "r", "driver_id": "d", "service_id": "s",
            "pickup": {"latitude": 1, "longitude": 1}, "dropoff": {"latitude": 1, "longitude": 1}}


def test_a_load_leaves_other_parts_as_they_were(spark, sf01, warehouse):
    before = upkeep.refresh(spark, warehouse, read_table(spark, sf01, "events_valid"))
    held = {name: dict(parts) for name, parts in before.parts.items()}
    jobs.load_bronze(spark, trip(spark, "one", ("new", "2026-03-05T10:00:00Z", requested("new ride"))), warehouse, "run-1")
    after = upkeep.refresh(spark, warehouse)
    changed = {name: {p for p in held[name] | after.parts[name] if held[name].get(p) != after.parts[name].get(p)} for name in held}
    assert {name: len(parts) for name, parts in changed.items() if parts} == {
        "latest_events": 1, "ride_events": 1, "rides": 1, "daily_ride_kpis": 1}
    assert changed["daily_ride_kpis"] == {"2026-03-05"}
    # Without a new load, nothing is written.
    assert upkeep.refresh(spark, warehouse).number == after.number


def test_a_day_whose_last_ride_moves_away_disappears(spark, warehouse):
    def days():
        return {r.business_date: r.total_rides_requested for r in upkeep.read(spark, warehouse, "daily_ride_kpis").collect()}

    first = trip(spark, "a", ("1", "2026-04-01T10:00:00Z", requested("a")), ("2", "2026-04-02T10:00:00Z", requested("b")))
    jobs.medallion_run(spark, first, warehouse, "run-1", keep_up=True)
    assert days() == {date(2026, 4, 1): 1, date(2026, 4, 2): 1}
    jobs.medallion_run(spark, trip(spark, "b", ("1", "2026-04-03T10:00:00Z", requested("a"))), warehouse, "run-2", keep_up=True)
    assert days() == {date(2026, 4, 2): 1, date(2026, 4, 3): 1}
    # An older version changes nothing, a newer one may move the event to another ride.
    versions = ("1", "2026-03-01T10:00:00Z", requested("z")), ("2", "2026-04-05T10:00:00Z", requested("a"))
    jobs.medallion_run(spark, trip(spark, "c", *versions), warehouse, "run-3", keep_up=True)
    assert days() == {date(2026, 4, 3): 1} and [r.ride_id for r in upkeep.read(spark, warehouse, "rides").collect()] == ["a"]


def test_load_sequence_ends_in_the_state_of_one_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = runs.incremental_load_sequence(spark, folder)
    assert {r.load_number for r in found.select("load_number").distinct().collect()} == {1, 2, 3}
    last = found.where("load_number = 3").drop("load_number")
    stored, new_rows = runs._appended(spark, folder)
    layers = Layers(stored.unionByName(new_rows))
    rides = {r.business_date: (r.total_rides_requested, r.total_rides_completed, r.total_revenue) for r in layers.daily_ride_kpis.collect()}
    paid = {r.business_date: (r.n, r.s) for r in layers.payment_method_daily.groupBy("business_date").agg(
        F.sum("payment_count").alias("n"), F.sum("payment_amount").alias("s")).collect()}
    rows = {r.business_date: tuple(r)[1:] for r in last.collect()}
    assert rows.keys() == rides.keys() | paid.keys()
    for day, row in rows.items():
        assert row == pytest.approx((*rides.get(day, (None,) * 3), *paid.get(day, (None,) * 2)), nan_ok=True)
