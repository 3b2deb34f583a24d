"""Jobs that write: loads, rebuilds, scheduled runs and incremental merges."""

import json
import math
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rideflow.__main__ import main
from rideflow.operators import entities
from rideflow.operators.rides import pickup_grid_hourly_demand
from rideflow.plans import jobs, runs
from rideflow.plans.layers import Layers
from rideflow.sources import sinks
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import LANDED_SCHEMA, read_table

TS = "2026-04-20T10:00:00Z"
# A made-up day at a small fleet: one ride is completed and paid, a second one is only requested.
EVENTS = [
    {"event_type": "new_service", "service_id": "night-bus", "name": "Night bus", "service_type": "shared"},
    {"event_type": "fare_changed", "service_id": "night-bus", "old_fare": 3, "new_fare": 3.5},
    {"event_type": "new_vehicle", "vehicle_id": "van-7", "type": "van", "model": "Eight-seater", "license_plate": "TEST 7"},
    {"event_type": "new_driver", "driver_id": "dora", "name": "Dora", "license_number": "T-7", "rating": 4, "vehicle_id": "van-7"},
    {"event_type": "new_rider", "rider_id": "nils", "name": "Nils", "email": "nils@test.invalid", "phone": "none"},
    *({"event_type": "ride_requested", "ride_id": ride, "rider_id": "nils", "driver_id": "dora", "service_id": "night-bus",
       "pickup": {"latitude": 10, "longitude": 20}, "dropoff": {"latitude": 10.5, "longitude": 20}} for ride in ("home", "back")),
    {"event_type": "ride_started", "ride_id": "home", "driver_id": "dora", "started_at": "2026-04-20T22:00:00Z"},
    {"event_type": "trip_completed", "ride_id": "home", "distance_km": 55, "fare": 7, "completed_at": "2026-04-20T23:00:00Z"},
    {"event_type": "payment_completed", "payment_id": "p-home", "ride_id": "home", "rider_id": "nils", "amount": 7,
     "payment_method": "cash"},
]


def _landed_rows(spark, events, source_file="pending/events_a.parquet"):
    rows = []
    for i, e in enumerate(events):
        e = {"event_id": f"evt-{i}", "event_ts": TS, **e}
        payload = json.dumps(e, sort_keys=True)
        rows.append({c.name: (payload if c.name == "raw_payload" else
                              e.get(c.name) if c.name in ("event_id", "event_type", "event_ts") else None)
                     for c in LANDED_SCHEMA.fields})
    return spark.createDataFrame(rows, LANDED_SCHEMA).withColumn("source_file", F.lit(source_file))


def _fresh(spark):
    return Warehouse(tempfile.mkdtemp(prefix="rideflow-test-"))


def test_command_line_run_of_one_event_per_type(spark):
    wh = _fresh(spark)
    landing = tempfile.mkdtemp(prefix="rideflow-landing-")
    _landed_rows(spark, EVENTS).drop("source_file").coalesce(1).write.parquet(f"{landing}/pending")
    main(["--warehouse", wh.root, "--layer", "all", "--input", f"{landing}/pending", "--landing-root", landing,
          "--run-id", "run-1"])
    bronze = spark.read.parquet(wh.table("bronze", "events_valid"))
    assert bronze.count() == len(EVENTS)
    assert {r.source_file for r in bronze.select("source_file").distinct().collect()} \
        == {r.source_file for r in spark.read.parquet(f"{landing}/pending").select(F.input_file_name().alias("f"))
            .select(F.regexp_replace("f", r"^.*?/pending/", "pending/").alias("source_file")).collect()}
    assert spark.read.parquet(wh.table("silver", "ride_events")).count() == 4
    for name in ("vehicles", "services", "drivers", "riders", "payments", "fare_changes"):
        assert spark.read.parquet(wh.table("silver", name)).count() == 1, name
    back, ride = spark.read.parquet(wh.table("silver", "rides")).orderBy("ride_id").collect()
    assert (back.ride_id, back.ride_status, back.fare) == ("back", "requested", None)
    assert (ride.ride_id, ride.rider_id, ride.driver_id, ride.service_id, ride.distance_km, ride.fare, ride.ride_status) \
        == ("home", "nils", "dora", "night-bus", 55.0, 7.0, "completed")
    assert (ride.requested_at, ride.started_at, ride.completed_at) == (
        datetime(2026, 4, 20, 10, 0), datetime(2026, 4, 20, 22, 0), datetime(2026, 4, 20, 23, 0))
    kpi = spark.read.parquet(wh.table("gold", "daily_ride_kpis")).first()
    assert (kpi.business_date, kpi.total_rides_requested, kpi.total_rides_completed, kpi.total_revenue,
            kpi.average_fare, kpi.average_distance_km, kpi.completion_rate) == (date(2026, 4, 20), 2, 1, 7.0, 7.0, 55.0, 0.5)
    perf = spark.read.parquet(wh.table("gold", "driver_performance_daily")).first()
    assert (perf.driver_id, perf.trips_completed, perf.revenue, perf.average_distance_km) == ("dora", 1, 7.0, 55.0)
    svc = spark.read.parquet(wh.table("gold", "service_revenue_daily")).first()
    assert (svc.service_id, svc.trips_completed, svc.revenue, svc.average_fare) == ("night-bus", 1, 7.0, 7.0)
    pay = spark.read.parquet(wh.table("gold", "payment_method_daily")).first()
    assert (pay.payment_method, pay.payment_count, pay.payment_amount) == ("cash", 1, 7.0)
    states = {(r.state, r.run_id) for r in spark.read.parquet(wh.ledger).collect()}
    assert states == {("pending", None), ("processing", "run-1"), ("processed", "run-1")}


def test_reload_appends_nothing_and_dead_letters_are_replaced(spark):
    wh = _fresh(spark)
    bad = [{"event_type": "new_vehicle", "vehicle_id": "v", "type": "t", "model": "m"}]  # no license_plate
    landed = _landed_rows(spark, EVENTS + bad)
    first = jobs.load_bronze(spark, landed, wh, "run-a")
    assert first.count() == len(EVENTS)
    second = jobs.load_bronze(spark, landed, wh, "run-b")
    assert second.count() == 0
    assert spark.read.parquet(wh.table("bronze", "events_valid")).count() == len(EVENTS)
    # A retried load of the same file replaces its dead letters.
    other = Warehouse(wh.root + "-retry")
    jobs.load_bronze(spark, landed, other, "run-c")
    jobs.load_bronze(spark, landed.where("event_type = 'new_vehicle'"), Warehouse(other.root), "run-d")
    dead = spark.read.json(other.schema_errors)
    assert dead.count() == 1
    assert dead.first().error_reason == "missing required field for new_vehicle: license_plate"


def test_file_split_does_not_change_bronze(spark, sf01):
    landed = read_table(spark, sf01, "landed_events")
    files = sorted(r.source_file for r in landed.select("source_file").distinct().collect())
    together, apart = _fresh(spark), _fresh(spark)
    jobs.load_bronze(spark, landed, together, "r1")
    half = len(files) // 2
    jobs.load_bronze(spark, landed.where(F.col("source_file").isin(files[:half])), apart, "r2")
    jobs.load_bronze(spark, landed.where(F.col("source_file").isin(files[half:])), apart, "r3")
    cols = ["event_id", "event_type", "event_ts", "raw_payload", "source_file", "event_date"]

    def rows(wh):
        return sorted(map(tuple, spark.read.parquet(wh.table("bronze", "events_valid")).select(*cols).collect()), key=repr)

    assert rows(together) == rows(apart)


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_incremental_rides_merge_equals_rebuild(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    merged = runs.incremental_rides_merge(spark, folder)
    stored, new_rows = runs._appended(spark, folder)
    rebuilt = Layers(stored.unionByName(new_rows)).rides.select(*runs.RIDE_MERGE_COLUMNS)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_marts_refreshed_by_day_equal_a_rebuild(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    refreshed = runs.incremental_gold_refresh(spark, folder).collect()
    stored, new_rows = runs._appended(spark, folder)
    layers = Layers(stored.unionByName(new_rows))
    rebuilt = [r for name in runs.MART_TOTALS for r in runs.mart_totals(name, getattr(layers, name)).collect()]

    def totals(rows):
        return {r[:4]: pytest.approx(r.amount, nan_ok=True) for r in rows}

    assert len(refreshed) == len(rebuilt) and totals(refreshed) == {r[:4]: r.amount for r in rebuilt}


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_upsert_current_drivers_equals_rebuild(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    upserted = runs.upsert_current_drivers(spark, folder)
    stored, new_rows = runs._appended(spark, folder)
    layers = Layers(stored.unionByName(new_rows))
    rebuilt = entities.current_drivers(layers.drivers, layers.vehicles).select(*runs.DRIVER_COLUMNS)
    assert sorted(map(tuple, upserted.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_late_restatement_lists_exactly_the_changed_days(spark, sf01):
    changed = runs.late_event_restatement(spark, sf01).collect()
    stored, new_rows = runs._appended(spark, sf01)

    def days(bronze):
        found = {}
        for r in Layers(bronze).rides.collect():
            day = next((t.date() for t in (r.requested_at, r.started_at, r.completed_at) if t), None)
            found.setdefault(day, []).append((r.completed_at is not None, r.fare or 0.0))
        # math.fsum doesn't depend on the order of the fares.
        return {d: (len(v), sum(done for done, _ in v), math.fsum(fare for _, fare in v)) for d, v in found.items()}

    before, after = days(stored), days(stored.unionByName(new_rows))
    assert {r.business_date for r in changed} == {d for d in before | after if before.get(d) != after.get(d)}


def test_a_position_off_the_globe_has_no_pickup_cell(spark):
    at = datetime(2026, 4, 20, 10)
    rows = [("near", at, 1.005, 2.0, None, 3.0), ("far", at, 1e9, 2.0, None, 3.0)]
    rides = spark.createDataFrame(rows, "ride_id string, requested_at timestamp, pickup_latitude double, "
                                        "pickup_longitude double, completed_at timestamp, fare double")
    assert [(r.cell_lat_e2, r.cell_lon_e2, r.rides) for r in pickup_grid_hourly_demand(rides).collect()] == [(100, 200, 1)]


def test_publishing_includes_tables_without_rows(spark):
    wh = _fresh(spark)
    unpaid = [e for e in EVENTS if e["event_type"] != "payment_completed"]
    jobs.medallion_run(spark, _landed_rows(spark, unpaid), wh, "run-1")
    counts = {r.table_name: r.row_count for r in jobs.publish_all(spark, wh).collect()}
    assert len(counts) == 13 and counts["payments"] == 0 and counts["rides"] == 2


def test_dead_letters_of_equally_named_files_stay(spark):
    wh = _fresh(spark)
    for key in ("pending/a.parquet", "reupload/a.parquet"):
        rows = spark.createDataFrame([(key, "{")], "source_file string, raw_payload string")
        sinks.write_schema_errors(rows, wh.schema_errors)
    assert spark.read.json(wh.schema_errors).count() == 2


def test_dead_letters_of_many_files_are_written_by_several_tasks(spark):
    wh = _fresh(spark)
    rows = spark.range(0, 750, 1, 1).selectExpr("concat('pending/', id % 250) AS source_file", "concat('{', id) AS raw_payload")
    sinks.write_schema_errors(rows, wh.schema_errors)
    stored = spark.read.json(wh.schema_errors)
    assert sorted(map(tuple, stored.select("source_file", "raw_payload").collect())) == sorted(map(tuple, rows.collect()))
    tasks = stored.select(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)).distinct().count()
    assert tasks > 1


def test_layers_run_separately_equal_a_whole_run(spark):
    landing = tempfile.mkdtemp(prefix="rideflow-landing-")
    _landed_rows(spark, EVENTS).drop("source_file").coalesce(1).write.parquet(f"{landing}/pending")
    whole, layered = _fresh(spark), _fresh(spark)
    common = ["--input", f"{landing}/pending", "--landing-root", landing, "--run-id", "run-1"]
    main(["--warehouse", whole.root, "--layer", "all", *common])
    main(["--warehouse", layered.root, "--layer", "bronze", *common])
    main(["--warehouse", layered.root, "--layer", "silver"])
    main(["--warehouse", layered.root, "--layer", "gold"])
    for mart in ("daily_ride_kpis", "driver_performance_daily", "service_revenue_daily", "payment_method_daily"):
        def rows(wh):
            df = spark.read.parquet(wh.table("gold", mart)).drop("updated_at")
            return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)
        assert rows(whole) == rows(layered), mart


def _stored_ids(spark, wh):
    return sorted(r.event_id for r in jobs.bronze_frame(spark, wh).collect())


def test_a_load_stopped_halfway_is_taken_anew(spark, monkeypatch):
    wh, landed = _fresh(spark), _landed_rows(spark, EVENTS)
    whole = sinks.append_table

    def half(df, path, partition_by=None):
        whole(df.where("event_id < 'evt-4'"), path, partition_by)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "append_table", half)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_bronze(spark, landed, wh, "run-1")
    monkeypatch.undo()
    assert _stored_ids(spark, wh) == []
    # The same run id may be used again.
    assert jobs.load_bronze(spark, landed, wh, "run-1").count() == len(EVENTS)
    assert _stored_ids(spark, wh) == [f"evt-{i}" for i in range(len(EVENTS))]


def test_a_bad_file_does_not_block_the_others(spark, monkeypatch):
    wh = _fresh(spark)
    landed = _landed_rows(spark, EVENTS[:1], "pending/0.parquet")
    for i, event in enumerate(EVENTS[1:6], 1):
        landed = landed.union(_landed_rows(spark, [event | {"event_id": f"evt-{i}"}], f"pending/{i}.parquet"))
    load = jobs.load_bronze

    def picky(spark, rows, *args, **options):
        if not rows.where("source_file = 'pending/3.parquet'").isEmpty():
            raise OSError("made-up read error")
        return load(spark, rows, *args, **options)

    monkeypatch.setattr(jobs, "load_bronze", picky)
    jobs.medallion_run(spark, landed, wh, "run-1")
    assert _stored_ids(spark, wh) == ["evt-0", "evt-1", "evt-2", "evt-4", "evt-5"]
    ended = {(r.file_name, r.state) for r in spark.read.parquet(wh.ledger).where("state in ('failed', 'processed')").collect()}
    assert ended == {(f"{i}.parquet", "failed" if i == 3 else "processed") for i in range(6)}


def test_due_files_are_chosen_resumed_and_then_done(spark):
    wh = _fresh(spark)
    bad = {"event_type": "new_vehicle", "vehicle_id": "v"}
    landed = _landed_rows(spark, [*EVENTS[:3], bad], "pending/broken-off.parquet")
    for name in ("new", "held", "done"):
        landed = landed.union(_landed_rows(spark, EVENTS[3:5], f"pending/{name}.parquet"))
    stored = jobs.load_bronze(spark, landed.where("event_id != 'evt-2' and source_file not like '%new%'"), _fresh(spark), "old")
    marks = [("broken-off.parquet", "old", "processing"), ("held.parquet", None, "pending"), ("done.parquet", "old", "processed")]
    ledger = spark.createDataFrame(marks, "file_name string, run_id string, state string")
    ledger.withColumn("changed_at", F.lit("2026-04-20").cast("timestamp")).write.parquet(wh.ledger)
    report = sorted(map(tuple, jobs.run_due_files(spark, landed, wh, stored).collect()))
    assert report == [
        ("broken-off.parquet", "processing", "resumed", 3, 1, 3),
        ("held.parquet", "pending", "skipped", 0, 0, 2),
        ("new.parquet", None, "loaded", 2, 0, 2),
    ]
    assert jobs.run_due_files(spark, landed, wh, stored).count() == 0
    assert jobs.bronze_frame(spark, wh, stored).count() == 9


def test_payload_is_built_for_files_without_one(spark):
    landing = tempfile.mkdtemp(prefix="rideflow-landing-")
    paid = [("e1", "payment_completed", TS, "p", "r", "nils", "cash", 7.5), ("e2", "payment_completed", TS, "p", "r", None, "cash", 1.0),
            ("e3", "payment_completed", TS, "p", "r", "nils", "cash", float("inf"))]
    rows = spark.createDataFrame(paid, "event_id string, event_type string, event_ts string, payment_id string, ride_id string, "
                                       "rider_id string, payment_method string, amount double")
    rows.coalesce(1).write.parquet(f"{landing}/pending")
    wh = _fresh(spark)
    main(["--warehouse", wh.root, "--layer", "bronze", "--input", f"{landing}/pending", "--no-payload-column"])
    payloads = {r.event_id: json.loads(r.raw_payload) for r in jobs.bronze_frame(spark, wh).collect()}
    assert payloads["e1"] == {"event_id": "e1", "event_type": "payment_completed", "event_ts": TS, "payment_id": "p",
                              "ride_id": "r", "rider_id": "nils", "payment_method": "cash", "amount": 7.5}
    assert "e2" not in payloads and payloads["e3"]["amount"] == "inf"
    # Read as files that have the column, the payload is missing.
    other = _fresh(spark)
    main(["--warehouse", other.root, "--layer", "bronze", "--input", f"{landing}/pending"])
    assert {r.error_reason for r in spark.read.json(other.schema_errors).collect()} == {"raw_payload is empty"}
