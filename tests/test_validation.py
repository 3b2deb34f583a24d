"""Validation of landed events: stated payloads with the verdict each must get."""

import json

import pytest
from pyspark.sql import functions as F

from rideflow.functions import iso_instant
from rideflow.operators.validation import normalize_raw_batch, validate_events
from rideflow.sources.tables import read_table


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_every_landed_row_gets_one_consistent_verdict(spark, request, table_dir):
    landed = read_table(spark, request.getfixturevalue(table_dir), "landed_events")
    got = validate_events(landed)
    assert got.count() == landed.count()
    assert got.where("is_valid != (error_reason = '') or is_valid != (target_table is not null)").isEmpty()
    assert not got.where("is_valid").isEmpty()


def event(kind, **fields):
    """Text of a made-up event; a field given as ... is left out."""
    whole = {"event_id": "e", "event_type": kind, "event_ts": "2026-04-20", **fields}
    return json.dumps({k: v for k, v in whole.items() if v is not ...})


def fare_change(**fields):
    return event("fare_changed", **{"service_id": "s", "old_fare": 1, "new_fare": 2, **fields})


def driver(rating):
    return event("new_driver", driver_id="d", name="n", license_number="l", rating=rating, vehicle_id="v")


def request_ride(pickup, dropoff):
    return event("ride_requested", ride_id="r", rider_id="a", driver_id="d", service_id="s", pickup=pickup, dropoff=dropoff)


HERE = {"latitude": 1, "longitude": 1}
# Made-up payloads at the edges of each rule, with the reason they must be given.
CASES = [
    (None, "raw_payload is empty"),
    ("", "raw_payload is empty"),
    ("   ", "raw_payload is invalid JSON"),
    ('{"a":1} x', "raw_payload is invalid JSON"),
    ('{"a":1},0] junk', "raw_payload is invalid JSON"),
    ("{'event_id': 1}", "raw_payload is invalid JSON"),
    ('{"fare": NaN}', "raw_payload is invalid JSON"),
    ("[1]", "event must be a JSON object"),
    ("null", "event must be a JSON object"),
    (fare_change(event_id=...), "missing required common field: event_id"),
    (fare_change(event_id=" "), "missing required common field: event_id"),
    (fare_change(event_type="Fare_Changed"), "unsupported event_type: Fare_Changed"),
    (fare_change(event_type=5), "unsupported event_type: 5"),
    (fare_change(event_ts="2026"), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts="2026-02-30T00:00:00Z"), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts=20260420), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts="2026-04-20\n"), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts="0000-01-01"), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts="2026-04-20T10:00+24:00"), "event_ts must be an ISO timestamp"),
    (fare_change(event_ts="2026-04-20T10:00+19:00"), ""),
    (fare_change(event_ts="2026-04-20 10:00:00.123456+05:30"), ""),
    (fare_change(service_id="\t"), "missing required field for fare_changed: service_id"),
    (fare_change(service_id=0), ""),
    (fare_change(old_fare="12.3", new_fare=0), ""),
    (fare_change(old_fare=True), "old_fare must be numeric"),
    (fare_change(old_fare="1_000"), "old_fare must be numeric"),
    (fare_change(old_fare=-0.01), "old_fare must be non-negative"),
    (driver(5), ""),
    (driver(5.01), "rating must be between 0 and 5"),
    (request_ride({"latitude": 90, "longitude": -180}, json.dumps(HERE)), ""),
    (request_ride({"latitude": 200, "longitude": 1}, HERE), "pickup must contain latitude and longitude"),
    (request_ride(HERE, "not json"), "dropoff must contain latitude and longitude"),
    (request_ride({"latitude": True, "longitude": 1}, HERE), "pickup must contain latitude and longitude"),
]


def test_rule_boundaries(spark):
    rows = [(str(i), payload) for i, (payload, _) in enumerate(CASES)]
    got = validate_events(spark.createDataFrame(rows, "source_file string, raw_payload string")).collect()
    reasons = {int(r.source_file): r.error_reason for r in got}
    assert {i: (CASES[i][0], reason) for i, reason in reasons.items()} == dict(enumerate(CASES))


def test_wide_offsets_name_the_right_instant(spark):
    texts = [("2026-04-20T10:30+19:15",), ("2026-04-20T10:30:00-23:00",), ("2026-04-20T10:30Z",)]
    got = spark.createDataFrame(texts, "t string").select(iso_instant(F.col("t")).cast("string")).collect()
    assert [r[0] for r in got] == ["2026-04-19 15:15:00", "2026-04-21 09:30:00", "2026-04-20 10:30:00"]


def test_normalize_fills_envelope_from_payload(spark):
    rows = [
        ("f", None, None, None, '{"event_id": 7, "event_type": "new_rider", "event_ts": "2026-04-20"}'),
        ("f", "col-id", None, "2026-01-01", '{"event_id": "p", "event_type": null}'),
        ("f", None, None, None, "[1]"),
        ("f", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, event_id string, event_type string, event_ts string, raw_payload string")
    got = [tuple(r) for r in normalize_raw_batch(df).select("event_id", "event_type", "event_ts").collect()]
    assert got == [("7", "new_rider", "2026-04-20"), ("col-id", None, "2026-01-01"), (None, None, None), (None, None, None)]


def test_no_python_evaluation_in_validation_plan(spark, sf01):
    # Read the file directly: validation itself must add no shuffle.
    landed = spark.read.parquet(f"{sf01}/landed_events.parquet")
    plan = validate_events(landed)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
