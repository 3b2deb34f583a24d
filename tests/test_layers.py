"""Bronze-to-Gold results against plain-Python restatements over the stored tables."""

import math

import pytest

from rideflow.plans.layers import Layers
from rideflow.sources.tables import read_table
from tests import brute


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def _bronze(spark, folder):
    df = read_table(spark, folder, "events_valid")
    return df, [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_latest_events_and_payload_fields(spark, request, table_dir):
    df, rows = _bronze(spark, request.getfixturevalue(table_dir))
    expected = {e["event_id"]: brute.extracted(e) for e in brute.latest_events(rows)}
    got = {r.event_id: r.asDict() for r in Layers(df).events.collect()}
    assert set(got) == set(expected)
    for eid, row in got.items():
        for col, value in row.items():
            assert _close(value, expected[eid][col]), (eid, col, value, expected[eid][col])


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_rides_and_daily_kpis(spark, request, table_dir):
    df, rows = _bronze(spark, request.getfixturevalue(table_dir))
    events = [brute.extracted(e) for e in brute.latest_events(rows)]
    expected = {r["ride_id"]: r for r in brute.rides(events)}
    layers = Layers(df)
    got = {r.ride_id: r.asDict() for r in layers.rides.collect()}
    assert set(got) == set(expected)
    for rid, row in got.items():
        for col, value in expected[rid].items():
            assert _close(row[col], value), (rid, col, row[col], value)
    kpis = brute.daily_kpis(list(expected.values()))
    got_kpis = {r.business_date: r for r in layers.daily_ride_kpis.collect()}
    assert set(got_kpis) == set(kpis)
    for d, r in got_kpis.items():
        want = kpis[d]
        have = (r.total_rides_requested, r.total_rides_completed, r.total_revenue, r.average_fare,
                r.average_distance_km, r.completion_rate)
        assert all(_close(a, b) for a, b in zip(have, want)), (d, have, want)


def test_latest_version_of_a_hot_event_id(spark):
    from pyspark.sql import functions as F

    # Made-up replays: one event id stored 20,000 times across many partitions.
    n = 20000
    df = spark.range(n).repartition(16).select(
        F.lit("hot").alias("event_id"),
        F.lit("new_rider").alias("event_type"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.timestamp_seconds(F.lit(1_000_000))).alias("event_ts"),
        F.concat(F.lit('{"copy": '), F.col("id").cast("string"), F.lit("}")).alias("raw_payload"),
        F.lit("f").alias("source_file"),
        F.lit("r").alias("run_id"),
        F.timestamp_seconds(F.col("id") % 100).alias("ingested_at"),
        F.lit("2026-04-20").cast("date").alias("event_date"),
    )
    rows = Layers(df).latest.collect()
    assert len(rows) == 1
    # Latest ingest among rows with a time, then the greatest payload text.
    best = max((i for i in range(n) if i % 7), key=lambda i: (i % 100, f'{{"copy": {i}}}'))
    assert rows[0].raw_payload == f'{{"copy": {best}}}'
