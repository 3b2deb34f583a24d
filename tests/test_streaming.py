"""Streaming jobs: final results against batch restatements, also across a restart."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rideflow.operators import messages
from rideflow.sources import sinks
from rideflow.sources.tables import read_table
from rideflow.streaming import ingest, monitors
from tests import brute


def _batch_minute_counts(df):
    kinds = messages.classify_messages(df)
    counts = kinds.groupBy(F.date_trunc("minute", "received_at").alias("window_start")).agg(
        F.count(F.lit(1)), F.count_if(F.col("kind") == "object"), F.count_if(F.col("kind") == "not_object"),
        F.count_if(F.col("kind") == "malformed"))
    return sorted(map(tuple, counts.collect()))


def test_minute_counts_equal_batch(spark, sf01):
    got = sorted(map(tuple, monitors.stream_minute_message_counts(spark, sf01).collect()))
    assert got == _batch_minute_counts(read_table(spark, sf01, "messages"))


def test_ride_status_equals_batch(spark, sf01):
    df = read_table(spark, sf01, "messages")
    valid = monitors.valid_events(df).select("ride_id", "event_type", "msg_offset").collect()
    state = {}
    for r in valid:
        if r.event_type not in ("ride_requested", "ride_started", "trip_completed"):
            continue
        s = state.setdefault(r.ride_id, [False, False, False, r.msg_offset])
        s[0] |= r.event_type == "ride_requested"
        s[1] |= r.event_type == "ride_started"
        s[2] |= r.event_type == "trip_completed"
        s[3] = min(s[3], r.msg_offset)
    expected = sorted(
        (rid, "completed" if c else "started" if st else "requested", q, st, c, off)
        for rid, (q, st, c, off) in state.items()
    )
    got = sorted(map(tuple, monitors.stream_ride_status_upsert(spark, sf01).collect()))
    assert got == expected


def test_event_type_windows_within_lateness_bounds(spark, sf01):
    df = read_table(spark, sf01, "messages")
    flat = monitors.valid_events(df, mark_defaults=True).where(~F.col("event_ts_defaulted"))
    rows = sorted(flat.select("msg_offset", "event_type", "event_ts").collect())
    low, high, newest = {}, {}, None
    for r in rows:
        t = brute.instant(r.event_ts)
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        key = (start, r.event_type)
        late = newest is not None and t < newest - timedelta(minutes=30)
        high[key] = high.get(key, 0) + 1
        if not late:
            low[key] = low.get(key, 0) + 1
        newest = t if newest is None else max(newest, t)
    got = {(r.window_start, r.event_type): r.events for r in monitors.stream_event_type_windows(spark, sf01).collect()}
    assert set(low) <= set(got) <= set(high)
    assert all(low.get(k, 0) <= n <= high[k] for k, n in got.items())


def test_every_message_has_one_outcome(spark, sf01):
    df = read_table(spark, sf01, "messages")
    kinds = {r.msg_offset: r.kind for r in messages.parse_messages(df).collect()}
    flat = {r.msg_offset: r.event_id for r in messages.flatten_events(df).collect()}
    got = ingest.ingest_message_stream(spark, sf01).collect()
    assert sorted(r.msg_offset for r in got) == sorted(kinds)
    for r in got:
        assert r.outcome == ("landed" if kinds[r.msg_offset] == "object" else "dead_letter")
        if r.outcome == "landed":
            assert r.event_id == flat[r.msg_offset]
        else:
            assert r.event_id is None


JOBS = (ingest.ingest_message_stream, monitors.stream_minute_message_counts, monitors.stream_event_type_windows, monitors.stream_ride_status_upsert)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_stored_form_of_a_table_is_streamed(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    stored = read_table(spark, folder, "messages")
    split, empty = (tempfile.mkdtemp(prefix="rideflow-test-") for _ in range(2))
    stored.repartition(3).write.parquet(f"{split}/messages.parquet")
    stored.where("false").write.parquet(f"{empty}/messages.parquet")
    expected = sorted(map(tuple, job(spark, folder).collect()), key=repr)
    assert expected and sorted(map(tuple, job(spark, split).collect()), key=repr) == expected
    assert job(spark, empty).collect() == []


def test_dead_letters_lie_under_the_utc_day(spark):
    root = tempfile.mkdtemp(prefix="rideflow-test-")
    dead = spark.createDataFrame([(1, "{")], "msg_offset bigint, raw_message string")
    failed_at = datetime(2026, 4, 21, 11, 30, tzinfo=timezone(timedelta(hours=12)))
    sinks.write_invalid_json(dead, root, "batch-1", failed_at)
    assert spark.read.json(f"{root}/2026/04/20/batch-1").count() == 1
