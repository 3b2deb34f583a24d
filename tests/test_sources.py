"""Sources and sinks: listing, landed-file scans, publishing."""

import os
import tempfile

from pyspark.sql import functions as F

from rideflow.operators.files import next_pending_files
from rideflow.sources import sinks
from rideflow.sources.listing import list_objects
from rideflow.sources.tables import LANDED_SCHEMA, read_landed_files


def test_listing_feeds_next_pending_files(spark):
    root = tempfile.mkdtemp(prefix="rideflow-bucket-")
    for key in ["pending/events_b.parquet", "pending/events_a.parquet", "pending/events_c.PARQUET",
                "pending/events_d.parquet.tmp", "processed/events_e.parquet"]:
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as fh:
            fh.write(b"x")
    objects = list_objects(spark, root)
    assert "content" not in objects._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1]
    got = [tuple(r) for r in next_pending_files(objects).collect()]
    assert got == [(1, "pending/events_a.parquet"), (2, "pending/events_b.parquet")]


def test_landed_files_are_tagged_with_their_key(spark):
    root = tempfile.mkdtemp(prefix="rideflow-raw-")
    rows = [("e1", "new_rider", "2026-04-20", '{"event_id": "e1"}')]
    df = spark.createDataFrame(rows, "event_id string, event_type string, event_ts string, raw_payload string")
    df.coalesce(1).write.parquet(f"{root}/pending")
    landed = read_landed_files(spark, f"{root}/pending", root=root)
    assert set(landed.columns) == set(LANDED_SCHEMA.fieldNames()) | {"source_file"}
    keys = [r.source_file for r in landed.collect()]
    assert len(keys) == 1 and keys[0].startswith("pending/part-") and keys[0].endswith(".parquet")


def test_publish_is_repeatable_and_sees_all_partitions(spark):
    root = tempfile.mkdtemp(prefix="rideflow-pub-")
    path = f"{root}/gold/marts_test"
    df = spark.range(6).select(F.col("id"), (F.col("id") % 3).cast("string").alias("part"))
    sinks.replace_table(df, path, ["part"])
    name = sinks.publish(spark, "gold", "marts_test", path, "part")
    assert spark.table(name).count() == 6
    sinks.publish(spark, "gold", "marts_test", path, "part")
    assert spark.table(name).count() == 6
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == {"part=0", "part=1", "part=2"}
