"""Inputs: named Parquet tables in a folder, and landed raw batch files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow import session

_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
}


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' with simple types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


# Columns of a landed raw batch file as the landing writer flattens events:
# the envelope and every contract key as text, numeric keys as double, and
# the whole event as JSON text.
LANDED_TEXT_COLUMNS = (
    "event_id", "event_type", "event_ts", "raw_payload", "vehicle_id", "type", "model", "license_plate",
    "service_id", "name", "service_type", "driver_id", "license_number", "rider_id", "email", "phone",
    "ride_id", "pickup", "dropoff", "started_at", "completed_at", "payment_id", "payment_method",
)
LANDED_NUMBER_COLUMNS = ("rating", "distance_km", "fare", "amount", "old_fare", "new_fare")
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LANDED_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in LANDED_NUMBER_COLUMNS]
)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

BRONZE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` (as ``name.parquet``)."""
    session.prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_schema(payload_column: bool = True) -> T.StructType:
    """Columns of landed files; those of some writers hold no ``raw_payload``, and loads then build it."""
    return T.StructType([f for f in LANDED_SCHEMA.fields if payload_column or f.name != "raw_payload"])


def read_landed_files(spark: SparkSession, paths: list[str] | str, root: str | None = None,
                      payload_column: bool = True) -> DataFrame:
    """Landed raw batch files read with the declared landed schema, each row tagged with its file.

    ``source_file`` is the file's key relative to ``root`` when given, else its full path.
    Say ``payload_column=False`` for files that have no ``raw_payload`` column.
    """
    session.prepare(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(landed_schema(payload_column)).parquet(*paths)
    return df.withColumn("source_file", relative_key(F.col("_metadata.file_path"), root))


def relative_key(path, root: str | None):
    """Strip everything up to the landing root folder from a file path."""
    if not root:
        return path
    bare = root.split(":", 1)[1] if root.startswith("file:") else root
    bare = "/" + bare.strip("/") + "/"
    return F.regexp_replace(path, "^.*?" + re.escape(bare), "")
