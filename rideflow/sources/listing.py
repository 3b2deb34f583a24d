"""Listing a raw bucket as a table of objects, with Spark's binary-file source.

Only the path, length and modification time are selected, so file contents
are never read; listing runs as a distributed Spark job over the folder.
Spark's file sources skip zero-byte files and names starting with '_' or '.',
so such objects (markers, empty uploads) do not appear in this listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow import session
from rideflow.sources.tables import relative_key


def list_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Objects under ``root`` as (object_key, size_bytes, last_modified), keys relative to ``root``."""
    session.prepare(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select(
        relative_key(F.col("path"), root).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
