"""Upsert tables on plain Parquet, for streaming sinks.

Each micro-batch writes its changed rows into its own ``batch_id`` partition,
overwriting that partition, so a replayed batch replaces rather than repeats
its output. The current table is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.sources import sinks


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Record the changed rows of one micro-batch (no partition for an empty batch)."""
    tagged = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All recorded rows with their ``batch_id``; none if nothing was recorded yet."""
    schema = f"{schema}, batch_id bigint"
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row per key."""
    rows = read(spark, path, schema)
    columns = rows.drop("batch_id").columns
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)
