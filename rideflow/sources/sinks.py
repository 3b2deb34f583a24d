"""Outputs: layer tables, dead letters and the file ledger, on Parquet or JSON paths.

Table writes are plain DataFrame writes to storage paths, so they work on any
Hadoop file system; ``publish`` exposes the paths under ``layer.table`` names.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow import session

LAYERS = ("bronze", "silver", "gold")
DEAD_FILES_PER_TASK = 100
DEAD_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Warehouse:
    """Storage layout of one deployment: ``<root>/<layer>/<table>`` plus dead letters and ledger."""

    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @property
    def schema_errors(self) -> str:
        return f"{self.root}/dlq/schema_errors"

    @property
    def invalid_json(self) -> str:
        return f"{self.root}/dlq/invalid_json"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger/file_ledger"

    @property
    def loads(self) -> str:
        return f"{self.root}/ledger/bronze_loads"

    @property
    def loaded_files(self) -> str:
        return f"{self.root}/ledger/bronze_files"

    @property
    def withdrawn(self) -> str:
        return f"{self.root}/ledger/bronze_withdrawn"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new warehouse under the cluster's shared folder."""
        return cls(session.new_work_dir(spark, purpose))


def grouped_for(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring rows of the same partition value together before a partitioned write.

    The rebalance hint lets AQE size the write tasks: a busy date is split over
    several tasks, quiet dates share one, so files stay few and large.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Append rows to the table at ``path``, creating it on first write; skip empty input."""
    if df.isEmpty():
        return False
    writer = grouped_for(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  keep_when_empty: bool = False) -> bool:
    """Replace all contents of the table at ``path``.

    An empty result is written as an empty table unless ``keep_when_empty``
    asks to leave the previous contents in place.
    """
    if keep_when_empty and df.isEmpty():
        return False
    writer = grouped_for(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (a retried batch replaces its own output)."""
    writer = grouped_for(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def empty_partition(like: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite one partition of the table at ``path`` with no rows; ``like`` has the table's columns."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    like.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def write_schema_errors(dead: DataFrame, path: str) -> bool:
    """Write dead letters as JSON records, one folder per landed file, named by its whole key.

    Each load overwrites the folders of the files it judged, so a retried load
    replaces its earlier dead letters instead of repeating them, and files of
    the same name under two prefixes keep theirs. Nothing is written when there
    are no dead letters.
    """
    counted = dead.groupBy("source_file").agg(F.count("*").alias("rows"))
    files, rows = counted.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    if not files:
        return False
    # A new folder takes far longer than its few rows, so the number of folders decides on that of tasks.
    tasks = math.ceil(files / DEAD_FILES_PER_TASK + rows / DEAD_ROWS_PER_TASK)
    keyed = dead.withColumn("file_key", F.col("source_file"))
    # The hash lets a file with very many dead letters take several tasks.
    spread = keyed.repartitionByRange(tasks, "file_key", F.xxhash64(*dead.columns))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_key").json(path)
    return True


def batch_time(spark: SparkSession, path: str, batch_key: str) -> datetime:
    """The time at which a batch was first tried; a replay gets the same one back."""
    stored = f"{path}/{batch_key}"
    if not table_exists(spark, f"{stored}/_SUCCESS"):
        spark.range(1).select(F.current_timestamp().alias("at")).write.mode("overwrite").parquet(stored)
    return spark.read.schema("at timestamp").parquet(stored).first()["at"]


def write_invalid_json(dead: DataFrame, path: str, batch_key: str, failed_at: datetime) -> bool:
    """Write rejected messages as JSON records under the ``YYYY/MM/DD`` of their batch's failure time in UTC.

    Each batch writes its own folder inside the day, so earlier days and
    batches are never overwritten and a replayed batch replaces its own output.
    """
    if dead.isEmpty():
        return False
    day = failed_at.astimezone(UTC)
    dead.withColumn("failed_at", F.lit(failed_at)).write.mode("overwrite").json(f"{path}/{day:%Y/%m/%d}/{batch_key}")
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders in the folder at ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def publish(spark: SparkSession, layer: str, name: str, path: str, partition_by: str | None = None,
            schema: T.StructType | None = None) -> str:
    """Expose the table stored at ``path`` as ``layer.name``; safe to repeat.

    Creates the namespace if absent, registers the location with ``schema``, or
    that of the stored data if none is given (an existing registration is left unchanged), and
    registers every stored partition so none reads as empty.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
    full = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(f"{layer}.{name}"):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
        stored_at = location[1] if location else None
        if stored_at and stored_at.rstrip("/").split(":", 1)[-1] != path.rstrip("/").split(":", 1)[-1]:
            # The name points at another storage root: move it to this one.
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        schema = schema or spark.read.parquet(path).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{layer}.{name}")
    spark.catalog.refreshTable(f"{layer}.{name}")
    return f"{layer}.{name}"


def publish_parts(spark: SparkSession, layer: str, name: str, folders: list[str], schema: T.StructType,
                  more: str | None = None) -> str:
    """Expose the rows stored in several folders as the view ``layer.name``; done again, it moves on in one step.

    ``more`` is what follows FROM in a query for further rows.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
    if folders:
        columns = ", ".join(f"`{f.name}`" for f in schema.fields)
        common = os.path.commonprefix(folders).rpartition("/")[0]
        source = f"FROM parquet.`{common}/{{{','.join(f.removeprefix(f'{common}/') for f in folders)}}}`"
    else:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        source = "WHERE false"
    further = f" UNION ALL SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {more}" if more else ""
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {columns} {source}{further}")
    return f"{layer}.{name}"
