"""Small pieces that several operators of this package share."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rideflow.session import prepare, shared_dir

ROWS_PER_BATCH = 256
_SHIPPED: set[str] = set()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ready(spark: SparkSession) -> SparkSession:
    """Make a session fit for these operators.

    Sets what the jobs rely on and the shared folder for checkpoints, keeps Arrow
    batches small enough for very long texts, and sends the package to the
    Python workers, which may not find it by themselves.
    """
    prepare(spark)
    shared_dir(spark)
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > ROWS_PER_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def fold(doc_id: Column, folds: int) -> Column:
    """Number of the fold a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def broadcast_if_small(rows: DataFrame, limit: int = 100_000) -> DataFrame:
    """Ask for a broadcast of a stored table if it has at most ``limit`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, between: str) -> Column:
    """The words of a text in order; ``between`` matches what separates them."""
    return F.array_remove(F.split(text, between), "")
