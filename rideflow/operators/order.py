"""Put all rows of a table into one order and count along it, without a task that sees them all.

Rows are range-partitioned and sorted within their partition. Only one total
per partition passes through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PARTITION_BITS = 33  # monotonically_increasing_id counts the rows of a partition below this bit


def running_sum(rows: DataFrame, order: list[Column], size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before this one in the given order.

    Rows that tie in ``order`` follow each other in any one order. Carry only
    small columns; the rows are stored once in the shared folder.
    """
    columns = rows.columns
    ranked = rows.withColumn("_size", size).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranked.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", PARTITION_BITS)
    placed = placed.withColumn("_part", part)
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("_total"))
    earlier = F.sum("_total").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    # One row per partition.
    offsets = F.broadcast(totals.select("_part", F.coalesce(earlier, F.lit(0)).alias("_earlier")))
    within = F.sum("_size").over(W.partitionBy("_part").orderBy("_place").rowsBetween(W.unboundedPreceding, W.currentRow))
    summed = placed.withColumn("_within", within - F.col("_size")).join(offsets, "_part")
    return summed.select(*columns, (F.col("_earlier") + F.col("_within")).alias(name))
