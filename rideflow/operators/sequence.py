"""Neighbours in an ordered history without putting a whole key into one task.

A window over all versions of a key sends a hot key (one driver or service
with a large share of all versions) to a single task. Here versions are
windowed per (key, day); a small per-(key, day) summary, built with partial
aggregation and bounded by calendar days per key, supplies the neighbours
across day boundaries and the number of versions in earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence(df: DataFrame, key: str, time_col: str, tie: str, carry: list[str]) -> DataFrame:
    """Add, per row ordered by (``time_col``, ``tie``) within ``key``:

    ``_prev`` (struct of ``carry`` of the previous row, NULL for the first),
    ``_next_time`` (``time_col`` of the next row, NULL for the last),
    ``_position`` (1-based) and ``_is_last``. ``time_col`` and ``tie`` must be non-null.
    """
    order = F.struct(F.col(time_col), F.col(tie))
    values = F.struct(*[F.col(c) for c in dict.fromkeys([*carry, time_col])])
    rows = df.withColumn("_day", F.to_date(time_col))

    days = rows.groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_count"),
        F.min_by(values, order).alias("_first"),
        F.max_by(values, order).alias("_last"),
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        key, "_day", "_count",
        F.lag("_last").over(by_day).alias("_prev_day_last"),
        F.lead("_first").over(by_day).alias("_next_day_first"),
        (F.sum("_count").over(running) - F.col("_count")).alias("_before"),
    )

    within = Window.partitionBy(key, "_day").orderBy(time_col, tie)
    joined = rows.join(days, [key, "_day"])
    n = F.row_number().over(within)
    carried = F.struct(*[F.col(c) for c in dict.fromkeys([*carry, time_col])])
    out = joined.select(
        *df.columns,
        F.coalesce(F.lag(carried).over(within), F.col("_prev_day_last")).alias("_prev"),
        F.coalesce(F.lead(time_col).over(within), F.col(f"_next_day_first.{time_col}")).alias("_next_time"),
        (n + F.col("_before")).alias("_position"),
        ((n == F.col("_count")) & F.col("_next_day_first").isNull()).alias("_is_last"),
    )
    return out
