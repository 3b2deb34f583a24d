"""As-of lookup: for each row, the latest version of a keyed history at its time.

Spark has no as-of join. A range join (key equal, time between) would pair each
row with every version of its key, and a window per key would put a hot key's
rows into one task. Instead the history is cut into one short sorted array per
key and minute that a left row can need: the version in force when the minute
starts, followed by the versions that start during it. Each left row then joins
exactly one array and picks its match with array functions. What is in force is
carried from day to day and, within a day, from minute to minute, so no task
orders more of a key than its days or one day's minutes. The left side is never
regrouped, and AQE can split a busy minute's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_at(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    keys: list[str],
    tie: str,
    values: list[str],
    inclusive: bool = True,
    out: str = "_match",
) -> DataFrame:
    """Add ``out``: the right row (``right_time`` and ``values``) with the greatest
    (``right_time``, ``tie``) at or before (strictly before, if not inclusive)
    the left row's time, among right rows with equal keys; NULL when none.
    """
    fields = [right_time, tie, *[v for v in values if v not in (right_time, tie)]]
    hist = right.where(F.col(right_time).isNotNull() & F.col(tie).isNotNull()).select(
        *keys, F.struct(*[F.col(c) for c in fields]).alias("_v"), *_slots(right_time)
    )
    needed = left.where(F.col(left_time).isNotNull()).select(*keys, *_slots(left_time)).distinct()
    days = _in_force_before(needed, hist, keys, "_day").withColumnRenamed("_before", "_day_before")
    minutes = _in_force_before(needed, hist, [*keys, "_day"], "_minute")
    seeds = minutes.join(days, [*keys, "_day"]).withColumn("_seed", F.coalesce("_before", "_day_before"))

    within = hist.groupBy(*keys, "_minute").agg(F.array_sort(F.collect_list("_v")).alias("_within"))
    seed = F.filter(F.array(F.col("_seed")), lambda v: v.isNotNull())
    none = F.filter(F.array(F.col("_seed")), lambda v: F.lit(False))
    arrays = seeds.join(within, [*keys, "_minute"], "left").select(
        *keys, "_minute", F.concat(seed, F.coalesce(F.col("_within"), none)).alias("_hist")
    )
    t = F.col(left_time)
    staged = left.withColumn("_minute", F.date_trunc("minute", left_time)).join(arrays, [*keys, "_minute"], "left")

    def usable(v: Column) -> Column:
        return v[right_time] <= t if inclusive else v[right_time] < t

    match = F.try_element_at(F.filter(F.col("_hist"), usable), F.lit(-1))
    return staged.withColumn(out, match).drop("_minute", "_hist")


def _slots(time: str) -> list[Column]:
    return [F.to_date(time).alias("_day"), F.date_trunc("minute", time).alias("_minute")]


def _in_force_before(needed: DataFrame, hist: DataFrame, group: list[str], slot: str) -> DataFrame:
    """For each needed slot, the last version (``_before``) of the earlier slots of its group."""
    last = hist.groupBy(*group, slot).agg(F.max("_v").alias("_v")).withColumn("_kind", F.lit(1))
    marks = needed.select(*group, slot, F.lit(None).cast(hist.schema["_v"].dataType).alias("_v"), F.lit(0).alias("_kind"))
    # A mark comes before its own slot's versions, so it sees only earlier ones.
    earlier = Window.partitionBy(*group).orderBy(slot, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marks.distinct().unionByName(last)
        .withColumn("_before", F.last("_v", ignorenulls=True).over(earlier))
        .where(F.col("_kind") == 0)
        .select(*group, slot, "_before")
    )
