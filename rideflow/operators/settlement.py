"""How daily ride KPIs looked after each day of loading.

Rebuilding the KPIs once for every load day would read all history each time.
Instead each event version gets the load days it was the latest one for, each
ride the load days between its changes, and rides that count alike over the
same span of load days are added up before the span is laid out day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideflow.contract import RIDE_EVENT_TYPES
from rideflow.operators import gold, silver


def _event_versions(bronze: DataFrame) -> DataFrame:
    """Each event's latest version by load day: ``_from`` the day it became known, ``_until`` it was replaced."""
    rows = silver.envelope(bronze).withColumn("_from", F.to_date("ingested_at"))
    by_day = rows.groupBy("event_id", "_from").agg(F.max(silver.version()).alias("_w"))
    days = Window.partitionBy("event_id").orderBy("_from")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = by_day.withColumn("_newest", F.max("_w").over(so_far)).where(F.col("_w") == F.col("_newest"))
    return silver.unpacked(newest.withColumn("_until", F.lead("_from").over(days)), "_from", "_until")


def _ride_states(events: DataFrame) -> DataFrame:
    """Each ride as it stood from one change (``_from``) to its next (``_until``)."""
    changes = events.select("ride_id", F.explode(F.array("_from", "_until")).alias("_day")).where("_day is not null").distinct()
    changes = changes.select(F.col("ride_id").alias("_ride"), "_day",
                             F.lead("_day").over(Window.partitionBy("ride_id").orderBy("_day")).alias("_next"))
    known = (F.col("_from") <= F.col("_day")) & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    held = events.join(changes, F.col("ride_id").eqNullSafe(F.col("_ride")) & known)
    return held.groupBy("ride_id", F.col("_day").alias("_from"), F.col("_next").alias("_until")).agg(
        *silver.ride_aggregates())


def kpi_settlement_by_load_day(bronze: DataFrame) -> DataFrame:
    """Rides, completions and revenue per business date as known at the end of each load day."""
    load_days = bronze.select(F.to_date("ingested_at").alias("load_date")).distinct()
    events = silver.extract_payload(_event_versions(bronze)).where(F.col("event_type").isin(*RIDE_EVENT_TYPES))
    rides = _ride_states(events)
    spans = rides.groupBy("_from", "_until", gold.business_date(rides).alias("business_date")).agg(
        F.count("*").alias("rides"), F.count("completed_at").alias("completed"),
        F.sum(F.coalesce("fare", F.lit(0.0))).alias("revenue"))
    last_day = load_days.agg(F.max("load_date")).scalar()
    by_day = spans.withColumn("load_date", F.explode(_days("_from", F.coalesce(F.date_sub("_until", 1), last_day))))
    return by_day.join(load_days, "load_date", "left_semi").groupBy("load_date", "business_date").agg(
        F.sum("rides").alias("total_rides_requested"), F.sum("completed").alias("total_rides_completed"),
        F.sum("revenue").alias("total_revenue"))


def _days(first: str, last: Column) -> Column:
    return F.sequence(F.col(first), last, F.expr("interval 1 day"))
