"""Approximate aggregates: sketches that stay cheap over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rideflow.operators.gold import business_date
from rideflow.operators.rides import pickup_cells, seconds_between

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_riders_daily(rides: DataFrame) -> DataFrame:
    """Rides and an estimate of distinct riders per business date."""
    with_rider = rides.where(F.col("rider_id").isNotNull())
    daily = with_rider.groupBy(business_date(rides).alias("business_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("rider_id", DISTINCT_RSD).alias("_estimate"),
    )
    return daily.select("business_date", "rides", F.least("_estimate", "rides").alias("distinct_riders"))


def approx_fare_quantiles_service_daily(rides: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per completion day and service."""
    completed = rides.where(F.col("completed_at").isNotNull() & F.col("fare").isNotNull())
    q = F.percentile_approx("fare", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = completed.groupBy(F.to_date("completed_at").alias("business_date"), "service_id").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    )
    return grouped.select(
        "business_date", "service_id", "trips",
        F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"), F.col("_q")[2].alias("fare_p99"),
    )


def approx_wait_time_quantiles_daily(rides: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile waiting time per request day."""
    waits = rides.select(
        F.to_date("requested_at").alias("request_date"),
        seconds_between(F.col("requested_at"), F.col("started_at")).alias("wait_seconds"),
    )
    waits = waits.where(F.col("wait_seconds").isNotNull())
    q = F.percentile_approx("wait_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = waits.groupBy("request_date").agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
    return grouped.select("request_date", "rides", F.col("_q")[0].alias("wait_p50"), F.col("_q")[1].alias("wait_p90"))


def approx_top_pickup_cells(rides: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pickup cells of each request day, with their ride counts."""
    cells = pickup_cells(rides).groupBy(F.to_date("hour_start").alias("request_date"), "cell_lat_e2", "cell_lon_e2").agg(
        F.count(F.lit(1)).alias("rides_estimate")
    )
    rank = Window.partitionBy("request_date").orderBy(
        F.col("rides_estimate").desc(), "cell_lat_e2", "cell_lon_e2"
    )
    top = cells.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k)
    return top.select("request_date", "cell_lat_e2", "cell_lon_e2", "rides_estimate")
