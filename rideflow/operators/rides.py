"""Ride-level reports: durations, quality flags, demand grid, payments and riders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, microseconds as a fraction; NULL when either is NULL."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def ride_durations(rides: DataFrame) -> DataFrame:
    """Waiting, trip and total time of every ride."""
    return rides.select(
        "ride_id", "service_id", "driver_id",
        seconds_between(F.col("requested_at"), F.col("started_at")).alias("wait_seconds"),
        seconds_between(F.col("started_at"), F.col("completed_at")).alias("trip_seconds"),
        seconds_between(F.col("requested_at"), F.col("completed_at")).alias("total_seconds"),
    )


# Lifecycle problems a ride can have; a comparison with a NULL side never flags.
def _flags() -> list[Column]:
    req, start, done, fare = (F.col(c) for c in ("requested_at", "started_at", "completed_at", "fare"))
    rules = {
        "no_request": req.isNull(),
        "no_rider": F.col("rider_id").isNull(),
        "no_driver": F.col("driver_id").isNull(),
        "completed_without_start": done.isNotNull() & start.isNull(),
        "started_before_request": start < req,
        "completed_before_start": done < start,
        "completed_without_fare": done.isNotNull() & fare.isNull(),
        "fare_without_completion": fare.isNotNull() & done.isNull(),
    }
    return [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]


def rides_quality_flags(rides: DataFrame) -> DataFrame:
    """One row per ride and lifecycle problem that applies."""
    flagged = rides.select("ride_id", F.explode(F.filter(F.array(*_flags()), lambda f: f.isNotNull())).alias("flag"))
    return flagged


def pickup_cells(rides: DataFrame) -> DataFrame:
    """Requested rides with pickup position, their request hour and grid cell (1/100 degree).

    A position so far off that its cell has no number is no place; such rides are left out.
    """
    located = rides.where(
        F.col("requested_at").isNotNull() & F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    )
    cells = located.withColumns({
        "hour_start": F.date_trunc("hour", "requested_at"),
        "cell_lat_e2": F.floor(F.col("pickup_latitude") * 100).try_cast("int"),
        "cell_lon_e2": F.floor(F.col("pickup_longitude") * 100).try_cast("int"),
    })
    return cells.where(F.col("cell_lat_e2").isNotNull() & F.col("cell_lon_e2").isNotNull())


def pickup_grid_hourly_demand(rides: DataFrame) -> DataFrame:
    """Requests, completions and mean fare per request hour and pickup cell."""
    return pickup_cells(rides).groupBy("hour_start", "cell_lat_e2", "cell_lon_e2").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("completed_at").isNotNull()).alias("completed"),
        F.avg("fare").alias("average_fare"),
    )


def payment_reconciliation(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed rides matched with their payments, classified by outcome."""
    completed = rides.where(F.col("completed_at").isNotNull() & F.col("ride_id").isNotNull()).select(
        "ride_id", "fare", F.lit(True).alias("_completed")
    )
    paid = payments.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("paid_amount"),
    )
    joined = completed.join(paid, "ride_id", "full")
    n = F.coalesce(F.col("payments"), F.lit(0))
    status = (
        F.when(F.col("_completed").isNull(), F.lit("payment_without_completed_ride"))
        .when(n == 0, F.lit("missing_payment"))
        .when(n >= 2, F.lit("multiple_payments"))
        .when(F.col("fare").isNull() | (F.abs(F.col("paid_amount") - F.col("fare")) > 0.005), F.lit("amount_mismatch"))
        .otherwise(F.lit("matched"))
    )
    return joined.select("ride_id", "fare", n.cast("bigint").alias("payments"), "paid_amount", status.alias("status"))


def rider_spend_summary(payments: DataFrame) -> DataFrame:
    """Lifetime payments, amount, rides paid and first and last payment per rider."""
    return payments.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("total_amount"),
        F.count_distinct("ride_id").alias("rides_paid"),
        F.min("event_ts").alias("first_payment_at"),
        F.max("event_ts").alias("last_payment_at"),
    )


def rider_weekly_cohorts(rides: DataFrame) -> DataFrame:
    """Riders by week of first completed ride, and how many ride again in later weeks."""
    weeks = rides.where(F.col("completed_at").isNotNull() & F.col("rider_id").isNotNull()).select(
        "rider_id", F.date_trunc("week", "completed_at").cast("date").alias("week")
    ).distinct()
    first = weeks.groupBy("rider_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(first, "rider_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("riders"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "riders", "cohort_size")


def hourly_payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments per UTC hour and method, with each method's share of the hour's payments.

    A sudden drop of one method's share within a day points at a payment-provider incident.
    """
    from pyspark.sql import Window

    hourly = payments.where(F.col("event_ts").isNotNull()).groupBy(
        F.date_trunc("hour", "event_ts").alias("hour_start"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"),
    )
    hour = Window.partitionBy("hour_start")
    return hourly.withColumn("share", F.col("payments") / F.sum("payments").over(hour))


def driver_utilisation_daily(rides: DataFrame) -> DataFrame:
    """Per completion day and driver: trips, time on trips, and that time's share of the working span.

    The working span runs from the driver's first start to the last completion
    of the day; utilisation is NULL when the span is not positive.
    """
    done = rides.where(F.col("completed_at").isNotNull() & F.col("driver_id").isNotNull())
    trip = seconds_between(F.col("started_at"), F.col("completed_at"))
    daily = done.groupBy(F.to_date("completed_at").alias("business_date"), "driver_id").agg(
        F.count(F.lit(1)).alias("trips_completed"),
        F.sum(trip).alias("trip_seconds"),
        F.min("started_at").alias("first_start_at"),
        F.max("completed_at").alias("last_completed_at"),
    )
    span = seconds_between(F.col("first_start_at"), F.col("last_completed_at"))
    return daily.withColumn("utilisation", F.when(span > 0, F.col("trip_seconds") / span))


def rider_first_ride_funnel(riders: DataFrame, rides: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Per signup day: riders, and how many request, complete and pay for a ride within ``days`` of signing up.

    A rider signs up with the earliest profile version; riders without any time
    form a row of their own and are only counted.
    """
    signups = riders.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(F.min("effective_at").alias("signup_at"))

    def in_time(at: str) -> Column:
        after = F.unix_micros(at) - F.unix_micros("signup_at")
        return (after >= 0) & (after < days * 86_400_000_000)

    tried = rides.select("rider_id", "ride_id", "requested_at", "completed_at").join(signups, "rider_id").where(in_time("requested_at"))
    tried = tried.withColumn("done", F.coalesce(in_time("completed_at"), F.lit(False)))
    paid = (
        tried.where("done").select("rider_id", "ride_id", "signup_at").join(payments.select("ride_id", "event_ts"), "ride_id")
        .where(in_time("event_ts")).select("rider_id").distinct().withColumn("paid", F.lit(True))
    )
    steps = tried.groupBy("rider_id").agg(F.max("done").alias("done"))
    joined = signups.join(steps, "rider_id", "left").join(paid, "rider_id", "left")
    return joined.groupBy(F.to_date("signup_at").alias("signup_date")).agg(
        F.count("*").alias("riders"), F.count("done").alias("requested"),
        F.count_if("done").alias("completed"), F.count("paid").alias("paid"),
    )


def service_fare_vs_actual(completed: DataFrame) -> DataFrame:
    """Per request day and service: the announced fare in force and the mean fare of its rides.

    ``completed`` holds completed rides with the fare in force when they were
    requested; pricing has drifted where the two means part.
    """
    means = completed.groupBy(F.to_date("requested_at").alias("business_date"), "service_id").agg(
        F.count("*").alias("completed_rides"), F.avg("fare_in_effect").alias("announced_fare"), F.avg("ride_fare").alias("actual_fare"),
    )
    ratio = F.when(F.col("announced_fare") != 0, F.col("actual_fare") / F.col("announced_fare"))
    return means.withColumn("actual_to_announced", ratio)


# Slots in which overlapping rides meet: from 17 seconds on, each eight times as long as the one before.
_SLOT_BITS = tuple(range(24, 63, 3))


def overlapping_driver_rides(rides: DataFrame) -> DataFrame:
    """Pairs of rides of one driver that overlap in time; a ride ends just before its completion.

    A ride is placed in the two slots it can touch, of a length just above its
    own, and meets there the rides that start during it. So even a ride that
    was never closed in time takes no more room than any other.
    """
    timed = rides.where(F.col("driver_id").isNotNull() & (F.col("completed_at") > F.col("started_at"))).select(
        "driver_id", "ride_id", F.unix_micros("started_at").alias("s"), F.unix_micros("completed_at").alias("e"))
    bits = F.least(*(F.when(F.col("e") - F.col("s") <= F.lit(1 << b), F.lit(b)) for b in _SLOT_BITS))
    first = timed.withColumn("bits", bits).withColumn("slot", F.explode(F.expr(
        "array_distinct(array(shiftright(s, bits), shiftright(e, bits)))")))
    starts = timed.select(
        F.col("driver_id").alias("other_driver"), F.col("ride_id").alias("other_id"), F.col("s").alias("other_s"),
        F.col("e").alias("other_e"), F.explode(F.array(*map(F.lit, _SLOT_BITS))).alias("other_bits"),
    ).withColumn("other_slot", F.expr("shiftright(other_s, other_bits)"))
    meets = (
        (F.col("driver_id") == F.col("other_driver")) & (F.col("bits") == F.col("other_bits")) & (F.col("slot") == F.col("other_slot"))
        & (F.col("other_s") < F.col("e")) & (F.struct("s", "ride_id") < F.struct("other_s", "other_id"))
    )
    return first.join(starts, meets).select(
        "driver_id", F.col("ride_id").alias("first_ride_id"), F.col("other_id").alias("second_ride_id"),
        F.timestamp_micros("other_s").alias("overlap_start"),
        ((F.least("e", "other_e") - F.col("other_s")) / F.lit(1_000_000.0)).alias("overlap_seconds"),
    )
