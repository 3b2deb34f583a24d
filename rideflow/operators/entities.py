"""Entity histories: current versions, validity intervals and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.operators.asof import latest_at
from rideflow.operators.sequence import sequence


def _latest_key(time_col: str) -> Column:
    # Greatest time with NULL as earliest, then greatest event_id.
    return F.struct(F.col(time_col).isNotNull(), F.col(time_col), F.col("event_id"))


def current_versions(history: DataFrame, key: str, fields: list[str], time_col: str = "effective_at") -> DataFrame:
    """One row per non-null key: fields of its latest version and its number of versions."""
    value = F.struct(*[F.col(c) for c in fields])
    current = history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(value, _latest_key(time_col)).alias("_cur"), F.count(F.lit(1)).alias("versions")
    )
    return current.select(key, *[F.col(f"_cur.{c}").alias(c) for c in fields], "versions")


def current_vehicles(vehicles: DataFrame) -> DataFrame:
    return current_versions(vehicles, "vehicle_id", ["vehicle_type", "model", "license_plate", "effective_at"])


def current_riders(riders: DataFrame) -> DataFrame:
    return current_versions(riders, "rider_id", ["name", "email", "phone", "effective_at"])


def current_drivers(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Current driver profiles with the current details of the vehicle each names."""
    cur = current_versions(drivers, "driver_id", ["name", "license_number", "rating", "vehicle_id", "effective_at"])
    veh = current_vehicles(vehicles).select("vehicle_id", "vehicle_type", "model", "license_plate")
    joined = cur.join(veh, "vehicle_id", "left")
    return joined.select("driver_id", "name", "license_number", "rating", "vehicle_id", "effective_at",
                         "versions", "vehicle_type", "model", "license_plate")


def current_services(services: DataFrame, fare_changes: DataFrame) -> DataFrame:
    """Current service definitions with the latest announced fare."""
    svc = current_versions(services, "service_id", ["name", "service_type", "effective_at"]).drop("versions")
    fares = fare_changes.where(F.col("service_id").isNotNull()).groupBy("service_id").agg(
        F.max_by(F.struct("new_fare", "event_ts"), _latest_key("event_ts")).alias("_f")
    ).select("service_id", F.col("_f.new_fare").alias("current_fare"), F.col("_f.event_ts").alias("fare_changed_at"))
    return svc.join(fares, "service_id", "full").select(
        "service_id", "name", "service_type", "effective_at", "current_fare", "fare_changed_at"
    )


def driver_history_intervals(drivers: DataFrame) -> DataFrame:
    """Validity interval of every driver profile version."""
    rows = drivers.where(F.col("driver_id").isNotNull() & F.col("effective_at").isNotNull())
    seq = sequence(rows, "driver_id", "effective_at", "event_id", ["rating"])
    return seq.select(
        "event_id", "driver_id", "name", "rating", "vehicle_id",
        F.col("effective_at").alias("valid_from"),
        F.col("_next_time").alias("valid_to"),
        F.col("_is_last").alias("is_current"),
        F.col("_position").cast("int").alias("version_number"),
    )


def driver_rating_changes(intervals: DataFrame) -> DataFrame:
    """Versions whose rating differs from the previous version of the same driver."""
    seq = sequence(intervals, "driver_id", "valid_from", "event_id", ["rating"])
    rows = seq.withColumn("previous_rating", F.col("_prev.rating"))
    changed = rows.where(F.col("_prev").isNotNull() & ~F.col("rating").eqNullSafe(F.col("previous_rating")))
    return changed.select(
        "event_id", "driver_id", F.col("valid_from").alias("changed_at"), "previous_rating", "rating",
        (F.col("rating") - F.col("previous_rating")).alias("delta"),
    )


def service_fare_timeline(fare_changes: DataFrame) -> DataFrame:
    """When each announced fare was in force: from its change to the service's next change."""
    rows = fare_changes.where(F.col("service_id").isNotNull() & F.col("event_ts").isNotNull())
    seq = sequence(rows, "service_id", "event_ts", "event_id", ["new_fare"])
    return seq.select(
        "event_id", "service_id", "old_fare", "new_fare",
        F.col("event_ts").alias("valid_from"),
        F.col("_next_time").alias("valid_to"),
    )


def fare_change_chain_breaks(timeline: DataFrame) -> DataFrame:
    """Changes whose old fare does not continue from the previous change's new fare."""
    seq = sequence(timeline, "service_id", "valid_from", "event_id", ["new_fare"])
    rows = seq.withColumn("previous_new_fare", F.col("_prev.new_fare"))
    differs = F.abs(F.col("old_fare") - F.col("previous_new_fare")) > 0.005
    one_null = F.col("old_fare").isNull() != F.col("previous_new_fare").isNull()
    breaks = rows.where(F.col("_prev").isNotNull() & (F.coalesce(differs, F.lit(False)) | one_null))
    return breaks.select("event_id", "service_id", "valid_from", "old_fare", "previous_new_fare")


def rides_with_fare_in_effect(rides: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each requested ride with the service fare in force at its request time."""
    requested = rides.where(F.col("requested_at").isNotNull() & F.col("service_id").isNotNull())
    matched = latest_at(requested, "requested_at", timeline, "valid_from", ["service_id"], "event_id",
                        ["new_fare"], inclusive=True)
    return matched.select(
        "ride_id", "service_id", "requested_at", F.col("fare").alias("ride_fare"),
        F.col("_match.new_fare").alias("fare_in_effect"), F.col("_match.valid_from").alias("fare_changed_at"),
    )


def driver_daily_with_profile(performance: DataFrame, intervals: DataFrame) -> DataFrame:
    """Daily driver performance with the profile version in force at the end of that day."""
    rows = performance.where(F.col("business_date").isNotNull() & F.col("driver_id").isNotNull())
    rows = rows.withColumn("_day_end", F.to_timestamp(F.date_add("business_date", 1)))
    matched = latest_at(rows, "_day_end", intervals, "valid_from", ["driver_id"], "event_id",
                        ["name", "rating", "vehicle_id"], inclusive=False)
    return matched.select(
        "business_date", "driver_id", "trips_completed", "revenue",
        F.col("_match.name").alias("driver_name"), F.col("_match.rating").alias("rating"),
        F.col("_match.vehicle_id").alias("vehicle_id"),
    )


def orphan_ride_references(rides: DataFrame, riders: DataFrame, drivers: DataFrame, services: DataFrame) -> DataFrame:
    """Rides naming a rider, driver or service that no entity event created."""
    refs = rides.select(
        "ride_id",
        F.explode(F.array(
            F.struct(F.lit("rider").alias("ref_type"), F.col("rider_id").alias("ref_id")),
            F.struct(F.lit("driver").alias("ref_type"), F.col("driver_id").alias("ref_id")),
            F.struct(F.lit("service").alias("ref_type"), F.col("service_id").alias("ref_id")),
        )).alias("_r"),
    ).select("ride_id", "_r.ref_type", "_r.ref_id").where(F.col("ref_id").isNotNull())
    known = (
        riders.select(F.lit("rider").alias("ref_type"), F.col("rider_id").alias("ref_id"))
        .unionByName(drivers.select(F.lit("driver").alias("ref_type"), F.col("driver_id").alias("ref_id")))
        .unionByName(services.select(F.lit("service").alias("ref_type"), F.col("service_id").alias("ref_id")))
        .where(F.col("ref_id").isNotNull())
        .distinct()
    )
    return refs.join(known, ["ref_type", "ref_id"], "left_anti").select("ride_id", "ref_type", "ref_id")
