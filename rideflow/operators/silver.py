"""Silver: the latest version of each event, its typed fields, and the entity and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow import session
from rideflow.contract import RIDE_EVENT_TYPES, RIDE_STATUS_BY_EVENT_TYPE
from rideflow.contract import NUMERIC_FIELDS, TEXT_FIELDS
from rideflow.functions import (
    field_kind,
    field_number,
    field_text,
    fields_struct,
    iso_instant,
    location,
    location_fields,
    object_or_null,
    per_jvm,
    with_json,
)

LINEAGE = ("source_file", "run_id", "event_id", "bronze_ingested_at", "updated_at")
LOCATION_COLUMNS = (
    "pickup_latitude", "pickup_longitude", "pickup_address",
    "dropoff_latitude", "dropoff_longitude", "dropoff_address",
)
# Payload keys read into Silver columns.
PAYLOAD_FIELDS = (*TEXT_FIELDS, *NUMERIC_FIELDS, "started_at", "completed_at", "pickup", "dropoff")
LATEST_COLUMNS = ("event_id", "event_type", "event_ts", "event_date", "raw_payload", "source_file", "run_id", "bronze_ingested_at")


def envelope(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose NULL envelope columns are filled from the payload."""
    session.prepare(bronze.sparkSession)
    # Only rows missing an envelope value need their payload parsed.
    incomplete = F.col("event_id").isNull() | F.col("event_type").isNull() | F.col("event_ts").isNull()
    payload = F.when(incomplete, object_or_null(F.col("raw_payload")))
    staged = bronze.withColumn("_env", fields_struct(payload, ("event_id", "event_type", "event_ts")))

    def from_payload(name: str) -> Column:
        return field_text(F.col("_env")[name])

    ts = F.col("_env")["event_ts"]
    filled = staged.withColumns({
        "event_id": F.coalesce(F.col("event_id"), from_payload("event_id")),
        "event_type": F.coalesce(F.col("event_type"), from_payload("event_type")),
        "event_ts": F.coalesce(
            F.col("event_ts"), iso_instant(F.when(field_kind(ts) == "STRING", from_payload("event_ts")))
        ),
    })
    return filled.drop("_env")


def dedup_latest_event(bronze: DataFrame) -> DataFrame:
    """One row per event id: the latest version.

    Latest means greatest ``event_ts`` (NULL lowest), then ``ingested_at``,
    ``source_file`` and ``raw_payload``. It is the greatest of one struct that starts
    with these fields, so repeats of a hot id collapse before the shuffle and
    each payload is held once.
    """
    return unpacked(envelope(bronze).groupBy("event_id").agg(F.max(version()).alias("_w")))


def version() -> Column:
    """A Bronze row as one struct that orders the versions of an event id."""
    return F.struct("event_ts", "ingested_at", "source_file", "raw_payload", "event_type", "event_date", "run_id")


def unpacked(versions: DataFrame, *others: str) -> DataFrame:
    """Events from their ``event_id`` and ``version()`` (``_w``), after the columns ``others``."""
    return versions.select(
        *others,
        "event_id",
        F.col("_w.event_type").alias("event_type"),
        F.col("_w.event_ts").alias("event_ts"),
        F.col("_w.event_date").alias("event_date"),
        F.col("_w.raw_payload").alias("raw_payload"),
        F.col("_w.source_file").alias("source_file"),
        F.col("_w.run_id").alias("run_id"),
        F.col("_w.ingested_at").alias("bronze_ingested_at"),
    )


def extract_payload(latest: DataFrame) -> DataFrame:
    """The latest events with every business field read from the payload, whatever the type.

    Columns of ``latest`` beyond those of an event stay in front.
    """
    session.prepare(latest.sparkSession)
    others = [c for c in latest.columns if c not in LATEST_COLUMNS]
    staged = with_json(latest, "raw_payload", "_parsed").withColumnRenamed("_parsed_obj", "_obj").drop("_parsed")
    staged = staged.withColumn("_f", fields_struct(F.col("_obj"), PAYLOAD_FIELDS)).drop("_obj")
    staged = staged.withColumns(_location_columns())
    return staged.select(*others, *LATEST_COLUMNS, *_payload_columns())


@per_jvm
def _location_columns() -> dict[str, Column]:
    value = F.col("_f")
    return {
        "_pickup": location_fields(location(value["pickup"])),
        "_dropoff": location_fields(location(value["dropoff"])),
    }


@per_jvm
def _payload_columns() -> list[Column]:
    """The typed business columns read from the staged payload fields."""

    def value(name: str) -> Column:
        return F.col("_f")[name]

    def text(name: str) -> Column:
        return field_text(value(name))

    def number(name: str) -> Column:
        return field_number(value(name))

    def instant(name: str) -> Column:
        return iso_instant(F.when(field_kind(value(name)) == "STRING", field_text(value(name))))

    def loc(which: str) -> list[Column]:
        v = F.col(f"_{which}")
        return [
            field_number(v["latitude"]).alias(f"{which}_latitude"),
            field_number(v["longitude"]).alias(f"{which}_longitude"),
            field_text(v["address"]).alias(f"{which}_address"),
        ]

    return [
        text("vehicle_id").alias("vehicle_id"),
        text("type").alias("vehicle_type"),
        text("model").alias("model"),
        text("license_plate").alias("license_plate"),
        text("service_id").alias("service_id"),
        text("name").alias("name"),
        text("service_type").alias("service_type"),
        text("driver_id").alias("driver_id"),
        text("license_number").alias("license_number"),
        number("rating").alias("rating"),
        text("rider_id").alias("rider_id"),
        text("email").alias("email"),
        text("phone").alias("phone"),
        text("ride_id").alias("ride_id"),
        *loc("pickup"),
        *loc("dropoff"),
        instant("started_at").alias("started_at"),
        instant("completed_at").alias("completed_at"),
        number("distance_km").alias("distance_km"),
        number("fare").alias("fare"),
        text("payment_id").alias("payment_id"),
        number("amount").alias("amount"),
        text("payment_method").alias("payment_method"),
        number("old_fare").alias("old_fare"),
        number("new_fare").alias("new_fare"),
    ]


def _with_lineage(df: DataFrame, *columns, updated_at: Column | None = None) -> DataFrame:
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    return df.select(*columns, "source_file", "run_id", "event_id", "bronze_ingested_at", updated_at.alias("updated_at"))


def silver_vehicles(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "new_vehicle")
    return _with_lineage(rows, "vehicle_id", "vehicle_type", "model", "license_plate",
                         F.col("event_ts").alias("effective_at"), updated_at=updated_at)


def silver_services(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "new_service")
    return _with_lineage(rows, "service_id", "name", "service_type",
                         F.col("event_ts").alias("effective_at"), updated_at=updated_at)


def silver_drivers(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "new_driver")
    return _with_lineage(rows, "driver_id", "name", "license_number", "rating", "vehicle_id",
                         F.col("event_ts").alias("effective_at"), updated_at=updated_at)


def silver_riders(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "new_rider")
    return _with_lineage(rows, "rider_id", "name", "email", "phone",
                         F.col("event_ts").alias("effective_at"), updated_at=updated_at)


def ride_status_label(event_type: Column) -> Column:
    label = None
    for etype, status in RIDE_STATUS_BY_EVENT_TYPE.items():
        label = F.when(event_type == etype, F.lit(status)) if label is None else label.when(event_type == etype, F.lit(status))
    return label


def silver_ride_events(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type").isin(*RIDE_EVENT_TYPES))
    return _with_lineage(
        rows, "ride_id", "event_type", ride_status_label(F.col("event_type")).alias("ride_status"), "event_ts",
        "rider_id", "driver_id", "service_id", *LOCATION_COLUMNS, "started_at", "completed_at",
        "distance_km", "fare", "event_date", updated_at=updated_at,
    )


def silver_payments(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "payment_completed")
    return _with_lineage(rows, "payment_id", "ride_id", "rider_id", "amount", "payment_method",
                         "event_ts", "event_date", updated_at=updated_at)


def silver_fare_changes(events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    rows = events.where(F.col("event_type") == "fare_changed")
    return _with_lineage(rows, "service_id", "old_fare", "new_fare", "event_ts", "event_date",
                         updated_at=updated_at)


def ride_status(completed_at: Column, started_at: Column) -> Column:
    return (
        F.when(completed_at.isNotNull(), F.lit("completed"))
        .when(started_at.isNotNull(), F.lit("started"))
        .otherwise(F.lit("requested"))
    )


def _earliest_non_null(name: str) -> Column:
    # Earliest event (event_ts with NULL last, then smallest event_id) among
    # those where the column is set.
    key = F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("event_id"))
    return F.min_by(F.col(name), F.when(F.col(name).isNotNull(), key)).alias(name)


def ride_aggregates() -> list[Column]:
    """Per-ride aggregates over its lifecycle events."""
    etype = F.col("event_type")
    return [
        _earliest_non_null("rider_id"),
        _earliest_non_null("driver_id"),
        _earliest_non_null("service_id"),
        F.min(F.when(etype == "ride_requested", F.col("event_ts"))).alias("requested_at"),
        F.min(F.when(etype == "ride_started", F.coalesce("started_at", "event_ts"))).alias("started_at"),
        F.min(F.when(etype == "trip_completed", F.coalesce("completed_at", "event_ts"))).alias("completed_at"),
        *[_earliest_non_null(c) for c in LOCATION_COLUMNS],
        F.max("distance_km").alias("distance_km"),
        F.max("fare").alias("fare"),
        F.max("source_file").alias("source_file"),
        F.max("run_id").alias("run_id"),
        F.max("bronze_ingested_at").alias("bronze_ingested_at"),
    ]


RIDE_COLUMNS = (
    "ride_id", "rider_id", "driver_id", "service_id", "requested_at", "started_at", "completed_at",
    *LOCATION_COLUMNS, "distance_km", "fare", "source_file", "run_id", "bronze_ingested_at", "ride_status", "updated_at",
)


def silver_rides(ride_events: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """One row per ride assembled from its requests, starts and completions."""
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    rides = ride_events.groupBy("ride_id").agg(*ride_aggregates())
    return rides.select(
        *RIDE_COLUMNS[:-2],
        ride_status(F.col("completed_at"), F.col("started_at")).alias("ride_status"),
        updated_at.alias("updated_at"),
    )
