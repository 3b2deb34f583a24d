"""The event contract: which fields each event type needs, and where it goes.

These values define the data the pipeline accepts; they must stay as stated
for results to match the producers of the events.
"""

from __future__ import annotations

# Envelope fields every event carries.
COMMON_FIELDS = ("event_id", "event_type", "event_ts")

# Required fields per event type, in the order they are checked.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "new_vehicle": ("vehicle_id", "type", "model", "license_plate"),
    "new_service": ("service_id", "name", "service_type"),
    "new_driver": ("driver_id", "name", "license_number", "rating", "vehicle_id"),
    "new_rider": ("rider_id", "name", "email", "phone"),
    "ride_requested": ("ride_id", "rider_id", "driver_id", "service_id", "pickup", "dropoff"),
    "ride_started": ("ride_id", "driver_id", "started_at"),
    "trip_completed": ("ride_id", "distance_km", "fare", "completed_at"),
    "payment_completed": ("payment_id", "ride_id", "rider_id", "amount", "payment_method"),
    "fare_changed": ("service_id", "old_fare", "new_fare"),
}

# Silver table that receives each event type.
TABLE_BY_EVENT_TYPE = {
    "new_vehicle": "vehicles",
    "new_service": "services",
    "new_driver": "drivers",
    "new_rider": "riders",
    "ride_requested": "ride_events",
    "ride_started": "ride_events",
    "trip_completed": "ride_events",
    "payment_completed": "payments",
    "fare_changed": "fare_changes",
}

# Lifecycle label of each ride event type.
RIDE_STATUS_BY_EVENT_TYPE = {
    "ride_requested": "requested",
    "ride_started": "started",
    "trip_completed": "completed",
}
RIDE_EVENT_TYPES = tuple(RIDE_STATUS_BY_EVENT_TYPE)

# Field families and the rules that apply to them.
NUMERIC_FIELDS = ("rating", "distance_km", "fare", "amount", "old_fare", "new_fare")
NON_NEGATIVE_FIELDS = ("distance_km", "fare", "amount", "old_fare", "new_fare")
TIMESTAMP_FIELDS = ("event_ts", "started_at", "completed_at")
LOCATION_FIELDS = ("pickup", "dropoff")
RATING_RANGE = (0.0, 5.0)
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# Every field some event type requires, in first-seen order.
ALL_REQUIRED_FIELDS = tuple(dict.fromkeys(f for fields in REQUIRED_FIELDS.values() for f in fields))

# Text fields extracted from payloads into Silver; ``type`` is renamed.
TEXT_FIELDS = (
    "vehicle_id", "type", "model", "license_plate", "service_id", "name", "service_type",
    "driver_id", "license_number", "rider_id", "email", "phone", "ride_id", "payment_id",
    "payment_method",
)

# Batching limits of the landing writer.
MAX_EVENTS_PER_FILE = 100
FLUSH_INTERVAL_SECONDS = 60

# Lifecycle states of a landed file, in the order a file passes through them.
FILE_STATES = ("pending", "processing", "failed", "processed")
