"""Column functions shared by the operators: JSON access, numbers, timestamps."""

from rideflow.functions.cache import per_jvm
from rideflow.functions.numbers import is_numeric_text, number_from_text
from rideflow.functions.payload import (
    field,
    field_kind,
    fields_struct,
    location_fields,
    field_number,
    field_text,
    is_blank,
    is_missing,
    json_kind,
    location,
    location_is_valid,
    object_or_null,
    parse_single_value,
    with_json,
)
from rideflow.functions.timestamps import date_written, is_iso_timestamp, iso_instant, iso_text_now

__all__ = [
    "date_written", "field", "field_kind", "fields_struct", "location_fields", "field_number", "field_text", "is_blank",
    "is_iso_timestamp", "is_missing", "is_numeric_text", "iso_instant", "iso_text_now",
    "json_kind", "location", "location_is_valid", "number_from_text", "object_or_null",
    "parse_single_value", "per_jvm", "with_json",
]
