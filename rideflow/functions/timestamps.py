"""ISO-8601 timestamps as events write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally 'T' or a space and HH:MM, optional :SS with 1-6
# fraction digits, optional 'Z' or +-HH:MM below a day. Years start at 1.
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
ISO_TIMESTAMP = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|" + _OFFSET + r")?)?\z"
)
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"
_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}\z"
# Offsets of 18 hours and more, which a cast to timestamp does not take.
_WIDE_OFFSET = r"^(.*)([+-])(18|19|2[0-3]):(\d{2})\z"


def iso_instant(text: Column) -> Column:
    """The instant of ISO text (no zone means UTC), NULL unless it names a real time."""
    normalized = F.regexp_replace(text, _NO_SECONDS, "$1:00$2")
    # Half of a wide offset at a time: 12 hours in the text, the rest taken off the instant.
    near = F.regexp_replace(normalized, _WIDE_OFFSET, "$1$212:$4").try_cast("timestamp")
    hours = F.regexp_extract(normalized, _WIDE_OFFSET, 3).cast("int") - 12
    sign = F.when(F.regexp_extract(normalized, _WIDE_OFFSET, 2) == "-", -1).otherwise(1)
    wide = F.timestamp_micros(F.unix_micros(near) - sign * hours * F.lit(3_600_000_000))
    instant = F.when(text.rlike(_WIDE_OFFSET), wide).otherwise(normalized.try_cast("timestamp"))
    return F.when(text.rlike(ISO_TIMESTAMP), instant)


def is_iso_timestamp(text: Column) -> Column:
    """True when the text is ISO text naming a real date and time."""
    return F.coalesce(iso_instant(text).isNotNull(), F.lit(False))


def date_written(text: Column) -> Column:
    """The calendar date written in the first ten characters, whatever the offset."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DATE_PREFIX), head.try_cast("date"))


def iso_text_now() -> Column:
    """The processing time as ISO text with offset."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
