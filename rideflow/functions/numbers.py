"""Lenient numbers: JSON numbers and decimal text, as event producers send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with optional sign and exponent, or nan / inf / infinity, with
# white space around it allowed. Underscores, hex and type suffixes are not numbers.
NUMERIC_TEXT = r"(?U)^[\s\x1c-\x1f]*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))[\s\x1c-\x1f]*$"
_CORE = r"(?U)^[\s\x1c-\x1f]*(\S+?)[\s\x1c-\x1f]*$"


def is_numeric_text(text: Column) -> Column:
    """True when the text holds one number."""
    return text.rlike(NUMERIC_TEXT)


def number_from_text(text: Column) -> Column:
    """The double value of numeric text, else NULL."""
    core = F.lower(F.regexp_extract(text, _CORE, 1))
    unsigned = F.regexp_replace(core, r"^[+-]", "")
    negative = core.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity"), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    return F.when(is_numeric_text(text), F.coalesce(special, core.try_cast("double")))
