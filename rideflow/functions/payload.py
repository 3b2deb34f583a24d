"""Reading JSON payloads with native variant expressions.

A message or payload is parsed once into a variant; fields are then read by
name without reparsing the text. Parsing is strict: the whole text must be a
single JSON value, so trailing text, single quotes and bare NaN are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.contract import LATITUDE_RANGE, LONGITUDE_RANGE
from rideflow.functions.numbers import number_from_text

# Only white space, including tabs and Unicode spaces.
BLANK = r"(?U)^[\s\x1c-\x1f]*$"
_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


# Closes the array around a text; a text that holds it could close the array itself.
_END = "end-of-text"


def _wrapped(text: Column) -> Column:
    # The variant parser stops after the first value; wrapping the text in an
    # array with a last element of its own makes any trailing text show.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END}"]')))


def _is_single(wrapped: Column, text: Column) -> Column:
    """Whether a wrapped text is one value followed by the closing element."""
    closed = (F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == _END)
    # No text can close an array and an object early at once.
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("\n}"))).isNotNull()
    return closed & (~F.contains(text, F.lit(_END)) | in_object)


def parse_single_value(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON value, else NULL."""
    wrapped = _wrapped(text)
    return F.when(_is_single(wrapped, text), F.try_variant_get(wrapped, "$[0]", "variant"))


# Once a text parses as one JSON value, it is an object exactly when its first
# non-white-space character opens one.
_OPENS_OBJECT = r"^[ \t\r\n]*\{"


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse column ``text`` once: add ``name`` (the single JSON value as a variant,
    NULL when malformed) and ``name_obj`` (the value when it is an object, else NULL).

    The parse is staged in its own column so every later field read reuses it.
    """
    staged = df.withColumn(f"{name}_wrapped", _wrapped(F.col(text)))
    wrapped = F.col(f"{name}_wrapped")
    staged = staged.withColumn(name, F.when(_is_single(wrapped, F.col(text)), F.try_variant_get(wrapped, "$[0]", "variant")))
    staged = staged.withColumn(f"{name}_obj", F.when(F.col(text).rlike(_OPENS_OBJECT), F.col(name)))
    return staged.drop(f"{name}_wrapped")


def json_kind(text: Column) -> Column:
    """'object', 'not_object' (valid JSON of another kind) or 'malformed'."""
    value = parse_single_value(text)
    return (
        F.when(value.isNull(), F.lit("malformed"))
        .when(text.rlike(_OPENS_OBJECT), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def object_or_null(text: Column) -> Column:
    """The text as a variant when it is one JSON object, else NULL."""
    return F.when(text.rlike(_OPENS_OBJECT), parse_single_value(text))


def fields_struct(obj: Column, keys) -> Column:
    """All wanted top-level fields of a variant object in one pass, as a struct of variants.

    One cast walks the object once; reading fields one by one would rebuild a
    sub-variant per field. Absent keys are NULL.
    """
    ddl = "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"
    return F.try_variant_get(obj, "$", ddl)


def field(obj: Column, key: str) -> Column:
    """A top-level field of a variant object; NULL when absent, variant null when null."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def field_kind(value: Column) -> Column:
    """The variant type name of a field: STRING, BOOLEAN, VOID (null), OBJECT<..>, a number type; NULL when absent."""
    return F.schema_of_variant(value)


def field_text(value: Column) -> Column:
    """Strings as given, other values as JSON text, NULL when absent or null."""
    return F.try_variant_get(value, "$", "string")


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK)


def is_missing(value: Column, kind: Column | None = None) -> Column:
    """Absent, null, or a string of only white space; 0, false, [] and {} are present."""
    kind = field_kind(value) if kind is None else kind
    return kind.isNull() | (kind == "VOID") | ((kind == "STRING") & is_blank(field_text(value)))


def field_number(value: Column, kind: Column | None = None) -> Column:
    """A JSON number, or a string holding a number, as double; booleans and the rest NULL."""
    kind = field_kind(value) if kind is None else kind
    return (
        F.when(kind.rlike(_NUMERIC_TYPE), F.try_variant_get(value, "$", "double"))
        .when(kind == "STRING", number_from_text(field_text(value)))
    )


def location(value: Column, kind: Column | None = None) -> Column:
    """A location given as an object, or as text holding one, as a variant object."""
    kind = field_kind(value) if kind is None else kind
    return (
        F.when(kind.startswith("OBJECT"), value)
        .when(kind == "STRING", object_or_null(field_text(value)))
    )


def location_fields(loc: Column) -> Column:
    """latitude, longitude and address of a location object, as a struct of variants."""
    return fields_struct(loc, ("latitude", "longitude", "address"))


def location_is_valid(loc: Column) -> Column:
    """Numeric latitude and longitude within range."""
    parts = location_fields(loc)
    lat = field_number(parts["latitude"])
    lon = field_number(parts["longitude"])
    ok = lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE)
    return F.coalesce(ok, F.lit(False))
