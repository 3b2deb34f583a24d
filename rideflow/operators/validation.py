"""Normalising landed rows and judging them against the event contract.

All checks are native column expressions over one parse of ``raw_payload``;
the first failing check gives the reason, in this order: payload present and a
JSON object, envelope fields present, supported type, ISO ``event_ts``, every
required field present, then per required field (in contract order) numeric,
non-negative, rating range, ISO time and location checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rideflow import session
from rideflow.contract import (
    ALL_REQUIRED_FIELDS,
    COMMON_FIELDS,
    LOCATION_FIELDS,
    NON_NEGATIVE_FIELDS,
    NUMERIC_FIELDS,
    RATING_RANGE,
    REQUIRED_FIELDS,
    TABLE_BY_EVENT_TYPE,
    TIMESTAMP_FIELDS,
)
from rideflow.functions import (
    fields_struct,
    field_kind,
    field_number,
    field_text,
    is_iso_timestamp,
    is_missing,
    location,
    location_is_valid,
    object_or_null,
    per_jvm,
    with_json,
)

_FIELDS = tuple(dict.fromkeys(COMMON_FIELDS + ALL_REQUIRED_FIELDS))
# Event types that require each field.
_TYPES_NEEDING = {n: tuple(t for t, fields in REQUIRED_FIELDS.items() if n in fields) for n in ALL_REQUIRED_FIELDS}
# Fields with value checks beyond presence.
_VALUE_CHECKED = frozenset(n for n in _FIELDS if n in NUMERIC_FIELDS + TIMESTAMP_FIELDS + LOCATION_FIELDS)


def payload_from_columns(schema: T.StructType) -> Column:
    """A payload built from the columns of ``schema``: one JSON object that leaves NULL columns out.

    Numbers that JSON has no way to write become the text nan, inf or -inf.
    """
    fields = []
    for field in schema.fields:
        value = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("double", "float"):
            odd = F.when(F.isnan(value), "nan").when(value == float("inf"), "inf").when(value == float("-inf"), "-inf")
            # Of two fields of this name one is NULL, so one is written.
            fields.append(odd.alias(field.name))
            value = F.when(odd.isNull(), value)
        fields.append(value.alias(field.name))
    return F.to_json(F.struct(*fields))


def ensure_raw_payload(df: DataFrame) -> DataFrame:
    """Give a batch without ``raw_payload`` one built from the columns of its files."""
    if "raw_payload" in df.columns:
        return df
    return df.withColumn("raw_payload", payload_from_columns(df.drop("source_file").schema))


def add_missing_columns(df: DataFrame, columns=COMMON_FIELDS) -> DataFrame:
    """Add absent envelope columns as NULL text."""
    absent = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(absent) if absent else df


def normalize_raw_batch(df: DataFrame) -> DataFrame:
    """Every landed row with a payload and an envelope.

    Envelope values come from the file's columns; where a column is NULL the
    payload's top-level value is used (strings as given, other values as JSON
    text). Other columns are kept.
    """
    session.prepare(df.sparkSession)
    df = add_missing_columns(ensure_raw_payload(df))
    # Only rows missing an envelope value need their payload parsed.
    incomplete = F.col(COMMON_FIELDS[0]).isNull()
    for name in COMMON_FIELDS[1:]:
        incomplete = incomplete | F.col(name).isNull()
    payload = F.when(incomplete, object_or_null(F.col("raw_payload")))
    staged = df.withColumn("_envelope", fields_struct(payload, COMMON_FIELDS))
    envelope = {
        name: F.coalesce(F.col(name).cast("string"), field_text(F.col("_envelope")[name]))
        for name in COMMON_FIELDS
    }
    return staged.withColumns(envelope).drop("_envelope")


def _with_fields(df: DataFrame) -> DataFrame:
    """Stage the parsed payload and each contract field with its type."""
    session.prepare(df.sparkSession)
    staged = with_json(df, "raw_payload", "_json")
    staged = staged.withColumnRenamed("_json_obj", "_obj")
    staged = staged.withColumn("_fields", fields_struct(F.col("_obj"), _FIELDS))
    staged = staged.withColumns({f"_v_{n}": F.col("_fields")[n] for n in _FIELDS}).drop("_fields")
    # A field is examined only for the event types that require it; for other
    # rows its kind stays NULL and every check derived from it is skipped.
    type_text = F.try_variant_get(F.col("_v_event_type"), "$", "string")
    kinds = {}
    for n in _FIELDS:
        kind = field_kind(F.col(f"_v_{n}"))
        if n not in COMMON_FIELDS:
            kind = F.when(type_text.isin(*_TYPES_NEEDING[n]), kind)
        kinds[f"_k_{n}"] = kind
    return staged.withColumns(kinds)


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _missing(name: str) -> Column:
    return is_missing(_v(name), _k(name))


@per_jvm
def _field_error(name: str) -> Column | None:
    """The first failing value check of one field, regardless of event type, or NULL."""
    checks: list[Column] = []
    if name in NUMERIC_FIELDS:
        number = F.col(f"_n_{name}")
        checks.append(F.when(number.isNull(), F.lit(f"{name} must be numeric")))
        if name in NON_NEGATIVE_FIELDS:
            checks.append(F.when(number < 0, F.lit(f"{name} must be non-negative")))
        if name == "rating":
            checks.append(F.when(~number.between(*RATING_RANGE), F.lit("rating must be between 0 and 5")))
    if name in TIMESTAMP_FIELDS:
        text = F.when(_k(name) == "STRING", field_text(_v(name)))
        checks.append(F.when(~is_iso_timestamp(text), F.lit(f"{name} must be an ISO timestamp")))
    if name in LOCATION_FIELDS:
        ok = location_is_valid(location(_v(name), _k(name)))
        checks.append(F.when(~ok, F.lit(f"{name} must contain latitude and longitude")))
    if not checks:
        return None
    return checks[0] if len(checks) == 1 else F.coalesce(*checks)


def _checked(df: DataFrame) -> DataFrame:
    """Stage per-field presence and value errors, each computed once per row."""
    numbers = {f"_n_{n}": _number_column(n) for n in _FIELDS if n in NUMERIC_FIELDS}
    staged = df.withColumns(numbers)
    missing = {f"_m_{n}": _missing_column(n) for n in _FIELDS}
    errors = {f"_e_{n}": _field_error(n) for n in _FIELDS if n in _VALUE_CHECKED}
    return staged.withColumns(missing).withColumns(errors)


@per_jvm
def _missing_column(name: str) -> Column:
    return _missing(name)


@per_jvm
def _number_column(name: str) -> Column:
    return field_number(_v(name), _k(name))


@per_jvm
def _type_reason(event_type: str) -> Column:
    fields = REQUIRED_FIELDS[event_type]
    presence = [F.when(F.col(f"_m_{n}"), F.lit(f"missing required field for {event_type}: {n}")) for n in fields]
    values = [F.col(f"_e_{n}") for n in fields if n in _VALUE_CHECKED]
    return F.coalesce(*presence, *values, F.lit(""))


@per_jvm
def error_reason() -> Column:
    """The first failing check of a staged row, or '' when it passes."""
    payload = F.col("raw_payload")
    type_kind = _k("event_type")
    type_text = field_text(_v("event_type"))
    # A non-text type is reported as the producer's language prints it.
    shown_type = F.when(type_kind == "BOOLEAN", F.initcap(type_text)).otherwise(type_text)
    is_string_type = type_kind == "STRING"
    per_type = None
    for event_type in REQUIRED_FIELDS:
        cond = is_string_type & (type_text == event_type)
        per_type = F.when(cond, _type_reason(event_type)) if per_type is None else per_type.when(cond, _type_reason(event_type))
    reason = (
        F.when(payload.isNull() | (payload == ""), F.lit("raw_payload is empty"))
        .when(F.col("_json").isNull(), F.lit("raw_payload is invalid JSON"))
        .when(F.col("_obj").isNull(), F.lit("event must be a JSON object"))
    )
    for name in COMMON_FIELDS:
        reason = reason.when(F.col(f"_m_{name}"), F.lit(f"missing required common field: {name}"))
    supported = is_string_type & type_text.isin(*REQUIRED_FIELDS)
    reason = reason.when(~supported, F.concat(F.lit("unsupported event_type: "), shown_type))
    reason = reason.when(F.col("_e_event_ts").isNotNull(), F.col("_e_event_ts"))
    return reason.otherwise(per_type)


def _target_table(valid: Column, event_type: Column) -> Column:
    tables = F.create_map(*[F.lit(x) for pair in TABLE_BY_EVENT_TYPE.items() for x in pair])
    return F.when(valid, F.try_element_at(tables, event_type))


def with_verdict(df: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``error_reason`` and ``target_table``, judging only ``raw_payload``."""
    staged = _checked(_with_fields(df))
    # The reason comes out of a one-row generator: a later filter on the
    # verdict then cannot be pushed below it, which would inline (and so
    # duplicate) the whole check expression into the filter condition.
    judged = staged.select("*", F.inline(F.array(F.struct(error_reason().alias("error_reason")))))
    judged = judged.withColumn("is_valid", F.col("error_reason") == "")
    judged = judged.withColumn(
        "target_table", _target_table(F.col("is_valid"), field_text(_v("event_type")))
    )
    staged_cols = [c for c in judged.columns if c.startswith(("_v_", "_k_", "_n_", "_m_", "_e_"))]
    return judged.drop(*staged_cols, "_json", "_obj")


def validate_events(landed: DataFrame) -> DataFrame:
    """One verdict per landed row: source_file, raw_payload, is_valid, error_reason, target_table."""
    judged = with_verdict(ensure_raw_payload(landed))
    return judged.select("source_file", "raw_payload", "is_valid", "error_reason", "target_table")


def validation_summary_by_file(landed: DataFrame) -> DataFrame:
    """Rows per landed file and reason (valid rows under ''), with the file's share."""
    from pyspark.sql import Window

    counts = validate_events(landed).groupBy("source_file", "error_reason").agg(F.count(F.lit(1)).alias("rows"))
    per_file = Window.partitionBy("source_file")
    return counts.select(
        "source_file",
        "error_reason",
        "rows",
        F.sum("rows").over(per_file).alias("file_rows"),
    ).withColumn("share", F.col("rows") / F.col("file_rows"))
