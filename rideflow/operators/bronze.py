"""Bronze: typed, stamped valid events, the reload guard, and Bronze reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.functions import date_written, iso_instant
from rideflow.operators.validation import normalize_raw_batch, with_verdict

BRONZE_COLUMNS = ("event_id", "event_type", "event_ts", "raw_payload", "source_file", "run_id", "ingested_at", "event_date")
SCHEMA_ERROR_COLUMNS = ("event_id", "event_type", "event_ts", "source_file", "run_id", "error_reason", "raw_payload", "failed_at")


def file_name(path: Column) -> Column:
    """The text after the last '/' of an object key."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def judged_batch(landed: DataFrame, run_id: str, ingested_at: Column | None = None) -> DataFrame:
    """Landed rows with envelope, verdict and load stamps (``run_id``, ``ingested_at``).

    The envelope text of the file's own columns is kept as ``column_*`` for
    dead letters, which report what the file said.
    """
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    from rideflow.operators.validation import add_missing_columns, ensure_raw_payload

    raw = add_missing_columns(ensure_raw_payload(landed))
    raw = raw.withColumns({f"column_{c}": F.col(c).cast("string") for c in ("event_id", "event_type", "event_ts")})
    normalized = normalize_raw_batch(raw)
    judged = with_verdict(normalized)
    return judged.withColumns({"run_id": F.lit(run_id), "ingested_at": ingested_at})


def bronze_rows(judged: DataFrame) -> DataFrame:
    """Valid rows typed as Bronze: instant of ``event_ts``, date as written (else the load date)."""
    valid = judged.where(F.col("is_valid"))
    ts_text = F.col("event_ts").cast("string")
    return valid.select(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("event_type").cast("string").alias("event_type"),
        iso_instant(ts_text).alias("event_ts"),
        "raw_payload",
        "source_file",
        "run_id",
        "ingested_at",
        F.coalesce(date_written(ts_text), F.to_date("ingested_at")).alias("event_date"),
    )


def schema_error_rows(judged: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Invalid rows as dead letters: the file's envelope text, reason, payload and lineage."""
    failed_at = F.current_timestamp() if failed_at is None else failed_at
    return judged.where(~F.col("is_valid")).select(
        F.col("column_event_id").alias("event_id"),
        F.col("column_event_type").alias("event_type"),
        F.col("column_event_ts").alias("event_ts"),
        "source_file",
        "run_id",
        "error_reason",
        "raw_payload",
        failed_at.alias("failed_at"),
    )


def bronze_events_valid(landed: DataFrame, run_id: str) -> DataFrame:
    """Bronze rows of every valid landed row, repeats kept, without a reload check."""
    return bronze_rows(judged_batch(landed, run_id))


def loaded_file_names(bronze: DataFrame) -> DataFrame:
    """Distinct file names already in Bronze (one row per file, small)."""
    return bronze.select(file_name(F.col("source_file")).alias("file_name")).distinct()


def skip_loaded_files(landed: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Per landed file: its name, landed rows, and whether Bronze already holds that name."""
    files = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"))
    files = files.withColumn("file_name", file_name(F.col("source_file")))
    if bronze is None:
        flagged = files.withColumn("already_loaded", F.lit(False))
    else:
        loaded = loaded_file_names(bronze).withColumn("_hit", F.lit(True))
        flagged = files.join(loaded, "file_name", "left").withColumn(
            "already_loaded", F.coalesce(F.col("_hit"), F.lit(False))
        )
    return flagged.select("source_file", "file_name", "landed_rows", "already_loaded")


def unloaded_rows(landed: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Landed rows of files whose name Bronze does not hold yet."""
    if bronze is None:
        return landed
    keyed = landed.withColumn("_file_name", file_name(F.col("source_file")))
    loaded = loaded_file_names(bronze).withColumnRenamed("file_name", "_file_name")
    return keyed.join(loaded, "_file_name", "left_anti").drop("_file_name")


def bronze_partition_counts(bronze: DataFrame) -> DataFrame:
    """Stored rows, distinct event ids and files, and NULL times per event date and type.

    Each distinct count is its own two-step aggregation (distinct pairs, then a
    count), joined on the small per-(date, type) result, instead of one
    aggregate with several DISTINCTs that would replicate every row once per
    distinct column before the shuffle.
    """
    keys = ["event_date", "event_type"]
    totals = bronze.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts").isNull()).alias("null_event_ts"),
    )
    ids = (bronze.where(F.col("event_id").isNotNull()).select(*keys, "event_id").distinct()
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_event_ids")))
    files = (bronze.select(*keys, "source_file").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("files")))

    def on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        # A NULL event type is a group of its own, so match keys null-safely.
        right = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
        cond = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
        return left.join(right, cond, "left").drop(*[f"_r_{k}" for k in keys])

    joined = on_keys(on_keys(totals, ids), files)
    return joined.select(
        *keys, "rows", F.coalesce(F.col("distinct_event_ids"), F.lit(0)).alias("distinct_event_ids"),
        "files", "null_event_ts",
    )


def event_lateness_daily(bronze: DataFrame) -> DataFrame:
    """Arrival delay (ingest minus event time) per event date."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    seconds = delay / F.lit(1_000_000.0)
    rows = bronze.where(F.col("event_ts").isNotNull()).withColumn("_delay", seconds)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > 3600).alias("late_1h"),
        F.count_if(F.col("_delay") > 86400).alias("late_1d"),
        F.max("_delay").alias("max_delay_seconds"),
        F.avg("_delay").alias("mean_delay_seconds"),
    )


# DuckDB statements of what the Bronze reports return, over tables registered
# as views under their names; tests compare them with the Spark jobs.
BRONZE_PARTITION_COUNTS_SQL = """
SELECT event_date, event_type, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS distinct_event_ids,
       COUNT(DISTINCT source_file) AS files, COUNT(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts
FROM events_valid
GROUP BY event_date, event_type
"""

EVENT_LATENESS_DAILY_SQL = """
WITH d AS (
    SELECT event_date, EPOCH(ingested_at) - EPOCH(event_ts) AS delay
    FROM events_valid WHERE event_ts IS NOT NULL
)
SELECT event_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 3600) AS late_1h,
       COUNT(*) FILTER (WHERE delay > 86400) AS late_1d, MAX(delay) AS max_delay_seconds,
       AVG(delay) AS mean_delay_seconds
FROM d GROUP BY event_date
"""

SKIP_LOADED_FILES_SQL = """
WITH files AS (
    SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS file_name, COUNT(*) AS landed_rows
    FROM landed_events GROUP BY source_file
), loaded AS (SELECT DISTINCT regexp_extract(source_file, '([^/]*)$', 1) AS file_name FROM events_valid)
SELECT f.source_file, f.file_name, f.landed_rows, l.file_name IS NOT NULL AS already_loaded
FROM files f LEFT JOIN loaded l USING (file_name)
"""
