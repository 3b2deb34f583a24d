"""Landed-file bookkeeping: the state ledger and the raw bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rideflow.contract import FILE_STATES
from rideflow.operators.bronze import file_name, loaded_file_names


def _state_rank():
    ranks = F.create_map(*[F.lit(x) for i, s in enumerate(FILE_STATES) for x in (s, i)])
    return F.try_element_at(ranks, F.col("state"))


def file_ledger_state(ledger: DataFrame) -> DataFrame:
    """Current state of every file: its latest ledger row, attempts and past failures."""
    latest = F.max_by(
        F.struct("state", "run_id", "changed_at"),
        F.struct("changed_at", _state_rank().alias("rank"), "run_id"),
    )
    current = ledger.groupBy("file_name").agg(
        latest.alias("_cur"),
        F.count_distinct("run_id").alias("attempts"),
        F.max(F.col("state") == "failed").alias("ever_failed"),
    )
    return current.select(
        "file_name", F.col("_cur.state").alias("state"), F.col("_cur.run_id").alias("run_id"),
        F.col("_cur.changed_at").alias("changed_at"), "attempts", "ever_failed",
    )


def file_processing_latency(ledger: DataFrame) -> DataFrame:
    """Time from first pending to last processed mark, with attempts and failures."""
    state = F.col("state")
    per_file = ledger.groupBy("file_name").agg(
        F.min(F.when(state == "pending", F.col("changed_at"))).alias("first_pending_at"),
        F.max(F.when(state == "processed", F.col("changed_at"))).alias("processed_at"),
        F.count_distinct("run_id").alias("attempts"),
        F.count_distinct(F.when(state == "failed", F.col("run_id"))).alias("failures"),
    ).where(F.col("processed_at").isNotNull())
    latency = (F.unix_micros("processed_at") - F.unix_micros("first_pending_at")) / F.lit(1_000_000.0)
    return per_file.select("file_name", "first_pending_at", "processed_at", latency.alias("latency_seconds"),
                           "attempts", "failures")


def stuck_files(ledger: DataFrame, as_of=None, threshold_seconds: int = 3600) -> DataFrame:
    """Files whose current state is 'processing' since over the threshold before ``as_of``.

    ``as_of`` defaults to the latest change in the ledger (one scalar).
    """
    if as_of is None:
        as_of = ledger.agg(F.max("changed_at")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp")
    claims = ledger.where(F.col("state") == "processing").groupBy("file_name").agg(
        F.count_distinct("run_id").alias("claims")
    )
    current = file_ledger_state(ledger).where(F.col("state") == "processing")
    stuck_for = (F.unix_micros(as_of_col) - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    stuck = current.withColumn("stuck_seconds", stuck_for).where(F.col("stuck_seconds") > threshold_seconds)
    return stuck.join(claims, "file_name", "left").select(
        "file_name", "run_id", F.col("changed_at").alias("since"), "stuck_seconds",
        F.coalesce(F.col("claims"), F.lit(0)).cast("bigint").alias("claims"),
    )


def pending_parquet(objects: DataFrame) -> DataFrame:
    """Objects under 'pending/' whose key ends in '.parquet' (case-sensitive)."""
    key = F.col("object_key")
    return objects.where(key.startswith("pending/") & key.endswith(".parquet"))


def next_pending_files(objects: DataFrame, k: int = 10) -> DataFrame:
    """The first k pending Parquet objects in key order, which is creation order."""
    first = pending_parquet(objects).select("object_key").orderBy("object_key").limit(k)
    # At most k rows remain, so numbering them in one ordered partition is cheap.
    position = F.row_number().over(Window.orderBy("object_key")).cast("int")
    return first.select(position.alias("position"), "object_key")


def due_files(landed: DataFrame, ledger: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Landed files that a run should take: ``file_name``, ``state_before`` and the ``action`` due.

    A file left in processing is resumed; a pending or unknown one is loaded, or
    skipped if Bronze holds its name. Processed and failed files aren't due.
    """
    names = landed.select(file_name(F.col("source_file")).alias("file_name")).distinct()
    states = file_ledger_state(ledger).select("file_name", F.col("state").alias("state_before"), F.lit(True).alias("_known"))
    due = names.join(states, "file_name", "left").where("_known is null or state_before in ('pending', 'processing')")
    if bronze is None:
        due = due.withColumn("_loaded", F.lit(None).cast("boolean"))
    else:
        due = due.join(loaded_file_names(bronze).withColumn("_loaded", F.lit(True)), "file_name", "left")
    action = (F.when(F.col("state_before") == "processing", "resumed")
              .when(F.col("_loaded"), "skipped").otherwise("loaded"))
    return due.select("file_name", "state_before", action.alias("action"))


def unfinished_claims(resumed: DataFrame, ledger: DataFrame, bronze: DataFrame) -> DataFrame:
    """``file_name`` and ``run_id`` of Bronze rows of resumed files whose run never finished with the file."""
    stored = bronze.select(file_name(F.col("source_file")).alias("file_name"), "run_id")
    held = stored.join(resumed, "file_name", "left_semi").distinct()
    finished = ledger.where("state = 'processed'").select(F.col("file_name").alias("_file"), F.col("run_id").alias("_run"))
    return held.join(finished, (F.col("file_name") == F.col("_file")) & (F.col("run_id") == F.col("_run")), "left_anti")


def unlisted_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parquet file names known to only one of the bucket listing and the ledger."""
    key = F.col("object_key")
    listed = objects.where(key.endswith(".parquet")).groupBy(file_name(key).alias("file_name")).agg(
        F.count(F.lit(1)).alias("listed_keys")
    )
    known = ledger.select("file_name").distinct().withColumn("_in_ledger", F.lit(True))
    both = listed.join(known, "file_name", "full")
    only_one = both.where(F.col("listed_keys").isNull() | F.col("_in_ledger").isNull())
    return only_one.select(
        "file_name",
        F.when(F.col("_in_ledger").isNull(), F.lit("listing_only")).otherwise(F.lit("ledger_only")).alias("side"),
        F.coalesce(F.col("listed_keys"), F.lit(0)).cast("bigint").alias("listed_keys"),
    )


# DuckDB statements of what the reports above return, over tables registered
# as views under their names; tests compare them with the Spark jobs.
FILE_LEDGER_STATE_SQL = """
WITH ranked AS (
    SELECT file_name, state, run_id, changed_at,
           ROW_NUMBER() OVER (
               PARTITION BY file_name
               ORDER BY changed_at DESC,
                        CASE state WHEN 'pending' THEN 0 WHEN 'processing' THEN 1
                                   WHEN 'failed' THEN 2 WHEN 'processed' THEN 3 END DESC NULLS LAST,
                        run_id DESC NULLS LAST) AS n
    FROM file_ledger
), totals AS (
    SELECT file_name, COUNT(DISTINCT run_id) AS attempts, BOOL_OR(state = 'failed') AS ever_failed
    FROM file_ledger GROUP BY file_name
)
SELECT r.file_name, r.state, r.run_id, r.changed_at, t.attempts, t.ever_failed
FROM ranked r JOIN totals t USING (file_name)
WHERE r.n = 1
"""

FILE_PROCESSING_LATENCY_SQL = """
SELECT file_name,
       MIN(changed_at) FILTER (WHERE state = 'pending') AS first_pending_at,
       MAX(changed_at) FILTER (WHERE state = 'processed') AS processed_at,
       EPOCH(MAX(changed_at) FILTER (WHERE state = 'processed'))
         - EPOCH(MIN(changed_at) FILTER (WHERE state = 'pending')) AS latency_seconds,
       COUNT(DISTINCT run_id) AS attempts,
       COUNT(DISTINCT run_id) FILTER (WHERE state = 'failed') AS failures
FROM file_ledger
GROUP BY file_name
HAVING MAX(changed_at) FILTER (WHERE state = 'processed') IS NOT NULL
"""

STUCK_FILES_SQL = """
WITH current AS (""" + FILE_LEDGER_STATE_SQL + """),
as_of AS (SELECT MAX(changed_at) AS t FROM file_ledger),
claims AS (
    SELECT file_name, COUNT(DISTINCT run_id) AS claims FROM file_ledger
    WHERE state = 'processing' GROUP BY file_name
)
SELECT c.file_name, c.run_id, c.changed_at AS since,
       EPOCH(a.t) - EPOCH(c.changed_at) AS stuck_seconds, COALESCE(k.claims, 0) AS claims
FROM current c CROSS JOIN as_of a LEFT JOIN claims k USING (file_name)
WHERE c.state = 'processing' AND EPOCH(a.t) - EPOCH(c.changed_at) > 3600
"""

NEXT_PENDING_FILES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY object_key) AS INTEGER) AS position, object_key
FROM raw_objects
WHERE starts_with(object_key, 'pending/') AND ends_with(object_key, '.parquet')
ORDER BY object_key
LIMIT 10
"""

UNLISTED_OBJECTS_SQL = """
WITH listed AS (
    SELECT regexp_extract(object_key, '([^/]*)$', 1) AS file_name, COUNT(*) AS listed_keys
    FROM raw_objects WHERE ends_with(object_key, '.parquet') GROUP BY 1
), known AS (SELECT DISTINCT file_name FROM file_ledger)
SELECT COALESCE(l.file_name, k.file_name) AS file_name,
       CASE WHEN k.file_name IS NULL THEN 'listing_only' ELSE 'ledger_only' END AS side,
       COALESCE(l.listed_keys, 0) AS listed_keys
FROM listed l FULL OUTER JOIN known k ON l.file_name = k.file_name
WHERE l.file_name IS NULL OR k.file_name IS NULL
"""
