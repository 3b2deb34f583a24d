"""Reports over stored tables against their DuckDB statements."""

import pytest

from rideflow.operators import bronze, files
from rideflow.plans import reports
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (reports.file_ledger_state, files.FILE_LEDGER_STATE_SQL),
    (reports.file_processing_latency, files.FILE_PROCESSING_LATENCY_SQL),
    (reports.stuck_files, files.STUCK_FILES_SQL),
    (reports.next_pending_files, files.NEXT_PENDING_FILES_SQL),
    (reports.unlisted_objects, files.UNLISTED_OBJECTS_SQL),
    (reports.bronze_partition_counts, bronze.BRONZE_PARTITION_COUNTS_SQL),
    (reports.event_lateness_daily, bronze.EVENT_LATENESS_DAILY_SQL),
    (reports.skip_loaded_files, bronze.SKIP_LOADED_FILES_SQL),
]


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, table_dir, job, sql):
    folder = request.getfixturevalue(table_dir)
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert_same(got, duckdb_rows(folder, sql))
