"""A landing folder as found: files with and without a payload column, and files that can't be read.

Each file is fetched by Spark and only then taken apart, so what goes wrong
tells its cause: if storage fails, the job fails, and if the bytes of one file
are no Parquet table, that file alone is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rideflow import session
from rideflow.operators.validation import payload_from_columns
from rideflow.sources.tables import LANDED_SCHEMA, relative_key

FROM_FILE, FROM_COLUMNS = "file", "columns"


def read_landing_folder(spark: SparkSession, folder: str, root: str | None = None,
                        schema: T.StructType = LANDED_SCHEMA) -> DataFrame:
    """Every Parquet file under ``folder``, read once, with the columns of ``schema``.

    Gives one row for each file and, marked by ``is_event``, one for each of its
    events. Events of files without a payload column get a payload built from
    their columns; an empty payload in a file that has the column stays as it
    is. ``payload_source`` tells whether the file holds a payload column
    ('file') or lacks it ('columns'); it is NULL for an unreadable file.
    ``source_file`` is the key relative to ``root``. Columns that a file lacks
    are NULL. A file has to fit into the memory of a task. Spark leaves out files
    of zero bytes, so these give no row and can be loaded once they are written.
    """
    session.prepare(spark)
    about = T.StructType().add("path", "string").add("payload_source", "string").add("is_event", "boolean")
    found = T.StructType(about.fields + schema.fields)
    columns = to_arrow_schema(schema)

    def rows_of(path: str, content: bytes) -> pa.RecordBatch:
        try:
            table = pq.read_table(pa.BufferReader(content))
            rows = [table[c.name].cast(c.type).combine_chunks() if c.name in table.column_names else pa.nulls(len(table), c.type)
                    for c in columns]
            source, n = FROM_FILE if "raw_payload" in table.column_names else FROM_COLUMNS, len(table)
        except (pa.ArrowException, OSError):  # the bytes are here already, so this can't be a fault of the storage
            rows, source, n = [pa.nulls(0, c.type) for c in columns], None, 0
        described = [pa.array([path] * (n + 1)), pa.array([source] * (n + 1), pa.string()), pa.array([False] + [True] * n)]
        marked = [pa.concat_arrays([pa.nulls(1, r.type), r]) for r in rows]
        return pa.RecordBatch.from_arrays(described + marked, names=found.fieldNames())

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield rows_of(path.as_py(), content.as_buffer())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder)
    rows = files.select("path", "content").mapInArrow(take_apart, found)
    built = payload_from_columns(T.StructType([f for f in schema.fields if f.name != "raw_payload"]))
    given = F.col("raw_payload") if "raw_payload" in rows.columns else F.lit(None)
    payload = F.when(F.col("payload_source") == FROM_COLUMNS, built).otherwise(given)
    return rows.withColumn("raw_payload", payload).withColumn("source_file", relative_key(F.col("path"), root)).drop("path")
