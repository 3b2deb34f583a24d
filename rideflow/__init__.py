"""rideflow: a Spark-native medallion pipeline for ride-hailing events.

JSON messages are classified, flattened and landed as Parquet batches; landed
rows are validated against the per-type event contract with native column
expressions; valid rows build the Bronze history, from which the Silver entity
and fact tables and the Gold daily marts are rebuilt or incrementally merged.
Every transformation is a ``DataFrame -> DataFrame`` function so the same code
serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
