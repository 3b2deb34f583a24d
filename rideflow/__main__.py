"""Command line: run one layer, or a whole scheduled run, under one run id.

    python -m rideflow --warehouse s3a://lake/rides --layer all \\
        --input s3a://raw/pending/ --landing-root s3a://raw --run-id 1234

With ``--layer due`` the run takes only those files of the input that the
warehouse's ledger doesn't hold as done, and finishes interrupted ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rideflow import session
from rideflow.plans import jobs
from rideflow.sources.sinks import Warehouse
from rideflow.sources.tables import read_landed_files


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="rideflow", description="Run one medallion layer or a whole run.")
    parser.add_argument("--warehouse", required=True, help="storage root of the layer tables")
    parser.add_argument("--layer", choices=["bronze", "silver", "gold", "all", "due"], default="all")
    parser.add_argument("--input", nargs="*", default=[], help="landed Parquet files or folders (bronze, all, due)")
    parser.add_argument("--landing-root", default=None, help="root the landed object keys are relative to")
    parser.add_argument("--no-payload-column", action="store_true", help="landed files have no raw_payload column")
    parser.add_argument("--run-id", default=None, help="identifier of this run (default: a new UUID)")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName("rideflow").getOrCreate())
    warehouse = Warehouse(args.warehouse.rstrip("/"))
    run_id = args.run_id or session.new_run_id()
    if args.layer in ("bronze", "all", "due"):
        if not args.input:
            raise SystemExit(f"--input is required for --layer {args.layer}")
        landed = read_landed_files(spark, args.input, args.landing_root, not args.no_payload_column)
    if args.layer == "all":
        jobs.medallion_run(spark, landed, warehouse, run_id)
    elif args.layer == "due":
        jobs.run_due_files(spark, landed, warehouse).show(truncate=False)
    elif args.layer == "bronze":
        jobs.load_bronze(spark, landed, warehouse, run_id)
    elif args.layer == "silver":
        jobs.refresh_silver(spark, jobs.bronze_frame(spark, warehouse), warehouse)
    else:
        jobs.refresh_gold(spark, warehouse)


if __name__ == "__main__":
    main()
