"""Command line for the batch jobs: ``python -m cartwheel <job> ...``.

Jobs:

* ``etl RAW_ZONE WAREHOUSE [--replace-dates] [--first-date D] [--last-date D]``:
  read the raw zone, or some dates of it, gate, and load the events, session
  and product tables; print the rows loaded.
* ``load-new RAW_ZONE LEDGER WAREHOUSE``: the same for the files that no
  earlier run with this ledger loaded.
* ``ingest RECORDS RAW_ZONE REJECTS WAREHOUSE``: land a Parquet table of
  stream records into the raw zone, then run ``etl`` over it.
* ``quality BATCH_FILES``: validate uploaded batch files with the default
  suite and print the summary.
* ``reports WAREHOUSE [--as-of DATE]``: publish the seven reports from the
  loaded events table under the ``reports`` schema.

Paths may be any file system Spark reads.  A warehouse is a folder for Parquet
tables, or a ``jdbc:`` URL whose driver Spark has.  Working data goes under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cartwheel.plans import jobs
from cartwheel.sources.warehouse import FileWarehouse, JdbcWarehouse, Warehouse


def _warehouse(place: str, schema: str = "analytics") -> Warehouse:
    return JdbcWarehouse(place, schema=schema) if place.startswith("jdbc:") else FileWarehouse(place, schema=schema)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description="Clickstream batch jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    etl = sub.add_parser("etl", help="raw zone to the analytics tables")
    etl.add_argument("raw_zone")
    etl.add_argument("warehouse")
    etl.add_argument("--replace-dates", action="store_true", help="replace the dates loaded instead of appending")
    for end in ("first", "last"):
        etl.add_argument(f"--{end}-date", default=None, help=f"{end} date to load, YYYY-MM-DD")
    new = sub.add_parser("load-new", help="new raw files to the analytics tables")
    new.add_argument("raw_zone")
    new.add_argument("ledger")
    new.add_argument("warehouse")
    ingest = sub.add_parser("ingest", help="land stream records, then run the batch job")
    ingest.add_argument("records")
    ingest.add_argument("raw_zone")
    ingest.add_argument("rejects")
    ingest.add_argument("warehouse")
    check = sub.add_parser("quality", help="validate uploaded batch files")
    check.add_argument("batch_files")
    rep = sub.add_parser("reports", help="publish the seven reports")
    rep.add_argument("warehouse")
    rep.add_argument("--as-of", default=None, help="window anchor date, YYYY-MM-DD (default: today)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    if args.job == "etl":
        dates = {"first_date": args.first_date, "last_date": args.last_date}
        out = jobs.etl_job(spark, args.raw_zone, _warehouse(args.warehouse), replace_dates=args.replace_dates, **dates)
    elif args.job == "load-new":
        out = jobs.incremental_job(spark, args.raw_zone, _warehouse(args.warehouse), args.ledger)
    elif args.job == "ingest":
        records = spark.read.parquet(args.records)
        out = jobs.ingest_job(spark, records, args.raw_zone, args.rejects, _warehouse(args.warehouse))
    elif args.job == "quality":
        out = jobs.quality_job(spark, jobs.read_batches(spark, args.batch_files))
    else:
        events = _warehouse(args.warehouse).read(spark, "events")
        out = jobs.publish_reports(spark, events, _warehouse(args.warehouse, "reports"), as_of=args.as_of)
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
