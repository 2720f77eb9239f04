"""End-to-end jobs: batch ETL, ingest, quality, reports and their runs.

The batch job reads the raw zone with the fixed schema, enriches the
events, gates the load, builds both rollups and loads the three analytics
tables.  The parsed events are staged once as Parquet under the shared
checkpoint folder while the gate's counts are observed on that same write,
so the raw JSON is parsed a single time, the gate needs no extra pass, and
the three loads read compact columnar data that survives losing executors.
Nothing reaches the warehouse before the gate passes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.schema import ENRICHED_COLUMNS
from cartwheel.operators import quality, reports, transforms
from cartwheel.plans import over_dataset
from cartwheel.plans.workspace import remove_own_folder, work_dir
from cartwheel.sources import events_json, raw_zone, star_schema
from cartwheel.sources.ledger import Ledger
from cartwheel.sources.warehouse import FileWarehouse, Warehouse, load_tables, of_dates, row_counts
from cartwheel.sources.zone_files import list_files, read_files
from cartwheel.streaming import landing

log = logging.getLogger(__name__)

TABLE_ORDER = ("events", "session_metrics", "product_metrics")


def stage_and_gate(spark: SparkSession, events: DataFrame, stage_path: str) -> DataFrame:
    """Stage enriched events as Parquet and gate on counts observed while writing.

    Raises :class:`~cartwheel.operators.quality.EmptyInputError` for an
    empty input, before anything is loaded; NULL users only warn.
    """
    seen = Observation("gate")
    observed = events.observe(
        seen,
        F.count(F.lit(1)).alias("total_records"),
        C.count_where(F.col("user_id").isNull()).alias("null_user_ids"),
    )
    observed.write.mode("errorifexists").parquet(stage_path)
    metrics = seen.get
    quality.check_gate(metrics.get("total_records", 0), metrics.get("null_user_ids", 0))
    log.info("gate passed for %s: %d events staged", stage_path, metrics["total_records"])
    return spark.read.parquet(stage_path)


@contextmanager
def staged_events(spark: SparkSession, enriched: DataFrame) -> Iterator[DataFrame]:
    """The events as staged by :func:`stage_and_gate`, in a folder that is removed afterwards."""
    stage = work_dir(spark, "etl-stage")
    try:
        yield stage_and_gate(spark, enriched, stage)
    finally:
        try:
            remove_own_folder(stage)
        except Exception:  # the tables are loaded, so the job must not fail and be run again
            log.warning("could not remove the staged events in %s", stage, exc_info=True)


def load_enriched(
    spark: SparkSession, enriched: DataFrame, warehouse: Warehouse, *, replace_dates: bool = False
) -> DataFrame:
    """Gate, build both rollups and load the three tables; return row counts."""
    with staged_events(spark, enriched) as staged:
        tables = {
            "events": staged,
            "session_metrics": transforms.session_metrics(staged),
            "product_metrics": transforms.product_metrics(staged),
        }
        return row_counts(spark, load_tables(tables, warehouse, replace_dates=replace_dates))


def _shifted(date: dt.date | None, days: int) -> dt.date | None:
    """``date`` moved by some days, but not past the first or last date there is."""
    try:
        return date and date + dt.timedelta(days)
    except OverflowError:
        return date


def etl_job(
    spark: SparkSession, raw_root: str, warehouse: Warehouse, *, replace_dates: bool = False, first_date=None, last_date=None
) -> DataFrame:
    """Run the batch job over a raw zone into a warehouse; return row counts.

    ``first_date`` and ``last_date`` limit the run to events of those UTC dates.
    Folders follow the local time of an event, so those of a day before and
    after are read as well.
    """
    first, last = (date and C.as_date(date) for date in (first_date, last_date))
    events = transforms.enrich_events(
        events_json.scan_json_events(spark, raw_root, first_date=_shifted(first, -1), last_date=_shifted(last, 1))
    )
    if first:
        events = events.where(F.col("date") >= F.lit(first))
    if last:
        events = events.where(F.col("date") <= F.lit(last))
    return load_enriched(spark, events, warehouse, replace_dates=replace_dates)


def _load_events(spark: SparkSession, enriched: DataFrame, warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Add one load of events to the three tables; return the rows written to each.

    A late event changes groups that are loaded already.  Both rollups group by
    date, so those of the dates that the load touches, and no others, are built
    anew from the events table.
    """
    with staged_events(spark, enriched) as staged:
        warehouse.append_load("events", staged, load_id)
        counts, source = {"events": staged.count()}, staged
        if warehouse.replaces_dates:
            # One row for each calendar date reaches the driver.
            dates = [row.date for row in staged.select("date").distinct().collect()]
            source = warehouse.read(spark, "events").where(of_dates(dates)).select(*ENRICHED_COLUMNS)
        rollups = {"session_metrics": transforms.session_metrics(source), "product_metrics": transforms.product_metrics(source)}
        return counts | load_tables(rollups, warehouse, replace_dates=warehouse.replaces_dates)


def incremental_job(spark: SparkSession, raw_root: str, warehouse: Warehouse, ledger: str) -> DataFrame:
    """Load the raw files that no earlier run loaded; return the rows written to each table.

    The folder ``ledger`` remembers the files loaded into this warehouse, however
    old they are.  After any number of runs the tables equal one load of all files.
    A run that fails is repeated by the next one with the same files.

    Without new files, or without a line in them, EmptyInputError is raised and
    nothing is written.  A warehouse that cannot replace dates gets the new
    files' events and their rollups appended: a group that several loads touch
    then has a row from each, and a repeated run can append rows twice.
    """
    loads = Ledger(spark, ledger)
    files = loads.next_files(list_files(spark, raw_root))
    if files is None:
        raise quality.EmptyInputError(f"no new records in {raw_root}")
    name = hashlib.sha256(ledger.encode()).hexdigest()[:12]
    events = transforms.enrich_events(events_json.parse_events(read_files(files, raw_root)))
    try:
        counts = _load_events(spark, events, warehouse, f"{name}-{loads.number}")
    except quality.EmptyInputError:
        loads.finish()
        raise
    loads.finish()
    return row_counts(spark, counts)


def ingest_job(
    spark: SparkSession, records: DataFrame, raw_root: str, reject_root: str, warehouse: Warehouse, ledger: str | None = None
) -> DataFrame:
    """Land stream records into the raw zone, then load what is new there (see :func:`incremental_job`).

    The ledger lies beside the raw zone unless given; a zone that feeds several
    warehouses needs one for each.  Each run keeps its rejects in a folder of
    its own.  An empty input fails before anything is landed; one without a
    valid record fails once its rejects are written.
    """
    if records.isEmpty():
        raise quality.EmptyInputError("the input has no records to land")
    landed = landing.land_batch(records, raw_root, reject_root, batch_id=f"ingest-{uuid.uuid4().hex}")
    if not landed["landed"]:
        raise quality.EmptyInputError(f"none of {landed['rejected']} records is valid; see {reject_root}")
    return incremental_job(spark, raw_root, warehouse, ledger or f"{raw_root.rstrip('/')}-loaded")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Read uploaded batch files and log each one that is not a valid JSON array."""
    batches = events_json.read_batch_files(spark, root)
    for row in events_json.invalid_batches(batches).toLocalIterator():
        log.warning("batch file %s is not a JSON array and is left out", row.batch_key)
    return batches


def quality_job(spark: SparkSession, batches: DataFrame, rules=None) -> DataFrame:
    """Validate all events of the valid batch files with a suite; one summary row.

    Files that are not valid JSON arrays are skipped.  Failed rules are
    reported, never raised.
    """
    text_events = events_json.batch_text_events(batches)
    return quality.suite_summary(quality.suite_results(text_events, rules))


def batch_suite_results(batches: DataFrame, rules=None) -> DataFrame:
    """The suite on every valid batch file separately: one row per batch and rule."""
    text_events = events_json.batch_text_events(batches, keep_empty=True)
    return quality.suite_results(text_events, rules, by=["batch_key"], present="is_element")


def publish_reports(spark: SparkSession, events: DataFrame, warehouse: Warehouse, *, as_of=None) -> DataFrame:
    """Run the seven reports over an events table and publish each as a table, in place of the one before.

    Returns (report_name, row_count) per published report.
    """
    outputs = {
        "daily_conversion": reports.daily_conversion(events, as_of=as_of),
        "top_products_by_category": reports.top_products_by_category(events, as_of=as_of),
        "segment_summary": reports.segment_summary(reports.user_segments(events)),
        "campaign_effectiveness": reports.campaign_effectiveness(events, as_of=as_of),
        "device_performance": reports.device_performance(events, as_of=as_of),
        "hourly_traffic": reports.hourly_traffic(events, as_of=as_of),
        "funnel_summary": reports.funnel_summary(reports.session_funnel(events, as_of=as_of)),
    }
    counts = load_tables(outputs, warehouse, replace=True)
    return spark.createDataFrame(list(counts.items()), "report_name string, row_count bigint")


# ------------------------------------------------------ runs over a dataset ----


def _fresh_warehouse(spark: SparkSession, label: str) -> FileWarehouse:
    return FileWarehouse(work_dir(spark, label))


def _load_storefront(spark: SparkSession, data_dir: str) -> FileWarehouse:
    warehouse = _fresh_warehouse(spark, "warehouse")
    load_enriched(spark, over_dataset.enriched(spark, data_dir), warehouse)
    return warehouse


def warehouse_append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's events into empty tables; read ``analytics.events`` back."""
    warehouse = _load_storefront(spark, data_dir)
    return warehouse.read(spark, "events").select(*ENRICHED_COLUMNS)


def load_row_counts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded into each analytics table for the dataset's events."""
    warehouse = _fresh_warehouse(spark, "warehouse")
    return load_enriched(spark, over_dataset.enriched(spark, data_dir), warehouse)


def ingest_to_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the dataset's stream records and load them into empty tables."""
    base = work_dir(spark, "ingest")
    warehouse = FileWarehouse(f"{base}/warehouse")
    return ingest_job(spark, over_dataset.stream_records(spark, data_dir), f"{base}/raw", f"{base}/rejects", warehouse)


def star_schema_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's events into an empty star schema; read facts with their dimensions back."""
    warehouse = FileWarehouse(work_dir(spark, "star"), schema="star")
    star_schema.load_star_schema(spark, over_dataset.storefront_events(spark, data_dir), warehouse)
    return star_schema.read_star_schema(spark, warehouse)


def landing_backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dataset's stream records into an empty zone, twice; read it back."""
    base = work_dir(spark, "backfill")
    records = over_dataset.stream_records(spark, data_dir)
    for _ in range(2):
        landing.land_batch(records, f"{base}/raw", f"{base}/rejects")
    return landing.read_landed(spark, f"{base}/raw")


def report_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's events, then publish the seven reports from the loaded table."""
    warehouse = _load_storefront(spark, data_dir)
    published = FileWarehouse(warehouse.root, schema="reports")
    return publish_reports(spark, warehouse.read(spark, "events"), published, as_of=over_dataset.AS_OF)


def raw_zone_quarantine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the dataset's raw-zone objects that are not JSON objects to a quarantine zone.

    Returns the quarantined objects as copied.
    """
    target = work_dir(spark, "raw-quarantine")
    written = raw_zone.write_quarantine(over_dataset.raw_objects(spark, data_dir), target).count()
    if not written:
        return spark.createDataFrame([], "path string, body string")
    return raw_zone.list_objects(spark, target).select("path", "body")


def quarantine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset's events into quarantine and clean tables; read quarantine back."""
    base = work_dir(spark, "quarantine")
    quality.split_quarantine(over_dataset.storefront_events(spark, data_dir), f"{base}/quarantine", f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")
