"""The processed zone: raw JSON events as typed Parquet files, partitioned by date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.schema import WIRE_COLUMNS, WIRE_FIELDS
from cartwheel.plans.workspace import work_dir
from cartwheel.sources import events_json, raw_zone
from cartwheel.sources.warehouse import of_dates


def build_processed_zone(spark: SparkSession, raw_root: str, target: str, rejects: str, *, first_date=None, last_date=None) -> None:
    """Add the events of a raw zone, or of some of its date folders, to the processed zone at ``target``.

    Files that are not one JSON object are copied to ``rejects``, under their
    own paths.  Events equal in every column are one event, whether they come
    from several files or from earlier runs: only events that ``target`` lacks
    are written, so a repeated or interrupted run adds what is missing and no
    more.  Only stored dates that the new events touch are read.  Each raw file is
    opened once: its lines are kept in the working folder for the steps that follow.
    """
    opened = work_dir(spark, "raw-lines")
    events_json.raw_lines(spark, raw_root, first_date=first_date, last_date=last_date).select("path", "value").write.parquet(opened)
    lines = spark.read.schema("path string, value string").parquet(opened)
    raw_zone.write_quarantine(lines.select("path", F.col("value").alias("body")), rejects).count()
    events = events_json.parse_events(lines.where(C.is_json_object("value")), fields=WIRE_FIELDS)
    events = events.select(*WIRE_COLUMNS, C.utc_date("timestamp").alias("date"))
    try:
        stored = spark.read.schema(events.schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        new = events.distinct()
    else:
        # One row for each calendar date reaches the driver.
        new = events.subtract(stored.where(of_dates(row.date for row in events.select("date").distinct().collect())))
    new.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(target)
