"""Readers of JSON event text: raw-zone lines and uploaded batch files.

Lines are read as text and parsed with a declared schema, never an inferred
one.  A line that is not exactly one JSON object gives a row of NULLs, a
field whose JSON type does not fit its column is NULL while the other
fields are kept, and unknown fields are dropped.  Event time text without
an offset is UTC; 'Z' or an offset converts to UTC.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import columns as C
from cartwheel.functions.schema import EVENT_FIELDS, WIRE_FIELDS, variant_ddl
from cartwheel.sources.zone_files import list_files, read_files

FOLDER_COLUMNS = ["year", "month", "day", "hour"]
FOLDER_PATTERN = r"^year=([^/]*)/month=([^/]*)/day=([^/]*)/hour=([^/]*)/"


def event_columns(event: Column, fields=EVENT_FIELDS, *, numeric_text: bool = False) -> list[Column]:
    """Typed columns of an event read with :func:`~cartwheel.functions.schema.variant_ddl`.

    A value whose JSON type does not fit its column is NULL.  With
    ``numeric_text`` a number may also be written as text.
    """

    def typed(value: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.StructType):
            return F.when(value.isNotNull(), F.struct(*[typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
        if isinstance(kind, T.TimestampType):
            return C.parse_iso_time(C.json_text(value))
        if isinstance(kind, T.DoubleType):
            return F.coalesce(C.json_number(value), C.number_of_text(C.json_text(value))) if numeric_text else C.json_number(value)
        return C.json_text(value)

    return [typed(event[name], kind).alias(name) for name, kind in fields]


def parse_events(
    lines: DataFrame, column: str = "value", *, fields=EVENT_FIELDS, keep: Sequence[str] = (), numeric_text: bool = False
) -> DataFrame:
    """Typed events from one JSON object per row of ``column``."""
    # The parsed array is its own column, so each line is parsed once.
    arrays = lines.select(*keep, F.col(column).alias("_text"), C.object_array(F.col(column), variant_ddl(fields)).alias("_parsed"))
    parsed = arrays.select(*keep, C.only_object("_parsed", "_text").alias("_event"))
    return parsed.select(*keep, *event_columns(F.col("_event"), fields, numeric_text=numeric_text))


def raw_lines(
    spark: SparkSession, root: str, *, first_date=None, last_date=None, modified_after=None
) -> DataFrame:
    """Lines of the raw zone with the folder values of their file.

    Columns: ``path`` (relative to the zone), ``value`` (the line) and the
    folder values ``year``, ``month``, ``day``, ``hour`` as written.  A date
    range keeps only the folders of those dates; no others are listed.  With
    ``modified_after`` only files modified since then are opened.  The zone is
    listed when this is called.
    """
    first, last = (date if date is None else C.as_date(date) for date in (first_date, last_date))
    files = list_files(spark, root, first_date=first, last_date=last)
    if modified_after is not None:
        # File times have millisecond resolution.
        since = C.as_utc_datetime(modified_after)
        files = files.filter(F.col("modified") >= F.lit(since.replace(microsecond=since.microsecond // 1000 * 1000)))
    parts = {name: F.regexp_extract("path", FOLDER_PATTERN, i + 1) for i, name in enumerate(FOLDER_COLUMNS)}
    folder_date = F.make_date(*[parts[name].try_cast("int") for name in ("year", "month", "day")])
    if first is not None:
        files = files.filter(folder_date >= F.lit(first))
    if last is not None:
        files = files.filter(folder_date <= F.lit(last))
    return read_files(files, root).select("path", "value", *[parts[name].alias(name) for name in FOLDER_COLUMNS])


def scan_json_events(spark: SparkSession, root: str, *, first_date=None, last_date=None) -> DataFrame:
    """The raw zone as the eleven typed event columns, one row per line."""
    return parse_events(raw_lines(spark, root, first_date=first_date, last_date=last_date))


def scan_json_events_wire(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone with the full wire schema, nested ``location`` kept."""
    return parse_events(raw_lines(spark, root), fields=WIRE_FIELDS)


# ---------------------------------------------------------- batch files ----


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Each uploaded file under ``root`` as one row: ``batch_key`` and ``body``.

    ``batch_key`` is the file path relative to ``root``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    tail = root.split("://", 1)[-1].rstrip("/") + "/"
    # File paths come percent-encoded, but with a plus sign as itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.locate(tail, file_path) + F.lit(len(tail))
    return df.select(F.substr(file_path, start).alias("batch_key"), F.col("value").alias("body"))


def is_batch_array(body) -> Column:
    """True when the body is exactly one JSON array, surrounding space allowed.

    The body and its own hash are read as an array of two, which trailing
    content or a second array would change.
    """
    b = C.col_of(body)
    mark = F.xxhash64(b).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), b, F.lit(","), mark, F.lit("]")), "array<string>", C.JSON_STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == mark) & b.rlike(r"^\s*\["), F.lit(False))


def invalid_batches(batches: DataFrame) -> DataFrame:
    """Batch files whose body is not a valid JSON array, for listing."""
    return batches.filter(~is_batch_array("body")).select("batch_key")


def batch_elements(batches: DataFrame) -> DataFrame:
    """One row per element of each valid batch array, as JSON text: ``batch_key`` and ``element``; an empty array has one NULL."""
    valid = batches.filter(is_batch_array("body"))
    return valid.select("batch_key", F.explode_outer(F.from_json("body", "array<string>", C.JSON_STRICT)).alias("element"))


def _is_object(element: str) -> Column:
    return F.coalesce(F.col(element).rlike(r"^\s*\{"), F.lit(False))


def batch_text_events(batches: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """One row per object element of each valid batch array, every field as text.

    Columns: ``batch_key`` and the eleven event fields as raw JSON text, so
    rules can tell numeric text from other text.  With ``keep_empty`` a
    valid batch without objects still gives one row, flagged by
    ``is_element`` false, so per-batch counts can report it.
    """
    elements = batch_elements(batches).withColumn("is_element", _is_object("element"))
    keep = ["batch_key", "is_element"] if keep_empty else ["batch_key"]
    if not keep_empty:
        elements = elements.filter("is_element")
    ddl = ", ".join(f"`{name}`: string" for name, _ in EVENT_FIELDS)
    arrays = elements.select(*keep, "element", C.object_array("element", ddl).alias("_parsed"))
    parsed = arrays.select(*keep, C.only_object("_parsed", "element").alias("_event"))
    return parsed.select(*keep, *[F.col("_event")[name].alias(name) for name, _ in EVENT_FIELDS])


def scan_json_array(batches: DataFrame) -> DataFrame:
    """Typed event rows of every valid batch file, with its ``batch_key``.

    A number may be written as text in ``price`` and ``revenue``.
    """
    objects = batch_elements(batches).filter(_is_object("element"))
    return parse_events(objects, "element", keep=("batch_key",), numeric_text=True)
