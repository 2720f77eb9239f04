"""The hour-partitioned raw zone: objects, profiles, catalog and compaction.

The raw zone holds one JSON object per line under
``year=YYYY/month=MM/day=DD/hour=HH/`` folders.  Landing writes one object
per record, named by its sequence number, which makes a redelivered record
overwrite its own object.  Compaction later rewrites a folder's many small
objects into a few large files.

An *object listing* is a DataFrame of ``path`` (relative to the zone),
``body`` and ``landed_ts``; it is what an object-store inventory or
:func:`list_objects` gives, and the profiles below read it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import columns as C
from cartwheel.functions.frames import spread
from cartwheel.plans.workspace import work_dir
from cartwheel.sources.events_json import FOLDER_COLUMNS, FOLDER_PATTERN, raw_lines
from cartwheel.sources.zone_files import list_files, read_files

log = logging.getLogger(__name__)


def folder_of(path) -> dict:
    """Folder values of an object path, as written."""
    p = C.col_of(path)
    return {name: F.regexp_extract(p, FOLDER_PATTERN, i + 1) for i, name in enumerate(FOLDER_COLUMNS)}


def object_path(parts: dict, name) -> F.Column:
    """``year=../month=../day=../hour=../<name>.json`` from folder values."""
    return F.concat(
        F.lit("year="), parts["year"], F.lit("/month="), parts["month"],
        F.lit("/day="), parts["day"], F.lit("/hour="), parts["hour"],
        F.lit("/"), C.col_of(name), F.lit(".json"),
    )


# ----------------------------------------------------------- object I/O ----


def _writer(root: str, mtime_column: bool):
    def write(batches):
        import os

        import pandas as pd
        from pyarrow import fs

        # The task resolves the zone's file system itself, so executors need
        # nothing from this package.
        uri = root
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        if uri.startswith("s3a://"):  # Hadoop's name for the scheme
            uri = "s3://" + uri[len("s3a://"):]
        if "://" in uri:
            filesystem, base = fs.FileSystem.from_uri(uri)
        else:
            filesystem, base = fs.LocalFileSystem(), uri
        atomic_rename = filesystem.type_name in ("local", "hdfs")
        made = set()
        for batch in batches:
            sizes = []
            for i, (path, body) in enumerate(zip(batch["path"], batch["body"])):
                data = body.encode("utf-8")
                final = f"{base.rstrip('/')}/{path}"
                folder = final.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                # Write beside the target and rename, so a reader never sees a
                # partial object and a retried task simply replaces it.
                target = f"{folder}/.{uuid.uuid4().hex}.tmp" if atomic_rename else final
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                if atomic_rename:
                    filesystem.move(target, final)
                if mtime_column and filesystem.type_name == "local":
                    at = batch["mtime"].iloc[i]
                    if pd.notna(at):
                        stamp = pd.Timestamp(at).timestamp()
                        os.utime(final, (stamp, stamp))
                sizes.append(len(data))
            yield pd.DataFrame({"path": batch["path"], "bytes": pd.Series(sizes, dtype="int64")})

    return write


def write_objects(objects: DataFrame, root: str, *, mtime: str | None = None) -> DataFrame:
    """Write each row's ``body`` as its own object at ``root/<path>``.

    Runs on the executors: the rows are dealt evenly to tasks, each writing its
    objects straight to the zone's file system.  Writing an object twice
    replaces it, so reruns and task retries are idempotent.  Returns a lazy
    frame of (path, bytes) that performs the writes when evaluated.  With
    ``mtime`` a timestamp column sets each object's modification time on a
    local file system, which lets a copied zone keep its landing times.
    """
    cols = [F.col("path"), F.col("body")]
    if mtime:
        cols.append(F.col(mtime).alias("mtime"))
    # Each object is a few requests, which cost far more than moving its row.
    return spread(objects.select(*cols), "path").mapInPandas(_writer(root, bool(mtime)), "path string, bytes bigint")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object listing of a zone: relative ``path``, whole ``body``, ``landed_ts``.

    ``landed_ts`` is the object's modification time.
    """
    objects = read_files(list_files(spark, root), root, lines=False)
    return objects.select("path", F.col("value").alias("body"), F.col("modified").alias("landed_ts"))


# ------------------------------------------------------------- profiles ----


def partition_counts(objects: DataFrame) -> DataFrame:
    """Per hour folder: objects, body bytes and first and last landing time."""
    parts = folder_of("path")
    return objects.groupBy(*[parts[k].alias(k) for k in FOLDER_COLUMNS]).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.octet_length("body")).cast("bigint").alias("bytes"),
        F.min("landed_ts").alias("first_landed"),
        F.max("landed_ts").alias("last_landed"),
    )


def partition_audit(objects: DataFrame) -> DataFrame:
    """Objects filed under a folder other than the UTC hour of their event time.

    Only bodies that are one JSON object with an ISO-8601 ``timestamp`` text
    are judged.
    """
    ts_text = F.get_json_object("body", "$.timestamp")
    event_ts = C.parse_iso_time(ts_text)
    utc = C.padded_parts(event_ts)
    parts = folder_of("path")
    judged = objects.filter(C.is_json_object("body") & C.is_iso_time_text(ts_text))
    differs = F.lit(False)
    for k in FOLDER_COLUMNS:
        differs = differs | (parts[k] != utc[k])
    return judged.filter(differs).select("path", *[utc[k].alias(f"utc_{k}") for k in FOLDER_COLUMNS])


def quarantine_objects(objects: DataFrame) -> DataFrame:
    """Objects whose body is not exactly one JSON object."""
    return objects.filter(~C.is_json_object("body")).select("path", "body")


def write_quarantine(objects: DataFrame, quarantine_root: str) -> DataFrame:
    """Copy quarantined objects, under their own paths, to a separate zone."""
    return write_objects(quarantine_objects(objects), quarantine_root)


# -------------------------------------------------------------- catalog ----


# How a merged variant schema maps onto table column types: mixed kinds and
# NULL-only fields are text.  Numbers written without a fraction are BIGINT
# already; 12.0 counts as one with a fraction.
_VARIANT_TYPES = [
    (r"\bOBJECT<", "STRUCT<"),
    (r"\bVARIANT\b", "STRING"),
    (r"\bVOID\b", "STRING"),
    (r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE"),
    (r"\bFLOAT\b", "DOUBLE"),
]


def _table_type(variant_schema: str) -> T.StructType:
    import re

    ddl = variant_schema
    for pattern, repl in _VARIANT_TYPES:
        ddl = re.sub(pattern, repl, ddl)
    kind = T.DataType.fromDDL(ddl)
    return kind if isinstance(kind, T.StructType) else T.StructType([])


def infer_columns(spark: SparkSession, root: str, *, modified_after=None) -> T.StructType:
    """Columns of the zone as seen across every JSON object line in it.

    Integers give bigint, numbers with a fraction double, booleans boolean,
    text or mixed kinds string, objects a struct of their merged fields in
    name order, and only NULLs string.  Time text stays text; lines that are
    not JSON objects add nothing.  The schema is merged by one distributed
    aggregate over the parsed lines, so only the merged type reaches the
    driver.  Folder partitions come out as int columns.
    """
    lines = raw_lines(spark, root, modified_after=modified_after)
    is_object = F.col("value").rlike(r"^\s*\{")
    found = lines.agg(
        F.schema_of_variant_agg(F.when(is_object, F.try_parse_json("value"))).alias("schema"),
        *[F.every(F.col(name).try_cast("int").isNotNull()).alias(name) for name in FOLDER_COLUMNS],
    ).first()
    folders = [(name, T.IntegerType() if found[name] else T.StringType()) for name in FOLDER_COLUMNS if found[name] is not None]
    return T.StructType(list(_table_type(found.schema).fields) + [T.StructField(*folder) for folder in folders])


def column_listing(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(column_name, data_type, is_partition) rows for a zone's columns."""
    rows = [(f.name, f.dataType.simpleString(), f.name in FOLDER_COLUMNS) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def _data_fields(schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if f.name not in FOLDER_COLUMNS]


def register_table(spark: SparkSession, table: str, root: str, schema: T.StructType) -> None:
    """Register the zone as an external JSON table partitioned by hour folder.

    All folders present are discovered, so the table returns every file.  The
    table gets its place only once it exists, as Spark lists every file of the
    place that a new table names.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _data_fields(schema))
    parts = ", ".join(f"`{c}` INT" for c in FOLDER_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({cols}, {parts}) USING json PARTITIONED BY ({', '.join(FOLDER_COLUMNS)}) "
        f"LOCATION '{work_dir(spark, 'no-files')}'"
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{root}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def discover_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Infer the zone's columns, register it as ``table`` and list the columns."""
    schema = infer_columns(spark, root)
    register_table(spark, table, root, schema)
    return column_listing(spark, schema)


def _flat_types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_changes(spark: SparkSession, registered: T.StructType, rescanned: T.StructType) -> DataFrame:
    """Per column of either side: ``added``, ``missing``, ``retyped`` or ``unchanged``.

    ``data_type`` is the rescan type, or the registered one for a missing
    column.
    """
    old, new = _flat_types(registered), _flat_types(rescanned)
    rows = []
    for name in sorted(set(old) | set(new)):
        if name not in old:
            change, kind = "added", new[name]
        elif name not in new:
            change, kind = "missing", old[name]
        elif old[name] != new[name]:
            change, kind = "retyped", new[name]
        else:
            change, kind = "unchanged", new[name]
        rows.append((name, kind, name in FOLDER_COLUMNS, change))
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, change string")


def widened(old: T.DataType, new: T.DataType) -> T.DataType:
    """The narrowest type that holds the JSON values of both types.

    Whole numbers widen to double, structs keep the fields of both sides, and
    everything else that differs becomes text.
    """
    if old == new:
        return old
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        both = {f.name: f.dataType for f in old.fields}
        for field in new.fields:
            both[field.name] = widened(both.get(field.name, field.dataType), field.dataType)
        return T.StructType([T.StructField(name, both[name]) for name in sorted(both)])
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(old.elementType, new.elementType))
    numbers = {T.LongType(), T.DoubleType()}
    return T.DoubleType() if {old, new} == numbers else T.StringType()


def evolve_table(spark: SparkSession, table: str, root: str, registered: T.StructType, since) -> DataFrame:
    """Rescan objects modified since ``since`` and apply the schema changes.

    New columns are added to the table.  Columns that vanished stay, with a
    warning in the log, and are reported as ``missing``.  A column whose type
    changed takes a type that holds the values of both scans, nested fields
    included, so that every old and new value stays readable; the table is then
    registered anew.  Returns the change listing, which names the rescan's types.
    """
    rescanned = infer_columns(spark, root, modified_after=since)
    changes = schema_changes(spark, registered, rescanned)
    old, new = ({f.name: f.dataType for f in _data_fields(schema)} for schema in (registered, rescanned))
    for name in sorted(old.keys() - new.keys()):
        log.warning("table %s: no object since %s has column %s; the column is kept", table, since, name)
    columns = {name: widened(kind, new.get(name, kind)) for name, kind in old.items()}
    added = {name: kind for name, kind in new.items() if name not in old}
    if columns != old:
        fields = [T.StructField(name, kind) for name, kind in (columns | added).items()]
        register_table(spark, table, root, T.StructType(fields))
    elif added:
        columns_ddl = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in added.items())
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns_ddl})")
    return changes


def table_partitions(spark: SparkSession, table: str) -> list[tuple[str, ...]]:
    """Hour folders registered for ``table``, zero-padded as written."""
    spec = spark.sql(f"SHOW PARTITIONS {table}").collect()
    out = []
    for (text,) in spec:
        values = dict(kv.split("=", 1) for kv in text.split("/"))
        out.append(tuple(values[k] for k in FOLDER_COLUMNS))
    return out


def refresh_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register hour folders created since the last scan; list the new ones.

    Partition metadata is one row per hour folder, so it is compared on the
    driver; no data rows are read.
    """
    before = set(table_partitions(spark, table))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    after = table_partitions(spark, table)
    new = sorted(set(after) - before)
    return spark.createDataFrame(new, "year string, month string, day string, hour string")


# ----------------------------------------------------------- compaction ----


def compact(spark: SparkSession, source_root: str, target_root: str, *, max_lines_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite the zone's lines into few files per hour folder at ``target_root``.

    Every line stays, byte for byte, in its own folder.  The rebalance hint
    gathers a folder's lines into one task, and splits an unusually large
    folder across several, so each folder gets a few large files.  Readers
    switch to the new root only once it is complete; the source is left as
    it is.  Returns the per-folder profile of the result.
    """
    lines = raw_lines(spark, source_root)
    objects = _folder_objects(spark, source_root)
    (
        lines.select("value", *FOLDER_COLUMNS)
        .hint("rebalance", *FOLDER_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_lines_per_file)
        .partitionBy(*FOLDER_COLUMNS)
        .text(target_root)
    )
    after = _folder_lines(spark, target_root)
    return objects.join(after, FOLDER_COLUMNS, "full_outer").select(
        *FOLDER_COLUMNS,
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("files_after", F.lit(0)).cast("bigint").alias("files_after"),
    )


def _folder_objects(spark: SparkSession, root: str) -> DataFrame:
    """Files per hour folder, from the file listing alone: no file is opened."""
    parts = folder_of("path")
    folders = list_files(spark, root).groupBy(*[parts[k].alias(k) for k in FOLDER_COLUMNS])
    return folders.agg(F.count(F.lit(1)).alias("objects"))


def _folder_lines(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.option("recursiveFileLookup", "true").text(root)
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"(year=[^/]*/month=[^/]*/day=[^/]*/hour=[^/]*/[^/]*)$", 1)
    parts = folder_of(rel)
    return (
        df.select(*[parts[k].alias(k) for k in FOLDER_COLUMNS], rel.alias("_file"))
        .groupBy(*FOLDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("_file").alias("files_after"))
    )
