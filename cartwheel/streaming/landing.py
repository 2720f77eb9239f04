"""Land stream records into the hour-partitioned raw zone.

Every valid record becomes one object named by its sequence number under
the hour folder of its own event time text, as written, in its own offset.
The payload is written as decoded, so every field, unknown and nested ones
included, is kept.  A record delivered twice overwrites its own object and
so lands once; equal event ids under different sequence numbers both stay.
No watermark is involved, so a record lands however late it arrives.
Records that cannot land go to a reject location with the reason.

The same batch function serves a one-off backfill and each micro-batch of
the streaming job, whose checkpoint makes a restart resume where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources import raw_zone
from cartwheel.streaming import codec

RECORD_SCHEMA = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data string"


def landing_objects(valid: DataFrame) -> DataFrame:
    """``path`` and ``body`` of the object each valid classified record lands as."""
    parts = codec.time_text_folder("payload")
    return valid.select(raw_zone.object_path(parts, F.col("sequence_number")).alias("path"), F.col("payload").alias("body"))


def land_batch(records: DataFrame, root: str, reject_root: str, *, batch_id: int | str = "backfill") -> dict:
    """Land one batch of stream records.

    Returns how many objects and rejects were written, and the first and last
    date of the folders landed in, as text (None if nothing landed).

    Landing drops no duplicates: a redelivered copy
    writes the same bytes to the same object name, so copies collapse in the
    zone itself, within a batch and across batches alike.  Rejects are
    written to ``reject_root/batch=<batch_id>``, replaced when a batch is
    replayed.
    """
    folder_date = F.regexp_replace(F.col("path"), r"^year=(\d+)/month=(\d+)/day=(\d+)/.*$", "$1-$2-$3")
    landed = (
        raw_zone.write_objects(landing_objects(codec.valid_records(records)), root)
        .agg(F.count(F.lit(1)).alias("landed"), F.min(folder_date).alias("first_date"), F.max(folder_date).alias("last_date"))
        .first()
    )
    rejects = codec.invalid_records(records).select(
        "shard_id", "sequence_number", "reason", "arrival_ts", "data"
    )
    seen = Observation(f"rejects_{batch_id}")
    rejects.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").json(
        f"{reject_root.rstrip('/')}/batch={batch_id}"
    )
    return {**landed.asDict(), "rejected": int(seen.get.get("rows", 0))}


def read_records_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream records from Parquet files dropped into ``source``, in file order."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_landing(
    records: DataFrame, root: str, reject_root: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the landing job on a streaming frame of records.

    Each micro-batch lands through :func:`land_batch`; a replayed batch
    rewrites the same objects and the same reject folder, so the sink is
    idempotent and the checkpoint gives exactly-once landing.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, root, reject_root, batch_id=batch_id)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed zone read back: one row per object.

    Columns: ``sequence_number`` (the object name), ``event_id`` from the
    payload, and ``year``, ``month``, ``day``, ``hour`` of its folder.
    """
    objects = raw_zone.list_objects(spark, root)
    parts = raw_zone.folder_of("path")
    name = F.regexp_extract("path", r"/([^/]*)\.json$", 1)
    return objects.select(
        name.alias("sequence_number"),
        F.get_json_object("body", "$.event_id").alias("event_id"),
        *[parts[k].alias(k) for k in raw_zone.FOLDER_COLUMNS],
    )


def read_rejects(spark: SparkSession, reject_root: str) -> DataFrame:
    return spark.read.schema("shard_id string, sequence_number string, reason string, arrival_ts timestamp, data string").json(
        reject_root
    )
