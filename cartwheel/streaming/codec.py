"""Stream messages and records: encoding, decoding and validity.

A producer sends each event as a message keyed by its user, with the event
as JSON text.  The stream hands the landing job records carrying the
payload as base64 text and a sequence number.  A record can land when its
data is strict base64 of UTF-8 text holding exactly one JSON object whose
``timestamp`` is ISO-8601 text naming a real time.

Everything here is made of built-in expressions, so the same code
serves a batch backfill and a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.frames import spread
from cartwheel.functions.schema import EVENT_FIELDS, WIRE_COLUMNS, variant_ddl
from cartwheel.sources.events_json import event_columns

# JSON writer options that keep NULL fields and all six fractional digits
# of a timestamp, written in UTC.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

def encode_messages(events: DataFrame) -> DataFrame:
    """One message per event: ``key`` is the user, ``value`` the event as JSON.

    The value holds the twelve wire fields, NULLs included, with
    ``location`` nested.  A NaN number is written as JSON null, since JSON
    has no NaN.  Feed the result to any keyed sink.
    """
    kinds = dict(events.dtypes)
    cols = [
        (C.nan_to_null(c) if kinds[c] in ("double", "float") else F.col(c)).alias(c)
        for c in WIRE_COLUMNS
        if c in kinds
    ]
    return events.select(
        F.col("user_id").alias("key"),
        F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS).alias("value"),
    )


def payload_text(data="data") -> Column:
    """Decoded UTF-8 payload of a record; NULL for bad base64 or bad UTF-8."""
    return C.decode_base64_text(data)


def payload_time_text(payload) -> Column:
    """The payload's ``timestamp`` field as text, when it is a string."""
    p = C.col_of(payload)
    return F.get_json_object(p, "$.timestamp")


def time_text_folder(payload="payload") -> dict[str, Column]:
    """Hour folder values of a payload, from its time text as written."""
    return C.time_text_parts(payload_time_text(payload))


def reject_reason(payload="payload", is_object="_is_object", time_text="_time_text") -> Column:
    """Why a record cannot land, the first that applies; NULL when it can.

    ``bad_base64`` covers data that is not strict base64 or not UTF-8,
    ``bad_json`` text that is not one JSON object, ``bad_timestamp`` an
    object without an ISO-8601 ``timestamp`` string naming a real time.
    """
    return (
        F.when(C.col_of(payload).isNull(), F.lit("bad_base64"))
        .when(~C.col_of(is_object), F.lit("bad_json"))
        .when(~C.is_iso_time_text(C.col_of(time_text)), F.lit("bad_timestamp"))
    )


def classified(records: DataFrame) -> DataFrame:
    """Records with ``payload``, ``reason`` and ``is_valid`` added.

    Each step is its own column, so the optimizer evaluates the decode and
    the JSON checks once per record rather than once per use.  They take far
    longer than moving a record, so the records are spread over all tasks first.
    """
    return (
        spread(records).withColumn("payload", payload_text("data"))
        .withColumn("_is_object", C.is_json_object("payload"))
        .withColumn("_time_text", payload_time_text("payload"))
        .withColumn("reason", reject_reason())
        .withColumn("is_valid", F.col("reason").isNull())
        .drop("_is_object", "_time_text")
    )


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true.

    A plain filter would be pushed below the projection that computes the
    flag, evaluating the decode and the JSON checks once for the condition
    and again for the columns.  Selecting through a generator keeps the
    condition above that projection, so each record is decoded once.
    """
    cols = df.columns
    return df.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda row: F.coalesce(row[flag], F.lit(False)))))


def valid_records(records: DataFrame) -> DataFrame:
    """Classified records that can land."""
    return rows_where(classified(records), "is_valid")


def invalid_records(records: DataFrame) -> DataFrame:
    """Classified records that cannot land, with their reason."""
    return rows_where(classified(records).withColumn("_rejected", ~F.col("is_valid")), "_rejected").drop("_rejected")


def decode_messages(records: DataFrame) -> DataFrame:
    """Per record: its sequence number, decoded payload and validity flag."""
    return classified(records).select("sequence_number", "payload", "is_valid")


def landed_rows(valid: DataFrame, *, keep: tuple = ()) -> DataFrame:
    """Sequence number, event id and the hour folder of valid classified records.

    The folder comes from the time text as written, in its own offset.
    """
    ts_text = payload_time_text("payload")
    parts = C.time_text_parts(ts_text)
    return valid.select(
        *keep,
        "sequence_number",
        F.get_json_object("payload", "$.event_id").alias("event_id"),
        *[parts[k].alias(k) for k in ("year", "month", "day", "hour")],
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (shard_id, sequence_number) once; redelivered copies are identical."""
    return records.dropDuplicates(["shard_id", "sequence_number"])


def landing_partitions(records: DataFrame) -> DataFrame:
    """The raw-zone hour partition of each distinct valid record.

    Validity and folders are computed per record first, and only the narrow
    result is deduplicated, so the shuffle carries a few short columns.
    """
    rows = landed_rows(valid_records(records), keep=("shard_id",))
    return distinct_records(rows).drop("shard_id")


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot land, each distinct record once, with the reason."""
    rejected = invalid_records(records)
    return rejected.select("shard_id", "sequence_number", "reason").dropDuplicates(["shard_id", "sequence_number"])


def payload_events(payloads: DataFrame, payload: str = "payload", *, keep: tuple = ()) -> DataFrame:
    """Typed events from JSON payload text, with the fixed event schema.

    Absent fields are NULL, unknown fields and ``location`` are dropped, and
    a value of the wrong JSON type (a price as text) is NULL.  Time text
    without an offset is UTC; 'Z' or an offset converts to UTC.
    """
    # The parsed struct is its own column, so each payload is parsed once.
    parsed = payloads.select(*keep, F.from_json(F.col(payload), variant_ddl(EVENT_FIELDS), C.JSON_STRICT).alias("_event"))
    return parsed.select(*keep, *event_columns(F.col("_event")))


def valid_events(records: DataFrame, *, keep: tuple = ()) -> DataFrame:
    """Typed events of the valid records."""
    return payload_events(valid_records(records), keep=keep)


def late_event_summary(records: DataFrame, *, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival date: valid records, late records and the largest lateness.

    Lateness is arrival time minus event time.  A record is late when that
    exceeds ``late_after_seconds``.  ``max_lateness_seconds`` is truncated
    toward zero and is negative when every record of the day is stamped
    after its arrival.
    """
    keyed = valid_records(records).select(
        "shard_id",
        "sequence_number",
        "arrival_ts",
        C.parse_iso_time(payload_time_text("payload")).alias("event_ts"),
    )
    lateness = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return (
        distinct_records(keyed)
        .withColumn("_late_us", lateness)
        .groupBy(C.utc_date("arrival_ts").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("valid_records"),
            C.count_where(F.col("_late_us") > late_after_seconds * 1_000_000).alias("late_records"),
            F.max("_late_us").alias("_max_us"),
        )
        .select(
            "arrival_date",
            "valid_records",
            "late_records",
            F.expr("_max_us div 1000000").cast("bigint").alias("max_lateness_seconds"),
        )
    )
