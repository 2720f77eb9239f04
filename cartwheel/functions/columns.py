"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 event time text: date, 'T', time, optional fraction of a second,
# optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Strict base64: the standard alphabet in groups of four, with '=' padding
# only in the last group.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time ----


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    # A whole number of days divides exactly, also for times in the far future.
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23, of a timestamp."""
    within_day = F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(within_day / MICROS_PER_HOUR).cast("int")


def utc_midnight(day: dt.date) -> dt.datetime:
    """Start of a UTC day as an aware datetime, usable as a Spark literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_datetime(value) -> dt.datetime:
    """A date, datetime or ISO text as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return utc_midnight(value)
    text = str(value)
    if len(text) == 10:
        return utc_midnight(dt.date.fromisoformat(text))
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def is_iso_time_text(text) -> Column:
    """True when the text has the ISO-8601 shape and names a real time."""
    t = col_of(text)
    return F.coalesce(t.rlike(ISO_TIME_PATTERN) & parse_iso_time(t).isNotNull(), F.lit(False))


def parse_iso_time(text) -> Column:
    """Parse ISO-8601 time text to a timestamp.

    Text without an offset is UTC; 'Z' or an offset converts to UTC.  Text of
    another shape, or naming no real calendar time, gives NULL.
    """
    t = col_of(text)
    has_offset = t.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    zoned = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def time_text_parts(text) -> dict[str, Column]:
    """Year, month, day and hour as written in ISO time text, unconverted."""
    t = col_of(text)
    return {
        "year": F.substring(t, 1, 4),
        "month": F.substring(t, 6, 2),
        "day": F.substring(t, 9, 2),
        "hour": F.substring(t, 12, 2),
    }


def padded_parts(ts) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour strings of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    day = utc_date(ts)
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        "hour": F.lpad(F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("string"), 2, "0"),
    }


# --------------------------------------------------------------- money ----


# Amounts from here on have too many cents for a long.  No shop has them, but a
# faulty record may.
LARGEST_AMOUNT = 9e16


def cents(c) -> Column:
    """A two-decimal amount as whole cents; NULL for NULL, NaN, infinity and amounts beyond ``LARGEST_AMOUNT``."""
    v = col_of(c)
    return F.when(~F.isnan(v) & (F.abs(v) < LARGEST_AMOUNT), F.round(v * 100)).cast("bigint")


def money_sum(c) -> Column:
    """Sum of an amount exact to the cent, ignoring NULLs; NULL if all are NULL.

    Summing whole cents as a long keeps the total independent of partitioning
    and of the order rows arrive in, which a floating-point sum is not.  Amounts
    beyond ``LARGEST_AMOUNT`` are added as they are, so they neither vanish nor
    stop the query.
    """
    v = col_of(c)
    usual = (F.sum(cents(v)) / F.lit(100.0)).cast("double")
    beyond = F.sum(F.when(~F.isnan(v) & (F.abs(v) >= LARGEST_AMOUNT) & (F.abs(v) != float("inf")), v))
    return F.coalesce(usual + beyond, usual, beyond)


def money_mean(c) -> Column:
    """Mean of an amount over its finite values: the exact sum over the count."""
    v = col_of(c)
    return F.try_divide(money_sum(v), F.count(F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)).cast("double"))


def pct(n, d) -> Column:
    """round(n / d * 100, 2), half away from zero; NULL when d is 0 or NULL."""
    return F.round(F.try_divide(col_of(n).cast("double"), col_of(d).cast("double")) * 100, 2)


def nan_to_null(c) -> Column:
    v = col_of(c)
    return F.when(~F.isnan(v), v)


# --------------------------------------------------------------- flags ----


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0, never NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_where(condition: Column) -> Column:
    """Rows where the condition holds; 0 when none do."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def is_type(event_type: str) -> Column:
    """Exact event type match: case and white space count."""
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


# ------------------------------------------------------------ sketches ----

# HyperLogLog sketch size: 2^14 registers give a relative standard error of
# about 0.8%, so an estimate stays far inside 5% of the exact count.
SKETCH_LG_K = 14


def estimated_distinct(c, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values: a mergeable HyperLogLog sketch.

    Each task builds a sketch per group and only sketches cross the shuffle,
    so memory per group is fixed however many values it has; small groups
    are counted exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), lg_k))


# ---------------------------------------------------------------- text ----


def decode_base64_text(data) -> Column:
    """UTF-8 text of strict base64 data; NULL for bad base64 or bad UTF-8."""
    d = col_of(data)
    raw = F.when(d.rlike(BASE64_PATTERN), F.try_to_binary(d, F.lit("base64")))
    return F.try_validate_utf8(raw.cast("string"))


# JSON reader options: standard JSON only (no single-quoted strings), and
# unreadable text becomes NULL instead of failing the task.
JSON_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A number as JSON writes it; also what text must look like to count as one.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def json_text(value) -> Column:
    """The text of a JSON value read as a variant; NULL for a value of another type."""
    v = col_of(value)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_number(value) -> Column:
    """The number of a JSON value read as a variant; NULL for a value of another type, text included."""
    v = col_of(value)
    return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, "$", "double"))


def number_of_text(text) -> Column:
    """The number that a text writes; NULL for other text."""
    t = col_of(text)
    return F.when(t.rlike(JSON_NUMBER), t.try_cast("double"))


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object, surrounding space allowed.

    The text and its own hash are read as an array of two.  Trailing content
    after the object, a second object or a bare value leaves another array.
    """
    t = col_of(text)
    mark = F.xxhash64(t).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit(","), mark, F.lit("]")), "array<string>", JSON_STRICT)
    return F.coalesce(
        (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == mark) & t.rlike(r"^\s*\{"),
        F.lit(False),
    )


def object_array(text, schema: str) -> Column:
    """The text and a closing object in brackets, parsed as an array of ``schema`` structs.

    The closing object holds the text's own hash in an added field ``_end``, which
    no text can supply: content behind a premature closing bracket hides it.
    """
    t = col_of(text)
    end = F.concat(F.lit(',{"_end":"'), F.xxhash64(t).cast("string"), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), t, end), f"array<struct<{schema}, _end: string>>", JSON_STRICT)


def only_object(parsed, text) -> Column:
    """The single object of :func:`object_array`; NULL unless the text was one object."""
    p, t = col_of(parsed), col_of(text)
    closed = F.get(p, F.lit(1))["_end"] == F.xxhash64(t).cast("string")
    return F.when((F.size(p) == 2) & closed & t.rlike(r"^\s*\{"), p[0].dropFields("_end"))


def parse_object(text, schema: str) -> Column:
    """Parse text holding exactly one JSON object into a struct of ``schema``.

    Text that is not one JSON object (truncated, an array, a bare value,
    trailing content) gives NULL.  A field whose JSON type does not fit is
    NULL and the other fields are kept; unknown fields are dropped.  Inside
    a larger expression prefer :func:`object_array` as its own column and
    then :func:`only_object`, so the text is parsed once.
    """
    return only_object(object_array(text, schema), text)
