"""Event schemas in the forms the jobs receive and produce."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_TYPE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)

# The eleven typed event columns of the batch job, in order.  Every field is
# nullable; unknown wire fields are dropped.
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("event_type", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DoubleType()),
    ("device_type", T.StringType()),
    ("ad_campaign_id", T.StringType()),
    ("revenue", T.DoubleType()),
]

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# The wire event: the typed columns plus the nested location, placed before
# ad_campaign_id as producers write it.
WIRE_FIELDS = EVENT_FIELDS[:9] + [("location", LOCATION_TYPE)] + EVENT_FIELDS[9:]

WIRE_COLUMNS = [name for name, _ in WIRE_FIELDS]

WIRE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WIRE_FIELDS])

# Columns the enrichment adds.
DERIVED_FIELDS = [
    ("date", T.DateType()),
    ("hour", T.IntegerType()),
    ("is_purchase", T.IntegerType()),
    ("is_ad_driven", T.IntegerType()),
]

ENRICHED_COLUMNS = EVENT_COLUMNS + [name for name, _ in DERIVED_FIELDS]


def text_schema(fields) -> T.StructType:
    """The same fields with every leaf read as JSON text.

    Reading a field as a string keeps numbers as their literal text and
    strings as their value, so a later cast can tell numeric text apart from
    other text.
    """

    def as_text(t):
        if isinstance(t, T.StructType):
            return T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in t.fields])
        return T.StringType()

    return T.StructType([T.StructField(n, as_text(t)) for n, t in fields])


def variant_ddl(fields) -> str:
    """The fields for a JSON reader that keeps each value with its JSON type, for a check before it is converted."""

    def kind(t) -> str:
        return f"struct<{', '.join(f'`{f.name}` {kind(f.dataType)}' for f in t.fields)}>" if isinstance(t, T.StructType) else "variant"

    return ", ".join(f"`{name}` {kind(t)}" for name, t in fields)
