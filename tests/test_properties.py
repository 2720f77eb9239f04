"""Properties: exact money sums whatever the partitioning; decoding inverts encoding."""

from __future__ import annotations

import base64
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.streaming import codec

cents = st.integers(min_value=-100_000, max_value=10_000_000)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_money_sum_is_exact_and_partition_independent(spark, values, parts):
    amounts = [None if v is None else float(Decimal(v) / 100) for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "revenue double")
    one = df.repartition(1).agg(C.money_sum("revenue").alias("s")).first().s
    many = df.repartition(parts).agg(C.money_sum("revenue").alias("s")).first().s
    present = [v for v in values if v is not None]
    exact = float(Decimal(sum(present)) / 100) if present else None
    assert one == many == exact


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=12, deadline=None)
@given(text)
def test_decoding_inverts_encoding(spark, value):
    payload = '{"note": %s}' % __import__("json").dumps(value)
    data = base64.b64encode(payload.encode("utf-8")).decode()
    df = spark.createDataFrame([(data,)], "data string")
    assert df.select(codec.payload_text("data").alias("p")).first().p == payload
    assert df.select(F.get_json_object(codec.payload_text("data"), "$.note").alias("n")).first().n == value
