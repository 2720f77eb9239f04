"""Drift between a baseline and a current event set.

Two measures: the percentage change of the means of numeric columns, and a
KL-style divergence of categorical distributions over the values both sides
share.  Each side is reduced by an aggregate first, so only per-value counts
are ever joined; the joins pair small, aggregated frames.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import columns as C
from cartwheel.functions.columns import as_utc_datetime

NUMERIC_COLUMNS = ("price", "revenue")
CATEGORICAL_COLUMNS = ("event_type", "device_type", "category")

METRIC_SCHEMA = "metric string, value double"


def split_by_time(events: DataFrame, cutoff, column: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """(baseline, current): rows before ``cutoff`` and rows at or after it.

    Rows without a time are in neither.
    """
    at = F.lit(as_utc_datetime(cutoff))
    return events.filter(F.col(column) < at), events.filter(F.col(column) >= at)


def _shared(current: DataFrame, baseline: DataFrame, columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c in current.columns and c in baseline.columns]


def _means(df: DataFrame, columns: Sequence[str], prefix: str, by: Sequence[str] = ()) -> DataFrame:
    aggs = [F.avg(C.nan_to_null(c)).alias(f"{prefix}{c}") for c in columns]
    return (df.groupBy(*by) if by else df.groupBy()).agg(*aggs)


def _drift_pct(current_mean, baseline_mean):
    # abs(change) / baseline * 100; the divisor keeps its sign, and a zero or
    # missing baseline gives NULL.
    return F.try_divide(F.abs(current_mean - baseline_mean), baseline_mean) * 100


def drift_mean(current: DataFrame, baseline: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """``<column>_drift_pct`` for each numeric column both sides have.

    Means are over non-NULL values with NaN as NULL; values are unrounded.
    """
    cols = _shared(current, baseline, columns)
    spark = current.sparkSession
    if not cols:
        return spark.createDataFrame([], METRIC_SCHEMA)
    # Each side reduces to exactly one row, so pairing them is a one-row join.
    paired = _means(current, cols, "c_").crossJoin(_means(baseline, cols, "b_"))
    metrics = F.array(
        *[
            F.struct(F.lit(f"{c}_drift_pct").alias("metric"), _drift_pct(F.col(f"c_{c}"), F.col(f"b_{c}")).alias("value"))
            for c in cols
        ]
    )
    return paired.select(F.inline(metrics))


def _long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, value) for every non-NULL value of the columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*by, F.inline(pairs)).filter(F.col("value").isNotNull())


def value_distribution(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS, *, by: Sequence[str] = ()
) -> DataFrame:
    """Share of each non-NULL value of each column (within each group of ``by``).

    Values compare exactly.  ``n`` counts rows with the value and ``share``
    divides it by the column's non-NULL rows, so shares of a column sum to 1.
    """
    cols = [c for c in columns if c in df.columns]
    counts = _long_values(df, cols, by).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over already aggregated (value, count) rows.
    per_column = Window.partitionBy(*by, "column_name")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_column))


def _kl_terms(cur: DataFrame, base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    p = cur.select(*by, "column_name", "value", F.col("share").alias("p"))
    q = base.select("column_name", "value", F.col("share").alias("q"))
    return (
        p.join(q, ["column_name", "value"], "inner")
        .filter(F.col("q") > 0)
        .groupBy(*by, "column_name")
        .agg(F.sum(F.col("p") * F.log(F.col("p") / F.col("q"))).alias("value"))
        .select(*by, F.concat(F.col("column_name"), F.lit("_kl_divergence")).alias("metric"), "value")
    )


def drift_kl(current: DataFrame, baseline: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``<column>_kl_divergence``: sum of p * ln(p / q) over shared values.

    p and q are a value's share among the column's non-NULL rows in current
    and baseline.  Shares are not renormalised after intersecting, so the sum
    can be negative; a column with no shared value gives no row.
    """
    cols = _shared(current, baseline, columns)
    if not cols:
        return current.sparkSession.createDataFrame([], METRIC_SCHEMA)
    return _kl_terms(value_distribution(current, cols), value_distribution(baseline, cols))


def drift_report(
    current: DataFrame,
    baseline: DataFrame,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Mean drift and divergence together, skipping columns either side lacks."""
    return drift_mean(current, baseline, numeric).unionByName(drift_kl(current, baseline, categorical))


def drift_by_day(
    current: DataFrame,
    baseline: DataFrame,
    *,
    day: str = "date",
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Drift of each ``day`` of the current set against the whole baseline.

    Rows are (date, metric, value).  The baseline reduces to one row of means
    and one distribution, so every day pairs with the same small frames.
    """
    num = _shared(current, baseline, numeric)
    cat = _shared(current, baseline, categorical)
    parts = []
    if num:
        daily = _means(current, num, "c_", by=[day])
        paired = daily.crossJoin(F.broadcast(_means(baseline, num, "b_")))
        metrics = F.array(
            *[
                F.struct(F.lit(f"{c}_drift_pct").alias("metric"), _drift_pct(F.col(f"c_{c}"), F.col(f"b_{c}")).alias("value"))
                for c in num
            ]
        )
        parts.append(paired.select(F.col(day).alias("date"), F.inline(metrics)))
    if cat:
        terms = _kl_terms(value_distribution(current, cat, by=[day]), value_distribution(baseline, cat), by=[day])
        parts.append(terms.select(F.col(day).alias("date"), "metric", "value"))
    if not parts:
        return current.sparkSession.createDataFrame([], "date date, metric string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
