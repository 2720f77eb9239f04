"""Warehouse sinks for the loaded analytics tables.

A warehouse holds tables under a schema, by default ``analytics``.  Two
kinds are provided:

* :class:`JdbcWarehouse` appends over JDBC, one connection per partition.
  Connection settings and credentials are passed as options and never
  logged or shown in ``repr``.
* :class:`FileWarehouse` keeps each table as a Parquet folder partitioned by
  ``date`` under ``<root>/<schema>/<table>``.  Besides appends it can
  replace exactly the dates a run loads, which makes a rerun idempotent.

Tables are written one after another with no transaction spanning them, so
a failure leaves the tables written before it in place.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Names the load that a row came with, in tables loaded file by file.
LOAD_COLUMN = "load_id"


def of_dates(dates: Iterable[dt.date | None]) -> Column:
    """True for rows of one of these dates; None stands for rows without a date."""
    dates = list(dates)
    known = F.col("date").isin([d for d in dates if d is not None])
    return known | F.col("date").isNull() if None in dates else known


def date_predicates(first: dt.date, last: dt.date, parts: int) -> list[str]:
    """SQL conditions that split a table into ``parts`` ranges of dates and the rows outside all of them.

    Each row meets exactly one condition, so each can be read by a task of its own.
    """
    days = (last - first).days + 1
    starts = sorted({first + dt.timedelta(days * i // parts) for i in range(parts)})
    ends = [*starts[1:], last + dt.timedelta(1)]
    inside = [f"date >= DATE '{a}' AND date < DATE '{b}'" for a, b in zip(starts, ends)]
    return [*inside, f"date < DATE '{first}' OR date >= DATE '{ends[-1]}' OR date IS NULL"]


class Warehouse:
    schema: str = "analytics"
    #: Whether the rows of single dates can be replaced.
    replaces_dates: bool = False

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def append(self, table: str, df: DataFrame) -> None:
        raise NotImplementedError

    def append_load(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append the rows of one load.  Where dates can be replaced, a load that is repeated after a failure leaves its rows once."""
        self.append(table, df)

    def replace_dates(self, table: str, df: DataFrame) -> None:
        raise NotImplementedError(f"{type(self).__name__} cannot replace dates")

    def replace(self, table: str, df: DataFrame) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcWarehouse(Warehouse):
    url: str
    options: dict = field(default_factory=dict, repr=False)
    schema: str = "analytics"
    num_partitions: int | None = None
    batch_size: int = 10_000

    def __repr__(self) -> str:
        return f"JdbcWarehouse(schema={self.schema!r})"

    def _writer(self, df: DataFrame, table: str):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", self.qualified(table))
        w = w.option("batchsize", self.batch_size)
        if self.num_partitions:
            w = w.option("numPartitions", self.num_partitions)
        for k, v in self.options.items():
            w = w.option(k, v)
        return w

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(df, table).mode("append").save()

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's rows and keep its definition."""
        self._writer(df, table).option("truncate", True).mode("overwrite").save()

    def read(self, spark: SparkSession, table: str, *, first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
        """The table's rows.  One task reads them all, unless two dates say how to split them.

        Rows before the first and after the last date are read as well, by a
        task of their own; ``num_partitions`` (8 if unset) tasks share the others.
        """
        if first_date and last_date:
            ranges = date_predicates(first_date, last_date, self.num_partitions or 8)
            return spark.read.jdbc(self.url, self.qualified(table), predicates=ranges, properties={k: str(v) for k, v in self.options.items()})
        r = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.qualified(table))
        for k, v in self.options.items():
            r = r.option(k, v)
        return r.load()


@dataclass
class FileWarehouse(Warehouse):
    root: str
    schema: str = "analytics"
    fmt: str = "parquet"
    partition_column: str = "date"
    replaces_dates = True

    def location(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.schema}/{table}"

    def _writer(self, df: DataFrame):
        w = df.write.format(self.fmt)
        if self.partition_column in df.columns:
            # Cluster rows by date so each task writes few, large files; the
            # rebalance lets adaptive execution split a heavy date across tasks.
            df = df.hint("rebalance", self.partition_column)
            w = df.write.format(self.fmt).partitionBy(self.partition_column)
        return w

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.location(table))

    def append_load(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append the rows of one load, marked with its name; rows that an interrupted attempt left are replaced."""
        spark, marked = df.sparkSession, df.withColumn(LOAD_COLUMN, F.lit(load_id))
        try:
            before = spark.read.format(self.fmt).schema(marked.schema).load(self.location(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            before = before.where(of_dates(row.date for row in df.select("date").distinct().collect()))
            if not before.where(F.col(LOAD_COLUMN) == load_id).isEmpty():
                log.warning("load %s was interrupted; its rows in %s are replaced", load_id, self.qualified(table))
                others = before.where(~F.col(LOAD_COLUMN).eqNullSafe(load_id))
                return self.replace_dates(table, others.unionByName(marked))
        self.append(table, marked)

    def replace_dates(self, table: str, df: DataFrame) -> None:
        """Overwrite the dates present in ``df``, the NULL date included; keep the rest."""
        (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .save(self.location(table))
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the whole table, without date folders: for small tables such as reports."""
        df.write.format(self.fmt).mode("overwrite").save(self.location(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.location(table))


def load_tables(
    tables: dict[str, DataFrame], warehouse: Warehouse, *, replace_dates: bool = False, replace: bool = False
) -> dict[str, int]:
    """Write each table in turn and return the rows written to each.

    Rows are appended, unless the dates they have, or the whole tables, are
    to be replaced.

    Rows are counted by an observation on the write itself, so no second job
    reads the data again.
    """
    counts = {}
    for name, df in tables.items():
        seen = Observation(f"loaded_{name}")
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if replace:
            warehouse.replace(name, observed)
        elif replace_dates:
            warehouse.replace_dates(name, observed)
        else:
            warehouse.append(name, observed)
        counts[name] = int(seen.get.get("rows", 0))
        log.info("table %s: %d rows written", warehouse.qualified(name), counts[name])
    return counts


def row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``(table_name, row_count)`` rows for a load."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")
