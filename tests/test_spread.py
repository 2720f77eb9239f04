"""A table that Spark reads with a single task is worked on by many. All records and objects are made up."""

import pytest
from pyspark.sql import functions as F

from cartwheel.sources import raw_zone
from cartwheel.streaming import codec


@pytest.fixture()
def one_row_group(spark, tmp_dir):
    """300 rows in one row group of a file that is split into more partitions than there are cores."""
    rows = spark.range(300).select(
        F.format_string("year=2024/month=01/day=01/hour=%02d/%d.json", F.col("id") % 5, F.col("id")).alias("path"),
        F.format_string('{"timestamp": "2024-01-01T00:00:00", "n": %d}', F.col("id")).alias("body"),
    )
    rows.coalesce(1).write.parquet(f"{tmp_dir}/table")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = spark.read.parquet(f"{tmp_dir}/table")
        assert table.rdd.getNumPartitions() > 4 and _largest_share(table) == 300
        yield table
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def _largest_share(df):
    return max(row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_objects_are_written_by_all_tasks(one_row_group, tmp_dir):
    written = raw_zone.write_objects(one_row_group, f"{tmp_dir}/zone")
    assert _largest_share(written) < 150
    assert raw_zone.list_objects(one_row_group.sparkSession, f"{tmp_dir}/zone").select("path", "body").exceptAll(one_row_group).isEmpty()
    assert written.count() == 300


def test_records_are_decoded_by_all_tasks(one_row_group):
    records = one_row_group.select(F.col("path").alias("sequence_number"), F.base64(F.encode("body", "UTF-8")).alias("data"))
    assert _largest_share(codec.valid_records(records)) < 150
    assert codec.valid_records(records).select("payload").exceptAll(one_row_group.select("body")).isEmpty()
