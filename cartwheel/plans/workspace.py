"""Working folders for jobs, under the cluster's shared checkpoint folder.

Jobs that stage intermediate tables or keep streaming checkpoints put them
under ``spark.checkpoint.dir``, which a cluster points at shared, durable
storage; executors can be lost without losing that work.  Each run takes a
fresh folder of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job working data")
    return str(value).rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run, under the checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/cartwheel/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def filesystem_of(uri: str):
    """(pyarrow file system, path) for a folder given as a path or URI."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("s3a://"):  # Hadoop's name for the scheme
        uri = "s3://" + uri[len("s3a://"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def remove_own_folder(path: str) -> None:
    """Delete a folder this run created itself."""
    from pyarrow import fs

    filesystem, base = filesystem_of(path)
    info = filesystem.get_file_info(base)
    if info.type == fs.FileType.Directory:
        filesystem.delete_dir(base)
