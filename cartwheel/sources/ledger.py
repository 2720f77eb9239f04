"""Which files of a zone earlier loads took, kept as tables in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans.workspace import filesystem_of


class Ledger:
    """The loads noted in a folder, numbered from 0, each with the list of its files.

    A list is complete before its load begins, so a load that fails is repeated
    with the same files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.filesystem, self.base = filesystem_of(self.root)
        names = self._names("")
        if "offsets" in names:
            raise ValueError(f"{root} is the checkpoint of a stream and not a ledger; begin a new one with a new warehouse")
        self.done = [name.removesuffix(".done") for name in names if name.endswith(".done")]
        self.number = len(self.done)
        self.begun = [name for name in names if name.startswith(f"load-{self.number}-") and "_SUCCESS" in self._names(name)]

    def _names(self, folder: str) -> list[str]:
        from pyarrow import fs

        selector = fs.FileSelector(f"{self.base}/{folder}".rstrip("/"), allow_not_found=True)
        return [entry.base_name for entry in self.filesystem.get_file_info(selector)]

    def next_files(self, files: DataFrame) -> DataFrame | None:
        """The files of the load that failed last, or else those of ``files`` (path, ...) that no load took; None without any."""
        if not self.begun:
            if self.done:
                loaded = self.spark.read.schema(files.schema).parquet(*[f"{self.root}/{name}" for name in self.done])
                files = files.join(loaded.select("path"), "path", "left_anti").select(files.columns)
            if files.isEmpty():
                return None
            self.begun = [f"load-{self.number}-{uuid.uuid4().hex}"]
            files.write.parquet(f"{self.root}/{self.begun[0]}")
        return self.spark.read.schema(files.schema).parquet(f"{self.root}/{self.begun[0]}")

    def finish(self) -> None:
        """Note that the files of :meth:`next_files` are loaded."""
        with self.filesystem.open_output_stream(f"{self.base}/{self.begun[0]}.done"):
            pass
