"""Intermediate tables of one run, in a shared folder of their own or cached by the executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from mercato.session import checkpoint_dir, output_root


class Scratch:
    """Keeps tables under ``spark.checkpoint.dir``, else under the output folder, and removes them at the end.

    A kept table no longer depends on the steps before it: a lost executor costs
    a reread, and no task runs twice with different results.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = f"{(checkpoint_dir(spark) or output_root(spark)).rstrip('/')}/run-{uuid.uuid4().hex}"
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table and read it back."""
        self._tables += 1
        path = f"{self.folder}/{self._tables}.parquet"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the tables of this run; nothing that still reads them works afterwards."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


@contextmanager
def cached_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that caches a table in memory, and on disk where memory is short, until the ``with`` block ends."""
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    try:
        yield keep
    finally:
        for df in reversed(kept):
            df.unpersist()
