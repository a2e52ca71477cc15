"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.session import checkpoint_dir, output_root


def shared_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, else under the output folder."""
    root = checkpoint_dir(spark) or output_root(spark)
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a shared Parquet table and read it back.

    The result no longer depends on the steps before it: a lost executor costs
    one reread of a file, and no task runs twice with different results.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
