"""Writing results: Parquet and CSV overwrites, catalog tables, run partitions, SQL views.

Writers run in parallel, one file per task. A single output file is produced
only on request, since it funnels the whole result through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrites ``path`` with ``df`` as Parquet, replacing its schema and rows."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrites ``path`` with ``df`` as CSV with a header line; text is written as is,
    surrounding white space included."""
    (
        (df.coalesce(1) if single_file else df)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark, path: str, schema) -> DataFrame:
    """Reads a CSV written by ``write_csv`` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitions(df: DataFrame, path: str, partition_col: str) -> str:
    """Writes ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Other partitions already under ``path`` are left untouched, and rewriting
    the same partition replaces it, so a repeated or restarted run leaves
    exactly one copy of its rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def write_run(df: DataFrame, path: str, partition_col: str, value: str) -> str:
    """Replaces the partition of one run under ``path``, also when ``df`` has no rows.

    ``df`` lacks the partition column. Other runs are left untouched.
    """
    df.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    return path


def write_csv_copy(df: DataFrame, path: str) -> DataFrame:
    """Overwrites ``path`` with ``df`` as CSV and returns the rows from a Parquet copy beside it.

    The copy keeps what CSV readers may change, such as line breaks and the
    difference between null and empty text, and ``df`` is computed once.
    """
    df.write.mode("overwrite").parquet(f"{path}_rows")
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}_rows")
    write_csv(rows, path)
    return rows


def write_table(
    df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet", bucket_by: Sequence[str] = (), buckets: int = 64
) -> DataFrame:
    """Overwrites the catalog table ``name`` with the rows and columns of ``df`` and returns the table.

    Other jobs read it by its name. The data lie under ``path``, or where the
    catalog keeps its own tables; a session without a shared catalog needs a
    ``path`` to replace what an earlier session wrote. Rows are dealt to
    ``buckets`` by a hash of the ``bucket_by`` columns, so joins and groupings on
    these need no shuffle. The rows of a very common key are written by several tasks.
    """
    writer = (df.hint("rebalance", *[F.col(c) for c in bucket_by]) if bucket_by else df).write.format(fmt).mode("overwrite")
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    if path:
        writer = writer.option("path", path)
    writer.option("overwriteSchema", True).saveAsTable(name)
    return df.sparkSession.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes ``df`` to SQL as the temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df
