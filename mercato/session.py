"""Session-level settings the jobs read: output and checkpoint locations.

Jobs never invent machine-local paths. Results go under the folder named by
the session setting ``spark.mercato.output.dir``, else under the session's
warehouse folder; lineage cuts use the folder named by
``spark.checkpoint.dir``. On a cluster both should point at shared storage.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.mercato.output.dir"
OLD_OUTPUT_DIR_CONF = "mercato.output.dir"
"""Works only where a session sets it in code: spark-submit drops settings without the prefix."""


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(OLD_OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/mercato"
    return root.rstrip("/")


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of two inputs never mix."""
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.normpath(data_dir).encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of one output table of a job run over ``data_dir``."""
    return "/".join([output_root(spark), source_tag(data_dir), *parts])


def table_name(data_dir: str, name: str) -> str:
    """Catalog name of one output table of a job run over ``data_dir``."""
    return f"{name}_{re.sub(r'[^0-9A-Za-z]+', '_', source_tag(data_dir))}".lower()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hconf).exists(jpath)
