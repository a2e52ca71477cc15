"""Reading the retail tables and guarding their columns.

Each table is one Parquet dataset named after it inside a data folder. Reads
are lazy, so Spark prunes columns and pushes filters into the scan of
whatever the caller goes on to select.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns each job input must have, by table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "invoice_lines": ("order_id", "item_id", "customer_id", "store_id", "category", "quantity", "net_value", "invoice_date"),
    "catalog_items": ("item_id", "name", "category", "price", "on_promo", "stock", "store_id"),
    "customer_profiles": ("customer_id", "phone_1", "phone_2", "opt_out", "district", "city", "state"),
    "rule_snapshots": ("antecedent", "consequent", "confidence", "snapshot_date"),
    "market_offers": ("offer_id", "title", "price", "url", "embedding"),
    "feed_items": ("title", "price", "link", "availability"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily reads the table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job requires."""


def column_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row per table and required column: whether the table has a column of
    exactly that name (case matters), whatever its type. Reads schemas only."""
    rows = []
    for table_name, columns in required.items():
        if table_name not in tables:
            continue
        have = set(tables[table_name].columns)
        rows.extend((table_name, c, c in have) for c in columns)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def missing_columns(tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS) -> dict[str, list[str]]:
    out = {}
    for table_name, columns in required.items():
        if table_name in tables:
            have = set(tables[table_name].columns)
            lost = [c for c in columns if c not in have]
            if lost:
                out[table_name] = lost
    return out


def require_columns(tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS) -> None:
    """Fails, naming every missing column, unless each table has its required columns."""
    lost = missing_columns(tables, required)
    if lost:
        detail = "; ".join(f"{t}: {', '.join(cs)}" for t, cs in sorted(lost.items()))
        raise MissingColumnsError(f"missing required columns - {detail}")


def require(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fails unless ``df`` has every column in ``columns``."""
    lost = [c for c in columns if c not in df.columns]
    if lost:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(lost)}")
