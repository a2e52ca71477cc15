"""Data-quality profiles and one-row summaries of the input tables.

Each profile is one aggregate over the table, a single scan with partial
aggregation, unpivoted into (check, column, n) rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from mercato.functions.prices import parse_plain, parse_price, strip_outer_space


def _profile(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    row = df.agg(*aggs)
    pairs = ", ".join(f"'{chk}', '{col}', c{i}" for i, (chk, col, _) in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {pairs}) as (check, column, n)").select(
        "check", "column", F.col("n").cast("long")
    )


def _null_check(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def validate_products(products: DataFrame) -> DataFrame:
    """Nulls per column (NaN too for floating columns), negatives and empty categories."""
    checks = [("null", c, _null_check(products, c)) for c in products.columns]
    checks += [
        ("negative", "price", parse_plain("price") < 0),
        ("negative", "on_promo", F.col("on_promo").cast("int") < 0),
        ("negative", "stock", F.col("stock") < 0),
        ("empty", "category", F.col("category").isNull() | (F.col("category") == "")),
    ]
    return _profile(products, checks)


def validate_transactions(sales: DataFrame) -> DataFrame:
    """Nulls per column (NaN too for floating columns), negative quantities and values, null dates."""
    checks = [("null", c, _null_check(sales, c)) for c in sales.columns]
    checks += [
        ("negative", "quantity", F.col("quantity") < 0),
        ("negative", "net_value", F.col("net_value") < 0),
        ("null_date", "invoice_date", F.col("invoice_date").isNull()),
    ]
    return _profile(sales, checks)


REQUIRED_SALE_COLUMNS = ("order_id", "item_id", "customer_id", "quantity", "net_value", "invoice_date")


LINES_PER_TASK = 1 << 18


def distinct_lines(sales: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Every different line once.

    A search for copies holds all different lines that a task sees. Lines are
    therefore dealt out first, about ``lines_per_task`` to each task, whatever the
    size of the table or of its files. Equal lines meet in one task.
    """
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // lines_per_task))
    exact = [c for c, kind in sales.dtypes if kind not in ("double", "float")]  # equal numbers may differ in their bits
    return sales.repartition(tasks, *exact).distinct()


def checked_sales(sales: DataFrame) -> DataFrame:
    """Distinct sales lines with ``problems``: what is wrong with each, in text order; empty for a good line."""
    checks = {f"missing_{c}": _null_check(sales, c) for c in REQUIRED_SALE_COLUMNS}
    checks |= {f"negative_{c}": F.col(c) < 0 for c in ("quantity", "net_value")}
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())])
    return distinct_lines(sales).withColumn("problems", F.array_compact(found))


def read_products(products: DataFrame) -> DataFrame:
    """Catalog rows with outer white space removed from name and category and the displayed price as a number."""
    texts = {c: strip_outer_space(c) for c in ("name", "category")}
    return products.withColumns(texts | {"price": parse_price("price", "brl", products.schema["price"].dataType)})


def checked_products(products: DataFrame) -> DataFrame:
    """Catalog rows as stored, each with ``problems``: what is wrong with it; empty for a good row."""
    source = products.withColumn("_stored", F.struct(*products.columns))
    checks = {f"missing_{c}": F.col(c).isNull() | (F.col(c).cast("string") == "") for c in ("name", "category", "price", "on_promo", "stock")}
    checks |= {f"negative_{c}": F.col(c) < 0 for c in ("price", "stock")}
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return read_products(source).select("_stored", found.alias("problems")).select("_stored.*", "problems")


def transaction_metrics(sales: DataFrame) -> DataFrame:
    """One-row summary: lines, distinct items (null is one), total quantity, total and mean value."""
    return sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.struct("item_id")).alias("items"),
        F.sum("quantity").cast("double").alias("total_quantity"),
        F.sum("net_value").cast("decimal(28,2)").alias("total_value"),
        F.avg("net_value").cast("double").alias("avg_value"),
    )
