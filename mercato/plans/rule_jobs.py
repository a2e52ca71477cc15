"""Rule-history jobs: newest rules, their relation to sales and customers,
snapshot changes, companion rankings and appending a mined snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import basket, filters, rules
from mercato.plans import sql_parts
from mercato.session import output_path, path_exists
from mercato.sinks import writers
from mercato.sources.tables import read_table

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("antecedent", T.ArrayType(T.StringType())),
        T.StructField("consequent", T.ArrayType(T.StringType())),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.latest_rules(read_table(spark, data_dir, "rule_snapshots"))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_sales(read_table(spark, data_dir, "invoice_lines"))


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule row of the newest snapshot."""
    return _latest(spark, data_dir)


def describe_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest one-item rules with both product names."""
    return rules.describe_rules(_latest(spark, data_dir), filters.filter_products(read_table(spark, data_dir, "catalog_items")))


def rules_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest rules joined to the analysed sales lines of their first item."""
    return rules.rules_with_sales(_latest(spark, data_dir), _sales(spark, data_dir))


def rule_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each newest rule's first item and their share among its rules."""
    return rules.rule_line_counts(_latest(spark, data_dir), _sales(spark, data_dir))


def rule_customer_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed orders holding all items of a newest rule, with their customers."""
    return rules.rule_customer_trace(_latest(spark, data_dir), _sales(spark, data_dir))


def backtest_rules(
    spark: SparkSession, data_dir: str, as_of: dt.date = filters.DEFAULT_AS_OF, days: int = filters.DEFAULT_DAYS
) -> DataFrame:
    """Rules mined on sales up to ``days`` before ``as_of``, with how often they came true since then."""
    sales, cutoff = _sales(spark, data_dir), F.lit(filters.recent_start(as_of, days))
    return rules.backtest_rules(
        sales.where(F.col("invoice_date") < cutoff), sales.where(F.col("invoice_date") >= cutoff),
        basket.DEFAULT_MIN_SUPPORT, basket.DEFAULT_MIN_CONFIDENCE,
    )


def rule_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules added, removed or kept between the two newest snapshots."""
    return rules.rule_snapshot_changes(read_table(spark, data_dir, "rule_snapshots"))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five companions per item from the newest one-item rules."""
    return rules.top_recommendations(_latest(spark, data_dir))


def sellable_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top companions per item, limited to companions that can be sold."""
    sellable = filters.filter_sellable(read_table(spark, data_dir, "catalog_items")).select("item_id")
    return rules.top_recommendations(_latest(spark, data_dir), allowed=sellable)


def append_rule_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = filters.DEFAULT_AS_OF,
    min_support: float = basket.DEFAULT_MIN_SUPPORT,
    min_confidence: float = basket.DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mines today's rules and stores them in the rule history under ``as_of``.

    The history is partitioned by snapshot date and only the ``as_of``
    partition is rewritten, so repeating the run, or restarting it after a
    failure, leaves exactly one copy of the snapshot, also when no rule is
    found. Snapshots of the data folder that the history lacks are added.
    """
    path = output_path(spark, data_dir, "rule_history")
    mined = basket.association_rules(_sales(spark, data_dir), min_support, min_confidence).select(
        "antecedent", "consequent", "confidence", F.lit(as_of).alias("snapshot_date")
    )
    seed = read_table(spark, data_dir, "rule_snapshots").where(F.col("snapshot_date") != F.lit(as_of))
    if path_exists(spark, path):
        held = spark.read.schema(HISTORY_SCHEMA).parquet(path).select("snapshot_date").distinct()
        seed = seed.where(~F.col("snapshot_date").isin([row.snapshot_date for row in held.collect()]))  # one row for each run
    writers.write_partitions(seed.select(*HISTORY_SCHEMA.fieldNames()), path, "snapshot_date")
    writers.write_run(mined.drop("snapshot_date"), path, "snapshot_date", as_of.isoformat())
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_SCHEMA.fieldNames())


# DuckDB SQL stating the results above, over the tables as views.

LATEST_RULES_SQL = f"SELECT antecedent, consequent, confidence, snapshot_date FROM {sql_parts.LATEST_RULES}"

DESCRIBE_RULES_SQL = f"""
WITH nm AS (SELECT item_id, arg_min(name, seq) AS name FROM {sql_parts.NAMING_PRODUCTS} GROUP BY item_id)
SELECT r.antecedent[1] AS item_id, r.consequent[1] AS companion_id, na.name AS item_name, nb.name AS companion_name,
  r.confidence
FROM {sql_parts.LATEST_RULES} r JOIN nm na ON na.item_id = r.antecedent[1] JOIN nm nb ON nb.item_id = r.consequent[1]
WHERE len(r.antecedent) = 1 AND len(r.consequent) = 1
"""

RULES_WITH_SALES_SQL = f"""
SELECT r.antecedent, r.consequent, r.confidence, s.order_id, s.seq, s.item_id, s.customer_id
FROM {sql_parts.LATEST_RULES} r JOIN {sql_parts.ANALYSED_SALES} s ON s.item_id = r.antecedent[1]
"""

RULE_LINE_COUNTS_SQL = f"""
WITH r AS (SELECT *, antecedent[1] AS a FROM {sql_parts.LATEST_RULES}),
l AS (SELECT item_id, COUNT(*) AS c FROM {sql_parts.ANALYSED_SALES} WHERE item_id IS NOT NULL GROUP BY item_id),
k AS (SELECT a, COUNT(*) AS k FROM r GROUP BY a)
SELECT r.antecedent, r.consequent, r.confidence, COALESCE(l.c, 0) AS rule_lines,
  COALESCE(l.c, 0) * COALESCE(k.k, 1) AS item_lines,
  CASE WHEN COALESCE(l.c, 0) = 0 THEN NULL ELSE 100.0::DOUBLE * l.c / (l.c * k.k) END AS pct
FROM r LEFT JOIN l ON l.item_id = r.a LEFT JOIN k ON k.a = r.a
"""

RULE_CUSTOMER_TRACE_SQL = f"""
WITH r AS (SELECT DISTINCT list_sort(antecedent) AS antecedent, list_sort(consequent) AS consequent
           FROM {sql_parts.LATEST_RULES}),
ri AS (SELECT antecedent, consequent, UNNEST(list_distinct(list_concat(antecedent, consequent))) AS item_id,
              len(list_distinct(list_concat(antecedent, consequent))) AS k FROM r),
oi AS (SELECT DISTINCT order_id, item_id FROM {sql_parts.ANALYSED_SALES} WHERE item_id IS NOT NULL),
m AS (SELECT ri.antecedent, ri.consequent, oi.order_id FROM ri JOIN oi ON oi.item_id = ri.item_id
      GROUP BY ri.antecedent, ri.consequent, oi.order_id, ri.k HAVING COUNT(*) = ri.k),
b AS (SELECT order_id, MIN(customer_id) AS customer_id FROM {sql_parts.ANALYSED_SALES} GROUP BY order_id)
SELECT m.antecedent, m.consequent, m.order_id, b.customer_id FROM m JOIN b ON b.order_id = m.order_id
"""

RULE_SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM rule_snapshots),
nd AS (SELECT MAX(snapshot_date) AS v FROM d),
od AS (SELECT MAX(snapshot_date) AS v FROM d WHERE snapshot_date < (SELECT v FROM nd)),
nr AS (SELECT list_sort(list_distinct(antecedent)) AS a, list_sort(consequent) AS c, MAX(confidence) AS conf
       FROM rule_snapshots WHERE snapshot_date = (SELECT v FROM nd) GROUP BY 1, 2),
orr AS (SELECT list_sort(list_distinct(antecedent)) AS a, list_sort(consequent) AS c, MAX(confidence) AS conf
        FROM rule_snapshots WHERE snapshot_date = (SELECT v FROM od) GROUP BY 1, 2)
SELECT COALESCE(nr.a, orr.a) AS antecedent, COALESCE(nr.c, orr.c) AS consequent,
  CASE WHEN orr.a IS NULL THEN 'added' WHEN nr.a IS NULL THEN 'removed' ELSE 'kept' END AS status,
  orr.conf AS old_confidence, nr.conf AS new_confidence
FROM nr FULL OUTER JOIN orr ON nr.a = orr.a AND nr.c = orr.c
"""


def _top_sql(extra: str = "") -> str:
    return f"""
WITH r AS (SELECT antecedent[1] AS a, consequent[1] AS b, MAX(confidence) AS s FROM {sql_parts.LATEST_RULES}
           WHERE len(antecedent) = 1 AND len(consequent) = 1 GROUP BY 1, 2)
SELECT a AS item_id, rn::INTEGER AS rank, b AS companion_id, s AS score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY a ORDER BY s DESC, b) AS rn FROM r WHERE s >= 0.5 {extra})
WHERE rn <= 5
"""


TOP_RECOMMENDATIONS_SQL = _top_sql()

SELLABLE_CROSS_SELL_SQL = _top_sql(
    f"AND b IN (SELECT item_id FROM {sql_parts.NAMING_PRODUCTS} WHERE stock > 4 AND merch_group IS NOT NULL)"
)

BACKTEST_RULES_SQL = f"""
WITH {sql_parts.one_item_rules(f"(SELECT * FROM {sql_parts.ANALYSED_SALES} WHERE invoice_date < DATE '2025-04-01')", None)},
lb AS (SELECT DISTINCT order_id, item_id FROM {sql_parts.ANALYSED_SALES} WHERE invoice_date >= DATE '2025-04-01' AND item_id IS NOT NULL),
li AS (SELECT item_id, COUNT(*) AS c FROM lb GROUP BY item_id),
lp AS (SELECT a.item_id AS x, b.item_id AS y, COUNT(*) AS p FROM lb a JOIN lb b ON a.order_id = b.order_id GROUP BY 1, 2)
SELECT r.x AS item_id, r.y AS companion_id, r.p::DOUBLE / r.cx AS past_confidence, COALESCE(li.c, 0) AS later_item_orders,
  COALESCE(lp.p, 0) AS later_pair_orders, CASE WHEN li.c > 0 THEN COALESCE(lp.p, 0)::DOUBLE / li.c END AS later_confidence
FROM rules r LEFT JOIN li ON li.item_id = r.x LEFT JOIN lp ON lp.x = r.x AND lp.y = r.y
"""
"""Equal to ``backtest_rules``: rules of the older sales counted in the later ones."""
