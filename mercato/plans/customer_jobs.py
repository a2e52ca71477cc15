"""Sales and customer jobs: filters, contactable sales, KPIs, marketing list,
repeat-buyer labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import basket, customers, filters
from mercato.plans import sql_parts
from mercato.scratch import Scratch
from mercato.session import output_path, table_name
from mercato.sinks import writers
from mercato.sources.tables import read_table


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed sales lines: store 102, category 'VAREJO', quantity above 3."""
    return filters.filter_sales(read_table(spark, data_dir, "invoice_lines"))


def filter_recent_sales(
    spark: SparkSession, data_dir: str, as_of: dt.date = filters.DEFAULT_AS_OF, days: int = filters.DEFAULT_DAYS
) -> DataFrame:
    """Invoice lines of the last ``days`` days before ``as_of``."""
    return filters.filter_recent_sales(read_table(spark, data_dir, "invoice_lines"), as_of, days)


def filter_contactable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that may receive marketing."""
    return filters.filter_contactable(read_table(spark, data_dir, "customer_profiles"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record of each customer."""
    return customers.current_customers(read_table(spark, data_dir, "customer_profiles"))


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed sales lines joined to contactable customer records."""
    return customers.sales_with_customers(filter_sales(spark, data_dir), filter_contactable(spark, data_dir))


def kpi_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue and mean line value per district."""
    return customers.kpi_by_district(sales_with_customers(spark, data_dir))


def approx_district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """District KPIs with an approximate distinct-customer count."""
    return customers.approx_district_kpis(sales_with_customers(spark, data_dir))


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per invoice month."""
    return customers.kpi_by_month(sales_with_customers(spark, data_dir))


def marketing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contactable customers to offer a rule's companion item they never bought; also written as CSV."""
    rules = filters.latest_rules(read_table(spark, data_dir, "rule_snapshots"))
    contacts = customers.marketing_list(rules, sales_with_customers(spark, data_dir))
    return writers.write_csv_copy(contacts, output_path(spark, data_dir, "marketing_list"))


def campaign_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to contact tonight about which product, by rules mined now and current contact details; also written as CSV."""
    with Scratch(spark) as scratch:
        purchases = scratch.keep(filter_sales(spark, data_dir).select("order_id", "customer_id", "item_id").distinct())
        reachable = customers.contactable_now(read_table(spark, data_dir, "customer_profiles"))
        offers = customers.marketing_list(basket.association_rules(purchases), purchases.join(reachable, "customer_id", "left_semi"))
        contacts = offers.join(reachable, "customer_id").select("customer_id", "phone_1", "phone_2", "item_id", "because_of", "confidence")
        return writers.write_csv_copy(contacts, output_path(spark, data_dir, "campaign_contacts"))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows joined to their customers' orders."""
    return customers.customer_orders(read_table(spark, data_dir, "customer_profiles"), read_table(spark, data_dir, "invoice_lines"))


def bucketed_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows as ``customer_orders``, from tables that are bucketed by customer.

    Stores customer profiles and invoice lines as catalog tables once. This and
    any later join or grouping by customer then reads them without a shuffle.
    """
    stored = [
        writers.write_table(
            read_table(spark, data_dir, name), table_name(data_dir, name), output_path(spark, data_dir, name), bucket_by=["customer_id"]
        )
        for name in ("customer_profiles", "invoice_lines")
    ]
    return customers.customer_orders(*stored)


def repeat_buyer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and the repeat-buyer label."""
    return customers.repeat_buyer_label(read_table(spark, data_dir, "invoice_lines"))


# DuckDB SQL stating the results above, over the tables as views.

FILTER_SALES_SQL = f"SELECT * FROM {sql_parts.ANALYSED_SALES}"

FILTER_RECENT_SALES_SQL = "SELECT * FROM invoice_lines WHERE invoice_date >= DATE '2025-04-01'"

FILTER_CONTACTABLE_SQL = f"SELECT * FROM {sql_parts.CONTACTABLE}"

_SWC = f"""(SELECT s.order_id, s.seq, s.item_id, s.customer_id, s.store_id, s.category, s.quantity, s.net_value,
    s.invoice_date, c.district, c.city, c.state, c.phone_1, c.phone_2
  FROM {sql_parts.ANALYSED_SALES} s JOIN {sql_parts.CONTACTABLE} c ON s.customer_id = c.customer_id)"""

SALES_WITH_CUSTOMERS_SQL = f"SELECT * FROM {_SWC}"

KPI_BY_DISTRICT_SQL = f"""
SELECT district, COUNT(DISTINCT customer_id) AS customers, SUM(net_value)::DECIMAL(28,2) AS revenue,
  AVG(net_value)::DOUBLE AS avg_ticket
FROM {_SWC} GROUP BY district
"""

KPI_BY_MONTH_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, COUNT(DISTINCT order_id) AS orders,
  SUM(net_value)::DECIMAL(28,2) AS revenue
FROM {_SWC} GROUP BY 1
"""

MARKETING_LIST_SQL = f"""
WITH r AS (SELECT antecedent[1] AS a, consequent[1] AS b, MAX(confidence) AS conf FROM {sql_parts.LATEST_RULES}
           WHERE len(antecedent) = 1 AND len(consequent) = 1 GROUP BY 1, 2),
bought AS (SELECT DISTINCT customer_id, item_id FROM {_SWC} WHERE item_id IS NOT NULL),
cand AS (SELECT p.customer_id, r.b, r.a, r.conf FROM bought p JOIN r ON p.item_id = r.a
         WHERE NOT EXISTS (SELECT 1 FROM bought q WHERE q.customer_id = p.customer_id AND q.item_id = r.b))
SELECT customer_id, b AS item_id, a AS because_of, conf AS confidence FROM cand
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, b ORDER BY conf DESC, a) = 1
"""

CUSTOMER_ORDERS_SQL = """
SELECT p.customer_id, o.order_id, p.city, p.state
FROM customer_profiles p
JOIN (SELECT DISTINCT customer_id, order_id FROM invoice_lines WHERE customer_id IS NOT NULL) o
  ON p.customer_id = o.customer_id
"""

BUCKETED_CUSTOMER_ORDERS_SQL = CUSTOMER_ORDERS_SQL

REPEAT_BUYER_LABEL_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
  (CASE WHEN COUNT(DISTINCT order_id) > 1 THEN 1 ELSE 0 END)::INTEGER AS label
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CAMPAIGN_CONTACTS_SQL = f"""
WITH {sql_parts.one_item_rules(sql_parts.ANALYSED_SALES, None)},
newest AS (SELECT * FROM customer_profiles QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
reach AS (SELECT customer_id, ARG_MAX(phone_1, (phone_1 IS NOT NULL, phone_1, phone_2)) AS phone_1,
                 ARG_MAX(phone_2, (phone_1 IS NOT NULL, phone_1, phone_2)) AS phone_2
          FROM newest GROUP BY customer_id HAVING BOOL_AND((phone_1 IS NOT NULL OR phone_2 IS NOT NULL) AND opt_out IS NULL)),
bought AS (SELECT DISTINCT customer_id, item_id FROM s WHERE item_id IS NOT NULL)
SELECT b.customer_id, c.phone_1, c.phone_2, r.y AS item_id, r.x AS because_of, r.p::DOUBLE / r.cx AS confidence
FROM bought b JOIN reach c ON c.customer_id = b.customer_id JOIN rules r ON r.x = b.item_id
WHERE NOT EXISTS (SELECT 1 FROM bought q WHERE q.customer_id = b.customer_id AND q.item_id = r.y)
QUALIFY ROW_NUMBER() OVER (PARTITION BY b.customer_id, r.y ORDER BY r.p::DOUBLE / r.cx DESC, r.x) = 1
"""
"""Equal to ``campaign_contacts``, with the rules counted by a join of baskets."""
