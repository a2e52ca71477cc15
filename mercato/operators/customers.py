"""Customers: current records, contactable sales, district and month KPIs,
marketing lists and repeat-buyer labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["customer_id", "phone_1", "phone_2", "opt_out", "district", "city", "state", "updated_at"]
SALES_COLUMNS = ["order_id", "seq", "item_id", "customer_id", "store_id", "category", "quantity", "net_value", "invoice_date"]


def current_customers(profiles: DataFrame) -> DataFrame:
    """The newest record of each customer (greatest updated_at), columns as stored.

    Records sharing the greatest updated_at are told apart by their other
    columns, so the pick is the same whenever the plan is recomputed.
    """
    others = [c for c in profiles.columns if c != "customer_id"]
    newest = F.max(F.struct(F.col("updated_at").alias("_t"), *others))
    latest = profiles.groupBy("customer_id").agg(newest.alias("_r"))
    return latest.select("customer_id", *[F.col("_r")[c].alias(c) for c in others])


def sales_with_customers(sales: DataFrame, contactable: DataFrame) -> DataFrame:
    """Sales lines joined to contactable customer records; a customer's lines repeat per record."""
    cust = contactable.select("customer_id", "district", "city", "state", "phone_1", "phone_2")
    return sales.select(*SALES_COLUMNS).join(cust, "customer_id").select(
        *SALES_COLUMNS, "district", "city", "state", "phone_1", "phone_2"
    )


def kpi_by_district(swc: DataFrame) -> DataFrame:
    """Distinct customers, revenue and mean line value per district as stored."""
    return swc.groupBy("district").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum("net_value").cast("decimal(28,2)").alias("revenue"),
        F.avg("net_value").cast("double").alias("avg_ticket"),
    )


def approx_district_kpis(swc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """District KPIs with a HyperLogLog++ distinct-customer estimate.

    Revenue and average line value stay exact. The estimate needs no
    shuffle of customer ids, so it stays cheap over long sales history.
    """
    return swc.groupBy("district").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers_approx"),
        F.sum("net_value").cast("decimal(28,2)").alias("revenue"),
        F.avg("net_value").cast("double").alias("avg_ticket"),
    )


def kpi_by_month(swc: DataFrame) -> DataFrame:
    """Distinct orders and revenue per invoice month, written yyyy-MM."""
    return swc.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("year_month")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("net_value").cast("decimal(28,2)").alias("revenue"),
    )


def one_item_rules(rules: DataFrame) -> DataFrame:
    """Distinct one-item rules (a, b) with their greatest confidence."""
    single = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
    return single.groupBy(F.col("antecedent")[0].alias("a"), F.col("consequent")[0].alias("b")).agg(
        F.max("confidence").alias("confidence")
    )


def marketing_list(rules: DataFrame, swc: DataFrame) -> DataFrame:
    """Customers who bought a rule's item but never its companion, best rule per (customer, companion).

    The best rule has the highest confidence, ties going to the lower item.
    """
    pairs = one_item_rules(rules)
    bought = swc.where(F.col("item_id").isNotNull()).select("customer_id", "item_id").distinct()
    candidates = bought.join(pairs, bought.item_id == pairs.a).select(
        "customer_id", "a", "b", "confidence"
    )
    missing = candidates.join(
        bought.select("customer_id", F.col("item_id").alias("b")), ["customer_id", "b"], "left_anti"
    )
    best = missing.groupBy("customer_id", "b").agg(
        F.min(F.struct((-F.col("confidence")).alias("neg_confidence"), F.col("a").alias("a"))).alias("_m")
    )
    return best.select(
        "customer_id",
        F.col("b").alias("item_id"),
        F.col("_m.a").alias("because_of"),
        (-F.col("_m.neg_confidence")).alias("confidence"),
    )


def contactable_now(profiles: DataFrame) -> DataFrame:
    """``(customer_id, phone_1, phone_2)`` of customers whose newest record allows contact.

    An older record does not help. Where different records share the newest
    time, all must allow it, and the phones are those of one of them.
    """
    may = (F.col("phone_1").isNotNull() | F.col("phone_2").isNotNull()) & F.col("opt_out").isNull()
    moments = profiles.groupBy("customer_id", "updated_at").agg(F.every(may).alias("may"), F.max(F.struct("phone_1", "phone_2")).alias("phones"))
    newest = moments.groupBy("customer_id").agg(F.max_by(F.struct("may", "phones"), "updated_at").alias("now"))
    return newest.where("now.may").select("customer_id", "now.phones.*")


def customer_orders(profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Each profile row with each distinct order of that customer."""
    orders = sales.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id").distinct()
    return profiles.select("customer_id", "city", "state").join(orders, "customer_id").select(
        "customer_id", "order_id", "city", "state"
    )


def repeat_buyer_label(sales: DataFrame) -> DataFrame:
    """Distinct orders per customer and label 1 for more than one order."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("orders"))
        .withColumn("label", (F.col("orders") > 1).cast("int"))
    )
