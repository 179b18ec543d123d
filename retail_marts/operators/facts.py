"""Order-level and line-level facts, the shared inputs of the dashboard KPIs.

The wide sales table repeats amounts (an order with n items and m payments
gives n x m rows), so KPIs never sum it. Instead:

* ``order_facts`` has one row per order id. Several records of one order
  reduce to the greatest (delivered_at, approved_at, order_status,
  customer_id, ordered_at) with nulls lowest, which is exactly ``max`` of that
  struct; payments are summed per order and customers reduced to one row per
  id before the joins, so every aggregation is partial on the map side and no
  join fans out.
* ``item_facts`` keeps every line of a known order with the order's purchase
  time and the smallest category of its product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.hotkeys import frequent_values, left_join_spread
from retail_marts.functions.money import sum_money
from retail_marts.operators.cleaning import (
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
    STG_PRODUCTS_SQL,
)

RECORD_ORDER = ("delivered_at", "approved_at", "order_status", "customer_id", "ordered_at")


def month_start(ts: str) -> F.Column:
    """First day of the month of a timestamp column, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per non-null order id: its greatest record (nulls lowest) and purchase month."""
    best = F.max(F.struct(*RECORD_ORDER)).alias("r")
    reduced = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(best)
    return reduced.select(
        "order_id", "r.customer_id", "r.order_status", "r.ordered_at", "r.delivered_at",
        month_start("r.ordered_at").alias("month"))


def one_customer_row(customers: DataFrame) -> DataFrame:
    """One row per customer id: the smallest (city, etat), nulls last."""
    key = F.struct(F.col("city").isNull().alias("a"), F.col("city").alias("b"),
                   F.col("etat").isNull().alias("c"), F.col("etat").alias("d"),
                   F.col("city_etat").alias("e"))
    reduced = (customers.where(F.col("customer_id").isNotNull())
               .groupBy(F.col("customer_id").alias("c_customer_id")).agg(F.min(key).alias("k")))
    return reduced.select("c_customer_id", F.col("k.b").alias("city"),
                          F.col("k.d").alias("etat"), F.col("k.e").alias("city_etat"))


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Sum and count of payment rows per non-null order id."""
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy(F.col("order_id").alias("p_order_id"))
            .agg(sum_money(F.col("payment")).alias("paid"),
                 F.count(F.lit(1)).alias("n_payments")))


def with_location(orders: DataFrame, customers: DataFrame, counted: DataFrame) -> DataFrame:
    """Orders, one row per id, with city, etat and city_etat of their customer.

    Customers with a large share of the order records ``counted`` don't gather in one task.
    """
    located = one_customer_row(customers).withColumnRenamed("c_customer_id", "customer_id")
    return left_join_spread(orders, located, "customer_id", "order_id", frequent_values(counted, "customer_id"))


def order_facts(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with its customer location and what it paid."""
    latest = latest_orders(orders)
    paid = paid_per_order(payments)
    # Both sides are already hash-partitioned on the order id by their aggregations.
    with_paid = latest.join(paid, latest["order_id"] == paid["p_order_id"], "left")
    joined = with_location(with_paid, customers, orders)
    return joined.select(
        "order_id", "customer_id", "order_status", "ordered_at", "delivered_at", "month",
        "city", "etat", "city_etat", "paid",
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"))


def smallest_category(products: DataFrame) -> DataFrame:
    """One row per product id with its smallest category."""
    return (products.groupBy(F.col("product_id").alias("p_product_id"))
            .agg(F.min("category").alias("p_category")))


def item_facts(orders: DataFrame, items: DataFrame, products: DataFrame,
               customers: DataFrame | None = None) -> DataFrame:
    """Lines of known orders with their category and the order's purchase time and month.

    With ``customers``, lines also take the state (``etat``) of their order, which costs no join
    of its own with the lines.
    """
    latest, more = latest_orders(orders), []
    if customers is not None:
        latest, more = with_location(latest, customers, orders), ["etat"]
    known = latest.select(F.col("order_id").alias("o_order_id"), "ordered_at", "month", *more)
    lines = items.join(known, items["order_id"] == known["o_order_id"], "inner")
    cats = smallest_category(products)
    joined = left_join_spread(lines, cats.withColumnRenamed("p_product_id", "product_id"),
                              "product_id", "order_id", frequent_values(items, "product_id"))
    return joined.select(
        "order_id", "product_id",
        F.coalesce(F.col("p_category"), F.lit("unknown")).alias("category"),
        "price", "shipping_charges", "total_item_amount", "ordered_at", "month", *more)


# DuckDB statements of the facts over the raw tables, used as test oracles.
ORDER_FACTS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}),
     stg_customers AS ({STG_CUSTOMERS_SQL}),
     stg_payments AS ({STG_PAYMENTS_SQL}),
     ranked AS (
       SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           delivered_at DESC NULLS LAST, approved_at DESC NULLS LAST,
           order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
           ordered_at DESC NULLS LAST) AS rn
       FROM stg_orders WHERE order_id IS NOT NULL),
     latest AS (SELECT * FROM ranked WHERE rn = 1),
     cust AS (
       SELECT customer_id, city, etat, city_etat, row_number() OVER (PARTITION BY customer_id
           ORDER BY city ASC NULLS LAST, etat ASC NULLS LAST) AS rn
       FROM stg_customers WHERE customer_id IS NOT NULL),
     paid AS (
       SELECT order_id, CAST(SUM(payment) AS DECIMAL(38,2)) AS paid, COUNT(*) AS n_payments
       FROM stg_payments WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT l.order_id, l.customer_id, l.order_status, l.ordered_at, l.delivered_at,
       CAST(date_trunc('month', l.ordered_at) AS DATE) AS month,
       c.city, c.etat, c.city_etat, p.paid, COALESCE(p.n_payments, 0) AS n_payments
FROM latest l
LEFT JOIN cust c ON c.customer_id = l.customer_id AND c.rn = 1
LEFT JOIN paid p ON p.order_id = l.order_id"""

ITEM_FACTS_SQL = f"""
WITH of AS ({ORDER_FACTS_SQL}),
     stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
     stg_products AS ({STG_PRODUCTS_SQL}),
     cats AS (SELECT product_id, MIN(category) AS category FROM stg_products GROUP BY product_id)
SELECT i.order_id, i.product_id, COALESCE(c.category, 'unknown') AS category, i.price,
       i.shipping_charges, i.total_item_amount, o.ordered_at, o.month
FROM stg_order_items i
JOIN of o ON o.order_id = i.order_id
LEFT JOIN cats c ON c.product_id = i.product_id"""
