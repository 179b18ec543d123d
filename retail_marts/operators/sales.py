"""Joined business tables: the wide sales table, its customer view, and deliveries.

Join plan for ``int_sales``. The wide sales table joins orders to items,
payments, customers and products, all as left joins whose conditions only use
the order side (or, for products, the item side). Such joins commute, so the
plan is arranged to keep the fanned-out rows out of every shuffle:

* orders pick up their customer rows first (shuffle on customer_id, before any
  fan-out);
* items pick up their product rows before meeting the orders (shuffle on
  product_id over item lines, not over items x payments);
* the two ``order_id`` joins then share one hash partitioning, and the n x m
  fan-out is produced inside that last stage and written from there.

Adaptive execution broadcasts the customer or product side when its measured
size is small and otherwise keeps a sort-merge join, splitting the partitions
of hot keys (one product can sit on a tenth of all lines). No side is forced
to broadcast, because both dimension tables grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.labels import STATE_NAMES, state_name
from retail_marts.operators.cleaning import (
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
    STG_PRODUCTS_SQL,
)

SALES_COLUMNS = (
    "order_id", "customer_id", "order_status", "ordered_at", "annee_de_commande",
    "mois_de_commande", "city", "etat", "city_etat", "product_id", "category", "price",
    "shipping_charges", "total_item_amount", "payment", "typepaiement",
)


def int_sales(orders: DataFrame, items: DataFrame, payments: DataFrame,
              customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order with all its items and, independently, all its payments (bag semantics).

    An order with m payments, c customer rows and items i with k_i product rows
    yields max(1,m)·max(1,c)·Σ max(1,k_i) rows. Unmatched sides are null.
    """
    o = orders.select("order_id", "customer_id", "order_status", "ordered_at",
                      "annee_de_commande", "mois_de_commande")
    c = customers.select(F.col("customer_id").alias("c_customer_id"), "city", "etat", "city_etat")
    order_side = o.join(c, o["customer_id"] == c["c_customer_id"], "left").drop("c_customer_id")

    i = items.select(F.col("order_id").alias("i_order_id"), "product_id", "price",
                     "shipping_charges", "total_item_amount")
    p = products.select(F.col("product_id").alias("p_product_id"), "category")
    item_side = i.join(p, i["product_id"] == p["p_product_id"], "left").drop("p_product_id")

    pay = payments.select(F.col("order_id").alias("pay_order_id"), "payment", "typepaiement")

    joined = (order_side
              .join(item_side, order_side["order_id"] == item_side["i_order_id"], "left")
              .join(pay, order_side["order_id"] == pay["pay_order_id"], "left"))
    return joined.select(*SALES_COLUMNS)


def int_customers_orders(sales: DataFrame) -> DataFrame:
    """Customer view of the sales rows: state code kept in ``etat``, full name in ``etat_1``."""
    return sales.select(
        "customer_id", "order_id", "ordered_at", "etat",
        state_name(F.col("etat")).alias("etat_1"),
        "city", "city_etat", "payment", "typepaiement",
    )


def int_delivery(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer location and calendar days from purchase to delivery.

    The customer columns, including ``customer_id``, come from the customer
    side, so they are null when the order's customer is unknown.
    """
    o = orders.select(F.col("order_id"), F.col("customer_id").alias("o_customer_id"),
                      "ordered_at", "delivered_at")
    c = customers.select("customer_id", "city", "etat")
    joined = o.join(c, o["o_customer_id"] == c["customer_id"], "left")
    return joined.select(
        "order_id", "customer_id", "city", "etat", "ordered_at", "delivered_at",
        F.datediff(F.to_date("delivered_at"), F.to_date("ordered_at")).cast("bigint")
        .alias("delai_livraison"),
    )


# DuckDB statements of the same relations over the raw tables, used as test oracles.
INT_SALES_SQL = f"""
WITH lines AS (
       SELECT items.*, products.category
       FROM ({STG_ORDER_ITEMS_SQL}) AS items LEFT JOIN ({STG_PRODUCTS_SQL}) AS products USING (product_id)),
     placed AS (
       SELECT buyers.* EXCLUDE (customer_id), purchases.*
       FROM ({STG_ORDERS_SQL}) AS purchases LEFT JOIN ({STG_CUSTOMERS_SQL}) AS buyers USING (customer_id))
SELECT placed.order_id, customer_id, order_status, ordered_at, annee_de_commande, mois_de_commande,
       city, etat, city_etat, product_id, category, price, shipping_charges, total_item_amount,
       payment, typepaiement
FROM placed
LEFT JOIN ({STG_PAYMENTS_SQL}) AS paid ON paid.order_id = placed.order_id
LEFT JOIN lines ON lines.order_id = placed.order_id"""

_STATE_CASE = "\n".join(f"        WHEN etat = '{code}' THEN '{name}'" for code, name in STATE_NAMES.items())

INT_CUSTOMERS_ORDERS_SQL = f"""
WITH int_sales AS ({INT_SALES_SQL})
SELECT customer_id, order_id, ordered_at, etat,
       CASE
{_STATE_CASE}
        ELSE etat
       END AS etat_1,
       city, city_etat, payment, typepaiement
FROM int_sales"""

INT_DELIVERY_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}),
     stg_customers AS ({STG_CUSTOMERS_SQL})
SELECT o.order_id, c.customer_id, c.city, c.etat, o.ordered_at, o.delivered_at,
       CAST(date_diff('day', CAST(o.ordered_at AS DATE), CAST(o.delivered_at AS DATE)) AS BIGINT)
         AS delai_livraison
FROM stg_orders o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id"""
