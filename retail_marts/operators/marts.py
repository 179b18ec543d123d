"""Reporting marts: narrow copies of the joined tables, as the dashboards read them.

Despite some of their names these marts do not aggregate, rank or limit; they
keep every fanned-out sales row (``mart_avgbasket`` only removes repeated
triples). Sums over them overstate revenue; the KPI tables give exact figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from retail_marts.operators.sales import (
    INT_CUSTOMERS_ORDERS_SQL,
    INT_DELIVERY_SQL,
    INT_SALES_SQL,
    SALES_COLUMNS,
)

MART_NAMES = (
    "mart_general", "mart_ca", "mart_10category_winners", "mart_topcity",
    "mart_avgbasket", "mart_customer_metrics", "mart_delivery_delay", "mart_customer_rfm",
)


def mart_general(sales: DataFrame) -> DataFrame:
    """All sixteen sales columns, one row per sales row."""
    return sales.select(*SALES_COLUMNS)


def mart_ca(sales: DataFrame) -> DataFrame:
    """Revenue rows with their time columns; nothing is summed."""
    return sales.select("order_id", "ordered_at", "annee_de_commande", "mois_de_commande",
                        "total_item_amount", "payment")


def mart_10category_winners(sales: DataFrame) -> DataFrame:
    """Category and item amount per sales row; no ranking."""
    return sales.select("order_id", "product_id", "category", "total_item_amount")


def mart_topcity(customers_orders: DataFrame) -> DataFrame:
    """Location and payment per customer-order row; ``etat`` is the state code."""
    return customers_orders.select("order_id", "city", "etat", "city_etat", "payment")


def mart_avgbasket(customers_orders: DataFrame) -> DataFrame:
    """Distinct (state code, city label, payment) triples; nulls compare equal."""
    return customers_orders.select("etat", "city_etat", "payment").distinct()


def mart_customer_metrics(customers_orders: DataFrame) -> DataFrame:
    """Customer, order, time and payment per customer-order row."""
    return customers_orders.select("customer_id", "order_id", "ordered_at", "payment")


def mart_delivery_delay(delivery: DataFrame) -> DataFrame:
    """All seven delivery columns: lead time in days per order."""
    return delivery.select("order_id", "customer_id", "city", "etat", "ordered_at",
                           "delivered_at", "delai_livraison")


# DuckDB statements of the marts over the raw tables, used as test oracles.
MART_GENERAL_SQL = f"SELECT * FROM ({INT_SALES_SQL})"
MART_CA_SQL = (f"SELECT order_id, ordered_at, annee_de_commande, mois_de_commande, "
               f"total_item_amount, payment FROM ({INT_SALES_SQL})")
MART_10CATEGORY_WINNERS_SQL = (
    f"SELECT order_id, product_id, category, total_item_amount FROM ({INT_SALES_SQL})")
MART_TOPCITY_SQL = (
    f"SELECT order_id, city, etat, city_etat, payment FROM ({INT_CUSTOMERS_ORDERS_SQL})")
MART_AVGBASKET_SQL = (
    f"SELECT etat, city_etat, payment FROM ({INT_CUSTOMERS_ORDERS_SQL}) GROUP BY 1, 2, 3")
MART_CUSTOMER_METRICS_SQL = (
    f"SELECT customer_id, order_id, ordered_at, payment FROM ({INT_CUSTOMERS_ORDERS_SQL})")
MART_DELIVERY_DELAY_SQL = f"SELECT * FROM ({INT_DELIVERY_SQL})"
