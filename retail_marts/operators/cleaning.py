"""Cleaning models: one output row per raw row, typed and renamed.

Nothing is filtered or deduplicated here; defaults replace nulls and amounts
become money. Each function is a narrow projection, so Catalyst fuses it into
the scan stage and prunes the raw columns nobody reads. ``more`` columns of the
raw rows can come along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.labels import location_label
from retail_marts.functions.money import to_money


def stg_orders(raw_orders: DataFrame, *more: Column) -> DataFrame:
    """Orders with a default status, renamed lifecycle times, and purchase year and month."""
    ordered_at = F.col("order_purchase_timestamp").cast("timestamp_ntz")
    return raw_orders.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.coalesce(F.col("order_status").cast("string"), F.lit("unknown")).alias("order_status"),
        ordered_at.alias("ordered_at"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("approved_at"),
        F.col("order_delivered_timestamp").cast("timestamp_ntz").alias("delivered_at"),
        F.year(ordered_at).cast("int").alias("annee_de_commande"),
        F.month(ordered_at).cast("int").alias("mois_de_commande"),
        *more,
    )


def stg_customers(raw_customers: DataFrame, *more: Column) -> DataFrame:
    """Customers with city and state renamed and the label '<city> - <state>'."""
    city = F.col("customer_city").cast("string")
    state = F.col("customer_state").cast("string")
    return raw_customers.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        city.alias("city"),
        state.alias("etat"),
        location_label(city, state).alias("city_etat"),
        *more,
    )


def stg_order_items(raw_order_items: DataFrame, *more: Column) -> DataFrame:
    """Item lines with money price, shipping and their total (rounded from the raw sum)."""
    price = F.coalesce(F.col("price"), F.lit(0.0))
    shipping = F.coalesce(F.col("shipping_charges"), F.lit(0.0))
    return raw_order_items.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("product_id").cast("string").alias("product_id"),
        to_money(price, "price").alias("price"),
        to_money(shipping, "shipping_charges").alias("shipping_charges"),
        to_money(price + shipping, "price + shipping_charges").alias("total_item_amount"),
        *more,
    )


def stg_payments(raw_payments: DataFrame, *more: Column) -> DataFrame:
    """Payments with the value as money (null as 0) and the type renamed."""
    return raw_payments.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("payment_type").cast("string").alias("typepaiement"),
        to_money(F.coalesce(F.col("payment_value"), F.lit(0.0)), "payment_value").alias("payment"),
        *more,
    )


def stg_products(raw_products: DataFrame, *more: Column) -> DataFrame:
    """Products with a default category; repeated ids stay."""
    return raw_products.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.coalesce(F.col("product_category_name").cast("string"), F.lit("unknown"))
        .alias("category"),
        *more,
    )


# DuckDB statements of the same models over the raw tables, used as test oracles.
MONEY_SQL = "CAST(CAST(round(({x}) * 100) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))"

STG_ORDERS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_id,
       CAST(customer_id AS VARCHAR) AS customer_id,
       COALESCE(CAST(order_status AS VARCHAR), 'unknown') AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS ordered_at,
       CAST(order_approved_at AS TIMESTAMP) AS approved_at,
       CAST(order_delivered_timestamp AS TIMESTAMP) AS delivered_at,
       CAST(EXTRACT(YEAR FROM order_purchase_timestamp) AS INTEGER) AS annee_de_commande,
       CAST(EXTRACT(MONTH FROM order_purchase_timestamp) AS INTEGER) AS mois_de_commande
FROM raw_orders"""

STG_CUSTOMERS_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(customer_city AS VARCHAR) AS city,
       CAST(customer_state AS VARCHAR) AS etat,
       COALESCE(customer_city, '') || ' - ' || COALESCE(customer_state, '') AS city_etat
FROM raw_customers"""

STG_ORDER_ITEMS_SQL = f"""
SELECT CAST(order_id AS VARCHAR) AS order_id,
       CAST(product_id AS VARCHAR) AS product_id,
       {MONEY_SQL.format(x="COALESCE(price, 0)")} AS price,
       {MONEY_SQL.format(x="COALESCE(shipping_charges, 0)")} AS shipping_charges,
       {MONEY_SQL.format(x="COALESCE(price, 0) + COALESCE(shipping_charges, 0)")} AS total_item_amount
FROM raw_order_items"""

STG_PAYMENTS_SQL = f"""
SELECT CAST(order_id AS VARCHAR) AS order_id,
       CAST(payment_type AS VARCHAR) AS typepaiement,
       {MONEY_SQL.format(x="COALESCE(payment_value, 0)")} AS payment
FROM raw_payments"""

STG_PRODUCTS_SQL = """
SELECT CAST(product_id AS VARCHAR) AS product_id,
       COALESCE(CAST(product_category_name AS VARCHAR), 'unknown') AS category
FROM raw_products"""

CLEANING_SQL = {
    "stg_orders": STG_ORDERS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_payments": STG_PAYMENTS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
}

