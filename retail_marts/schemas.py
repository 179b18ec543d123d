"""Declared schemas of the raw tables and of every relation the jobs publish.

Raw tables are read with these schemas, never inferred. Output schemas are the
column names, order and types each relation guarantees; tests assert them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(38,2)": DecimalType(38, 2),
}


def columns(spec: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' using the types above."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RAW_TABLES = ("raw_orders", "raw_customers", "raw_order_items", "raw_payments", "raw_products")

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": columns(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_timestamp timestamp_ntz, order_estimated_delivery_date date"),
    "raw_customers": columns(
        "customer_id string, customer_zip_code_prefix bigint, customer_city string, "
        "customer_state string"),
    "raw_order_items": columns(
        "order_id string, product_id string, seller_id string, price double, "
        "shipping_charges double"),
    "raw_payments": columns(
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"),
    "raw_products": columns(
        "product_id string, product_category_name string, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"),
}

_SALES = (
    "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, "
    "annee_de_commande int, mois_de_commande int, city string, etat string, city_etat string, "
    "product_id string, category string, price decimal(10,2), shipping_charges decimal(10,2), "
    "total_item_amount decimal(10,2), payment decimal(10,2), typepaiement string")
_DELIVERY = (
    "order_id string, customer_id string, city string, etat string, ordered_at timestamp_ntz, "
    "delivered_at timestamp_ntz, delai_livraison bigint")
_RFM = ("customer_id string, recency bigint, frequency bigint, monetary decimal(38,2), "
        "r_score bigint, f_score bigint, m_score bigint")

OUTPUT_DDL: dict[str, str] = {
    "stg_orders": (
        "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, "
        "approved_at timestamp_ntz, delivered_at timestamp_ntz, annee_de_commande int, "
        "mois_de_commande int"),
    "stg_customers": "customer_id string, city string, etat string, city_etat string",
    "stg_order_items": (
        "order_id string, product_id string, price decimal(10,2), shipping_charges decimal(10,2), "
        "total_item_amount decimal(10,2)"),
    "stg_payments": "order_id string, typepaiement string, payment decimal(10,2)",
    "stg_products": "product_id string, category string",
    "int_sales": _SALES,
    "int_customers_orders": (
        "customer_id string, order_id string, ordered_at timestamp_ntz, etat string, etat_1 string, "
        "city string, city_etat string, payment decimal(10,2), typepaiement string"),
    "int_delivery": _DELIVERY,
    "mart_general": _SALES,
    "mart_ca": (
        "order_id string, ordered_at timestamp_ntz, annee_de_commande int, mois_de_commande int, "
        "total_item_amount decimal(10,2), payment decimal(10,2)"),
    "mart_10category_winners": (
        "order_id string, product_id string, category string, total_item_amount decimal(10,2)"),
    "mart_topcity": "order_id string, city string, etat string, city_etat string, payment decimal(10,2)",
    "mart_avgbasket": "etat string, city_etat string, payment decimal(10,2)",
    "mart_customer_metrics": (
        "customer_id string, order_id string, ordered_at timestamp_ntz, payment decimal(10,2)"),
    "mart_delivery_delay": _DELIVERY,
    "rfm_metrics": "customer_id string, recency bigint, frequency bigint, monetary decimal(38,2)",
    "rfm_scores": _RFM,
    "mart_customer_rfm": _RFM + ", segment string",
    "mart_daily_revenue": "jour date, ca decimal(38,2)",
    "mart_monthly_revenue": "annee int, mois int, ca decimal(38,2)",
    "mart_axe1": (
        "annee_de_commande timestamp_ntz, mois_de_commande timestamp_ntz, "
        "nombre_de_commandes bigint, ca_total decimal(38,2), panier_moyen double"),
    "order_facts": (
        "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz, "
        "delivered_at timestamp_ntz, month date, city string, etat string, city_etat string, "
        "paid decimal(38,2), n_payments bigint"),
    "item_facts": (
        "order_id string, product_id string, category string, price decimal(10,2), "
        "shipping_charges decimal(10,2), total_item_amount decimal(10,2), "
        "ordered_at timestamp_ntz, month date"),
    "kpi_overview": "revenue decimal(38,2), orders bigint, customers bigint, aov double",
    "kpi_monthly_sales": "month date, revenue decimal(38,2), orders bigint, aov double",
    "kpi_mom_growth": "month date, revenue decimal(38,2), prev_revenue decimal(38,2), growth double",
    "kpi_seasonality": (
        "month_of_year int, months_observed bigint, mean_revenue double, seasonality_index double"),
    "kpi_revenue_by_state": "etat string, revenue decimal(38,2), orders bigint, revenue_share double",
    "kpi_top_cities": "rank bigint, city_etat string, revenue decimal(38,2), orders bigint",
    "kpi_basket_by_city": (
        "etat string, city string, revenue decimal(38,2), orders bigint, paying_orders bigint, "
        "aov double"),
    "kpi_delivery_by_state": (
        "etat string, orders bigint, delivered bigint, mean_days double, median_days double, "
        "max_days bigint"),
    "kpi_underperforming_states": "etat string, revenue decimal(38,2), mean_days double",
    "kpi_top_categories": "rank bigint, category string, item_total decimal(38,2), lines bigint",
    "kpi_price_vs_demand": (
        "category string, band bigint, lines bigint, products bigint, item_total decimal(38,2)"),
    "kpi_category_trend": "category string, month date, lines bigint, item_total decimal(38,2)",
    "kpi_payment_mix": (
        "typepaiement string, payments bigint, value decimal(38,2), count_share double, "
        "value_share double"),
    "kpi_basket_by_payment_type": "typepaiement string, orders bigint, avg_amount double",
    "kpi_retention": (
        "cohort_month date, months_since int, active bigint, cohort_size bigint, retention double"),
    "kpi_rfm_by_order": _RFM + ", segment string",
    "kpi_delivery_lateness": (
        "etat string, delivered bigint, late bigint, late_share double, mean_days_late double"),
    "kpi_freight_share": (
        "etat string, category string, lines bigint, shipping decimal(38,2), "
        "item_total decimal(38,2), freight_share double"),
    "kpi_sales_cube": (
        "etat string, category string, month date, all_states boolean, all_categories boolean, "
        "all_months boolean, lines bigint, orders bigint, item_total decimal(38,2)"),
    "kpi_bought_together": (
        "product_a string, product_b string, orders bigint, orders_a bigint, orders_b bigint, lift double"),
    "kpi_product_performance": (
        "rank bigint, product_id string, category string, lines bigint, orders bigint, "
        "item_total decimal(38,2), total_share double"),
    "kpi_installment_use": (
        "typepaiement string, installments bigint, payments bigint, orders bigint, "
        "value decimal(38,2), mean_value double"),
    "kpi_order_intervals": (
        "order_number bigint, customers bigint, mean_days double, median_days double"),
    "kpi_repeat_survival": "days bigint, at_risk bigint, returned bigint, still_waiting double",
    "kpi_revenue_anomalies": "day date, revenue decimal(38,2), usual double, spread double, unusual boolean",
    "kpi_segment_moves": (
        "from_segment string, to_segment string, customers bigint, share double, revenue decimal(38,2)"),
    "predict_delivery_days": (
        "order_id string, expected_days double, low_days double, high_days double, actual_days bigint"),
    "customers_of_any_period": "first_month date, last_month date, customers double, returning double",
    "reconcile_order_payments": (
        "order_id string, in_orders boolean, lines bigint, payments bigint, "
        "item_total decimal(38,2), paid decimal(38,2), difference decimal(38,2)"),
    "kpi_segment_summary": (
        "segment string, customers bigint, customer_share double, monetary decimal(38,2), "
        "mean_recency double"),
    "quality_report": (
        "relation string, check string, column string, failures bigint, should_warn boolean, "
        "should_error boolean"),
    "validate_raw_amounts": "source string, order_id string, amount_name string, amount double",
    "approx_kpi_overview": "revenue decimal(38,2), orders double, customers double, aov double",
    "approx_delivery_by_state": (
        "etat string, orders bigint, delivered bigint, mean_days double, max_days bigint, "
        "median_days double, p90_days double"),
    "approx_rfm_scores": _RFM,
    "approx_top_products": "product_id string, category string, lines double",
}


def output_schema(name: str) -> StructType:
    """The declared output schema of a relation, as a StructType."""
    return columns(OUTPUT_DDL[name])
