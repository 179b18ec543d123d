"""Revenue rollups from orders inner-joined to payments or items.

Every matching pair counts, so repeated order rows or payment rows multiply,
and periods without a pair have no row. The joins are on ``order_id``; both
sides are pre-projected to the few columns the rollup needs, and the sums are
partial aggregates computed before the final shuffle on the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators.cleaning import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL, STG_PAYMENTS_SQL


def _paid_pairs(orders: DataFrame, payments: DataFrame, *order_cols: str) -> DataFrame:
    o = orders.select("order_id", *order_cols)
    p = payments.select(F.col("order_id").alias("p_order_id"), "payment")
    return o.join(p, o["order_id"] == p["p_order_id"], "inner")


def mart_daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment sum per purchase date."""
    pairs = _paid_pairs(orders, payments, "ordered_at")
    return (pairs.groupBy(F.to_date("ordered_at").alias("jour"))
            .agg(sum_money(F.col("payment")).alias("ca")))


def mart_monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment sum per purchase year and month."""
    pairs = _paid_pairs(orders, payments, "annee_de_commande", "mois_de_commande")
    return (pairs.groupBy(F.col("annee_de_commande").alias("annee"),
                          F.col("mois_de_commande").alias("mois"))
            .agg(sum_money(F.col("payment")).alias("ca")))


def mart_axe1(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: distinct orders, item total and mean amount per item line, sorted by month.

    The year and month columns are the purchase time truncated to the first
    instant of its year and of its month (zone-less timestamps).
    """
    o = orders.select("order_id", "ordered_at")
    i = items.select(F.col("order_id").alias("i_order_id"), "total_item_amount")
    pairs = o.join(i, o["order_id"] == i["i_order_id"], "inner")
    year_start = F.make_timestamp_ntz(F.year("ordered_at"), F.lit(1), F.lit(1),
                                      F.lit(0), F.lit(0), F.lit(0))
    month_start = F.make_timestamp_ntz(F.year("ordered_at"), F.month("ordered_at"), F.lit(1),
                                       F.lit(0), F.lit(0), F.lit(0))
    total = F.sum("total_item_amount")
    return (pairs.groupBy(year_start.alias("annee_de_commande"),
                          month_start.alias("mois_de_commande"))
            .agg(F.count_distinct("order_id").alias("nombre_de_commandes"),
                 total.cast(SUM_OF_MONEY).alias("ca_total"),
                 (total.cast("double") / F.count(F.lit(1)).cast("double")).alias("panier_moyen"))
            .orderBy(F.col("annee_de_commande").asc_nulls_last(),
                     F.col("mois_de_commande").asc_nulls_last()))


# DuckDB statements of the rollups over the raw tables, used as test oracles.
MART_DAILY_REVENUE_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_payments AS ({STG_PAYMENTS_SQL})
SELECT CAST(o.ordered_at AS DATE) AS jour, CAST(SUM(p.payment) AS DECIMAL(38,2)) AS ca
FROM stg_orders o JOIN stg_payments p ON o.order_id = p.order_id
GROUP BY 1"""

MART_MONTHLY_REVENUE_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_payments AS ({STG_PAYMENTS_SQL})
SELECT o.annee_de_commande AS annee, o.mois_de_commande AS mois,
       CAST(SUM(p.payment) AS DECIMAL(38,2)) AS ca
FROM stg_orders o JOIN stg_payments p ON o.order_id = p.order_id
GROUP BY 1, 2"""

MART_AXE1_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_order_items AS ({STG_ORDER_ITEMS_SQL})
SELECT CAST(date_trunc('year', o.ordered_at) AS TIMESTAMP) AS annee_de_commande,
       CAST(date_trunc('month', o.ordered_at) AS TIMESTAMP) AS mois_de_commande,
       COUNT(DISTINCT o.order_id) AS nombre_de_commandes,
       CAST(SUM(i.total_item_amount) AS DECIMAL(38,2)) AS ca_total,
       CAST(SUM(i.total_item_amount) AS DOUBLE) / COUNT(*) AS panier_moyen
FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
