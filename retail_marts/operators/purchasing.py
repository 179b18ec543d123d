"""How customers buy: product performance, installments, time between orders, and unpaid amounts.

The facts they start from have one row per order or item line, so no figure is multiplied by a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators.cleaning import MONEY_SQL, STG_ORDER_ITEMS_SQL, STG_PAYMENTS_SQL, stg_payments
from retail_marts.operators.facts import ITEM_FACTS_SQL, ORDER_FACTS_SQL
from retail_marts.operators.kpis import ratio
from retail_marts.operators.ranking import with_global_position


def kpi_product_performance(item_facts: DataFrame) -> DataFrame:
    """Lines, orders, item total, share of all sales and rank of every product sold.

    Lines are summed per product and order first, so an order counts once and the lines of a
    much-sold product are spread over its orders. The rank runs over all products without a
    window in one task.
    """
    per_order = (item_facts.where(F.col("product_id").isNotNull()).groupBy("product_id", "category", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), sum_money(F.col("total_item_amount")).alias("amount")))
    products = per_order.groupBy("product_id", "category").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"),
        F.sum("amount").cast(SUM_OF_MONEY).alias("item_total"))
    ranked = with_global_position(products, [F.col("item_total").desc(), F.col("product_id").asc()], "rank")
    total = ranked.select(F.sum("item_total")).scalar()
    return ranked.select("rank", "product_id", "category", "lines", "orders", "item_total",
                         ratio(F.col("item_total"), total).alias("total_share"))


def kpi_installment_use(raw_payments: DataFrame) -> DataFrame:
    """Payments, orders, value and mean value per payment type and number of installments."""
    paid = stg_payments(raw_payments, F.col("payment_installments").cast("bigint").alias("installments"))
    group = ["typepaiement", "installments"]
    per_order = paid.groupBy(*group, "order_id").agg(F.count(F.lit(1)).alias("payments"),
                                                     sum_money(F.col("payment")).alias("value"))
    return (per_order.groupBy(*group)
            .agg(F.sum("payments").alias("payments"), F.count("order_id").alias("orders"),
                 F.sum("value").cast(SUM_OF_MONEY).alias("value"))
            .withColumn("mean_value", ratio(F.col("value"), F.col("payments"))))


def _order_days(order_facts: DataFrame) -> DataFrame:
    """(customer_id, day, orders) for each day on which a known customer ordered."""
    return (order_facts.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy("customer_id", F.to_date("ordered_at").alias("day")).agg(F.count(F.lit(1)).alias("orders")))


def kpi_order_intervals(order_facts: DataFrame) -> DataFrame:
    """Customers who reach their first, second and later order, and the days they waited for it.

    Waits count whole days, so orders are summed per customer and day first, and the window over one
    customer holds at most one row per calendar day. The numbers of the orders follow from those sums.
    """
    own = Window.partitionBy("customer_id").orderBy("day")
    upto = F.sum("orders").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = (_order_days(order_facts)
            .withColumn("waited", F.datediff("day", F.lag("day").over(own))).withColumn("last", upto)
            .withColumn("first", F.col("last") - F.col("orders") + 1))
    orders = (days.select("first", "waited", F.explode(F.sequence("first", "last")).alias("order_number"))
              .select("order_number", F.when(F.col("order_number") == F.col("first"), F.col("waited"))
                      .otherwise(0).alias("days")))
    return orders.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"))  # keeps one count per distinct number of days


def kpi_repeat_survival(order_facts: DataFrame) -> DataFrame:
    """Share of customers still waiting to order again so many days after their first order (Kaplan-Meier).

    Customers without a second order count as waiting until the last day of the data, so those who
    came recently don't look lost. The orders of a customer are reduced to days first: the window over
    one customer holds at most one row per calendar day, and those over all waits one per length.
    """
    own = Window.partitionBy("customer_id").orderBy("day")
    days = _order_days(order_facts)
    back = F.when(F.col("orders") > 1, F.col("day")).otherwise(F.lead("day").over(own))
    # The last day of the data belongs to some customer, whose last day is seen here.
    customers = (days.select("day", back.alias("back"), F.row_number().over(own).alias("nth"),
                             F.max("day").over(Window.partitionBy("customer_id")).alias("latest")).where("nth = 1"))
    waits = (customers.groupBy(F.datediff("back", "day").cast("bigint").alias("wait"),
                               F.when(F.col("back").isNull(), F.col("day")).alias("since"))
             .agg(F.count(F.lit(1)).alias("customers"), F.max("latest").alias("latest")))
    end = F.max("latest").over(Window.partitionBy())
    lengths = (waits.select(F.coalesce("wait", F.datediff(end, "since")).alias("days"), "wait", "customers")
               .groupBy("days").agg(F.sum("customers").alias("ended"), F.coalesce(
                   F.sum(F.when(F.col("wait").isNotNull(), F.col("customers"))), F.lit(0)).alias("returned")))
    at_risk = F.sum("ended").over(Window.orderBy(F.col("days").desc()))
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lengths.withColumn("at_risk", at_risk).withColumn("still_waiting", left).where("returned > 0")
            .select("days", "at_risk", "returned", "still_waiting"))


def reconcile_order_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments and item amounts disagree or are missing on one side.

    The three tables are stacked and summed per order id, so one shuffle of partial sums does the
    work of two outer joins. Rows without an order id form one group.
    """
    rows = [orders.select("order_id", F.lit(True).alias("known")),
            items.select("order_id", F.col("total_item_amount").alias("item_amount")),
            payments.select("order_id", F.col("payment").alias("paid_amount"))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    sums = stacked.groupBy("order_id").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("in_orders"),
        F.count("item_amount").alias("lines"), F.count("paid_amount").alias("payments"),
        sum_money(F.col("item_amount")).alias("item_total"), sum_money(F.col("paid_amount")).alias("paid"))
    zero = F.lit(0).cast(SUM_OF_MONEY)
    difference = (F.coalesce("paid", zero) - F.coalesce("item_total", zero)).cast(SUM_OF_MONEY)
    return (sums.withColumn("difference", difference)
            .where("NOT in_orders OR lines = 0 OR payments = 0 OR difference <> 0"))


# DuckDB statements of the same figures over the raw tables, used as test oracles.
KPI_PRODUCT_PERFORMANCE_SQL = f"""
WITH sold AS (
       SELECT product_id, ANY_VALUE(category) AS category, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
              CAST(SUM(total_item_amount) AS DECIMAL(38,2)) AS item_total
       FROM ({ITEM_FACTS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT row_number() OVER (ORDER BY item_total DESC, product_id) AS rank, product_id, category, lines, orders,
       item_total, CAST(item_total AS DOUBLE) / NULLIF(CAST(SUM(item_total) OVER () AS DOUBLE), 0) AS total_share
FROM sold"""

KPI_INSTALLMENT_USE_SQL = f"""
SELECT CAST(payment_type AS VARCHAR) AS typepaiement, CAST(payment_installments AS BIGINT) AS installments,
       COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM({MONEY_SQL.format(x="COALESCE(payment_value, 0)")}) AS DECIMAL(38,2)) AS value,
       CAST(SUM({MONEY_SQL.format(x="COALESCE(payment_value, 0)")}) AS DOUBLE) / COUNT(*) AS mean_value
FROM raw_payments GROUP BY 1, 2"""

KPI_ORDER_INTERVALS_SQL = f"""
WITH numbered AS (
       SELECT row_number() OVER own AS order_number,
              date_diff('day', CAST(lag(ordered_at) OVER own AS DATE), CAST(ordered_at AS DATE)) AS days
       FROM ({ORDER_FACTS_SQL}) WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
       WINDOW own AS (PARTITION BY customer_id ORDER BY ordered_at, order_id))
SELECT order_number, COUNT(*) AS customers, AVG(days) AS mean_days, CAST(MEDIAN(days) AS DOUBLE) AS median_days
FROM numbered GROUP BY order_number"""

KPI_REPEAT_SURVIVAL_SQL = f"""
WITH numbered AS (
       SELECT customer_id, CAST(ordered_at AS DATE) AS day,
              row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS nth
       FROM ({ORDER_FACTS_SQL}) WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
     pairs AS (SELECT MIN(day) FILTER (nth = 1) AS first_day, MIN(day) FILTER (nth = 2) AS back
               FROM numbered GROUP BY customer_id),
     waits AS (SELECT COALESCE(back, (SELECT MAX(day) FROM numbered)) - first_day AS days, back FROM pairs),
     finished AS (SELECT days, COUNT(*) AS returned FROM waits WHERE back IS NOT NULL GROUP BY days),
     counted AS (SELECT days, returned, (SELECT COUNT(*) FROM waits w WHERE w.days >= f.days) AS at_risk FROM finished f)
SELECT days, at_risk, returned, PRODUCT(1 - returned / at_risk) OVER (ORDER BY days) AS still_waiting FROM counted"""

RECONCILE_ORDER_PAYMENTS_SQL = f"""
WITH item_sums AS (SELECT order_id, COUNT(*) AS lines, SUM(total_item_amount) AS item_total
                   FROM ({STG_ORDER_ITEMS_SQL}) GROUP BY order_id),
     paid_sums AS (SELECT order_id, COUNT(*) AS payments, SUM(payment) AS paid
                   FROM ({STG_PAYMENTS_SQL}) GROUP BY order_id),
     ids AS (SELECT order_id, TRUE AS known FROM raw_orders UNION
             SELECT order_id, FALSE FROM item_sums UNION SELECT order_id, FALSE FROM paid_sums),
     orders AS (SELECT order_id, bool_or(known) AS in_orders FROM ids GROUP BY order_id)
SELECT o.order_id, in_orders, COALESCE(lines, 0) AS lines, COALESCE(payments, 0) AS payments,
       CAST(item_total AS DECIMAL(38,2)) AS item_total, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(COALESCE(paid, 0) - COALESCE(item_total, 0) AS DECIMAL(38,2)) AS difference
FROM orders o
LEFT JOIN item_sums i ON i.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN paid_sums p ON p.order_id IS NOT DISTINCT FROM o.order_id
WHERE NOT in_orders OR lines IS NULL OR payments IS NULL OR paid <> item_total"""
