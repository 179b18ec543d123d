"""Dashboard KPIs over ``order_facts``, ``item_facts``, payments and deliveries.

Sums stay decimal(38,2); every ratio is one double division of exact sums and
is null when its divisor is 0. Shares divide by a total computed as a scalar
subquery, so no single-partition window or cross join runs over the groups.
Ranked lists use ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-n followed by a merge of at most n rows per partition, never a full sort.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators.cleaning import STG_CUSTOMERS_SQL, STG_PAYMENTS_SQL
from retail_marts.operators.facts import ITEM_FACTS_SQL, ORDER_FACTS_SQL, with_location
from retail_marts.operators.ranking import with_ntile
from retail_marts.operators.rfm import (
    SCORE_BUCKETS,
    SEGMENT_SQL,
    as_of_column,
    date_sql,
    score_orders,
    segment,
)
from retail_marts.operators.sales import INT_DELIVERY_SQL
from retail_marts.session import checkpoint_dir


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def _revenue() -> Column:
    return F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_OF_MONEY)


def _order_measures() -> list[Column]:
    revenue = _revenue()
    return [revenue.alias("revenue"), F.count(F.lit(1)).alias("orders"),
            ratio(revenue, F.count("paid")).alias("aov")]


def kpi_overview(order_facts: DataFrame) -> DataFrame:
    """Revenue, orders, distinct customers and average order value over all orders."""
    revenue = _revenue()
    return order_facts.agg(
        revenue.alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        ratio(revenue, F.count("paid")).alias("aov"))


def kpi_monthly_sales(order_facts: DataFrame) -> DataFrame:
    """Revenue, order volume and average order value per purchase month."""
    return (order_facts.where(F.col("month").isNotNull())
            .groupBy("month").agg(*_order_measures()))


def kpi_mom_growth(monthly_sales: DataFrame) -> DataFrame:
    """Revenue change against the calendar month just before; gaps are not bridged."""
    cur = monthly_sales.select("month", "revenue")
    prev = monthly_sales.select(F.add_months("month", 1).alias("p_month"),
                                F.col("revenue").alias("prev_revenue"))
    joined = cur.join(prev, cur["month"] == prev["p_month"], "left")
    return joined.select(
        "month", "revenue", "prev_revenue",
        ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"))


def kpi_seasonality(monthly_sales: DataFrame) -> DataFrame:
    """Mean revenue per month of the year over the mean of all observed months."""
    overall = monthly_sales.select(ratio(F.sum("revenue"), F.count(F.lit(1)))).scalar()
    per_month = (monthly_sales.groupBy(F.month("month").cast("int").alias("month_of_year"))
                 .agg(F.count(F.lit(1)).alias("months_observed"),
                      ratio(F.sum("revenue"), F.count(F.lit(1))).alias("mean_revenue")))
    return per_month.select("month_of_year", "months_observed", "mean_revenue",
                            ratio(F.col("mean_revenue"), overall).alias("seasonality_index"))


def kpi_revenue_by_state(order_facts: DataFrame) -> DataFrame:
    """Revenue, orders and revenue share per customer state (null is one group)."""
    revenue = _revenue()
    grouped = order_facts.groupBy("etat").agg(revenue.alias("revenue"),
                                              F.count(F.lit(1)).alias("orders"))
    total = grouped.select(F.sum("revenue")).scalar()
    return grouped.select("etat", "revenue", "orders",
                          ratio(F.col("revenue"), total).alias("revenue_share"))


def _top(grouped: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    top = grouped.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), *columns)


def kpi_top_cities(order_facts: DataFrame, n: int = 10) -> DataFrame:
    """The n city labels with the highest revenue (ties by label, null last)."""
    grouped = order_facts.groupBy("city_etat").agg(_revenue().alias("revenue"),
                                                   F.count(F.lit(1)).alias("orders"))
    order = [F.col("revenue").desc(), F.col("city_etat").asc_nulls_last()]
    return _top(grouped, order, n, ["city_etat", "revenue", "orders"])


def kpi_basket_by_city(order_facts: DataFrame) -> DataFrame:
    """Average order value per (state, city)."""
    revenue = _revenue()
    paying = F.count("paid")
    return order_facts.groupBy("etat", "city").agg(
        revenue.alias("revenue"), F.count(F.lit(1)).alias("orders"),
        paying.alias("paying_orders"), ratio(revenue, paying).alias("aov"))


def kpi_delivery_by_state(delivery: DataFrame) -> DataFrame:
    """Orders, delivered orders and mean, median and maximum days to deliver per state.

    The exact median keeps a count per distinct delay value and merges those
    counts map-side, so its memory follows the number of distinct day counts,
    not the number of orders.
    """
    days = F.col("delai_livraison")
    return delivery.groupBy("etat").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(days).alias("delivered"),
        F.avg(days).cast("double").alias("mean_days"),
        F.median(days).cast("double").alias("median_days"),
        F.max(days).cast("bigint").alias("max_days"))


def kpi_underperforming_states(revenue_by_state: DataFrame, delivery: DataFrame) -> DataFrame:
    """States with revenue below the mean state's and deliveries slower than average.

    The average over all deliveries comes from the sums per state, so they are read once.
    """
    states = revenue_by_state.where(F.col("etat").isNotNull())
    mean_state_revenue = states.select(ratio(F.sum("revenue"), F.count(F.lit(1)))).scalar()
    days = F.col("delai_livraison")
    speed = delivery.groupBy(F.col("etat").alias("d_etat")).agg(F.sum(days).alias("days"), F.count(days).alias("n"))
    mean_days = speed.select(ratio(F.sum("days"), F.sum("n"))).scalar()
    return (states.join(speed, states["etat"] == speed["d_etat"], "inner")
            .withColumn("mean_days", ratio(F.col("days"), F.col("n")))
            .where((F.col("revenue").cast("double") < mean_state_revenue) & (F.col("mean_days") > mean_days))
            .select("etat", "revenue", "mean_days"))


def kpi_top_categories(item_facts: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest item total (ties by category)."""
    grouped = item_facts.groupBy("category").agg(
        sum_money(F.col("total_item_amount")).alias("item_total"),
        F.count(F.lit(1)).alias("lines"))
    order = [F.col("item_total").desc(), F.col("category").asc_nulls_last()]
    return _top(grouped, order, n, ["category", "item_total", "lines"])


def kpi_price_vs_demand(item_facts: DataFrame, band_width: float = 50) -> DataFrame:
    """Item lines, distinct products and item total per category and price band."""
    band = F.floor(F.col("price") / F.lit(Decimal(str(band_width)))).cast("bigint")
    return item_facts.groupBy("category", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        sum_money(F.col("total_item_amount")).alias("item_total"))


def kpi_category_trend(item_facts: DataFrame) -> DataFrame:
    """Item lines and item total per category and purchase month."""
    return (item_facts.where(F.col("month").isNotNull())
            .groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_money(F.col("total_item_amount")).alias("item_total")))


def kpi_payment_mix(payments: DataFrame) -> DataFrame:
    """Count, value and both shares per payment type (null is one group)."""
    grouped = payments.groupBy("typepaiement").agg(
        F.count(F.lit(1)).alias("payments"), sum_money(F.col("payment")).alias("value"))
    total_rows = grouped.select(F.sum("payments")).scalar()
    total_value = grouped.select(F.sum("value")).scalar()
    return grouped.select("typepaiement", "payments", "value",
                          ratio(F.col("payments"), total_rows).alias("count_share"),
                          ratio(F.col("value"), total_value).alias("value_share"))


def kpi_basket_by_payment_type(payments: DataFrame) -> DataFrame:
    """Mean amount an order pays with each payment type."""
    per_order = (payments.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "typepaiement")
                 .agg(F.sum("payment").alias("amount")))
    return per_order.groupBy("typepaiement").agg(
        F.count(F.lit(1)).alias("orders"),
        ratio(F.sum("amount"), F.count(F.lit(1))).alias("avg_amount"))


def kpi_retention(order_facts: DataFrame) -> DataFrame:
    """Active customers and cohort share per first-order month and months since.

    Orders are first reduced to distinct (customer, month) pairs, so the
    per-customer window that finds the first month holds at most one row per
    calendar month, however many orders one customer places.
    """
    pairs = (order_facts.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
             .select("customer_id", "month").distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = pairs.select("customer_id", "month", first.alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = tagged.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    # One row per (cohort, month since): at most a few hundred rows per cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_month"))
    sized = active.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_since", "active", "cohort_size",
                        ratio(F.col("active"), F.col("cohort_size")).alias("retention"))


def kpi_rfm_by_order(order_facts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """RFM per customer counting orders once, with score 5 for the best customers."""
    metrics = (order_facts.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.max("ordered_at").alias("last_order"),
                    F.count(F.lit(1)).alias("frequency"),
                    F.coalesce(F.sum("paid"), F.lit(0)).cast(SUM_OF_MONEY).alias("monetary"))
               .select("customer_id",
                       F.datediff(as_of_column(as_of), F.to_date("last_order")).cast("bigint")
                       .alias("recency"),
                       "frequency", "monetary"))
    checkpoint_dir(order_facts.sparkSession)
    return with_segment(metrics.checkpoint(eager=True))


def with_segment(metrics: DataFrame) -> DataFrame:
    """Scores and segment of each customer from recency, frequency and monetary value, 5 being best.

    ``metrics`` is read several times, so it should be checkpointed or stored.
    """
    scored = metrics
    for name, order in score_orders().items():
        scored = with_ntile(scored, order, SCORE_BUCKETS, f"{name}_bucket")
        scored = scored.withColumn(name, (F.lit(SCORE_BUCKETS + 1) - F.col(f"{name}_bucket"))
                                   .cast("bigint")).drop(f"{name}_bucket")
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))


def kpi_delivery_lateness(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deliveries against the promised date per customer state.

    One record per order id (the same choice as ``order_facts``, with the
    promised date carried along); its state comes from the customer row with
    the smallest (city, etat). Per state: delivered orders, those delivered
    after the promised date, their share, and their mean days late.
    """
    record = F.struct(
        F.col("order_delivered_timestamp").alias("delivered_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.coalesce(F.col("order_status"), F.lit("unknown")).alias("order_status"),
        F.col("customer_id").alias("customer_id"),
        F.col("order_purchase_timestamp").alias("ordered_at"),
        F.col("order_estimated_delivery_date").alias("promised"))
    latest = (raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max(record).alias("r"))
              .select("order_id", "r.customer_id", "r.delivered_at", "r.promised"))
    located = with_location(latest, customers, raw_orders)
    days_late = F.datediff(F.to_date("delivered_at"), F.col("promised"))
    late = F.col("delivered_at").isNotNull() & (days_late > 0)
    delivered = F.count("delivered_at")
    n_late = F.count_if(late)
    return located.groupBy("etat").agg(
        delivered.alias("delivered"),
        n_late.alias("late"),
        ratio(n_late, delivered).alias("late_share"),
        F.avg(F.when(late, days_late)).cast("double").alias("mean_days_late"))


def kpi_freight_share(located_items: DataFrame) -> DataFrame:
    """Shipping charges against the item total per customer state and product category.

    ``located_items`` are item facts with the state of their order.
    """
    shipping = F.sum("shipping_charges")
    total = F.sum("total_item_amount")
    return located_items.groupBy("etat", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        shipping.cast(SUM_OF_MONEY).alias("shipping"),
        total.cast(SUM_OF_MONEY).alias("item_total"),
        ratio(shipping, total).alias("freight_share"))


def kpi_sales_cube(located_items: DataFrame) -> DataFrame:
    """Sales for every combination of state, category and month, with all subtotals.

    ``located_items`` are item facts with the state of their order. Lines are summed per order and
    category first. There one row of each order is marked, so that totals over all categories can
    count orders by a plain sum, and no distinct count runs for each of the eight groupings.
    """
    amount = sum_money(F.col("total_item_amount"))
    sold = (located_items.groupBy("order_id", "etat", "month", "category")
            .agg(F.count(F.lit(1)).alias("lines"), amount.alias("amount")))
    own = Window.partitionBy("order_id").orderBy("category")  # at most one row per category
    marked = sold.withColumn("is_first", (F.row_number().over(own) == 1).cast("bigint"))
    all_categories = F.grouping("category") == 1
    return marked.cube("etat", "category", "month").agg(
        (F.grouping("etat") == 1).alias("all_states"), all_categories.alias("all_categories"),
        (F.grouping("month") == 1).alias("all_months"), F.sum("lines").alias("lines"),
        F.when(all_categories, F.sum("is_first")).otherwise(F.count(F.lit(1))).alias("orders"),
        sum_money(F.col("amount")).alias("item_total"))


def kpi_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, customer share, monetary total and mean recency per segment."""
    grouped = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_money(F.col("monetary")).alias("monetary"),
        ratio(F.sum("recency"), F.count("recency")).alias("mean_recency"))
    total = grouped.select(F.sum("customers")).scalar()
    return grouped.select("segment", "customers",
                          ratio(F.col("customers"), total).alias("customer_share"),
                          "monetary", "mean_recency")


# DuckDB statements of the KPIs over the raw tables, used as test oracles.
def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


_REV = "CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2))"

KPI_OVERVIEW_SQL = f"""
SELECT {_REV} AS revenue, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       {_ratio_sql(_REV, "COUNT(paid)")} AS aov
FROM ({ORDER_FACTS_SQL})"""

KPI_MONTHLY_SALES_SQL = f"""
SELECT month, {_REV} AS revenue, COUNT(*) AS orders, {_ratio_sql(_REV, "COUNT(paid)")} AS aov
FROM ({ORDER_FACTS_SQL}) WHERE month IS NOT NULL GROUP BY month"""

KPI_MOM_GROWTH_SQL = f"""
WITH m AS ({KPI_MONTHLY_SALES_SQL})
SELECT c.month, c.revenue, p.revenue AS prev_revenue,
       {_ratio_sql("c.revenue - p.revenue", "p.revenue")} AS growth
FROM m c LEFT JOIN m p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)"""

KPI_SEASONALITY_SQL = f"""
WITH m AS ({KPI_MONTHLY_SALES_SQL}),
     overall AS (SELECT {_ratio_sql("SUM(revenue)", "COUNT(*)")} AS mean_all FROM m)
SELECT CAST(month(g.month) AS INTEGER) AS month_of_year, COUNT(*) AS months_observed,
       {_ratio_sql("SUM(g.revenue)", "COUNT(*)")} AS mean_revenue,
       {_ratio_sql(_ratio_sql("SUM(g.revenue)", "COUNT(*)"), "ANY_VALUE(o.mean_all)")}
         AS seasonality_index
FROM m g, overall o GROUP BY 1"""

KPI_REVENUE_BY_STATE_SQL = f"""
WITH g AS (SELECT etat, {_REV} AS revenue, COUNT(*) AS orders
           FROM ({ORDER_FACTS_SQL}) GROUP BY etat)
SELECT etat, revenue, orders,
       {_ratio_sql("revenue", "(SELECT SUM(revenue) FROM g)")} AS revenue_share
FROM g"""

KPI_TOP_CITIES_SQL = f"""
WITH g AS (SELECT city_etat, {_REV} AS revenue, COUNT(*) AS orders
           FROM ({ORDER_FACTS_SQL}) GROUP BY city_etat),
     r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city_etat ASC NULLS LAST)
                  AS BIGINT) AS rank, city_etat, revenue, orders FROM g)
SELECT * FROM r WHERE rank <= 10"""

KPI_BASKET_BY_CITY_SQL = f"""
SELECT etat, city, {_REV} AS revenue, COUNT(*) AS orders, COUNT(paid) AS paying_orders,
       {_ratio_sql(_REV, "COUNT(paid)")} AS aov
FROM ({ORDER_FACTS_SQL}) GROUP BY etat, city"""

KPI_DELIVERY_BY_STATE_SQL = f"""
SELECT etat, COUNT(*) AS orders, COUNT(delai_livraison) AS delivered,
       AVG(delai_livraison) AS mean_days, CAST(MEDIAN(delai_livraison) AS DOUBLE) AS median_days,
       MAX(delai_livraison) AS max_days
FROM ({INT_DELIVERY_SQL}) GROUP BY etat"""

KPI_UNDERPERFORMING_STATES_SQL = f"""
WITH r AS ({KPI_REVENUE_BY_STATE_SQL}), d AS ({KPI_DELIVERY_BY_STATE_SQL}),
     mr AS (SELECT CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS v FROM r WHERE etat IS NOT NULL),
     md AS (SELECT AVG(delai_livraison) AS v FROM ({INT_DELIVERY_SQL}))
SELECT r.etat, r.revenue, d.mean_days
FROM r JOIN d ON r.etat = d.etat
WHERE CAST(r.revenue AS DOUBLE) < (SELECT v FROM mr) AND d.mean_days > (SELECT v FROM md)"""

KPI_SALES_CUBE_SQL = f"""
SELECT i.etat, i.category, i.month, GROUPING(i.etat) = 1 AS all_states, GROUPING(i.category) = 1 AS all_categories,
       GROUPING(i.month) = 1 AS all_months, COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS orders,
       CAST(SUM(i.total_item_amount) AS DECIMAL(38,2)) AS item_total
FROM (SELECT f.*, o.etat FROM ({ITEM_FACTS_SQL}) f JOIN ({ORDER_FACTS_SQL}) o ON o.order_id = f.order_id) i
GROUP BY CUBE (i.etat, i.category, i.month)"""

KPI_TOP_CATEGORIES_SQL = f"""
WITH g AS (SELECT category, CAST(SUM(total_item_amount) AS DECIMAL(38,2)) AS item_total,
                  COUNT(*) AS lines
           FROM ({ITEM_FACTS_SQL}) GROUP BY category),
     r AS (SELECT CAST(row_number() OVER (ORDER BY item_total DESC, category ASC) AS BIGINT)
                  AS rank, category, item_total, lines FROM g)
SELECT * FROM r WHERE rank <= 10"""

KPI_PRICE_VS_DEMAND_SQL = f"""
SELECT category, CAST(floor(price / 50) AS BIGINT) AS band, COUNT(*) AS lines,
       COUNT(DISTINCT product_id) AS products,
       CAST(SUM(total_item_amount) AS DECIMAL(38,2)) AS item_total
FROM ({ITEM_FACTS_SQL}) GROUP BY 1, 2"""

KPI_CATEGORY_TREND_SQL = f"""
SELECT category, month, COUNT(*) AS lines,
       CAST(SUM(total_item_amount) AS DECIMAL(38,2)) AS item_total
FROM ({ITEM_FACTS_SQL}) WHERE month IS NOT NULL GROUP BY 1, 2"""

KPI_PAYMENT_MIX_SQL = f"""
WITH g AS (SELECT typepaiement, COUNT(*) AS payments,
                  CAST(SUM(payment) AS DECIMAL(38,2)) AS value
           FROM ({STG_PAYMENTS_SQL}) GROUP BY typepaiement)
SELECT typepaiement, payments, value,
       {_ratio_sql("payments", "(SELECT SUM(payments) FROM g)")} AS count_share,
       {_ratio_sql("value", "(SELECT SUM(value) FROM g)")} AS value_share
FROM g"""

KPI_BASKET_BY_PAYMENT_TYPE_SQL = f"""
WITH po AS (SELECT order_id, typepaiement, SUM(payment) AS amount
            FROM ({STG_PAYMENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY 1, 2)
SELECT typepaiement, COUNT(*) AS orders, {_ratio_sql("SUM(amount)", "COUNT(*)")} AS avg_amount
FROM po GROUP BY typepaiement"""

KPI_RETENTION_SQL = f"""
WITH pairs AS (SELECT DISTINCT customer_id, month FROM ({ORDER_FACTS_SQL})
               WHERE customer_id IS NOT NULL AND month IS NOT NULL),
     t AS (SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month
           FROM pairs),
     a AS (SELECT cohort_month,
                  CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
                  COUNT(*) AS active
           FROM t GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.active, s.active AS cohort_size,
       {_ratio_sql("a.active", "s.active")} AS retention
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since = 0"""


def kpi_rfm_by_order_sql(as_of: dt.date | str | None = None, orders: str = ORDER_FACTS_SQL) -> str:
    """DuckDB statement of ``kpi_rfm_by_order`` over ``orders``, used as a test oracle."""
    return f"""
WITH m AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(MAX(ordered_at) AS DATE), {date_sql(as_of)}) AS BIGINT) AS recency,
         COUNT(*) AS frequency, {_REV} AS monetary
  FROM ({orders}) WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (
  SELECT *,
    CAST(6 - NTILE(5) OVER (ORDER BY recency ASC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS r_score,
    CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS f_score,
    CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS m_score
  FROM m)
SELECT *, {SEGMENT_SQL} AS segment FROM s"""


def kpi_segment_summary_sql(as_of: dt.date | str | None = None) -> str:
    """DuckDB statement of ``kpi_segment_summary`` over ``kpi_rfm_by_order``."""
    return f"""
WITH r AS ({kpi_rfm_by_order_sql(as_of)}),
     g AS (SELECT segment, COUNT(*) AS customers,
                  CAST(SUM(monetary) AS DECIMAL(38,2)) AS monetary,
                  {_ratio_sql("SUM(recency)", "COUNT(recency)")} AS mean_recency
           FROM r GROUP BY segment)
SELECT segment, customers, {_ratio_sql("customers", "(SELECT SUM(customers) FROM g)")}
         AS customer_share, monetary, mean_recency
FROM g"""


KPI_DELIVERY_LATENESS_SQL = f"""
WITH stg_customers AS ({STG_CUSTOMERS_SQL}),
     ranked AS (
       SELECT order_id, customer_id, order_delivered_timestamp AS delivered_at,
              order_estimated_delivery_date AS promised,
              row_number() OVER (PARTITION BY order_id ORDER BY
                order_delivered_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                COALESCE(order_status, 'unknown') DESC NULLS LAST, customer_id DESC NULLS LAST,
                order_purchase_timestamp DESC NULLS LAST,
                order_estimated_delivery_date DESC NULLS LAST) AS rn
       FROM raw_orders WHERE order_id IS NOT NULL),
     cust AS (
       SELECT customer_id, etat, row_number() OVER (PARTITION BY customer_id
           ORDER BY city ASC NULLS LAST, etat ASC NULLS LAST) AS rn
       FROM stg_customers WHERE customer_id IS NOT NULL),
     j AS (
       SELECT c.etat, r.delivered_at,
              date_diff('day', r.promised, CAST(r.delivered_at AS DATE)) AS days_late
       FROM ranked r LEFT JOIN cust c ON c.customer_id = r.customer_id AND c.rn = 1
       WHERE r.rn = 1)
SELECT etat, COUNT(delivered_at) AS delivered,
       COUNT(*) FILTER (WHERE delivered_at IS NOT NULL AND days_late > 0) AS late,
       {_ratio_sql("COUNT(*) FILTER (WHERE delivered_at IS NOT NULL AND days_late > 0)",
                   "COUNT(delivered_at)")} AS late_share,
       AVG(CASE WHEN delivered_at IS NOT NULL AND days_late > 0 THEN days_late END)
         AS mean_days_late
FROM j GROUP BY etat"""

KPI_FREIGHT_SHARE_SQL = f"""
WITH i AS ({ITEM_FACTS_SQL}), o AS ({ORDER_FACTS_SQL})
SELECT o.etat, i.category, COUNT(*) AS lines,
       CAST(SUM(i.shipping_charges) AS DECIMAL(38,2)) AS shipping,
       CAST(SUM(i.total_item_amount) AS DECIMAL(38,2)) AS item_total,
       {_ratio_sql("SUM(i.shipping_charges)", "SUM(i.total_item_amount)")} AS freight_share
FROM i JOIN o ON o.order_id = i.order_id
GROUP BY o.etat, i.category"""
