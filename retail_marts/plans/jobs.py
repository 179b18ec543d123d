"""Runnable jobs: each reads the raw tables under ``source_dir`` and returns a DataFrame.

Every job takes ``(spark, source_dir)`` first; optional parameters have the
documented defaults. Jobs that write (tables, exports, streams) do so before
returning and return a small summary DataFrame read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import (
    anomalies,
    approx,
    audience,
    baskets,
    delivery_times,
    facts,
    forecast,
    kpis,
    locations,
    purchasing,
    quality,
    quarantine,
    repeat_orders,
    revenue,
    segment_moves,
)
from retail_marts.plans import refresh
from retail_marts.plans.models import Models
from retail_marts.session import default_output_root
from retail_marts.sources import sinks
from retail_marts.sources.raw import RawTables, scan_raw
from retail_marts.streaming import ingest, rollups
from retail_marts.streaming import quality as stream_quality

AsOf = dt.date | str | None


def _models(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> Models:
    return Models.read(spark, source_dir, as_of)


# raw scans
def scan_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_orders as stored, with its declared schema."""
    return scan_raw(spark, source_dir, "raw_orders")


def scan_raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_customers as stored, with its declared schema."""
    return scan_raw(spark, source_dir, "raw_customers")


def scan_raw_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_order_items as stored, with its declared schema."""
    return scan_raw(spark, source_dir, "raw_order_items")


def scan_raw_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_payments as stored, with its declared schema."""
    return scan_raw(spark, source_dir, "raw_payments")


def scan_raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw_products as stored, with its declared schema."""
    return scan_raw(spark, source_dir, "raw_products")


# cleaning, joined tables and marts
def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders: default status, renamed lifecycle times, purchase year and month."""
    return _models(spark, source_dir).stg_orders


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with the '<city> - <state>' label."""
    return _models(spark, source_dir).stg_customers


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned item lines: money price, shipping and their total."""
    return _models(spark, source_dir).stg_order_items


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments: money value, renamed type."""
    return _models(spark, source_dir).stg_payments


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products with a default category; repeated ids stay."""
    return _models(spark, source_dir).stg_products


def int_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales table: orders with all items and, independently, all payments."""
    return _models(spark, source_dir).int_sales


def int_customers_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer view of the sales rows with the decoded state name."""
    return _models(spark, source_dir).int_customers_orders


def int_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with customer location and calendar days to deliver."""
    return _models(spark, source_dir).int_delivery


def mart_general(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sixteen sales columns, one row per sales row."""
    return _models(spark, source_dir).mart_general


def mart_ca(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue rows with their time columns (not summed)."""
    return _models(spark, source_dir).mart_ca


def mart_10category_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and item amount per sales row (not ranked)."""
    return _models(spark, source_dir).mart_10category_winners


def mart_topcity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location and payment per customer-order row (not ranked)."""
    return _models(spark, source_dir).mart_topcity


def mart_avgbasket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (state, city label, payment) triples."""
    return _models(spark, source_dir).mart_avgbasket


def mart_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, order, time and payment per customer-order row."""
    return _models(spark, source_dir).mart_customer_metrics


def mart_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time in days per order, from the delivery table."""
    return _models(spark, source_dir).mart_delivery_delay


def rfm_metrics(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per customer: days since the last order, fanned-out row count, summed payments."""
    return _models(spark, source_dir, as_of).rfm_metrics


def rfm_scores(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The metrics with exact global recency, frequency and monetary quintiles."""
    return _models(spark, source_dir, as_of).rfm_scores


def mart_customer_rfm(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The scores with their segment label."""
    return _models(spark, source_dir, as_of).mart_customer_rfm


# revenue rollups
def mart_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment sum per purchase date (orders inner-joined to payments)."""
    m = _models(spark, source_dir)
    return revenue.mart_daily_revenue(m.stg_orders, m.stg_payments)


def mart_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment sum per purchase year and month."""
    m = _models(spark, source_dir)
    return revenue.mart_monthly_revenue(m.stg_orders, m.stg_payments)


def mart_axe1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct orders, item total and mean per item line, sorted by month."""
    m = _models(spark, source_dir)
    return revenue.mart_axe1(m.stg_orders, m.stg_order_items)


# data tests
def check_not_null(spark: SparkSession, source_dir: str, relation: str = "stg_orders",
                   column: str = "customer_id") -> DataFrame:
    """Rows of ``relation`` where ``column`` is null."""
    return quality.check_not_null(_models(spark, source_dir).relation(relation), column)


def check_unique(spark: SparkSession, source_dir: str, relation: str = "stg_orders",
                 column: str = "order_id") -> DataFrame:
    """Values of ``relation.column`` occurring more than once."""
    return quality.check_unique(_models(spark, source_dir).relation(relation), column)


def check_accepted_values(spark: SparkSession, source_dir: str, relation: str = "stg_orders",
                          column: str = "order_status",
                          values: tuple[str, ...] = quality.ORDER_STATUSES) -> DataFrame:
    """Values of ``relation.column`` outside ``values``."""
    return quality.check_accepted_values(_models(spark, source_dir).relation(relation),
                                         column, values)


def check_expression(spark: SparkSession, source_dir: str, relation: str = "stg_order_items",
                     predicate: str = "price >= 0") -> DataFrame:
    """Rows of ``relation`` for which ``predicate`` is false."""
    return quality.check_expression(_models(spark, source_dir).relation(relation), predicate)


def quality_report(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The default suite of 66 data tests over the models, with failure counts.

    The wide sales table is written once to the checkpoint folder. One pass over that copy serves
    the tests of all relations that hold its rows unchanged. The copy is removed afterwards.
    """
    models = _models(spark, source_dir, as_of).stage()
    relations = {name: models.relation(name) for name in quality.REPORT_RELATIONS}
    report = quality.quality_report(relations, same_rows=quality.SAME_ROWS)
    try:
        rows = report.collect()  # 66 rows, one per test
    finally:
        models.release()
    return spark.createDataFrame(rows, report.schema)


def validate_raw_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw amounts that would make the money cast fail."""
    return quality.validate_raw_amounts(scan_raw(spark, source_dir, "raw_order_items"),
                                        scan_raw(spark, source_dir, "raw_payments"))


# KPI inputs and KPIs
def _order_facts(m: Models) -> DataFrame:
    return facts.order_facts(m.stg_orders, m.stg_customers, m.stg_payments)


def _item_facts(m: Models) -> DataFrame:
    return facts.item_facts(m.stg_orders, m.stg_order_items, m.stg_products)


def _located_items(m: Models) -> DataFrame:
    return facts.item_facts(m.stg_orders, m.stg_order_items, m.stg_products, m.stg_customers)


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with its location, what it paid and how many payments."""
    return _order_facts(_models(spark, source_dir))


def item_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines of known orders with category and purchase month."""
    return _item_facts(_models(spark, source_dir))


def kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, customers and average order value."""
    return kpis.kpi_overview(order_facts(spark, source_dir))


def kpi_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and average order value per purchase month."""
    return kpis.kpi_monthly_sales(order_facts(spark, source_dir))


def kpi_mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth against the calendar month before."""
    return kpis.kpi_mom_growth(kpi_monthly_sales(spark, source_dir))


def kpi_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean revenue per month of the year over the mean of all months."""
    return kpis.kpi_seasonality(kpi_monthly_sales(spark, source_dir))


def kpi_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and revenue share per customer state."""
    return kpis.kpi_revenue_by_state(order_facts(spark, source_dir))


def kpi_top_cities(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n city labels with the highest revenue."""
    return kpis.kpi_top_cities(order_facts(spark, source_dir), n)


def kpi_basket_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value per state and city."""
    return kpis.kpi_basket_by_city(order_facts(spark, source_dir))


def kpi_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivered orders and mean, median and maximum days per state."""
    return kpis.kpi_delivery_by_state(_models(spark, source_dir).int_delivery)


def kpi_underperforming_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """States below the mean state's revenue with slower deliveries."""
    m = _models(spark, source_dir)
    return kpis.kpi_underperforming_states(kpis.kpi_revenue_by_state(_order_facts(m)), m.int_delivery)


def kpi_delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries later than the promised date, per customer state."""
    m = _models(spark, source_dir)
    return kpis.kpi_delivery_lateness(m.raw.orders, m.stg_customers)


def kpi_freight_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping charges against the item total per customer state and product category."""
    return kpis.kpi_freight_share(_located_items(_models(spark, source_dir)))


def kpi_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and item total per state, category and month, with all subtotals."""
    return kpis.kpi_sales_cube(_located_items(_models(spark, source_dir)))


def kpi_top_categories(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n categories with the highest item total."""
    return kpis.kpi_top_categories(item_facts(spark, source_dir), n)


def kpi_price_vs_demand(spark: SparkSession, source_dir: str, band_width: float = 50) -> DataFrame:
    """Item lines, distinct products and item total per category and price band."""
    return kpis.kpi_price_vs_demand(item_facts(spark, source_dir), band_width)


def kpi_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines and item total per category and month."""
    return kpis.kpi_category_trend(item_facts(spark, source_dir))


def kpi_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, value and both shares per payment type."""
    return kpis.kpi_payment_mix(_models(spark, source_dir).stg_payments)


def kpi_basket_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean amount an order pays with each payment type."""
    return kpis.kpi_basket_by_payment_type(_models(spark, source_dir).stg_payments)


def kpi_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and cohort share per first-order month and months since."""
    return kpis.kpi_retention(order_facts(spark, source_dir))


def kpi_rfm_by_order(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """RFM per customer counting orders once, score 5 best, with segments."""
    return kpis.kpi_rfm_by_order(order_facts(spark, source_dir), as_of)


def kpi_segment_summary(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                        source: str = "kpi_rfm_by_order") -> DataFrame:
    """Segment summary of ``kpi_rfm_by_order`` (default) or of ``mart_customer_rfm``."""
    if source == "mart_customer_rfm":
        rfm = mart_customer_rfm(spark, source_dir, as_of)
    elif source == "kpi_rfm_by_order":
        rfm = kpi_rfm_by_order(spark, source_dir, as_of)
    else:
        raise ValueError(f"unknown segmentation {source!r}")
    return kpis.kpi_segment_summary(rfm)


def kpi_segment_moves(spark: SparkSession, source_dir: str, from_date: dt.date | str = "2023-08-01",
                      to_date: dt.date | str = "2023-11-01") -> DataFrame:
    """Customers who moved from one RFM segment to another between two dates, and what they spent."""
    return segment_moves.kpi_segment_moves(order_facts(spark, source_dir), from_date, to_date)


def kpi_revenue_anomalies(spark: SparkSession, source_dir: str, weeks: int = 6, limit: float = 6) -> DataFrame:
    """Revenue per day against what is usual for its weekday, with days that stand out flagged."""
    return anomalies.kpi_revenue_anomalies(order_facts(spark, source_dir), weeks, limit)


def kpi_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, item total, share and rank of every product sold."""
    return purchasing.kpi_product_performance(item_facts(spark, source_dir))


def kpi_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return baskets.kpi_bought_together(item_facts(spark, source_dir))


def kpi_installment_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and their value per payment type and number of installments."""
    return purchasing.kpi_installment_use(scan_raw(spark, source_dir, "raw_payments"))


def kpi_order_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who order again, and after how many days."""
    return purchasing.kpi_order_intervals(order_facts(spark, source_dir))


def kpi_repeat_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who have not ordered again so many days after their first order."""
    return purchasing.kpi_repeat_survival(order_facts(spark, source_dir))


def reconcile_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments and item amounts disagree or are missing."""
    m = _models(spark, source_dir)
    return purchasing.reconcile_order_payments(m.stg_orders, m.stg_order_items, m.stg_payments)


def predict_repeat_orders(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2023-08-01",
                          horizon: int = 90) -> DataFrame:
    """Each customer's chance of ordering in the ``horizon`` days from ``cutoff`` on."""
    orders = facts.latest_orders(_models(spark, source_dir).stg_orders)
    return repeat_orders.predict_repeat_orders(orders, cutoff, horizon)


def predict_delivery_days(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2023-08-01") -> DataFrame:
    """Expected days to arrive, with a range, for each order placed from ``cutoff`` on."""
    return delivery_times.predict_delivery_days(order_facts(spark, source_dir), cutoff)


def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean city, state and label per customer."""
    return locations.conform_customers(_models(spark, source_dir).stg_customers)


# publishing and full builds
def _tables_root(spark: SparkSession, source_dir: str) -> str:
    return default_output_root(spark, source_dir, "tables")


def _exports_root(spark: SparkSession, source_dir: str, what: str) -> str:
    return default_output_root(spark, source_dir, f"exports/{what}")


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five cleaning and three joined relations as temporary views."""
    return sinks.publish_views(spark, _models(spark, source_dir).views())


def materialize_marts(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                      database: str | None = None, location: str | None = None) -> DataFrame:
    """Replace the eight mart tables; returns (mart, rows) read back."""
    models = _models(spark, source_dir, as_of).stage()
    try:
        return sinks.materialize_marts(spark, models.marts(), database,
                                       location or _tables_root(spark, source_dir))
    finally:
        models.release()


def export_marts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 as_of: AsOf = None) -> DataFrame:
    """Write the eight marts as Snappy Parquet under ``out_dir``; returns (mart, path, rows)."""
    models = _models(spark, source_dir, as_of).stage()
    try:
        return sinks.export_marts(spark, models.marts(),
                                  out_dir or _exports_root(spark, source_dir, "marts"))
    finally:
        models.release()


def customers_of_any_period(spark: SparkSession, source_dir: str, database: str | None = None,
                            location: str | None = None) -> DataFrame:
    """Replace the table ``daily_customers``; distinct and returning customers of every span of months from it."""
    stored = sinks.write_table(audience.daily_customers(order_facts(spark, source_dir)), "daily_customers",
                               database, location or _tables_root(spark, source_dir))
    return audience.customers_of_any_period(spark.read.parquet(stored.path))


def quarantine_failed_rows(spark: SparkSession, source_dir: str, database: str | None = None,
                           location: str | None = None) -> DataFrame:
    """Store raw rows that fail a data test apart from the rest; returns the counts per relation."""
    return quarantine.quarantine_failed_rows(spark, RawTables.read(spark, source_dir),
                                             location or _tables_root(spark, source_dir), database)


def full_refresh(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                 out_dir: str | None = None, database: str | None = None,
                 location: str | None = None) -> DataFrame:
    """Rebuild, replace, test and export all marts; returns (mart, rows, failed_checks)."""
    return refresh.full_refresh(_models(spark, source_dir, as_of),
                                out_dir or _exports_root(spark, source_dir, "full_refresh"),
                                database, location or _tables_root(spark, source_dir))


def refresh_kpi_tables(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                       out_dir: str | None = None, database: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Rebuild, replace and export the seventeen KPI tables; returns (kpi, rows)."""
    return refresh.refresh_kpi_tables(_models(spark, source_dir, as_of),
                                      out_dir or _exports_root(spark, source_dir, "kpis"),
                                      database, location or _tables_root(spark, source_dir))


# streams
def _stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return default_output_root(spark, source_dir, f"streams/{job}")


def stream_ingest_raw(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the raw file streams exactly once; returns (table_name, rows) of the landing tables.

    Progress and landing folders live under ``state_dir``; running again on the
    same folders resumes where the last run stopped.
    """
    root = state_dir or _stream_root(spark, source_dir, "ingest")
    return ingest.ingest_raw(spark, source_dir, f"{root}/landing", f"{root}/checkpoints",
                             max_files_per_trigger)


def stream_daily_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived order and payment files, then return the current daily revenue."""
    root = state_dir or _stream_root(spark, source_dir, "daily_revenue")
    rollups.start_daily_revenue(spark, source_dir, root, True,
                                max_files_per_trigger).awaitTermination()
    return rollups.daily_revenue(spark, root)


def _streamed_orders(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None) -> DataFrame:
    rollups.start_order_changes(spark, source_dir, root, True, max_files_per_trigger).awaitTermination()
    return rollups.current_orders(spark, root)


def stream_monthly_sales(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived order and payment files, then return the current monthly sales."""
    root = state_dir or _stream_root(spark, source_dir, "monthly_sales")
    return kpis.kpi_monthly_sales(_streamed_orders(spark, source_dir, root, max_files_per_trigger))


def stream_kpi_overview(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived order and payment files, then return the current headline figures."""
    root = state_dir or _stream_root(spark, source_dir, "kpi_overview")
    return kpis.kpi_overview(_streamed_orders(spark, source_dir, root, max_files_per_trigger))


def stream_quality_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived raw files, then return the current cleaning-relation test counts."""
    root = state_dir or _stream_root(spark, source_dir, "quality_counts")
    stream_quality.start_quality_counts(spark, source_dir, root, True,
                                        max_files_per_trigger).awaitTermination()
    return stream_quality.quality_counts(spark, root)


# approximate KPIs and forecast
def approx_kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures with sketched distinct counts."""
    return approx.approx_kpi_overview(order_facts(spark, source_dir))


def approx_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery figures per state with approximate median and 90th percentile."""
    return approx.approx_delivery_by_state(_models(spark, source_dir).int_delivery)


def top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k products with the most item lines."""
    return approx.top_products(item_facts(spark, source_dir), k)


def revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Trend-and-season forecast of monthly revenue for ``horizon`` months ahead."""
    return forecast.revenue_forecast(kpi_monthly_sales(spark, source_dir), horizon)
