"""Full builds: every mart (with checks and export) or every KPI table, from raw.

Both builds are restartable: each output is replaced as a whole, so a run
stopped part way and started again ends with every table and export folder
holding exactly one complete build, never an appended or mixed one.

The expensive relations are computed once. ``full_refresh`` writes
``mart_general`` (a full copy of the sales table) and ``mart_delivery_delay``
first and derives the other marts, the RFM scores and the 66 data tests from
those tables; exports copy the written tables. ``refresh_kpi_tables`` stages
``order_facts`` and ``item_facts`` once in the checkpoint folder and builds
every KPI from the staged copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators import facts, kpis, quality
from retail_marts.operators.marts import MART_NAMES
from retail_marts.plans.models import Models
from retail_marts.session import checkpoint_dir, remove_folder
from retail_marts.sources import sinks

KPI_NAMES = (
    "kpi_overview", "kpi_monthly_sales", "kpi_mom_growth", "kpi_seasonality",
    "kpi_revenue_by_state", "kpi_top_cities", "kpi_basket_by_city", "kpi_delivery_by_state",
    "kpi_underperforming_states", "kpi_top_categories", "kpi_price_vs_demand",
    "kpi_category_trend", "kpi_payment_mix", "kpi_basket_by_payment_type", "kpi_retention",
    "kpi_rfm_by_order", "kpi_segment_summary",
)


def full_refresh(models: Models, out_dir: str, database: str | None = None,
                 location: str | None = None) -> DataFrame:
    """Rebuild, replace, check and export the eight marts; one summary row per mart.

    Returns (mart, rows, failed_checks): the row count of each written table
    and the number of its data tests with failures. Failing tests never stop
    the build; the whole report is also kept as the table ``quality_report``.

    Tables live under ``location`` (default: the warehouse) and the export is a
    copy of them, so writing to the export folder never changes a table.
    """
    spark = models.spark
    sinks.publish_views(spark, models.views())

    def write(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(sinks.write_table(df, name, database, location).path)

    models.use("int_sales", write("mart_general", models.mart_general))
    models.use("int_delivery", write("mart_delivery_delay", models.mart_delivery_delay))
    tables = {"mart_general": models.int_sales, "mart_delivery_delay": models.int_delivery}
    rest = {name: models.relation(name) for name in MART_NAMES if name not in tables}
    for name, written in sinks.write_tables(rest, database, location).items():
        tables[name] = spark.read.parquet(written.path)

    relations = {name: tables[name] if name in tables else models.relation(name)
                 for name in quality.REPORT_RELATIONS}
    report = write("quality_report", quality.quality_report(relations))
    sinks.export_marts(spark, {name: tables[name] for name in MART_NAMES}, out_dir)

    failed = (report.where(F.col("failures") > 0).groupBy("relation")
              .agg(F.count(F.lit(1)).alias("failed_checks")))
    counts = sinks.row_counts({n: tables[n] for n in MART_NAMES}, "mart")
    joined = counts.join(failed, counts["mart"] == failed["relation"], "left")
    return sinks.computed(joined.select(
        "mart", "rows", F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint").alias("failed_checks")))


def kpi_tables(models: Models, stage_dir: str) -> dict[str, DataFrame]:
    """All seventeen KPI relations with default parameters, over facts staged in ``stage_dir``."""
    spark = models.spark
    of_path, if_path = f"{stage_dir}/order_facts", f"{stage_dir}/item_facts"
    facts.order_facts(models.stg_orders, models.stg_customers, models.stg_payments) \
        .write.mode("overwrite").parquet(of_path)
    facts.item_facts(models.stg_orders, models.stg_order_items, models.stg_products) \
        .write.mode("overwrite").parquet(if_path)
    order_facts = spark.read.parquet(of_path)
    item_facts = spark.read.parquet(if_path)
    delivery = models.int_delivery
    monthly = kpis.kpi_monthly_sales(order_facts)
    by_state = kpis.kpi_revenue_by_state(order_facts)
    rfm = kpis.kpi_rfm_by_order(order_facts, models.as_of)
    return {
        "kpi_overview": kpis.kpi_overview(order_facts),
        "kpi_monthly_sales": monthly,
        "kpi_mom_growth": kpis.kpi_mom_growth(monthly),
        "kpi_seasonality": kpis.kpi_seasonality(monthly),
        "kpi_revenue_by_state": by_state,
        "kpi_top_cities": kpis.kpi_top_cities(order_facts),
        "kpi_basket_by_city": kpis.kpi_basket_by_city(order_facts),
        "kpi_delivery_by_state": kpis.kpi_delivery_by_state(delivery),
        "kpi_underperforming_states": kpis.kpi_underperforming_states(by_state, delivery),
        "kpi_top_categories": kpis.kpi_top_categories(item_facts),
        "kpi_price_vs_demand": kpis.kpi_price_vs_demand(item_facts),
        "kpi_category_trend": kpis.kpi_category_trend(item_facts),
        "kpi_payment_mix": kpis.kpi_payment_mix(models.stg_payments),
        "kpi_basket_by_payment_type": kpis.kpi_basket_by_payment_type(models.stg_payments),
        "kpi_retention": kpis.kpi_retention(order_facts),
        "kpi_rfm_by_order": rfm,
        "kpi_segment_summary": kpis.kpi_segment_summary(rfm),
    }


def refresh_kpi_tables(models: Models, out_dir: str, database: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Replace and export the seventeen KPI tables; returns (kpi, rows) read back.

    Tables live under ``location`` (default: the warehouse); the export is a copy of them.
    """
    spark = models.spark
    stage_dir = f"{checkpoint_dir(spark).rstrip('/')}/kpi-facts-{uuid.uuid4().hex}"
    try:
        tables = sinks.write_tables(kpi_tables(models, stage_dir), database, location)
    finally:
        remove_folder(spark, stage_dir)
    written = {name: spark.read.parquet(table.path) for name, table in tables.items()}
    sinks.export_parquet(spark, written, out_dir, "kpi")
    return sinks.computed(sinks.row_counts(written, "kpi"))
