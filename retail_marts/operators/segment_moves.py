"""How customers move between RFM segments from one date to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators.facts import ORDER_FACTS_SQL
from retail_marts.operators.kpis import kpi_rfm_by_order_sql, ratio, with_segment
from retail_marts.session import checkpoint_dir


def kpi_segment_moves(order_facts: DataFrame, from_date: dt.date | str = "2023-08-01",
                      to_date: dt.date | str = "2023-11-01") -> DataFrame:
    """Customers per pair of segments on the two dates, their share of the first, and what they spent between.

    On each date customers are ranked among those who had ordered by then. ``from_segment`` is null for
    customers who first ordered in between. One aggregation gives the history of both dates.
    """
    days = {"from": dt.date.fromisoformat(str(from_date)), "to": dt.date.fromisoformat(str(to_date))}
    if days["from"] >= days["to"]:
        raise ValueError(f"from_date {from_date} is not before to_date {to_date}")
    before = {name: F.col("ordered_at") < F.lit(str(day)).cast("timestamp_ntz") for name, day in days.items()}
    figures = [F.struct(
        F.datediff(F.lit(day), F.to_date(F.max(F.when(before[name], F.col("ordered_at"))))).cast("bigint").alias("recency"),
        F.count_if(before[name]).alias("frequency"),
        F.coalesce(sum_money(F.when(before[name], F.col("paid"))), F.lit(0)).cast(SUM_OF_MONEY).alias("monetary"),
    ).alias(name) for name, day in days.items()]
    checkpoint_dir(order_facts.sparkSession)
    customers = (order_facts.where(F.col("customer_id").isNotNull() & before["to"]).groupBy("customer_id")
                 .agg(*figures, sum_money(F.when(~before["from"], F.col("paid"))).alias("spent"))
                 .checkpoint(eager=True))
    moves = customers.select("customer_id", "spent")
    for name in days:
        known = customers.where(F.col(f"{name}.frequency") > 0).select("customer_id", f"{name}.*")
        moves = moves.join(with_segment(known).select("customer_id", F.col("segment").alias(f"{name}_segment")),
                           "customer_id", "left")
    counted = moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("spent"), F.lit(0)).cast(SUM_OF_MONEY).alias("revenue"))
    all_from = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counted.select("from_segment", "to_segment", "customers",
                          ratio(F.col("customers"), all_from).alias("share"), "revenue")


def kpi_segment_moves_sql(from_date: str = "2023-08-01", to_date: str = "2023-11-01") -> str:
    """DuckDB statement of ``kpi_segment_moves``, used as a test oracle."""
    def segments(day: str) -> str:
        return kpi_rfm_by_order_sql(day, f"SELECT * FROM facts WHERE ordered_at < DATE '{day}'")

    return f"""
WITH facts AS ({ORDER_FACTS_SQL}),
     earlier AS ({segments(from_date)}),
     later AS ({segments(to_date)}),
     spent AS (SELECT customer_id, SUM(paid) AS paid FROM facts
               WHERE ordered_at >= DATE '{from_date}' AND ordered_at < DATE '{to_date}' GROUP BY customer_id),
     moves AS (SELECT e.segment AS from_segment, l.segment AS to_segment, COUNT(*) AS customers,
                      CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS revenue
               FROM later l LEFT JOIN earlier e USING (customer_id) LEFT JOIN spent USING (customer_id) GROUP BY 1, 2)
SELECT from_segment, to_segment, customers, customers / SUM(customers) OVER (PARTITION BY from_segment) AS share, revenue
FROM moves"""
