"""Distinct and returning customers of any period, from one small stored summary per day.

Daily customer counts can't be added up, because customers come back. A theta sketch per day can: merged
sketches estimate the distinct customers of all their days, and intersected ones those who are in both.
A sketch keeps at most ``2 ** SKETCH_BITS`` hashes (half a megabyte) however many customers a day has, and
its standard error is then 0.4 %. Smaller sets are counted exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 16


def daily_customers(order_facts: DataFrame) -> DataFrame:
    """(day, customers): a sketch of the customers who ordered on each day."""
    marked = F.concat(F.lit("id:"), F.col("customer_id"))  # sketches skip empty text
    return (order_facts.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy(F.to_date("ordered_at").alias("day"))
            .agg(F.theta_sketch_agg(marked, SKETCH_BITS).alias("customers")))


def _figures(during: Column, before: Column) -> list[Column]:
    returning = F.theta_sketch_estimate(F.theta_intersection(during, before))
    return [F.coalesce(F.theta_sketch_estimate(during), F.lit(0)).cast("double").alias("customers"),
            F.coalesce(returning, F.lit(0)).cast("double").alias("returning")]


def customers_between(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """One row: distinct customers from ``first_day`` to ``last_day``, and how many of them had ordered before."""
    first, last = (F.lit(str(day)).cast("date") for day in (first_day, last_day))

    def merged(days: Column) -> Column:
        return F.theta_union_agg(F.when(days, F.col("customers")), SKETCH_BITS)

    sets = summaries.agg(merged(F.col("day").between(first, last)).alias("during"),
                         merged(F.col("day") < first).alias("before"))
    return sets.select(*_figures(F.col("during"), F.col("before")))


def customers_of_any_period(summaries: DataFrame) -> DataFrame:
    """The same figures for every period of whole months, from each first month to each last month.

    Sketches of days are merged per month, and those of months along each period, so no order is read again.
    """
    months = (summaries.groupBy(F.trunc("day", "month").alias("last_month"))
              .agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers")))
    so_far = Window.orderBy("last_month")
    starts = F.collect_list("last_month").over(so_far)
    earlier = months.select(F.lead("last_month").over(so_far).alias("first_month"),
                            F.theta_union_agg("customers", SKETCH_BITS).over(so_far).alias("before"))
    along = Window.partitionBy("first_month").orderBy("last_month")
    periods = (months.withColumn("starts", starts)
               .select("last_month", "customers", F.explode("starts").alias("first_month"))
               .select("first_month", "last_month",
                       F.theta_union_agg("customers", SKETCH_BITS).over(along).alias("during")))
    return (periods.join(earlier, "first_month", "left")
            .select("first_month", "last_month", *_figures(F.col("during"), F.col("before"))))
