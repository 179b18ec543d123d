"""Days whose revenue stands out from what is usual for their weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions.money import SUM_OF_MONEY, sum_money
from retail_marts.operators.facts import ORDER_FACTS_SQL


def _median(values: Column) -> Column:
    """Median of an array without nulls, the mean of the two middle values of an even count; null if empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def kpi_revenue_anomalies(order_facts: DataFrame, weeks: int = 6, limit: float = 6) -> DataFrame:
    """Revenue of every calendar day against the median of the same weekday in the weeks around it.

    A day is unusual when it lies more than ``limit`` times the median deviation of those other days
    from their median, so neither one sale day nor one failed load moves the yardstick. Orders are
    summed per day first; all windows run over that small calendar. Amounts are compared in cents,
    which doubles hold exactly.
    """
    sold = (order_facts.where(F.col("ordered_at").isNotNull()).groupBy(F.to_date("ordered_at").alias("sold_on"))
            .agg(F.coalesce(sum_money(F.col("paid")), F.lit(0)).cast(SUM_OF_MONEY).alias("amount")))
    following = F.lead("sold_on").over(Window.orderBy("sold_on"))
    until = F.coalesce(F.date_sub(following, 1), F.col("sold_on"))  # days without orders come after a day with some
    calendar = (sold.select("sold_on", "amount", until.alias("until"))
                .select("sold_on", "amount", F.explode(F.sequence("sold_on", "until")).alias("day"))
                .select("day", F.when(F.col("day") == F.col("sold_on"), F.col("amount"))
                        .otherwise(F.lit(0)).cast(SUM_OF_MONEY).alias("revenue"))
                .withColumn("cents", (F.col("revenue") * 100).cast("double")))
    # The calendar has no gaps, so rows of one weekday lie exactly a week apart.
    same_weekday = Window.partitionBy(F.weekday("day")).orderBy("day")
    others = F.concat(F.collect_list("cents").over(same_weekday.rowsBetween(-weeks, -1)),
                      F.collect_list("cents").over(same_weekday.rowsBetween(1, weeks)))
    compared = (calendar.withColumn("others", others).withColumn("middle", _median(F.col("others")))
                .withColumn("deviation", _median(F.transform("others", lambda x: F.abs(x - F.col("middle"))))))
    unusual = F.abs(F.col("cents") - F.col("middle")) > limit * F.col("deviation")
    return compared.select("day", "revenue", (F.col("middle") / 100).alias("usual"),
                           (F.col("deviation") / 100).alias("spread"), F.coalesce(unusual, F.lit(False)).alias("unusual"))


# DuckDB statement of the same figures over the raw tables, used as a test oracle.
KPI_REVENUE_ANOMALIES_SQL = f"""
WITH sold AS (SELECT CAST(ordered_at AS DATE) AS day, SUM(paid) AS amount
              FROM ({ORDER_FACTS_SQL}) WHERE ordered_at IS NOT NULL GROUP BY 1),
     calendar AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(day) FROM sold), (SELECT MAX(day) FROM sold),
                                                     INTERVAL 1 DAY)) AS DATE) AS day),
     daily AS (SELECT day, CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS revenue,
                      CAST(COALESCE(amount, 0) * 100 AS DOUBLE) AS cents
               FROM calendar LEFT JOIN sold USING (day)),
     pairs AS (SELECT a.day, b.cents FROM daily a JOIN daily b
               ON a.day <> b.day AND abs(a.day - b.day) <= 42 AND (a.day - b.day) % 7 = 0),
     middles AS (SELECT day, MEDIAN(cents) AS middle FROM pairs GROUP BY day),
     deviations AS (SELECT day, MEDIAN(abs(cents - middle)) AS deviation FROM pairs JOIN middles USING (day) GROUP BY day)
SELECT day, revenue, middle / 100, deviation / 100, COALESCE(abs(cents - middle) > 6 * deviation, FALSE)
FROM daily LEFT JOIN middles USING (day) LEFT JOIN deviations USING (day)"""
