"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.facts import ITEM_FACTS_SQL

BLOCK = 256  # products of an order that meet in one place; larger orders are dealt into blocks


def product_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two products of an order: (order_id, product_a, product_b), product_a the smaller id.

    ``baskets`` has (order_id, product_id), each once. The products of an order with more than
    ``block`` of them are dealt into blocks, and each two blocks become a group of their own. So
    the pairs of one huge order spread over many tasks, and no group outgrows its task.
    """
    large = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
             .where(F.col("products") > block))
    blocks = F.coalesce(F.ceil(F.col("products") / block), F.lit(1)).cast("int")
    placed = (baskets.join(large, "order_id", "left").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    met = placed.groupBy("order_id", "low", "high").agg(
        F.collect_list(F.when(F.col("block") == F.col("low"), F.col("product_id"))).alias("one"),
        F.collect_list(F.when(F.col("block") == F.col("high"), F.col("product_id"))).alias("two"))
    pairs = (met.where(F.size("one") + F.size("two") > F.when(F.col("low") == F.col("high"), 2).otherwise(1))
             .select("order_id", "low", "high", "two", F.explode("one").alias("p"))
             .select("order_id", "low", "high", "p", F.explode("two").alias("q"))
             .where((F.col("low") < F.col("high")) | (F.col("p") < F.col("q"))))
    return pairs.select("order_id", F.least("p", "q").alias("product_a"), F.greatest("p", "q").alias("product_b"))


def kpi_bought_together(item_facts: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``lift`` compares the orders that hold both with what independent choices would give: above 1
    they are bought together more often than by chance. A product counts once per order.
    """
    baskets = item_facts.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    together = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    one, two = (sold.select(F.col("product_id").alias(f"product_{x}"), F.col("sold").alias(f"orders_{x}"))
                for x in "ab")
    all_orders = baskets.select(F.count_distinct("order_id").cast("double")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (together.join(one, "product_a").join(two, "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") * all_orders / by_chance).alias("lift")))


# DuckDB statement over the raw tables, used as a test oracle.
KPI_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({ITEM_FACTS_SQL}) WHERE product_id IS NOT NULL),
     sold AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
               FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
               GROUP BY ALL)
SELECT p.product_a, p.product_b, p.orders, a.n AS orders_a, b.n AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_id = p.product_a JOIN sold b ON b.product_id = p.product_b"""
