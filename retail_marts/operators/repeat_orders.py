"""Each customer's chance of ordering again soon.

The chance is learned from how customers behaved at earlier dates. At each of them, customers are
sorted into cells by how many orders they had placed and how long ago the last one was, and the
cell's share of customers who ordered within the horizon is counted. A customer's probability is
that share for the cell they are in at the cutoff. Small cells lean on all customers with about as
many orders, and those on all customers. So probabilities are shares that were really seen, and
orders from the cutoff on have no influence on them.

One pass over the orders gives every customer's history at all dates. The table of cells has a few
hundred rows at most, whatever the input size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARLIER_DATES = 2
LEAN_ON = 50  # a cell counts this many customers of the wider group as its own
MOST_LEVEL = 12


def histories(orders: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """(customer_id, at, orders, idle_days, ordered) per customer and date with an earlier order.

    ``ordered`` tells whether the customer also ordered in the ``horizon`` days from that date on.
    """
    def midnight(day: dt.date) -> Column:
        return F.lit(str(day)).cast("timestamp_ntz")

    measures = []
    for i, day in enumerate(dates):
        before = F.col("ordered_at") < midnight(day)
        soon = ~before & (F.col("ordered_at") < midnight(day + dt.timedelta(days=horizon)))
        last = F.max(F.when(before, F.to_date("ordered_at")))
        measures.append(F.struct(F.lit(day).alias("at"), F.count_if(before).alias("orders"),
                                 F.datediff(F.lit(day), last).alias("idle_days"),
                                 (F.count_if(soon) > 0).alias("ordered")).alias(f"date{i}"))
    known = orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    return (known.groupBy("customer_id").agg(*measures)
            .select("customer_id", F.inline(F.array(*[f"date{i}" for i in range(len(dates))])))
            .where(F.col("orders") > 0))


def _level(count: Column) -> Column:
    """Steps that double: 0 for one, 1 for two and three, and so on."""
    return F.least(F.floor(F.log2(count)), F.lit(MOST_LEVEL)).cast("int")


def _with_share(customers: DataFrame, counts: DataFrame, levels: list[str], wider: Column, name: str) -> DataFrame:
    """Adds the share of customers in the same cell who ordered again, leaning on the ``wider`` share."""
    cells = counts.groupBy(*levels).agg(F.sum("customers").alias("n"), F.sum("returned").alias("k"))
    share = (F.coalesce("k", F.lit(0)) + LEAN_ON * wider) / (F.coalesce("n", F.lit(0)) + LEAN_ON)
    return customers.join(F.broadcast(cells), levels, "left").withColumn(name, share).drop("n", "k")


def predict_repeat_orders(orders: DataFrame, cutoff: dt.date | str = "2023-08-01", horizon: int = 90) -> DataFrame:
    """(customer_id, probability, ordered) for each customer with an order before ``cutoff``.

    ``orders`` has one row per order with customer_id and ordered_at. ``probability`` is the chance
    of another order in the ``horizon`` days from the cutoff on; ``ordered`` tells whether there is
    one in the data. Without any earlier history the probability is 0.
    """
    cutoff = dt.date.fromisoformat(str(cutoff))
    dates = [cutoff - dt.timedelta(days=horizon * n) for n in range(EARLIER_DATES + 1)]
    levels = ["order_level", "idle_level"]
    history = (histories(orders, dates, horizon).withColumn("order_level", _level(F.col("orders")))
               .withColumn("idle_level", _level(F.col("idle_days") + 1)))
    counts = history.where(F.col("at") < F.lit(cutoff)).groupBy(*levels).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("ordered").alias("returned"))
    overall = F.coalesce(counts.select(F.sum("returned") / F.sum("customers")).scalar(), F.lit(0.0))
    now = history.where(F.col("at") == F.lit(cutoff))
    now = _with_share(now, counts, levels[:1], overall, "row_share")
    now = _with_share(now, counts, levels, F.col("row_share"), "probability")
    return now.select("customer_id", "probability", "ordered")
