"""How many days an order will take to arrive, with a range that holds for nine orders in ten.

The expected time is the mean of earlier deliveries to the same city. Cities with few deliveries lean on
their state, and states on all deliveries. The range comes from how far earlier deliveries lay from what
would have been expected for them, relative to it: places with long deliveries get wider ranges.

Orders placed shortly before the cutoff are left out where possible. Only the quick ones among them have
arrived by then, which would make deliveries look faster than they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.session import checkpoint_dir

LEAN_ON = 50  # a place counts this many deliveries of the wider area as its own
SETTLED_DAYS = 60  # by then practically every order that will arrive has arrived
OUTSIDE = 0.05  # share of orders below the range, and above it
PLACES = ("etat", "city")


def _delivery_days() -> Column:
    return F.datediff(F.to_date("delivered_at"), F.to_date("ordered_at")).cast("bigint")


def delivery_counts(order_facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Deliveries made before ``cutoff`` per place and number of days: the settled ones, or all if none is.

    The counts are checkpointed. They are small, and everything that is learned comes from them.
    """
    checkpoint_dir(order_facts.sparkSession)
    end = F.lit(str(cutoff)).cast("timestamp_ntz")
    settled = F.col("ordered_at") < F.lit(str(cutoff - dt.timedelta(days=SETTLED_DAYS))).cast("timestamp_ntz")
    counts = (order_facts.where((F.col("ordered_at") < end) & (F.col("delivered_at") < end))
              .groupBy(*PLACES, _delivery_days().alias("days"), settled.alias("settled"))
              .agg(F.count(F.lit(1)).alias("orders")).checkpoint(eager=True))
    return counts.where(F.col("settled") == F.lit(counts.agg(F.max("settled")).first()[0]))


def _with_mean(rows: DataFrame, counts: DataFrame, places: tuple[str, ...], wider: Column, name: str) -> DataFrame:
    """Adds the mean days of deliveries to the same place, leaning on the ``wider`` mean. Null is a place too."""
    means = counts.groupBy(*[F.col(c).alias(f"of_{c}") for c in places]).agg(
        F.sum(F.col("days") * F.col("orders")).alias("total"), F.sum("orders").alias("n"))
    mean = (F.coalesce("total", F.lit(0)) + LEAN_ON * wider) / (F.coalesce("n", F.lit(0)) + LEAN_ON)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in places]
    return rows.join(means, same, "left").withColumn(name, mean).drop("total", "n", *means.columns)


def with_expected_days(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``expected_days`` to rows with etat and city; null only if ``counts`` is empty."""
    overall = F.lit(counts.agg(F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).first()[0]).cast("double")
    rows = _with_mean(rows, counts, PLACES[:1], overall, "state_days")
    return _with_mean(rows, counts, PLACES, F.col("state_days"), "expected_days").drop("state_days")


def predict_delivery_days(order_facts: DataFrame, cutoff: dt.date | str = "2023-08-01") -> DataFrame:
    """(order_id, expected_days, low_days, high_days, actual_days) per order placed from ``cutoff`` on.

    Only what was known at the cutoff has an influence. The counts behind the estimates are exact, so
    they don't depend on how the data is partitioned. Without any earlier delivery the estimates are null.
    """
    cutoff = dt.date.fromisoformat(str(cutoff))
    counts = delivery_counts(order_facts, cutoff)
    expected = F.col("expected_days")
    scale = F.greatest(expected, F.lit(1.0))
    # Rounded, so that the quantiles count a few thousand distinct values whatever the input size.
    missed_by = F.round((F.col("days") - expected) / scale, 3)
    quantiles = F.percentile(missed_by, F.array(F.lit(OUTSIDE), F.lit(1 - OUTSIDE)), F.col("orders"))
    below, above = with_expected_days(counts, counts).agg(quantiles).first()[0] or (0.0, 0.0)
    new = order_facts.where(F.col("ordered_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")).select(
        "order_id", *PLACES, _delivery_days().alias("actual_days"))
    return with_expected_days(new, counts).select(
        "order_id", "expected_days", (expected + scale * min(below, 0.0)).alias("low_days"),
        (expected + scale * max(above, 0.0)).alias("high_days"), "actual_days")
