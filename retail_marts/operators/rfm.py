"""Recency-frequency-monetary customer segmentation.

``rfm_metrics`` -> ``rfm_scores`` -> ``mart_customer_rfm`` is the segmentation
the reporting marts publish, kept with its established definitions so that
published figures stay comparable: frequency counts fanned-out sales rows, the
monetary sum repeats payments, and score 1 goes to the most recent, most
frequent and largest buyers while the segment rules treat high scores as good,
so the labels come out inverted (the best buyers tend to be 'Perdu'). The
order-level, corrected variant is ``kpi_rfm_by_order`` in the KPI module.

Ties inside each ordering are broken by customer id (binary string order,
null last), which makes the scores repeatable; the quintiles are exact and
computed without a single-partition window (see ``ranking``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import sum_money
from retail_marts.operators.ranking import with_ntile
from retail_marts.operators.sales import INT_CUSTOMERS_ORDERS_SQL
from retail_marts.session import checkpoint_dir

SEGMENTS = ("Champion", "Fidele", "Perdu", "A risque", "En developpement")
SCORE_BUCKETS = 5


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The reference date of recency; today (session time zone) when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def rfm_metrics(customers_orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per customer: days since the last order, fanned-out row count, summed payments."""
    per_customer = customers_orders.groupBy("customer_id").agg(
        F.max("ordered_at").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        sum_money(F.col("payment")).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(as_of_column(as_of), F.to_date("last_order")).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def score_orders(recency: str = "recency", frequency: str = "frequency",
                 monetary: str = "monetary") -> dict[str, list[Column]]:
    """Total orders of the three scores: best first, nulls last, ties by id."""
    tie = F.col("customer_id").asc_nulls_last()
    return {
        "r_score": [F.col(recency).asc_nulls_last(), tie],
        "f_score": [F.col(frequency).desc_nulls_last(), tie],
        "m_score": [F.col(monetary).desc_nulls_last(), tie],
    }


def rfm_scores(metrics: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add the global recency, frequency and monetary quintiles (1 = best).

    The metrics (one row per customer) are checkpointed first, so the sales
    aggregation behind them runs once rather than once for the range bounds
    and again for the ranked frame.
    """
    checkpoint_dir(metrics.sparkSession)
    scored = metrics.checkpoint(eager=True)
    for name, order in score_orders().items():
        scored = with_ntile(scored, order, buckets, name)
    return scored.select("customer_id", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def segment(r: Column, f: Column, m: Column) -> Column:
    """Segment rules, first match wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champion"))
            .when((f >= 4) & (m >= 3), F.lit("Fidele"))
            .when((r <= 2) & (f <= 2), F.lit("Perdu"))
            .when(r <= 2, F.lit("A risque"))
            .otherwise(F.lit("En developpement")))


def mart_customer_rfm(scores: DataFrame) -> DataFrame:
    """The scores plus a segment label (inverted labels, see the module notes)."""
    return scores.withColumn("segment", segment(F.col("r_score"), F.col("f_score"),
                                                F.col("m_score")))


def date_sql(as_of: dt.date | str | None) -> str:
    """A DuckDB date literal for ``as_of``; today when not given."""
    return "current_date" if as_of is None else f"DATE '{as_of}'"


def rfm_metrics_sql(as_of: dt.date | str | None = None) -> str:
    """DuckDB statement of ``rfm_metrics``, used as a test oracle."""
    return f"""
WITH base AS ({INT_CUSTOMERS_ORDERS_SQL})
SELECT customer_id,
       CAST(date_diff('day', CAST(MAX(ordered_at) AS DATE), {date_sql(as_of)}) AS BIGINT) AS recency,
       COUNT(*) AS frequency,
       CAST(SUM(payment) AS DECIMAL(38,2)) AS monetary
FROM base GROUP BY customer_id"""


def rfm_scores_sql(as_of: dt.date | str | None = None) -> str:
    """DuckDB statement of ``rfm_scores``, used as a test oracle."""
    return f"""
WITH m AS ({rfm_metrics_sql(as_of)})
SELECT customer_id, recency, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency ASC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency DESC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id ASC NULLS LAST) AS BIGINT) AS m_score
FROM m"""


SEGMENT_SQL = """CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
            WHEN f_score >= 4 AND m_score >= 3 THEN 'Fidele'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Perdu'
            WHEN r_score <= 2 THEN 'A risque'
            ELSE 'En developpement' END"""


def mart_customer_rfm_sql(as_of: dt.date | str | None = None) -> str:
    """DuckDB statement of ``mart_customer_rfm``, used as a test oracle."""
    return f"SELECT *, {SEGMENT_SQL} AS segment FROM ({rfm_scores_sql(as_of)})"
