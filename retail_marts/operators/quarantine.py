"""Setting raw rows aside that fail a data test, before they reach the cleaned tables.

Each raw row gets a verdict: the names of all tests that the cleaned row made from it fails. The
tests are those declared for the cleaning relations. Amounts that cannot be stored as money fail a
test of their own, named ``money``, and are read as missing by the others, so they stop nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.money import money_is_invalid
from retail_marts.operators import cleaning
from retail_marts.operators.hotkeys import frequent_values, left_join_spread
from retail_marts.operators.quality import (
    ACCEPTED_VALUES,
    DEFAULT_SUITE,
    EXPRESSION,
    NOT_NULL,
    RAW_AMOUNTS,
    UNIQUE,
    DataTest,
    check_unique,
)
from retail_marts.sources.raw import RawTables
from retail_marts.sources.sinks import write_routed

CLEANING = {"orders": cleaning.stg_orders, "customers": cleaning.stg_customers,
            "order_items": cleaning.stg_order_items, "payments": cleaning.stg_payments,
            "products": cleaning.stg_products}


class StoredRows(NamedTuple):
    """Where the rows of a raw table went, and how many."""

    relation: str
    rows: int
    accepted: int
    quarantined: int


def _fails(test: DataTest) -> Column:
    value = F.col(test.column)
    if test.check == NOT_NULL:
        return value.isNull()
    if test.check == EXPRESSION:
        return ~F.expr(test.predicate)
    if test.check == ACCEPTED_VALUES:
        return ~value.isin(*test.values)
    return F.col(f"{test.column}_rows").isNotNull()  # unique: the value occurs in several rows


def judged_rows(name: str, raw: DataFrame, tests: tuple[DataTest, ...] = DEFAULT_SUITE) -> DataFrame:
    """(raw, failed_tests): each row of the raw table ``name`` unchanged, and the tests it fails.

    A value that occurs more than once fails its ``unique`` test in every row that holds it.
    """
    amounts = RAW_AMOUNTS.get(f"raw_{name}", {})
    unstorable = F.array_compact(F.array(*[F.when(money_is_invalid(F.expr(amount)), F.lit(f"money {label}"))
                                           for label, amount in amounts.items()], F.lit(None).cast("string")))
    tested = raw.select("*", F.struct("*").alias("raw"), unstorable.alias("failed_amounts"))
    for column in (label for label in amounts if label in raw.columns):
        tested = tested.withColumn(column, F.when(F.size("failed_amounts") == 0, F.col(column)))
    rows = CLEANING[name](tested, F.col("raw"), F.col("failed_amounts"))
    own = [t for t in tests if t.relation == f"stg_{name}"]
    for column in (t.column for t in own if t.check == UNIQUE):
        repeated = check_unique(rows, column).select(F.col("unique_field").alias(column),
                                                     F.col("n_records").alias(f"{column}_rows"))
        rows = left_join_spread(rows, repeated, column, F.monotonically_increasing_id(), frequent_values(rows, column))
    failed = F.array_compact(F.array(*[F.when(_fails(t), F.lit(f"{t.check} {t.column}")) for t in own]))
    return rows.select("raw", F.concat(failed, "failed_amounts").alias("failed_tests"))


def quarantine_failed_rows(spark: SparkSession, raw: RawTables, location: str,
                           database: str | None = None) -> DataFrame:
    """Store every raw row in the table ``accepted_raw_x`` or ``quarantined_raw_x``; returns the counts.

    Both tables of a raw table are written in one pass and replaced together. Quarantined rows also
    name the tests they fail in ``failed_tests``.
    """
    counts = []
    for name in CLEANING:
        rows = judged_rows(name, getattr(raw, name))
        routed = rows.select("raw.*", "failed_tests",
                             F.when(F.size("failed_tests") > 0, "quarantined").otherwise("accepted").alias("verdict"))
        stored = write_routed(routed, "verdict", {"accepted": rows.schema["raw"].dataType.names,
                                                  "quarantined": routed.columns[:-1]}, f"raw_{name}", database, location)
        counts.append(StoredRows(f"stg_{name}", sum(stored.values()), stored["accepted"], stored["quarantined"]))
    return spark.createDataFrame(counts, "relation string, rows bigint, accepted bigint, quarantined bigint")
