"""Data tests as DataFrame operators, the default suite of 66, and raw amount validation.

A data test returns the offending rows (or values); none means it passes.
``quality_report`` counts every test's failures in one report. Tests on the
same relation share one scan: all not-null, expression and accepted-values
counts of a relation are one aggregation, and each uniqueness test is one
grouped count whose partial aggregation runs before the shuffle, so a value
held by a third of the rows is pre-counted on the map side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions.money import money_is_invalid
from retail_marts.operators.rfm import SEGMENTS

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"

ORDER_STATUSES = ("delivered", "shipped", "canceled", "processing", "approved", "invoiced",
                  "unavailable", "unknown")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The checked column of every row where it is null (the row count is the failures)."""
    return df.where(F.col(column).isNull()).select(column)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows, with their row counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact match), with their row counts."""
    value = F.col(column)
    return (df.where(value.isNotNull() & ~value.isin(*values))
            .groupBy(value.alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_expression(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows for which the predicate is false; a null predicate passes."""
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~condition)


@dataclass(frozen=True)
class DataTest:
    """One declared test: its target relation, kind, column and parameters."""

    relation: str
    check: str
    column: str
    values: tuple[str, ...] = ()
    predicate: str | None = None


def _not_null(relation: str, *cols: str) -> list[DataTest]:
    return [DataTest(relation, NOT_NULL, c) for c in cols]


# The declared suite: 58 not-null, 4 unique, 2 accepted-values and 2 expression tests.
DEFAULT_SUITE: tuple[DataTest, ...] = tuple(
    _not_null("stg_orders", "order_id")
    + [DataTest("stg_orders", UNIQUE, "order_id")]
    + _not_null("stg_orders", "customer_id", "order_status")
    + [DataTest("stg_orders", ACCEPTED_VALUES, "order_status", values=ORDER_STATUSES)]
    + _not_null("stg_customers", "customer_id")
    + [DataTest("stg_customers", UNIQUE, "customer_id")]
    + _not_null("stg_customers", "city", "etat", "city_etat")
    + _not_null("stg_products", "product_id", "category")
    + _not_null("stg_payments", "order_id", "payment", "typepaiement")
    + [DataTest("stg_payments", EXPRESSION, "payment", predicate="payment >= 0")]
    + _not_null("stg_order_items", "order_id", "product_id", "price")
    + [DataTest("stg_order_items", EXPRESSION, "price", predicate="price >= 0")]
    + _not_null("int_sales", "order_id", "customer_id", "ordered_at", "order_status", "city",
                "etat", "product_id", "category", "total_item_amount", "payment")
    + _not_null("int_delivery", "order_id", "customer_id", "ordered_at", "delivered_at",
                "delai_livraison")
    + _not_null("int_customers_orders", "customer_id", "order_id", "ordered_at", "payment",
                "city", "etat")
    + _not_null("mart_avgbasket", "etat", "city_etat", "payment")
    + _not_null("mart_10category_winners", "order_id", "product_id", "category",
                "total_item_amount")
    + _not_null("mart_ca", "order_id", "total_item_amount", "payment")
    + _not_null("mart_customer_metrics", "customer_id")
    + [DataTest("mart_customer_metrics", UNIQUE, "customer_id")]
    + _not_null("mart_customer_metrics", "payment")
    + _not_null("mart_customer_rfm", "customer_id")
    + [DataTest("mart_customer_rfm", UNIQUE, "customer_id")]
    + _not_null("mart_customer_rfm", "segment")
    + [DataTest("mart_customer_rfm", ACCEPTED_VALUES, "segment", values=SEGMENTS)]
    + _not_null("mart_customer_rfm", "recency", "frequency", "monetary")
    + _not_null("mart_delivery_delay", "order_id")
    + _not_null("mart_topcity", "order_id", "city", "etat", "payment")
)

# Relations that hold each row of another one once, with some of its columns under the same names.
SAME_ROWS = {"int_customers_orders": "int_sales", "mart_ca": "int_sales", "mart_10category_winners": "int_sales",
             "mart_customer_metrics": "int_sales", "mart_topcity": "int_sales", "mart_delivery_delay": "int_delivery"}

REPORT_RELATIONS = tuple(dict.fromkeys(t.relation for t in DEFAULT_SUITE))


def _failure_count(test: DataTest) -> Column:
    value = F.col(test.column)
    if test.check == NOT_NULL:
        return F.count_if(value.isNull())
    if test.check == EXPRESSION:
        return F.count_if(~F.expr(test.predicate))
    if test.check == ACCEPTED_VALUES:
        return F.count_distinct(F.when(value.isNotNull() & ~value.isin(*test.values), value))
    raise ValueError(f"{test.check} is not a row-count test")


def _long_rows(tests: list[DataTest], counts: DataFrame) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(t.relation).alias("relation"), F.lit(t.check).alias("check"),
                 F.lit(t.column).alias("column"), F.col(f"f{i}").cast("bigint").alias("failures"))
        for i, t in enumerate(tests)])
    return counts.select(F.inline(rows))


def relation_failures(df: DataFrame, tests: list[DataTest]) -> DataFrame:
    """(relation, check, column, failures) for tests that the rows of ``df`` answer."""
    parts = []
    counted = [t for t in tests if t.check != UNIQUE]
    if counted:
        counts = df.agg(*[_failure_count(t).alias(f"f{i}") for i, t in enumerate(counted)])
        parts.append(_long_rows(counted, counts))
    for t in (t for t in tests if t.check == UNIQUE):
        failing = check_unique(df, t.column).agg(F.count(F.lit(1)).alias("f0"))
        parts.append(_long_rows([t], failing))
    return reduce(DataFrame.unionByName, parts)


def quality_report(relations: dict[str, DataFrame],
                   tests: tuple[DataTest, ...] = DEFAULT_SUITE,
                   same_rows: dict[str, str] | None = None) -> DataFrame:
    """One row per test: relation, check, column, failures and the warn/error flags.

    Tests of a relation named in ``same_rows`` are answered by the relation that it takes its rows
    from, in the same pass. Leave it out to test stored copies.
    """
    by_source: dict[str, list[DataTest]] = {}
    for t in tests:
        by_source.setdefault((same_rows or {}).get(t.relation, t.relation), []).append(t)
    parts = [relation_failures(relations[name], group) for name, group in by_source.items()]
    report = reduce(DataFrame.unionByName, parts)
    failing = F.col("failures") > 0
    return report.select("relation", "check", "column", "failures",
                         failing.alias("should_warn"), failing.alias("should_error"))


# Raw amounts that cleaning stores as money; a missing one counts as 0 in the total.
RAW_AMOUNTS = {
    "raw_order_items": {"price": "price", "shipping_charges": "shipping_charges",
                        "total": "coalesce(price, 0D) + coalesce(shipping_charges, 0D)"},
    "raw_payments": {"payment_value": "payment_value"},
}


def validate_raw_amounts(raw_order_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Raw amounts the money cast would reject (NaN, infinite, or 10^8 and above).

    Rows whose amounts are all valid are filtered out before anything is
    expanded, so the check costs one scan of each table.
    """
    return (_failing_amounts(raw_order_items, "raw_order_items")
            .unionByName(_failing_amounts(raw_payments, "raw_payments")))


def _failing_amounts(df: DataFrame, source: str) -> DataFrame:
    amounts = [(name, F.expr(amount)) for name, amount in RAW_AMOUNTS[source].items()]
    any_bad = reduce(lambda a, b: a | b,
                     [F.coalesce(money_is_invalid(c), F.lit(False)) for _, c in amounts])
    candidates = F.array(*[F.struct(F.lit(n).alias("amount_name"), c.alias("amount"))
                           for n, c in amounts])
    return (df.where(any_bad)
            .select(F.lit(source).alias("source"), F.col("order_id"), F.inline(candidates))
            .where(money_is_invalid(F.col("amount")))
            .select("source", "order_id", "amount_name", "amount"))


# DuckDB statements of the default test instances and of the report, used as test oracles.
def _relation_sql(as_of) -> dict[str, str]:
    from retail_marts.operators import cleaning, marts, rfm, sales

    return {
        **cleaning.CLEANING_SQL,
        "int_sales": sales.INT_SALES_SQL,
        "int_delivery": sales.INT_DELIVERY_SQL,
        "int_customers_orders": sales.INT_CUSTOMERS_ORDERS_SQL,
        "mart_avgbasket": marts.MART_AVGBASKET_SQL,
        "mart_10category_winners": marts.MART_10CATEGORY_WINNERS_SQL,
        "mart_ca": marts.MART_CA_SQL,
        "mart_customer_metrics": marts.MART_CUSTOMER_METRICS_SQL,
        "mart_customer_rfm": rfm.mart_customer_rfm_sql(as_of),
        "mart_delivery_delay": marts.MART_DELIVERY_DELAY_SQL,
        "mart_topcity": marts.MART_TOPCITY_SQL,
    }


def _in_list(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _test_failures_sql(test: DataTest, relation_sql: str) -> str:
    c = test.column
    if test.check == NOT_NULL:
        body = f"SELECT COUNT(*) FROM ({relation_sql}) WHERE {c} IS NULL"
    elif test.check == EXPRESSION:
        body = f"SELECT COUNT(*) FROM ({relation_sql}) WHERE NOT ({test.predicate})"
    elif test.check == UNIQUE:
        body = (f"SELECT COUNT(*) FROM (SELECT {c} FROM ({relation_sql}) WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING COUNT(*) > 1)")
    else:
        body = (f"SELECT COUNT(DISTINCT {c}) FROM ({relation_sql}) "
                f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(test.values)})")
    return (f"SELECT '{test.relation}' AS relation, '{test.check}' AS \"check\", "
            f"'{c}' AS \"column\", ({body}) AS failures")


def quality_report_sql(as_of=None, tests: tuple[DataTest, ...] = DEFAULT_SUITE) -> str:
    """DuckDB statement of ``quality_report`` over the raw tables."""
    sql = _relation_sql(as_of)
    parts = "\nUNION ALL\n".join(_test_failures_sql(t, sql[t.relation]) for t in tests)
    return (f"SELECT relation, \"check\", \"column\", CAST(failures AS BIGINT) AS failures, "
            f"failures > 0 AS should_warn, failures > 0 AS should_error FROM ({parts})")


def _stg(name: str) -> str:
    from retail_marts.operators.cleaning import CLEANING_SQL

    return CLEANING_SQL[name]


CHECK_NOT_NULL_SQL = (
    f"SELECT customer_id FROM ({_stg('stg_orders')}) WHERE customer_id IS NULL")
CHECK_UNIQUE_SQL = (
    f"SELECT order_id AS unique_field, COUNT(*) AS n_records FROM ({_stg('stg_orders')}) "
    f"WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1")
CHECK_ACCEPTED_VALUES_SQL = (
    f"SELECT order_status AS value_field, COUNT(*) AS n_records FROM ({_stg('stg_orders')}) "
    f"WHERE order_status IS NOT NULL AND order_status NOT IN ({_in_list(ORDER_STATUSES)}) "
    f"GROUP BY order_status")
CHECK_EXPRESSION_SQL = f"SELECT * FROM ({_stg('stg_order_items')}) WHERE NOT (price >= 0)"

_BAD_AMOUNT = "(isnan({x}) OR isinf({x}) OR abs(round(({x}) * 100)) >= 1e10)"
VALIDATE_RAW_AMOUNTS_SQL = f"""
SELECT 'raw_order_items' AS source, order_id, 'price' AS amount_name, price AS amount
FROM raw_order_items WHERE {_BAD_AMOUNT.format(x='price')}
UNION ALL
SELECT 'raw_order_items', order_id, 'shipping_charges', shipping_charges
FROM raw_order_items WHERE {_BAD_AMOUNT.format(x='shipping_charges')}
UNION ALL
SELECT 'raw_order_items', order_id, 'total', COALESCE(price, 0) + COALESCE(shipping_charges, 0)
FROM raw_order_items
WHERE {_BAD_AMOUNT.format(x='COALESCE(price, 0) + COALESCE(shipping_charges, 0)')}
UNION ALL
SELECT 'raw_payments', order_id, 'payment_value', payment_value
FROM raw_payments WHERE {_BAD_AMOUNT.format(x='payment_value')}"""
