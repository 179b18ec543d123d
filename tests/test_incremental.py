"""Facts kept up to date load by load equal a full build, and untouched months keep their files."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_marts.plans import jobs
from retail_marts.plans.incremental import apply_load, stored_facts
from retail_marts.sources.raw import RawTables

from conftest import data_dir

FRAMES = ("orders", "customers", "order_items", "payments", "products")


def rows(raw, condition):
    return RawTables(*(getattr(raw, name).where(condition) for name in FRAMES))


def files(location):
    return {f for f in glob.glob(f"{location}/*/month=*/*.parquet")}


@pytest.mark.parametrize("loads", [2, 3])
def test_any_loads_end_in_the_facts_of_a_full_build(spark, loads):
    location, source = tempfile.mkdtemp(prefix="facts-"), data_dir("odd")
    raw = RawTables.read(spark, source)
    load = F.pmod(F.xxhash64("*"), F.lit(loads))  # rows of every table, in no sensible order
    for n in range(loads):
        apply_load(rows(raw, load <= n), rows(raw, load == n), location)
    for name in ("order_facts", "item_facts"):
        got, want = stored_facts(spark, location, name), getattr(jobs, name)(spark, source)
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_touched_months_are_rewritten_and_an_emptied_one_is_empty(spark):
    location = tempfile.mkdtemp(prefix="facts-")

    def order(order_id, bought, delivered=None):
        return (order_id, "c", "shipped", bought, None, delivered, None)

    empty = RawTables.empty(spark)
    first = spark.createDataFrame([order("a", "2023-01-05"), order("b", "2023-02-05"), order("c", "2023-03-05"),
                                   order("d", None)], "a string, b string, c string, d string, e string, f string, g string")
    second = spark.createDataFrame([order("b", "2023-03-07", "2023-03-09")], first.schema)
    typed = [df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, empty.orders.schema)])
             for df in (first, second)]

    def tables(orders):
        return RawTables(orders, empty.customers, empty.order_items, empty.payments, empty.products)

    assert len(apply_load(tables(typed[0]), tables(typed[0]), location)) == 4
    before = files(location)
    months = apply_load(tables(typed[0].unionByName(typed[1])), tables(typed[1]), location)
    assert {str(m) for m in months} == {"2023-02-01", "2023-03-01"}
    kept = {f for f in before if "month=2023-01" in f or "HIVE_DEFAULT" in f}
    assert kept and kept <= files(location) and not (before - kept) & files(location)
    got = {r.order_id: str(r.month) for r in stored_facts(spark, location, "order_facts").collect()}
    assert got == {"a": "2023-01-01", "b": "2023-03-01", "c": "2023-03-01", "d": "None"}
