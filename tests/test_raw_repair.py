"""Quarantine of failed raw rows and clean customer locations, on rows worked out by hand."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from retail_marts.operators.locations import conform_customers, folded
from retail_marts.operators.quarantine import judged_rows
from retail_marts.plans import jobs
from retail_marts.schemas import RAW_SCHEMAS

from conftest import data_dir

# Made-up rows: each should fail exactly the named tests.
ORDERS = [(("a", "ann", "shipped"), []), (("b", None, "shipped"), ["not_null customer_id"]),
          (("c", "cid", "Shipped"), ["accepted_values order_status"]), (("d", "dan", None), []),
          (("e", "eve", "approved"), ["unique order_id"]), (("e", "eve", "approved"), ["unique order_id"])]
ITEMS = [(("a", "p", "s", 1.0, None), []), (("a", "p", "s", None, 1.0), []),
         (("a", None, "s", -1.0, 0.0), ["expression price", "not_null product_id"]),
         (("a", "p", "s", -0.001, 0.0), []), (("a", "p", "s", math.nan, 0.0), ["money price", "money total"]),
         (("a", "p", "s", 6e7, 6e7), ["money total"])]


def frame(spark, name, rows):
    schema = RAW_SCHEMAS[f"raw_{name}"]
    return spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema)


@pytest.mark.parametrize("name, cases", [("orders", ORDERS), ("order_items", ITEMS)])
def test_rows_name_the_tests_they_fail(spark, name, cases):
    judged = judged_rows(name, frame(spark, name, [row for row, _ in cases])).collect()
    got = Counter((str(tuple(r.raw)[:5]), tuple(sorted(r.failed_tests))) for r in judged)
    want = Counter((str(tuple(r)[:5]), tuple(sorted(failed)))
                   for r, failed in zip(frame(spark, name, [row for row, _ in cases]).collect(), (f for _, f in cases)))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_raw_row_is_stored_once_and_replaced_by_a_rerun(spark, folder):
    location = tempfile.mkdtemp(prefix="quarantine-")
    first = jobs.quarantine_failed_rows(spark, data_dir(folder), location=location).collect()
    again = jobs.quarantine_failed_rows(spark, data_dir(folder), location=location).collect()
    assert first == again and len(first) == 5
    for r in again:
        name = r.relation.replace("stg_", "raw_")
        raw = getattr(jobs, f"scan_{name}")(spark, data_dir(folder))
        accepted, aside = spark.table(f"accepted_{name}"), spark.table(f"quarantined_{name}")
        assert (accepted.count(), aside.count()) == (r.accepted, r.quarantined)
        assert r.rows == r.accepted + r.quarantined == raw.count()
        stored = accepted.unionByName(aside.drop("failed_tests"))
        assert accepted.columns == raw.columns
        assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
        assert aside.where("size(failed_tests) = 0").count() == 0


def test_no_raw_rows_give_empty_tables(spark):
    source = tempfile.mkdtemp(prefix="empty-raw-")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{source}/{name}.parquet")
    got = jobs.quarantine_failed_rows(spark, source, location=tempfile.mkdtemp(prefix="quarantine-")).collect()
    assert [(r.rows, r.accepted, r.quarantined) for r in got] == [(0, 0, 0)] * 5
    assert spark.table("accepted_raw_orders").count() == spark.table("quarantined_raw_orders").count() == 0


def test_spellings_of_a_city_come_together(spark):
    rows = [("0", "São Paulo", "SP"), ("1", "São Paulo", "SP"), ("2", "Sa\u0303o Paulo", " sp"),
            ("3", "SÃO  PAULO\u3000", "sp\xa0"), ("4", "sao paulo ", None), ("5", None, "RJ"), ("6", "b", "XX"),
            ("6", "a", "YY"), ("7", None, None), ("8", "A\u0301", "MG"), ("9", "\xc1", "MG")]
    customers = spark.createDataFrame([(*r, "") for r in rows],
                                      "customer_id string, city string, etat string, city_etat string")
    got = {r.customer_id: tuple(r)[1:] for r in conform_customers(customers).collect()}
    assert {got[i][0] for i in "1234"} == {"São Paulo"}
    assert [got[i][1] for i in "12345"] == ["SP", "SP", "SP", None, "RJ"]
    assert got["4"][2] == "São Paulo - " and got["5"] == (None, "RJ", " - RJ") and got["7"] == (None, None, " - ")
    assert {got[i][0] for i in "689"} == {"A\u0301"} and got["6"][1] == "YY"  # the smallest of three spellings
    assert conform_customers(customers.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_conformed_locations_equal_a_plain_count(spark, folder):
    raw = jobs.scan_raw_customers(spark, data_dir(folder)).collect()
    spelled = Counter(r.customer_city.strip() for r in raw if r.customer_city is not None)
    best: dict[str, tuple] = {}
    for spelling, n in spelled.items():
        best[folded(spelling)] = min(best.get(folded(spelling), (0, "")), (-n, spelling))
    rows: dict[str, tuple] = {}
    for r in raw:
        key = (r.customer_city is None, (r.customer_city or "").encode(), r.customer_state is None,
               (r.customer_state or "").encode())
        rows[r.customer_id] = min(rows.get(r.customer_id, (True, b"", True, b"", None)), (*key, r.customer_city))
    want = {i: None if r[0] else best[folded(r[1].decode())][1] for i, r in rows.items()}
    assert {r.customer_id: r.city for r in jobs.conform_customers(spark, data_dir(folder)).collect()} == want
