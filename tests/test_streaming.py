"""Streaming jobs: files arriving in several runs, a stop part way, payments before orders.

After everything has arrived, each stream's result must equal the batch job
over the complete tables, with nothing lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from retail_marts.operators import quality
from retail_marts.plans import jobs
from retail_marts.schemas import RAW_SCHEMAS, RAW_TABLES
from retail_marts.streaming import ingest, rollups

from conftest import assert_same_rows, data_dir

PARTS = 3


def _split(source: str, target: str, name: str, parts: range) -> None:
    """Copy slices of a raw table as separate files of the folder target/name.parquet."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // PARTS)
    for k in parts:
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture()
def arriving():
    """A source folder that receives the odd tables' files in two waves."""
    source = data_dir("odd")
    target = tempfile.mkdtemp(prefix="arriving-")

    def wave(first: bool) -> None:
        for name in RAW_TABLES:
            if name == "raw_payments":
                if first:
                    _split(source, target, name, range(PARTS))
            elif first:
                _split(source, target, name, range(1))
            else:
                _split(source, target, name, range(1, PARTS))
    return target, wave


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_lands_every_row_once(spark, arriving):
    target, wave = arriving
    state = tempfile.mkdtemp(prefix="ingest-state-")
    wave(True)
    jobs.stream_ingest_raw(spark, target, state, max_files_per_trigger=1)
    wave(False)
    counts = {r.table_name: r.rows for r in
              jobs.stream_ingest_raw(spark, target, state, max_files_per_trigger=1).collect()}
    again = {r.table_name: r.rows for r in jobs.stream_ingest_raw(spark, target, state).collect()}
    assert counts == again
    for name in RAW_TABLES:
        raw = getattr(jobs, f"scan_{name}")(spark, data_dir("odd"))
        assert counts[name] == raw.count()
        landed = spark.read.parquet(f"{state}/landing/{name}")
        assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0


def test_daily_revenue_after_stop_and_restart(spark, arriving):
    target, wave = arriving
    state = tempfile.mkdtemp(prefix="daily-state-")
    wave(True)
    query = rollups.start_daily_revenue(spark, target, state, once=False,
                                        max_files_per_trigger=1, processing_time="1 second")
    deadline = time.time() + 60
    while (query.lastProgress is None) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    wave(False)
    result = jobs.stream_daily_revenue(spark, target, state, max_files_per_trigger=1)
    expected = jobs.mart_daily_revenue(spark, data_dir("odd"))
    assert_same_rows(result, _rows(expected))


@pytest.mark.parametrize("figures", ["monthly_sales", "kpi_overview"])
def test_sales_figures_count_each_order_once(spark, arriving, figures):
    target, wave = arriving
    state = tempfile.mkdtemp(prefix="orders-state-")
    job = getattr(jobs, f"stream_{figures}")
    wave(True)
    job(spark, target, state, max_files_per_trigger=1)
    wave(False)
    result = job(spark, target, state, max_files_per_trigger=1)
    expected = getattr(jobs, "kpi_monthly_sales" if figures == "monthly_sales" else figures)(spark, data_dir("odd"))
    assert [(f.name, f.dataType) for f in result.schema] == \
        [(f.name, f.dataType) for f in expected.schema]
    assert_same_rows(result, _rows(expected))


def test_overview_takes_a_changed_customer_back(spark):
    target, state = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="overview-state-")
    day = dt.datetime(2023, 5, 1)

    def arrive(name, rows):
        frame = spark.createDataFrame([(*r, *[None] * (len(RAW_SCHEMAS[name]) - len(r))) for r in rows], RAW_SCHEMAS[name])
        frame.write.mode("append").parquet(f"{target}/{name}.parquet")

    def figures():
        return [(float(r.revenue), r.orders, r.customers, r.aov) for r in
                jobs.stream_kpi_overview(spark, target, state).collect()]

    arrive("raw_orders", [])
    arrive("raw_payments", [])
    assert figures() == [(0.0, 0, 0, None)]
    arrive("raw_payments", [("late", 1, "boleto", 1, 5.0), ("never", 1, "boleto", 1, 99.0)])
    arrive("raw_orders", [("a", "ann", "shipped", day), ("b", "bob", "shipped", day)])
    assert figures() == [(0.0, 2, 2, None)]
    arrive("raw_orders", [("a", "bob", "shipped", day, None, day), ("late", "bob", "shipped", day)])
    assert figures() == [(5.0, 3, 1, 5.0)]
    assert figures() == [(5.0, 3, 1, 5.0)]


def test_quality_counts_match_batch_report(spark, arriving):
    target, wave = arriving
    state = tempfile.mkdtemp(prefix="quality-state-")
    wave(True)
    jobs.stream_quality_counts(spark, target, state, max_files_per_trigger=2)
    wave(False)
    result = jobs.stream_quality_counts(spark, target, state, max_files_per_trigger=2)
    models = jobs._models(spark, data_dir("odd"))
    relations = {name: models.relation(name) for name in
                 ("stg_orders", "stg_customers", "stg_products", "stg_payments",
                  "stg_order_items")}
    tests = tuple(t for t in quality.DEFAULT_SUITE if t.relation in relations)
    expected = quality.quality_report(relations, tests)
    assert result.count() == 20
    assert_same_rows(result, _rows(expected))



def test_ingest_stopped_part_way_resumes_exactly_once(spark, arriving):
    target, wave = arriving
    state = tempfile.mkdtemp(prefix="ingest-stop-")
    wave(True)
    wave(False)
    queries = ingest.start_ingest(spark, target, f"{state}/landing", f"{state}/checkpoints",
                                  once=False, max_files_per_trigger=1,
                                  processing_time="1 second")
    deadline = time.time() + 60
    while any(q.lastProgress is None for q in queries) and time.time() < deadline:
        time.sleep(0.2)
    for q in queries:
        q.stop()
    counts = {r.table_name: r.rows for r in ingest.ingest_raw(
        spark, target, f"{state}/landing", f"{state}/checkpoints").collect()}
    for name in RAW_TABLES:
        raw = getattr(jobs, f"scan_{name}")(spark, data_dir("odd"))
        assert counts[name] == raw.count()
        landed = spark.read.parquet(f"{state}/landing/{name}")
        assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0
