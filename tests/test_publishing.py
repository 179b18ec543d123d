"""Views, replaced tables and Parquet exports: types survive and reruns never append."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from retail_marts.operators import quality
from retail_marts.operators.marts import MART_GENERAL_SQL, MART_NAMES
from retail_marts.plans import jobs
from retail_marts.plans.models import VIEW_NAMES, Models
from retail_marts.plans.refresh import KPI_NAMES
from retail_marts.schemas import output_schema
from retail_marts.sources import sinks

from conftest import data_dir, duck_for

AS_OF = "2024-01-01"


def _types(df):
    return [(f.name, f.dataType) for f in df.schema]


def _declared(name):
    return [(f.name, f.dataType) for f in output_schema(name)]


def test_publish_views_registers_eight_views(spark):
    location = data_dir("odd")
    summary = {r.view_name: r.rows for r in jobs.publish_views(spark, location).collect()}
    assert sorted(summary) == sorted(VIEW_NAMES)
    models = Models.read(spark, location)
    for name in VIEW_NAMES:
        assert summary[name] == models.relation(name).count()
        assert _types(spark.table(name)) == _declared(name)
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} >= set(VIEW_NAMES)


def _files_under(folder):
    found = set()
    for root, _dirs, files in os.walk(folder):
        found.update(os.path.join(root, f) for f in files)
    return found


def test_publish_views_writes_nothing(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = _files_under(warehouse) | _files_under(checkpoints)
    jobs.publish_views(spark, data_dir("odd")).collect()
    assert _files_under(warehouse) | _files_under(checkpoints) <= before  # Spark may clean old files up meanwhile


def test_materialize_marts_replaces_tables(spark):
    location = data_dir("odd")
    out = tempfile.mkdtemp(prefix="tables-")
    first = {r.mart: r.rows for r in
             jobs.materialize_marts(spark, location, as_of=AS_OF, location=out).collect()}
    second = {r.mart: r.rows for r in
              jobs.materialize_marts(spark, location, as_of=AS_OF, location=out).collect()}
    assert first == second
    assert sorted(first) == sorted(MART_NAMES)
    for name in MART_NAMES:
        assert _types(spark.table(name)) == _declared(name)
    duck = duck_for(location)
    assert first["mart_general"] == duck.execute(
        f"SELECT COUNT(*) FROM ({MART_GENERAL_SQL})").fetchone()[0]


def test_export_keeps_types_and_replaces_folders(spark):
    location = data_dir("odd")
    out = tempfile.mkdtemp(prefix="export-")
    first = {r.mart: (r.path, r.rows) for r in
             jobs.export_marts(spark, location, out_dir=out, as_of=AS_OF).collect()}
    again = {r.mart: (r.path, r.rows) for r in
             jobs.export_marts(spark, location, out_dir=out, as_of=AS_OF).collect()}
    assert first == again
    for name in MART_NAMES:
        path, rows = first[name]
        assert path == f"{out}/{name}"
        back = spark.read.parquet(path)
        assert _types(back) == _declared(name)
        assert back.count() == rows
        files = glob.glob(os.path.join(path, "*.parquet"))
        assert files
        meta = pq.ParquetFile(files[0])
        for i in range(meta.metadata.num_columns):
            column = meta.metadata.row_group(0).column(i) if meta.metadata.num_row_groups else None
            if column is not None:
                assert column.compression == "SNAPPY"
                assert column.physical_type != "INT96"
        arrow = meta.schema_arrow
        for field in arrow:
            if str(field.type).startswith("timestamp"):
                assert str(field.type) == "timestamp[us]"


def test_full_refresh_summary_and_rerun(spark):
    location = data_dir("odd")
    out = tempfile.mkdtemp(prefix="refresh-")
    tables = tempfile.mkdtemp(prefix="refresh-tables-")
    first = sorted(tuple(r) for r in jobs.full_refresh(
        spark, location, as_of=AS_OF, out_dir=out, location=tables).collect())
    assert [r[0] for r in first] == sorted(MART_NAMES)
    report = spark.table("quality_report")
    assert report.count() == 66
    expected = duck_for(location).execute(quality.quality_report_sql(AS_OF)).fetchall()
    failing = {}
    for relation, _check, _column, failures, _w, _e in expected:
        failing[relation] = failing.get(relation, 0) + (failures > 0)
    for mart, rows, failed in first:
        assert failed == failing.get(mart, 0)
        assert spark.table(mart).count() == rows
        assert spark.read.parquet(f"{out}/{mart}").count() == rows
    second = sorted(tuple(r) for r in jobs.full_refresh(
        spark, location, as_of=AS_OF, out_dir=out, location=tables).collect())
    assert first == second
    shared = tempfile.mkdtemp(prefix="refresh-shared-")
    third = sorted(tuple(r) for r in jobs.full_refresh(
        spark, location, as_of=AS_OF, out_dir=shared).collect())
    assert third == first
    for mart, rows, _ in third:
        back = spark.read.parquet(f"{shared}/{mart}")
        assert back.count() == rows and _types(back) == _declared(mart)
    assert sorted(os.listdir(shared)) == sorted(MART_NAMES)


def test_refresh_kpi_tables(spark):
    location = data_dir("odd")
    out = tempfile.mkdtemp(prefix="kpis-")
    tables = tempfile.mkdtemp(prefix="kpi-tables-")
    first = {r.kpi: r.rows for r in jobs.refresh_kpi_tables(
        spark, location, as_of=AS_OF, out_dir=out, location=tables).collect()}
    assert sorted(first) == sorted(KPI_NAMES) and len(first) == 17
    for name in KPI_NAMES:
        assert _types(spark.table(name)) == _declared(name)
        assert spark.read.parquet(f"{out}/{name}").count() == first[name]
    assert first["kpi_top_cities"] <= 10 and first["kpi_overview"] == 1
    second = {r.kpi: r.rows for r in jobs.refresh_kpi_tables(
        spark, location, as_of=AS_OF, out_dir=out, location=tables).collect()}
    assert first == second


def test_full_refresh_stopped_part_way_then_rerun(spark, monkeypatch):
    location = data_dir("odd")
    out = tempfile.mkdtemp(prefix="refresh-stop-")
    clean = sorted(tuple(r) for r in jobs.full_refresh(
        spark, location, as_of=AS_OF, out_dir=tempfile.mkdtemp(prefix="refresh-clean-")).collect())
    real_write = sinks.write_table

    def failing_write(df, name, *args, **kwargs):
        if name == "mart_topcity":
            raise RuntimeError("stopped part way")
        return real_write(df, name, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_table", failing_write)
    with pytest.raises(RuntimeError, match="stopped part way"):
        jobs.full_refresh(spark, location, as_of=AS_OF, out_dir=out)
    monkeypatch.setattr(sinks, "write_table", real_write)
    again = sorted(tuple(r) for r in jobs.full_refresh(
        spark, location, as_of=AS_OF, out_dir=out).collect())
    assert again == clean
    for mart, rows, _ in again:
        assert spark.read.parquet(f"{out}/{mart}").count() == rows
