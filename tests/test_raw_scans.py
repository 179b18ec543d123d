"""Raw scans: declared schema, every stored row unchanged, wrong stored types refused."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retail_marts.plans import jobs
from retail_marts.schemas import RAW_SCHEMAS, RAW_TABLES
from retail_marts.sources.raw import RawSchemaError, RawTables, scan_raw, scan_raw_table

from conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("name", RAW_TABLES)
def test_scan_returns_every_stored_row(spark, name):
    location = data_dir("odd")
    df = getattr(jobs, f"scan_{name}")(spark, location)
    assert df.schema == RAW_SCHEMAS[name]
    assert_same_rows(df, duck_for(location).execute(f"SELECT * FROM {name}").fetchall(),
                     float_tol=0.0)


def _write_items(folder: str, price: pa.Array) -> None:
    # A one-line item table made up for the test, with a chosen type for price.
    table = pa.table({
        "order_id": pa.array(["o1"]), "product_id": pa.array(["p1"]),
        "seller_id": pa.array(["s1"]), "price": price,
        "shipping_charges": pa.array([1.0], pa.float64())})
    pq.write_table(table, os.path.join(folder, "raw_order_items.parquet"))


def test_stored_type_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="wrong-types-")
    _write_items(folder, pa.array([12], pa.int32()))
    with pytest.raises(RawSchemaError, match="price is stored as int"):
        scan_raw(spark, folder, "raw_order_items")


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="missing-column-")
    pq.write_table(pa.table({"product_id": pa.array(["p1"])}),
                   os.path.join(folder, "raw_products.parquet"))
    with pytest.raises(RawSchemaError, match="product_category_name is missing"):
        scan_raw(spark, folder, "raw_products")


def test_zoned_timestamps_are_refused(spark):
    # A one-order table made up for the test, stored with a zoned purchase time.
    folder = tempfile.mkdtemp(prefix="zoned-")
    zoned = pa.array([dt.datetime(2022, 1, 1, 12)], pa.timestamp("us", tz="UTC"))
    plain = pa.array([None], pa.timestamp("us"))
    table = pa.table({
        "order_id": pa.array(["o1"]), "customer_id": pa.array(["c1"]),
        "order_status": pa.array(["delivered"]), "order_purchase_timestamp": zoned,
        "order_approved_at": plain, "order_delivered_timestamp": plain,
        "order_estimated_delivery_date": pa.array([dt.date(2022, 1, 5)], pa.date32())})
    pq.write_table(table, os.path.join(folder, "raw_orders.parquet"))
    with pytest.raises(RawSchemaError, match="order_purchase_timestamp"):
        scan_raw(spark, folder, "raw_orders")


def test_matching_types_pass_and_keep_sub_cent_values(spark):
    folder = tempfile.mkdtemp(prefix="right-types-")
    _write_items(folder, pa.array([12.345], pa.float64()))
    row = scan_raw(spark, folder, "raw_order_items").first()
    assert row.price == 12.345


def test_catalog_tables_are_checked_and_ordered(spark):
    location = data_dir("odd")
    for name in RAW_TABLES:
        df = scan_raw(spark, location, name)
        df.select(*reversed(df.columns)).createOrReplaceTempView(f"landed_{name}")
    raw = RawTables(*(scan_raw_table(spark, f"landed_{n}", n) for n in RAW_TABLES), spark=spark)
    assert raw.orders.schema == RAW_SCHEMAS["raw_orders"]
    assert raw.payments.count() == scan_raw(spark, location, "raw_payments").count()
    spark.range(1).selectExpr("'x' AS product_id").createOrReplaceTempView("bad_products")
    with pytest.raises(RawSchemaError, match="missing"):
        scan_raw_table(spark, "bad_products", "raw_products")
