"""Properties of the distributed quintiles and checks on the physical plans."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_marts.operators import rfm, sales
from retail_marts.operators.ranking import with_ntile
from retail_marts.plans import jobs

from conftest import data_dir

ids = st.one_of(st.none(), st.text(alphabet="abcdeéZ ", min_size=0, max_size=4))
values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


def _unique_by_id(rows):
    seen, out = set(), []
    for cid, v in rows:
        if cid not in seen:
            seen.add(cid)
            out.append((cid, v))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(ids, values), min_size=0, max_size=60),
       buckets=st.integers(min_value=1, max_value=7),
       parts=st.integers(min_value=1, max_value=9))
def test_distributed_ntile_equals_builtin(spark, rows, buckets, parts):
    rows = _unique_by_id(rows)
    df = spark.createDataFrame(rows, "customer_id string, v bigint")
    order = [F.col("v").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    ours = with_ntile(df, order, buckets, "b", num_partitions=parts)
    builtin = df.withColumn("b", F.ntile(buckets).over(Window.orderBy(*order)))
    assert sorted(map(tuple, ours.select("customer_id", "v", "b").collect()),
                  key=repr) == sorted(map(tuple, builtin.collect()), key=repr)


def test_scores_do_not_depend_on_partitioning(spark):
    location = data_dir("odd")
    metrics = jobs.rfm_metrics(spark, location, as_of="2024-01-01")
    a = {tuple(r) for r in jobs.rfm_scores(spark, location, as_of="2024-01-01").collect()}
    b = {tuple(r) for r in rfm.rfm_scores(metrics.repartition(3)).collect()}
    assert a == b


def test_revenue_reconciles_with_payments_of_known_orders(spark):
    location = data_dir("sf0.01")
    overview = jobs.kpi_overview(spark, location).first()
    orders = jobs.stg_orders(spark, location).where("order_id IS NOT NULL").select("order_id")
    pays = jobs.stg_payments(spark, location)
    known = pays.join(orders.distinct(), "order_id", "left_semi")
    assert overview.revenue == known.agg(F.sum("payment")).first()[0].quantize(Decimal("0.01"))
    monthly = jobs.kpi_monthly_sales(spark, location).agg(F.sum("revenue")).first()[0]
    undated = jobs.order_facts(spark, location).where("month IS NULL").agg(
        F.coalesce(F.sum("paid"), F.lit(0))).first()[0]
    assert monthly + undated == overview.revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark):
    location = data_dir("odd")
    for name in ("int_sales", "mart_avgbasket", "order_facts", "item_facts", "kpi_retention",
                 "kpi_delivery_by_state", "mart_axe1"):
        plan = _plan(getattr(jobs, name)(spark, location))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                            "MapInPandas"):
            assert python_node not in plan, (name, python_node)


def test_no_single_partition_window_over_customers(spark):
    location = data_dir("odd")
    for df in (jobs.rfm_scores(spark, location, as_of="2024-01-01"),
               jobs.kpi_rfm_by_order(spark, location, as_of="2024-01-01")):
        plan = _plan(df)
        # Customer rows meet only the broadcast per-partition offsets; no ntile runs over them.
        assert "ntile" not in plan.lower()
        assert "BroadcastExchange" in plan


def test_scans_prune_columns_and_push_filters(spark):
    location = data_dir("odd")
    plan = _plan(jobs.mart_daily_revenue(spark, location))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:double>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    facts_plan = _plan(jobs.kpi_payment_mix(spark, location))
    assert "ReadSchema: struct<payment_type:string,payment_value:double>" in facts_plan


def test_hot_product_partition_is_split(spark):
    """The product on a tenth of all lines gets its join partition split, results unchanged."""
    location = data_dir("sf0.01")
    models = jobs._models(spark, location)
    # Several map tasks, as any large input has; a single-file table would give one.
    items = models.stg_order_items.repartition(8)
    expected = sorted(map(repr, sales.int_sales(
        models.stg_orders, items, models.stg_payments, models.stg_customers,
        models.stg_products).collect()))
    settings_ = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    saved = {k: spark.conf.get(k, None) for k in settings_}
    try:
        for k, v in settings_.items():
            spark.conf.set(k, v)
        df = sales.int_sales(models.stg_orders, items, models.stg_payments,
                             models.stg_customers, models.stg_products)
        got = sorted(map(repr, df.collect()))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert got == expected
