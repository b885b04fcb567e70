"""Physical-plan checks: the jobs stay on the JVM (no Python evaluation),
never funnel row-sized data through one partition, and let filters and
column pruning reach the Parquet scan."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from qualstar.jobs import incremental, quality, shop, store
from qualstar.plans import incremental as inc
from qualstar.plans import quality as quality_plan
from qualstar.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    ("shop_clean_orders", shop.clean_orders),
    ("store_clean_sales", store.clean_sales),
    ("store_region_conflicts", store.region_conflicts),
    ("quality_reconcile_amounts", quality.reconcile_amounts),
    ("quality_impute_contacts", quality.impute_contacts),
    ("batch_validate", incremental.validate_batches),
    ("batch_merge_versions", incremental.merge_versions),
    ("order_latest_state", incremental.latest_order_state),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_and_no_single_partition(spark, name, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_batch_filter_reaches_the_scan(spark):
    ob = read_table(spark, data_dir("sf0.01"), "order_batches")
    cm = read_table(spark, data_dir("sf0.01"), "customer_master")
    pm = read_table(spark, data_dir("sf0.01"), "product_master")
    checked = inc.validate(ob.where(F.col("batch_name") == "orders_batch_03"), cm, pm)
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(batch_name,orders_batch_03)" in plan


def test_selecting_valid_rows_does_not_parse_them_again(spark):
    ob, cm, pm = (read_table(spark, data_dir("sf0.01"), t) for t in ("order_batches", "customer_master", "product_master"))
    valid = inc.derive(inc.validate(ob, cm, pm, False).where("is_valid"))
    filters = [line for line in valid._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(store.duplicate_sale_ids(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<sale_id:string>" in plan


def test_top_k_plans_as_take_ordered(spark):
    plan = plan_of(store.top_branch_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_hot_customers_can_be_split(spark):
    """With broadcasts off, both sides of the join on the customer come straight from a shuffle, and
    copies are combined before theirs."""
    raw = read_table(spark, data_dir("sf0.001"), "ecommerce_raw")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        imputed = plan_of(quality_plan.impute_contacts(raw))
        copies = plan_of(quality_plan.dedup_transactions(raw))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in imputed and "Aggregate" not in imputed
    assert copies.count("Aggregate") == 2 and copies.rindex("Aggregate") > copies.index("Exchange") and "Join" not in copies
