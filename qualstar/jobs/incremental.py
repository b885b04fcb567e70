"""Jobs of the incremental retail load: validation, merging, the load itself
and reports over the loaded star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualstar.plans import incremental as inc
from qualstar.plans import withdraw
from qualstar.plans.repair import repair_quarantine
from qualstar.session import scratch_path
from qualstar.sources.tables import read_table
from qualstar.sources.warehouse import Warehouse

FIRST_MONTH = dt.date(2025, 7, 1)  # the month of the first order batch


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "order_batches"),
        read_table(spark, data_dir, "customer_master"),
        read_table(spark, data_dir, "product_master"),
    )


def loaded_warehouse(spark: SparkSession, data_dir: str, export: bool = False) -> Warehouse:
    """Run the whole load from an empty warehouse in a fresh folder."""
    root = scratch_path(spark, "retail")
    ob, cm, pm = _inputs(spark, data_dir)
    return inc.run_incremental(spark, root, ob, cm, pm, export_dir=f"{root}/export" if export else None)


def seed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse and seed the customer dimension (twice, to show
    that seeding happens once)."""
    _, cm, _ = _inputs(spark, data_dir)
    wh = inc.open_warehouse(spark, scratch_path(spark, "retail-seed"))
    inc.seed_customers(wh, cm)
    return inc.seed_customers(wh, cm)


def seed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, pm = _inputs(spark, data_dir)
    wh = inc.open_warehouse(spark, scratch_path(spark, "retail-seed"))
    inc.seed_products(wh, pm)
    return inc.seed_products(wh, pm)


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    return inc.all_batches_validated(ob, cm, pm).select("src_line", "batch_name", "is_valid", "reason_code")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    return inc.derive(inc.all_batches_validated(ob, cm, pm).where(F.col("is_valid")))


def merge_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    return inc.merged_all_batches(inc.all_batches_validated(ob, cm, pm))


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    return inc.latest_state(inc.derive(inc.all_batches_validated(ob, cm, pm).where(F.col("is_valid"))))


def reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    rejected = inc.all_batches_validated(ob, cm, pm).where(~F.col("is_valid"))
    return inc.reason_summary(rejected.withColumnRenamed("batch_name", "source_batch"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job (with CSV export of quarantine and run log); returns the fact."""
    return inc.fact_table(loaded_warehouse(spark, data_dir, export=True))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.quarantine_table(loaded_warehouse(spark, data_dir))


def repaired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, then repair the quarantine; returns the orders this recovers."""
    return repair_quarantine(loaded_warehouse(spark, data_dir), read_table(spark, data_dir, "order_batches"))


def without_batch(spark: SparkSession, data_dir: str, batch: str = "orders_batch_06") -> DataFrame:
    """Load all batches, then withdraw one; returns the fact with the batch behind every order."""
    return withdraw.withdraw_batch(loaded_warehouse(spark, data_dir), read_table(spark, data_dir, "order_batches"), batch)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).read("dim_date")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.run_log(loaded_warehouse(spark, data_dir))


def replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice over the same data; returns the run log of both runs."""
    root = scratch_path(spark, "retail")
    ob, cm, pm = _inputs(spark, data_dir)
    inc.run_incremental(spark, root, ob, cm, pm)
    return inc.run_log(inc.run_incremental(spark, root, ob, cm, pm))


def ignored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    ob, cm, pm = _inputs(spark, data_dir)
    wh = loaded_warehouse(spark, data_dir)
    # Only orders that came again can have been ignored; whether a batch has discounts is a matter of all its rows.
    resent = inc.resent_rows(ob, wh.read("fact_sales"))
    judged = inc.validate(resent, cm, pm, inc.discount_absent(ob))
    return inc.ignored_versions(inc.merged_all_batches(judged), inc.loaded_facts(wh))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.late_orders(merge_versions(spark, data_dir), FIRST_MONTH)


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.integrity_check(loaded_warehouse(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.top_customers(loaded_warehouse(spark, data_dir))


def sales_by_province_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.sales_by_province_month(loaded_warehouse(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.customer_retention(loaded_warehouse(spark, data_dir))
