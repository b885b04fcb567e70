"""Jobs of the store star: cleaning, dimensions, checked load and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualstar.plans import store
from qualstar.session import checkpoint_root, scratch_path
from qualstar.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_sales_log")


def _star(spark: SparkSession, data_dir: str) -> store.StoreStar:
    """The star, built from sales that are cleaned once."""
    checkpoint_root(spark)
    return store.build_star(store.clean_sales(_raw(spark, data_dir)).checkpoint())


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.duplicate_sale_ids(_raw(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.clean_sales(_raw(spark, data_dir))


def region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.region_fill(store.first_rows(_raw(spark, data_dir)))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.dim_location(store.clean_sales(_raw(spark, data_dir)))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.dim_product(store.clean_sales(_raw(spark, data_dir)))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.dim_date(store.clean_sales(_raw(spark, data_dir)))


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked full refresh of the store star into a fresh warehouse; returns the fact as stored."""
    return store.load_star(spark, _raw(spark, data_dir), scratch_path(spark, "store-star")).fact


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.constraint_violations(_star(spark, data_dir))


def top_branch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.top_branch_products(_star(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    checkpoint_root(spark)
    clean = store.clean_sales(raw).checkpoint()
    return store.stage_counts(raw, clean, store.build_star(clean))


def region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.region_conflicts(_raw(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.product_category_conflicts(_raw(spark, data_dir))


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.sales_by_region_month(_star(spark, data_dir))
