"""Jobs of the web-shop star: cleaning, dimensions, full-refresh load and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualstar.plans import shop
from qualstar.session import checkpoint_root, scratch_path
from qualstar.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_orders")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.clean_orders(_raw(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.dim_customer(shop.clean_orders(_raw(spark, data_dir)))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.dim_product(shop.clean_orders(_raw(spark, data_dir)))


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the shop star into a fresh warehouse; returns the fact as stored."""
    return shop.load_star(spark, _raw(spark, data_dir), scratch_path(spark, "shop-star")).fact


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    star = shop.build_star(shop.clean_orders(_raw(spark, data_dir)))
    return shop.top_spenders(star.fact, star.customers)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.repeated_order_ids(shop.clean_orders(_raw(spark, data_dir)))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    checkpoint_root(spark)
    clean = shop.clean_orders(raw).checkpoint()
    star = shop.build_star(clean)
    return shop.stage_counts(raw, clean, star.customers, star.products, star.fact)
