"""Jobs of the data-quality workflow over the transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualstar.functions.numbers import parse_decimal
from qualstar.operators import profile
from qualstar.plans import quality as q
from qualstar.plans import quality_star
from qualstar.session import scratch_path
from qualstar.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecommerce_raw")


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.read_raw(_raw(spark, data_dir))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_schema(_read(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_missing(_read(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    read = _read(spark, data_dir)
    coerced = read.select(*[parse_decimal(c).alias(c) for c in q.MEASURES])
    return profile.profile_numeric(coerced, list(q.MEASURES))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_distinct(_read(spark, data_dir))


def distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct(_read(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_counts(_read(spark, data_dir))


def impute_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.impute_contacts(_read(spark, data_dir)).select(
        "src_line",
        "customer_id",
        "customer_email",
        "customer_email_original",
        "is_email_imputed",
        "email_impute_flag",
        "province",
        "province_original",
        "is_province_imputed",
        "province_impute_flag",
    )


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.standardize_codes(_read(spark, data_dir)).select(
        "src_line", "gender", "payment_method", "order_status", "is_order_status_valid"
    )


def resolve_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.resolve_order_dates(_read(spark, data_dir)).select("src_line", "order_date", "is_order_date_imputed")


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dedup_transactions(_raw(spark, data_dir)).select("src_line", "transaction_id")


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.identity_conflicts(q.dedup_transactions(_raw(spark, data_dir)))


def email_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.email_name_counts(q.dedup_transactions(_raw(spark, data_dir)))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.identity_clusters(_read(spark, data_dir))


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.reconciled_transactions(_raw(spark, data_dir)).select(
        "src_line",
        "quantity",
        "unit_price",
        "discount_rate",
        "is_quantity_valid",
        "expected_amount",
        "amount_diff",
        "accuracy_flag",
        "transaction_amount_original",
        "transaction_amount",
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.status_counts(q.dedup_transactions(_raw(spark, data_dir)))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.iqr_bounds(q.reconciled_transactions(_raw(spark, data_dir)))


def iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.iqr_bounds_approx(q.reconciled_transactions(_raw(spark, data_dir)))


def _capped(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = q.reconciled_transactions(_raw(spark, data_dir)).checkpoint(eager=True)
    return q.cap_outliers(rec, q.iqr_bounds(rec))


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capped(spark, data_dir).select("src_line", "is_outlier", "transaction_amount_before_cap", "transaction_amount")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.box_stats(_capped(spark, data_dir))


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.tag_late_loads(q.dedup_transactions(_raw(spark, data_dir))).select(
        "src_line", "order_date_dt", "load_timestamp_dt", "load_delay_hours", "is_late"
    )


def timeliness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.timeliness_summary(q.tag_late_loads(q.dedup_transactions(_raw(spark, data_dir))))


def customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.customer_contacts(_read(spark, data_dir))


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.code_spellings(_read(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; exports land in a fresh folder under the checkpoint root."""
    return q.run_quality_job(_raw(spark, data_dir), scratch_path(spark, "quality-export"), report=lambda s: None)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    rec = q.reconciled_transactions(raw).checkpoint(eager=True)
    clean = q.clean_transactions(raw, rec).checkpoint(eager=True)
    return q.quality_report(raw, clean)


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transactions as a star in a fresh warehouse; returns the fact as stored."""
    root = scratch_path(spark, "quality-star")
    clean = q.clean_transactions(_raw(spark, data_dir)).checkpoint()
    return quality_star.load_star(spark, clean, q.customer_contacts(_read(spark, data_dir)), root).fact
