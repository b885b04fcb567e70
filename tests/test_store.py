"""Store star: Spark jobs against reference SQL, constraint checks and the
checked, all-or-nothing load."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import duck, rows_of, sql_rows
from qualstar.jobs import store
from qualstar.operators.constraints import ConstraintError
from qualstar.plans import store as store_plan
from qualstar.plans import store_sql

CASES = [
    ("region_fill", store.region_fill, store_sql.REGION_FILL_SQL),
    ("clean_sales", store.clean_sales, store_sql.CLEAN_SALES_SQL),
    ("dim_location", store.location_dimension, store_sql.DIM_LOCATION_SQL),
    ("dim_product", store.product_dimension, store_sql.DIM_PRODUCT_SQL),
    ("dim_date", store.date_dimension, store_sql.DIM_DATE_SQL),
    ("fact_sales", store.load_star, store_sql.FACT_SALES_SQL),
    ("top_branch_products", store.top_branch_products, store_sql.TOP_BRANCH_PRODUCTS_SQL),
    ("stage_counts", store.stage_counts, store_sql.STAGE_COUNTS_SQL),
    ("region_conflicts", store.region_conflicts, store_sql.REGION_CONFLICTS_SQL),
    ("product_category_conflicts", store.product_category_conflicts, store_sql.PRODUCT_CATEGORY_CONFLICTS_SQL),
    ("sales_by_region_month", store.sales_by_region_month, store_sql.SALES_BY_REGION_MONTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_store_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert rows_of(job(spark, d)) == sql_rows(duck(d), sql)


def test_location_dimension_is_sorted(spark):
    codes = [r[0] for r in store.location_dimension(spark, data_dir("sf0.01")).collect()]
    assert codes == sorted(codes)


def test_constraints_clean_star_has_no_violations(spark):
    report = store.constraint_violations(spark, data_dir("sf0.01"))
    rows = report.collect()
    assert len(rows) == 17
    assert all(r["violations"] == 0 for r in rows)


RAW = (
    "src_line bigint, sale_id string, store_code string, branch string, province string, region string, "
    "product_name string, category string, sale_date string, quantity string, unit_price string, "
    "discount_percent string"
)


def _raw(spark, discount="10"):
    rows = [
        (1, "S1", " bkk-001", "green   valley 1", "nan", "", "usb-c hub", "IT", "06/01/2026", "2", "100", discount),
        (2, "S1", "BKK-001", "x", "y", "North", "z", "c", "07/01/2026", "5", "1", "0"),
        (3, "S2", "BKK-001", "None", "NONE", "north", "usb-c hub", "Other", "2026-01-07", "1.5", "abc", None),
        (4, "S3", "BKK-001", "b", "p", "South", "q", "c", "30/02/2026", "1", "1", "0"),
        (5, "S4", "bkk-002", "b", "p", None, "q", "c", "07-01-2026", "0.5", "1", "0"),
        (6, "S5", "bkk-002", "b", "p", "nan", "q", "c", "07/01/2026 10:30", "3", "2", "N/A"),
    ]
    return spark.createDataFrame(rows, RAW)


def test_cleaning_edge_cases(spark):
    clean = {r["sale_id"]: r for r in store_plan.clean_sales(_raw(spark)).collect()}
    assert sorted(clean) == ["S1", "S2", "S5"]  # S3 impossible date, S4 quantity truncates to 0
    s1 = clean["S1"]
    assert (s1["store_code"], s1["branch"], s1["province"]) == ("BKK-001", "Green Valley 1", "Unknown")
    assert s1["region"] == "North" and s1["product_name"] == "Usb-C Hub"  # first non-empty region of the store
    assert str(s1["sale_date"]) == "2026-01-06"
    s2 = clean["S2"]
    assert (s2["branch"], s2["province"], s2["quantity"], s2["unit_price"]) == ("Unknown", "None", 1, 0.0)
    assert clean["S5"]["region"] == "Unknown" and clean["S5"]["discount_percent"] == 0.0


def test_failed_check_keeps_previous_tables(spark, scratch):
    store_plan.load_star(spark, _raw(spark), scratch, report=lambda s: None)
    with pytest.raises(ConstraintError):
        store_plan.load_star(spark, _raw(spark, discount="150"), scratch, report=lambda s: None)
    star = store_plan.current_star(store_plan.store_warehouse(spark, scratch))
    assert sorted(r["discount_percent"] for r in star.fact.collect()) == [0.0, 0.0, 10.0]


def test_product_codes_widen_past_999(spark):
    rows = [(i, f"S{i}", "A-1", "b", "p", "r", f"item {i:04d}", "c", "01/01/2026", "1", "1", "0") for i in range(1, 1002)]
    products = store_plan.dim_product(store_plan.clean_sales(spark.createDataFrame(rows, RAW)))
    ids = sorted(r[0] for r in products.collect())
    assert ids[0] == "PROD-001" and "PROD-1000" in ids and "PROD-1001" in ids


def test_results_stable_under_repartitioning(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/store_sales_log.parquet")
    a = rows_of(store_plan.dim_product(store_plan.clean_sales(raw)))
    b = rows_of(store_plan.dim_product(store_plan.clean_sales(raw.repartition(5, F.rand(11)))))
    assert a == b
