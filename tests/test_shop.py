"""Web-shop star: Spark jobs against reference SQL, plus edge cases on small
rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import duck, rows_of, sql_rows
from qualstar.jobs import shop
from qualstar.plans import shop as shop_plan
from qualstar.plans import shop_sql

CASES = [
    ("clean_orders", shop.clean_orders, shop_sql.CLEAN_ORDERS_SQL),
    ("dim_customer", shop.customer_dimension, shop_sql.DIM_CUSTOMER_SQL),
    ("dim_product", shop.product_dimension, shop_sql.DIM_PRODUCT_SQL),
    ("fact_sales", shop.load_star, shop_sql.FACT_SALES_SQL),
    ("top_spenders", shop.top_spenders, shop_sql.TOP_SPENDERS_SQL),
    ("stage_counts", shop.stage_counts, shop_sql.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_shop_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert rows_of(job(spark, d)) == sql_rows(duck(d), sql)


RAW_SCHEMA = (
    "src_line bigint, order_id string, customer_name string, email string, product string, category string, "
    "order_date string, quantity bigint, unit_price string, amount string"
)


def test_cleaning_edge_cases(spark):
    rows = [
        (1, "A", "  jane DOE ", " Jane@X.COM", "USB-C hub", "ELECTRONICS", "2026-01-05", 2, "฿1,225.50", None),
        (2, "A", "  jane DOE ", " Jane@X.COM", "USB-C hub", "ELECTRONICS", "2026-01-05", 2, "฿1,225.50", None),
        (3, "A", "jane DOE", " Jane@X.COM", "USB-C hub", "ELECTRONICS", "2026-01-05", 2, "฿1,225.50", None),
        (4, "B", None, None, "ssd 1TB", None, "03/04/2026", 1, "10.00", "10"),
        (5, "C", None, None, "ssd 1TB", None, "13/04/2026", 1, "10.00", "10"),
        (6, "D", "x", "y", "z", "w", "Dec 01, 2025", 3, "1,000.10", "10"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = {r["src_line"]: r for r in shop_plan.clean_orders(raw).collect()}
    assert sorted(clean) == [1, 3, 4, 5, 6]  # the exact repeat is dropped, the padded copy stays
    assert clean[1]["customer_name"] == "Jane Doe" and clean[1]["email"] == "jane@x.com"
    assert clean[1]["product"] == "Usb-C Hub" and clean[1]["category"] == "Electronics"
    assert clean[1]["unit_price"] == 1225.5 and clean[1]["amount"] == 2451.0
    assert clean[4]["customer_name"] == "Unknown" and clean[4]["email"] == "n/a"
    assert clean[4]["category"] == "Uncategorized" and clean[4]["product"] == "Ssd 1Tb"
    assert clean[4]["order_date"] == dt.date(2026, 3, 4)  # month-first when possible
    assert clean[5]["order_date"] == dt.date(2026, 4, 13)  # day-first only when month-first is impossible
    assert clean[6]["order_date"] == dt.date(2025, 12, 1)
    repeated = {r["order_id"]: r["row_count"] for r in shop_plan.repeated_order_ids(shop_plan.clean_orders(raw)).collect()}
    assert repeated == {"A": 2}


def test_unreadable_price_fails_and_keeps_previous_star(spark, scratch):
    good = spark.createDataFrame(
        [(1, "A", "n", "e", "p", "c", "2026-01-05", 1, "5.00", None)], RAW_SCHEMA
    )
    shop_plan.load_star(spark, good, scratch)
    bad = spark.createDataFrame(
        [(1, "A", "n", "e", "p", "c", "2026-01-05", 1, "five", None)], RAW_SCHEMA
    )
    with pytest.raises(Exception):
        shop_plan.load_star(spark, bad, scratch)
    star = shop_plan.current_star(shop_plan.shop_warehouse(spark, scratch))
    assert [tuple(r) for r in star.fact.collect()] == [(1, 1, 1, 5.0)]


def test_unreadable_date_fails(spark):
    raw = spark.createDataFrame([(1, "A", "n", "e", "p", "c", "soon", 1, "5.00", None)], RAW_SCHEMA)
    with pytest.raises(Exception):
        shop_plan.clean_orders(raw).collect()


def test_numbering_is_stable_under_repartitioning(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/web_orders.parquet")
    a = rows_of(shop_plan.dim_customer(shop_plan.clean_orders(raw)))
    b = rows_of(shop_plan.dim_customer(shop_plan.clean_orders(raw.repartition(7, F.rand(3)))))
    assert a == b
    ids = sorted(r[0] for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_key_checks_catch_a_broken_star(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/web_orders.parquet")
    star = shop_plan.build_star(shop_plan.clean_orders(raw))
    assert all(r["violations"] == 0 for r in shop_plan.key_violations(star).collect())
    broken = shop_plan.ShopStar(star.customers.unionByName(star.customers.limit(1)), star.products, star.fact)
    bad = {(r["table_name"], r["rule"]): r["violations"] for r in shop_plan.key_violations(broken).collect()}
    assert bad[("dim_customer", "primary_key")] == 1 and bad[("dim_customer", "unique")] == 1
