"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import pytest

from conftest import data_dir
from helpers import duck, rows_of, sql_rows
from qualstar.jobs import incremental, quality, shop, store
from qualstar.plans import incremental as incremental_plan
from qualstar.plans import quality as quality_plan
from qualstar.plans import shop as shop_plan
from qualstar.plans import store as store_plan

CASES = [
    ("batch_validate", incremental.validate_batches, incremental_plan.VALIDATE_SQL),
    ("reason_summary", incremental.reason_summary, incremental_plan.REASON_SUMMARY_SQL),
    ("read_raw", quality.read_raw, quality_plan.READ_RAW_SQL),
    ("duplicate_counts", quality.duplicate_counts, quality_plan.DUPLICATE_COUNTS_SQL),
    ("standardize_codes", quality.standardize_codes, quality_plan.STANDARDIZE_CODES_SQL),
    ("repeated_order_ids", shop.repeated_order_ids, shop_plan.REPEATED_ORDER_IDS_SQL),
    ("duplicate_sale_ids", store.duplicate_sale_ids, store_plan.DUPLICATE_SALE_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    got = rows_of(job(spark, d))
    want = sql_rows(duck(d), sql)
    assert len(got) == len(want)
    assert got == want
