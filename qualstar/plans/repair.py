"""Repair of quarantined orders that were rejected for how they were written.

Source systems deliver ids with stray spaces or in lower case, prices with
thousands separators and discounts with a percent sign. Such rows land in the
quarantine although nothing about the order is wrong. The repair takes the
source rows behind the quarantine, corrects the spelling of ids and numbers,
and judges them again by the rules of the load. Orders recovered this way are
inserted if no batch has loaded them yet, and their rows leave the quarantine.

Nothing is deleted in place. The repair writes the new facts and dates and one
marker for every repaired row under its own attempt; its log row, written
last, makes them visible together. A repair that stops before that has
changed nothing, and one that is run again finds nothing left to insert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualstar.functions.text import strip
from qualstar.plans.incremental import (
    FACT_COLUMNS,
    VALIDATE_SQL,
    date_rows,
    derive,
    discount_absent,
    fill_absent_columns,
    merge_versions,
    new_orders,
    quarantined_rows,
    validate,
)
from qualstar.plans.incremental_sql import FACT_SALES_SQL, MERGE_VERSIONS_SQL, SEED_CUSTOMERS_SQL, SEED_PRODUCTS_SQL
from qualstar.session import stored
from qualstar.sources.warehouse import Warehouse, new_attempt, now_ntz

#: A number whose commas group its digits in threes, such as 1,290.00.
GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?%?$"


def _ungrouped(text: Column) -> Column:
    return F.when(text.rlike(GROUPED), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def corrected_spelling(rows: DataFrame) -> DataFrame:
    """Order rows with ids stripped and upper-cased, and numbers stripped and without
    commas that group digits; a discount also loses a final percent sign."""
    number = {c: _ungrouped(strip(F.col(c))) for c in ("quantity", "unit_price", "discount_pct")}
    number["discount_pct"] = F.regexp_replace(number["discount_pct"], r"%$", "")
    return rows.withColumns({c: F.upper(strip(F.col(c))) for c in ("customer_id", "product_id")} | number)


def repair_quarantine(wh: Warehouse, order_batches: DataFrame, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Correct the quarantined rows of ``order_batches`` and load the orders they hold.

    Returns the inserted orders: ``source_batch`` and the fact's columns. An order
    recovered from several batches comes from the first. Rows without an order id
    stay in the quarantine, as do rows that still break a rule. ``on_step`` is
    called with ``"written"`` before the commit.
    """
    visible = wh.committed()
    customers, products = wh.read("dim_customer", visible), wh.read("dim_product", visible)
    source = fill_absent_columns(order_batches)
    rejected = quarantined_rows(wh).select(F.col("source_batch").alias("batch_name"), "src_line")
    again = corrected_spelling(source.join(rejected, ["batch_name", "src_line"], "left_semi"))
    # Whether a batch has discounts at all is a matter of all its rows, not of the rejected ones.
    judged = validate(again, customers, products, discount_absent(source))
    repaired = stored(derive(judged.where(F.col("is_valid") & F.col("order_id").isNotNull())), "repaired")

    merged = merge_versions(repaired).withColumnRenamed("batch_name", "source_batch")
    first = merged.groupBy("order_id").agg(F.min_by(F.struct(*merged.columns), "source_batch").alias("first")).select("first.*")
    fresh = stored(new_orders(first, wh.read("fact_sales", visible)), "recovered")
    attempt = new_attempt()
    wh.write("fact_sales", fresh, attempt)
    new_dates = date_rows(fresh).join(wh.read("dim_date", visible).select("date_key"), "date_key", "left_anti")
    wh.write("dim_date", new_dates, attempt)
    wh.write("quarantine_removed", repaired.withColumnRenamed("batch_name", "source_batch"), attempt)
    if on_step:
        on_step("written")
    row = {"repaired_at": now_ntz(), "rows_repaired": repaired.count(), "rows_loaded": fresh.count(), "status": "SUCCESS"}
    wh.append_log("repair_log", row, attempt)
    return wh.read("fact_sales", [attempt]).select("source_batch", *FACT_COLUMNS)


# --- reference SQL (DuckDB) used by the tests ---------------------------------


def _sql_spelling(col: str) -> str:
    s = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    s = rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\.[0-9]*)?%?') THEN replace({s}, ',', '') ELSE {s} END"
    return rf"regexp_replace({s}, '%$', '')" if col == "discount_pct" else s


# The rules of the load, applied to the corrected rows. One row for each batch that
# has discounts keeps such a batch from counting as one without; it is never valid.
_CORRECTED = rf"""
SELECT o.* REPLACE (
    upper(regexp_replace(o.customer_id, '^\s+|\s+$', '', 'g')) AS customer_id,
    upper(regexp_replace(o.product_id, '^\s+|\s+$', '', 'g')) AS product_id,
    {_sql_spelling('quantity')} AS quantity, {_sql_spelling('unit_price')} AS unit_price,
    {_sql_spelling('discount_pct')} AS discount_pct)
FROM order_batches o JOIN ({VALIDATE_SQL}) v USING (src_line) WHERE NOT v.is_valid
UNION ALL
SELECT o.* REPLACE (NULL AS customer_id, -1 - o.src_line AS src_line) FROM order_batches o
WHERE o.src_line IN (SELECT min(src_line) FROM order_batches WHERE discount_pct IS NOT NULL GROUP BY batch_name)
"""


REPAIRED_SQL = f"""
WITH loaded AS MATERIALIZED ({FACT_SALES_SQL}),
corrected AS MATERIALIZED ({_CORRECTED}),
merged AS ({MERGE_VERSIONS_SQL.replace("order_batches", "corrected")})
SELECT m.batch_name AS source_batch, m.order_id, m.date_key, c.customer_key, p.product_key, m.quantity, m.unit_price,
    m.discount_pct, m.gross_amount, m.net_amount, m.payment_method, m.sales_channel, m.updated_at
FROM (SELECT * FROM merged QUALIFY batch_name = min(batch_name) OVER (PARTITION BY order_id)) m
JOIN ({SEED_CUSTOMERS_SQL}) c ON m.customer_id = c.customer_id
JOIN ({SEED_PRODUCTS_SQL}) p ON m.product_id = p.product_id
WHERE m.order_id NOT IN (SELECT order_id FROM loaded)
"""
