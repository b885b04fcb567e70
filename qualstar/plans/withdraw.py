"""Withdrawal of a faulty batch from the loaded retail warehouse.

A supplier recalls an extract after it was loaded. Taking its rows out is not enough: the load
is insert-only, so orders that later batches sent again were ignored and must now come from
there, while dates first seen in the batch may still be needed by others.

Nothing is deleted in place. The withdrawal writes what has to stay under its own attempt, and
its log row names the attempts that it replaces. That row is written last, so all changes become
visible together, and a withdrawal that stops before has changed nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualstar.plans.incremental import (
    FACT_COLUMNS,
    committed_runs,
    derive,
    discount_absent,
    fill_absent_columns,
    merge_versions,
    resent_rows,
    validate,
)
from qualstar.plans.incremental_sql import MERGE_VERSIONS_SQL, SEED_CUSTOMERS_SQL, SEED_PRODUCTS_SQL
from qualstar.session import stored
from qualstar.sources.warehouse import ATTEMPT, Warehouse, new_attempt, now_ntz


def _sourced_facts(wh: Warehouse) -> DataFrame:
    return wh.read("fact_sales").select("order_id", "source_batch", *[c for c in FACT_COLUMNS if c != "order_id"])


def withdraw_batch(wh: Warehouse, order_batches: DataFrame, batch: str, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Leave the warehouse as if ``batch`` had never arrived; returns the whole fact with the
    ``source_batch`` of every order.

    ``order_batches`` holds the source rows of the loaded batches. Orders that the batch had
    loaded come from the next batch with a valid version. Customers, products and the run log
    stay as they are. A batch that is not loaded, or no longer, changes nothing. ``on_step`` is
    called with ``"written"`` before the commit.
    """
    visible = wh.committed()
    runs = {r[ATTEMPT]: r["batch_name"] for r in committed_runs(wh).collect() if r[ATTEMPT] in visible}
    # Repairs and earlier withdrawals can hold rows of several batches; the others' are written again.
    mixed = [a for a in visible if a not in runs]
    holders = [
        wh.read_all(t).where(F.col(ATTEMPT).isin(mixed) & (F.col("source_batch") == batch)).select(ATTEMPT)
        for t in ("fact_sales", "quarantine_removed")
    ]
    mixed = [r[0] for r in holders[0].union(holders[1]).distinct().collect()]
    replaced = [a for a, b in runs.items() if b == batch] + mixed
    if not replaced:
        return _sourced_facts(wh)

    kept = [a for a in visible if a not in replaced]
    customers, products = wh.read("dim_customer", kept), wh.read("dim_product", kept)
    others = fill_absent_columns(order_batches).where(F.col("batch_name").isin(sorted(set(runs.values()) - {batch})))
    # Every other order is in the fact from the batch itself, and so is its date.
    resent = resent_rows(others, wh.read("fact_sales", visible))
    valid = derive(validate(resent, customers, products, discount_absent(others)).where("is_valid"))
    merged = stored(merge_versions(valid).withColumnRenamed("batch_name", "source_batch"), "resent-orders")

    old = wh.read("fact_sales", replaced)
    orphaned = merged.join(old.where(F.col("source_batch") == batch).select("order_id"), "order_id", "left_semi")
    following = orphaned.groupBy("order_id").agg(F.min_by(F.struct(*merged.columns), "source_batch").alias("next")).select("next.*")
    others_facts = old.where(F.col("source_batch") != batch)
    attempt = new_attempt()
    loaded = following.select(*old.columns)
    wh.write("fact_sales", loaded.unionByName(others_facts), attempt)

    used = merged.select("date_key").union(wh.read("fact_sales", kept).select("date_key")).union(others_facts.select("date_key"))
    wh.write("dim_date", wh.read("dim_date", replaced).join(used.distinct(), "date_key", "left_semi"), attempt)
    wh.write("quarantine_removed", wh.read("quarantine_removed", replaced).where(F.col("source_batch") != batch), attempt)
    if on_step:
        on_step("written")
    row = {"batch_name": batch, "withdrawn_at": now_ntz(), "replaces": replaced, "status": "SUCCESS"}
    wh.append_log("withdrawal_log", row, attempt)
    return _sourced_facts(wh)


# --- reference SQL (DuckDB) used by the tests ---------------------------------

#: The fact without the sixth batch: every order from the first of the other batches that has it.
WITHOUT_SIXTH_BATCH_SQL = f"""
WITH remaining AS MATERIALIZED (SELECT * FROM order_batches WHERE batch_name <> 'orders_batch_06'),
merged AS ({MERGE_VERSIONS_SQL.replace("order_batches", "remaining")})
SELECT m.order_id, m.batch_name AS source_batch, m.date_key, c.customer_key, p.product_key, m.quantity, m.unit_price,
    m.discount_pct, m.gross_amount, m.net_amount, m.payment_method, m.sales_channel, m.updated_at
FROM (SELECT * FROM merged QUALIFY batch_name = min(batch_name) OVER (PARTITION BY order_id)) m
JOIN ({SEED_CUSTOMERS_SQL}) c ON m.customer_id = c.customer_id
JOIN ({SEED_PRODUCTS_SQL}) p ON m.product_id = p.product_id
"""
