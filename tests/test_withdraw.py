"""Withdrawal of a loaded batch: against a warehouse that never saw it and against reference
SQL, a stop before the commit, a second run, and a withdrawal after a repair."""

import pytest
from conftest import data_dir
from helpers import duck, rows_of, sql_rows

from qualstar.plans import incremental as inc
from qualstar.plans import repair, withdraw
from qualstar.sources.tables import read_table

TABLES = ("order_batches", "customer_master", "product_master")
BATCH = "orders_batch_06"


def contents(wh):
    facts = inc.loaded_facts(wh)
    return [rows_of(t) for t in (facts.select(sorted(facts.columns)), inc.quarantine_table(wh), wh.read("dim_date"))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_as_if_it_had_never_arrived(spark, scratch, scale):
    d = data_dir(scale)
    orders, *masters = [read_table(spark, d, t) for t in TABLES]
    wh = inc.run_incremental(spark, f"{scratch}/all", orders, *masters)
    before, log = contents(wh), rows_of(inc.run_log(wh))

    def stop(step):
        raise RuntimeError(step)

    with pytest.raises(RuntimeError, match="written"):
        withdraw.withdraw_batch(wh, orders, BATCH, stop)
    withdraw.withdraw_batch(wh, orders, "never arrived")
    assert contents(wh) == before

    facts = withdraw.withdraw_batch(wh, orders, BATCH)
    assert rows_of(facts) == sql_rows(duck(d), withdraw.WITHOUT_SIXTH_BATCH_SQL)
    after = contents(wh)
    assert after == contents(inc.run_incremental(spark, f"{scratch}/rest", orders.where(f"batch_name <> '{BATCH}'"), *masters))
    withdraw.withdraw_batch(wh, orders, BATCH)
    assert contents(wh) == after and rows_of(inc.run_log(wh)) == log


def test_orders_dates_and_repairs_of_several_batches(spark, scratch):
    # Made-up orders for the test.
    rows = [
        ("b1", "O1", "C1", "2025-07-03 10:00:00"),
        ("b2", "O2", "C1", "2025-08-01 10:00:00"),  # sent again by b3 with another date
        ("b2", "O3", "C1", "2025-08-02 10:00:00"),  # in no other batch, but O5 has its date
        ("b2", "O4", " c1", "2025-08-03 10:00:00"),  # loaded by the repair
        ("b3", "O2", "C1", "2025-09-01 10:00:00"),
        ("b3", "O5", "C1", "2025-08-02 12:00:00"),
        ("b3", "O6", "c1 ", "2025-08-04 10:00:00"),  # loaded by the repair
    ]
    columns = "batch_name string, order_id string, customer_id string, order_datetime string"
    orders = spark.createDataFrame(rows, columns).selectExpr(
        "*", "'P1' product_id", "'2' quantity", "'10' unit_price", "'5' discount_pct", "cast(hash(order_id, batch_name) as long) src_line"
    )
    customers = spark.createDataFrame([("C1", "Ann")], "customer_id string, customer_name string")
    products = spark.createDataFrame([("P1", "Pen")], "product_id string, product_name string")
    masters = [
        m.selectExpr("*", *[f"cast(null as string) {f.name}" for f in inc.SCHEMAS[t].fields if f.name not in (*m.columns, k)])
        for m, t, k in ((customers, "dim_customer", "customer_key"), (products, "dim_product", "product_key"))
    ]
    wh = inc.run_incremental(spark, scratch, orders, *masters)
    repair.repair_quarantine(wh, orders)
    assert {r.order_id for r in inc.loaded_facts(wh).collect()} == {"O1", "O2", "O3", "O4", "O5", "O6"}
    facts = withdraw.withdraw_batch(wh, orders, "b2")
    assert {(r.order_id, r.source_batch) for r in facts.collect()} == {("O1", "b1"), ("O2", "b3"), ("O5", "b3"), ("O6", "b3")}
    assert sorted(r.date_key for r in wh.read("dim_date").collect()) == [20250703, 20250802, 20250804, 20250901]
    assert inc.quarantine_table(wh).isEmpty()
    # The batch can be loaded again, and the orders of the others stay where they are.
    inc.load_batches(wh, orders, ["b2"])
    assert {(r.order_id, r.loaded_batch) for r in inc.loaded_facts(wh).collect()} >= {("O2", "b3"), ("O3", "b2")}
    assert [r.order_id for r in inc.quarantine_table(wh).collect()] == ["O4"]
