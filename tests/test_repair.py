"""Repair of quarantined orders: recovered rows against reference SQL, a second
run, a stop before the commit, and corrections on hand-built rows."""

import datetime as dt

import pytest
from conftest import data_dir
from helpers import duck, rows_of, sql_rows

from qualstar.plans import incremental as inc
from qualstar.plans import repair
from qualstar.sources.tables import read_table

TABLES = ("order_batches", "customer_master", "product_master")


def contents(wh):
    return [rows_of(t) for t in (inc.fact_table(wh), inc.quarantine_table(wh), wh.read("dim_date"))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_orders(spark, scratch, scale):
    d = data_dir(scale)
    tables = [read_table(spark, d, t) for t in TABLES]
    wh = inc.run_incremental(spark, scratch, *tables)
    facts, quarantine, dates = contents(wh)

    def stop(step):
        raise RuntimeError(step)

    with pytest.raises(RuntimeError, match="written"):
        repair.repair_quarantine(wh, tables[0], stop)
    assert contents(wh) == [facts, quarantine, dates]

    inserted = repair.repair_quarantine(wh, tables[0])
    got = rows_of(inserted)
    assert got == sql_rows(duck(d), repair.REPAIRED_SQL) and got
    after, left, more_dates = contents(wh)
    assert rows_of(inserted.drop("source_batch")) == sorted(set(after) - set(facts), key=repr) and set(facts) < set(after)
    assert set(dates) <= set(more_dates) and {r[1] for r in after} <= {r[0] for r in more_dates}
    assert len(left) < len(quarantine)
    assert all(r["violations"] == 0 for r in inc.integrity_check(wh).collect())
    assert repair.repair_quarantine(wh, tables[0]).count() == 0
    assert contents(wh) == [after, left, more_dates]


def test_only_spelling_is_corrected(spark, scratch):
    # Made-up orders for the test.
    good = ("C1", "P1", "2025-07-03 10:00:00", "2", "10", "5")
    rows = [
        ("b1", "O1", *good),
        ("b1", "O2", " c1\t", "p1 ", good[2], " 3 ", "1,290.00", "10%"),
        ("b1", "O3", "C1", "P1", good[2], "2", "12,90", "5"),
        ("b1", "O4", "C1", "P1", "2025-02-30", "2", "10", "5%"),
        ("b1", None, "c1", "P1", good[2], "2", "10", "5"),
        ("b1", "O1", "c1", *good[1:]),
        ("b2", "O2", "c1", *good[1:]),
        ("b2", "O5", "c1", "P1", good[2], "2", "10", None),
        ("b2", "O6", "C1", "P1", good[2], "2", "10", "5"),
        ("b3", "O7", "c1", "P1", good[2], "1,000", "10", None),
    ]
    schema = "src_line long, updated_at timestamp_ntz, batch_name string, order_id string, customer_id string, product_id string, order_datetime string, quantity string, unit_price string, discount_pct string"
    orders = spark.createDataFrame([(k, dt.datetime(2025, 7, 4), *r) for k, r in enumerate(rows, 1)], schema)
    customers = spark.createDataFrame([("C1", "A", "B", "C")], "customer_id string, customer_name string, province string, segment string")
    products = spark.createDataFrame([("P1", "A", "B")], "product_id string, product_name string, category string")
    wh = inc.run_incremental(spark, scratch, orders, customers, products)
    got = {r.order_id: (r.source_batch, r.quantity, r.net_amount) for r in repair.repair_quarantine(wh, orders).collect()}
    assert got == {"O2": ("b1", 3, 3483.0), "O7": ("b3", 1000, 10000.0)}
    left = {(r.order_id, r.source_batch) for r in inc.visible_quarantine(wh).collect()}
    assert left == {("O3", "b1"), ("O4", "b1"), (None, "b1"), ("O5", "b2")}
    inc.run_incremental(spark, scratch, orders, customers, products)  # a replay brings nothing back
    assert {(r.order_id, r.source_batch) for r in inc.visible_quarantine(wh).collect()} == left
