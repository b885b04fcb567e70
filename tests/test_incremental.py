"""Incremental retail load: per-batch validation and merging against
reference SQL, the loaded warehouse against the closed form of insert-only
loading, and replay and resume behaviour."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import duck, rows_of, sql_rows
from qualstar.jobs import incremental
from qualstar.plans import incremental as inc
from qualstar.plans import incremental_sql as isql
from qualstar.session import checkpoint_root
from qualstar.sources.tables import read_table
from qualstar.streaming.incremental_stream import order_stream, stream_load

RUN_LOG_COUNTS = ["run_id", "batch_name", "rows_read", "rows_valid", "rows_rejected", "rows_loaded", "status"]

CASES = [
    ("valid_orders", incremental.valid_orders, isql.VALID_ORDERS_SQL),
    ("merge_versions", incremental.merge_versions, isql.MERGE_VERSIONS_SQL),
    ("late_orders", incremental.late_orders, isql.LATE_ORDERS_SQL),
    ("latest_state", incremental.latest_order_state, isql.LATEST_STATE_SQL),
    ("seed_customers", incremental.seed_customers, isql.SEED_CUSTOMERS_SQL),
    ("seed_products", incremental.seed_products, isql.SEED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_batch_stages_match_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert rows_of(job(spark, d)) == sql_rows(duck(d), sql)


def _inputs(spark, d):
    return read_table(spark, d, "order_batches"), read_table(spark, d, "customer_master"), read_table(spark, d, "product_master")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark):
    import tempfile

    d = data_dir(request.param)
    root = tempfile.mkdtemp(prefix="qualstar-retail-")
    wh = inc.run_incremental(spark, root, *_inputs(spark, d), export_dir=f"{root}/export")
    return d, root, wh


def test_fact_matches_insert_only_closed_form(spark, loaded):
    d, _, wh = loaded
    assert rows_of(inc.fact_table(wh)) == sql_rows(duck(d), isql.FACT_SALES_SQL)


def test_quarantine(spark, loaded):
    d, _, wh = loaded
    assert rows_of(inc.quarantine_table(wh)) == sql_rows(duck(d), isql.QUARANTINE_SQL)


def test_date_dimension(spark, loaded):
    d, _, wh = loaded
    assert rows_of(wh.read("dim_date")) == sql_rows(duck(d), isql.DIM_DATE_SQL)


def test_run_log(spark, loaded):
    d, _, wh = loaded
    log = inc.run_log(wh)
    assert rows_of(log.select(*RUN_LOG_COUNTS)) == sql_rows(duck(d), isql.RUN_LOG_COUNTS_SQL)
    assert log.where("started_at > ended_at").count() == 0


def test_reports(spark, loaded):
    d, _, wh = loaded
    con = duck(d)
    assert rows_of(inc.top_customers(wh)) == sql_rows(con, isql.TOP_CUSTOMERS_SQL)
    assert rows_of(inc.sales_by_province_month(wh)) == sql_rows(con, isql.SALES_BY_PROVINCE_MONTH_SQL)
    assert rows_of(inc.customer_retention(wh)) == sql_rows(con, isql.CUSTOMER_RETENTION_SQL)
    assert all(r["violations"] == 0 for r in inc.integrity_check(wh).collect())


def test_ignored_versions(spark, loaded):
    d, _, wh = loaded
    ob, cm, pm = _inputs(spark, d)
    merged = inc.merged_all_batches(inc.all_batches_validated(ob, cm, pm))
    assert rows_of(inc.ignored_versions(merged, inc.loaded_facts(wh))) == sql_rows(duck(d), isql.IGNORED_VERSIONS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ignored_versions_need_only_the_rows_of_resent_orders(spark, scale):
    d = data_dir(scale)
    assert rows_of(incremental.ignored_versions(spark, d)) == sql_rows(duck(d), isql.IGNORED_VERSIONS_SQL)


def test_resent_rows(spark):
    rows = spark.createDataFrame([("b1", "O1", 1), ("b2", "O1", 2), ("b2", "O1", 3), ("b2", "O2", 4), ("b2", None, 5)], "batch_name string, order_id string, src_line int")
    facts = spark.createDataFrame([("O1", "b1"), ("O2", "b2")], "order_id string, source_batch string")
    assert {r["src_line"] for r in inc.resent_rows(rows, facts).collect()} == {2, 3}


def test_exports(spark, loaded):
    _, root, wh = loaded
    quarantine = spark.read.option("header", True).csv(f"{root}/export/quarantine")
    assert quarantine.count() == inc.quarantine_table(wh).count()
    assert spark.read.option("header", True).csv(f"{root}/export/pipeline_run_log").count() == inc.run_log(wh).count()


def test_replay_changes_only_the_run_log(spark, scratch):
    d = data_dir("sf0.001")
    ins = _inputs(spark, d)
    wh = inc.run_incremental(spark, scratch, *ins)
    before = [rows_of(t) for t in (inc.fact_table(wh), inc.quarantine_table(wh), wh.read("dim_date"), wh.read("dim_customer"))]
    wh = inc.run_incremental(spark, scratch, *ins)
    after = [rows_of(t) for t in (inc.fact_table(wh), inc.quarantine_table(wh), wh.read("dim_date"), wh.read("dim_customer"))]
    assert before == after
    log = inc.run_log(wh).orderBy("run_id").collect()
    k = len(log) // 2
    assert [r["run_id"] for r in log] == list(range(1, 2 * k + 1))
    for first, again in zip(log[:k], log[k:]):
        assert again["batch_name"] == first["batch_name"]
        assert (again["rows_read"], again["rows_valid"], again["rows_rejected"]) == (
            first["rows_read"],
            first["rows_valid"],
            first["rows_rejected"],
        )
        assert again["rows_loaded"] == 0 and again["status"] == "SUCCESS"


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_step", ["written", "committed"])
def test_resume_after_stop_matches_uninterrupted_run(spark, scratch, stop_step):
    import tempfile

    d = data_dir("sf0.001")
    ins = _inputs(spark, d)
    reference = inc.run_incremental(spark, tempfile.mkdtemp(prefix="qualstar-ref-"), *ins)
    target = inc.batch_names(ins[0])[3]

    def stop(batch, step):
        if batch == target and step == stop_step:
            raise Stop(step)

    with pytest.raises(Stop):
        inc.run_incremental(spark, scratch, *ins, on_step=stop)
    wh = inc.run_incremental(spark, scratch, *ins, resume=True)
    assert rows_of(inc.fact_table(wh)) == rows_of(inc.fact_table(reference))
    assert rows_of(inc.quarantine_table(wh)) == rows_of(inc.quarantine_table(reference))
    assert rows_of(wh.read("dim_date")) == rows_of(reference.read("dim_date"))
    ok = inc.run_log(wh).where(F.col("status") == "SUCCESS").select("batch_name", "rows_valid", "rows_rejected", "rows_loaded")
    assert rows_of(ok) == rows_of(inc.run_log(reference).select("batch_name", "rows_valid", "rows_rejected", "rows_loaded"))
    # A stop before a commit fails that batch; a stop right after a commit fails none.
    assert inc.run_log(wh).where(F.col("status") == "FAILED").count() == (1 if stop_step == "written" else 0)
    ok_before = inc.run_log(wh).where(F.col("status") == "SUCCESS").orderBy("run_id").collect()
    assert [r["batch_name"] for r in ok_before] == inc.batch_names(ins[0])


def test_stop_inside_a_batch_hides_its_rows(spark, scratch):
    ob, cm, pm = _inputs(spark, data_dir("sf0.001"))
    names = inc.batch_names(ob)[:3]
    few = ob.where(F.col("batch_name").isin(names))

    def stop(batch, step):
        if (batch, step) == (names[1], "quarantined"):
            raise Stop(step)

    with pytest.raises(Stop):
        inc.run_incremental(spark, scratch, few, cm, pm, on_step=stop)
    wh = inc.open_warehouse(spark, scratch)
    assert {r["source_batch"] for r in inc.quarantine_table(wh).collect()} <= {names[0]}
    wh = inc.run_incremental(spark, scratch, few, cm, pm, resume=True)
    log = [(r["batch_name"], r["status"]) for r in inc.run_log(wh).orderBy("run_id").collect()]
    assert log == [(names[0], "SUCCESS"), (names[1], "FAILED"), (names[1], "SUCCESS"), (names[2], "SUCCESS")]
    assert wh.read("fact_sales").count() == wh.read("fact_sales").select("order_id").distinct().count()


# Made-up orders: extracts without discount_pct and order_datetime.
ORDER = "order_id string, customer_id string, product_id string, order_date string, quantity string, unit_price string, " \
    "payment_method string, sales_channel string, updated_at timestamp_ntz, src_line bigint, batch_name string"


def _small_masters(spark):
    cm = spark.createDataFrame([("C1", "Ann", "North", "Home")], "customer_id string, customer_name string, province string, segment string")
    pm = spark.createDataFrame([("P1", "Pen", "Office")], "product_id string, product_name string, category string")
    return cm, pm


def _order(order_id, batch, price="2"):
    return (order_id, "C1", "P1", "2026-01-02", "3", price, "cash", "web", None, 1, batch)


def test_bad_batch_leaves_the_ones_before_loaded(spark, scratch):
    good = spark.createDataFrame([_order("O1", "b1"), _order("O2", "b2"), _order("O3", "b3")], ORDER)
    price = F.when(F.col("batch_name") == "b3", F.raise_error(F.lit("unreadable"))).otherwise(F.col("unit_price"))
    masters = _small_masters(spark)
    wh = inc.open_warehouse(spark, scratch)
    inc.seed_customers(wh, masters[0])
    inc.seed_products(wh, masters[1])
    with pytest.raises(Exception, match="unreadable"):
        inc.load_batches(wh, good.withColumn("unit_price", price), ["b1", "b2", "b3"])
    assert [(r["batch_name"], r["status"]) for r in inc.run_log(wh).orderBy("run_id").collect()] == [
        ("b1", "SUCCESS"),
        ("b2", "SUCCESS"),
        ("b3", "FAILED"),
    ]
    assert {r["order_id"] for r in inc.fact_table(wh).collect()} == {"O1", "O2"}
    steps = []
    wh = inc.run_incremental(spark, scratch, good, *masters, resume=True, on_step=lambda b, s: steps.append(b))
    assert set(steps) == {"b3"}
    assert {(r["order_id"], r["discount_pct"], r["net_amount"]) for r in inc.fact_table(wh).collect()} == {
        ("O1", 0.0, 6.0),
        ("O2", 0.0, 6.0),
        ("O3", 0.0, 6.0),
    }


def test_next_batch_is_prepared_while_one_is_written(spark, scratch):
    rows = spark.createDataFrame([_order("O1", "b1"), _order("O2", "b2")], ORDER)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("retail-staging-*"))
    ready = []

    def wait(batch, step):
        if (batch, step) == ("b1", "written"):
            until = time.time() + 60
            while not ready and time.time() < until:
                ready.extend(p for new in set(folder.glob("retail-staging-*")) - before for p in new.glob("1/merged/_SUCCESS"))
                time.sleep(0.1)

    wh = inc.run_incremental(spark, scratch, rows, *_small_masters(spark), on_step=wait)
    assert ready and inc.fact_table(wh).count() == 2
    assert set(folder.glob("retail-staging-*")) == before


def test_rows_of_the_next_batch_are_written_ahead_but_hidden(spark, scratch):
    rows = spark.createDataFrame([_order("O1", "b1"), _order("O2", "b2"), _order("O3", "b2", "bad"), _order("O1", "b2")], ORDER)
    seen = []

    def wait(batch, step):
        if (batch, step) == ("b1", "committed"):
            wh = inc.open_warehouse(spark, scratch)
            until = time.time() + 60
            while len(list(Path(scratch).glob("quarantine/*/_SUCCESS"))) < 2 and time.time() < until:
                time.sleep(0.1)
            ahead = [wh.read_all(t).where("source_batch = 'b2'").count() for t in ("fact_sales", "quarantine")]
            seen.append((ahead, rows_of(wh.read("fact_sales").select("order_id")), wh.read("quarantine").count()))

    wh = inc.run_incremental(spark, scratch, rows, *_small_masters(spark), on_step=wait)
    assert seen == [([1, 1], [("O1",)], 0)]
    assert rows_of(wh.read("fact_sales").select("order_id", "source_batch")) == [("O1", "b1"), ("O2", "b2")]


def test_only_repeated_orders_are_merged_and_looked_up(spark, scratch):
    orders = [
        _order("O1", "b1"),
        _order("O2", "b1", "2"),
        _order("O2", "b1", "4"),
        _order("O3", "b1", "bad"),
        _order("O3", "b2"),
        _order("O1", "b2", "9"),
        _order("O4", "b2"),
        _order(None, "b2"),
        _order("O5", "b3"),
    ]
    rows = spark.createDataFrame([(*o[:9], k, o[10]) for k, o in enumerate(orders, 1)], ORDER)
    facts = spark.createDataFrame([("O5",), ("O6",)], "order_id string")
    ids = rows.select("order_id", F.xxhash64("order_id").alias("order_hash")).distinct()
    found = inc.repeated_orders(rows, ["b1", "b2", "b3"], facts).join(ids, "order_hash")
    assert rows_of(found.select("order_id", "first_place", "last_place")) == [("O1", 1, 2), ("O2", 1, 1), ("O3", 1, 2), ("O5", 0, 3)]

    wh = inc.run_incremental(spark, scratch, rows, *_small_masters(spark))
    assert rows_of(wh.read("fact_sales").select("order_id", "source_batch", "unit_price")) == [
        ("O1", "b1", 2.0),
        ("O2", "b1", 4.0),
        ("O3", "b2", 2.0),
        ("O4", "b2", 2.0),
        ("O5", "b3", 2.0),
    ]
    counts = inc.run_log(wh).select("batch_name", "rows_valid", "rows_rejected", "rows_loaded")
    assert rows_of(counts) == [("b1", 2, 1, 2), ("b2", 3, 0, 2), ("b3", 1, 0, 1)]


def test_batch_without_order_ids_loads_nothing(spark, scratch):
    rows = spark.createDataFrame([_order("O1", "b1")], ORDER).drop("order_id")
    log = inc.run_log(inc.run_incremental(spark, scratch, rows, *_small_masters(spark)))
    assert rows_of(log.select("rows_valid", "rows_rejected", "rows_loaded", "status")) == [(0, 0, 0, "SUCCESS")]


def test_stream_rejects_new_rows_of_a_committed_batch(spark, scratch):
    masters = _small_masters(spark)
    landing, root = f"{scratch}/landing", f"{scratch}/warehouse"
    first = spark.createDataFrame([_order("O1", "b1")], ORDER)
    first.write.parquet(f"{landing}/1")
    stream = order_stream(spark, landing, first.schema)
    stream_load(spark, root, stream, f"{scratch}/checkpoint", *masters)
    # A new checkpoint reads the same file again, as a replay does.
    wh = stream_load(spark, root, stream, f"{scratch}/replay", *masters)
    assert inc.run_log(wh).count() == 1
    spark.createDataFrame([_order("O2", "b1")], ORDER).write.parquet(f"{landing}/2")
    with pytest.raises(Exception, match="already committed"):
        stream_load(spark, root, stream, f"{scratch}/checkpoint", *masters)


def test_seeding_is_per_table(spark, scratch):
    d = data_dir("sf0.001")
    ob, cm, pm = _inputs(spark, d)
    wh = inc.open_warehouse(spark, scratch)
    inc.seed_customers(wh, cm)
    assert wh.read("dim_product").count() == 0
    products = inc.seed_products(wh, pm)
    assert products.count() == pm.count()
    assert inc.seed_customers(wh, cm).count() == cm.count()


def test_validation_rules_in_order(spark):
    rows = [
        (1, "b1", "O1", "C9", "P1", "bad", None, "x", "1", "0", "cash", "web", None),
        (2, "b1", "O2", "C1", "P9", "2026-01-01 10:00:00", None, "1", "1", "0", None, None, None),
        (3, "b1", "O3", "C1", "P1", "2026-02-30 10:00:00", None, "1", "1", "0", None, None, None),
        (4, "b1", "O4", "C1", "P1", None, "2026-01-02", "1,000", "1", "0", None, None, None),
        (5, "b1", "O5", "C1", "P1", "2026-01-02T01:02:03", None, "0.5", "10", "5%", None, None, None),
        (6, "b1", "O6", "C1", "P1", "2026-01-02T01:02:03", None, "0.5", "10", "50", " cod ", " ONLINE", None),
        (7, "b2", "O7", "C1", "P1", "2026-01-02 00:00:00", None, "3", "10", None, None, None, None),
        (8, "b1", "O8", " C1", "P1", "2026-01-02 00:00:00", None, "3", "10", None, None, None, None),
    ]
    schema = (
        "src_line bigint, batch_name string, order_id string, customer_id string, product_id string, "
        "order_datetime string, order_date string, quantity string, unit_price string, discount_pct string, "
        "payment_method string, sales_channel string, updated_at timestamp_ntz"
    )
    ob = spark.createDataFrame(rows, schema)
    cm = spark.createDataFrame([("C1",)], "customer_id string")
    pm = spark.createDataFrame([("P1",)], "product_id string")
    checked = inc.all_batches_validated(ob, cm, pm)
    got = {r["src_line"]: r["reason_code"] for r in checked.collect()}
    assert got == {
        1: "INVALID_CUSTOMER_FK",
        2: "INVALID_PRODUCT_FK",
        3: "INVALID_ORDER_DATE",
        4: "INVALID_METRICS",
        5: "INVALID_METRICS",
        6: None,
        7: None,  # batch b2 lacks discounts entirely, so 0 is used
        8: "INVALID_CUSTOMER_FK",  # ids are compared untrimmed
    }
    valid = {r["src_line"]: r for r in inc.derive(checked.where("is_valid")).collect()}
    assert valid[6]["quantity"] == 0 and valid[6]["gross_amount"] == 5.0 and valid[6]["net_amount"] == 2.5
    assert valid[6]["payment_method"] == "COD" and valid[6]["sales_channel"] == "Online"
    assert valid[7]["discount_pct"] == 0.0 and valid[7]["net_amount"] == 30.0
