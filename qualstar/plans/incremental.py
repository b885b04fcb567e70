"""Incremental, insert-only loading of monthly order batches into a retail
star (customer, product and date dimensions, a sales fact), with a
quarantine of rejected rows and a run log.

Each batch is validated against the master ids and business rules; its
rejected rows go to the quarantine with the first failing rule; the valid
versions of each order are merged column by column; unseen order dates
extend the date dimension; orders not yet in the fact are inserted (later
versions of loaded orders are ignored). The batch's run-log row is written
last and is its commit: until it exists, nothing the batch wrote is visible,
so a load killed at any point can simply be started again.

Batches are written and committed one after another in name order, each
against the warehouse left by the ones before. Validating, merging and writing
the rows that concern no other batch can go ahead, so the next ones are prepared
meanwhile; nobody sees their rows before their commit. A batch that fails leaves
the earlier ones loaded and stops the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from qualstar.functions.dates import ORDER_TS_FORMATS, date_key, parse_timestamp
from qualstar.functions.numbers import parse_decimal, round_cents, sum_cents
from qualstar.functions.text import sentence_case, strip, strip_padded
from qualstar.operators.dedup import merge_latest
from qualstar.operators.numbering import number_rows
from qualstar.session import remove_own_folder, scratch_path, stored
from qualstar.sources.csv import export_csv, read_csv_text
from qualstar.sources.warehouse import ATTEMPT, Warehouse, new_attempt, now_ntz

INVALID_CUSTOMER = "INVALID_CUSTOMER_FK"
INVALID_PRODUCT = "INVALID_PRODUCT_FK"
INVALID_DATE = "INVALID_ORDER_DATE"
INVALID_METRICS = "INVALID_METRICS"

_S, _L, _D, _I, _T = StringType(), LongType(), DoubleType(), IntegerType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


SCHEMAS = {
    "dim_customer": _schema(
        ("customer_key", _L), ("customer_id", _S), ("customer_name", _S), ("province", _S), ("segment", _S)
    ),
    "dim_product": _schema(("product_key", _L), ("product_id", _S), ("product_name", _S), ("category", _S)),
    "dim_date": _schema(("date_key", _I), ("full_date", _S), ("day", _I), ("month", _I), ("quarter", _I), ("year", _I)),
    "fact_sales": _schema(
        ("order_id", _S),
        ("date_key", _I),
        ("customer_key", _L),
        ("product_key", _L),
        ("quantity", _L),
        ("unit_price", _D),
        ("discount_pct", _D),
        ("gross_amount", _D),
        ("net_amount", _D),
        ("payment_method", _S),
        ("sales_channel", _S),
        ("updated_at", _T),
        ("source_batch", _S),
    ),
    "quarantine": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("product_id", _S),
        ("reason_code", _S),
        ("source_batch", _S),
        ("src_line", _L),
    ),
    "run_log": _schema(
        ("run_id", _L),
        ("batch_name", _S),
        ("started_at", _T),
        ("ended_at", _T),
        ("rows_read", _L),
        ("rows_valid", _L),
        ("rows_rejected", _L),
        ("rows_loaded", _L),
        ("status", _S),
        ("rows_digest", _S),
    ),
    "seed_log": _schema(("table_name", _S), ("seeded_at", _T), ("rows", _L), ("status", _S)),
    "quarantine_removed": _schema(("source_batch", _S), ("src_line", _L)),
    "repair_log": _schema(("repaired_at", _T), ("rows_repaired", _L), ("rows_loaded", _L), ("status", _S)),
    "withdrawal_log": _schema(("batch_name", _S), ("withdrawn_at", _T), ("replaces", ArrayType(_S)), ("status", _S)),
}

FACT_COLUMNS = [f.name for f in SCHEMAS["fact_sales"].fields if f.name != "source_batch"]
REJECTED_COLUMNS = [f.name for f in SCHEMAS["quarantine"].fields]
QUARANTINE_COLUMNS = ["quarantine_id", "order_id", "customer_id", "product_id", "reason_code", "source_batch"]
RUN_LOG_COLUMNS = [f.name for f in SCHEMAS["run_log"].fields if f.name != "rows_digest"]
BATCH_COLUMNS = {
    "order_id": _S,
    "customer_id": _S,
    "product_id": _S,
    "order_datetime": _S,
    "order_date": _S,
    "quantity": _S,
    "unit_price": _S,
    "discount_pct": _S,
    "payment_method": _S,
    "sales_channel": _S,
    "updated_at": _T,
}
MERGED_VALUES = [
    "customer_id",
    "product_id",
    "order_ts",
    "date_key",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_amount",
    "net_amount",
    "payment_method",
    "sales_channel",
]
MAYBE_NULL = ["payment_method", "sales_channel"]  # every other merged value of a valid row is known
# Batches prepared while an earlier one is compared and committed. A batch lies in a few files, each
# read by one task, so it takes several to keep all cores busy.
PREPARED_AHEAD = 8
STAGED_FILE_ROWS = 250_000  # Spark reads a small file in one task; larger ones would leave cores idle
COMPARED = ["quantity", "unit_price", "discount_pct", "gross_amount", "net_amount", "payment_method", "sales_channel"]


# --- warehouse ---------------------------------------------------------------


def retail_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SCHEMAS, logs=["run_log", "seed_log", "repair_log", "withdrawal_log"])


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The retail warehouse under ``root``, creating missing tables (existing
    tables and rows are kept)."""
    wh = retail_warehouse(spark, root)
    wh.init()
    return wh


def _seed(wh: Warehouse, table: str, master: DataFrame, id_col: str, key: str) -> None:
    """Write the numbered master rows as ``table`` when it has no visible rows."""
    if wh.read(table).isEmpty():
        attempt = new_attempt()
        numbered = number_rows(master, [id_col], key)
        wh.write(table, numbered, attempt)
        row = {"table_name": table, "seeded_at": now_ntz(), "rows": wh.read(table, [attempt]).count(), "status": "SUCCESS"}
        wh.append_log("seed_log", row, attempt)


def seed_customers(wh: Warehouse, customer_master: DataFrame) -> DataFrame:
    """Seed the customer dimension once, when it is empty: master rows copied
    unchanged, keyed 1..n in customer_id order. Returns the dimension."""
    _seed(wh, "dim_customer", customer_master, "customer_id", "customer_key")
    return wh.read("dim_customer")


def seed_products(wh: Warehouse, product_master: DataFrame) -> DataFrame:
    """Seed the product dimension once, when it is empty, independently of
    the customer dimension. Returns the dimension."""
    _seed(wh, "dim_product", product_master, "product_id", "product_key")
    return wh.read("dim_product")


def run_log(wh: Warehouse) -> DataFrame:
    return wh.log("run_log").select(*RUN_LOG_COLUMNS)


def committed_runs(wh: Warehouse) -> DataFrame:
    """Run-log rows of the batches that were loaded, withdrawn ones included."""
    return wh.log("run_log").where(F.col("status") == "SUCCESS")


def quarantined_rows(wh: Warehouse) -> DataFrame:
    """Quarantine rows of the latest committed run of every batch (a replayed
    batch replaces its rows) that no repair has removed."""
    visible = wh.committed()
    runs = committed_runs(wh).where(F.col(ATTEMPT).isin(visible))
    latest = runs.groupBy("batch_name").agg(F.max_by(ATTEMPT, "run_id").alias(ATTEMPT))
    rows = wh.read("quarantine", [r[ATTEMPT] for r in latest.collect()])
    return rows.join(wh.read("quarantine_removed", visible), ["source_batch", "src_line"], "left_anti")


def visible_quarantine(wh: Warehouse) -> DataFrame:
    """:func:`quarantined_rows`, numbered 1..n in (batch, source line) order.

    The ids are a function of the visible rows, so they are assigned here
    rather than stored: a replayed or resumed batch can never leave a gap.
    """
    return number_rows(quarantined_rows(wh), ["source_batch", "src_line"], "quarantine_id")


def loaded_facts(wh: Warehouse) -> DataFrame:
    """Visible fact rows with ``loaded_batch``, the batch that inserted them."""
    return wh.read("fact_sales").withColumnRenamed("source_batch", "loaded_batch")


# --- validation and derivation -----------------------------------------------


def fill_absent_columns(rows: DataFrame) -> DataFrame:
    """Add the columns that an extract left out, null on every row."""
    absent = {c: F.lit(None).cast(t) for c, t in BATCH_COLUMNS.items() if c not in rows.columns}
    return rows.withColumns(absent) if absent else rows


def discount_absent(rows: DataFrame) -> DataFrame:
    """Per batch, whether discount_pct is null on every row (the extract lacks it)."""
    return rows.groupBy("batch_name").agg((F.count("discount_pct") == 0).alias("__no_discount"))


def _surrogate_keys(rows: DataFrame) -> list[str]:
    return [k for k in ("customer_key", "product_key") if k in rows.columns]


def validate(
    rows: DataFrame, customer_ids: DataFrame, product_ids: DataFrame, no_discount: DataFrame | bool | None = None
) -> DataFrame:
    """Every row with ``is_valid`` and the first failing rule as ``reason_code``,
    plus the parsed ``__ts``, ``__q``, ``__p``, ``__d`` used by :func:`derive`.

    Ids are compared exactly (untrimmed, case-sensitive) with the masters,
    where they are unique; surrogate keys that these hold come along. The joins
    have no aggregation on either side, so Spark broadcasts small masters and
    splits a customer with many orders. Values are parsed before the joins: a
    filter on the result then reads them instead of parsing again.
    Columns that the rows lack count as null. ``no_discount`` says which
    batches lack discounts, as :func:`discount_absent` or for all rows
    at once; without it, the rows themselves tell.
    """
    rows = fill_absent_columns(rows)
    if isinstance(no_discount, bool):
        flagged = rows.withColumn("__no_discount", F.lit(no_discount))
    else:  # one row for each batch
        absent = discount_absent(rows) if no_discount is None else no_discount
        flagged = rows.join(F.broadcast(absent), "batch_name", "left")
    text = F.coalesce(F.col("order_datetime"), F.col("order_date"))
    ts = parse_timestamp(text, ORDER_TS_FORMATS)
    q, p = parse_decimal("quantity"), parse_decimal("unit_price")
    d = F.when(F.col("discount_pct").isNull() & F.col("__no_discount"), F.lit(0.0)).otherwise(parse_decimal("discount_pct"))
    parsed = flagged.withColumns({"__ts": ts, "__q": q, "__p": p, "__d": d})
    cust = customer_ids.select(F.col("customer_id").alias("__cid"), *_surrogate_keys(customer_ids))
    prod = product_ids.select(F.col("product_id").alias("__pid"), *_surrogate_keys(product_ids))
    df = (
        parsed.join(cust, F.col("customer_id") == F.col("__cid"), "left")
        .join(prod, F.col("product_id") == F.col("__pid"), "left")
    )
    metrics_ok = F.coalesce(
        (F.col("__q") > 0) & (F.col("__p") > 0) & F.col("__d").between(0, 100), F.lit(False)
    )
    reason = (
        F.when(F.col("__cid").isNull(), F.lit(INVALID_CUSTOMER))
        .when(F.col("__pid").isNull(), F.lit(INVALID_PRODUCT))
        .when(F.col("__ts").isNull(), F.lit(INVALID_DATE))
        .when(~metrics_ok, F.lit(INVALID_METRICS))
    )
    return df.withColumn("reason_code", reason).withColumn("is_valid", F.col("reason_code").isNull()).drop(
        "__cid", "__pid", "__no_discount"
    )


def derive(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed values of valid rows: timestamp and date key, truncated
    quantity, gross = q x p and net = gross x (1 - d/100), each rounded to
    cents, upper-cased payment method and sentence-cased sales channel.
    Surrogate keys are kept where :func:`validate` found them, and so are the
    columns named in ``keep``."""
    gross = round_cents(F.col("__q") * F.col("__p"))
    return valid.select(
        "src_line",
        "batch_name",
        "order_id",
        "customer_id",
        "product_id",
        F.col("__ts").alias("order_ts"),
        date_key(F.col("__ts")).alias("date_key"),
        F.col("__q").cast("long").alias("quantity"),
        F.col("__p").alias("unit_price"),
        F.col("__d").alias("discount_pct"),
        gross.alias("gross_amount"),
        round_cents(gross * (F.lit(1.0) - F.col("__d") / F.lit(100.0))).alias("net_amount"),
        F.upper(strip_padded("payment_method")).alias("payment_method"),
        sentence_case(strip_padded("sales_channel")).alias("sales_channel"),
        "updated_at",
        *_surrogate_keys(valid),
        *keep,
    )


def merge_versions(valid_orders: DataFrame) -> DataFrame:
    """One row per (batch, order): each column's last non-null value by
    ``updated_at`` (null last), then ``src_line``."""
    keyed = valid_orders.where(F.col("order_id").isNotNull())
    keys = _surrogate_keys(valid_orders)  # they belong to the ids beside them
    values = [c for c in MERGED_VALUES if c in valid_orders.columns]
    known = [c for c in values if c not in MAYBE_NULL] + keys
    # Spark sorts by these keys; with the order first, it seldom compares more than the first bytes.
    merged = merge_latest(keyed, ["order_id", "batch_name"], MAYBE_NULL, "updated_at", ["src_line"], never_null=known)
    return merged.select("batch_name", "order_id", *values, "updated_at", *keys)


def latest_state(valid_orders: DataFrame) -> DataFrame:
    """Latest known state of every order across all batches, with the first
    and last batch holding a valid version and the number of versions; one
    aggregation per order."""
    keyed = valid_orders.where(F.col("order_id").isNotNull())
    values = [c for c in MERGED_VALUES if c != "date_key"]
    spans = [
        F.min("batch_name").alias("first_batch"),
        F.max("batch_name").alias("last_batch"),
        F.count(F.lit(1)).alias("versions"),
    ]
    known = [c for c in values if c not in MAYBE_NULL]
    merged = merge_latest(keyed, ["order_id"], MAYBE_NULL, "updated_at", ["batch_name", "src_line"], spans, known)
    return merged.select("order_id", *values, "updated_at", "first_batch", "last_batch", "versions")


def date_rows(merged: DataFrame) -> DataFrame:
    """Distinct calendar dates of merged orders as date-dimension rows."""
    d = F.to_date("order_ts")
    return merged.select(d.alias("__d")).distinct().select(
        date_key("__d").alias("date_key"),
        F.date_format("__d", "yyyy-MM-dd").alias("full_date"),
        F.dayofmonth("__d").alias("day"),
        F.month("__d").alias("month"),
        F.quarter("__d").alias("quarter"),
        F.year("__d").alias("year"),
    )


# --- loading -----------------------------------------------------------------


def next_run_id(wh: Warehouse) -> int:
    return (wh.log("run_log").agg(F.max("run_id")).first()[0] or 0) + 1


def new_orders(merged: DataFrame, facts: DataFrame) -> DataFrame:
    """The merged orders that the fact does not hold yet.

    The order ids that both hold are stored first. They are few unless a batch is
    loaded again, so Spark broadcasts them and need not shuffle the merged orders.
    """
    known = facts.select("order_id").join(merged.select("order_id"), "order_id", "left_semi")
    return merged.join(stored(known, "known-orders"), "order_id", "left_anti")


def resent_rows(order_batches: DataFrame, facts: DataFrame) -> DataFrame:
    """The source rows of orders that the fact has from another batch. All versions that a
    batch holds of such an order are among them."""
    loaded = facts.select(F.col("order_id").alias("__order"), F.col("source_batch").alias("__batch"))
    other = (F.col("order_id") == F.col("__order")) & (F.col("batch_name") != F.col("__batch"))
    return order_batches.join(loaded, other, "left_semi")


def repeated_orders(rows: DataFrame, batches: list[str], facts: DataFrame) -> DataFrame:
    """Hashes of the orders with more than one row in the given batches and the fact, and the
    places of the first and last batch that may hold them (the fact counts as place 0).

    All others are new and have one version, so a load need neither merge nor look them up. Two
    orders with the same hash count as repeated, which costs time but changes no result.
    """
    place = F.array_position(F.array(*[F.lit(b) for b in batches]), F.col("batch_name")).cast("int")
    arriving = rows.where(F.col("batch_name").isin(batches) & F.col("order_id").isNotNull())
    seen = arriving.select(F.xxhash64("order_id").alias("order_hash"), place.alias("place")).unionByName(
        facts.select(F.xxhash64("order_id").alias("order_hash"), F.lit(0).alias("place"))
    )
    counted = seen.groupBy("order_hash").agg(
        F.count(F.lit(1)).alias("rows"), F.min("place").alias("first_place"), F.max("place").alias("last_place")
    )
    return counted.where("rows > 1").drop("rows")


def _written(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write the rows and return how many there were, counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return seen.get["n"]


def _together(*writes: Callable[[], int | None]) -> list[int | None]:
    """Run independent writes at the same time, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(writes)) as pool:
        return [done.result() for done in [pool.submit(write) for write in writes]]


class PreparedBatch(NamedTuple):
    """A batch whose rows are judged and merged. Its rejected rows and the orders that no other
    batch and no fact has are written; the others are ready to be compared with the warehouse."""

    merged: DataFrame  # orders that may be in the fact already
    dates: DataFrame
    rows_valid: int
    rows_rejected: int
    rows_written: int


def _prepare_batch(
    wh: Warehouse, rows: DataFrame, no_discount: bool, repeated: DataFrame, visible: list[str], folder: str, attempt: str
) -> PreparedBatch:
    """Validate one batch, merge the versions of its orders and write its rejected rows and its
    orders with one row under ``attempt``; ``repeated`` names the orders that may have several.
    Nothing of this depends on other batches, so it can run before they are loaded. The merged
    orders and the dates are kept in ``folder``."""
    spark = wh.spark
    customers, products = wh.read("dim_customer", visible), wh.read("dim_product", visible)
    repeated.write.parquet(f"{folder}/repeated")  # with its size known, Spark broadcasts it when it is small
    again = spark.read.schema(repeated.schema).parquet(f"{folder}/repeated").withColumnRenamed("order_hash", "__again")
    judged = validate(rows, customers, products, no_discount)
    judged = judged.join(again, F.xxhash64("order_id") == F.col("__again"), "left")
    # Rejected rows keep their ids and have no values; the fact has surrogate keys in place of the ids.
    known = {c: F.when(F.col("is_valid"), F.col(c)) for c in ("__ts", "__q", "__p", "__d")}
    ids = {c: F.when(~F.col("is_valid"), F.col(c)) for c in ("customer_id", "product_id")}
    judged = judged.withColumns(known | ids | {"is_repeated": F.col("__again").isNotNull()})
    checked = derive(judged, keep=["reason_code", "is_valid", "is_repeated"])

    counts = Observation()
    is_single = F.col("is_valid") & ~F.col("is_repeated") & F.col("order_id").isNotNull()
    counted = checked.observe(counts, F.count_if(is_single).alias("single"), F.count_if(~F.col("is_valid")).alias("rejected"))
    counted.write.option("maxRecordsPerFile", STAGED_FILE_ROWS).parquet(f"{folder}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked")

    versions = checked.where(F.col("is_valid") & F.col("is_repeated")).drop("customer_id", "product_id")
    merged = merge_versions(versions)
    n_merged = _written(merged, lambda df: df.write.parquet(f"{folder}/merged"))
    merged = spark.read.schema(merged.schema).parquet(f"{folder}/merged")
    single = checked.where(is_single).select(*merged.columns).withColumnRenamed("batch_name", "source_batch")
    rejected = checked.where(~F.col("is_valid")).withColumnRenamed("batch_name", "source_batch")
    merged = merged.withColumnRenamed("batch_name", "source_batch")
    dates = date_rows(single.unionByName(merged))
    _together(
        lambda: wh.write("fact_sales", single, attempt),
        lambda: wh.write("quarantine", rejected, attempt),
        lambda: dates.write.parquet(f"{folder}/dates"),
    )
    dates = spark.read.schema(dates.schema).parquet(f"{folder}/dates")
    n_single = counts.get["single"]
    return PreparedBatch(merged, dates, n_single + n_merged, counts.get["rejected"], n_single)


def _write_batch(
    wh: Warehouse, batch: PreparedBatch, attempt: str, known: DataFrame, visible: list[str], step: Callable[[str], None]
) -> dict[str, int]:
    """Add one batch's new dates and those of its merged orders that are not ``known`` to what
    its preparation wrote under ``attempt``, where nobody sees them before the commit. Returns
    the row counts for the run log."""
    new_dates = batch.dates.join(wh.read("dim_date", visible).select("date_key"), "date_key", "left_anti")
    n_new, _ = _together(
        lambda: _written(new_orders(batch.merged, known), lambda df: wh.write("fact_sales", df, attempt, more=True)),
        lambda: wh.write("dim_date", new_dates, attempt),
    )
    step("quarantined")
    return {"rows_valid": batch.rows_valid, "rows_rejected": batch.rows_rejected, "rows_loaded": batch.rows_written + n_new}


def load_batches(
    wh: Warehouse,
    rows: DataFrame,
    batches: list[str],
    on_step: Callable[[str, str], None] | None = None,
    digests: Mapping[str, str] | None = None,
) -> list[dict]:
    """Load the given batches of ``rows`` in the given order, insert-only;
    returns their run-log rows.

    Each batch is compared with the warehouse and committed before the next one;
    meanwhile the following ones are prepared. If one fails, the run log marks
    that batch ``FAILED``, the ones before it stay loaded, and the error ends the
    load; a resumed load starts with it.

    ``on_step(batch, step)`` is called within each batch: ``"quarantined"``
    after its rejected rows are written, ``"written"`` before its commit and
    ``"committed"`` after it. ``digests`` are stored with the commits, to
    recognise the same rows later.
    """
    logged: list[dict] = []
    if not batches:
        return logged
    step = on_step or (lambda b, s: None)
    visible = wh.committed()
    rows = fill_absent_columns(rows)
    absent = {r[0]: r[1] for r in discount_absent(rows).collect()}  # one row for each batch
    staging = scratch_path(wh.spark, "retail-staging")
    repeated = stored(repeated_orders(rows, batches, wh.read("fact_sales", visible)), "repeated-orders")
    seeded = list(visible)
    loaded_before = wh.read("fact_sales", seeded).select("order_id")
    attempts = [new_attempt() for _ in batches]
    tag = f"prepare-{attempts[0]}"
    pool = ThreadPoolExecutor(PREPARED_AHEAD)

    def known_orders(k: int) -> DataFrame:
        """Orders in the fact that batch ``k`` may hold again. Of those that this load has written,
        these are merged ones, so the many others need not be searched."""
        merged = [f"{staging}/{j}/merged" for j in range(k)]
        return loaded_before.unionByName(wh.spark.read.schema("order_id string").parquet(*merged)) if merged else loaded_before

    def tagged(*args) -> PreparedBatch:
        wh.spark.sparkContext.addJobTag(tag)
        return _prepare_batch(wh, *args)

    def prepare(k: int) -> Future[PreparedBatch]:
        batch = batches[k]
        of_batch = rows.where(F.col("batch_name") == batch)
        again = repeated.where(F.lit(k + 1).between(F.col("first_place"), F.col("last_place"))).select("order_hash")
        return pool.submit(tagged, of_batch, absent.get(batch, False), again, seeded, f"{staging}/{k}", attempts[k])

    try:
        prepared = [prepare(k) for k in range(min(PREPARED_AHEAD, len(batches)))]
        for k, (run_id, batch) in enumerate(enumerate(batches, next_run_id(wh))):
            attempt = attempts[k]
            row = {"run_id": run_id, "batch_name": batch, "started_at": now_ntz()}
            try:
                ready = prepared[k].result()
                if len(prepared) < len(batches):
                    prepared.append(prepare(len(prepared)))
                counts = _write_batch(wh, ready, attempt, known_orders(k), visible, partial(step, batch))
                step(batch, "written")
            except BaseException:
                wh.append_log("run_log", row | {"ended_at": now_ntz(), "status": "FAILED"}, attempt)
                raise
            row |= counts | {
                "rows_read": counts["rows_valid"] + counts["rows_rejected"],
                "ended_at": now_ntz(),
                "status": "SUCCESS",
                "rows_digest": (digests or {}).get(batch),
            }
            wh.append_log("run_log", row, attempt)
            visible.append(attempt)
            logged.append(row)
            remove_own_folder(wh.spark, f"{staging}/{k}/checked")
            step(batch, "committed")
    finally:
        wh.spark.sparkContext.cancelJobsWithTag(tag)  # after a failure, nobody needs the batches under way
        pool.shutdown(cancel_futures=True)
        remove_own_folder(wh.spark, staging)
    return logged


def batch_names(order_batches: DataFrame) -> list[str]:
    """Batch names in load order (a short list: one name per source extract)."""
    return [r[0] for r in order_batches.select("batch_name").distinct().orderBy("batch_name").collect()]


def committed_batches(wh: Warehouse) -> set[str]:
    return {r[0] for r in committed_runs(wh).select("batch_name").distinct().collect()}


def committed_digests(wh: Warehouse) -> dict[str, set[str | None]]:
    """Per committed batch, the digests of the rows it was loaded from (one entry a load)."""
    digests: dict[str, set[str | None]] = {}
    for r in committed_runs(wh).select("batch_name", "rows_digest").collect():
        digests.setdefault(r["batch_name"], set()).add(r["rows_digest"])
    return digests


def run_extracts(
    spark: SparkSession, root: str, extracts: Mapping[str, str], customer_master: DataFrame, product_master: DataFrame
) -> Warehouse:
    """Load CSV extracts, given as batch name -> path, in name order into the warehouse.

    Columns are matched by header name; columns that an extract lacks count as
    null, and its rows keep the order of the file.
    """
    wh = open_warehouse(spark, root)
    seed_customers(wh, customer_master)
    seed_products(wh, product_master)
    for batch in sorted(extracts):
        rows = read_csv_text(spark, extracts[batch], line_breaks=True).withColumn("batch_name", F.lit(batch))
        if "updated_at" in rows.columns:
            rows = rows.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
        load_batches(wh, rows, [batch])
    return wh


def run_incremental(
    spark: SparkSession,
    root: str,
    order_batches: DataFrame,
    customer_master: DataFrame,
    product_master: DataFrame,
    resume: bool = False,
    export_dir: str | None = None,
    on_step: Callable[[str, str], None] | None = None,
) -> Warehouse:
    """Seed the dimensions when empty, then load every batch in name order.

    With ``resume`` the batches already committed are skipped, so a load
    that was stopped continues with the first batch lacking a ``SUCCESS``
    run-log row; without it every batch is (re)processed, which loads
    nothing new and replaces each batch's quarantine rows. With
    ``export_dir`` the quarantine and run log are exported as CSV at the end.
    """
    wh = open_warehouse(spark, root)
    _seed(wh, "dim_customer", customer_master, "customer_id", "customer_key")
    _seed(wh, "dim_product", product_master, "product_id", "product_key")
    done = committed_batches(wh) if resume else set()
    load_batches(wh, order_batches, [b for b in batch_names(order_batches) if b not in done], on_step)
    if export_dir:
        export_csv(visible_quarantine(wh).select(*QUARANTINE_COLUMNS), f"{export_dir.rstrip('/')}/quarantine")
        export_csv(run_log(wh), f"{export_dir.rstrip('/')}/pipeline_run_log")
    return wh


# --- reports over the loaded star ---------------------------------------------


def fact_table(wh: Warehouse) -> DataFrame:
    return wh.read("fact_sales").select(*FACT_COLUMNS)


def quarantine_table(wh: Warehouse) -> DataFrame:
    return visible_quarantine(wh).select(*QUARANTINE_COLUMNS)


def reason_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per (source batch, reason)."""
    return rejected.groupBy("source_batch", "reason_code").agg(F.count(F.lit(1)).cast("long").alias("rejected_rows"))


def ignored_versions(merged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merged orders of a batch that an earlier batch had already loaded,
    and whether any value differs from the loaded fact (nulls equal)."""
    fact = loaded.select("order_id", "loaded_batch", *[F.col(c).alias(f"__f_{c}") for c in COMPARED])
    joined = merged.join(fact, "order_id").where(F.col("loaded_batch") < F.col("batch_name"))
    changed = F.lit(False)
    for c in COMPARED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__f_{c}"))
    return joined.select("batch_name", "order_id", "loaded_batch", changed.alias("changed"))


def late_orders(merged: DataFrame, first_month: dt.date) -> DataFrame:
    """Merged orders dated before the month of their batch, and whether the
    batch is the first to hold the order, so that it loads it.

    Batch names end in a number; number 1 is the extract of ``first_month``
    and each following number that of the next month.
    """
    number = F.regexp_extract("batch_name", r"(\d+)$", 1).cast("int")
    month = F.add_months(F.lit(first_month), number - 1)
    first_batch = F.min("batch_name").over(Window.partitionBy("order_id"))  # at most one row for each batch
    dated = merged.select(
        "batch_name",
        "order_id",
        F.to_date("order_ts").alias("order_date"),
        F.date_diff(month, F.to_date("order_ts")).alias("days_before_month"),
        (F.col("batch_name") == first_batch).alias("newly_loaded"),
    )
    return dated.where("days_before_month > 0")


def integrity_check(wh: Warehouse) -> DataFrame:
    """Violations per rule of the loaded warehouse; all zero when correct."""
    fact = wh.read("fact_sales")
    cust, prod, dates = wh.read("dim_customer"), wh.read("dim_product"), wh.read("dim_date")

    def missing(col: str, dim: DataFrame, key: str, rule: str) -> DataFrame:
        keys = dim.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        return fact.select(col).join(keys, F.col(col) == F.col("__k"), "left_anti").agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit(rule).alias("rule"), "violations")

    def surplus(df: DataFrame, col: str, rule: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(col) - F.count_if(F.col(col).isNull())).alias("violations")).select(
            F.lit(rule).alias("rule"), "violations"
        )

    parts = [
        fact.agg(
            (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("violations")
        ).select(F.lit("fact_pk").alias("rule"), "violations"),
        missing("date_key", dates, "date_key", "fact_fk_date"),
        missing("customer_key", cust, "customer_key", "fact_fk_customer"),
        missing("product_key", prod, "product_key", "fact_fk_product"),
        surplus(cust, "customer_id", "customer_unique"),
        surplus(prod, "product_id", "product_unique"),
        surplus(dates, "full_date", "date_unique"),
        quarantined_rows(wh)
        .agg(F.count_if(F.col("reason_code").isNull() | F.col("source_batch").isNull()).alias("violations"))
        .select(F.lit("quarantine_not_null").alias("rule"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("long"))


def top_customers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest net sales (cents-exact sums);
    ties by customer_id."""
    per = wh.read("fact_sales").groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), sum_cents("net_amount").alias("net_sales")
    )
    return (
        per.join(wh.read("dim_customer"), "customer_key")
        .select("customer_id", "customer_name", "orders", "net_sales")
        .orderBy(F.desc("net_sales"), F.asc("customer_id"))
        .limit(k)
    )


def sales_by_province_month(wh: Warehouse) -> DataFrame:
    """Orders, quantity and net sales per (customer province, year, month)."""
    cust = wh.read("dim_customer").select(
        "customer_key",
        F.when(strip(F.col("province")).isNull() | (strip(F.col("province")) == ""), F.lit("Unknown"))
        .otherwise(strip(F.col("province")))
        .alias("province"),
    )
    dates = wh.read("dim_date").select("date_key", "year", "month")
    return (
        wh.read("fact_sales")
        .join(cust, "customer_key")
        .join(dates, "date_key")
        .groupBy("province", "year", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.sum("quantity").cast("long").alias("quantity"),
            sum_cents("net_amount").alias("net_sales"),
        )
    )


def customer_retention(wh: Warehouse) -> DataFrame:
    """Per month of a customer's first order and later month with orders: how many of the
    customers that started together order again, and what they spend."""
    months = wh.read("dim_date").select("date_key", F.make_date("year", "month", F.lit(1)).alias("month"))
    active = wh.read("fact_sales").join(months, "date_key").groupBy("customer_key", "month").agg(sum_cents("net_amount").alias("net_sales"))
    started = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    by_month = started.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"), sum_cents("net_sales").alias("net_sales"))
    # All customers of a cohort order in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return by_month.withColumn("cohort_size", size).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "net_sales",
    )


def all_batches_validated(order_batches: DataFrame, customer_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """Validation of every row of every batch against the masters."""
    return validate(order_batches, customer_master, product_master)


def merged_all_batches(validated: DataFrame) -> DataFrame:
    return merge_versions(derive(validated.where(F.col("is_valid"))))



# --- reference SQL (DuckDB) used by the tests ---------------------------------


def _sql_strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _sql_decimal(col: str) -> str:
    s = _sql_strip(col)
    return rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END"


VALIDATE_SQL = rf"""
WITH nodisc AS (
    SELECT batch_name, count(discount_pct) = 0 AS no_disc FROM order_batches GROUP BY batch_name
),
x AS (
    SELECT o.*, n.no_disc, c.customer_id IS NOT NULL AS cust_ok, p.product_id IS NOT NULL AS prod_ok,
           coalesce(o.order_datetime, o.order_date) AS dt_text
    FROM order_batches o
    JOIN nodisc n USING (batch_name)
    LEFT JOIN (SELECT DISTINCT customer_id FROM customer_master) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT product_id FROM product_master) p ON o.product_id = p.product_id
),
y AS (
    SELECT *,
        CASE WHEN regexp_full_match(dt_text, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(dt_text, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(dt_text, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(dt_text, '%Y-%m-%dT%H:%M:%S')
             WHEN regexp_full_match(dt_text, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(dt_text, '%Y-%m-%d') END AS ts,
        {_sql_decimal('quantity')} AS q,
        {_sql_decimal('unit_price')} AS p,
        CASE WHEN discount_pct IS NULL AND no_disc THEN 0.0 ELSE {_sql_decimal('discount_pct')} END AS d
    FROM x
),
z AS (
    SELECT src_line, batch_name,
        CASE WHEN NOT cust_ok THEN '{INVALID_CUSTOMER}'
             WHEN NOT prod_ok THEN '{INVALID_PRODUCT}'
             WHEN ts IS NULL THEN '{INVALID_DATE}'
             WHEN NOT coalesce(q > 0 AND p > 0 AND d BETWEEN 0 AND 100, false) THEN '{INVALID_METRICS}'
        END AS reason_code
    FROM y
)
SELECT src_line, batch_name, reason_code IS NULL AS is_valid, reason_code FROM z
"""

REASON_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_SQL})
SELECT batch_name AS source_batch, reason_code, count(*) AS rejected_rows
FROM v WHERE NOT is_valid GROUP BY batch_name, reason_code
"""
