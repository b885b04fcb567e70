"""Star schema of the cleaned web transactions: a customer and a date dimension,
each with an unknown member under key 0, and one fact per cleaned row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from qualstar.functions.dates import calendar_columns, date_key
from qualstar.functions.vocab import UNKNOWN
from qualstar.operators.constraints import assert_no_violations, foreign_key_violations, table_violations
from qualstar.operators.numbering import number_rows
from qualstar.plans.quality_sql import CLEAN_TRANSACTIONS_SQL, CUSTOMER_CONTACTS_SQL
from qualstar.sources.warehouse import Warehouse, new_attempt, now_ntz

def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


TEXT, LONG, INT, NUMBER, FLAG = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()

SCHEMAS = {
    "dim_customer": _schema(
        customer_key=LONG, customer_id=TEXT, customer_name=TEXT, customer_email=TEXT, province=TEXT, conflicting_names=LONG
    ),
    "dim_date": _schema(
        date_key=INT, full_date=TEXT, year=INT, quarter=INT, month=INT, month_name=TEXT, day=INT, day_of_week=TEXT
    ),
    "fact_transactions": _schema(
        src_line=LONG,
        transaction_id=TEXT,
        customer_key=LONG,
        date_key=INT,
        gender=TEXT,
        payment_method=TEXT,
        order_status=TEXT,
        is_promotion=TEXT,
        quantity=NUMBER,
        unit_price=NUMBER,
        discount_rate=NUMBER,
        transaction_amount=NUMBER,
        is_outlier=FLAG,
        is_late=FLAG,
    ),
    "load_log": _schema(loaded_at=TimestampNTZType(), fact_rows=LONG, status=TEXT),
}


def dim_customer(contacts: DataFrame) -> DataFrame:
    """Customer contacts numbered from 1 by id, and the unknown customer."""
    numbered = number_rows(contacts, ["customer_id"], "customer_key")
    unknown = contacts.sparkSession.range(1).select(
        F.col("id").alias("customer_key"),
        *[F.lit(UNKNOWN).alias(c) for c in ("customer_name", "customer_email", "province")],
        F.lit(0).cast("long").alias("conflicting_names"),
    )
    return numbered.unionByName(unknown, allowMissingColumns=True)


def dim_date(clean: DataFrame) -> DataFrame:
    """Every order date that occurs, and the unknown date."""
    dates = clean.where("order_date is not null").select(F.col("order_date").cast("date").alias("day_of_order")).distinct()
    known = dates.select(date_key("day_of_order").alias("date_key"), *[v.alias(k) for k, v in calendar_columns("day_of_order").items()])
    return known.unionByName(clean.sparkSession.range(1).select(F.col("id").cast("int").alias("date_key")), allowMissingColumns=True)


def fact_transactions(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned row with the keys of its customer and date; key 0 where they are null."""
    keys = customers.where("customer_id is not null").select("customer_id", "customer_key")
    found = clean.join(keys, "customer_id", "left").withColumns(
        {
            # A known id without a member keeps a null key, which the load then reports.
            "customer_key": F.when(F.col("customer_id").isNull(), F.lit(0)).otherwise(F.col("customer_key")),
            "date_key": F.coalesce(date_key(F.col("order_date").cast("date")), F.lit(0)),
        }
    )
    return found.select(*SCHEMAS["fact_transactions"].names)


@dataclass
class TransactionStar:
    customers: DataFrame
    dates: DataFrame
    fact: DataFrame


TABLES = ("dim_customer", "dim_date", "fact_transactions")


def star_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SCHEMAS, logs=["load_log"])


def current_star(wh: Warehouse) -> TransactionStar:
    """The tables of the latest committed load."""
    log = wh.log("load_log").where(F.col("status") == "SUCCESS")
    latest = [r[0] for r in log.orderBy(F.desc("loaded_at"), F.desc("attempt")).limit(1).select("attempt").collect()]
    return TransactionStar(*(wh.read(t, latest) for t in TABLES))


def load_star(spark: SparkSession, clean: DataFrame, contacts: DataFrame, root: str) -> TransactionStar:
    """Write both dimensions and the fact, check their keys, then commit all three
    at once with a log row. If anything fails before that, the tables of the previous
    load stay the visible ones. Loading the same rows again gives the same tables."""
    wh = star_warehouse(spark, root)
    wh.init()
    attempt = new_attempt()
    wh.write("dim_customer", dim_customer(contacts), attempt)
    wh.write("dim_date", dim_date(clean), attempt)
    customers, dates = (wh.read(t, [attempt]) for t in TABLES[:2])
    wh.write("fact_transactions", fact_transactions(clean, customers), attempt)
    fact = wh.read("fact_transactions", [attempt])
    assert_no_violations(
        table_violations(customers, "dim_customer", "customer_key", ["customer_name"])
        .unionByName(table_violations(dates, "dim_date", "date_key", []))
        .unionByName(table_violations(fact, "fact_transactions", "src_line", []))
        .unionByName(foreign_key_violations(fact, "fact_transactions", "fk_customer", "customer_key", customers, "customer_key"))
        .unionByName(foreign_key_violations(fact, "fact_transactions", "fk_date", "date_key", dates, "date_key"))
    )
    wh.append_log("load_log", {"loaded_at": now_ntz(), "fact_rows": fact.count(), "status": "SUCCESS"}, attempt)
    return current_star(wh)


# Reference SQL (DuckDB): the fact with its customer and date keys.
FACT_TRANSACTIONS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
members AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM ({CUSTOMER_CONTACTS_SQL}))
SELECT src_line, transaction_id, coalesce(customer_key, 0) AS customer_key,
    coalesce(CAST(strftime(CAST(order_date AS DATE), '%Y%m%d') AS INT), 0) AS date_key,
    gender, payment_method, order_status, is_promotion, quantity, unit_price, discount_rate, transaction_amount,
    is_outlier, is_late
FROM clean LEFT JOIN members USING (customer_id)
"""
