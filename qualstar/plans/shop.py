"""Web-shop orders: clean a dirty order export and load a small star schema
(customer and product dimensions, a sales fact), then report top spenders.

Row order is the ``src_line`` column carried from the source file; "first"
always means the smallest ``src_line``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from qualstar.functions.dates import shop_order_date
from qualstar.functions.numbers import parse_money, sum_cents
from qualstar.functions.text import strip, title_case
from qualstar.operators.constraints import assert_no_violations, foreign_key_violations, table_violations
from qualstar.operators.dedup import dedup_exact
from qualstar.operators.numbering import number_rows
from qualstar.session import checkpoint_root
from qualstar.sources.csv import read_csv_text
from qualstar.sources.warehouse import Warehouse, new_attempt, now_ntz

CLEAN_COLUMNS = (
    "src_line",
    "order_id",
    "customer_name",
    "email",
    "product",
    "category",
    "order_date",
    "quantity",
    "unit_price",
    "amount",
)

SCHEMAS = {
    "dim_customer": StructType(
        [StructField("customer_id", LongType()), StructField("customer_name", StringType()), StructField("email", StringType())]
    ),
    "dim_product": StructType(
        [StructField("product_id", LongType()), StructField("product", StringType()), StructField("category", StringType())]
    ),
    "fact_sales": StructType(
        [
            StructField("transaction_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("product_id", LongType()),
            StructField("amount", DoubleType()),
        ]
    ),
    "load_log": StructType(
        [
            StructField("loaded_at", TimestampNTZType()),
            StructField("fact_rows", LongType()),
            StructField("status", StringType()),
        ]
    ),
}


def import_orders(spark: SparkSession, path: str) -> DataFrame:
    """The shop's CSV export as order rows in file order: quantity as an
    integer, everything else as text exactly as written."""
    rows = read_csv_text(spark, path, line_breaks=True)
    return rows.withColumn("quantity", F.col("quantity").cast("long"))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop exact repeats (before trimming, so padded copies survive), fill
    missing text, strip, title-case names, products and categories,
    lower-case emails, parse prices and dates (unreadable text fails the
    job) and recompute ``amount = quantity * unit_price``."""
    deduped = dedup_exact(raw, "src_line")
    filled = {
        "customer_name": strip(F.coalesce(F.col("customer_name"), F.lit("Unknown"))),
        "email": strip(F.coalesce(F.col("email"), F.lit("N/A"))),
        "product": strip(F.coalesce(F.col("product"), F.lit("Unknown"))),
        "category": strip(F.coalesce(F.col("category"), F.lit("Uncategorized"))),
    }
    price = parse_money("unit_price")
    return deduped.select(
        "src_line",
        "order_id",
        title_case(filled["customer_name"]).alias("customer_name"),
        F.lower(filled["email"]).alias("email"),
        title_case(filled["product"]).alias("product"),
        title_case(filled["category"]).alias("category"),
        shop_order_date("order_date").alias("order_date"),
        F.col("quantity").cast("long").alias("quantity"),
        price.alias("unit_price"),
        (F.col("quantity").cast("double") * price).alias("amount"),
    )


def _dimension(clean: DataFrame, attrs: tuple[str, str], key: str) -> DataFrame:
    """Distinct attribute pairs numbered 1..n by first appearance."""
    firsts = clean.groupBy(*attrs).agg(F.min("src_line").alias("__first"))
    return number_rows(firsts, ["__first"], key).select(key, *attrs)


def dim_customer(clean: DataFrame) -> DataFrame:
    return _dimension(clean, ("customer_name", "email"), "customer_id")


def dim_product(clean: DataFrame) -> DataFrame:
    return _dimension(clean, ("product", "category"), "product_id")


def fact_sales(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact per cleaned row, numbered by ``src_line``, with both members'
    keys; repeated order ids stay separate facts."""
    numbered = number_rows(clean.select("src_line", "customer_name", "email", "product", "category", "amount"), ["src_line"], "transaction_id")
    return (
        numbered.join(customers, ["customer_name", "email"])
        .join(products, ["product", "category"])
        .select("transaction_id", "customer_id", "product_id", "amount")
    )


def top_spenders(fact: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customer names with the largest total spend (members sharing
    a name pool); ties go to the smaller name. Totals are summed in cents."""
    totals = (
        fact.join(customers, "customer_id")
        .groupBy("customer_name")
        .agg(sum_cents("amount").alias("total_spend"))
        .orderBy(F.desc("total_spend"), F.asc("customer_name"))
        .limit(k)
    )
    return totals.select("customer_name", "total_spend", F.format_number("total_spend", 2).alias("total_spend_text"))


def repeated_order_ids(clean: DataFrame) -> DataFrame:
    """Order ids still carried by two or more cleaned rows."""
    return clean.groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)


def stage_counts(raw: DataFrame, clean: DataFrame, customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts per load stage, as one small table."""
    parts = [("raw", raw), ("deduplicated", clean), ("dim_customer", customers), ("dim_product", products), ("fact_sales", fact)]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


@dataclass
class ShopStar:
    customers: DataFrame
    products: DataFrame
    fact: DataFrame


def build_star(clean: DataFrame) -> ShopStar:
    """Both dimensions and the fact of the cleaned orders, which are computed
    once and then read by all three."""
    checkpoint_root(clean.sparkSession)
    clean = clean.checkpoint()
    customers = dim_customer(clean)
    products = dim_product(clean)
    return ShopStar(customers, products, fact_sales(clean, customers, products))


def shop_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SCHEMAS, logs=["load_log"])


def current_star(wh: Warehouse) -> ShopStar:
    """The tables of the latest committed full refresh."""
    log = wh.log("load_log").where(F.col("status") == "SUCCESS")
    latest = [r[0] for r in log.orderBy(F.desc("loaded_at"), F.desc("attempt")).limit(1).select("attempt").collect()]
    return ShopStar(
        wh.read("dim_customer", latest), wh.read("dim_product", latest), wh.read("fact_sales", latest)
    )


def key_violations(star: ShopStar) -> DataFrame:
    """Primary, unique and foreign key violations of the shop star, as
    (table_name, rule, violations) rows."""
    parts = [
        table_violations(star.customers, "dim_customer", "customer_id", ["customer_name", "email"]),
        table_violations(star.products, "dim_product", "product_id", ["product", "category"]),
        table_violations(star.fact, "fact_sales", "transaction_id", ["customer_id", "product_id", "amount"]),
        foreign_key_violations(star.fact, "fact_sales", "fk_customer", "customer_id", star.customers, "customer_id"),
        foreign_key_violations(star.fact, "fact_sales", "fk_product", "product_id", star.products, "product_id"),
        star.customers.groupBy("customer_name", "email").count().where("count > 1").agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations")
        ).select(F.lit("dim_customer").alias("table_name"), F.lit("unique").alias("rule"), "violations"),
        star.products.groupBy("product", "category").count().where("count > 1").agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations")
        ).select(F.lit("dim_product").alias("table_name"), F.lit("unique").alias("rule"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star(spark: SparkSession, raw: DataFrame, root: str) -> ShopStar:
    """Full refresh: build the star, write both dimensions, then the fact,
    check keys on what was written, then commit all three at once with a
    log row. If cleaning fails (an unreadable price or date) or a key check
    fails, nothing is committed and the previous tables stay the visible
    ones. Returns the star as now stored."""
    wh = shop_warehouse(spark, root)
    wh.init()
    star = build_star(clean_orders(raw))
    attempt = new_attempt()
    wh.write("dim_customer", star.customers, attempt)
    wh.write("dim_product", star.products, attempt)
    wh.write("fact_sales", star.fact, attempt)
    written = ShopStar(*(wh.read(t, [attempt]) for t in ("dim_customer", "dim_product", "fact_sales")))
    assert_no_violations(key_violations(written))
    rows = written.fact.count()
    wh.append_log("load_log", {"loaded_at": now_ntz(), "fact_rows": rows, "status": "SUCCESS"}, attempt)
    return current_star(wh)


# Reference SQL (DuckDB): order ids on two or more rows once exact repeats
# (all columns but src_line, nulls equal) are removed.
REPEATED_ORDER_IDS_SQL = """
WITH kept AS (
    SELECT DISTINCT order_id, customer_name, email, product, category, order_date, quantity, unit_price, amount
    FROM web_orders
)
SELECT order_id, count(*) AS row_count FROM kept GROUP BY order_id HAVING count(*) >= 2
"""
