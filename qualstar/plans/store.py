"""Store sales: clean a point-of-sale log, build a location / product / date
star with a sales fact, check every constraint, then replace the stored star.

"First" means the smallest ``src_line`` (position in the source log).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from qualstar.functions.dates import STORE_DATE_FORMATS, calendar_columns, date_key, parse_date
from qualstar.functions.numbers import parse_decimal, round_cents, sum_cents
from qualstar.functions.text import STORE_SENTINELS, clean_label, strip
from qualstar.operators.constraints import assert_no_violations, foreign_key_violations, table_violations
from qualstar.operators.dedup import keep_first
from qualstar.operators.groups import multi_valued_keys
from qualstar.operators.numbering import number_rows
from qualstar.session import checkpoint_root
from qualstar.sources.warehouse import Warehouse, new_attempt, now_ntz

LABELS = ("branch", "province", "product_name", "category")

SCHEMAS = {
    "Dim_Location": StructType(
        [StructField(c, StringType()) for c in ("store_code", "branch", "province", "region")]
    ),
    "Dim_Product": StructType([StructField(c, StringType()) for c in ("product_id", "product_name", "category")]),
    "Dim_Date": StructType(
        [
            StructField("date_id", IntegerType()),
            StructField("full_date", StringType()),
            StructField("year", IntegerType()),
            StructField("quarter", IntegerType()),
            StructField("month", IntegerType()),
            StructField("month_name", StringType()),
            StructField("day", IntegerType()),
            StructField("day_of_week", StringType()),
        ]
    ),
    "Fact_Sales": StructType(
        [
            StructField("sale_id", StringType()),
            StructField("date_id", IntegerType()),
            StructField("store_code", StringType()),
            StructField("product_id", StringType()),
            StructField("quantity", LongType()),
            StructField("unit_price", DoubleType()),
            StructField("discount_percent", DoubleType()),
            StructField("total_amount", DoubleType()),
        ]
    ),
    "load_log": StructType(
        [StructField("loaded_at", TimestampNTZType()), StructField("fact_rows", LongType()), StructField("status", StringType())]
    ),
}


def store_code(c: str = "store_code"):
    return F.upper(strip(F.col(c)))


def region_text(c: str = "region"):
    """Cleaned region; sentinels give empty text."""
    return clean_label(F.col(c), STORE_SENTINELS, default="")


def first_rows(raw: DataFrame) -> DataFrame:
    """Keep only the first row per exact raw ``sale_id``."""
    return keep_first(raw, ["sale_id"], "src_line")


def region_fill(deduped: DataFrame) -> DataFrame:
    """One region per cleaned store code: the first non-empty cleaned region
    in log order, else 'Unknown'."""
    regions = deduped.select(store_code().alias("store_code"), "src_line", region_text().alias("region"))
    first = F.min_by("region", F.when(F.col("region") != "", F.col("src_line")))
    return regions.groupBy("store_code").agg(F.coalesce(first, F.lit("Unknown")).alias("region"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """First row per sale id, cleaned labels, store regions, numbers (junk
    gives 0, quantity truncated) and day-first dates; then drop rows with no
    date, quantity <= 0 or a negative price."""
    deduped = first_rows(raw)
    regions = region_fill(deduped)
    qty = F.coalesce(parse_decimal("quantity"), F.lit(0.0)).cast("long")
    cleaned = deduped.select(
        "src_line",
        "sale_id",
        store_code().alias("store_code"),
        *[clean_label(F.col(c)).alias(c) for c in LABELS],
        parse_date(strip(F.col("sale_date")), STORE_DATE_FORMATS).alias("sale_date"),
        qty.alias("quantity"),
        F.coalesce(parse_decimal("unit_price"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(parse_decimal("discount_percent"), F.lit(0.0)).alias("discount_percent"),
    )
    valid = cleaned.where(F.col("sale_date").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") >= 0))
    return valid.join(regions, "store_code", "left").select(
        "src_line",
        "sale_id",
        "store_code",
        "branch",
        "province",
        "region",
        "product_name",
        "category",
        "sale_date",
        "quantity",
        "unit_price",
        "discount_percent",
    )


def dim_location(clean: DataFrame) -> DataFrame:
    """Per store code, branch, province and region of its first valid sale."""
    first = keep_first(clean.select("store_code", "src_line", "branch", "province", "region"), ["store_code"])
    return first.select("store_code", "branch", "province", "region").orderBy("store_code")


def dim_product(clean: DataFrame) -> DataFrame:
    """Per product name, its first category; ids ``PROD-001``... in
    (category, name) order."""
    first = keep_first(clean.select("product_name", "src_line", "category"), ["product_name"])
    numbered = number_rows(first.select("product_name", "category"), ["category", "product_name"], "__n")
    return numbered.select(
        F.format_string("PROD-%03d", F.col("__n")).alias("product_id"), "product_name", "category"
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per sale date that occurs, with calendar attributes."""
    dates = clean.select("sale_date").distinct()
    cal = calendar_columns("sale_date")
    return dates.select(date_key("sale_date").alias("date_id"), *[v.alias(k) for k, v in cal.items()]).select(
        *[f.name for f in SCHEMAS["Dim_Date"].fields]
    )


def fact_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """One fact per cleaned sale with its date and product keys and
    ``total_amount = quantity * unit_price * (1 - discount / 100)`` rounded
    once to cents."""
    total = F.col("quantity").cast("double") * F.col("unit_price") * (F.lit(1.0) - F.col("discount_percent") / F.lit(100.0))
    return clean.join(products.select("product_id", "product_name"), "product_name", "left").select(
        "sale_id",
        date_key("sale_date").alias("date_id"),
        "store_code",
        "product_id",
        "quantity",
        "unit_price",
        "discount_percent",
        round_cents(total).alias("total_amount"),
    )


@dataclass
class StoreStar:
    locations: DataFrame
    products: DataFrame
    dates: DataFrame
    fact: DataFrame


def build_star(clean: DataFrame) -> StoreStar:
    products = dim_product(clean)
    return StoreStar(dim_location(clean), products, dim_date(clean), fact_sales(clean, products))


def constraint_violations(star: StoreStar) -> DataFrame:
    """Seventeen (table, rule, violations) rows: keys, not-null, unique,
    foreign keys and check rules of the four tables."""
    f = star.fact
    parts = [
        table_violations(star.locations, "Dim_Location", "store_code", ["branch", "province", "region"]),
        table_violations(star.products, "Dim_Product", "product_id", ["product_name", "category"], unique=["product_name"]),
        table_violations(
            star.dates,
            "Dim_Date",
            "date_id",
            ["full_date", "year", "quarter", "month", "month_name", "day", "day_of_week"],
            unique=["full_date"],
        ),
        table_violations(
            f,
            "Fact_Sales",
            "sale_id",
            ["date_id", "store_code", "product_id", "quantity", "unit_price", "discount_percent", "total_amount"],
            checks={
                "check_quantity": F.col("quantity") <= 0,
                "check_unit_price": F.col("unit_price") < 0,
                "check_discount": (F.col("discount_percent") < 0) | (F.col("discount_percent") > 100),
                "check_total": F.col("total_amount") < 0,
            },
        ),
        foreign_key_violations(f, "Fact_Sales", "fk_date", "date_id", star.dates, "date_id"),
        foreign_key_violations(f, "Fact_Sales", "fk_store", "store_code", star.locations, "store_code"),
        foreign_key_violations(f, "Fact_Sales", "fk_product", "product_id", star.products, "product_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_branch_products(star: StoreStar, k: int = 10) -> DataFrame:
    """The ``k`` (region, branch, category, product) groups with the largest
    sales, summed in cents and rounded; ties by the keys ascending."""
    keys = ["region", "branch", "category", "product_name"]
    joined = (
        star.fact.join(star.locations, "store_code")
        .join(star.products, "product_id")
        .join(star.dates.select("date_id"), "date_id")
    )
    return (
        joined.groupBy(*keys)
        .agg(F.sum("quantity").cast("long").alias("total_quantity"), sum_cents("total_amount").alias("__total"))
        .select(*keys, "total_quantity", round_cents("__total").alias("total_sales_baht"))
        .orderBy(F.desc("total_sales_baht"), *[F.asc(k) for k in keys])
        .limit(k)
    )


def sales_by_region_month(star: StoreStar) -> DataFrame:
    """Monthly sales per region and product category in the store star:
    sales (fact rows), quantity and cents-exact total, for trend reporting
    beside the top-ten view."""
    return (
        star.fact.join(star.locations.select("store_code", "region"), "store_code")
        .join(star.products.select("product_id", "category"), "product_id")
        .join(star.dates.select("date_id", "year", "month"), "date_id")
        .groupBy("region", "category", "year", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            sum_cents("total_amount").alias("total_sales_baht"),
        )
    )


def duplicate_sale_ids(raw: DataFrame) -> DataFrame:
    """Raw row count and rows repeating an earlier sale id."""
    return raw.agg(
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        (F.count(F.lit(1)) - F.count_distinct("sale_id")).cast("long").alias("duplicate_sale_ids"),
    )


def stage_counts(raw: DataFrame, clean: DataFrame, star: StoreStar) -> DataFrame:
    parts = [
        ("raw", raw),
        ("deduplicated", first_rows(raw)),
        ("valid", clean),
        ("locations", star.locations),
        ("products", star.products),
        ("dates", star.dates),
        ("facts", star.fact),
    ]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def region_conflicts(raw: DataFrame) -> DataFrame:
    """Stores whose rows (all of them, repeats included) disagree on region."""
    rows = raw.select(store_code().alias("store_code"), region_text().alias("region")).where(F.col("region") != "")
    return multi_valued_keys(rows, "store_code", "region", "region_count", "regions")


def product_category_conflicts(raw: DataFrame) -> DataFrame:
    """Cleaned product names filed under two or more cleaned categories."""
    rows = raw.select(clean_label(F.col("product_name")).alias("product_name"), clean_label(F.col("category")).alias("category"))
    return multi_valued_keys(rows, "product_name", "category", "category_count", "categories")


def store_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SCHEMAS, logs=["load_log"])


def current_star(wh: Warehouse) -> StoreStar:
    log = wh.log("load_log").where(F.col("status") == "SUCCESS")
    latest = [r[0] for r in log.orderBy(F.desc("loaded_at"), F.desc("attempt")).limit(1).select("attempt").collect()]
    return StoreStar(
        wh.read("Dim_Location", latest), wh.read("Dim_Product", latest), wh.read("Dim_Date", latest), wh.read("Fact_Sales", latest)
    )


def load_star(spark: SparkSession, raw: DataFrame, root: str, report=print) -> StoreStar:
    """Clean, build, check every constraint, then write the four tables
    (dimensions first) and commit them together. A failed check raises
    before anything is written, so the previous star stays visible."""
    checkpoint_root(spark)
    clean = clean_sales(raw).checkpoint()
    star = build_star(clean)
    star = StoreStar(*(t.checkpoint(eager=True) for t in (star.locations, star.products, star.dates, star.fact)))
    counts = {r["stage"]: r["row_count"] for r in stage_counts(raw, clean, star).collect()}
    report(
        f"store load: {counts['raw']} raw rows, {counts['raw'] - counts['deduplicated']} repeated sale ids, "
        f"{counts['valid']} valid sales; tables: Dim_Location {counts['locations']}, "
        f"Dim_Product {counts['products']}, Dim_Date {counts['dates']}, Fact_Sales {counts['facts']}"
    )
    assert_no_violations(constraint_violations(star))
    wh = store_warehouse(spark, root)
    wh.init()
    attempt = new_attempt()
    for table, df in (
        ("Dim_Location", star.locations),
        ("Dim_Product", star.products),
        ("Dim_Date", star.dates),
        ("Fact_Sales", star.fact),
    ):
        wh.write(table, df, attempt)
    wh.append_log("load_log", {"loaded_at": now_ntz(), "fact_rows": counts["facts"], "status": "SUCCESS"}, attempt)
    return current_star(wh)


# Reference SQL (DuckDB) for the duplicate report, used by the tests.
DUPLICATE_SALE_IDS_SQL = """
SELECT count(*) AS raw_rows, count(*) - count(DISTINCT sale_id) AS duplicate_sale_ids
FROM store_sales_log
"""
