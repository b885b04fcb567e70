import math

import duckdb

TABLES = (
    "order_batches",
    "customer_master",
    "product_master",
    "web_orders",
    "store_sales_log",
    "ecommerce_raw",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_of(spark_df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
