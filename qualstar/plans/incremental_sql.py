"""Reference SQL (DuckDB) for the incremental retail load, used by the tests.

Insert-only loading in batch order has a closed form: an order's fact row
is its merged row from the first batch in which it has a valid version.
The queries below state the loaded warehouse that way, without simulating
batches."""

from qualstar.plans.incremental import VALIDATE_SQL, _sql_decimal, _sql_strip

_ORDER_TS = r"""CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d') END"""

VALID_ORDERS_SQL = f"""
WITH v AS ({VALIDATE_SQL}),
nodisc AS (SELECT batch_name, count(discount_pct) = 0 AS no_disc FROM order_batches GROUP BY batch_name),
o AS (
    SELECT o.*, coalesce(o.order_datetime, o.order_date) AS t, n.no_disc
    FROM order_batches o JOIN v USING (src_line) JOIN nodisc n ON o.batch_name = n.batch_name
    WHERE v.is_valid
),
p AS (
    SELECT *, {_ORDER_TS} AS ts, {_sql_decimal('quantity')} AS q, {_sql_decimal('unit_price')} AS pr,
        CASE WHEN discount_pct IS NULL AND no_disc THEN 0.0 ELSE {_sql_decimal('discount_pct')} END AS d
    FROM o
),
g AS (SELECT *, round_even(q * pr * 100, 0) / 100 AS gross FROM p)
SELECT src_line, batch_name, order_id, customer_id, product_id, CAST(ts AS TIMESTAMP) AS order_ts,
    CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS date_key,
    CAST(trunc(q) AS BIGINT) AS quantity, pr AS unit_price, d AS discount_pct, gross AS gross_amount,
    round_even(gross * (1.0 - d / 100.0) * 100, 0) / 100 AS net_amount,
    upper({_sql_strip('payment_method')}) AS payment_method,
    upper({_sql_strip('sales_channel')}[1]) || lower({_sql_strip('sales_channel')}[2:]) AS sales_channel,
    updated_at
FROM g
"""

_VALUES = (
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
)
_MERGE_KEY = "{'n': updated_at IS NULL, 'u': coalesce(epoch_us(updated_at), 0), 's': src_line}"
_LATEST_KEY = "{'n': updated_at IS NULL, 'u': coalesce(epoch_us(updated_at), 0), 'b': batch_name, 's': src_line}"

MERGE_VERSIONS_SQL = f"""
SELECT batch_name, order_id,
    {", ".join(f"arg_max({c}, {_MERGE_KEY}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _VALUES)},
    max(updated_at) AS updated_at
FROM ({VALID_ORDERS_SQL}) WHERE order_id IS NOT NULL GROUP BY batch_name, order_id
"""

LATEST_STATE_SQL = f"""
SELECT order_id,
    {", ".join(f"arg_max({c}, {_LATEST_KEY}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _VALUES if c != "date_key")},
    max(updated_at) AS updated_at, min(batch_name) AS first_batch, max(batch_name) AS last_batch, count(*) AS versions
FROM ({VALID_ORDERS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

SEED_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name, province, segment
FROM customer_master
"""

SEED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, category FROM product_master
"""

_FIRST_LOADS = f"""
SELECT * FROM ({MERGE_VERSIONS_SQL}) QUALIFY batch_name = min(batch_name) OVER (PARTITION BY order_id)
"""

FACT_SALES_SQL = f"""
SELECT f.order_id, f.date_key, c.customer_key, p.product_key, f.quantity, f.unit_price, f.discount_pct,
    f.gross_amount, f.net_amount, f.payment_method, f.sales_channel, f.updated_at
FROM ({_FIRST_LOADS}) f
JOIN ({SEED_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
JOIN ({SEED_PRODUCTS_SQL}) p ON f.product_id = p.product_id
"""

QUARANTINE_SQL = f"""
SELECT row_number() OVER (ORDER BY o.batch_name, o.src_line) AS quarantine_id, o.order_id, o.customer_id, o.product_id,
    v.reason_code, o.batch_name AS source_batch
FROM order_batches o JOIN ({VALIDATE_SQL}) v USING (src_line) WHERE NOT v.is_valid
"""

DIM_DATE_SQL = f"""
SELECT DISTINCT date_key, strftime(CAST(order_ts AS DATE), '%Y-%m-%d') AS full_date, CAST(day(order_ts) AS INTEGER) AS day,
    CAST(month(order_ts) AS INTEGER) AS month, CAST(quarter(order_ts) AS INTEGER) AS quarter,
    CAST(year(order_ts) AS INTEGER) AS year
FROM ({MERGE_VERSIONS_SQL})
"""

RUN_LOG_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT batch_name FROM order_batches),
m AS (SELECT batch_name, count(*) AS rows_valid FROM ({MERGE_VERSIONS_SQL}) GROUP BY batch_name),
r AS (SELECT batch_name, count(*) FILTER (WHERE NOT is_valid) AS rows_rejected FROM ({VALIDATE_SQL}) GROUP BY batch_name),
l AS (SELECT batch_name, count(*) AS rows_loaded FROM ({_FIRST_LOADS}) GROUP BY batch_name)
SELECT row_number() OVER (ORDER BY b.batch_name) AS run_id, b.batch_name,
    coalesce(m.rows_valid, 0) + coalesce(r.rows_rejected, 0) AS rows_read, coalesce(m.rows_valid, 0) AS rows_valid,
    coalesce(r.rows_rejected, 0) AS rows_rejected, coalesce(l.rows_loaded, 0) AS rows_loaded, 'SUCCESS' AS status
FROM b LEFT JOIN m USING (batch_name) LEFT JOIN r USING (batch_name) LEFT JOIN l USING (batch_name)
"""

IGNORED_VERSIONS_SQL = f"""
WITH m AS ({MERGE_VERSIONS_SQL}), f AS ({_FIRST_LOADS})
SELECT m.batch_name, m.order_id, f.batch_name AS loaded_batch,
    ({" OR ".join(f"m.{c} IS DISTINCT FROM f.{c}" for c in ("quantity", "unit_price", "discount_pct", "gross_amount", "net_amount", "payment_method", "sales_channel"))}) AS changed
FROM m JOIN f ON m.order_id = f.order_id WHERE m.batch_name > f.batch_name
"""

TOP_CUSTOMERS_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), c AS ({SEED_CUSTOMERS_SQL}),
g AS (
    SELECT customer_key, count(*) AS orders, CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_sales
    FROM f GROUP BY customer_key
)
SELECT c.customer_id, c.customer_name, g.orders, g.net_sales
FROM g JOIN c USING (customer_key) ORDER BY g.net_sales DESC, c.customer_id LIMIT 10
"""

SALES_BY_PROVINCE_MONTH_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), c AS ({SEED_CUSTOMERS_SQL}), d AS ({DIM_DATE_SQL})
SELECT coalesce(nullif({_sql_strip('c.province')}, ''), 'Unknown') AS province, d.year, d.month, count(*) AS orders,
    sum(f.quantity) AS quantity, CAST(sum(CAST(f.net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_sales
FROM f JOIN c USING (customer_key) JOIN d USING (date_key)
GROUP BY 1, 2, 3
"""

CUSTOMER_RETENTION_SQL = f"""
WITH f AS MATERIALIZED (
    SELECT customer_key, CAST(net_amount AS DECIMAL(18, 2)) AS net, date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS month
    FROM ({FACT_SALES_SQL})
),
starts AS (SELECT customer_key, min(month) AS start FROM f GROUP BY 1),
sizes AS (SELECT start, count(*) AS n FROM starts GROUP BY 1)
SELECT CAST(start AS DATE) AS cohort_month, CAST(date_diff('month', start, month) AS INTEGER) AS months_after, n AS cohort_size,
    count(DISTINCT customer_key) AS customers, count(DISTINCT customer_key) / n AS retention, CAST(sum(net) AS DOUBLE) AS net_sales
FROM f JOIN starts USING (customer_key) JOIN sizes USING (start)
GROUP BY start, month, n
"""

LATE_ORDERS_SQL = f"""
WITH m AS ({MERGE_VERSIONS_SQL}), f AS ({_FIRST_LOADS}),
d AS (
    SELECT m.batch_name, m.order_id, CAST(m.order_ts AS DATE) AS order_date, m.batch_name = f.batch_name AS newly_loaded,
        CAST(DATE '2025-06-01' + to_months(CAST(regexp_extract(m.batch_name, '[0-9]+$') AS INTEGER)) AS DATE) AS first_day
    FROM m JOIN f ON m.order_id = f.order_id
)
SELECT batch_name, order_id, order_date, first_day - order_date AS days_before_month, newly_loaded
FROM d WHERE order_date < first_day
"""
