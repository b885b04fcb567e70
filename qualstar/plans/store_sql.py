"""Reference SQL (DuckDB) for the store star, used by the tests to check the
Spark jobs. Tables are read as views named after them."""

from qualstar.plans.shop_sql import TITLE


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _label(x: str, default: str) -> str:
    collapsed = _strip(rf"regexp_replace({x}, '\s+', ' ', 'g')")
    return (
        f"CASE WHEN {x} IS NULL OR {_strip(x)} IN ('', 'nan', 'NaN', 'None', 'null') THEN '{default}' "
        f"ELSE {TITLE.format(collapsed)} END"
    )


def _decimal_or_zero(col: str) -> str:
    s = _strip(col)
    return rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST({s} AS DOUBLE) ELSE 0.0 END"


STORE_CODE = f"upper({_strip('store_code')})"

FIRST_ROWS_SQL = "SELECT * FROM store_sales_log QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY src_line) = 1"

REGION_FILL_SQL = f"""
WITH f AS (SELECT {STORE_CODE} AS store_code, src_line, {_label('region', '')} AS region FROM ({FIRST_ROWS_SQL}))
SELECT store_code, coalesce(arg_min(region, src_line) FILTER (WHERE region <> ''), 'Unknown') AS region
FROM f GROUP BY store_code
"""

_SALE_DATE = r"""CAST(CASE
    WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(s, '%d/%m/%Y')
    WHEN regexp_full_match(s, '\d{2}-\d{2}-\d{4}') THEN try_strptime(s, '%d-%m-%Y')
    WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(s, '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d') END AS DATE)"""

CLEAN_SALES_SQL = f"""
WITH f AS ({FIRST_ROWS_SQL}),
c AS (
    SELECT src_line, sale_id, {STORE_CODE} AS store_code,
        {_label('branch', 'Unknown')} AS branch, {_label('province', 'Unknown')} AS province,
        {_label('product_name', 'Unknown')} AS product_name, {_label('category', 'Unknown')} AS category,
        {_strip('sale_date')} AS s,
        CAST(trunc({_decimal_or_zero('quantity')}) AS BIGINT) AS quantity,
        {_decimal_or_zero('unit_price')} AS unit_price,
        {_decimal_or_zero('discount_percent')} AS discount_percent
    FROM f
),
d AS (SELECT * EXCLUDE (s), {_SALE_DATE} AS sale_date FROM c)
SELECT d.src_line, d.sale_id, d.store_code, d.branch, d.province, r.region, d.product_name, d.category, d.sale_date,
    d.quantity, d.unit_price, d.discount_percent
FROM d JOIN ({REGION_FILL_SQL}) r ON d.store_code = r.store_code
WHERE d.sale_date IS NOT NULL AND d.quantity > 0 AND d.unit_price >= 0
"""

DIM_LOCATION_SQL = f"""
SELECT store_code, arg_min(branch, src_line) AS branch, arg_min(province, src_line) AS province,
    arg_min(region, src_line) AS region
FROM ({CLEAN_SALES_SQL}) GROUP BY store_code
"""

DIM_PRODUCT_SQL = f"""
WITH p AS (SELECT product_name, arg_min(category, src_line) AS category FROM ({CLEAN_SALES_SQL}) GROUP BY product_name)
SELECT format('PROD-{{:03d}}', row_number() OVER (ORDER BY category, product_name)) AS product_id, product_name, category
FROM p
"""

DIM_DATE_SQL = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, strftime(d, '%Y-%m-%d') AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
    monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_of_week
FROM (SELECT DISTINCT sale_date AS d FROM ({CLEAN_SALES_SQL}))
"""

FACT_SALES_SQL = f"""
SELECT c.sale_id, CAST(year(c.sale_date) * 10000 + month(c.sale_date) * 100 + day(c.sale_date) AS INTEGER) AS date_id,
    c.store_code, p.product_id, c.quantity, c.unit_price, c.discount_percent,
    round_even(c.quantity * c.unit_price * (1.0 - c.discount_percent / 100.0) * 100, 0) / 100 AS total_amount
FROM ({CLEAN_SALES_SQL}) c JOIN ({DIM_PRODUCT_SQL}) p ON c.product_name = p.product_name
"""

TOP_BRANCH_PRODUCTS_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), l AS ({DIM_LOCATION_SQL}), p AS ({DIM_PRODUCT_SQL}), d AS ({DIM_DATE_SQL}),
g AS (
    SELECT l.region, l.branch, p.category, p.product_name, sum(f.quantity) AS total_quantity,
        round_even(CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) * 100, 0) / 100 AS total_sales_baht
    FROM f JOIN l ON f.store_code = l.store_code JOIN p ON f.product_id = p.product_id JOIN d ON f.date_id = d.date_id
    GROUP BY l.region, l.branch, p.category, p.product_name
)
SELECT * FROM g ORDER BY total_sales_baht DESC, region, branch, category, product_name LIMIT 10
"""

STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM store_sales_log
UNION ALL SELECT 'deduplicated', count(*) FROM ({FIRST_ROWS_SQL})
UNION ALL SELECT 'valid', count(*) FROM ({CLEAN_SALES_SQL})
UNION ALL SELECT 'locations', count(*) FROM ({DIM_LOCATION_SQL})
UNION ALL SELECT 'products', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dates', count(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'facts', count(*) FROM ({FACT_SALES_SQL})
"""

REGION_CONFLICTS_SQL = f"""
WITH r AS (SELECT {STORE_CODE} AS store_code, {_label('region', '')} AS region FROM store_sales_log)
SELECT store_code, count(DISTINCT region) AS region_count, list_sort(list(DISTINCT region)) AS regions
FROM r WHERE region <> '' GROUP BY store_code HAVING count(DISTINCT region) >= 2
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
WITH r AS (SELECT {_label('product_name', 'Unknown')} AS product_name, {_label('category', 'Unknown')} AS category
           FROM store_sales_log)
SELECT product_name, count(DISTINCT category) AS category_count, list_sort(list(DISTINCT category)) AS categories
FROM r GROUP BY product_name HAVING count(DISTINCT category) >= 2
"""

SALES_BY_REGION_MONTH_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), l AS ({DIM_LOCATION_SQL}), p AS ({DIM_PRODUCT_SQL}), d AS ({DIM_DATE_SQL})
SELECT l.region, p.category, d.year, d.month, count(*) AS sales, sum(f.quantity) AS total_quantity,
    CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_sales_baht
FROM f JOIN l ON f.store_code = l.store_code JOIN p ON f.product_id = p.product_id JOIN d ON f.date_id = d.date_id
GROUP BY l.region, p.category, d.year, d.month
"""
