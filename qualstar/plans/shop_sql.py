"""Reference SQL (DuckDB) for the web-shop star, used by the tests to check
the Spark jobs. Tables are read as views named after them."""

# DuckDB spellings of the shared text rules: strip white space; title-case
# every run of letters.
STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
TITLE = r"array_to_string(list_transform(regexp_extract_all({}, '(\p{{L}}+|\P{{L}}+)'), lambda r: upper(r[1]) || lower(r[2:])), '')"


def _strip(x: str) -> str:
    return STRIP.format(x)


def _title(x: str) -> str:
    return TITLE.format(x)


CLEAN_ORDERS_SQL = rf"""
WITH kept AS (
    SELECT min(src_line) AS src_line, order_id, customer_name, email, product, category, order_date, quantity, unit_price, amount
    FROM web_orders
    GROUP BY order_id, customer_name, email, product, category, order_date, quantity, unit_price, amount
),
filled AS (
    SELECT src_line, order_id,
        {_strip("coalesce(customer_name, 'Unknown')")} AS n,
        {_strip("coalesce(email, 'N/A')")} AS e,
        {_strip("coalesce(product, 'Unknown')")} AS p,
        {_strip("coalesce(category, 'Uncategorized')")} AS c,
        {_strip("order_date")} AS od,
        quantity,
        CAST({_strip("replace(replace(unit_price, '฿', ''), ',', '')")} AS DOUBLE) AS price
    FROM kept
)
SELECT src_line, order_id, {_title("n")} AS customer_name, lower(e) AS email, {_title("p")} AS product,
    {_title("c")} AS category,
    CAST(CASE WHEN regexp_full_match(od, '\d{{4}}-\d{{2}}-\d{{2}}') THEN strptime(od, '%Y-%m-%d')
              WHEN regexp_full_match(od, '[A-Za-z]{{3}} \d{{2}}, \d{{4}}') THEN strptime(od, '%b %d, %Y')
              ELSE coalesce(try_strptime(od, '%m/%d/%Y'), strptime(od, '%d/%m/%Y')) END AS DATE) AS order_date,
    quantity, price AS unit_price, quantity * price AS amount
FROM filled
"""

DIM_CUSTOMER_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT row_number() OVER (ORDER BY min(src_line)) AS customer_id, customer_name, email
FROM clean GROUP BY customer_name, email
"""

DIM_PRODUCT_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT row_number() OVER (ORDER BY min(src_line)) AS product_id, product, category
FROM clean GROUP BY product, category
"""

FACT_SALES_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL})
SELECT row_number() OVER (ORDER BY clean.src_line) AS transaction_id, dc.customer_id, dp.product_id, clean.amount
FROM clean
JOIN dc ON clean.customer_name = dc.customer_name AND clean.email = dc.email
JOIN dp ON clean.product = dp.product AND clean.category = dp.category
"""

TOP_SPENDERS_SQL = f"""
WITH fact AS ({FACT_SALES_SQL}), dc AS ({DIM_CUSTOMER_SQL}),
totals AS (
    SELECT dc.customer_name, CAST(sum(CAST(fact.amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend
    FROM fact JOIN dc USING (customer_id) GROUP BY dc.customer_name
)
SELECT customer_name, total_spend, format('{{:,.2f}}', total_spend) AS total_spend_text
FROM totals ORDER BY total_spend DESC, customer_name LIMIT 3
"""

STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM web_orders
UNION ALL SELECT 'deduplicated', count(*) FROM ({CLEAN_ORDERS_SQL})
UNION ALL SELECT 'dim_customer', count(*) FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'fact_sales', count(*) FROM ({FACT_SALES_SQL})
"""
