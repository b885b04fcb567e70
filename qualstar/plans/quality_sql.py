"""Reference SQL (DuckDB) for the data-quality job, used by the tests to
check the Spark jobs stage by stage. Each constant is one query; later
stages reuse earlier ones as common table expressions."""

from qualstar.functions.vocab import GENDER_SYNONYMS, PAYMENT_RULES, STATUS_SYNONYMS
from qualstar.plans.quality import READ_RAW_SQL, RAW_TEXT_COLUMNS, STANDARDIZE_CODES_SQL


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _key(x: str) -> str:
    return f"lower({_strip(x)})"


def _text(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _exact(col: str, table) -> str:
    arms = " ".join(f"WHEN {_key(col)} IN ({_text(v)}) THEN '{k}'" for k, v in table.items())
    return f"CASE {arms} ELSE 'Unknown' END"


def _payment(col: str) -> str:
    arms = " ".join(
        "WHEN " + " OR ".join(f"contains({_key(col)}, '{k}')" for k in kws) + f" THEN '{code}'" for code, kws in PAYMENT_RULES
    )
    return f"coalesce(CASE {arms} ELSE 'Unknown' END, 'Unknown')"


def _decimal(col: str) -> str:
    s = _strip(col)
    return rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END"


LOAD_TS = r"""CASE WHEN regexp_full_match(load_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(load_timestamp, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match(load_timestamp, '\d{4}-\d{2}-\d{2}') THEN try_strptime(load_timestamp, '%Y-%m-%d') END"""

IMPUTE_CONTACTS_SQL = f"""
WITH r AS ({READ_RAW_SQL}),
h AS (
    SELECT customer_id,
        arg_max(customer_email, src_line) FILTER (WHERE customer_email IS NOT NULL) AS he,
        arg_max(province, src_line) FILTER (WHERE province IS NOT NULL) AS hp
    FROM r GROUP BY customer_id
)
SELECT r.src_line, r.customer_id,
    coalesce(r.customer_email, h.he, 'Unknown') AS customer_email,
    r.customer_email AS customer_email_original,
    r.customer_email IS NULL AS is_email_imputed,
    CASE WHEN r.customer_email IS NOT NULL THEN 'Original' WHEN h.he IS NOT NULL THEN 'Mapped_From_History'
         ELSE 'Unknown_Placeholder' END AS email_impute_flag,
    coalesce(r.province, h.hp, 'Unknown') AS province,
    r.province AS province_original,
    r.province IS NULL AS is_province_imputed,
    CASE WHEN r.province IS NOT NULL THEN 'Original' WHEN h.hp IS NOT NULL THEN 'Mapped_From_History'
         ELSE 'Unknown_Placeholder' END AS province_impute_flag
FROM r LEFT JOIN h ON r.customer_id = h.customer_id
"""

RESOLVE_ORDER_DATES_SQL = rf"""
WITH r AS ({READ_RAW_SQL}),
p AS (
    SELECT src_line, {LOAD_TS} AS load_ts, {_strip('order_date')} AS s, order_date IS NULL AS is_null FROM r
),
c AS (
    SELECT src_line, load_ts,
        is_null OR lower(s) IN ('', 'null', 'nan', 'none') AS missing,
        CASE WHEN regexp_full_match(s, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime(s, '%d/%m/%Y')
             WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(s, '%Y-%m-%d') END AS day_first,
        CASE WHEN regexp_full_match(s, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime(s, '%m/%d/%Y')
             WHEN regexp_full_match(s, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(s, '%Y-%m-%d') END AS month_first
    FROM p
),
v AS (
    SELECT *,
        NOT missing AND day_first IS NOT NULL AND (load_ts IS NULL OR day_first <= load_ts) AS df_ok,
        NOT missing AND month_first IS NOT NULL AND (load_ts IS NULL OR month_first <= load_ts) AS mf_ok
    FROM c
)
SELECT src_line,
    CAST(CASE WHEN df_ok THEN day_first WHEN mf_ok THEN month_first ELSE load_ts END AS DATE) AS order_date,
    NOT (df_ok OR mf_ok) AS is_order_date_imputed
FROM v
"""

_PREPARED = f"""
SELECT r.src_line, r.transaction_id, r.customer_id, r.customer_name, i.customer_email, i.province,
    {_exact('r.gender', GENDER_SYNONYMS)} AS gender,
    {_payment('r.payment_method')} AS payment_method,
    strftime(d.order_date, '%Y-%m-%d') AS order_date,
    r.load_timestamp, r.quantity, r.unit_price, r.discount_rate, r.transaction_amount,
    {_exact('r.order_status', STATUS_SYNONYMS)} AS order_status,
    r.is_promotion,
    i.customer_email_original, i.is_email_imputed, i.email_impute_flag,
    i.province_original, i.is_province_imputed, i.province_impute_flag,
    d.is_order_date_imputed,
    ({_exact('r.order_status', STATUS_SYNONYMS)}) <> 'Unknown' AS is_order_status_valid
FROM ({READ_RAW_SQL}) r
JOIN ({IMPUTE_CONTACTS_SQL}) i ON r.src_line = i.src_line
JOIN ({RESOLVE_ORDER_DATES_SQL}) d ON r.src_line = d.src_line
"""

_PREPARED_COLUMNS = (
    "transaction_id, customer_id, customer_name, customer_email, province, gender, payment_method, order_date, "
    "load_timestamp, quantity, unit_price, discount_rate, transaction_amount, order_status, is_promotion, "
    "customer_email_original, is_email_imputed, email_impute_flag, province_original, is_province_imputed, "
    "province_impute_flag, is_order_date_imputed, is_order_status_valid"
)

DEDUPLICATED_SQL = f"""
SELECT min(src_line) AS src_line, {_PREPARED_COLUMNS}
FROM ({_PREPARED}) GROUP BY {_PREPARED_COLUMNS}
"""

DEDUP_EXACT_SQL = f"SELECT src_line, transaction_id FROM ({DEDUPLICATED_SQL})"

RECONCILED_SQL = f"""
WITH d AS ({DEDUPLICATED_SQL}),
n AS (
    SELECT * REPLACE ({_decimal('quantity')} AS quantity, {_decimal('unit_price')} AS unit_price,
                      {_decimal('discount_rate')} AS discount_rate, {_decimal('transaction_amount')} AS transaction_amount)
    FROM d
),
e AS (
    SELECT *, round_even(quantity * unit_price * (1.0 - discount_rate) * 100, 0) / 100 AS expected_amount FROM n
)
SELECT * REPLACE (expected_amount AS transaction_amount),
    coalesce(quantity BETWEEN 1 AND 20, false) AS is_quantity_valid,
    abs(transaction_amount - expected_amount) AS amount_diff,
    coalesce(abs(transaction_amount - expected_amount) > 1.0, false) AS accuracy_flag,
    transaction_amount AS transaction_amount_original
FROM e
"""

RECONCILE_AMOUNTS_SQL = f"""
SELECT src_line, quantity, unit_price, discount_rate, is_quantity_valid, expected_amount, amount_diff, accuracy_flag,
    transaction_amount_original, transaction_amount
FROM ({RECONCILED_SQL})
"""

IQR_BOUNDS_SQL = f"""
WITH q AS (
    SELECT quantile_cont(transaction_amount, 0.25) AS q1, quantile_cont(transaction_amount, 0.75) AS q3
    FROM ({RECONCILED_SQL}) WHERE is_promotion IS DISTINCT FROM 'Y' AND transaction_amount IS NOT NULL
)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q
"""

CAPPED_SQL = f"""
WITH r AS ({RECONCILED_SQL}), b AS ({IQR_BOUNDS_SQL})
SELECT r.* REPLACE (
        CASE WHEN r.is_promotion IS DISTINCT FROM 'Y' AND r.transaction_amount IS NOT NULL
             THEN least(greatest(r.transaction_amount, greatest(0.0, b.lower_bound)), b.upper_bound)
             ELSE r.transaction_amount END AS transaction_amount),
    coalesce(r.is_promotion IS DISTINCT FROM 'Y' AND r.transaction_amount IS NOT NULL
             AND (r.transaction_amount < b.lower_bound OR r.transaction_amount > b.upper_bound), false) AS is_outlier,
    r.transaction_amount AS transaction_amount_before_cap
FROM r CROSS JOIN b
"""

OUTLIERS_SQL = f"SELECT src_line, is_outlier, transaction_amount_before_cap, transaction_amount FROM ({CAPPED_SQL})"

LATE_LOADS_SQL = f"""
WITH d AS ({DEDUPLICATED_SQL}),
t AS (SELECT src_line, CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS order_date_dt, {LOAD_TS} AS load_timestamp_dt FROM d)
SELECT src_line, order_date_dt, load_timestamp_dt,
    (epoch_us(load_timestamp_dt) - epoch_us(order_date_dt)) / 3600000000.0 AS load_delay_hours,
    coalesce((epoch_us(load_timestamp_dt) - epoch_us(order_date_dt)) / 3600000000.0 > 24, false) AS is_late
FROM t
"""

TIMELINESS_SUMMARY_SQL = f"""
WITH l AS ({LATE_LOADS_SQL}), c AS (SELECT is_late, count(*) AS row_count FROM l GROUP BY is_late)
SELECT CASE WHEN is_late THEN 'Late (> 24 hrs)' ELSE 'On-Time (<= 24 hrs)' END AS status, row_count,
    round_even(100.0 * row_count / (SELECT count(*) FROM l) * 100, 0) / 100 AS pct
FROM c
"""

STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS row_count FROM ({DEDUPLICATED_SQL}) GROUP BY order_status
"""

EMAIL_NAME_COUNTS_SQL = f"""
SELECT customer_email, count(DISTINCT customer_name) AS name_count
FROM ({DEDUPLICATED_SQL}) WHERE customer_email <> 'Unknown'
GROUP BY customer_email HAVING count(DISTINCT customer_name) >= 2
"""

IDENTITY_CONFLICTS_SQL = f"""
SELECT DISTINCT customer_id, customer_name, customer_email
FROM ({DEDUPLICATED_SQL})
WHERE customer_email <> 'Unknown' AND customer_email IN (SELECT customer_email FROM ({EMAIL_NAME_COUNTS_SQL}))
"""

BOX_STATS_SQL = f"""
WITH c AS ({CAPPED_SQL}),
s AS (
    SELECT is_promotion, 'before' AS phase, transaction_amount_before_cap AS v FROM c
    UNION ALL SELECT is_promotion, 'after', transaction_amount FROM c
),
v AS (SELECT * FROM s WHERE is_promotion IS NOT NULL AND v IS NOT NULL),
q AS (
    SELECT is_promotion, phase, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY is_promotion, phase
),
w AS (
    SELECT q.is_promotion, q.phase,
        min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
        max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
    FROM q JOIN v ON q.is_promotion = v.is_promotion AND q.phase = v.phase
    GROUP BY q.is_promotion, q.phase
)
SELECT q.is_promotion, q.phase, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
    (SELECT count(*) FROM v WHERE v.is_promotion = q.is_promotion AND v.phase = q.phase
        AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS outliers
FROM q JOIN w ON q.is_promotion = w.is_promotion AND q.phase = w.phase
"""

PROFILE_MISSING_SQL = f"""
WITH r AS ({READ_RAW_SQL})
SELECT column_name, missing_count, round_even(100.0 * missing_count / (SELECT count(*) FROM r) * 100, 0) / 100 AS missing_pct
FROM (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count FROM r" for c in ("src_line", *RAW_TEXT_COLUMNS))}
)
"""

PROFILE_DISTINCT_SQL = f"""
WITH r AS ({READ_RAW_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM r" for c in ("src_line", *RAW_TEXT_COLUMNS))}
"""

_MEASURES = ("quantity", "unit_price", "discount_rate", "transaction_amount")

PROFILE_NUMERIC_SQL = f"""
WITH r AS ({READ_RAW_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {_decimal(c)} AS v FROM r)"
    for c in _MEASURES
)}
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH c AS ({CAPPED_SQL}), l AS ({LATE_LOADS_SQL})
SELECT c.src_line, transaction_id, customer_id, customer_name, customer_email, province, gender, payment_method,
    order_date, load_timestamp, quantity, unit_price, discount_rate, transaction_amount, order_status, is_promotion,
    customer_email_original, is_email_imputed, email_impute_flag, province_original, is_province_imputed,
    province_impute_flag, is_order_date_imputed, is_quantity_valid, expected_amount, amount_diff, accuracy_flag,
    transaction_amount_original, is_order_status_valid, is_outlier, transaction_amount_before_cap,
    l.order_date_dt, l.load_timestamp_dt, l.load_delay_hours, l.is_late
FROM c JOIN l ON c.src_line = l.src_line
"""

CUSTOMER_CONTACTS_SQL = f"""
WITH r AS ({READ_RAW_SQL}), s AS ({EMAIL_NAME_COUNTS_SQL}),
c AS (
    SELECT customer_id,
        coalesce(arg_max(customer_name, src_line) FILTER (WHERE customer_name IS NOT NULL), 'Unknown') AS customer_name,
        coalesce(arg_max(customer_email, src_line) FILTER (WHERE customer_email IS NOT NULL), 'Unknown') AS customer_email,
        coalesce(arg_max(province, src_line) FILTER (WHERE province IS NOT NULL), 'Unknown') AS province
    FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.*, coalesce(s.name_count, 0) AS conflicting_names FROM c LEFT JOIN s USING (customer_email)
"""

CODE_SPELLINGS_SQL = f"""
WITH r AS ({READ_RAW_SQL}), t AS ({STANDARDIZE_CODES_SQL}),
s AS (
    {" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, lower(regexp_replace(r.{c}, '^\\s+|\\s+$', '', 'g')) AS spelling, t.{c} AS standard_value "
        "FROM r JOIN t USING (src_line)"
        for c in ("gender", "payment_method", "order_status")
    )}
)
SELECT column_name, spelling, standard_value, count(*) AS row_count FROM s GROUP BY ALL
"""
