"""Data quality of a web-shop transaction export: profile the raw rows,
impute contacts from each customer's history, standardise codes, resolve
ambiguous dates, drop exact copies, reconcile amounts, cap outliers with
IQR fences, tag late loads, and report before/after metrics.

Stages are plain DataFrame functions chained in the order of
:func:`clean_transactions`; each query of the job starts from one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualstar.functions.dates import LOAD_TS_FORMATS, SLASH_DAY_FIRST, hours_between, parse_timestamp
from qualstar.functions.numbers import parse_decimal, round_cents
from qualstar.functions.text import strip
from qualstar.functions.vocab import UNKNOWN, normalized_key, standardize_gender, standardize_payment, standardize_status
from qualstar.operators.dedup import dedup_exact
from qualstar.operators.groups import connected_components, multi_valued_keys
from qualstar.operators.profile import duplicate_counts
from qualstar.operators.quantiles import approx_quantiles, exact_quantiles
from qualstar.session import stored
from qualstar.sources.csv import export_csv
from qualstar.sources.tables import read_text_nulls

MEASURES = ("quantity", "unit_price", "discount_rate", "transaction_amount")
CANONICAL_STATUSES = ("Completed", "Processing", "Cancelled", "Returned")
DATE_SENTINELS = ("", "null", "nan", "none")
ON_TIME = "On-Time (<= 24 hrs)"
LATE = "Late (> 24 hrs)"
ORIGINAL = "Original"
FROM_HISTORY = "Mapped_From_History"
PLACEHOLDER = "Unknown_Placeholder"

AUDIT_COLUMNS = (
    "customer_email_original",
    "is_email_imputed",
    "email_impute_flag",
    "province_original",
    "is_province_imputed",
    "province_impute_flag",
    "is_order_date_imputed",
    "is_quantity_valid",
    "expected_amount",
    "amount_diff",
    "accuracy_flag",
    "transaction_amount_original",
    "is_order_status_valid",
    "is_outlier",
    "transaction_amount_before_cap",
    "order_date_dt",
    "load_timestamp_dt",
    "load_delay_hours",
    "is_late",
)


# --- reading -----------------------------------------------------------------


def read_raw(raw: DataFrame) -> DataFrame:
    """Missing-value tokens become null in every text column; nothing else changes."""
    return read_text_nulls(raw)


# --- imputation --------------------------------------------------------------


def impute_contacts(read: DataFrame, key: str = "customer_id", order: str = "src_line") -> DataFrame:
    """Fill null emails and provinces from the customer's last known value
    (later rows count too), else 'Unknown', with original values and flags.

    Both histories come from one aggregation per customer and one join. The histories are
    stored first, so that Spark broadcasts few and can split a customer with very many rows.
    """
    cols = {"customer_email": "email", "province": "province"}
    hist = read.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"__h_{c}") for c in cols]
    )
    joined = read.join(stored(hist, "contact-history"), key, "left")
    new = {}
    for c, p in cols.items():
        v, h = F.col(c), F.col(f"__h_{c}")
        new[f"{c}_original"] = v
        new[f"is_{p}_imputed"] = v.isNull()
        new[f"{p}_impute_flag"] = (
            F.when(v.isNotNull(), F.lit(ORIGINAL)).when(h.isNotNull(), F.lit(FROM_HISTORY)).otherwise(F.lit(PLACEHOLDER))
        )
        new[c] = F.coalesce(v, h, F.lit(UNKNOWN))
    return joined.withColumns(new).drop(*[f"__h_{c}" for c in cols]).select(
        *read.columns,
        "customer_email_original",
        "is_email_imputed",
        "email_impute_flag",
        "province_original",
        "is_province_imputed",
        "province_impute_flag",
    )


# --- standardisation ---------------------------------------------------------


def standardize_codes(df: DataFrame) -> DataFrame:
    """Gender, payment method and order status onto fixed vocabularies."""
    status = standardize_status("order_status")
    return df.withColumns(
        {
            "gender": standardize_gender("gender"),
            "payment_method": standardize_payment("payment_method"),
            "order_status": status,
            "is_order_status_valid": status != F.lit(UNKNOWN),
        }
    )


def code_spellings(read: DataFrame) -> DataFrame:
    """Every spelling of the coded columns, stripped and lower-cased, with the
    standard value it gets and its number of rows, to find what the
    vocabularies miss."""
    coded = {"gender": standardize_gender, "payment_method": standardize_payment, "order_status": standardize_status}
    spellings = [
        F.struct(F.lit(c).alias("column_name"), normalized_key(c).alias("spelling"), standard(c).alias("standard_value"))
        for c, standard in coded.items()
    ]
    rows = read.select(F.inline(F.array(*spellings)))
    return rows.groupBy("column_name", "spelling", "standard_value").agg(F.count(F.lit(1)).alias("row_count"))


# --- dates -------------------------------------------------------------------


def load_time(c: str = "load_timestamp"):
    return parse_timestamp(F.col(c), LOAD_TS_FORMATS)


def resolve_order_dates(df: DataFrame) -> DataFrame:
    """Resolve order_date to a DATE: the day-first reading if it is not
    after the load time, else the month-first reading, else the load date
    (flagged as imputed)."""
    s = strip(F.col("order_date"))
    load = load_time()
    missing = F.col("order_date").isNull() | F.lower(s).isin(list(DATE_SENTINELS))
    slash = s.rlike(SLASH_DAY_FIRST[0])
    iso = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    iso_date = F.try_to_date(s, "yyyy-MM-dd")
    day_first = F.when(slash, F.try_to_date(s, "d/M/yyyy")).when(iso, iso_date)
    month_first = F.when(slash, F.try_to_date(s, "M/d/yyyy")).when(iso, iso_date)

    def fits(d):
        return d.isNotNull() & (load.isNull() | (d.cast("timestamp_ntz") <= load))

    resolved = (
        F.when(missing, F.lit(None))
        .when(fits(day_first), day_first)
        .when(fits(month_first), month_first)
    )
    imputed = missing | ~(fits(day_first) | fits(month_first))
    return df.withColumns(
        {
            "order_date": F.when(imputed, F.to_date(load)).otherwise(resolved).cast("date"),
            "is_order_date_imputed": imputed,
        }
    )


def prepared(raw: DataFrame) -> DataFrame:
    """Read rows with imputation, standardisation and date resolution applied
    (order_date as 'yyyy-MM-dd' text): the input of deduplication."""
    df = resolve_order_dates(standardize_codes(impute_contacts(read_raw(raw))))
    return df.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd"))


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """Drop exact copies (all columns but src_line, after standardisation),
    keeping the first. The prepared rows are stored, which frees them from the join on
    the customer, so copies are combined where they are read and only then shuffled."""
    return dedup_exact(stored(prepared(raw), "prepared"), "src_line")


# --- amounts -----------------------------------------------------------------


def reconcile_amounts(df: DataFrame) -> DataFrame:
    """Coerce the measures, flag quantities outside 1..20, recompute the
    amount as ``quantity * unit_price * (1 - discount_rate)`` in cents and
    flag differences above one baht; every amount is replaced."""
    nums = {c: parse_decimal(c) for c in MEASURES}
    df = df.withColumns(nums)
    expected = round_cents(F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount_rate")))
    diff = F.abs(F.col("transaction_amount") - F.col("expected_amount"))
    return (
        df.withColumns(
            {
                "is_quantity_valid": F.coalesce(F.col("quantity").between(1, 20), F.lit(False)),
                "expected_amount": expected,
            }
        )
        .withColumns({"amount_diff": diff})
        .withColumns(
            {
                "accuracy_flag": F.coalesce(F.col("amount_diff") > 1.0, F.lit(False)),
                "transaction_amount_original": F.col("transaction_amount"),
                "transaction_amount": F.col("expected_amount"),
            }
        )
    )


def is_promotion(c: str = "is_promotion"):
    """Only exactly 'Y' is a promotion; null is not."""
    return F.coalesce(F.col(c) == F.lit("Y"), F.lit(False))


def _fences(q1, q3):
    iqr = q3 - q1
    return {"iqr": iqr, "lower_bound": q1 - F.lit(1.5) * iqr, "upper_bound": q3 + F.lit(1.5) * iqr}


def iqr_bounds(reconciled: DataFrame) -> DataFrame:
    """Exact quartiles of non-promotion amounts and the 1.5 x IQR fences (one row)."""
    amounts = reconciled.where(~is_promotion()).select("transaction_amount")
    q = exact_quantiles(amounts, "transaction_amount", [0.25, 0.75], names=["q1", "q3"])
    return q.select("q1", "q3", *[v.alias(k) for k, v in _fences(F.col("q1"), F.col("q3")).items()])


def iqr_bounds_approx(reconciled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fences from approximate quartiles (mergeable sketch), for very large inputs."""
    amounts = reconciled.where(~is_promotion()).select("transaction_amount")
    q = approx_quantiles(amounts, "transaction_amount", [0.25, 0.75], names=["q1", "q3"], accuracy=accuracy)
    return q.select("q1", "q3", *[v.alias(k) for k, v in _fences(F.col("q1"), F.col("q3")).items()])


def cap_outliers(reconciled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Flag non-promotion amounts outside the fences and clip them to
    [max(0, lower), upper]; the amount before capping is kept."""
    b = F.broadcast(bounds.select(F.col("lower_bound").alias("__lo"), F.col("upper_bound").alias("__hi")))
    amt = F.col("transaction_amount")
    eligible = ~is_promotion() & amt.isNotNull()
    capped = F.least(F.greatest(amt, F.greatest(F.lit(0.0), F.col("__lo"))), F.col("__hi"))
    return (
        reconciled.crossJoin(b)
        .withColumns(
            {
                "is_outlier": F.coalesce(eligible & ((amt < F.col("__lo")) | (amt > F.col("__hi"))), F.lit(False)),
                "transaction_amount_before_cap": amt,
                "transaction_amount": F.when(eligible, capped).otherwise(amt),
            }
        )
        .drop("__lo", "__hi")
    )


# --- timeliness --------------------------------------------------------------


def tag_late_loads(df: DataFrame, hours: float = 24.0) -> DataFrame:
    """Delay from the order date's midnight to the load time in fractional
    hours; late when strictly above ``hours`` (null counts as on time)."""
    order_dt = F.to_date(F.col("order_date")).cast("timestamp_ntz")
    return df.withColumns({"order_date_dt": order_dt, "load_timestamp_dt": load_time()}).withColumns(
        {"load_delay_hours": hours_between("order_date_dt", "load_timestamp_dt")}
    ).withColumns({"is_late": F.coalesce(F.col("load_delay_hours") > F.lit(hours), F.lit(False))})


# --- the whole chain ---------------------------------------------------------


def reconciled_transactions(raw: DataFrame) -> DataFrame:
    return reconcile_amounts(dedup_transactions(raw))


def clean_transactions(raw: DataFrame, reconciled: DataFrame | None = None) -> DataFrame:
    """The cleaned table: the sixteen read columns (cleaned) and the nineteen
    audit columns, one row per deduplicated transaction."""
    reconciled = reconciled if reconciled is not None else reconciled_transactions(raw)
    capped = cap_outliers(reconciled, iqr_bounds(reconciled))
    out = tag_late_loads(capped)
    return out.select(*raw.columns, *AUDIT_COLUMNS)


# --- reports -----------------------------------------------------------------


def status_counts(deduped: DataFrame) -> DataFrame:
    return (
        deduped.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc("order_status"))
    )


def timeliness_summary(late: DataFrame) -> DataFrame:
    """On-time and late counts with their share of all rows (two decimals)."""
    counts = late.groupBy("is_late").agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("__total"))
    return counts.crossJoin(total).select(
        F.when(F.col("is_late"), F.lit(LATE)).otherwise(F.lit(ON_TIME)).alias("status"),
        F.col("row_count").cast("long").alias("row_count"),
        round_cents(F.lit(100.0) * F.col("row_count") / F.col("__total")).alias("pct"),
    )


def email_name_counts(deduped: DataFrame) -> DataFrame:
    """Emails (other than 'Unknown') carried by two or more customer names."""
    rows = deduped.where(F.col("customer_email") != F.lit(UNKNOWN))
    return multi_valued_keys(rows, "customer_email", "customer_name", "name_count")


def identity_conflicts(deduped: DataFrame) -> DataFrame:
    """Distinct (customer_id, name, email) identities of conflicting emails."""
    rows = deduped.where(F.col("customer_email") != F.lit(UNKNOWN))
    identities = rows.select("customer_id", "customer_name", "customer_email").distinct()
    conflicting = email_name_counts(deduped).select("customer_email")
    return identities.join(conflicting, "customer_email", "left_semi").select(*identities.columns)


def customer_contacts(read: DataFrame) -> DataFrame:
    """Each customer's last known name, email and province ('Unknown' where
    none is known), with the number of names that share the email when they
    are several, else 0."""
    last = {
        c: F.coalesce(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("src_line"))), F.lit(UNKNOWN)).alias(c)
        for c in ("customer_name", "customer_email", "province")
    }
    contacts = read.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*last.values())
    shared = email_name_counts(impute_contacts(read))
    return contacts.join(shared, "customer_email", "left").select(
        "customer_id", *last, F.coalesce("name_count", F.lit(0)).cast("long").alias("conflicting_names")
    )


def identity_clusters(read: DataFrame) -> DataFrame:
    """Customer ids linked transitively through shared non-null emails."""
    edges = read.select("customer_id", "customer_email")
    return connected_components(edges, "customer_id", "customer_email")


def box_stats(capped: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of amounts per promotion value,
    before and after capping."""
    stacked = capped.where(F.col("is_promotion").isNotNull()).select(
        "is_promotion",
        F.explode(
            F.array(
                F.struct(F.lit("before").alias("phase"), F.col("transaction_amount_before_cap").alias("v")),
                F.struct(F.lit("after").alias("phase"), F.col("transaction_amount").alias("v")),
            )
        ).alias("s"),
    ).select("is_promotion", "s.phase", "s.v").where(F.col("v").isNotNull())
    groups = ["is_promotion", "phase"]
    q = exact_quantiles(stacked, "v", [0.25, 0.5, 0.75], groups=groups, names=["q1", "median", "q3"])
    fences = q.select(*groups, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"), (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    low, high = F.col("v") < F.col("__lo"), F.col("v") > F.col("__hi")
    spread = (
        stacked.join(fences, groups)
        .groupBy(*groups)
        .agg(
            F.min(F.when(~low, F.col("v"))).alias("whisker_low"),
            F.max(F.when(~high, F.col("v"))).alias("whisker_high"),
            F.count_if(low | high).cast("long").alias("outliers"),
        )
    )
    return q.join(spread, groups).select(
        *groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def _status_text(before, after):
    return (
        F.when((before == 0) & (after == 0), F.lit("OK: none found"))
        .when(after < before, F.lit("Improved"))
        .when(after == before, F.lit("Unchanged"))
        .otherwise(F.lit("Flagged: values changed by cleaning"))
    )


def quality_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Eight before/after metrics over the read rows and the cleaned table."""
    read = read_raw(raw)
    s = strip(F.col("order_date"))
    day_first = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy")).when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )
    late_before = F.coalesce(hours_between(day_first.cast("timestamp_ntz"), load_time()) > 24, F.lit(False))
    # The delay before cleaning comes from order_date as typed, so before it is resolved.
    before_flags = resolve_order_dates(reconcile_amounts(read).withColumn("__late", late_before))
    before = before_flags.agg(
        F.count(F.lit(1)).alias("Total Rows"),
        F.count_if(F.col("customer_email").isNull()).alias("Missing Customer Email"),
        F.count_if(F.col("is_order_date_imputed")).alias("Invalid Order Dates"),
        F.count_if(F.col("accuracy_flag")).alias("Mismatched Transaction Amounts"),
        F.lit(0).alias("Outliers Capped (Non-Promo)"),
        F.count_if(F.col("__late")).alias("Late Data Loads (>24h)"),
        F.count_if(~F.coalesce(F.col("order_status").isin(list(CANONICAL_STATUSES)), F.lit(False))).alias(
            "Invalid Order Statuses"
        ),
    )
    after = clean.agg(
        F.count(F.lit(1)).alias("Total Rows"),
        F.count_if(F.col("customer_email").isNull()).alias("Missing Customer Email"),
        F.count_if(F.col("order_date").isNull()).alias("Invalid Order Dates"),
        F.count_if(
            F.coalesce(F.abs(F.col("transaction_amount_before_cap") - F.col("expected_amount")) > 1, F.lit(False))
        ).alias("Mismatched Transaction Amounts"),
        F.count_if(~F.col("transaction_amount").eqNullSafe(F.col("transaction_amount_before_cap"))).alias(
            "Outliers Capped (Non-Promo)"
        ),
        F.count_if(F.col("is_late")).alias("Late Data Loads (>24h)"),
        F.count_if(
            ~F.coalesce(F.col("order_status").isin([*CANONICAL_STATUSES, UNKNOWN]), F.lit(False))
        ).alias("Invalid Order Statuses"),
    )
    metrics = [
        "Total Rows",
        "Missing Customer Email",
        "Exact Duplicate Rows",
        "Invalid Order Dates",
        "Mismatched Transaction Amounts",
        "Outliers Capped (Non-Promo)",
        "Late Data Loads (>24h)",
        "Invalid Order Statuses",
    ]
    dup_b = duplicate_counts(read).select(F.col("duplicate_rows").alias("Exact Duplicate Rows"))
    dup_a = duplicate_counts(clean).select(F.col("duplicate_rows").alias("Exact Duplicate Rows"))
    b = before.crossJoin(dup_b).select(*[F.col(f"`{m}`").cast("long").alias(m) for m in metrics])
    a = after.crossJoin(dup_a).select(*[F.col(f"`{m}`").cast("long").alias(m) for m in metrics])
    order = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    b_rows = b.unpivot([], [f"`{m}`" for m in metrics], "metric", "before_cleaning")
    a_rows = a.unpivot([], [f"`{m}`" for m in metrics], "metric", "after_cleaning")
    return (
        b_rows.join(a_rows, "metric")
        .select(
            "metric",
            "before_cleaning",
            "after_cleaning",
            _status_text(F.col("before_cleaning"), F.col("after_cleaning")).alias("data_quality_status"),
            order[F.col("metric")].alias("__pos"),
        )
        .orderBy("__pos")
        .drop("__pos")
    )


def run_quality_job(raw: DataFrame, out_dir: str, report=print) -> DataFrame:
    """The whole job: profile the raw rows, clean, then export the clean
    table and the report as headed CSV with a byte-order mark under
    ``out_dir`` (``clean/`` and ``report/``). Returns the clean table."""
    from qualstar.operators.profile import profile_missing, profile_schema

    read = read_raw(raw)
    report("raw profile:")
    for r in profile_schema(read).join(profile_missing(read), "column_name").orderBy("position").collect():
        report(f"  {r['column_name']}: {r['data_type']}, non-null {r['non_null_count']}/{r['row_count']}, missing {r['missing_pct']}%")
    reconciled = reconciled_transactions(raw).checkpoint(eager=True)
    clean = clean_transactions(raw, reconciled).checkpoint(eager=True)
    export_csv(clean, f"{out_dir.rstrip('/')}/clean", bom=True)
    export_csv(quality_report(raw, clean), f"{out_dir.rstrip('/')}/report", bom=True)
    return clean


# --- reference SQL (DuckDB) used by the tests ---------------------------------

RAW_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "customer_email",
    "province",
    "gender",
    "payment_method",
    "order_date",
    "load_timestamp",
    "quantity",
    "unit_price",
    "discount_rate",
    "transaction_amount",
    "order_status",
    "is_promotion",
)


def _sql_text(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_key(col: str) -> str:
    return rf"lower(regexp_replace({col}, '^\s+|\s+$', '', 'g'))"


def _read_raw_sql() -> str:
    from qualstar.functions.text import MISSING_TOKENS

    tokens = _sql_text(MISSING_TOKENS)
    cols = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" for c in RAW_TEXT_COLUMNS)
    return f"SELECT src_line, {cols} FROM ecommerce_raw"


def _standardize_sql() -> str:
    from qualstar.functions.vocab import GENDER_SYNONYMS, PAYMENT_RULES, STATUS_SYNONYMS

    def exact(col, table):
        arms = " ".join(f"WHEN {_sql_key(col)} IN ({_sql_text(v)}) THEN '{k}'" for k, v in table.items())
        return f"CASE {arms} ELSE 'Unknown' END"

    pay_arms = " ".join(
        "WHEN " + " OR ".join(f"contains({_sql_key('payment_method')}, '{k}')" for k in kws) + f" THEN '{code}'"
        for code, kws in PAYMENT_RULES
    )
    status = exact("order_status", STATUS_SYNONYMS)
    return (
        f"WITH r AS ({_read_raw_sql()}) SELECT src_line, {exact('gender', GENDER_SYNONYMS)} AS gender, "
        f"coalesce(CASE {pay_arms} ELSE 'Unknown' END, 'Unknown') AS payment_method, "
        f"{status} AS order_status, ({status}) <> 'Unknown' AS is_order_status_valid FROM r"
    )


READ_RAW_SQL = _read_raw_sql()
DUPLICATE_COUNTS_SQL = (
    f"WITH r AS ({READ_RAW_SQL}) SELECT count(*) AS total_rows, count(*) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(RAW_TEXT_COLUMNS)} FROM r)) AS duplicate_rows FROM r"
)
STANDARDIZE_CODES_SQL = _standardize_sql()
