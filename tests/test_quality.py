"""Data-quality job: each stage against reference SQL, plus edge cases on
small rows built here."""


import pytest

from conftest import data_dir
from helpers import duck, rows_of, sql_rows
from qualstar.jobs import quality
from qualstar.operators.constraints import ConstraintError
from qualstar.plans import quality as q
from qualstar.plans import quality_sql as qs
from qualstar.plans import quality_star
from qualstar.plans.quality_star import FACT_TRANSACTIONS_SQL
from qualstar.sources.tables import read_table

CASES = [
    ("load_star", quality.load_star, FACT_TRANSACTIONS_SQL),
    ("impute_contacts", quality.impute_contacts, qs.IMPUTE_CONTACTS_SQL),
    ("resolve_order_dates", quality.resolve_order_dates, qs.RESOLVE_ORDER_DATES_SQL),
    ("dedup_exact", quality.dedup_exact, qs.DEDUP_EXACT_SQL),
    ("reconcile_amounts", quality.reconcile_amounts, qs.RECONCILE_AMOUNTS_SQL),
    ("iqr_bounds", quality.iqr_bounds, qs.IQR_BOUNDS_SQL),
    ("outliers", quality.outliers, qs.OUTLIERS_SQL),
    ("late_loads", quality.late_loads, qs.LATE_LOADS_SQL),
    ("timeliness_summary", quality.timeliness_summary, qs.TIMELINESS_SUMMARY_SQL),
    ("status_counts", quality.status_counts, qs.STATUS_COUNTS_SQL),
    ("email_name_counts", quality.email_name_counts, qs.EMAIL_NAME_COUNTS_SQL),
    ("identity_conflicts", quality.identity_conflicts, qs.IDENTITY_CONFLICTS_SQL),
    ("customer_contacts", quality.customer_contacts, qs.CUSTOMER_CONTACTS_SQL),
    ("code_spellings", quality.code_spellings, qs.CODE_SPELLINGS_SQL),
    ("box_stats", quality.box_stats, qs.BOX_STATS_SQL),
    ("profile_missing", quality.profile_missing, qs.PROFILE_MISSING_SQL),
    ("profile_distinct", quality.profile_distinct, qs.PROFILE_DISTINCT_SQL),
    ("profile_numeric", quality.profile_numeric, qs.PROFILE_NUMERIC_SQL),
    ("clean_transactions", quality.clean_transactions, qs.CLEAN_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert rows_of(job(spark, d)) == sql_rows(duck(d), sql)


def test_standardize_and_resolve_edge_cases(spark):
    rows = [
        (1, "T1", "C1", "n", None, None, " Male ", "bank account", "03/04/2026", "2026-05-01 00:00:00", "1", "100", "0", "100", "done", "Y"),
        (2, "T2", "C1", "n", "a@x", "BKK", "ผู้หญิง", "bank", "03/04/2026", "2026-03-10 00:00:00", "2", "100", "0.1", "200", "CANCEL", None),
        (3, "T3", "C1", "n", None, None, "x", "พร้อมเพย์", "03/04/2026", "2026-02-01 00:00:00", "99", "abc", "0", "1", "shipped", "N"),
        (4, "T4", "C2", "m", None, None, None, None, "NaN", None, "0", "1", "0", None, None, "y"),
    ]
    cols = (
        "src_line bigint, transaction_id string, customer_id string, customer_name string, customer_email string, "
        "province string, gender string, payment_method string, order_date string, load_timestamp string, "
        "quantity string, unit_price string, discount_rate string, transaction_amount string, order_status string, "
        "is_promotion string"
    )
    raw = spark.createDataFrame(rows, cols)
    out = {r["src_line"]: r for r in q.prepared(raw).collect()}
    assert [out[i]["gender"] for i in (1, 2, 3, 4)] == ["M", "F", "Unknown", "Unknown"]
    assert [out[i]["payment_method"] for i in (1, 2, 3, 4)] == ["Credit Card", "Bank Transfer", "PromptPay", "Unknown"]
    assert [out[i]["order_status"] for i in (1, 2, 3, 4)] == ["Completed", "Cancelled", "Unknown", "Unknown"]
    assert [out[i]["order_date"] for i in (1, 2, 3)] == ["2026-04-03", "2026-03-04", "2026-02-01"]
    assert [out[i]["is_order_date_imputed"] for i in (1, 2, 3, 4)] == [False, False, True, True]
    assert out[4]["order_date"] is None  # imputed without a load time
    # History: C1's last known email is on a later row; C2 has none.
    assert out[1]["customer_email"] == "a@x" and out[1]["email_impute_flag"] == "Mapped_From_History"
    assert out[4]["customer_email"] == "Unknown" and out[4]["email_impute_flag"] == "Unknown_Placeholder"
    rec = {r["src_line"]: r for r in q.reconcile_amounts(q.prepared(raw)).collect()}
    assert rec[2]["expected_amount"] == 180.0 and rec[2]["accuracy_flag"] is True
    assert rec[3]["expected_amount"] is None and rec[3]["accuracy_flag"] is False
    assert rec[3]["is_quantity_valid"] is False and rec[1]["is_quantity_valid"] is True


def test_late_load_boundaries(spark):
    df = spark.createDataFrame(
        [(1, "2026-01-01", "2026-01-02 00:00:00"), (2, "2026-01-01", "2026-01-02 00:30:00"), (3, "2026-01-01", None)],
        "src_line bigint, order_date string, load_timestamp string",
    )
    got = {r["src_line"]: (r["load_delay_hours"], r["is_late"]) for r in q.tag_late_loads(df).collect()}
    assert got == {1: (24.0, False), 2: (24.5, True), 3: (None, False)}


def test_promotions_are_never_capped(spark):
    d = data_dir("sf0.01")
    capped = quality.outliers(spark, d)
    raw = spark.read.parquet(f"{d}/ecommerce_raw.parquet").select("src_line", "is_promotion")
    promo = capped.join(raw, "src_line").where("is_promotion = 'Y'")
    assert promo.where("transaction_amount <> transaction_amount_before_cap or is_outlier").count() == 0


def test_clean_export_has_byte_order_mark(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/ecommerce_raw.parquet")
    q.run_quality_job(raw, scratch, report=lambda s: None)
    import glob

    for folder in ("clean", "report"):
        parts = sorted(glob.glob(f"{scratch}/{folder}/part-*.csv"))
        assert parts
        with open(parts[0], "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_identity_clusters_are_transitive(spark):
    rows = [(1, "A", "e1"), (2, "B", "e1"), (3, "B", "e2"), (4, "C", "e2"), (5, "D", None), (6, "E", "e3")]
    df = spark.createDataFrame(rows, "src_line bigint, customer_id string, customer_email string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in q.identity_clusters(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_approximations_within_allowed_error(spark):
    d = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in quality.profile_distinct(spark, d).collect()}
    approx = {r[0]: r[1] for r in quality.distinct_approx(spark, d).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n
    rec = q.reconciled_transactions(spark.read.parquet(f"{d}/ecommerce_raw.parquet"))
    amounts = sorted(r[0] for r in rec.where(~q.is_promotion()).where("transaction_amount is not null").select("transaction_amount").collect())
    b = quality.iqr_bounds_approx(spark, d).first()
    n = len(amounts)
    for p, v in ((0.25, b["q1"]), (0.75, b["q3"])):
        ranks = [i + 1 for i, x in enumerate(amounts) if x == v]
        assert any(abs(r - p * n) <= 0.01 * n for r in ranks)
    assert b["iqr"] == pytest.approx(b["q3"] - b["q1"])


def test_identity_clusters_long_chain(spark):
    # A chain of customers, each sharing one email with the next, made up for the test.
    n = 40
    rows = []
    for i in range(n):
        rows.append((2 * i, f"C{i:03d}", f"e{i}"))
        rows.append((2 * i + 1, f"C{i:03d}", f"e{i + 1}"))
    rows.append((999, "Z", "lonely"))
    df = spark.createDataFrame(rows, "src_line bigint, customer_id string, customer_email string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in q.identity_clusters(df).collect()}
    assert all(got[f"C{i:03d}"] == ("C000", n) for i in range(n))
    assert got["Z"] == ("Z", 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    d = data_dir(scale)
    got = {r[0]: (r[1], r[2]) for r in quality.identity_clusters(spark, d).collect()}
    rows = duck(d).execute(f"SELECT customer_id, customer_email FROM ({q.READ_RAW_SQL})").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, e in rows:
        parent.setdefault(("c", c), ("c", c))
        if e is not None:
            parent.setdefault(("e", e), ("e", e))
            a, b = find(("c", c)), find(("e", e))
            if a != b:
                parent[a] = b
    groups = {}
    for c, _ in rows:
        groups.setdefault(find(("c", c)), set()).add(c)
    want = {c: (min(m), len(m)) for m in groups.values() for c in m}
    assert got == want


def test_report_agrees_with_the_stage_queries(spark):
    d = data_dir("sf0.01")
    rep = {r["metric"]: (r["before_cleaning"], r["after_cleaning"]) for r in quality.quality_report(spark, d).collect()}
    assert len(rep) == 8
    dup = quality.duplicate_counts(spark, d).first()
    assert rep["Total Rows"][0] == dup["total_rows"]
    assert rep["Exact Duplicate Rows"] == (dup["duplicate_rows"], 0)
    assert rep["Total Rows"][1] == quality.dedup_exact(spark, d).count()
    missing = {r["column_name"]: r["missing_count"] for r in quality.profile_missing(spark, d).collect()}
    assert rep["Missing Customer Email"] == (missing["customer_email"], 0)
    assert rep["Invalid Order Dates"][0] == quality.resolve_order_dates(spark, d).where("is_order_date_imputed").count()
    late = {r["status"]: r["row_count"] for r in quality.timeliness_summary(spark, d).collect()}
    assert rep["Late Data Loads (>24h)"][1] == late.get("Late (> 24 hrs)", 0)
    capped = quality.outliers(spark, d).where("transaction_amount <> transaction_amount_before_cap").count()
    assert rep["Outliers Capped (Non-Promo)"] == (0, capped)
    assert rep["Mismatched Transaction Amounts"][1] == 0


def test_star_keeps_every_row_and_survives_a_failed_load(spark, scratch):
    d = data_dir("odd")
    raw = read_table(spark, d, "ecommerce_raw")
    clean = q.clean_transactions(raw).checkpoint()
    contacts = q.customer_contacts(q.read_raw(raw)).checkpoint()
    star = quality_star.load_star(spark, clean, contacts, scratch)
    assert star.fact.count() == clean.count()
    assert star.customers.where("customer_key = 0").count() == star.dates.where("date_key = 0").count() == 1
    before = rows_of(star.fact)
    # Transactions of customers without contacts break a key, so this load must leave the first one in place.
    with pytest.raises(ConstraintError):
        quality_star.load_star(spark, clean, contacts.limit(0), scratch)
    assert rows_of(quality_star.current_star(quality_star.star_warehouse(spark, scratch)).fact) == before


def test_quantile_rounds_do_not_shuffle_values_on_their_groups(spark):
    plan = quality.box_stats(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
