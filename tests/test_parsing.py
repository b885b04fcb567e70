"""Parsing that must not depend on the session, and texts that must not pass as numbers."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from qualstar.functions.numbers import parse_money
from qualstar.functions.text import strip, strip_padded
from qualstar.operators.groups import connected_components
from qualstar.plans.quality import clean_transactions, load_time, quality_report


def test_load_time_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-03-08 02:30:00",)], "load_timestamp string")
        assert rows.select(load_time().cast("string").alias("t")).first().t == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["1d", "NaN", "inf", "0x1p3"])
def test_prices_are_plain_numbers(spark, text):
    with pytest.raises(Exception, match="unreadable amount"):
        spark.createDataFrame([(text,)], "p string").select(parse_money("p")).collect()


def test_padded_columns_are_stripped_like_others(spark):
    texts = [None, "", " ", "a", "a b", " a", "a\t", "a\n", "\u00a0a", "a\u3000", "\x1fa b", "a\nb", "\u0e01\u0e02", " \u0e01", "a\x00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip("t"), strip_padded("t")).collect()
    assert all(r[0] == r[1] for r in rows) and rows[5][1] == rows[8][1] == "a"


def test_long_chain_is_one_cluster(spark):
    """Customers in a chain whose smallest id sits at the far end."""
    ids = [*range(1, 300), 0]
    rows = [(f"C{c:03}", f"mail{k + d}") for k, c in enumerate(ids) for d in (0, 1)]
    got = connected_components(spark.createDataFrame(rows, "customer string, mail string"), "customer", "mail").collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("C000", 300)} and len(got) == 300


def test_late_loads_before_cleaning_read_the_date_as_typed(spark):
    """25 May can only be month-first here, so before cleaning it has no day-first reading."""
    raw = spark.read.parquet(data_dir("sf0.001") + "/ecommerce_raw.parquet").limit(1)
    typed = {"order_date": "05/25/2026", "load_timestamp": "2026-05-27 10:00:00"}
    raw = raw.withColumns({k: F.lit(v) for k, v in typed.items()}).checkpoint()
    rows = {r.metric: r for r in quality_report(raw, clean_transactions(raw)).collect()}
    late = rows["Late Data Loads (>24h)"]
    assert (late.before_cleaning, late.after_cleaning) == (0, 1)
