"""Date and time parsing over declared formats, plus calendar attributes.

Free-form date guessing is replaced by explicit (shape, pattern) lists: the
regular expression checks the text's shape, Spark's strict parser checks the
calendar (so 2026-02-30 gives null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualstar.functions.text import strip

ISO_DATE = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")
SLASH_DAY_FIRST = (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy")
SLASH_MONTH_FIRST = (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")
DASH_DAY_FIRST = (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy")
ENGLISH_MONTH = (r"^[A-Za-z]{3} \d{2}, \d{4}$", "MMM dd, yyyy")
SLASH_DAY_FIRST_MINUTES = (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "dd/MM/yyyy HH:mm")
ISO_SECONDS = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss")
ISO_T_SECONDS = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss")

# Store log sale dates, day-first (a trailing time of day is dropped).
STORE_DATE_FORMATS = (SLASH_DAY_FIRST, DASH_DAY_FIRST, SLASH_DAY_FIRST_MINUTES, ISO_DATE)
# Order timestamps of the incremental batches.
ORDER_TS_FORMATS = (ISO_SECONDS, ISO_T_SECONDS, ISO_DATE)
# Load timestamps of the transaction export.
LOAD_TS_FORMATS = (ISO_SECONDS, ISO_DATE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_time(fmt: str) -> bool:
    return "H" in fmt


def parse_timestamp(c: Column | str, formats: Sequence[tuple[str, str]]) -> Column:
    """First format whose shape matches and which names a real instant, as
    TIMESTAMP_NTZ (midnight for date-only formats); null otherwise."""
    c = _col(c)
    parts = []
    for shape, fmt in formats:
        if _has_time(fmt) and fmt.startswith("yyyy-MM-dd"):
            parsed = c.try_cast("timestamp_ntz")  # never passes through the session's time zone
        elif _has_time(fmt):
            parsed = F.call_function("try_to_timestamp", c, F.lit(fmt)).cast("timestamp_ntz")
        else:
            parsed = F.call_function("try_to_date", c, F.lit(fmt)).cast("timestamp_ntz")
        parts.append(F.when(c.rlike(shape), parsed))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def parse_date(c: Column | str, formats: Sequence[tuple[str, str]]) -> Column:
    """Like :func:`parse_timestamp` but returns a DATE (time of day dropped)."""
    c = _col(c)
    parts = []
    for shape, fmt in formats:
        if _has_time(fmt):
            parsed = F.to_date(F.call_function("try_to_timestamp", c, F.lit(fmt)))
        else:
            parsed = F.call_function("try_to_date", c, F.lit(fmt))
        parts.append(F.when(c.rlike(shape), parsed))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def parse_date_or_fail(c: Column | str, formats: Sequence[tuple[str, str]], what: str = "date") -> Column:
    """Parse with ``formats``; a null input stays null, any other unreadable
    text raises an error, failing the job."""
    c = _col(c)
    parsed = parse_date(c, formats)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)).cast("date"))
    )


def shop_order_date(c: Column | str) -> Column:
    """Web-shop order dates: ISO, English month, or a slash date read
    month-first, day-first only when month-first is impossible. Other text
    fails the job."""
    return parse_date_or_fail(strip(_col(c)), (ISO_DATE, ENGLISH_MONTH, SLASH_MONTH_FIRST, SLASH_DAY_FIRST), "order_date")


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` as an INT."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: ISO text, year, quarter, month, day and
    full English month and weekday names."""
    d = _col(d)
    return {
        "full_date": F.date_format(d, "yyyy-MM-dd"),
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
    }


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (30 minutes is 0.5)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)
