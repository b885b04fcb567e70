"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualstar.functions.text import strip

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """The stripped text as a double when it is a plain decimal number, else null.

    The shape is checked first because a bare cast also accepts ``inf``,
    ``NaN`` and ``1d``. Stripping costs more than that check, so only texts
    that fail it are stripped.
    """
    c = _col(c)
    s = strip(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.cast("double")).when(s.rlike(DECIMAL_SHAPE), s.cast("double"))


def round_cents(c: Column | str) -> Column:
    """Round to cents: nearest integer of value x 100, ties to even, over 100."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def parse_money(c: Column | str) -> Column:
    """Read a money text: drop the baht sign and thousands separators, strip,
    then read a plain decimal number. Any other text raises an error, failing the job;
    null stays null."""
    text = strip(F.translate(_col(c), "\u0e3f,", ""))
    value = F.when(text.rlike(DECIMAL_SHAPE), text.cast("double"))
    failed = F.raise_error(F.concat(F.lit("unreadable amount: "), _col(c))).cast("double")
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(value, failed))


def sum_cents(c: Column | str) -> Column:
    """Sum money exactly in cents so the total does not depend on the order
    in which partial sums are combined; returned as a double."""
    return F.sum(_col(c).cast("decimal(18,2)")).cast("double")
