"""Text cleaning expressions.

Every helper takes and returns a ``Column`` built from Spark's own
functions, so cleaning stays inside the JVM and fuses into whole-stage
code generation wherever Spark allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four ASCII information separators (U+001C to U+001F).
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_NOT_PADDED = r"(?s)^[!-~](.*[!-~])?\z"
_RUNS = rf"(?U){_WS}+"

# Spellings that a spreadsheet export or a CSV reader treats as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>")

# Texts that the store log uses for "no value" (compared case-sensitively after stripping).
STORE_SENTINELS = ("", "nan", "NaN", "None", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and NBSP too)."""
    return F.regexp_replace(_col(c), _STRIP, "")


def strip_padded(c: Column | str) -> Column:
    """:func:`strip` for plain columns that seldom need it. Finding a printable ASCII character at
    both ends costs less than stripping."""
    c = _col(c)
    return F.when(c.rlike(_NOT_PADDED), c).otherwise(strip(c))


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    return strip(F.regexp_replace(_col(c), _RUNS, " "))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower the rest.

    Unlike ``initcap`` a run restarts after any non-letter, so ``USB-C`` gives
    ``Usb-C`` and ``1TB`` gives ``1Tb``; spacing is left as it is.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def sentence_case(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def null_if_in(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the value equals one of ``tokens`` exactly (untrimmed, case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def clean_label(c: Column | str, sentinels: Iterable[str] = STORE_SENTINELS, default: str | None = "Unknown") -> Column:
    """Store-log label cleaning: sentinel or null gives ``default``; otherwise
    collapse white space, strip and title-case."""
    c = _col(c)
    is_sentinel = c.isNull() | strip(c).isin(list(sentinels))
    return F.when(is_sentinel, F.lit(default)).otherwise(title_case(collapse_spaces(c)))
