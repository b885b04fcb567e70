"""Vocabularies that map free-text spellings onto fixed codes.

All lookups strip and lower-case the value first; a null or unmatched value
gives ``Unknown``. Rule tables are plain data so callers can pass their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualstar.functions.text import strip

UNKNOWN = "Unknown"

# Gender: exact spellings (English and Thai) for each code.
GENDER_SYNONYMS: dict[str, tuple[str, ...]] = {
    "M": ("m", "male", "man", "ชาย", "ผู้ชาย"),
    "F": ("f", "female", "woman", "หญิง", "ผู้หญิง"),
}

# Payment method: rules tried in this order; the first with a keyword found
# anywhere in the text wins (so "bank account" contains "cc" -> Credit Card).
PAYMENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Credit Card", ("credit", "cc", "บัตรเครดิต")),
    ("PromptPay", ("prompt", "พร้อมเพย์")),
    ("Cash on Delivery", ("cod", "delivery", "ปลายทาง", "เก็บเงิน")),
    ("Bank Transfer", ("transfer", "bank", "โอน")),
)

# Order status: exact spellings for each status.
STATUS_SYNONYMS: dict[str, tuple[str, ...]] = {
    "Completed": ("completed", "done"),
    "Processing": ("processing",),
    "Cancelled": ("cancelled", "cancel"),
    "Returned": ("returned",),
}


def normalized_key(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip(c))


def map_synonyms(c: Column | str, synonyms: Mapping[str, Sequence[str]], default: str = UNKNOWN) -> Column:
    """Exact lookup of the stripped, lower-cased value in a synonym table."""
    pairs = []
    for code, spellings in synonyms.items():
        for s in spellings:
            pairs += [F.lit(s), F.lit(code)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, normalized_key(c)), F.lit(default))


def classify_keywords(c: Column | str, rules: Sequence[tuple[str, Sequence[str]]], default: str = UNKNOWN) -> Column:
    """First rule with a keyword contained in the stripped, lower-cased value."""
    key = normalized_key(c)
    expr = None
    for code, keywords in rules:
        hit = None
        for k in keywords:
            cond = key.contains(k)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(code)) if expr is None else expr.when(hit, F.lit(code))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def standardize_gender(c: Column | str) -> Column:
    return map_synonyms(c, GENDER_SYNONYMS)


def standardize_payment(c: Column | str) -> Column:
    return classify_keywords(c, PAYMENT_RULES)


def standardize_status(c: Column | str) -> Column:
    return map_synonyms(c, STATUS_SYNONYMS)
