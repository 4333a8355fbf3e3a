"""Money-flow expressions: signing by transaction type, ratios, calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to ratio denominators instead of guarding zero.
EPSILON = 1e-9

# Words that, found anywhere in the lower-cased type text, mark money coming in.
INFLOW_WORDS = ("received", "deposit", "credit", "inflow", "income")
# Words that mark money going out; inflow words win when a text holds both.
OUTFLOW_WORDS = ("sent", "withdrawal", "debit", "payment", "outflow", "paid")

MICROS_PER_DAY = 86_400_000_000


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    return F.regexp_like(text, F.lit("|".join(words)))


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """|amount| for inflow texts, -|amount| for outflow texts, else the raw amount.

    Matching is by substring on the trimmed lower-case text ("unpaid" holds
    "paid"); a NULL type matches nothing and keeps the raw sign.
    """
    text = F.lower(F.trim(transaction_type))
    return (F.when(_any_word(text, INFLOW_WORDS), F.abs(amount))
            .when(_any_word(text, OUTFLOW_WORDS), -F.abs(amount))
            .otherwise(amount))


def eps_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / (denominator + F.lit(EPSILON))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as DATE."""
    return F.trunc(F.to_date(ts), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end (floored), as BIGINT."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL instead of failing on a zero denominator."""
    return F.try_divide(numerator, denominator)
