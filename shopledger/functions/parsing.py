"""Parsing raw feed text into typed values, with the shop's acceptance rules.

Every function returns a Column and stays inside Spark's generated code; a
value that does not parse becomes NULL instead of failing the job, so rules
can report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schemas import AMOUNT_TYPE, MAX_AMOUNT, MAX_TEXT_LENGTH

# A calendar date as year-month-day: four-digit year (not 0000), month and
# day of one or two digits, nothing before or after.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A decimal number: optional sign, digits with optional point and fraction
# (or a point and fraction), optional exponent.
AMOUNT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A customer id: digits only.
ID_TEXT = r"^[0-9]+\z"
# Wide enough to hold any amount text before the range check.
_WIDE_MONEY = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    # F.trim removes only the space character U+0020 on both ends.
    return F.trim(c)


def date_from_text(c: str | Column) -> Column:
    """The date a text names, or NULL if it is not a valid year-month-day.

    Valid: ``yyyy-M-d`` with a real calendar day and a year of at least 1,
    with no surrounding spaces and no time part.  ``2026-1-5`` passes;
    ``2026-02-30``, ``2026``, ``25.01.2026`` and ``0000-01-01`` do not.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def is_amount_text(c: str | Column) -> Column:
    """Whether a text is a decimal number once surrounding spaces are removed."""
    return _trim_spaces(_col(c)).rlike(AMOUNT_TEXT)


def _rounded_text_amount(c: Column) -> Column:
    # try_cast to a decimal rounds half away from zero; a value too large
    # even for decimal(38,2) becomes NULL.
    return F.when(is_amount_text(c), _trim_spaces(c).try_cast(_WIDE_MONEY))


def _in_amount_range(d: Column, allow_negative: bool) -> Column:
    low = F.abs(d) if allow_negative else d
    return (low >= F.lit(0)) & (low <= F.lit(MAX_AMOUNT).cast(_WIDE_MONEY))


def amount_from_text(c: str | Column, allow_negative: bool = False) -> Column:
    """Raw amount text as DECIMAL(10,2), rounded half away from zero to cents.

    NULL when the text is not a number, or when the rounded value lies
    outside 0.00..99999999.99 (outside -99999999.99..99999999.99 when
    ``allow_negative``).
    """
    d = _rounded_text_amount(_col(c))
    return F.when(_in_amount_range(d, allow_negative), d.cast(AMOUNT_TYPE))


def text_amount_below_zero(c: str | Column) -> Column:
    """A number text whose value, rounded to cents, is below 0.00."""
    c = _col(c)
    d = _rounded_text_amount(c)
    # A number too large for decimal(38,2) is still negative if it has a sign.
    huge_negative = is_amount_text(c) & d.isNull() & _trim_spaces(c).startswith("-")
    return F.coalesce(d < F.lit(0), huge_negative, F.lit(False))


def amount_from_double(c: str | Column) -> Column:
    """An amount given as a double, as DECIMAL(10,2).

    The double is read through its shortest decimal text, so 2.675 rounds
    half away from zero to 2.68.  NULL for NULL, NaN, infinities, values
    below zero before rounding, and values above 99999999.99 after rounding.
    """
    c = _col(c)
    d = c.try_cast(_WIDE_MONEY)
    ok = c.isNotNull() & ~F.isnan(c) & (c >= F.lit(0.0)) & (d <= F.lit(MAX_AMOUNT).cast(_WIDE_MONEY))
    return F.when(ok, d.cast(AMOUNT_TYPE))


def double_not_finite(c: str | Column) -> Column:
    """NaN or an infinite double."""
    c = _col(c)
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def double_amount_rule(c: str | Column) -> Column:
    """A finite double amount that is below zero, or above the maximum once rounded."""
    c = _col(c)
    finite = c.isNotNull() & ~double_not_finite(c)
    d = c.try_cast(_WIDE_MONEY)
    too_large = d.isNull() | (d > F.lit(MAX_AMOUNT).cast(_WIDE_MONEY))
    return finite & ((c < F.lit(0.0)) | too_large)


def is_customer_id_text(c: str | Column) -> Column:
    """Whether a customer id text is digits only once surrounding spaces are removed."""
    return _trim_spaces(_col(c)).rlike(ID_TEXT)


def customer_id_from_text(c: str | Column) -> Column:
    """Customer id text as BIGINT, or NULL if it is not digits only."""
    c = _col(c)
    return F.when(is_customer_id_text(c), _trim_spaces(c).try_cast("bigint"))


def _rtrim_spaces(c: Column) -> Column:
    return F.rtrim(c)


def fits_length(c: str | Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when a text has at most ``limit`` code points after removing trailing spaces.

    NULL text fits.
    """
    c = _col(c)
    return c.isNull() | (F.char_length(_rtrim_spaces(c)) <= F.lit(limit))


def length_outcome(c: str | Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """'reject', 'cut' or NULL for a text longer than ``limit`` code points."""
    c = _col(c)
    too_long = F.char_length(c) > F.lit(limit)
    return (F.when(c.isNotNull() & too_long,
                   F.when(F.char_length(_rtrim_spaces(c)) > F.lit(limit), F.lit("reject"))
                   .otherwise(F.lit("cut"))))


def stored_text(c: str | Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Text as stored: longer only by trailing spaces is cut to ``limit`` code points."""
    c = _col(c)
    return F.when(F.char_length(c) > F.lit(limit), F.substring(c, 1, limit)).otherwise(c)
