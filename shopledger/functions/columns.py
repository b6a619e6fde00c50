"""Name, city and money expressions used by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.schemas import MONEY_TYPE, UNKNOWN_CITY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_name(first: str | Column = "first_name", middle: str | Column = "middle_name",
                last: str | Column = "last_name") -> Column:
    """Full name as the revenue reports print it.

    First name, a space, the middle name and a space when the middle name is
    not NULL, then the last name.  An empty middle name therefore leaves two
    spaces; text is never trimmed.
    """
    middle_part = F.coalesce(F.concat(_col(middle), F.lit(" ")), F.lit(""))
    return F.concat(_col(first), F.lit(" "), middle_part, _col(last))


def display_name(first: str | Column = "first_name", middle: str | Column = "middle_name",
                 last: str | Column = "last_name") -> Column:
    """Name parts joined by single spaces, leaving out NULL and empty parts."""
    parts = [F.nullif(_col(p), F.lit("")) for p in (first, middle, last)]
    return F.concat_ws(" ", *parts)


def city_label(city: str | Column = "city", unknown: str = UNKNOWN_CITY) -> Column:
    """The stored city, or the unknown-city label when it is NULL.

    The empty string stays its own label.
    """
    return F.coalesce(_col(city), F.lit(unknown))


def money(c: str | Column) -> Column:
    """A revenue total as DECIMAL(20,2), 0.00 when NULL."""
    return F.coalesce(_col(c).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
