"""Repair of known writing variants in raw orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A day written D.M.YYYY.
DOTTED_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
#: An amount with a comma before the cents; points may part groups of three digits.
COMMA_AMOUNT = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"


def point_amount(amount: Column) -> Column:
    """'1.234,56' as '1234.56'; other texts stay."""
    return F.when(amount.rlike(COMMA_AMOUNT), F.translate(amount, ",.", ".")).otherwise(amount)


def year_first_date(day: Column) -> Column:
    """'5.1.2026' as '2026-01-05'; other texts stay."""
    def part(number: int) -> Column:
        return F.lpad(F.regexp_extract(day, DOTTED_DATE, number), 2, "0")

    return F.when(day.rlike(DOTTED_DATE), F.concat_ws("-", F.regexp_extract(day, DOTTED_DATE, 3), part(2), part(1))).otherwise(day)


def repaired_orders(order_batch: DataFrame) -> DataFrame:
    """Raw orders without surrounding spaces, with lower-case labels, plain amounts and dates that start with the year."""
    trimmed = {c: F.trim(F.col(c)) for c in ("customer_id", "amount", "status", "order_date")}
    return order_batch.withColumns({
        "customer_id": trimmed["customer_id"], "amount": point_amount(trimmed["amount"]),
        "status": F.lower(trimmed["status"]), "order_date": year_first_date(trimmed["order_date"])})
