"""Scalar column expressions used across the loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only status text that marks a refund; other spellings are not refunds.
REFUND_STATUS = "refunded"
# Status written for order files that arrive without a status column.
DEFAULT_STATUS = "shipped"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date(ts: str | Column = "date_time") -> Column:
    """Calendar date of a zone-less timestamp (the time of day is dropped)."""
    return F.to_date(col(ts))


def date_id(d: str | Column) -> Column:
    """Integer key ``yyyyMMdd`` of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_id(i: str | Column) -> Column:
    """Inverse of :func:`date_id`."""
    i = col(i)
    return F.make_date((i / 10000).cast("int"), ((i / 100).cast("int") % 100), i % 100)


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(col(d), "week")


def week_end(d: str | Column) -> Column:
    """Sunday of the ISO week holding the date."""
    return F.date_add(week_start(d), 6)


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number (week 1 holds the first Thursday of the year)."""
    return F.weekofyear(col(d))


def weekday_number(d: str | Column) -> Column:
    """Weekday numbered from Monday = 0 to Sunday = 6."""
    return F.weekday(col(d))


def is_refund(status: str | Column = "status") -> Column:
    """True only for the exact status text ``refunded``; NULL status is not a refund."""
    return F.coalesce(col(status) == F.lit(REFUND_STATUS), F.lit(False))


def signed_amount(status: str | Column = "status", amount: str | Column = "payment_amount") -> Column:
    """Refunds carry a negative amount; the quantity keeps its sign."""
    a = col(amount)
    return F.when(is_refund(status), -a).otherwise(a)


def line_revenue(amount: str | Column = "payment_amount", quantity: str | Column = "quantity") -> Column:
    """Amount times quantity, treating the amount as a unit price: decimal(31,2)."""
    return col(amount) * col(quantity)


def format_ddmmyyyy(d: str | Column) -> Column:
    return F.date_format(col(d), "dd.MM.yyyy")


def period_name(first_day: str | Column, last_day: str | Column) -> Column:
    """Label of a week such as ``08.01.2024 - 14.01.2024``; a NULL part reads as empty."""
    return F.concat_ws("", format_ddmmyyyy(first_day), F.lit(" - "), format_ddmmyyyy(last_day))


def round_half_away(x: str | Column) -> Column:
    """Round a decimal to a whole number, halves away from zero (10.50 -> 11, -6.50 -> -7)."""
    return F.round(col(x), 0).cast("long")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
