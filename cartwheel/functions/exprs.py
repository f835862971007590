"""Column rules shared by the models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report slice the dashboard opens with: order year and order status.
DEFAULT_YEAR = 2024
DEFAULT_STATUS = "closed"


def is_delete_event(op: Column, deleted: Column) -> Column:
    """True for a delete event: ``__op = 'd'`` or ``__deleted`` true; never NULL."""
    return F.coalesce(op == F.lit("d"), F.lit(False)) | F.coalesce(deleted, F.lit(False))


def is_active(op: Column, deleted: Column) -> Column:
    """Soft-delete flag of a current-state row: false for deletes, else true."""
    return ~is_delete_event(op, deleted)


def order_year(created_at: Column) -> Column:
    """Calendar year of the session's creation time, as bigint (NULL stays NULL)."""
    return F.year(created_at).cast("bigint")


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Gross value of a cart line; NULL when either factor is NULL."""
    return quantity.cast("double") * unit_price


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division giving NULL for a zero or NULL divisor."""
    return F.try_divide(numerator, denominator)


def average_to_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents, half away from zero, in one step.

    The total is a sum of doubles, so it carries summation noise in its last
    bits (1921.47 may arrive as 1921.4699999999998); it is read to millionths.
    From there on whole numbers decide, so a quotient just below half a cent is
    never rounded up first.  NULL when either side is NULL or the count is 0.
    """
    millionths = (F.abs(total).cast("decimal(24,6)") * F.lit(1_000_000)).cast("decimal(30,0)")
    half = (count.cast("decimal(19,0)") * F.lit(10_000)).cast("decimal(24,0)")
    twice = (millionths * 2 + half).cast("decimal(32,0)")
    step = F.when(half > 0, half * 2).cast("decimal(25,0)")
    cents = (twice - twice % step).cast("double") / step.cast("double")
    return F.signum(total) * F.round(cents) / F.lit(100.0)


def zero_fill(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def in_slice(year_col: Column, status_col: Column, year: int, status: str) -> Column:
    """Report slice: one order year and one status, the status compared ignoring case."""
    return (year_col == F.lit(year)) & (F.lower(status_col) == F.lower(F.lit(status)))
