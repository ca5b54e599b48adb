"""Exact money amounts.

Prices arrive as doubles. Sums of doubles drift, so revenue is computed on
two-decimal amounts and summed as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,2)"
AMOUNT = "decimal(18,2)"


def amount(price: Column | str) -> Column:
    """A price as an exact two-decimal amount."""
    c = F.col(price) if isinstance(price, str) else price
    return c.cast(PRICE)


def line_value(qty: Column | str, price: Column | str) -> Column:
    """qty times the two-decimal price; null when either is null."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return (q.cast("decimal(18,0)") * amount(price)).cast(AMOUNT)


def total(values: Column) -> Column:
    """Sum of line values as decimal(18,2), 0.00 when there are none."""
    return F.coalesce(F.sum(values), F.lit(0).cast(AMOUNT)).cast(AMOUNT)
