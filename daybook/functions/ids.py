"""Identifier formats of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected id layouts, as regular expressions over the whole value.
ORDER_ID_PATTERN = r"^O(\d{8})-[0-9a-f]{10}\z"
ORDER_ITEM_ID_PATTERN = r"^OI-[0-9a-f]{12}\z"
CUSTOMER_ID_PATTERN = r"^C\d{10}\z"
PRODUCT_ID_PATTERN = r"^P\d{6}\z"


def matches_order_id(c: Column) -> Column:
    """'O', a real yyyymmdd date, '-', 10 lower-case hex digits."""
    day = F.regexp_extract(c, ORDER_ID_PATTERN, 1)
    return c.rlike(ORDER_ID_PATTERN) & F.try_to_timestamp(day, F.lit("yyyyMMdd")).isNotNull()


def matches(c: Column, pattern: str) -> Column:
    return c.rlike(pattern)
