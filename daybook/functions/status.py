"""The order life cycle: CREATED, then PAID, then SHIPPED; CANCELLED and SHIPPED are final."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Life-cycle statuses exactly as the order feed spells them.
CREATED = "CREATED"
PAID = "PAID"
SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"
KNOWN_STATUSES = (CREATED, PAID, SHIPPED, CANCELLED)
FINAL_STATUSES = (SHIPPED, CANCELLED)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def next_status(status: Column | str) -> Column:
    """The next step of the life cycle; unknown, misspelled or null statuses restart at CREATED."""
    s = _col(status)
    return (
        F.when(s == CREATED, F.lit(PAID))
        .when(s == PAID, F.lit(SHIPPED))
        .when(s == SHIPPED, F.lit(SHIPPED))
        .when(s == CANCELLED, F.lit(CANCELLED))
        .otherwise(F.lit(CREATED))
    )


def is_open(status: Column | str) -> Column:
    """True unless the status is exactly SHIPPED or CANCELLED, or null."""
    s = _col(status)
    return F.coalesce(~s.isin(*FINAL_STATUSES), F.lit(False))


def lifecycle_rank(status: Column | str) -> Column:
    """Position in the forward path: CREATED 0, PAID 1, SHIPPED 2; null for other text."""
    s = _col(status)
    return F.when(s == CREATED, 0).when(s == PAID, 1).when(s == SHIPPED, 2)
