"""Column expressions shared by every job: time parsing, draws, money, status and ids."""

from daybook.functions.money import amount, line_value, total
from daybook.functions.status import is_open, lifecycle_rank, next_status
from daybook.functions.times import is_calendar_date, parse_instant, utc_date, utc_hour_start

__all__ = [
    "amount",
    "is_calendar_date",
    "is_open",
    "lifecycle_rank",
    "line_value",
    "next_status",
    "parse_instant",
    "total",
    "utc_date",
    "utc_hour_start",
]
