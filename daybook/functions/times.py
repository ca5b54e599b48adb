"""Reading feed time text as instants.

Feeds deliver times as text in several spellings of one instant
(``2026-01-16T09:15:00.000Z``, ``2026-01-16 09:15:00``,
``2026-01-16T04:15:00.000-05:00``). Every job reads them through
:func:`parse_instant`, so different spellings compare equal and bad text
becomes null instead of failing the job.

Accepted text: ``yyyy-MM-dd``, then ``T`` or one space, then ``HH:mm:ss``,
an optional fraction of one to six digits and an optional zone ``Z`` or
``+HH:mm`` / ``-HH:mm``. No zone means UTC. Surrounding white space,
other layouts and impossible dates or times (February 30, hour 24) give
null. The result never depends on the session time zone, because the zone
is always written into the text before it is parsed.

Everything here is a built-in Column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout: date, 'T' or one space, clock time with an optional
# fraction, then an optional zone (offsets within the ISO range of 18 hours).
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]"
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)

# The same, but ISO-8601 only: the date and time are joined by ``T``.
ISO_INSTANT_PATTERN = INSTANT_PATTERN.replace("[T ]", "T")

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str, *, iso_only: bool = False) -> Column:
    """Timestamp of a time text, or null when the text is not an accepted spelling.

    One regular-expression check validates the layout; a missing zone is
    written as ``Z`` and Spark's string-to-timestamp conversion (which
    rejects impossible dates such as February 30) reads the rest.
    """
    text = _col(text)
    pattern = ISO_INSTANT_PATTERN if iso_only else INSTANT_PATTERN
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), with_zone.try_cast("timestamp"))


def is_calendar_date(text: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    text = _col(text)
    return F.coalesce(
        text.rlike(DATE_PATTERN) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull(),
        F.lit(False),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(
        F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def shift_day_text(day: str, days: int) -> str:
    """A ``yyyy-MM-dd`` day moved by a number of days (driver-side parameter arithmetic)."""
    import datetime as _dt

    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def days_between(start: str, end: str) -> list[str]:
    """Every day from start to end, inclusive, as ``yyyy-MM-dd`` text."""
    import datetime as _dt

    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def duck_instant(column: str, *, iso_only: bool = False) -> str:
    """DuckDB SQL text computing the same instant as :func:`parse_instant`, for oracle queries."""
    sep = "T" if iso_only else "[T ]"
    pattern = (
        r"^(\d{4}-\d{2}-\d{2})" + sep + r"((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
        r"(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
    )
    p = pattern.replace("'", "''")
    zone = f"regexp_extract({column}, '{p}', 3)"
    local = (
        f"try_cast(regexp_extract({column}, '{p}', 1) || ' ' || "
        f"regexp_extract({column}, '{p}', 2) AS TIMESTAMP)"
    )
    offset_minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match(coalesce({column}, ''), '{p}') "
        f"THEN {local} - to_minutes(CAST({offset_minutes} AS BIGINT)) END)"
    )


def utc_text(at: Column) -> Column:
    """An instant as ISO text in UTC with milliseconds, whatever the session's time zone."""
    micros = F.unix_micros(at)
    clock = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.expr("interval '0.000001' second") * micros
    millis = F.lpad(F.pmod(F.floor(micros / 1000), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(F.date_format(clock.cast("date"), "yyyy-MM-dd"), F.lit("T"), F.substring(clock.cast("string"), 12, 8), F.lit("."), millis, F.lit("Z"))
