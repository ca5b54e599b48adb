"""Lineage columns stamped on rows as they move through the zones, and simple row filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_text


def _instant(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def stamp_ingest(
    df: DataFrame,
    day: str,
    run_id: str,
    source: str,
    now: dt.datetime | Column | None = None,
    *,
    as_text: bool = True,
) -> DataFrame:
    """Add ``ingest_date``, ``run_id``, ``ingested_at`` and ``source_system``.

    ``now`` is passed in so both feeds of one run share one instant.
    """
    at = _instant(now)
    if as_text:
        at = utc_text(at)
    return df.withColumns(
        {
            "ingest_date": F.lit(day),
            "run_id": F.lit(run_id),
            "ingested_at": at,
            "source_system": F.lit(source),
        }
    )


def stamp_load(df: DataFrame, process_date: str | Column, now: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``process_date`` and ``_loaded_at``, the day and instant of the load."""
    pd_col = process_date if isinstance(process_date, Column) else F.lit(process_date)
    return df.withColumns({"process_date": pd_col, "_loaded_at": _instant(now)})


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; names that are not present are ignored."""
    return df.drop(*columns)


def for_day(df: DataFrame, day: str, column: str = "ingest_date") -> DataFrame:
    """Rows of one day; other and null days are left out."""
    return df.where(F.col(column) == F.lit(day))


def for_days(df: DataFrame, start: str, end: str, column: str = "ingest_date") -> DataFrame:
    """Rows of an inclusive range of days."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))
