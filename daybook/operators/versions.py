"""Keeping the latest version of each key, and finding keys that repeat.

A feed delivers full row images of a record several times: exact copies,
re-deliveries on later days and newer versions. :func:`latest_per_key`
keeps one row per key: the greatest by the given order, nulls lowest, and
then by every remaining column, so the winner does not depend on how rows are
split across tasks. The plan is ``row_number() = 1`` over a window, which
Spark turns into a top-1 limit applied before and after the shuffle
(``WindowGroupLimit``), so even a key holding a large share of rows sends at
most one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.split import split_by_keys


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranking_order(df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str]) -> list[Column]:
    """Descending sort keys, nulls lowest: the given order, then every other column."""
    order = [_c(c).desc_nulls_last() for c in order_by]
    used = set(keys)
    order += [F.col(c).desc_nulls_last() for c in df.columns if c not in used]
    return order


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (descending, nulls lowest).

    Null keys form one group. Remaining ties are broken by the other columns
    in their order, so identical inputs always give identical outputs.
    """
    window = Window.partitionBy(*keys).orderBy(*ranking_order(df, order_by, keys))
    return df.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def latest_of_few(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The rows of :func:`latest_per_key`, for stored tables in which few keys repeat.

    Codes of the keys tell which ones repeat. Only rows that may have such a key are
    shuffled and ranked; all others stay as they are, in their order. ``df`` is read three times.
    """
    code = F.xxhash64(*keys)
    repeated = df.groupBy(code.alias("_code")).agg(F.count("*").alias("_n")).where("_n > 1").select("_code")
    several, single = split_by_keys(df, code, repeated)
    return single.union(latest_per_key(several, keys, order_by))


def repeated_keys(df: DataFrame, keys: Sequence[str], *, min_count: int = 2) -> DataFrame:
    """Keys occurring in at least ``min_count`` rows, with ``count``.

    A grouped count with a HAVING filter; the partial aggregate before the
    shuffle collapses a hot key to one row per task.
    """
    return df.groupBy(*keys).count().where(F.col("count") >= min_count)


def rows_with_repeated_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows; null keys never match.

    A left semi join to the repeated keys: the right side is unique, so rows
    keep their multiplicity, and adaptive execution picks broadcast or
    sort-merge at run time and splits a skewed key's partition.
    """
    repeated = repeated_keys(df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)), keys)
    return df.join(repeated.select(*keys), list(keys), "left_semi").select(*df.columns)


def duck_latest(source_sql: str, keys: Sequence[str], order_by: Sequence[str], tiebreak: Sequence[str]) -> str:
    """DuckDB SQL keeping the row :func:`latest_per_key` keeps, for oracle queries.

    ``order_by`` and ``tiebreak`` are SQL expressions ranked descending with
    nulls lowest, in the order given; ``tiebreak`` must list the source's
    other columns in the order :func:`latest_per_key` would use them.
    """
    order = ", ".join(f"{c} DESC NULLS LAST" for c in list(order_by) + list(tiebreak))
    part = ", ".join(keys)
    return (
        f"SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY {order}) AS _rank FROM ({source_sql})) WHERE _rank = 1"
    )
