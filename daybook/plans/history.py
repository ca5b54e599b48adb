"""Bronze and silver jobs: load a landing day, build daily history, backfill, audit.

The unit of work is one landing day (``ingest_date``). Every write replaces
whole days and leaves the others alone, so any day can be re-run, and a
backfill over a range gives the same history as the daily jobs run one by
one.

Daily history keeps, per key and per landing day, the latest version among
that day's rows: greatest version time, then arrival instant, both read as
instants (so ``...-05:00`` and ``...Z`` spellings compare correctly), nulls
lowest, and then the rest of the row so the choice never depends on task
layout. Other days are not consulted: an order seen on three days has three
history rows, which the version audit then lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.times import days_between, duck_instant, parse_instant
from daybook.operators.guards import assert_not_empty, require_columns
from daybook.operators.lineage import drop_columns, for_day, for_days, stamp_load
from daybook.operators.versions import duck_latest, latest_of_few, latest_per_key, rows_with_repeated_key
from daybook.session import fresh_folder
from daybook.sources.landing import landed_fields, read_landing_checked, write_landing
from daybook.sources.partitions import replace_partitions, write_partitioned
from daybook.sources.schemas import DROPPED_FOR_HISTORY, ITEM_COLUMNS, ORDER_COLUMNS, REQUIRED_COLUMNS
from daybook.sources.tables import read_table

ORDER_KEYS = ("order_id",)
ORDER_VERSION_ORDER = ("updated_ts", "ingested_at")
ITEM_KEYS = ("order_item_id",)
ITEM_VERSION_ORDER = ("ingested_at",)


# ------------------------------------------------------------------ bronze


def ingest_bronze(
    batch: DataFrame,
    bronze_path: str,
    day: str,
    *,
    dataset: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> None:
    """Load one validated landing day into a bronze table, replacing only that day.

    Rows are kept as delivered, duplicates included. Fails before writing,
    naming the dataset and day, when a required column is missing (checked on
    the batch's own columns, first) or when no row has ``ingest_date = day``.
    A batch whose columns or types differ from the table is refused.
    """
    require_columns(batch, required, dataset=dataset, day=day)
    rows = for_day(batch, day)
    assert_not_empty(rows, day, dataset=dataset)
    replace_partitions(rows.select(*batch.columns), bronze_path, [day], days_with_rows=[day], rebalance=True)


def ingest_bronze_days(batch: DataFrame, bronze_path: str, days: Sequence[str], *, dataset: str) -> None:
    """Load several landing days of a batch into bronze in one write, replacing only those days."""
    require_columns(batch, REQUIRED_COLUMNS, dataset=dataset)
    rows = batch.where(F.col("ingest_date").isin(*days))
    replace_partitions(rows.select(*batch.columns), bronze_path, days)


def load_landing_day(
    spark: SparkSession,
    process_date: str,
    dataset: str,
    landing_root: str,
    bronze_path: str,
    *,
    required: Sequence[str] = REQUIRED_COLUMNS,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Entry point of the bronze load: read a landing day's JSON files and load them.

    With no schema the files' schema is inferred, as an unknown feed needs;
    known feeds pass their declared schema and skip the inference pass. Either
    way a required column must occur in the files themselves. Malformed lines are not loaded; they are returned for reporting.
    """
    batch, rejects = read_landing_checked(spark, landing_root, dataset, process_date, schema)
    if schema is not None:
        found = landed_fields(spark, landing_root, dataset, process_date, required)
        require_columns(batch.select(*found), required, dataset=dataset, day=process_date)
    ingest_bronze(batch, bronze_path, process_date, dataset=dataset, required=required)
    return rejects


# ------------------------------------------------------------------ silver


def history_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    drop: Sequence[str] = DROPPED_FOR_HISTORY,
    per_day: bool = True,
) -> DataFrame:
    """Latest row per key (and per landing day), delivered text kept, lineage columns dropped."""
    group = list(keys) + (["ingest_date"] if per_day else [])
    return latest_per_key(drop_columns(rows, drop), group, [parse_instant(c) for c in order_by])


def replace_history(bronze: DataFrame, history_path: str, days: Sequence[str], keys: Sequence[str], order_by: Sequence[str]) -> None:
    """Rebuild the history of ``days`` from rows of a stored bronze table.

    The rows of :func:`history_rows`; as few keys repeat within a day, most rows go to their day's files without a shuffle.
    """
    if not days:
        return
    rows = drop_columns(bronze.where(F.col("ingest_date").isin(*days)), DROPPED_FOR_HISTORY)
    built = latest_of_few(rows, [*keys, "ingest_date"], [parse_instant(c) for c in order_by])
    with_rows = [r[0] for r in rows.select("ingest_date").distinct().collect()]
    replace_partitions(stamp_load(built, F.col("ingest_date")), history_path, days, days_with_rows=with_rows)


def history_schema(bronze_schema: T.StructType, drop: Sequence[str] = DROPPED_FOR_HISTORY) -> T.StructType:
    """Columns of a history table: bronze minus dropped ones, plus load lineage."""
    kept = [f for f in bronze_schema.fields if f.name not in set(drop)]
    return T.StructType(
        kept
        + [
            T.StructField("process_date", T.StringType()),
            T.StructField("_loaded_at", T.TimestampType()),
        ]
    )


def build_history(
    bronze: DataFrame,
    history_path: str,
    process_date: str,
    *,
    keys: Sequence[str] = ORDER_KEYS,
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
    drop: Sequence[str] = DROPPED_FOR_HISTORY,
    loaded_at: dt.datetime | Column | None = None,
) -> None:
    """Build one day of history from bronze rows and replace that day of the history table.

    Entry point of the silver job: the process date, key columns, version
    order columns, dropped columns and the table path are all arguments, so
    the same job serves orders (``order_id`` by ``updated_ts`` then
    ``ingested_at``) and items (``order_item_id`` by ``ingested_at``).
    """
    day_rows = for_day(bronze, process_date)
    built = stamp_load(history_rows(day_rows, keys, order_by, drop=drop), process_date, loaded_at)
    # A day with bronze rows has history rows; checking the input stops at its first row.
    with_rows = [] if day_rows.isEmpty() else [process_date]
    replace_partitions(built, history_path, [process_date], days_with_rows=with_rows, rebalance=True)


def backfill_history(
    bronze: DataFrame,
    history_path: str,
    start: str,
    end: str,
    *,
    keys: Sequence[str] = ORDER_KEYS,
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
    drop: Sequence[str] = DROPPED_FOR_HISTORY,
    loaded_at: dt.datetime | Column | None = None,
) -> None:
    """Rebuild history for the inclusive range ``start``..``end`` in one pass.

    One shuffle ranks every key of every day in the range at once; only the
    days in range are replaced, with the daily job's schema and partitioning,
    and in-range days without rows end up empty.
    """
    rows = for_days(bronze, start, end)
    built = stamp_load(history_rows(rows, keys, order_by, drop=drop), F.col("ingest_date"), loaded_at)
    # Days with input rows are the days with history rows: one scan of the day column finds them.
    with_rows = [r[0] for r in rows.select("ingest_date").distinct().collect()]
    replace_partitions(built, history_path, days_between(start, end), days_with_rows=with_rows, rebalance=True)


def land_and_build(
    feed: DataFrame, process_date: str, landing_root: str, bronze_path: str, history_path: str, *, dataset: str = "orders"
) -> None:
    """Take one day of a feed the whole way: JSON files, bronze from the files, order history from bronze.

    Each step replaces only that day. A day without rows fails at the bronze
    load, with bronze and history as they were.
    """
    spark = feed.sparkSession
    write_landing(for_day(feed, process_date), landing_root, dataset, process_date)
    load_landing_day(spark, process_date, dataset, landing_root, bronze_path, schema=feed.schema)
    build_history(read_table(spark, bronze_path, feed.schema, day=process_date), history_path, process_date)


def run_days(
    run_day,
    start: str,
    end: str,
) -> list[str]:
    """Run a daily job for each day from start to end in order; stop at the first failing day.

    Returns the days done. The failure of a day propagates after the days
    before it are complete, as a scheduler would leave them.
    """
    done = []
    for day in days_between(start, end):
        run_day(day)
        done.append(day)
    return done


def run_daily_range(
    landing: DataFrame,
    bronze_path: str,
    history_path: str,
    start: str,
    end: str,
    *,
    dataset: str = "orders",
) -> list[str]:
    """For each day from start to end in order: bronze load of the day, then its history build.

    The feed is read once, to set the rows of each day apart; each day's steps read only that day's rows. A day without rows fails its
    bronze load and the run stops there, with the earlier days done; running
    the range again gives the same tables.
    """
    spark = landing.sparkSession
    schema = landing.schema
    require_columns(landing, REQUIRED_COLUMNS, dataset=dataset, day=start)
    by_day = fresh_folder(spark, "landing-days")
    write_partitioned(landing.where(F.col("ingest_date").isin(*days_between(start, end))), by_day, ["ingest_date"])

    def one_day(day: str) -> None:
        ingest_bronze(read_table(spark, by_day, schema, day=day), bronze_path, day, dataset=dataset)
        bronze = read_table(spark, bronze_path, schema, day=day)
        build_history(bronze, history_path, day)

    return run_days(one_day, start, end)


# ------------------------------------------------------------------- audit


def audit_versions(history: DataFrame, keys: Sequence[str] = ORDER_KEYS) -> DataFrame:
    """History rows of keys that have several history rows, newest first.

    After the daily build these are orders seen on several landing days,
    which is expected, not a fault; the audit is for review. Sorted by key
    descending, then arrival instant descending, then landing day
    descending, which makes the order total.
    """
    rows = rows_with_repeated_key(history, keys).drop("run_id")
    return rows.orderBy(
        *[F.col(k).desc() for k in keys],
        parse_instant("ingested_at").desc_nulls_last(),
        F.col("ingest_date").desc(),
    )


def audit_preview(audit: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` audit rows in audit order, with their position and the audit's row count.

    The top rows come from a bounded top-n (no full sort is gathered), and the
    count is a scalar subquery computed once.
    """
    total = audit.select(F.count("*")).scalar()
    head = audit.limit(n)
    # At most ``n`` rows reach this window.
    position = Window.orderBy(
        F.col("order_id").desc(),
        parse_instant("ingested_at").desc_nulls_last(),
        F.col("ingest_date").desc(),
    )
    ordered = head.withColumn("_pos", F.row_number().over(position))
    return ordered.select(
        F.col("_pos").cast("int").alias("rank"),
        "order_id",
        "ingest_date",
        "status",
        "updated_ts",
        "ingested_at",
        total.cast("bigint").alias("audit_rows"),
    )


# ------------------------------------------------------------ oracle SQL
# DuckDB statements over the feed tables registered as views. History rows
# also carry ``_loaded_at``, the load instant, which no statement can know;
# the history statements state every other column.

BRONZE_ORDERS_SQL = "SELECT * FROM raw_orders WHERE ingest_date = (SELECT max(ingest_date) FROM raw_orders)"
BRONZE_ITEMS_SQL = (
    "SELECT * FROM raw_order_items WHERE ingest_date = (SELECT max(ingest_date) FROM raw_order_items)"
)


def history_sql(table: str, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str], where: str = "TRUE") -> str:
    """DuckDB SQL of the history rows (without ``_loaded_at``) of ``table`` rows matching ``where``."""
    group = list(keys) + ["ingest_date"]
    tiebreak = [c for c in columns if c not in group and c not in DROPPED_FOR_HISTORY]
    order = [duck_instant(c) for c in order_by]
    latest = duck_latest(f"SELECT * FROM {table} WHERE {where}", group, order, tiebreak)
    kept = [c for c in columns if c not in DROPPED_FOR_HISTORY]
    return f"SELECT {', '.join(kept)}, ingest_date AS process_date FROM ({latest})"


ORDER_HISTORY_ALL_DAYS_SQL = history_sql("raw_orders", ORDER_KEYS, ORDER_VERSION_ORDER, ORDER_COLUMNS)
ORDER_HISTORY_LATEST_DAY_SQL = history_sql(
    "raw_orders", ORDER_KEYS, ORDER_VERSION_ORDER, ORDER_COLUMNS, "ingest_date = (SELECT max(ingest_date) FROM raw_orders)"
)
ITEM_HISTORY_ALL_DAYS_SQL = history_sql("raw_order_items", ITEM_KEYS, ITEM_VERSION_ORDER, ITEM_COLUMNS)
ITEM_HISTORY_LATEST_DAY_SQL = history_sql(
    "raw_order_items",
    ITEM_KEYS,
    ITEM_VERSION_ORDER,
    ITEM_COLUMNS,
    "ingest_date = (SELECT max(ingest_date) FROM raw_order_items)",
)

_AUDIT_ROWS = (
    "SELECT * FROM (" + ORDER_HISTORY_ALL_DAYS_SQL + ") h WHERE order_id IN ("
    "SELECT order_id FROM (" + ORDER_HISTORY_ALL_DAYS_SQL + ") WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) >= 2)"
)

VERSION_AUDIT_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY order_id DESC, " + duck_instant("ingested_at") + " DESC NULLS LAST, "
    "ingest_date DESC) AS INTEGER) AS rank, order_id, ingest_date, status, updated_ts, ingested_at, "
    "(SELECT count(*) FROM (" + _AUDIT_ROWS + ")) AS audit_rows FROM (" + _AUDIT_ROWS + ") "
    "ORDER BY order_id DESC, " + duck_instant("ingested_at") + " DESC NULLS LAST, ingest_date DESC LIMIT 100"
)
