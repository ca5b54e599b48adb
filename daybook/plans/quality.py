"""Data-quality measures of the landed feeds.

Every measure is a grouped aggregate: rows are first counted per distinct
row, then per key, then per day, each step much smaller than the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import ids
from daybook.functions.times import duck_instant, parse_instant, utc_date
from daybook.operators.sampling import row_code
from daybook.operators.versions import duck_latest, latest_per_key
from daybook.sources.landing import LANDING_REJECT_QUARANTINE_SQL, parse_lines, rejected_lines
from daybook.sources.partitions import write_partitioned
from daybook.sources.schemas import ITEM_COLUMNS, ORDER_COLUMNS

ORDER_TIMES = ("order_ts", "updated_ts", "ingested_at")
ITEM_TIMES = ("ingested_at",)


def _unreadable(time_columns: Sequence[str]) -> Column:
    bad = F.lit(False)
    for c in time_columns:
        bad = bad | (F.col(c).isNotNull() & parse_instant(c).isNull())
    return bad


def day_profile(df: DataFrame, key: str, time_columns: Sequence[str]) -> DataFrame:
    """Per ``ingest_date``: row, key, duplicate and time-readability counts.

    Columns: ingest_date, rows, distinct_keys (null counts as one value),
    null_keys, repeated_keys (non-null keys with two or more rows),
    distinct_rows, duplicate_groups (distinct rows occurring twice or more),
    surplus_rows (rows minus distinct rows) and unreadable_times.

    Rows are told apart by hashes of their keys and of all their columns. These are
    shuffled once, before anything is grouped: as most rows differ, grouping them where
    they are read would hold nearly all in memory. Rows without a key are spread by their own hash.
    """
    none = F.col(key).isNull()
    whole, other = row_code(df)
    coded = df.select(
        "ingest_date", none.alias("_none"), F.when(none, other).otherwise(F.xxhash64(key)).alias("_key"), whole, _unreadable(time_columns).alias("_bad")
    ).repartition("ingest_date", "_key")
    per_row = coded.groupBy("ingest_date", "_key", "_none", "_a").agg(F.count("*").alias("_n"), F.count_if("_bad").alias("_bad"))
    per_key = per_row.groupBy("ingest_date", "_key", "_none").agg(
        F.sum("_n").alias("_k"),
        F.count("*").alias("_distinct"),
        F.count_if(F.col("_n") >= 2).alias("_groups"),
        F.sum("_bad").alias("_bad_rows"),
    )
    per_day = per_key.groupBy("ingest_date").agg(
        F.sum("_k").alias("rows"),
        (F.count_if(~F.col("_none")) + F.max(F.col("_none").cast("int"))).alias("distinct_keys"),
        F.sum(F.when(F.col("_none"), F.col("_k")).otherwise(F.lit(0))).alias("null_keys"),
        F.count_if(~F.col("_none") & (F.col("_k") >= 2)).alias("repeated_keys"),
        F.sum("_distinct").alias("distinct_rows"),
        F.sum("_groups").alias("duplicate_groups"),
        (F.sum("_k") - F.sum("_distinct")).alias("surplus_rows"),
        F.sum("_bad_rows").alias("unreadable_times"),
    )
    return per_day.select(
        "ingest_date",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in (
                "rows",
                "distinct_keys",
                "null_keys",
                "repeated_keys",
                "distinct_rows",
                "duplicate_groups",
                "surplus_rows",
                "unreadable_times",
            )
        ],
    )


def feed_profiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`day_profile` of both feeds, with a ``dataset`` column."""
    return (
        day_profile(orders, "order_id", ORDER_TIMES)
        .withColumn("dataset", F.lit("orders"))
        .unionByName(day_profile(items, "order_item_id", ITEM_TIMES).withColumn("dataset", F.lit("order_items")))
    )


def feed_counts_per_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, distinct keys and distinct rows per dataset and landing day."""
    return feed_profiles(orders, items).select("dataset", "ingest_date", "rows", "distinct_keys", "distinct_rows")


def exact_duplicate_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Repeating row groups and the surplus rows they add, per dataset and landing day."""
    return feed_profiles(orders, items).select("dataset", "ingest_date", "duplicate_groups", "surplus_rows")


FEED_CHECKS = ("rows", "null_keys", "repeated_keys", "duplicate_rows", "unreadable_times")


def dq_results(orders: DataFrame, items: DataFrame, lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """One row per dataset, landing day and check with its value.

    Feeds: rows, null_keys, repeated_keys, duplicate_rows, unreadable_times.
    Landing lines: lines and rejected_lines. A caller that has checked the lines
    already passes the ``rejected`` ones.
    """
    profiles = feed_profiles(orders, items).withColumnRenamed("surplus_rows", "duplicate_rows")
    stack = ", ".join(f"'{c}', {c}" for c in FEED_CHECKS)
    feeds = profiles.selectExpr(
        "dataset", "ingest_date", f"stack({len(FEED_CHECKS)}, {stack}) AS (check_name, value)"
    )
    if rejected is None:
        rejected = rejected_lines(parse_lines(lines))
    line_counts = lines.groupBy("ingest_date").agg(F.count("*").alias("lines"))
    reject_counts = rejected.groupBy("ingest_date").agg(F.count("*").alias("rejected_lines"))
    landing = (
        line_counts.join(reject_counts, "ingest_date", "left")
        .fillna({"rejected_lines": 0})
        .selectExpr(
            "'landing' AS dataset",
            "ingest_date",
            "stack(2, 'lines', lines, 'rejected_lines', rejected_lines) AS (check_name, value)",
        )
    )
    return feeds.unionByName(landing).select(
        "dataset", "ingest_date", "check_name", F.col("value").cast("bigint").alias("value")
    )


def write_dq_results(results: DataFrame, path: str) -> None:
    """Store quality results; re-running a day replaces that day's results and keeps the rest."""
    write_partitioned(results, path, ["dataset", "ingest_date"])


# ------------------------------------------------------------------ ids

ID_CHECKS = (
    ("raw_orders", "order_id"),
    ("raw_orders", "customer_id"),
    ("raw_order_items", "order_item_id"),
    ("raw_order_items", "order_id"),
    ("raw_order_items", "product_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
)


def id_matches(column: str, value: Column) -> Column:
    if column == "order_id":
        return ids.matches_order_id(value)
    pattern = {
        "order_item_id": ids.ORDER_ITEM_ID_PATTERN,
        "customer_id": ids.CUSTOMER_ID_PATTERN,
        "product_id": ids.PRODUCT_ID_PATTERN,
    }[column]
    return value.rlike(pattern)


def id_format_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Identifier values that break the id formats, per table and column, with row counts."""
    parts = []
    for table, column in ID_CHECKS:
        value = F.col(column)
        failing = tables[table].where(value.isNull() | ~F.coalesce(id_matches(column, value), F.lit(False)))
        parts.append(
            failing.groupBy(value.alias("value")).agg(F.count("*").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- hot keys


def top_values(df: DataFrame, column: str, label: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent values of a column (null is a value) and their share of rows."""
    total = df.select(F.count("*")).scalar()
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first()).limit(n)
    # At most n rows reach this window.
    rank = Window.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first())
    return top.select(
        F.lit(label).alias("column_name"),
        F.row_number().over(rank).cast("int").alias("rank"),
        "value",
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


def hot_keys_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Most frequent customer and product keys, to plan for skew in joins and groupings."""
    return top_values(orders, "customer_id", "customer_id").unionByName(
        top_values(items, "product_id", "product_id")
    )


# --------------------------------------------------------- arrival checks


def late_arrival_report(orders: DataFrame) -> DataFrame:
    """New orders per landing day by days between placement (UTC date) and arrival."""
    created = orders.where(
        (F.col("status") == "CREATED") & F.col("order_id").isNotNull()
    ).withColumn("_placed", parse_instant("order_ts")).where(F.col("_placed").isNotNull())
    lag = F.datediff(F.to_date("ingest_date"), utc_date("_placed")).cast("int")
    keyed = created.select("order_id", "ingest_date", lag.alias("lag_days"))
    return keyed.groupBy("ingest_date", "lag_days").agg(F.count_distinct("order_id").alias("orders"))


def _versions(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).withColumn(
        "_upd", parse_instant("updated_ts")
    ).where(F.col("_upd").isNotNull())


def redelivered_versions(orders: DataFrame) -> DataFrame:
    """Order versions (id, status, version time) delivered on two or more landing days."""
    grouped = _versions(orders).groupBy("order_id", "status", F.col("_upd").alias("updated_ts")).agg(
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
        F.count_distinct("ingest_date").alias("days"),
    )
    return grouped.where(F.col("days") >= 2)


def out_of_order_arrivals(orders: DataFrame) -> DataFrame:
    """Versions that landed after a newer version of the same order had landed on an earlier day.

    One window per order over its distinct versions, ordered by landing day
    number, with a frame of strictly earlier days.
    """
    distinct = _versions(orders).select(
        "order_id", "ingest_date", "status", F.col("_upd").alias("updated_ts")
    ).distinct()
    day_no = F.unix_date(F.to_date("ingest_date"))
    earlier = Window.partitionBy("order_id").orderBy(day_no).rangeBetween(Window.unboundedPreceding, -1)
    flagged = distinct.withColumn("newest_before", F.max("updated_ts").over(earlier))
    return flagged.where(F.col("updated_ts") < F.col("newest_before"))


# ------------------------------------------------------------ referential


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items whose (latest copy's) order never arrived in the order feed."""
    rows = items.withColumn("_ing", parse_instant("ingested_at"))
    latest = latest_per_key(rows, ["order_item_id"], ["_ing"]).select("order_item_id", "order_id", "product_id")
    stats = items.groupBy("order_item_id").agg(
        F.min("ingest_date").alias("first_ingest_date"), F.count("*").alias("copies")
    )
    known = orders.where(F.col("order_id").isNotNull()).select("order_id")
    orphans = latest.join(known, "order_id", "left_anti")
    return orphans.join(stats, "order_item_id").select(
        "order_item_id", "order_id", "product_id", "first_ingest_date", "copies"
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that arrived but have no item rows at all."""
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("ingest_date").alias("first_ingest_date"), F.count("*").alias("versions")
    )
    return per_order.join(items.select("order_id"), "order_id", "left_anti")


def run_log_reconciliation(runs: DataFrame, orders: DataFrame) -> DataFrame:
    """What the run log reported per run against the rows that landed from it."""
    landed = orders.groupBy("run_id").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct(
            F.when(
                (F.col("status") == "CREATED") & (F.col("source_system") == "checkout_api"), F.col("order_id")
            )
        ).alias("landed_new_orders"),
    )
    log = runs.select("run_id", "process_date", F.col("new_orders").alias("reported_new_orders"), F.lit(True).alias("in_log"))
    both = log.join(landed.withColumn("in_feed", F.lit(True)), "run_id", "full")
    in_log = F.coalesce("in_log", F.lit(False))
    in_feed = F.coalesce("in_feed", F.lit(False))
    return both.select(
        "run_id",
        "process_date",
        "reported_new_orders",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("landed_new_orders", F.lit(0)).cast("bigint").alias("landed_new_orders"),
        in_log.alias("in_log"),
        in_feed.alias("in_feed"),
        (in_log & in_feed & F.coalesce(F.col("reported_new_orders") == F.col("landed_new_orders"), F.lit(False))).alias(
            "matches"
        ),
    )


# ------------------------------------------------------------ oracle SQL


def _profile_sql(table: str, key: str, columns: Sequence[str], times: Sequence[str]) -> str:
    cols = ", ".join(columns)
    bad = " OR ".join(f"({c} IS NOT NULL AND {duck_instant(c)} IS NULL)" for c in times)
    return (
        f"WITH r AS (SELECT {cols}, count(*) AS _n FROM {table} GROUP BY ALL), "
        f"k AS (SELECT ingest_date, {key}, sum(_n) AS _k FROM r GROUP BY ALL), "
        "a AS (SELECT ingest_date, sum(_n) AS rows, count(*) AS distinct_rows, "
        "count(*) FILTER (WHERE _n >= 2) AS duplicate_groups, sum(_n) - count(*) AS surplus_rows, "
        f"coalesce(sum(_n) FILTER (WHERE {bad}), 0) AS unreadable_times FROM r GROUP BY ALL), "
        f"b AS (SELECT ingest_date, count(*) AS distinct_keys, coalesce(sum(_k) FILTER (WHERE {key} IS NULL), 0) "
        f"AS null_keys, count(*) FILTER (WHERE {key} IS NOT NULL AND _k >= 2) AS repeated_keys FROM k GROUP BY ALL) "
        "SELECT ingest_date, CAST(rows AS BIGINT) AS rows, CAST(distinct_keys AS BIGINT) AS distinct_keys, "
        "CAST(null_keys AS BIGINT) AS null_keys, CAST(repeated_keys AS BIGINT) AS repeated_keys, "
        "CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(duplicate_groups AS BIGINT) AS duplicate_groups, "
        "CAST(surplus_rows AS BIGINT) AS surplus_rows, CAST(unreadable_times AS BIGINT) AS unreadable_times "
        "FROM a JOIN b USING (ingest_date)"
    )


FEED_PROFILES_SQL = (
    "SELECT 'orders' AS dataset, * FROM ("
    + _profile_sql("raw_orders", "order_id", ORDER_COLUMNS, ORDER_TIMES)
    + ") UNION ALL SELECT 'order_items' AS dataset, * FROM ("
    + _profile_sql("raw_order_items", "order_item_id", ITEM_COLUMNS, ITEM_TIMES)
    + ")"
)

FEED_COUNTS_PER_DAY_SQL = (
    "SELECT dataset, ingest_date, rows, distinct_keys, distinct_rows FROM (" + FEED_PROFILES_SQL + ")"
)

EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT dataset, ingest_date, duplicate_groups, surplus_rows FROM (" + FEED_PROFILES_SQL + ")"
)

_ID_RULES = {
    "order_id": "regexp_full_match({c}, 'O[0-9]{{8}}-[0-9a-f]{{10}}') AND try_strptime(substr({c}, 2, 8), '%Y%m%d') IS NOT NULL",
    "order_item_id": "regexp_full_match({c}, 'OI-[0-9a-f]{{12}}')",
    "customer_id": "regexp_full_match({c}, 'C[0-9]{{10}}')",
    "product_id": "regexp_full_match({c}, 'P[0-9]{{6}}')",
}

ID_FORMAT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NULL OR NOT coalesce({_ID_RULES[c].format(c=c)}, FALSE) GROUP BY {c}"
    for t, c in ID_CHECKS
)

HOT_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY rows DESC, value ASC NULLS FIRST) "
    f"AS INTEGER) AS rank, value, rows, rows / (SELECT count(*) FROM {t}) AS share FROM ("
    f"SELECT {c} AS value, count(*) AS rows FROM {t} GROUP BY 1) QUALIFY rank <= 5)"
    for t, c in (("raw_orders", "customer_id"), ("raw_order_items", "product_id"))
)

LATE_ARRIVAL_REPORT_SQL = (
    "SELECT ingest_date, CAST(CAST(ingest_date AS DATE) - CAST(" + duck_instant("order_ts") + " AS DATE) AS INTEGER) "
    "AS lag_days, count(DISTINCT order_id) AS orders FROM raw_orders WHERE status = 'CREATED' AND order_id IS NOT NULL "
    "AND " + duck_instant("order_ts") + " IS NOT NULL GROUP BY 1, 2"
)

_VERSIONS_SQL = (
    "SELECT *, " + duck_instant("updated_ts") + " AS _upd FROM raw_orders WHERE order_id IS NOT NULL AND "
    + duck_instant("updated_ts") + " IS NOT NULL"
)

REDELIVERED_VERSIONS_SQL = (
    "SELECT order_id, status, _upd AS updated_ts, min(ingest_date) AS first_ingest_date, "
    "max(ingest_date) AS last_ingest_date, count(DISTINCT ingest_date) AS days FROM (" + _VERSIONS_SQL + ") "
    "GROUP BY order_id, status, _upd HAVING count(DISTINCT ingest_date) >= 2"
)

OUT_OF_ORDER_ARRIVALS_SQL = (
    "SELECT DISTINCT a.order_id, a.ingest_date, a.status, a._upd AS updated_ts, b.newest_before FROM ("
    + _VERSIONS_SQL + ") a JOIN (SELECT x.order_id, x.ingest_date, max(y._upd) AS newest_before FROM "
    "(SELECT DISTINCT order_id, ingest_date FROM (" + _VERSIONS_SQL + ")) x JOIN (" + _VERSIONS_SQL + ") y "
    "ON x.order_id = y.order_id AND y.ingest_date < x.ingest_date GROUP BY 1, 2) b "
    "ON a.order_id = b.order_id AND a.ingest_date = b.ingest_date WHERE a._upd < b.newest_before"
)

_ITEM_TEXT = ("order_id", "product_id", "qty", "unit_price", "ingest_date", "run_id", "ingested_at", "source_system")

ORPHAN_ITEMS_SQL = (
    "SELECT l.order_item_id, l.order_id, l.product_id, s.first_ingest_date, s.copies FROM ("
    + duck_latest(
        f"SELECT *, {duck_instant('ingested_at')} AS _ing FROM raw_order_items",
        ["order_item_id"],
        ["_ing"],
        list(_ITEM_TEXT) + ["_ing"],
    )
    + ") l JOIN (SELECT order_item_id, min(ingest_date) AS first_ingest_date, count(*) AS copies "
    "FROM raw_order_items GROUP BY 1) s USING (order_item_id) "
    "WHERE l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)"
)

ORDERS_WITHOUT_ITEMS_SQL = (
    "SELECT order_id, min(ingest_date) AS first_ingest_date, count(*) AS versions FROM raw_orders "
    "WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_order_items WHERE order_id IS NOT NULL) "
    "GROUP BY 1"
)

RUN_LOG_RECONCILIATION_SQL = (
    "SELECT coalesce(l.run_id, f.run_id) AS run_id, l.process_date, l.new_orders AS reported_new_orders, "
    "CAST(coalesce(f.landed_rows, 0) AS BIGINT) AS landed_rows, "
    "CAST(coalesce(f.landed_new_orders, 0) AS BIGINT) AS landed_new_orders, "
    "l.run_id IS NOT NULL AS in_log, f.run_id IS NOT NULL AS in_feed, "
    "coalesce(l.run_id IS NOT NULL AND f.run_id IS NOT NULL AND l.new_orders = f.landed_new_orders, FALSE) AS matches "
    "FROM feed_runs l FULL JOIN (SELECT run_id, count(*) AS landed_rows, count(DISTINCT order_id) FILTER "
    "(WHERE status = 'CREATED' AND source_system = 'checkout_api') AS landed_new_orders FROM raw_orders GROUP BY 1) f "
    "ON l.run_id = f.run_id"
)

_FEED_CHECKS_SQL = (
    "SELECT dataset, ingest_date, check_name, value FROM (SELECT dataset, ingest_date, rows, null_keys, repeated_keys, "
    "surplus_rows AS duplicate_rows, unreadable_times FROM (" + FEED_PROFILES_SQL + ")) "
    "UNPIVOT (value FOR check_name IN (rows, null_keys, repeated_keys, duplicate_rows, unreadable_times))"
)

DQ_RESULTS_SQL = (
    "SELECT dataset, ingest_date, check_name, CAST(value AS BIGINT) AS value FROM (" + _FEED_CHECKS_SQL + ") "
    "UNION ALL SELECT 'landing', l.ingest_date, 'lines', l.n FROM (SELECT ingest_date, count(*) AS n FROM landing_lines "
    "GROUP BY 1) l UNION ALL SELECT 'landing', l.ingest_date, 'rejected_lines', CAST(coalesce(r.n, 0) AS BIGINT) FROM "
    "(SELECT DISTINCT ingest_date FROM landing_lines) l LEFT JOIN (SELECT ingest_date, count(*) AS n FROM ("
    + LANDING_REJECT_QUARANTINE_SQL
    + ") GROUP BY 1) r USING (ingest_date)"
)
