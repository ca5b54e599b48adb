"""Order life-cycle reports: validity intervals, transitions, open and stuck orders.

A version of an order is a distinct (order_id, version time); its status is
the one delivered last (greatest arrival instant). Versions of one order are
ordered by version time. Versions are deduplicated first (a top-1 limit on
each side of the shuffle keeps repeated deliveries from travelling), and
only the distinct versions are then shuffled by order to be paired.

The state known at the end of each landing day (for open-order counts) is
computed for all days in one pass: each order contributes +1 on the first
day its running latest version is open and -1 on the day it stops being
open, and a running sum over days gives the count for every day at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.status import FINAL_STATUSES, KNOWN_STATUSES, is_open, lifecycle_rank
from daybook.functions.times import MICROS_PER_DAY, duck_instant, parse_instant, shift_day_text
from daybook.operators.versions import duck_latest, latest_per_key
from daybook.plans.state import CURRENT_ORDERS_SQL, LATEST_DAY_SQL, current_orders_sql, orders_as_of, with_instants

START = "<start>"


def order_versions(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, version time) with the status delivered last."""
    rows = orders.where(F.col("order_id").isNotNull()).withColumns(
        {"_upd": parse_instant("updated_ts"), "_ing": parse_instant("ingested_at")}
    ).where(F.col("_upd").isNotNull())
    # The dedup window keeps one row per version before and after its shuffle,
    # so repeated deliveries of a version never travel; pairing then shuffles
    # only the distinct versions by order.
    latest = latest_per_key(rows, ["order_id", "_upd"], ["_ing"])
    return latest.select("order_id", "status", "_upd")


def _paired(orders: DataFrame) -> DataFrame:
    versions = order_versions(orders)
    w = Window.partitionBy("order_id").orderBy("_upd")
    return versions.withColumns(
        {
            "_pos": F.row_number().over(w),
            "_prev_status": F.lag("status").over(w),
            "_prev_upd": F.lag("_upd").over(w),
            "_next_upd": F.lead("_upd").over(w),
        }
    )


def order_status_intervals(orders: DataFrame) -> DataFrame:
    """Each status of an order with the instant it became valid and the instant it was replaced."""
    return _paired(orders).select(
        "order_id",
        "status",
        F.col("_upd").alias("valid_from"),
        F.col("_next_upd").alias("valid_to"),
        F.col("_next_upd").isNull().alias("is_current"),
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """How often orders move from one status to the next across successive versions."""
    pairs = _paired(orders).select(
        F.when(F.col("_pos") == 1, F.lit(START)).otherwise(F.col("_prev_status")).alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return pairs.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def invalid_status_transitions(orders: DataFrame) -> DataFrame:
    """Consecutive versions whose status change breaks CREATED, PAID, SHIPPED (CANCELLED, SHIPPED final)."""
    pairs = _paired(orders).where(F.col("_pos") > 1)
    prev, cur = F.col("_prev_status"), F.col("status")
    unknown = (
        prev.isNull() | cur.isNull() | ~prev.isin(*KNOWN_STATUSES) | ~cur.isin(*KNOWN_STATUSES)
    )
    after_final = prev.isin(*FINAL_STATUSES) & (cur != prev)
    backward = lifecycle_rank(cur) < lifecycle_rank(prev)
    reason = (
        F.when(unknown, F.lit("unknown_status"))
        .when(after_final, F.lit("after_final"))
        .when(F.coalesce(backward, F.lit(False)), F.lit("backward"))
    )
    return (
        pairs.select(
            "order_id",
            prev.alias("from_status"),
            cur.alias("to_status"),
            F.col("_prev_upd").alias("from_ts"),
            F.col("_upd").alias("to_ts"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def open_orders_per_day(orders: DataFrame) -> DataFrame:
    """Orders still open at the end of each landing day, from the state known then.

    The running latest version per order across landing days is a running
    maximum of each day's best version (greatest version time, then arrival
    instant, then the rest of the row, nulls lowest); opening and closing
    events are summed per day and accumulated over days.
    """
    rows = with_instants(orders.where(F.col("order_id").isNotNull()))
    rank = F.struct(
        "_updated_ts",
        "_ingested_at",
        "customer_id",
        "order_ts",
        "status",
        "updated_ts",
        "ingest_date",
        "run_id",
        "ingested_at",
        "source_system",
    )
    day_best = rows.groupBy("order_id", "ingest_date").agg(F.max(rank).alias("_best"))
    by_day = Window.partitionBy("order_id").orderBy("ingest_date")
    running = day_best.withColumn(
        "_running", F.max("_best").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    flagged = running.withColumn("_open", is_open(F.col("_running.status")).cast("int"))
    deltas = flagged.withColumn("_delta", F.col("_open") - F.lag("_open", 1, 0).over(by_day))
    per_day = deltas.groupBy("ingest_date").agg(F.sum("_delta").alias("_delta"))
    days = orders.select("ingest_date").distinct()
    # One row per landing day reaches this window.
    cumulative = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(per_day, "ingest_date", "left")
        .fillna({"_delta": 0})
        .select("ingest_date", F.sum("_delta").over(cumulative).cast("bigint").alias("open_orders"))
    )


def stuck_open_orders(orders: DataFrame, day: str, min_days: int = 3) -> DataFrame:
    """Orders open at the end of ``day`` although placed more than ``min_days`` days before its end."""
    end_of_day = F.to_timestamp(F.lit(shift_day_text(day, 1) + "T00:00:00Z"))
    state = orders_as_of(orders, day).where(is_open("status") & F.col("order_ts").isNotNull())
    age = F.unix_micros(end_of_day) - F.unix_micros("order_ts")
    return state.where(age > F.lit(min_days * MICROS_PER_DAY)).select(
        "order_id", "status", "order_ts", F.floor(age / F.lit(MICROS_PER_DAY)).cast("int").alias("age_days")
    )


def lookback_rows(orders: DataFrame, day: str, days_back: int = 3) -> DataFrame:
    """Order rows of the ``days_back`` landing days before ``day``, times as instants."""
    days = [shift_day_text(day, -i) for i in range(1, days_back + 1)]
    return orders.where(F.col("ingest_date").isin(*days)).select(
        "order_id",
        "customer_id",
        parse_instant("order_ts").alias("order_ts"),
        parse_instant("updated_ts").alias("updated_ts"),
        "status",
    )


def lookback_open_orders(orders: DataFrame, day: str, *, filter_first: bool = False) -> DataFrame:
    """Orders open going into ``day``: latest version over the three previous landing days, then open only.

    With ``filter_first`` the terminal and null rows are dropped before the
    latest version is picked, as a producer that filters first does; a shipped order
    then reappears with an older open version.
    """
    rows = lookback_rows(orders, day)
    if filter_first:
        return latest_per_key(rows.where(is_open("status")), ["order_id"], ["updated_ts", "order_ts"])
    return latest_per_key(rows, ["order_id"], ["updated_ts", "order_ts"]).where(is_open("status"))


def hourly_order_counts(state: DataFrame) -> DataFrame:
    """Orders per whole UTC hour of their current placement time (one-hour tumbling windows)."""
    placed = state.where(F.col("order_ts").isNotNull())
    return placed.groupBy(F.window("order_ts", "1 hour")).agg(F.count("*").alias("orders")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "orders"
    )


# ------------------------------------------------------------ oracle SQL

_VERSION_SOURCE = (
    "SELECT *, " + duck_instant("updated_ts") + " AS _upd, " + duck_instant("ingested_at") + " AS _ing "
    "FROM raw_orders WHERE order_id IS NOT NULL AND " + duck_instant("updated_ts") + " IS NOT NULL"
)
_VERSION_TIEBREAK = ["customer_id", "order_ts", "status", "updated_ts", "ingest_date", "run_id", "ingested_at", "source_system"]
_VERSIONS_SQL = (
    "SELECT order_id, status, _upd FROM ("
    + duck_latest(_VERSION_SOURCE, ["order_id", "_upd"], ["_ing"], _VERSION_TIEBREAK)
    + ")"
)
_PAIRED_SQL = (
    "SELECT order_id, status, _upd, row_number() OVER w AS _pos, lag(status) OVER w AS _prev_status, "
    "lag(_upd) OVER w AS _prev_upd, lead(_upd) OVER w AS _next_upd FROM (" + _VERSIONS_SQL + ") "
    "WINDOW w AS (PARTITION BY order_id ORDER BY _upd)"
)

ORDER_STATUS_INTERVALS_SQL = (
    "SELECT order_id, status, _upd AS valid_from, _next_upd AS valid_to, _next_upd IS NULL AS is_current FROM ("
    + _PAIRED_SQL
    + ")"
)

STATUS_TRANSITIONS_SQL = (
    "SELECT CASE WHEN _pos = 1 THEN '<start>' ELSE _prev_status END AS from_status, status AS to_status, "
    "count(*) AS transitions FROM (" + _PAIRED_SQL + ") GROUP BY 1, 2"
)

_RANK_SQL = "CASE {s} WHEN 'CREATED' THEN 0 WHEN 'PAID' THEN 1 WHEN 'SHIPPED' THEN 2 END"

INVALID_STATUS_TRANSITIONS_SQL = (
    "SELECT * FROM (SELECT order_id, _prev_status AS from_status, status AS to_status, _prev_upd AS from_ts, "
    "_upd AS to_ts, CASE WHEN _prev_status IS NULL OR status IS NULL "
    "OR _prev_status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED') "
    "OR status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED') THEN 'unknown_status' "
    "WHEN _prev_status IN ('SHIPPED', 'CANCELLED') AND status <> _prev_status THEN 'after_final' "
    "WHEN coalesce(" + _RANK_SQL.format(s="status") + " < " + _RANK_SQL.format(s="_prev_status") + ", FALSE) "
    "THEN 'backward' END AS reason FROM (" + _PAIRED_SQL + ") WHERE _pos > 1) WHERE reason IS NOT NULL"
)

_OPEN = "coalesce(status NOT IN ('SHIPPED', 'CANCELLED'), FALSE)"

OPEN_ORDERS_PER_DAY_SQL = (
    "SELECT d.ingest_date, (SELECT count(*) FROM ("
    + current_orders_sql("ingest_date <= d.ingest_date")
    + ") WHERE "
    + _OPEN
    + ") AS open_orders FROM (SELECT DISTINCT ingest_date FROM raw_orders) d"
)

STUCK_OPEN_ORDERS_SQL = (
    "SELECT order_id, status, order_ts, CAST(floor((epoch_us(CAST(" + LATEST_DAY_SQL + " AS DATE) + INTERVAL 1 DAY) "
    "- epoch_us(order_ts)) / 86400000000) AS INTEGER) AS age_days FROM ("
    + current_orders_sql("ingest_date <= " + LATEST_DAY_SQL)
    + ") WHERE "
    + _OPEN
    + " AND order_ts IS NOT NULL AND epoch_us(CAST("
    + LATEST_DAY_SQL
    + " AS DATE) + INTERVAL 1 DAY) - epoch_us(order_ts) > 3 * 86400000000"
)


def _lookback_sql(filter_first: bool) -> str:
    days = ", ".join(f"strftime(CAST({LATEST_DAY_SQL} AS DATE) - INTERVAL {i} DAY, '%Y-%m-%d')" for i in (1, 2, 3))
    source = (
        "SELECT order_id, customer_id, " + duck_instant("order_ts") + " AS order_ts, "
        + duck_instant("updated_ts") + " AS updated_ts, status FROM raw_orders "
        f"WHERE ingest_date IN ({days})"
    )
    if filter_first:
        source = f"SELECT * FROM ({source}) WHERE {_OPEN}"
        return duck_latest(source, ["order_id"], ["updated_ts", "order_ts"], ["customer_id", "order_ts", "updated_ts", "status"])
    latest = duck_latest(source, ["order_id"], ["updated_ts", "order_ts"], ["customer_id", "order_ts", "updated_ts", "status"])
    return f"SELECT * FROM ({latest}) WHERE {_OPEN}"


LOOKBACK_OPEN_ORDERS_SQL = _lookback_sql(False)
LOOKBACK_OPEN_ORDERS_FILTER_FIRST_SQL = _lookback_sql(True)

HOURLY_ORDER_COUNTS_SQL = (
    "SELECT date_trunc('hour', order_ts) AS window_start, date_trunc('hour', order_ts) + INTERVAL 1 HOUR AS window_end, "
    "count(*) AS orders FROM (" + CURRENT_ORDERS_SQL + ") WHERE order_ts IS NOT NULL GROUP BY 1, 2"
)
