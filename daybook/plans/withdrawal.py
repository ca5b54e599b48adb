"""Take back one faulty delivery run, as if it had never arrived.

All tables built from bronze are first brought to what they are without the run, then its
rows leave bronze: items before orders, as the orders tell what the run touched. A
withdrawal that stops midway is completed by running it again. Only landing days and order
dates whose rows change are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.times import duck_instant
from daybook.plans import gold, history, state
from daybook.plans.changes import STATE_RANK_SQL, VALUES, state_differs, state_rank
from daybook.sources.partitions import replace_partitions, update_report, write_partitioned
from daybook.sources.schemas import RAW_ITEMS, RAW_ORDERS
from daybook.sources.tables import read_table, staged


@dataclass(frozen=True)
class FeedTables:
    """Where bronze and what is built from it lie; the state of orders is partitioned by the landing day of its rows."""

    bronze_orders: str
    bronze_order_items: str
    orders_history: str
    order_items_history: str
    orders_state: str
    daily_revenue: str


#: Per feed: its bronze table, its history table, its columns, and how history picks a row.
_FEEDS = (
    ("bronze_orders", "orders_history", RAW_ORDERS, history.ORDER_KEYS, history.ORDER_VERSION_ORDER),
    ("bronze_order_items", "order_items_history", RAW_ITEMS, history.ITEM_KEYS, history.ITEM_VERSION_ORDER),
)
_STATE = T.StructType([T.StructField(c, T.TimestampType() if c in ("order_ts", "updated_ts", "ingested_at") else T.StringType()) for c in state.STATE_COLUMNS])


def build_tables(orders: DataFrame, items: DataFrame, tables: FeedTables) -> None:
    """Bronze with all rows of both feeds, and the tables built from it."""
    for rows, (bronze, past, schema, keys, order_by) in zip((orders, items), _FEEDS):
        write_partitioned(rows, getattr(tables, bronze), ["ingest_date"], rebalance=False)
        stored = read_table(orders.sparkSession, getattr(tables, bronze), schema)
        history.replace_history(stored, getattr(tables, past), _days(stored), keys, order_by)
    write_partitioned(state.current_orders(orders), tables.orders_state, ["ingest_date"])
    current = read_table(orders.sparkSession, tables.orders_state, _STATE)
    update_report(gold.daily_revenue(current, state.current_items(items)), tables.daily_revenue, "order_date")


def _days(rows: DataFrame) -> list[str]:
    # One value per landing day.
    return sorted(r[0] for r in rows.select("ingest_date").distinct().collect())


def withdrawal_report(orders: DataFrame, of_run: Column) -> DataFrame:
    """What taking away the rows ``of_run`` does to each order that has such rows, with its status before and after."""
    theirs = orders.where(of_run & F.col("order_id").isNotNull()).select("order_id").distinct()
    states = (
        orders.join(theirs, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max(state_rank()).alias("before"), F.max(F.when(~of_run, state_rank())).alias("after"))
    )
    outcome = F.when(F.col("after").isNull(), "removed").when(state_differs("before", "after"), "reverted").otherwise("unchanged")
    return states.select(
        "order_id", outcome.alias("outcome"), F.col("before.status").alias("status_before"), F.col("after.status").alias("status_after")
    )


def withdraw_run(spark: SparkSession, tables: FeedTables, run_id: str) -> DataFrame:
    """Remove the delivery run ``run_id`` (exact text) from all tables; one row per order it had rows of.

    An order is ``removed`` if no other run delivered it, ``reverted`` if its state goes
    back to another one, else ``unchanged``. Withdrawing a run again, or an unknown one,
    changes no table and gives no rows.
    """
    of_run = F.col("run_id").eqNullSafe(F.lit(run_id))
    bronze = {name: read_table(spark, getattr(tables, name), schema) for name, _, schema, _, _ in _FEEDS}
    kept = {name: rows.where(~of_run) for name, rows in bronze.items()}
    days = {name: _days(rows.where(of_run)) for name, rows in bronze.items()}
    report = staged(withdrawal_report(bronze["bronze_orders"], of_run), "withdrawn-orders")
    if not any(days.values()):
        return report

    for name, past, _, keys, order_by in _FEEDS:
        if days[name]:
            history.replace_history(kept[name], getattr(tables, past), days[name], keys, order_by)

    touched = report.select("order_id")
    stored = read_table(spark, tables.orders_state, _STATE)
    now = state.current_orders(kept["bronze_orders"].join(touched, "order_id", "left_semi"))
    now = staged(now.hint("rebalance", "ingest_date"), "states-without-run")
    moved = sorted({*_days(stored.join(touched, "order_id", "left_semi")), *_days(now)})
    if moved:
        others = stored.where(F.col("ingest_date").isin(*moved)).join(touched, "order_id", "left_anti")
        replace_partitions(staged(others.select(*now.columns).unionByName(now), "changed-states"), tables.orders_state, moved)
    current = read_table(spark, tables.orders_state, _STATE)
    update_report(gold.daily_revenue(current, state.current_items(kept["bronze_order_items"])), tables.daily_revenue, "order_date")

    for name in ("bronze_order_items", "bronze_orders"):
        if days[name]:
            rows = staged(kept[name].where(F.col("ingest_date").isin(*days[name])), "kept-rows")
            replace_partitions(rows, getattr(tables, name), days[name])
    return report


#: The run with most order rows, the one of least id if there are several.
LARGEST_RUN_SQL = "SELECT run_id FROM raw_orders WHERE run_id IS NOT NULL GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1"

_TOP = f"""
SELECT order_id, customer_id, status, {duck_instant("order_ts")} AS order_ts, {duck_instant("updated_ts")} AS updated_ts,
       {duck_instant("ingested_at")} AS ingested_at FROM raw_orders WHERE order_id IS NOT NULL
"""
_FIRST = f"QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {STATE_RANK_SQL}) = 1"
WITHDRAWN_ORDERS_SQL = f"""
WITH before AS (SELECT * FROM ({_TOP}) {_FIRST}),
after AS (SELECT * FROM ({_TOP} AND run_id IS DISTINCT FROM ({LARGEST_RUN_SQL})) {_FIRST})
SELECT b.order_id, CASE WHEN a.order_id IS NULL THEN 'removed'
       WHEN {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in VALUES)} THEN 'reverted' ELSE 'unchanged' END AS outcome,
       b.status AS status_before, a.status AS status_after
FROM before b LEFT JOIN after a ON a.order_id = b.order_id
WHERE b.order_id IN (SELECT order_id FROM raw_orders WHERE run_id = ({LARGEST_RUN_SQL}))
"""
