"""The change feed of order states: what each landing day inserted or changed.

A consumer that applies the feed day by day, each row replacing its order's last one,
holds every order's current state without reading the orders again. Repeats,
re-deliveries and late older versions change nothing and give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import duck_instant, parse_instant

VALUES = ("customer_id", "order_ts", "status", "updated_ts")


def state_rank() -> Column:
    """What makes an order row the state of its order: the greatest of these structs."""
    return F.struct(
        parse_instant("updated_ts").alias("updated_ts"),
        parse_instant("ingested_at").alias("ingested_at"),
        "status",
        "customer_id",
        parse_instant("order_ts").alias("order_ts"),
    )


def state_differs(a: str, b: str) -> Column:
    """Whether two states (columns of such structs) differ in a value; null equals null."""
    differs = F.lit(False)
    for c in VALUES:
        differs = differs | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return differs


def order_change_feed(orders: DataFrame) -> DataFrame:
    """One row per order and landing day that changed the order's state, with the state after that day.

    An order's state is its top row so far: latest version time, then arrival, then
    status, customer and order time, nulls lowest. Rows without an order id or a landing
    day are left out. Each order's rows are first reduced to the top one of each day, so an
    order with very many rows stays small.
    """
    known = orders.where("order_id IS NOT NULL AND ingest_date IS NOT NULL")
    per_day = known.groupBy("order_id", "ingest_date").agg(F.max(state_rank()).alias("top"))
    days = Window.partitionBy("order_id").orderBy("ingest_date")
    states = per_day.withColumn("state", F.max("top").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("before", F.lag("state").over(days))
    first = F.col("before").isNull()
    return states.where(first | state_differs("state", "before")).select(
        "order_id",
        "ingest_date",
        F.when(first, "insert").otherwise("update").alias("change"),
        F.col("before.status").alias("previous_status"),
        *[F.col(f"state.{c}").alias(c) for c in VALUES],
    )


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """A table of order states (``order_id`` and the values) after applying some days of the feed."""
    columns = ["order_id", *VALUES]
    last = changes.groupBy("order_id").agg(F.max_by(F.struct(*VALUES), "ingest_date").alias("s")).select("order_id", "s.*")
    return state.select(*columns).join(last, "order_id", "left_anti").unionByName(last)


STATE_RANK_SQL = "updated_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_ts DESC NULLS LAST"

ORDER_CHANGE_FEED_SQL = f"""
WITH typed AS (
    SELECT order_id, ingest_date, customer_id, status, {duck_instant("order_ts")} AS order_ts,
           {duck_instant("updated_ts")} AS updated_ts, {duck_instant("ingested_at")} AS ingested_at
    FROM raw_orders WHERE order_id IS NOT NULL AND ingest_date IS NOT NULL
),
days AS (SELECT DISTINCT order_id, ingest_date AS day FROM typed),
states AS (
    SELECT t.*, day FROM days d JOIN typed t ON t.order_id = d.order_id AND t.ingest_date <= d.day
    QUALIFY row_number() OVER (PARTITION BY t.order_id, day ORDER BY {STATE_RANK_SQL}) = 1
),
steps AS (
    SELECT *, lag(day) OVER w AS prior_day, lag(status) OVER w AS prior_status, lag(customer_id) OVER w AS prior_customer,
           lag(order_ts) OVER w AS prior_order_ts, lag(updated_ts) OVER w AS prior_updated_ts
    FROM states WINDOW w AS (PARTITION BY order_id ORDER BY day)
)
SELECT order_id, day AS ingest_date, CASE WHEN prior_day IS NULL THEN 'insert' ELSE 'update' END AS change,
       prior_status AS previous_status, customer_id, order_ts, status, updated_ts
FROM steps WHERE prior_day IS NULL OR customer_id IS DISTINCT FROM prior_customer OR status IS DISTINCT FROM prior_status
   OR order_ts IS DISTINCT FROM prior_order_ts OR updated_ts IS DISTINCT FROM prior_updated_ts
"""
