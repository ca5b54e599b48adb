"""How late orders and versions restate revenue of earlier order dates, landing day by landing day.

For every landing day D, revenue per order date computed from the data
landed up to D is compared with the same figure one landing day earlier, and
every change is reported. Recomputing the whole report once per landing day
would repeat all the work for each day; instead each order and item is
followed through the days on which it changed:

1. per order, the running latest version over landing days (a running
   maximum of each day's best version) gives, on each day the order changed,
   whether it counts and its order date;
2. per item, the running latest copy gives, on each day it changed, which
   order it belongs to and its value; the changes become value deltas on
   the orders, accumulated over days;
3. per order, the two timelines are merged, and every change of the order's
   contribution (order date, 1 order, value) becomes a -old/+new pair;
4. the deltas are summed per (order date, landing day) and accumulated over
   landing days per order date.

All steps are grouped aggregates and windows partitioned by order, item or
order date; no step is repeated per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT, line_value
from daybook.functions.times import duck_instant, parse_instant, utc_date
from daybook.plans.gold import not_cancelled
from daybook.plans.state import with_instants
from daybook.sources.partitions import update_report

ORDER_TIEBREAK = ("customer_id", "order_ts", "status", "updated_ts", "ingest_date", "run_id", "ingested_at", "source_system")
ITEM_TIEBREAK = ("order_id", "product_id", "qty", "unit_price", "ingest_date", "run_id", "ingested_at", "source_system")


def _upto(columns: tuple[str, ...], last: str) -> tuple[str, ...]:
    """The tie-breaking columns as far as ``last``; later ones can't change what is read of the greatest row."""
    return columns[: columns.index(last) + 1]


def _order_changes(orders: DataFrame) -> DataFrame:
    """(order_id, day, counted order date or null) on each landing day the order's state changed."""
    rows = with_instants(orders.where(F.col("order_id").isNotNull()))
    best = F.struct("_updated_ts", "_ingested_at", *_upto(ORDER_TIEBREAK, "status"), "_order_ts")
    day_best = rows.groupBy("order_id", F.col("ingest_date").alias("day")).agg(F.max(best).alias("_b"))
    w = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = day_best.withColumn("_r", F.max("_b").over(w))
    counted = not_cancelled(F.col("_r.status")) & F.col("_r._order_ts").isNotNull()
    return running.select(
        "order_id", "day", F.when(counted, utc_date(F.col("_r._order_ts"))).alias("order_date"), F.lit(True).alias("_known")
    )


def _item_value_changes(items: DataFrame) -> DataFrame:
    """(order_id, day, value delta) from each item's running latest copy over landing days."""
    rows = items.withColumn("_ing", parse_instant("ingested_at"))
    best = F.struct("_ing", *_upto(ITEM_TIEBREAK, "unit_price"))
    day_best = rows.groupBy("order_item_id", F.col("ingest_date").alias("day")).agg(F.max(best).alias("_b"))
    w = Window.partitionBy("order_item_id").orderBy("day")
    running = day_best.withColumn("_r", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    valued = running.select(
        "order_item_id",
        "day",
        F.col("_r.order_id").alias("_oid"),
        F.coalesce(line_value(F.col("_r.qty"), F.col("_r.unit_price")), F.lit(0).cast(AMOUNT)).alias("_v"),
    )
    with_prev = valued.withColumns({"_prev_oid": F.lag("_oid").over(w), "_prev_v": F.lag("_v").over(w), "_pos": F.row_number().over(w)})
    plus = with_prev.select(F.col("_oid").alias("order_id"), "day", F.col("_v").alias("_dv"))
    minus = with_prev.where(F.col("_pos") > 1).select(
        F.col("_prev_oid").alias("order_id"), "day", (-F.col("_prev_v")).cast(AMOUNT).alias("_dv")
    )
    deltas = plus.unionByName(minus).where(F.col("order_id").isNotNull())
    return deltas.groupBy("order_id", "day").agg(F.sum("_dv").cast(AMOUNT).alias("_dv"))


def _as_of_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each landing day of either feed mapped to the first order landing day on or after it."""
    order_days = orders.select(F.col("ingest_date").alias("day")).distinct().withColumn("_od", F.col("day"))
    item_days = items.select(F.col("ingest_date").alias("day")).distinct().withColumn("_od", F.lit(None).cast("string"))
    days = order_days.unionByName(item_days).groupBy("day").agg(F.max("_od").alias("_od"))
    # One row per landing day reaches this window.
    ahead = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return days.select("day", F.first("_od", ignorenulls=True).over(ahead).alias("as_of")).where(
        F.col("as_of").isNotNull()
    )


def revenue_restatements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per (order date, landing day): orders and revenue as known then, where they changed."""
    # One row per landing day, so the broadcast stays small whatever the feeds' size.
    as_of = F.broadcast(_as_of_days(orders, items))
    order_side = _order_changes(orders).join(as_of, "day").drop("day").withColumnRenamed("as_of", "day")
    item_side = _item_value_changes(items).join(as_of, "day").groupBy("order_id", "as_of").agg(
        F.sum("_dv").cast(AMOUNT).alias("_dv")
    ).withColumnRenamed("as_of", "day")
    timeline = order_side.join(item_side, ["order_id", "day"], "full")
    w = Window.partitionBy("order_id").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.select(
        "order_id",
        "day",
        F.last("_known", ignorenulls=True).over(upto).alias("_known"),
        F.last(F.when(F.col("_known"), F.coalesce(F.col("order_date").cast("string"), F.lit(""))), ignorenulls=True)
        .over(upto)
        .alias("_date_text"),
        F.sum(F.coalesce("_dv", F.lit(0).cast(AMOUNT))).over(upto).cast(AMOUNT).alias("_value"),
    )
    contrib = filled.select(
        "order_id",
        "day",
        F.when(F.coalesce("_known", F.lit(False)) & (F.col("_date_text") != ""), F.to_date("_date_text")).alias("_date"),
        "_value",
    )
    paired = contrib.withColumns({"_prev_date": F.lag("_date").over(w), "_prev_value": F.lag("_value").over(w)})
    changed = paired.where(
        ~F.col("_date").eqNullSafe(F.col("_prev_date")) | ~F.col("_value").eqNullSafe(F.col("_prev_value"))
    )
    plus = changed.where(F.col("_date").isNotNull()).select(
        F.col("_date").alias("order_date"), "day", F.lit(1).alias("_do"), F.col("_value").alias("_dr")
    )
    minus = changed.where(F.col("_prev_date").isNotNull()).select(
        F.col("_prev_date").alias("order_date"), "day", F.lit(-1).alias("_do"), (-F.col("_prev_value")).cast(AMOUNT).alias("_dr")
    )
    deltas = plus.unionByName(minus).groupBy("order_date", "day").agg(
        F.sum("_do").alias("_do"), F.sum("_dr").cast(AMOUNT).alias("_dr")
    ).where((F.col("_do") != 0) | (F.col("_dr") != 0))
    per_date = Window.partitionBy("order_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(
        "order_date",
        F.col("day").alias("as_of"),
        F.sum("_do").over(per_date).cast("bigint").alias("orders"),
        F.sum("_dr").over(per_date).cast(AMOUNT).alias("revenue"),
        F.col("_dr").cast(AMOUNT).alias("revenue_change"),
    )


def store_restatements(restatements: DataFrame, path: str) -> None:
    """Store restatements in a gold audit table, one partition per landing day.

    A later run rewrites the days whose restatements changed and clears days that have none any more.
    """
    update_report(restatements, path, "as_of")


# ------------------------------------------------------------ oracle SQL

_AS_OF_ITEMS = (
    "SELECT * EXCLUDE (_rank) FROM (SELECT d.as_of, i.*, row_number() OVER (PARTITION BY d.as_of, i.order_item_id "
    "ORDER BY i._ing DESC NULLS LAST, "
    + ", ".join(f"i.{c} DESC NULLS LAST" for c in ITEM_TIEBREAK)
    + ") AS _rank FROM (SELECT DISTINCT ingest_date AS as_of FROM raw_orders) d JOIN "
    "(SELECT *, {ing} AS _ing FROM raw_order_items) i ON i.ingest_date <= d.as_of) WHERE _rank = 1"
)


def _restatements_sql() -> str:
    items = _AS_OF_ITEMS.format(ing=duck_instant("ingested_at"))
    orders_source = (
        "SELECT d.as_of, r.* FROM (SELECT DISTINCT ingest_date AS as_of FROM raw_orders) d JOIN (SELECT *, "
        + duck_instant("order_ts") + " AS _order_ts, " + duck_instant("updated_ts") + " AS _updated_ts, "
        + duck_instant("ingested_at") + " AS _ingested_at FROM raw_orders WHERE order_id IS NOT NULL) r "
        "ON r.ingest_date <= d.as_of"
    )
    orders = (
        "SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY as_of, order_id ORDER BY "
        "_updated_ts DESC NULLS LAST, _ingested_at DESC NULLS LAST, "
        + ", ".join(f"{c} DESC NULLS LAST" for c in ORDER_TIEBREAK)
        + ") AS _rank FROM (" + orders_source + ")) WHERE _rank = 1"
    )
    values = (
        "SELECT as_of, order_id, sum(CAST(CAST(qty AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(12,2)) AS DECIMAL(18,2))) "
        "AS v FROM (" + items + ") GROUP BY 1, 2"
    )
    per_day = (
        "SELECT o.as_of, CAST(o._order_ts AS DATE) AS order_date, count(*) AS orders, "
        "CAST(coalesce(sum(v.v), 0) AS DECIMAL(18,2)) AS revenue FROM (" + orders + ") o LEFT JOIN (" + values + ") v "
        "ON o.as_of = v.as_of AND o.order_id = v.order_id WHERE coalesce(o.status <> 'CANCELLED', TRUE) "
        "AND o._order_ts IS NOT NULL GROUP BY 1, 2"
    )
    return (
        "WITH days AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT ingest_date AS as_of "
        "FROM raw_orders)), p AS (" + per_day + "), dates AS (SELECT DISTINCT order_date FROM p), "
        "grid AS (SELECT d.as_of, d.prev, t.order_date, coalesce(c.orders, 0) AS orders, "
        "coalesce(c.revenue, 0) AS revenue, coalesce(q.orders, 0) AS prev_orders, coalesce(q.revenue, 0) AS prev_revenue "
        "FROM days d CROSS JOIN dates t LEFT JOIN p c ON c.as_of = d.as_of AND c.order_date = t.order_date "
        "LEFT JOIN p q ON q.as_of = d.prev AND q.order_date = t.order_date) "
        "SELECT order_date, as_of, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue, "
        "CAST(revenue - prev_revenue AS DECIMAL(18,2)) AS revenue_change FROM grid "
        "WHERE orders <> prev_orders OR revenue <> prev_revenue"
    )


DAILY_REVENUE_RESTATEMENTS_SQL = _restatements_sql()
