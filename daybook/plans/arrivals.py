"""The status an order had when each of its items arrived.

Versions and arrivals of an order are put in one line by time, and each arrival takes the
last version before it. Every row is shuffled once and none is multiplied, unlike in a
join on a time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import duck_instant, parse_instant


def item_arrival_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item and instant it was delivered at, with the order's status then and since when it had it.

    In force is the version with the latest readable version time up to the arrival,
    whenever it landed itself; among equals the one that landed last, then the greatest
    status. Both values are null if there is none. Copies make no difference.
    """
    arrivals = items.groupBy("order_item_id", parse_instant("ingested_at").alias("at")).agg(F.max("order_id").alias("order_id"))
    versions = orders.select("order_id", parse_instant("updated_ts").alias("at"), parse_instant("ingested_at").alias("landed"), "status")
    versions = versions.where("order_id IS NOT NULL AND at IS NOT NULL").distinct()
    both = versions.withColumns({"arrival": F.lit(False), "version": F.struct("status", F.col("at").alias("since"))}).unionByName(
        arrivals.withColumn("arrival", F.lit(True)), allowMissingColumns=True
    )
    line = Window.partitionBy("order_id").orderBy("at", "arrival", "landed", "status")
    known = both.withColumn("version", F.last("version", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return known.where("arrival").select(
        "order_item_id", F.col("at").alias("arrived_at"), "order_id", "version.status", F.col("version.since").alias("status_since")
    )


ITEM_ARRIVAL_STATUS_SQL = f"""
WITH a AS (
    SELECT order_item_id, {duck_instant("ingested_at")} AS arrived_at, max(order_id) AS order_id FROM raw_order_items GROUP BY 1, 2
),
v AS (
    SELECT order_id, status, {duck_instant("updated_ts")} AS since, {duck_instant("ingested_at")} AS landed
    FROM raw_orders WHERE {duck_instant("updated_ts")} IS NOT NULL
)
SELECT a.order_item_id, arrived_at, a.order_id, v.status, v.since AS status_since
FROM a LEFT JOIN v ON v.order_id = a.order_id AND v.since <= arrived_at
QUALIFY row_number() OVER (
    PARTITION BY order_item_id, arrived_at ORDER BY since DESC NULLS LAST, landed DESC NULLS LAST, v.status DESC NULLS LAST
) = 1
"""
