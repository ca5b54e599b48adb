"""Declared schemas of the feeds and tables.

Raw feeds keep times as the text that was delivered; typed tables carry
instants. Declaring schemas avoids an inference pass over the files and keeps
types stable from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns every delivered row carries.
LINEAGE_COLUMNS = ("ingest_date", "run_id", "ingested_at", "source_system")

# Business columns of the order feed, in delivery order.
ORDER_FIELDS = ("order_id", "customer_id", "order_ts", "status", "updated_ts")
ORDER_COLUMNS = ORDER_FIELDS + LINEAGE_COLUMNS
ORDER_TIME_FIELDS = ("order_ts", "updated_ts", "ingested_at")

# Business columns of the item feed, in delivery order.
ITEM_FIELDS = ("order_item_id", "order_id", "product_id", "qty", "unit_price")
ITEM_COLUMNS = ITEM_FIELDS + LINEAGE_COLUMNS

# Columns a landing batch must have before it may be loaded.
REQUIRED_COLUMNS = ("order_id", "ingest_date", "ingested_at")

# Columns the history build leaves out.
DROPPED_FOR_HISTORY = ("run_id", "source_system")

RAW_ORDERS = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])

RAW_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LINEAGE_COLUMNS]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("run_ts", T.StringType()),
        T.StructField("new_orders", T.IntegerType()),
        T.StructField("num_updates", T.IntegerType()),
        T.StructField("late_rate", T.DoubleType()),
        T.StructField("dup_rate", T.DoubleType()),
    ]
)


def all_text(columns) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
