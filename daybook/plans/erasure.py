"""Erase a customer on request, with all their orders and items, from every table that holds them.

Only landing days that hold rows of the customer are rewritten, and with them their
files. Which orders are theirs is known from bronze orders alone, so these are rewritten
after everything that depends on them: a run that stops midway is completed by running it
again. Rows to be kept are written aside before a day is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import history
from daybook.sources.partitions import replace_partitions
from daybook.sources.schemas import RAW_ITEMS, RAW_ORDERS
from daybook.sources.tables import read_table, staged


@dataclass(frozen=True)
class CustomerTables:
    """Where the tables that hold customers' data lie; all but ``customers`` are partitioned by landing day."""

    bronze_orders: str
    bronze_order_items: str
    orders_history: str
    order_items_history: str
    customers: str


def _days(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select("ingest_date").distinct().collect())


def _without(rows: DataFrame, gone: DataFrame, customer: Column | None = None) -> DataFrame:
    """``rows`` but those of the orders ``gone`` and, if given, of the ``customer``."""
    if customer is not None:
        rows = rows.where(~F.coalesce(customer, F.lit(False)))
    return rows.join(gone, "order_id", "left_anti").select(*rows.columns)


def erase_customer(spark: SparkSession, tables: CustomerTables, customer_id: str) -> DataFrame:
    """Remove the customer ``customer_id`` (exact text) from all tables; return each table's row counts before and after.

    An order is theirs if any of its rows names them, and goes with all its versions and
    items. History days that held such rows are built again from the bronze rows that stay.
    Erasing a customer again, or an unknown one, changes no table.
    """
    orders = lambda: read_table(spark, tables.bronze_orders, RAW_ORDERS)
    items = lambda: read_table(spark, tables.bronze_order_items, RAW_ITEMS)
    order_history = lambda: read_table(spark, tables.orders_history, history.history_schema(RAW_ORDERS))
    item_history = lambda: read_table(spark, tables.order_items_history, history.history_schema(RAW_ITEMS))
    reads = {
        "bronze_orders": orders,
        "bronze_order_items": items,
        "orders_history": order_history,
        "order_items_history": item_history,
        "customers": lambda: spark.read.parquet(tables.customers),
    }
    before = {name: read().count() for name, read in reads.items()}
    theirs = F.col("customer_id") == customer_id
    gone = staged(orders().where(theirs & F.col("order_id").isNotNull()).select("order_id").distinct(), "erased-orders")

    days = _days(items().join(gone, "order_id", "left_semi"))
    if days:
        kept = staged(_without(items().where(F.col("ingest_date").isin(*days)), gone), "kept-items")
        replace_partitions(kept, tables.bronze_order_items, days)
    days = _days(item_history().join(gone, "order_id", "left_semi"))
    history.replace_history(items(), tables.order_items_history, days, history.ITEM_KEYS, history.ITEM_VERSION_ORDER)

    held = lambda rows: rows.where(theirs).select("ingest_date").union(rows.join(gone, "order_id", "left_semi").select("ingest_date"))
    days = _days(held(order_history()))
    history.replace_history(_without(orders(), gone, theirs), tables.orders_history, days, history.ORDER_KEYS, history.ORDER_VERSION_ORDER)

    if not reads["customers"]().where(theirs).isEmpty():
        kept = staged(reads["customers"]().where(~F.coalesce(theirs, F.lit(False))), "kept-customers")
        kept.write.mode("overwrite").parquet(tables.customers)

    days = _days(held(orders()))
    if days:
        kept = staged(_without(orders().where(F.col("ingest_date").isin(*days)), gone, theirs), "kept-orders")
        replace_partitions(kept, tables.bronze_orders, days)

    counts = [(name, before[name], before[name] - after, after) for name, after in ((n, read().count()) for n, read in reads.items())]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
