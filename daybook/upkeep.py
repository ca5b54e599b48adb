"""Ready-to-run jobs that look after stored tables, and runs over both sources.

Like those of ``daybook.runners``, each takes a session and a folder of feed tables,
works on tables of its own in the session's checkpoint folder, and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import shift_day_text
from daybook.plans import activity, arrivals, baskets, changes, erasure, facts, forecast, history, masking, nightly, withdrawal
from daybook.runners import raw_items, raw_orders
from daybook.session import fresh_folder
from daybook.sources import growing, landing, replay
from daybook.sources.schemas import RAW_ORDERS
from daybook.sources.tables import read_named, read_table


def _landing_days(*tables: DataFrame) -> list[str]:
    return sorted({r[0] for t in tables for r in t.select("ingest_date").distinct().collect() if r[0] is not None})


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in one order, with how often and how much more often than by chance."""
    return baskets.products_bought_together(raw_items(spark, folder))


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each landing day inserted or changed in the current state of orders."""
    return changes.order_change_feed(raw_orders(spark, folder))


def stored_customer_tables(spark: SparkSession, folder: str) -> erasure.CustomerTables:
    """All delivered orders, items and customers as bronze, history and customer tables."""
    base = fresh_folder(spark, "customer-tables")
    tables = erasure.CustomerTables(*[f"{base}/{name}" for name in erasure.CustomerTables.__dataclass_fields__])
    orders, items = raw_orders(spark, folder), raw_items(spark, folder)
    for rows, bronze, past, dataset, keys, order_by in (
        (orders, tables.bronze_orders, tables.orders_history, "orders", history.ORDER_KEYS, history.ORDER_VERSION_ORDER),
        (items, tables.bronze_order_items, tables.order_items_history, "order_items", history.ITEM_KEYS, history.ITEM_VERSION_ORDER),
    ):
        days = _landing_days(rows)
        history.ingest_bronze_days(rows, bronze, days, dataset=dataset)
        history.replace_history(read_table(spark, bronze, rows.schema), past, days, keys, order_by)
    read_named(spark, folder, "customers").write.parquet(tables.customers)
    return tables


def erase_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the customer with the most delivered rows, and report what each table lost."""
    named = raw_orders(spark, folder).join(read_named(spark, folder, "customers").select("customer_id"), "customer_id")
    most = named.groupBy("customer_id").count().orderBy(F.col("count").desc(), "customer_id").first()
    return erasure.erase_customer(spark, stored_customer_tables(spark, folder), most["customer_id"] if most else "")


def bronze_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The second source's good order lines in a table that gains columns as fields appear in its files."""
    path = fresh_folder(spark, "growing-orders")
    growing.load_order_lines(read_named(spark, folder, "landing_lines"), path)
    table = growing.read_growing(spark, path)
    kinds = {"shipping": "struct<method:string,window:struct<from:string,days:bigint>>", "tags": "array<string>", "note": "string"}
    absent = {name: F.lit(None).cast(kind) for name, kind in kinds.items() if name not in table.columns}
    return table.withColumns(absent).select("line_id", *landing.ORDER_COLUMNS, *kinds)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load the second source, then repair and load what its quarantine allows; one row per recovered line."""
    base = fresh_folder(spark, "replay")
    good = {name: f"{base}/{name}" for name in landing.DECLARED_FIELDS}
    landing.load_landing_lines(read_named(spark, folder, "landing_lines"), good, f"{base}/quarantine")
    return replay.replay_quarantine(spark, f"{base}/quarantine", good)


def _nightly_tables(spark: SparkSession, folder: str) -> str:
    root = fresh_folder(spark, "nightly")
    feeds = raw_orders(spark, folder), raw_items(spark, folder), read_named(spark, folder, "landing_lines")
    nightly.run_nightly(*feeds, root, _landing_days(*feeds))
    return root


def nightly_run_both_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing day of both sources taken to gold: revenue per order date."""
    root = _nightly_tables(spark, folder)
    return spark.read.parquet(f"{root}/gold/daily_revenue").select("order_date", "orders", "items", "revenue")


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated active customers per date and over the 7 and 30 days up to it, from stored daily summaries."""
    path = fresh_folder(spark, "active-customers")
    activity.add_active_customers(raw_orders(spark, folder), path)
    return activity.rolling_active_customers(spark, path)


def item_arrival_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status of each item's order at the moment the item arrived."""
    return arrivals.item_arrival_status(raw_orders(spark, folder), raw_items(spark, folder))


def sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table of both sources: every current item with its order, customer and product."""
    root = _nightly_tables(spark, folder)
    facts.write_sales_facts(read_named(spark, folder, "customers"), read_named(spark, folder, "products"), root)
    return read_table(spark, f"{root}/gold/sales", facts.SALES_FACTS)


def withdraw_delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the delivery run with most order rows from bronze and all that is built from it."""
    base = fresh_folder(spark, "feed-tables")
    tables = withdrawal.FeedTables(*[f"{base}/{name}" for name in withdrawal.FeedTables.__dataclass_fields__])
    orders = raw_orders(spark, folder)
    withdrawal.build_tables(orders, raw_items(spark, folder), tables)
    most = orders.where("run_id IS NOT NULL").groupBy("run_id").count().orderBy(F.col("count").desc(), "run_id").first()
    return withdrawal.withdraw_run(spark, tables, most["run_id"] if most else "")


def masked_dev_copy(spark: SparkSession, folder: str, key: bytes) -> DataFrame:
    """Orders of a development copy of the shop's tables, with customer ids masked under the secret ``key``."""
    path = f"{fresh_folder(spark, 'development')}/shop"
    tables = masking.ShopTables(raw_orders(spark, folder), raw_items(spark, folder), read_named(spark, folder, "customers"))
    masking.copy_masked(tables, path, key)
    return read_table(spark, f"{path}/orders", RAW_ORDERS)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units each product is expected to sell in the last seven landing days, from what had landed before them."""
    orders = raw_orders(spark, folder)
    last = orders.agg(F.max("ingest_date")).first()[0]
    day = shift_day_text(last, 1 - forecast.AHEAD)
    return forecast.forecast_from_feeds(orders, raw_items(spark, folder), read_named(spark, folder, "products"), day)
