"""The nightly run over both sources, from landed rows and JSON lines to gold.

One run takes any set of landing days, a single night's or a whole range, and brings
every table to the same rows however the days are grouped, ordered or repeated: bronze,
history and quality results replace exactly those days, the current state keeps each
key's greatest version, and gold is brought up to date where it differs.

Tables lie under one folder: ``bronze/<feed>``, ``history/<feed>`` and ``current/<feed>``
for orders and items, ``quarantine``, ``quality`` and ``gold/daily_revenue``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.guards import conform_items, conform_orders
from daybook.operators.lineage import stamp_load
from daybook.operators.versions import duck_latest, latest_of_few, latest_per_key
from daybook.plans import gold, quality
from daybook.sources.landing import LANDING_ITEMS_LOAD_SQL, COMBINED_ORDER_FEED_SQL, good_lines, landed_days, parse_lines, quarantine_rejects, rejected_lines
from daybook.sources.partitions import replace_partitions, update_report
from daybook.sources.schemas import ITEM_COLUMNS, ORDER_COLUMNS
from daybook.sources.tables import CODEC, read_table, staged, table_exists


@dataclass(frozen=True)
class Feed:
    """A feed's key, what makes one of its rows the current one, its columns, and whether keys commonly return on later days."""

    dataset: str
    key: str
    order_by: tuple[str, ...]
    columns: tuple[str, ...]
    changes: bool


ORDERS = Feed("orders", "order_id", ("updated_ts", "ingested_at", "status", "order_ts"), ORDER_COLUMNS, True)
ITEMS = Feed("order_items", "order_item_id", ("ingested_at", "order_id", "qty", "unit_price"), ITEM_COLUMNS, False)


def _load(feed: Feed, rows: DataFrame, root: str, days: Sequence[str]) -> None:
    """Bring bronze and history of ``days``, and the current state, to the rows of one feed."""
    spark = rows.sparkSession
    bronze, past, current = (f"{root}/{zone}/{feed.dataset}" for zone in ("bronze", "history", "current"))
    rows = rows.select(*feed.columns)
    replace_partitions(rows, bronze, days)
    of_days = F.col("ingest_date").isin(*days)
    loaded = read_table(spark, bronze, rows.schema).where(of_days & F.col(feed.key).isNotNull())
    latest = stamp_load(latest_of_few(loaded, [feed.key, "ingest_date"], feed.order_by), F.col("ingest_date"))
    with_rows = [r[0] for r in loaded.select("ingest_date").distinct().collect()]
    replace_partitions(latest, past, days, days_with_rows=with_rows)
    built = read_table(spark, past, latest.schema).where(of_days).select(*feed.columns) if with_rows else loaded
    newest = latest_per_key if feed.changes else latest_of_few
    if table_exists(spark, current):
        known = built.unionByName(spark.read.schema(built.schema).parquet(current))
        # The new state is complete before it takes the old one's place; history can rebuild it at any time.
        built = staged(newest(known, [feed.key], feed.order_by), f"current-{feed.dataset}")
    else:
        built = newest(built, [feed.key], feed.order_by)
    built.write.mode("overwrite").parquet(current, compression=CODEC)


def run_nightly(orders: DataFrame, items: DataFrame, lines: DataFrame, root: str, days: Sequence[str]) -> None:
    """Take the landing ``days`` of the main feeds and of the second source's JSON lines through all tables.

    Rejected lines go to quarantine with their reason. Rows without a key stay in bronze
    only. A day without rows leaves its partitions empty.
    """
    days = sorted(set(days))
    of_days = lambda df: df.where(F.col("ingest_date").isin(*days))
    orders, items, lines = of_days(orders), of_days(items), of_days(lines)
    parsed = staged(parse_lines(lines), "checked-lines")
    landed = landed_days(lines)
    if landed:
        quarantine_rejects(parsed, f"{root}/quarantine", landed)
    for feed, main in ((ORDERS, conform_orders(orders)), (ITEMS, conform_items(items))):
        second = good_lines(parsed, feed.dataset)
        _load(feed, main.select(*feed.columns).unionByName(second.select(*feed.columns)), root, days)
    quality.write_dq_results(quality.dq_results(orders, items, lines, rejected_lines(parsed)), f"{root}/quality")
    update_report(daily_revenue(orders.sparkSession, root), f"{root}/gold/daily_revenue", "order_date")


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order date from the current orders and items of both sources."""
    return gold.daily_revenue(spark.read.parquet(f"{root}/current/orders"), spark.read.parquet(f"{root}/current/order_items"))


_ITEM_FEED = (
    "SELECT order_item_id, order_id, qty, unit_price, ingested_at::TIMESTAMP AS ingested_at FROM ("
    + LANDING_ITEMS_LOAD_SQL
    + ") UNION ALL SELECT order_item_id, order_id, qty, unit_price, ingested_at::TIMESTAMPTZ::TIMESTAMP FROM raw_order_items"
)
BOTH_SOURCES_REVENUE_SQL = f"""
WITH o AS ({duck_latest(f"SELECT * FROM ({COMBINED_ORDER_FEED_SQL}) WHERE order_id IS NOT NULL", ["order_id"], ORDERS.order_by, [])}),
i AS ({duck_latest(f"SELECT * FROM ({_ITEM_FEED}) WHERE order_item_id IS NOT NULL", ["order_item_id"], ITEMS.order_by, [])})
SELECT o.order_ts::DATE AS order_date, count(DISTINCT o.order_id) AS orders, count(i.qty * i.unit_price) AS items,
       coalesce(sum(i.qty * i.unit_price::DECIMAL(12, 2)), 0)::DECIMAL(18, 2) AS revenue
FROM o LEFT JOIN i ON i.order_id = o.order_id
WHERE o.order_ts IS NOT NULL AND o.status IS DISTINCT FROM 'CANCELLED' GROUP BY 1
"""
