"""Current state of orders and items: one latest row per key across all landing days.

The basis of every gold report. Versions are ranked by version
time, then arrival instant, both read as instants, nulls lowest; a late
re-delivery of an older version therefore never replaces a newer one.
Remaining ties fall to the rest of the row, so the result is reproducible.

Parquet has no MERGE, so an upsert is expressed as union-and-rank: the
existing state and the day's versions are ranked together per key and the
winner kept, the existing row winning a full tie. The result is written to
a new location (never over the table it was read from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.status import is_open
from daybook.functions.times import duck_instant, parse_instant
from daybook.operators.versions import duck_latest, latest_of_few, latest_per_key

STATE_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "updated_ts", "ingest_date", "ingested_at")
ITEM_STATE_COLUMNS = ("order_item_id", "order_id", "product_id", "qty", "unit_price", "ingest_date", "ingested_at")


def with_instants(raw: DataFrame, columns=("order_ts", "updated_ts", "ingested_at")) -> DataFrame:
    """Order rows with ``_<name>`` instant columns next to the delivered time text."""
    return raw.withColumns({f"_{c}": parse_instant(c) for c in columns})


def latest_orders(raw: DataFrame) -> DataFrame:
    """Latest delivered state columns per non-null ``order_id``, with instant columns added."""
    rows = with_instants(raw.where(F.col("order_id").isNotNull()).select(*STATE_COLUMNS))
    return latest_per_key(rows, ["order_id"], ["_updated_ts", "_ingested_at"])


def typed_state(latest: DataFrame) -> DataFrame:
    """The state columns of ranked order rows: times as instants."""
    return latest.select(
        "order_id",
        "customer_id",
        F.col("_order_ts").alias("order_ts"),
        "status",
        F.col("_updated_ts").alias("updated_ts"),
        "ingest_date",
        F.col("_ingested_at").alias("ingested_at"),
    )


def current_orders(raw: DataFrame) -> DataFrame:
    """Current state of every order across all delivered days."""
    return typed_state(latest_orders(raw))


def orders_as_of(raw: DataFrame, day: str) -> DataFrame:
    """State of every order as known at the end of landing day ``day``.

    Rows that landed later have no effect, even with an earlier version time.
    """
    return current_orders(raw.where(F.col("ingest_date") <= F.lit(day)))


def current_items(raw_items: DataFrame) -> DataFrame:
    """One row per ``order_item_id``: the copy that arrived last, arrival read as an instant."""
    rows = raw_items.select(*ITEM_STATE_COLUMNS).withColumn("_ingested_at", parse_instant("ingested_at"))
    latest = latest_of_few(rows, ["order_item_id"], ["_ingested_at"])
    return latest.select(
        "order_item_id",
        "order_id",
        "product_id",
        "qty",
        "unit_price",
        "ingest_date",
        F.col("_ingested_at").alias("ingested_at"),
    )


def merge_versions(state: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert a day's order versions into a current-state table.

    ``state`` has the state columns (times as instants); ``day_rows`` are
    delivered order rows. Per key, the day's latest version replaces the
    state row only when it ranks strictly higher; new keys are inserted and
    keys absent from the day keep their row. Merging the same day twice
    changes nothing.
    """
    incoming = typed_state(latest_orders(day_rows)).withColumn("_src", F.lit(1))
    existing = state.select(*STATE_COLUMNS).withColumn("_src", F.lit(0))
    both = existing.unionByName(incoming)
    rank = Window.partitionBy("order_id").orderBy(
        F.col("updated_ts").desc_nulls_last(), F.col("ingested_at").desc_nulls_last(), F.col("_src").asc()
    )
    return both.withColumn("_r", F.row_number().over(rank)).where("_r = 1").drop("_r", "_src")


def merge_items(state_items: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert a day's item copies into a current-items table.

    Per item id, the day's latest copy replaces the stored row only when it
    arrived strictly later; new items are inserted and items absent from the
    day keep their row, so merging the same day twice changes nothing.
    """
    incoming = current_items(day_rows).withColumn("_src", F.lit(1))
    existing = state_items.select(*ITEM_STATE_COLUMNS).withColumn("_src", F.lit(0))
    rank = Window.partitionBy("order_item_id").orderBy(F.col("ingested_at").desc_nulls_last(), F.col("_src").asc())
    both = existing.unionByName(incoming)
    return both.withColumn("_r", F.row_number().over(rank)).where("_r = 1").drop("_r", "_src")


def open_orders(state: DataFrame) -> DataFrame:
    """Orders whose status is neither SHIPPED nor CANCELLED nor null."""
    return state.where(is_open("status"))


# ------------------------------------------------------------ oracle SQL


_ORDER_TEXT = ("customer_id", "order_ts", "status", "updated_ts", "ingest_date", "run_id", "ingested_at", "source_system")
_ORDER_INSTANTS = ", ".join(f"{duck_instant(c)} AS _{c}" for c in ("order_ts", "updated_ts", "ingested_at"))


def current_orders_sql(where: str = "TRUE") -> str:
    """DuckDB SQL of :func:`current_orders` over ``raw_orders`` rows matching ``where``."""
    source = f"SELECT *, {_ORDER_INSTANTS} FROM raw_orders WHERE order_id IS NOT NULL AND ({where})"
    latest = duck_latest(
        source, ["order_id"], ["_updated_ts", "_ingested_at"], list(_ORDER_TEXT) + ["_order_ts", "_updated_ts", "_ingested_at"]
    )
    return (
        "SELECT order_id, customer_id, _order_ts AS order_ts, status, _updated_ts AS updated_ts, "
        f"ingest_date, _ingested_at AS ingested_at FROM ({latest})"
    )


CURRENT_ORDERS_SQL = current_orders_sql()

_ITEM_TEXT = ("order_id", "product_id", "qty", "unit_price", "ingest_date", "run_id", "ingested_at", "source_system")

CURRENT_ITEMS_SQL = (
    "SELECT order_item_id, order_id, product_id, qty, unit_price, ingest_date, _ingested_at AS ingested_at FROM ("
    + duck_latest(
        f"SELECT *, {duck_instant('ingested_at')} AS _ingested_at FROM raw_order_items",
        ["order_item_id"],
        ["_ingested_at"],
        list(_ITEM_TEXT) + ["_ingested_at"],
    )
    + ")"
)

LATEST_DAY_SQL = "(SELECT max(ingest_date) FROM raw_orders)"
PRIOR_DAY_SQL = f"(SELECT max(ingest_date) FROM raw_orders WHERE ingest_date < {LATEST_DAY_SQL})"

ORDERS_STATE_AS_OF_SQL = (
    "SELECT order_id, customer_id, order_ts, status, updated_ts, ingest_date FROM ("
    + current_orders_sql(f"ingest_date <= coalesce({PRIOR_DAY_SQL}, {LATEST_DAY_SQL})")
    + ")"
)

# Merging the latest day into the state of earlier days equals the state over all days.
CURRENT_STATE_MERGE_DAY_SQL = current_orders_sql(f"ingest_date <= {LATEST_DAY_SQL}")

NEXT_STATUS_SQL = (
    "SELECT order_id, status, CASE status WHEN 'CREATED' THEN 'PAID' WHEN 'PAID' THEN 'SHIPPED' "
    "WHEN 'SHIPPED' THEN 'SHIPPED' WHEN 'CANCELLED' THEN 'CANCELLED' ELSE 'CREATED' END AS next_status "
    f"FROM ({CURRENT_ORDERS_SQL})"
)
