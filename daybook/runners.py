"""Ready-to-run jobs over a folder of feed tables.

Each function takes a Spark session and a folder holding the feed tables as
Parquet (``raw_orders.parquet``, ``raw_order_items.parquet``,
``products.parquet``, ``customers.parquet``, ``feed_runs.parquet``,
``landing_lines.parquet``, ``events.parquet``) and returns the job's result
as a DataFrame. Jobs that write tables write them under a new folder inside
the session's checkpoint root and return what they wrote, read back.

Parameters a scheduler would pass are taken from the data itself: the
process date is the latest landing day present, a backfill covers every
landing day present, and seeds are fixed so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.status import next_status as next_status_of
from daybook.functions.times import duck_instant, parse_instant, shift_day_text
from daybook.operators import guards, versions
from daybook.operators import synth
from daybook.plans import gold, history, landing_day, lifecycle, quality, restatements, sketches, state
from daybook.session import fresh_folder
from daybook.sources import landing, schemas
from daybook.sources.partitions import update_report
from daybook.sources.tables import read_named, read_table

SEED = 42


# ----------------------------------------------------------------- inputs


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "raw_orders")


def raw_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "raw_order_items")


def latest_landing_day(raw: DataFrame) -> str:
    """The newest ``ingest_date`` present: the day a daily run would process."""
    return raw.agg(F.max("ingest_date")).first()[0]


def landing_range(raw: DataFrame) -> tuple[str, str]:
    """First and last ``ingest_date`` present."""
    row = raw.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    return row[0], row[1]


# ----------------------------------------------------------------- bronze


def _bronze(spark: SparkSession, raw: DataFrame, dataset: str, schema) -> DataFrame:
    day = latest_landing_day(raw)
    path = fresh_folder(spark, f"bronze-{dataset}")
    history.ingest_bronze(raw, path, day, dataset=dataset)
    return read_table(spark, path, schema, day=day)


def bronze_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders after loading the latest landing day."""
    return _bronze(spark, raw_orders(spark, folder), "orders", schemas.RAW_ORDERS)


def bronze_ingest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze items after loading the latest landing day."""
    return _bronze(spark, raw_items(spark, folder), "order_items", schemas.RAW_ITEMS)


# ----------------------------------------------------------------- silver


def _history_day(spark: SparkSession, raw: DataFrame, keys, order_by, bronze_schema) -> DataFrame:
    day = latest_landing_day(raw)
    path = fresh_folder(spark, "history")
    history.build_history(raw, path, day, keys=keys, order_by=order_by)
    return read_table(spark, path, history.history_schema(bronze_schema), day=day)


def silver_history_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order history of the latest landing day."""
    return _history_day(
        spark, raw_orders(spark, folder), history.ORDER_KEYS, history.ORDER_VERSION_ORDER, schemas.RAW_ORDERS
    )


def silver_history_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item history of the latest landing day."""
    return _history_day(
        spark, raw_items(spark, folder), history.ITEM_KEYS, history.ITEM_VERSION_ORDER, schemas.RAW_ITEMS
    )


def landed_day_to_history(spark: SparkSession, folder: str) -> DataFrame:
    """Order history of the latest landing day, taken from JSON files through bronze."""
    raw = raw_orders(spark, folder)
    day = latest_landing_day(raw)
    base = fresh_folder(spark, "landed-day")
    history.land_and_build(raw, day, f"{base}/landing", f"{base}/bronze", f"{base}/history")
    return read_table(spark, f"{base}/history", history.history_schema(schemas.RAW_ORDERS), day=day)


def _backfill(spark: SparkSession, raw: DataFrame, keys, order_by, bronze_schema) -> DataFrame:
    start, end = landing_range(raw)
    path = fresh_folder(spark, "history")
    history.backfill_history(raw, path, start, end, keys=keys, order_by=order_by)
    return read_table(spark, path, history.history_schema(bronze_schema))


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Order history rebuilt over every landing day present, in one pass."""
    return _backfill(
        spark, raw_orders(spark, folder), history.ORDER_KEYS, history.ORDER_VERSION_ORDER, schemas.RAW_ORDERS
    )


def history_backfill_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item history rebuilt over every landing day present, in one pass."""
    return _backfill(
        spark, raw_items(spark, folder), history.ITEM_KEYS, history.ITEM_VERSION_ORDER, schemas.RAW_ITEMS
    )


def version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order history rows of orders with several history rows, newest first."""
    return history.audit_versions(history_backfill(spark, folder))


def version_audit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 rows of the version audit with the audit's total row count."""
    return history.audit_preview(version_audit(spark, folder))


# ------------------------------------------------------------------ state


def current_state_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order, written as a new table and read back."""
    path = fresh_folder(spark, "current-orders")
    state.current_orders(raw_orders(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_state_items(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per order item, written as a new table and read back."""
    path = fresh_folder(spark, "current-items")
    state.current_items(raw_items(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orders_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Order state as known at the end of the day before the latest landing day."""
    raw = raw_orders(spark, folder)
    day = latest_landing_day(raw)
    prior = raw.where(F.col("ingest_date") < F.lit(day)).agg(F.max("ingest_date")).first()[0] or day
    return state.orders_as_of(raw, prior).drop("ingested_at")


def current_state_merge_day(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest landing day into the state built from all earlier days."""
    raw = raw_orders(spark, folder)
    day = latest_landing_day(raw)
    base = fresh_folder(spark, "state")
    state.current_orders(raw.where(F.col("ingest_date") < F.lit(day))).write.parquet(f"{base}/before")
    before = spark.read.parquet(f"{base}/before")
    merged = state.merge_versions(before, raw.where((F.col("ingest_date") == F.lit(day))))
    merged.write.parquet(f"{base}/after")
    return spark.read.parquet(f"{base}/after").select(*state.STATE_COLUMNS)


def current_state_items_merge_day(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest landing day of items into the current items built from all earlier days."""
    items = raw_items(spark, folder)
    day = latest_landing_day(items)
    base = fresh_folder(spark, "item-state")
    state.current_items(items.where(F.col("ingest_date") < F.lit(day))).write.parquet(f"{base}/before")
    before = spark.read.parquet(f"{base}/before")
    merged = state.merge_items(before, items.where(F.col("ingest_date") == F.lit(day)))
    merged.write.parquet(f"{base}/after")
    return spark.read.parquet(f"{base}/after").select(*state.ITEM_STATE_COLUMNS)


def next_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current status and the next status of its life cycle."""
    current = state.current_orders(raw_orders(spark, folder))
    return current.select("order_id", "status", next_status_of("status").alias("next_status"))


# ------------------------------------------------------------------- gold


def _state_and_items(spark: SparkSession, folder: str):
    return state.current_orders(raw_orders(spark, folder)), state.current_items(raw_items(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gold.order_totals(*_state_and_items(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order date, written to a gold table (changed dates replaced) and read back."""
    path = fresh_folder(spark, "gold-daily-revenue")
    revenue = gold.daily_revenue(*_state_and_items(spark, folder))
    update_report(revenue, path, "order_date")
    return spark.read.parquet(path).select("order_date", "orders", "items", "revenue")


def product_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return gold.product_sales_daily(*_state_and_items(spark, folder))


def category_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    products = read_named(spark, folder, "products")
    return gold.category_revenue_daily(gold.product_sales_daily(*_state_and_items(spark, folder)), products)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    products = read_named(spark, folder, "products")
    return gold.top_products_by_revenue(gold.product_sales_daily(*_state_and_items(spark, folder)), products)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gold.customer_order_summary(*_state_and_items(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_named(spark, folder, "customers")
    return gold.top_customers_by_spend(gold.customer_order_summary(*_state_and_items(spark, folder)), customers)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_named(spark, folder, "customers")
    return gold.revenue_by_country(*_state_and_items(spark, folder), customers)


def price_mismatch_items(spark: SparkSession, folder: str) -> DataFrame:
    products = read_named(spark, folder, "products")
    return gold.price_mismatch_items(state.current_items(raw_items(spark, folder)), products)


# ------------------------------------------------------- checks and types


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    return guards.conform_orders(raw_orders(spark, folder))


def conform_items(spark: SparkSession, folder: str) -> DataFrame:
    return guards.conform_items(raw_items(spark, folder))


def batch_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the latest landing day of each feed may be loaded."""
    orders = raw_orders(spark, folder)
    day = latest_landing_day(orders)
    return guards.guard_verdicts({"orders": orders, "order_items": raw_items(spark, folder)}, day)


def parse_feed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every time text of the order feed next to the instant it reads as."""
    return raw_orders(spark, folder).select(
        "order_id",
        F.col("order_ts").alias("order_ts_text"),
        parse_instant("order_ts").alias("order_ts"),
        F.col("updated_ts").alias("updated_ts_text"),
        parse_instant("updated_ts").alias("updated_ts"),
        F.col("ingested_at").alias("ingested_at_text"),
        parse_instant("ingested_at").alias("ingested_at"),
    )


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys with more than one row on the same landing day."""
    return versions.repeated_keys(raw_orders(spark, folder), ["order_id", "ingest_date"])


def rows_with_repeated_key(spark: SparkSession, folder: str) -> DataFrame:
    """All order rows whose (order_id, ingest_date) occurs more than once."""
    return versions.rows_with_repeated_key(raw_orders(spark, folder), ["order_id", "ingest_date"])


def latest_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The latest event of each user: the latest-version rule applied to another feed."""
    events = read_named(spark, folder, "events").select("user_id", "event_id", "ts", "event_type", "value")
    return versions.latest_per_key(events, ["user_id"], ["ts", "event_id"])


# ---------------------------------------------------------------- quality


def feed_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_counts_per_day(raw_orders(spark, folder), raw_items(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_rows(raw_orders(spark, folder), raw_items(spark, folder))


def dq_results(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every landed day, stored in a quality table and read back."""
    path = fresh_folder(spark, "dq-results")
    results = quality.dq_results(
        raw_orders(spark, folder), raw_items(spark, folder), read_named(spark, folder, "landing_lines")
    )
    quality.write_dq_results(results, path)
    return spark.read.schema(
        "check_name string, value bigint, dataset string, ingest_date string"
    ).parquet(path).select("dataset", "ingest_date", "check_name", "value")


def id_format_check(spark: SparkSession, folder: str) -> DataFrame:
    tables = {t: read_named(spark, folder, t) for t in ("raw_orders", "raw_order_items", "customers", "products")}
    return quality.id_format_check(tables)


def hot_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hot_keys_report(raw_orders(spark, folder), raw_items(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(raw_orders(spark, folder))


def redelivered_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_versions(raw_orders(spark, folder))


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_order_arrivals(raw_orders(spark, folder))


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_items(raw_items(spark, folder), raw_orders(spark, folder))


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_without_items(raw_orders(spark, folder), raw_items(spark, folder))


def run_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_log_reconciliation(read_named(spark, folder, "feed_runs"), raw_orders(spark, folder))


# -------------------------------------------------------------- lifecycle


def order_status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.order_status_intervals(raw_orders(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.status_transitions(raw_orders(spark, folder))


def invalid_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.invalid_status_transitions(raw_orders(spark, folder))


def open_orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.open_orders_per_day(raw_orders(spark, folder))


def stuck_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders open at the end of the latest landing day although placed more than three days before."""
    orders = raw_orders(spark, folder)
    return lifecycle.stuck_open_orders(orders, latest_landing_day(orders), 3)


def lookback_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders open going into the latest landing day (latest version first, then open only)."""
    orders = raw_orders(spark, folder)
    return lifecycle.lookback_open_orders(orders, latest_landing_day(orders))


def lookback_open_orders_filter_first(spark: SparkSession, folder: str) -> DataFrame:
    """The same lookback with terminal rows dropped before the latest version is picked."""
    orders = raw_orders(spark, folder)
    return lifecycle.lookback_open_orders(orders, latest_landing_day(orders), filter_first=True)


def hourly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.hourly_order_counts(state.current_orders(raw_orders(spark, folder)))


# ---------------------------------------------------------------- landing


def _landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "landing_lines")


def _load_landing(spark: SparkSession, folder: str) -> dict[str, str]:
    base = fresh_folder(spark, "landing-load")
    paths = {"orders": f"{base}/orders", "order_items": f"{base}/order_items", "quarantine": f"{base}/quarantine"}
    landing.load_landing_lines(
        _landing_lines(spark, folder),
        {"orders": paths["orders"], "order_items": paths["order_items"]},
        paths["quarantine"],
    )
    return paths


_ORDERS_LOADED = (
    "line_id bigint, order_id string, customer_id string, order_ts timestamp, status string, "
    "updated_ts timestamp, run_id string, ingested_at timestamp, source_system string, ingest_date string"
)
_ITEMS_LOADED = (
    "line_id bigint, order_item_id string, order_id string, product_id string, qty bigint, unit_price double, "
    "run_id string, ingested_at timestamp, source_system string, ingest_date string"
)


def landing_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows of the second source's good lines (rejects go to quarantine in the same run)."""
    path = _load_landing(spark, folder)["orders"]
    return spark.read.schema(_ORDERS_LOADED).parquet(path).select("line_id", *schemas.ORDER_COLUMNS)


def landing_items_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed item rows of the second source's good lines (rejects go to quarantine in the same run)."""
    path = _load_landing(spark, folder)["order_items"]
    return spark.read.schema(_ITEMS_LOADED).parquet(path).select("line_id", *schemas.ITEM_COLUMNS)


def landing_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that cannot be loaded, with its reason, as stored in the quarantine table."""
    path = _load_landing(spark, folder)["quarantine"]
    return spark.read.schema(
        "line_id bigint, file_name string, line_no int, line string, reason string, dataset string, ingest_date string"
    ).parquet(path).select("line_id", "dataset", "ingest_date", "file_name", "line_no", "line", "reason")


def landing_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    return landing.undeclared_fields(_landing_lines(spark, folder))


def landing_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    return landing.infer_day_schemas(_landing_lines(spark, folder))


def combined_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The main order feed and the second source's good order lines as one typed feed."""
    main = guards.conform_orders(raw_orders(spark, folder)).select(*schemas.ORDER_COLUMNS)
    second = landing.good_lines(landing.parse_lines(_landing_lines(spark, folder), "orders"), "orders")
    return main.unionByName(second.drop("line_id"))


def write_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest day of the order feed as JSON lines and read the folder back as text."""
    orders = raw_orders(spark, folder)
    day = latest_landing_day(orders)
    root = fresh_folder(spark, "landing")
    landing.write_landing(orders.where(F.col("ingest_date") == F.lit(day)), root, "orders", day)
    return landing.read_landing(spark, root, "orders", day, landing.orders_text_schema())


# ------------------------------------------------------------ oracle SQL
# DuckDB statements for the jobs defined in this module.

PARSE_FEED_TIMES_SQL = (
    "SELECT order_id, order_ts AS order_ts_text, " + duck_instant("order_ts") + " AS order_ts, "
    "updated_ts AS updated_ts_text, " + duck_instant("updated_ts") + " AS updated_ts, "
    "ingested_at AS ingested_at_text, " + duck_instant("ingested_at") + " AS ingested_at FROM raw_orders"
)

REPEATED_KEYS_SQL = (
    "SELECT order_id, ingest_date, count(*) AS count FROM raw_orders GROUP BY 1, 2 HAVING count(*) >= 2"
)

ROWS_WITH_REPEATED_KEY_SQL = (
    "SELECT r.* FROM raw_orders r JOIN (SELECT order_id, ingest_date FROM raw_orders WHERE order_id IS NOT NULL "
    "AND ingest_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) k "
    "ON r.order_id = k.order_id AND r.ingest_date = k.ingest_date"
)

LATEST_EVENT_PER_USER_SQL = versions.duck_latest(
    "SELECT user_id, event_id, ts, event_type, value FROM events",
    ["user_id"],
    ["ts", "event_id"],
    ["event_id", "ts", "event_type", "value"],
)


# -------------------------------------------------------------- estimates


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(state.current_orders(raw_orders(spark, folder)))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(*_state_and_items(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(state.current_items(raw_items(spark, folder)))


def fulfillment_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.fulfillment_latency_quantiles(raw_orders(spark, folder))


def daily_revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue restatements of every landing day, stored in a gold audit table and read back."""
    path = fresh_folder(spark, "gold-restatements")
    restatements.store_restatements(
        restatements.revenue_restatements(raw_orders(spark, folder), raw_items(spark, folder)), path
    )
    return spark.read.schema(
        "order_date date, orders bigint, revenue decimal(18,2), revenue_change decimal(18,2), as_of string"
    ).parquet(path).select("order_date", "as_of", "orders", "revenue", "revenue_change")


# -------------------------------------------------------------- synthesis


def sample_exact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """An exact 10% sample of distinct order ids (seed 42)."""
    return synth.sample_exact(raw_orders(spark, folder), ["order_id"], 0.1, SEED)


def synthesize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many stand-in new orders as there are customers, on the day after the latest landing day."""
    customers = read_named(spark, folder, "customers")
    day = shift_day_text(latest_landing_day(raw_orders(spark, folder)), 1)
    return synth.synthesize_orders(customers, day, customers.count(), SEED)


def synthesize_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in items for every delivered order id."""
    return synth.synthesize_items(raw_orders(spark, folder), read_named(spark, folder, "products"), SEED)


def inject_late(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed with 3% of rows moved back one to three days."""
    typed = raw_orders(spark, folder).withColumns(
        {"order_ts": parse_instant("order_ts"), "updated_ts": parse_instant("updated_ts")}
    )
    return synth.inject_late(typed, 0.03, 3, SEED)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The item feed with exact copies of 2% of its rows appended."""
    return synth.inject_duplicates(raw_items(spark, folder), 0.02, SEED)


def derive_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Next versions for 20% of the orders open going into the latest landing day."""
    orders = raw_orders(spark, folder)
    day = latest_landing_day(orders)
    recent = lifecycle.lookback_open_orders(orders, day)
    return synth.derive_updates(recent, read_named(spark, folder, "customers"), day, 0.2, SEED)


def land_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the day after the latest landing day (as many new orders as the latest day had) and read it back."""
    import datetime as dt
    import uuid

    orders = raw_orders(spark, folder)
    latest = latest_landing_day(orders)
    day = shift_day_text(latest, 1)
    new_count = orders.where((F.col("ingest_date") == latest) & (F.col("status") == "CREATED")).count()
    base = fresh_folder(spark, "land-day")
    read_named(spark, folder, "feed_runs").write.parquet(f"{base}/run_log")
    landing_day.land_day(
        read_named(spark, folder, "customers"),
        read_named(spark, folder, "products"),
        orders,
        f"{base}/landing",
        f"{base}/run_log",
        day,
        str(uuid.uuid5(uuid.NAMESPACE_URL, f"daybook-run/{day}/{SEED}")),
        dt.datetime.fromisoformat(f"{day}T23:05:00"),
        landing_day.FeedSettings(new_orders=new_count, update_rate=0.1, seed=SEED),
    )
    return landing.read_landing(spark, f"{base}/landing", "orders", day, landing.orders_text_schema())


# ------------------------------------------------------------ range runs


def daily_run_range(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze load then history build for each landing day in order, as a scheduler runs them."""
    orders = raw_orders(spark, folder)
    start, end = landing_range(orders)
    base = fresh_folder(spark, "daily-range")
    history.run_daily_range(orders, f"{base}/bronze", f"{base}/history", start, end)
    return read_table(spark, f"{base}/history", history.history_schema(schemas.RAW_ORDERS)).drop("_loaded_at")
