"""Landing a whole stand-in day: counts, ids, late rows, duplicates and the run-log row."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from daybook import runners
from daybook.functions.times import parse_instant
from daybook.plans.landing_day import FeedSettings, land_day
from daybook.plans.lifecycle import lookback_open_orders
from daybook.session import fresh_folder
from daybook.sources import landing, run_log
from daybook.sources.schemas import RAW_ITEMS
from daybook.sources.tables import read_named
from feed_tables import data_dir

DAY, RUN, NOW = "2026-02-01", "run-made-up", dt.datetime(2026, 2, 1, 23, 5)


def test_landed_day_has_what_the_settings_ask_for(spark):
    folder, base = data_dir("sf0.001"), fresh_folder(spark, "landed-day-test")
    orders = runners.raw_orders(spark, folder)
    read_named(spark, folder, "feed_runs").write.parquet(f"{base}/log")
    logged = run_log.read_run_log(spark, f"{base}/log").count()
    settings = FeedSettings(new_orders=400, update_rate=0.5, late_rate=0.1, dup_rate=0.05, seed=3)
    customers, products = read_named(spark, folder, "customers"), read_named(spark, folder, "products")
    counts = land_day(customers, products, orders, f"{base}/landing", f"{base}/log", DAY, RUN, NOW, settings)

    landed = landing.read_landing(spark, f"{base}/landing", "orders", DAY, landing.orders_text_schema())
    rows = [r.asDict() for r in landed.withColumn("placed", parse_instant("order_ts").cast("date")).collect()]
    different = {tuple(sorted(r.items(), key=lambda x: x[0])) for r in rows}
    new = [dict(r) for r in different if dict(r)["order_id"].startswith("O20260201-")]
    assert len(new) == len({r["order_id"] for r in new}) == counts["new_orders"] == 400
    assert all(re.fullmatch(r"O20260201-[0-9a-f]{10}", r["order_id"]) and r["status"] == "CREATED" for r in new)

    late = Counter((dt.date(2026, 2, 1) - r["placed"]).days for r in new)
    assert set(late) <= {0, 1, 2, 3} and 15 <= 400 - late[0] <= 70

    was_open = {r["order_id"]: r["status"] for r in lookback_open_orders(orders, DAY).collect()}
    updates = [dict(r) for r in different if not dict(r)["order_id"].startswith("O20260201-")]
    assert len(updates) == counts["num_updates"] > 0
    assert all(r["order_id"] in was_open and r["status"] != was_open[r["order_id"]] for r in updates)

    extra = len(rows) - len(different)
    assert extra == int(0.05 * (400 + len(updates)))
    assert {(r["ingest_date"], r["run_id"], r["ingested_at"]) for r in rows} == {(DAY, RUN, "2026-02-01T23:05:00.000Z")}

    items = landing.read_landing(spark, f"{base}/landing", "order_items", DAY, RAW_ITEMS).distinct().collect()
    per_order = Counter(r["order_id"] for r in items)
    assert set(per_order) == {r["order_id"] for r in new} and set(per_order.values()) == {1, 2, 3, 4, 5}
    assert len({r["order_item_id"] for r in items}) == len(items)

    log = run_log.read_run_log(spark, f"{base}/log")
    assert log.count() == logged + 1
    row = log.where(log["run_id"] == RUN).first()
    assert (row["process_date"], row["new_orders"], row["num_updates"], row["late_rate"], row["dup_rate"]) == (DAY, 400, len(updates), 0.1, 0.05)


def test_inferred_schemas_follow_each_days_objects(spark):
    """Lines made up for the test: a number on one day, text on the next, and a line that is no object."""
    lines = [(1, "orders", "2026-01-01", '{"a": 1}'), (2, "orders", "2026-01-01", "[1]"), (3, "orders", "2026-01-01", '{"b": {"c": "x"}}')]
    lines += [(4, "orders", "2026-01-02", '{"a": "1"}'), (5, "orders", "2026-01-02", "  ")]
    table = spark.createDataFrame(lines, "line_id long, dataset string, ingest_date string, line string")
    got = {r["ingest_date"]: (r["inferred_schema"], r["lines"], r["object_lines"]) for r in landing.infer_day_schemas(table).collect()}
    assert got == {
        "2026-01-01": ("OBJECT<a: BIGINT, b: OBJECT<c: STRING>>", 3, 2),
        "2026-01-02": ("OBJECT<a: STRING>", 1, 1),
    }
