"""Stand-in feed operators checked by their properties, and reproducibility across partitionings."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

from pyspark.sql import functions as F

from feed_tables import data_dir
from daybook import runners
from daybook.functions.times import parse_instant, utc_text
from daybook.operators import synth
from daybook.operators.lineage import stamp_ingest
from daybook.sources.tables import read_named


def test_synthesized_orders(spark):
    customers = read_named(spark, data_dir("sf0.001"), "customers")
    pool = {r[0] for r in customers.select("customer_id").collect()}
    df = synth.synthesize_orders(customers, "2026-02-01", 500, seed=7)
    rows = df.collect()
    assert len(rows) == 500
    assert len({r["order_id"] for r in rows}) == 500
    assert all(re.fullmatch(r"O20260201-[0-9a-f]{10}", r["order_id"]) for r in rows)
    assert all(r["customer_id"] in pool and r["status"] == "CREATED" for r in rows)
    start = dt.datetime(2026, 2, 1)
    for r in rows:
        assert start <= r["order_ts"] <= start + dt.timedelta(hours=22, minutes=59, seconds=59)
        assert 0 <= (r["updated_ts"] - r["order_ts"]).total_seconds() <= 600
    again = synth.synthesize_orders(customers.repartition(5), "2026-02-01", 500, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert synth.synthesize_orders(customers, "2026-02-01", 0, seed=7).count() == 0


def test_synthesized_items(spark):
    folder = data_dir("sf0.001")
    orders = read_named(spark, folder, "raw_orders")
    products = {r["product_id"]: r["unit_price"] for r in read_named(spark, folder, "products").collect()}
    rows = synth.synthesize_items(orders, read_named(spark, folder, "products"), seed=3).collect()
    per_order = collections.Counter(r["order_id"] for r in rows)
    expected_orders = {r[0] for r in orders.where("order_id IS NOT NULL").select("order_id").distinct().collect()}
    assert set(per_order) == expected_orders
    assert all(1 <= c <= 5 for c in per_order.values())
    assert len({r["order_item_id"] for r in rows}) == len(rows)
    assert all(re.fullmatch(r"OI-[0-9a-f]{12}", r["order_item_id"]) for r in rows)
    assert all(products[r["product_id"]] == r["unit_price"] and 1 <= r["qty"] <= 4 for r in rows)


def test_inject_duplicates_adds_exact_copies(spark):
    # Made-up rows for the test, with nulls and repeated rows among them.
    rows = [("a", 1), ("a", 1), ("b", None), (None, None), ("c", 3)] * 20
    df = spark.createDataFrame(rows, "k string, v int")
    out = synth.inject_duplicates(df, 0.1, seed=5).collect()
    assert len(out) == 100 + 10
    extra = collections.Counter(map(tuple, out)) - collections.Counter(rows)
    assert sum(extra.values()) == 10
    assert all(extra[r] <= collections.Counter(rows)[r] for r in extra)
    assert synth.inject_duplicates(df, 0.0, seed=5).count() == 100
    assert synth.inject_duplicates(df.limit(0), 0.5, seed=5).count() == 0
    again = synth.inject_duplicates(df.repartition(3), 0.1, seed=5).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter(map(tuple, out))


def test_inject_late_moves_both_times_together(spark):
    df = runners.inject_late(spark, data_dir("sf0.001"))
    raw = read_named(spark, data_dir("sf0.001"), "raw_orders").withColumns(
        {"order_ts": parse_instant("order_ts"), "updated_ts": parse_instant("updated_ts")}
    )
    assert df.count() == raw.count()
    before = collections.Counter((r["order_id"], r["ingest_date"], r["run_id"], r["status"]) for r in raw.collect())
    after = collections.Counter((r["order_id"], r["ingest_date"], r["run_id"], r["status"]) for r in df.collect())
    assert before == after
    shifted = raw.join(df, ["order_id", "ingest_date", "run_id", "status", "customer_id", "ingested_at", "source_system"])
    assert shifted.count() >= raw.count()


def test_sample_exact_size_and_reproducible(spark):
    folder = data_dir("sf0.001")
    orders = read_named(spark, folder, "raw_orders")
    k = orders.select("order_id").distinct().count()
    got = synth.sample_exact(orders, ["order_id"], 0.3, seed=11)
    ids = [r[0] for r in got.collect()]
    assert len(ids) == math.floor(k * 0.3) == len(set(ids))
    again = [r[0] for r in synth.sample_exact(orders.repartition(7), ["order_id"], 0.3, seed=11).collect()]
    assert sorted(ids, key=str) == sorted(again, key=str)
    assert synth.sample_exact(orders, ["order_id"], 0.0, seed=11).count() == 0


def test_derived_updates_advance_and_are_later(spark):
    folder = data_dir("sf0.001")
    orders = read_named(spark, folder, "raw_orders")
    day = runners.latest_landing_day(orders)
    recent = runners.lifecycle.lookback_open_orders(orders, day)
    updates = synth.derive_updates(recent, read_named(spark, folder, "customers"), day, 0.5, seed=9)
    joined = updates.alias("u").join(recent.alias("r"), F.col("u.order_id").eqNullSafe(F.col("r.order_id")))
    rows = joined.select("u.status", F.col("r.status").alias("prev"), "u.updated_ts", F.col("r.updated_ts").alias("prev_ts"), F.col("r.order_ts").alias("placed"), F.col("u.customer_id")).collect()
    assert len(rows) == math.floor(recent.count() * 0.5)
    step = {"CREATED": "PAID", "PAID": "SHIPPED"}
    for r in rows:
        assert r["status"] == step.get(r["prev"], "CREATED")
        base = max(t for t in (r["prev_ts"], r["placed"]) if t is not None) if (r["prev_ts"] or r["placed"]) else None
        if base is not None:
            assert r["updated_ts"] > base
        assert r["customer_id"]


def test_late_rows_keep_the_gap_between_their_times(spark):
    at = dt.datetime(2026, 1, 16, 12)
    # Orders made up for the test: one id each, updated an hour after they were placed.
    orders = spark.range(2000).select(
        F.col("id").alias("order_id"), F.lit(at).alias("order_ts"), F.lit(at + dt.timedelta(hours=1)).alias("updated_ts")
    )
    back = collections.Counter()
    for r in synth.inject_late(orders, rate=0.3).collect():
        assert r["updated_ts"] - r["order_ts"] == dt.timedelta(hours=1)
        back[at - r["order_ts"]] += 1
    assert set(back) == {dt.timedelta(days=n) for n in range(4)}
    assert 0.25 < 1 - back[dt.timedelta(0)] / 2000 < 0.35


def test_times_are_written_in_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2026-01-16T09:15:00.007Z", "2026-03-29T02:30:00.000Z", "2026-10-25T00:30:00.999Z", "1969-12-31T23:59:59.500Z", None]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").cast("timestamp").alias("at"))
        assert [r[0] for r in rows.select(utc_text(F.col("at"))).collect()] == texts
        now = F.lit("2026-01-16T09:15:00Z").cast("timestamp")
        stamped = stamp_ingest(spark.range(1), "2026-01-16", "r", "s", now).first()
        assert stamped["ingested_at"] == "2026-01-16T09:15:00.000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
