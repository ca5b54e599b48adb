"""Sales facts, withdrawn runs, masked copies and demand forecasts, against SQL, rebuilt tables and brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest

from daybook import upkeep
from daybook.functions.times import shift_day_text
from daybook.plans import facts, forecast, gold, history, masking, state, withdrawal
from daybook.session import fresh_folder
from daybook.sources.schemas import RAW_ITEMS, RAW_ORDERS
from daybook.sources.tables import read_named, read_table
from feed_tables import assert_same_rows, data_dir, duck_for, rows_of_spark

CASES = {"sales_facts": facts.SALES_FACTS_SQL, "withdraw_delivery_run": withdrawal.WITHDRAWN_ORDERS_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(upkeep, name)(spark, path), duck_for(path), CASES[name])


# ------------------------------------------------------------- withdrawal


def _rows(spark, tables: withdrawal.FeedTables) -> dict:
    past = lambda path, schema: rows_of_spark(read_table(spark, path, history.history_schema(schema)).drop("_loaded_at"))
    return {
        "orders": rows_of_spark(read_table(spark, tables.bronze_orders, RAW_ORDERS)),
        "items": rows_of_spark(read_table(spark, tables.bronze_order_items, RAW_ITEMS)),
        "order history": past(tables.orders_history, RAW_ORDERS),
        "item history": past(tables.order_items_history, RAW_ITEMS),
        "state": rows_of_spark(spark.read.parquet(tables.orders_state), state.STATE_COLUMNS),
        "revenue": rows_of_spark(spark.read.parquet(tables.daily_revenue), ["order_date", "orders", "items", "revenue"]),
    }


def _built(spark, orders, items) -> withdrawal.FeedTables:
    base = fresh_folder(spark, "withdrawal-test")
    tables = withdrawal.FeedTables(*[f"{base}/{name}" for name in withdrawal.FeedTables.__dataclass_fields__])
    withdrawal.build_tables(orders, items, tables)
    return tables


def test_tables_equal_a_rebuild_without_the_run_even_after_a_stop(spark, monkeypatch):
    path = data_dir("sf0.001")
    orders, items = read_named(spark, path, "raw_orders"), read_named(spark, path, "raw_order_items")
    run = duck_for(path).sql(withdrawal.LARGEST_RUN_SQL).fetchall()[0][0]
    tables = _built(spark, orders, items)
    before = _rows(spark, tables)
    assert withdrawal.withdraw_run(spark, tables, "no such run").count() == 0
    assert _rows(spark, tables) == before

    # The run stops before its orders leave bronze, as if the session had ended.
    whole = withdrawal.replace_partitions
    stop = lambda df, where, days: (_ for _ in ()).throw(KeyboardInterrupt) if where == tables.bronze_orders else whole(df, where, days)
    monkeypatch.setattr(withdrawal, "replace_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        withdrawal.withdraw_run(spark, tables, run)
    monkeypatch.undo()
    report = withdrawal.withdraw_run(spark, tables, run)
    assert report.count() == orders.where(orders.run_id == run).where("order_id IS NOT NULL").select("order_id").distinct().count()

    kept = [t.where(t.run_id != run) for t in (orders, items)]
    assert _rows(spark, tables) == _rows(spark, _built(spark, *kept))
    assert withdrawal.withdraw_run(spark, tables, run).count() == 0


def test_withdrawal_tells_removed_reverted_and_unchanged_orders(spark):
    at = "2026-01-0{}T10:00:00Z".format
    row = lambda order, status, day, run: (order, "C1", at(1), status, at(day), f"2026-01-0{day}", run, at(day), "shop")
    rows = [
        row("gone", "CREATED", 2, "bad"),
        row("back", "CREATED", 1, "good"), row("back", "PAID", 2, "bad"),
        row("same", "CREATED", 1, "bad"), row("same", "PAID", 2, "good"),
        row("other", "PAID", 1, "good"), row(None, "PAID", 2, "bad"),
    ]
    orders = spark.createDataFrame(rows, RAW_ORDERS)
    report = withdrawal.withdrawal_report(orders, orders.run_id.eqNullSafe("bad"))
    assert {tuple(r) for r in report.collect()} == {
        ("gone", "removed", "CREATED", None), ("back", "reverted", "PAID", "CREATED"), ("same", "unchanged", "PAID", "PAID")
    }


# ---------------------------------------------------------------- masking

#: Made up for these tests.
KEYS = (b"first test key", b"k" * 100)


@pytest.mark.parametrize("key", KEYS)
def test_pseudonyms_are_keyed_hashes(spark, key):
    ids = ["C0000000001", "C0000000001 ", "é", "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    got = rows.select("customer_id", masking.pseudonym(spark, rows.customer_id, key)).collect()
    want = {i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest() if i else i for i in ids}
    assert {r[0]: r[1] for r in got} == want


def test_key_is_in_no_plan(spark):
    rows = spark.createDataFrame([("C1",)], "customer_id string")
    hidden = rows.select(masking.pseudonym(spark, rows.customer_id, KEYS[0]))
    plan = hidden._jdf.queryExecution().toString().lower()
    for pad in (0, 0x36, 0x5C):
        text = bytes(b ^ pad for b in KEYS[0])
        assert text.hex() not in plan and text.decode("latin-1").lower() not in plan
    with pytest.raises(ValueError):
        masking.pseudonym(spark, rows.customer_id, b"")


def test_masked_copy_keeps_rows_and_joins(spark):
    path = data_dir("odd")
    original = [read_named(spark, path, t) for t in ("raw_orders", "raw_order_items", "customers")]
    root = f"{fresh_folder(spark, 'masked-test')}/shop"
    masking.copy_masked(masking.ShopTables(*original), root, KEYS[0])
    copy = [read_table(spark, f"{root}/{t}", rows.schema) for t, rows in zip(("orders", "order_items", "customers"), original)]
    assert rows_of_spark(copy[1]) == rows_of_spark(original[1])
    for i in (0, 2):
        others = [c for c in original[i].columns if c != "customer_id"]
        assert rows_of_spark(copy[i], others) == rows_of_spark(original[i], others)
    known = {r[0] for t in (original[0], original[2]) for r in t.select("customer_id").collect()} - {None, ""}
    masked = {r[0] for t in (copy[0], copy[2]) for r in t.select("customer_id").collect()} - {None, ""}
    assert len(masked) == len(known) and not masked & known
    per_country = lambda t: Counter(r[0] for r in t[0].join(t[2], "customer_id").select("country_code").collect())
    assert per_country(copy) == per_country(original)
    with pytest.raises(FileExistsError):
        masking.copy_masked(masking.ShopTables(*original), root, KEYS[0])


# --------------------------------------------------------------- forecast


def _forecast(df) -> dict:
    return {(r["product_id"], r["forecast_date"]): r["forecast_units"] for r in df.collect()}


def test_forecast_follows_weekdays_growth_and_shares(spark):
    start, day = dt.date(2026, 1, 5), "2026-01-26"
    units = lambda product, i: {"a": 3, "b": 1}[product] * (10 + i % 7) * 2 ** (i // 7)
    sales = [(start + dt.timedelta(i), p, units(p, i)) for i in range(21) for p in "ab"] + [(start, "a", None), (dt.date(2025, 1, 1), "a", 999)]
    products = spark.createDataFrame([("a",), ("b",), ("never sold",)], "product_id string")
    schema = "order_date date, product_id string, units bigint"
    got = _forecast(forecast.demand_forecast(spark.createDataFrame(sales, schema), products, day, weeks=3))
    ahead = [dt.date.fromisoformat(day) + dt.timedelta(j) for j in range(7)]
    want = {(p, d): units(p, 21 + j) for p in "ab" for j, d in enumerate(ahead)} | {("never sold", d): 0 for d in ahead}
    assert got == pytest.approx(want)
    nothing = _forecast(forecast.demand_forecast(spark.createDataFrame([], schema), products, day))
    assert set(nothing) == set(want) and set(nothing.values()) == {0.0}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_week(spark, folder):
    orders, items, products = (read_named(spark, data_dir(folder), t) for t in ("raw_orders", "raw_order_items", "products"))
    sold = lambda o, i: {(r["product_id"], r["order_date"]): r["units"] for r in gold.product_sales_daily(state.current_orders(o), state.current_items(i)).collect()}
    actual = sold(orders, items)
    first, last = orders.selectExpr("min(ingest_date)", "max(ingest_date)").first()
    for day in (shift_day_text(first, 14), shift_day_text(last, -6)):
        got = _forecast(forecast.forecast_from_feeds(orders, items, products, day))
        known = sold(orders.where(orders.ingest_date < day), items.where(items.ingest_date < day))
        assert len(got) == 7 * products.count()
        ours = sum((v - actual.get(k, 0)) ** 2 for k, v in got.items())
        naive = sum((known.get((p, d - dt.timedelta(7)), 0) - actual.get((p, d), 0)) ** 2 for p, d in got)
        assert ours <= 0.8 * naive


def test_sales_facts_take_on_catalog_texts_after_their_shuffles(spark, capsys):
    orders = spark.createDataFrame([], "order_id string, order_ts timestamp, status string, customer_id string")
    items = spark.createDataFrame([], RAW_ITEMS)
    customers = spark.createDataFrame([], "customer_id string, country_code string, segment string")
    products = spark.createDataFrame([], "product_id string, product_name string, category string")
    facts.sales_facts(orders, items, customers, products).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join [product_id") < plan.index("REBALANCE")


def test_current_items_rank_only_items_that_came_again(spark, capsys):
    at = lambda hour: f"2026-01-16T{hour:02d}:00:00Z"
    rows = [(i, "o", "p", qty, 1.0, "2026-01-16", "run", at(hour), "shop") for i, qty, hour in (("a", 1, 9), ("b", 2, 9), ("b", 3, 11), ("b", 4, 10))]
    current = state.current_items(spark.createDataFrame(rows, RAW_ITEMS))
    assert {r["order_item_id"]: r["qty"] for r in current.collect()} == {"a": 1, "b": 3}
    current.explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and plan.index("Union") < plan.index("Window")
