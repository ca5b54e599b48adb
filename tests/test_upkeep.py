"""Jobs that look after stored tables: results against SQL or brute force, and runs that stop midway."""

from __future__ import annotations

import json
import os
from collections import Counter
from itertools import combinations

import pytest

from daybook import upkeep
from daybook.functions.times import parse_instant
from daybook.operators.versions import latest_per_key
from daybook.plans import activity, arrivals, baskets, changes, erasure, history, nightly
from daybook.session import fresh_folder
from daybook.sources import compaction, growing, landing, replay
from daybook.sources.schemas import RAW_ITEMS, RAW_ORDERS
from daybook.sources.tables import read_named, read_table
from feed_tables import assert_same_rows, data_dir, duck_for, rows_of_spark

CASES = {
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_change_feed": changes.ORDER_CHANGE_FEED_SQL,
    "item_arrival_status": arrivals.ITEM_ARRIVAL_STATUS_SQL,
    "nightly_run_both_sources": nightly.BOTH_SOURCES_REVENUE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path = data_dir(folder)
    assert_same_rows(getattr(upkeep, name)(spark, path), duck_for(path), CASES[name])


# ---------------------------------------------------------------- baskets


def test_large_baskets_are_paired_in_blocks(spark):
    orders = {"big": [f"p{i:02d}" for i in range(40)], "small": ["p01", "p02", "p02"], "one": ["p01"]}
    rows = [(o, p) for o, products in orders.items() for p in products] + [(None, "p01"), ("one", None)]
    got = baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block=7)
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(set(products)), 2))
    each = Counter(p for products in orders.values() for p in set(products))
    want = {(a, b): (n, each[a], each[b], pytest.approx(n * 3 / (each[a] * each[b]))) for (a, b), n in pairs.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want


# ------------------------------------------------------------ change feed


def test_applying_the_feed_gives_the_current_state(spark):
    orders = read_named(spark, data_dir("odd"), "raw_orders")
    feed = changes.order_change_feed(orders).cache()
    cut = "2026-01-12"
    state = changes.apply_changes(feed.select("order_id", *changes.VALUES).limit(0), feed.where(f"ingest_date <= '{cut}'"))
    state = changes.apply_changes(state, feed.where(f"ingest_date > '{cut}'"))
    times = ("order_ts", "updated_ts", "ingested_at")
    typed = orders.where("order_id IS NOT NULL").withColumns({c: parse_instant(c) for c in times})
    current = latest_per_key(typed, ["order_id"], ["updated_ts", "ingested_at", "status", "customer_id", "order_ts"])
    assert rows_of_spark(state) == rows_of_spark(current, ["order_id", *changes.VALUES])
    feed.unpersist()


# ---------------------------------------------------------------- erasure


def _files_with(folder: str, text: str) -> list[str]:
    import pyarrow.parquet as pq

    found = []
    for where, _, names in os.walk(folder.removeprefix("file:")):
        found += [n for n in names if n.endswith(".parquet") and text in str(pq.ParquetFile(f"{where}/{n}").read().to_pylist())]
    return found


def _table_rows(spark, tables: erasure.CustomerTables) -> dict:
    orders, items = read_table(spark, tables.bronze_orders, RAW_ORDERS), read_table(spark, tables.bronze_order_items, RAW_ITEMS)
    past = lambda path, schema: rows_of_spark(read_table(spark, path, history.history_schema(schema)).drop("_loaded_at"))
    rebuilt = lambda rows, *how: rows_of_spark(history.stamp_load(history.history_rows(rows, *how), rows["ingest_date"]).drop("_loaded_at"))
    return {
        "orders": rows_of_spark(orders),
        "items": rows_of_spark(items),
        "histories": [past(tables.orders_history, RAW_ORDERS), past(tables.order_items_history, RAW_ITEMS)],
        "rebuilt": [
            rebuilt(orders, history.ORDER_KEYS, history.ORDER_VERSION_ORDER),
            rebuilt(items, history.ITEM_KEYS, history.ITEM_VERSION_ORDER),
        ],
    }


def test_erased_customer_leaves_no_trace_even_after_a_stop(spark, monkeypatch):
    path = data_dir("sf0.001")
    tables = upkeep.stored_customer_tables(spark, path)
    orders, items = rows_of_spark(read_named(spark, path, "raw_orders")), rows_of_spark(read_named(spark, path, "raw_order_items"))
    columns = read_named(spark, path, "raw_orders").columns
    at = {c: columns.index(c) for c in columns}
    who = Counter(r[at["customer_id"]] for r in orders if r[at["customer_id"]]).most_common(3)[-1][0]
    theirs = {r[at["order_id"]] for r in orders if r[at["customer_id"]] == who} - {None}
    item_order = read_named(spark, path, "raw_order_items").columns.index("order_id")

    # The run stops before the last table, as if the session had ended.
    whole = erasure.replace_partitions
    stop = lambda df, where, days: (_ for _ in ()).throw(KeyboardInterrupt) if where == tables.bronze_orders else whole(df, where, days)
    monkeypatch.setattr(erasure, "replace_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_customer(spark, tables, who)
    monkeypatch.undo()
    erasure.erase_customer(spark, tables, who)

    now = _table_rows(spark, tables)
    assert now["orders"] == [r for r in orders if r[at["customer_id"]] != who and r[at["order_id"]] not in theirs]
    assert now["items"] == [r for r in items if r[item_order] not in theirs]
    assert now["histories"] == now["rebuilt"]
    for folder in vars(tables).values():
        assert not _files_with(folder, who)
    assert all(r["rows_removed"] == 0 for r in erasure.erase_customer(spark, tables, who).collect())


def test_erasure_reports_every_table(spark):
    report = {r["table_name"]: r for r in upkeep.erase_customer(spark, data_dir("sf0.001")).collect()}
    assert set(report) == set(erasure.CustomerTables.__dataclass_fields__)
    assert all(r["rows_before"] - r["rows_removed"] == r["rows_after"] for r in report.values())
    assert report["customers"]["rows_removed"] == 1 and report["bronze_orders"]["rows_removed"] > 0


# ------------------------------------------------------------- compaction


def _small_files(spark) -> tuple[str, list]:
    """A table of three days: many small files, one file, and rows that repeat."""
    path = fresh_folder(spark, "compaction-test")
    rows = [(f"O{i % 50}", "2026-01-01") for i in range(400)] + [("O1", "2026-01-02")] * 3 + [(None, "2026-01-03")] * 20
    table = spark.createDataFrame([(o, "C", "t", "PAID", "u", d, "r", "i", "s") for o, d in rows], RAW_ORDERS)
    for day, files in (("2026-01-01", 7), ("2026-01-02", 1), ("2026-01-03", 4)):
        table.where(table["ingest_date"] == day).repartition(files).write.mode("append").partitionBy("ingest_date").parquet(path)
    return path, rows_of_spark(table)


def _files(spark, path) -> dict[str, int]:
    return {r["ingest_date"]: r["files"] for r in compaction.day_files(spark, path).collect()}


def test_only_days_that_gain_are_rewritten(spark):
    path, rows = _small_files(spark)
    assert _files(spark, path) == {"2026-01-01": 7, "2026-01-02": 1, "2026-01-03": 4}
    assert compaction.compact_days(spark, path, RAW_ORDERS) == ["2026-01-01", "2026-01-03"]
    assert _files(spark, path) == {"2026-01-01": 1, "2026-01-02": 1, "2026-01-03": 1}
    assert rows_of_spark(read_table(spark, path, RAW_ORDERS)) == rows
    assert compaction.compact_days(spark, path, RAW_ORDERS) == []


def test_large_days_keep_several_files(spark):
    path, rows = _small_files(spark)
    size = {r["ingest_date"]: r["bytes"] for r in compaction.day_files(spark, path).collect()}["2026-01-01"]
    compaction.compact_days(spark, path, RAW_ORDERS, target=-(-size // 3))
    assert 1 <= _files(spark, path)["2026-01-01"] <= 3
    assert rows_of_spark(read_table(spark, path, RAW_ORDERS)) == rows


def test_differing_rows_leave_the_table_as_it_was(spark, monkeypatch):
    path, rows = _small_files(spark)
    codes = iter([{"2026-01-01": 1}, {"2026-01-01": 2}])
    monkeypatch.setattr(compaction, "_fingerprint", lambda _: next(codes))
    with pytest.raises(compaction.RowsDiffer):
        compaction.compact_days(spark, path, RAW_ORDERS)
    assert _files(spark, path)["2026-01-01"] == 7
    assert rows_of_spark(read_table(spark, path, RAW_ORDERS)) == rows


def test_a_day_lost_in_a_stopped_run_comes_back(spark, monkeypatch):
    path, rows = _small_files(spark)
    monkeypatch.setattr(compaction, "remove_own_folder", lambda *_: None)
    compaction.compact_days(spark, path, RAW_ORDERS)
    monkeypatch.undo()
    # What a stop between deleting the old files and moving the new ones in leaves.
    os.rename(f"{path.removeprefix('file:')}/ingest_date=2026-01-01", f"{path.removeprefix('file:')}/_gone")
    compaction.compact_days(spark, path, RAW_ORDERS)
    assert rows_of_spark(read_table(spark, path, RAW_ORDERS)) == rows


# ------------------------------------------------------- fields and repairs


def _line(i: int, day: str, folder: str | None = None, dataset: str = "orders", **fields) -> tuple:
    """A landed line made up for the test."""
    own = {"order_id": f"O{i}", "ingest_date": day, "ingested_at": "2026-01-05T10:00:00Z", **fields}
    text = json.dumps({k: v for k, v in own.items() if v != "absent"})
    return (i, dataset, folder or day, "f", i, text)


LINES = "line_id bigint, dataset string, ingest_date string, file_name string, line_no int, line string"


def test_new_fields_become_columns_and_old_days_stay(spark):
    path = fresh_folder(spark, "growing-test")
    load = lambda *lines: growing.load_order_lines(spark.createDataFrame(list(lines), LINES), path)
    load(_line(1, "2026-01-01"), _line(2, "2026-01-02", other=5))
    assert "note" not in growing.read_growing(spark, path).columns
    files = lambda day: sorted(os.listdir(f"{path.removeprefix('file:')}/ingest_date={day}"))
    before = files("2026-01-01"), files("2026-01-02")
    window = {"from": "9:00", "days": 3}
    load(
        _line(3, "2026-01-03", note="n" * 30_000),
        _line(4, "2026-01-04", shipping={"method": "air", "window": window}, tags=["b", "a", "b", 7, None]),
        _line(5, "2026-01-04", shipping={"method": 1, "window": {"from": 2, "days": "3"}}, tags=[], note=["x"]),
        _line(6, "2026-01-05", shipping="air", tags="a"),
        _line(7, "2026-01-05", shipping={"window": {"days": 2.5}}, status=8),
        _line(8, "2026-01-05", shipping={"window": [1]}, tags=[[]]),
    )
    assert (files("2026-01-01"), files("2026-01-02")) == before
    got = {r["line_id"]: r.asDict(recursive=True) for r in growing.read_growing(spark, path).collect()}
    values = {i: (r["shipping"], r["tags"], r["note"]) for i, r in got.items()}
    empty = {"from": None, "days": None}
    assert values == {
        1: (None, None, None),
        2: (None, None, None),
        3: (None, None, "n" * 30_000),
        4: ({"method": "air", "window": window}, ["b", "a", "b", None, None], None),
        5: ({"method": None, "window": empty}, [], None),
        6: (None, None, None),
        8: ({"method": None, "window": None}, [None], None),
    }
    load(_line(9, "2026-01-01"))
    assert {r["line_id"] for r in growing.read_growing(spark, path).collect()} == {2, 3, 4, 5, 6, 8, 9}


def test_replay_loads_repaired_lines_once(spark):
    day, item = "2026-01-05", {"dataset": "order_items", "order_item_id": "I", "unit_price": 2.5}
    lines = [
        _line(1, day),
        _line(2, "2026-01-04", day),
        _line(3, "absent", day),
        _line(4, None, day),
        _line(5, 5, day),  # a day that is no text can't be repaired
        _line(6, "05.01.2026", day, order_id=None),
        _line(7, "05.01.2026", day, status=3),
        _line(8, day, **item, qty="12"),
        _line(9, "", day, **item, qty="007"),
        _line(10, day, **item, qty=" 1"),
        _line(11, day, **item, qty="9" * 19),
        _line(12, day, **item, qty="٣"),
        _line(13, "x", day, **item, qty=4),
        _line(14, day, **item, qty=1.5),
        _line(15, "x", day, **{**item, "order_item_id": None}),
        (16, "orders", day, "f", 16, "{"),
        (17, "returns", day, "f", 17, "{}"),
    ]
    base = fresh_folder(spark, "replay-test")
    good = {name: f"{base}/{name}" for name in landing.DECLARED_FIELDS}
    landing.load_landing_lines(spark.createDataFrame(lines, LINES), good, f"{base}/quarantine")
    held = lambda: {r["line_id"]: r["reason"] for r in replay.read_quarantine(spark, f"{base}/quarantine").collect()}
    assert held()[17] == "unknown_dataset" and set(held()) == set(range(2, 18))
    # One row is in the table already, as after a stop between the two steps.
    landed = landing.good_lines(replay.repaired_lines(replay.read_quarantine(spark, f"{base}/quarantine")), "orders")
    landed.where("line_id = 2").write.mode("append").partitionBy("ingest_date").parquet(good["orders"])
    got = {tuple(r) for r in replay.replay_quarantine(spark, f"{base}/quarantine", good).collect()}
    assert got == {
        (2, "orders", "O2", day, None, True, False),
        (3, "orders", "O3", day, None, True, False),
        (4, "orders", "O4", day, None, True, False),
        (8, "order_items", "I", day, 12, False, True),
        (9, "order_items", "I", day, 7, True, True),
        (13, "order_items", "I", day, 4, True, False),
    }
    assert set(held()) == {5, 6, 7, 10, 11, 12, 14, 15, 16, 17}
    assert replay.replay_quarantine(spark, f"{base}/quarantine", good).count() == 0
    loaded = {n: sorted(r[0] for r in spark.read.parquet(p).select("line_id").collect()) for n, p in good.items()}
    assert loaded == {"orders": [1, 2, 3, 4], "order_items": [8, 9, 13]}


# ---------------------------------------------------------------- nightly


def test_days_in_any_order_and_again_give_the_same_tables(spark):
    path = data_dir("sf0.001")
    feeds = [read_named(spark, path, n) for n in ("raw_orders", "raw_order_items", "landing_lines")]
    days = [f"2026-01-{d:02d}" for d in range(9, 13)]
    states = []
    for order in ([days], [days[2:3], days[1:2], days[3:], days[:2], days[2:]]):
        root = fresh_folder(spark, "nightly-test")
        for batch in order:
            nightly.run_nightly(*feeds, root, batch)
        read = lambda name: rows_of_spark(spark.read.parquet(f"{root}/{name}").drop("_loaded_at"))
        names = ("bronze/orders", "history/order_items", "current/orders", "current/order_items", "quarantine", "quality", "gold/daily_revenue")
        states.append({name: read(name) for name in names})
    assert states[0] == states[1]
    assert len(states[0]["quarantine"]) > 0 and len(states[0]["gold/daily_revenue"]) > 3


# --------------------------------------------------------------- activity


def test_rolling_customers_are_near_the_exact_numbers(spark):
    """Landing days are added one half after the other, the later one first, and one half twice."""
    orders = read_named(spark, data_dir("sf0.01"), "raw_orders")
    path = fresh_folder(spark, "activity-test")
    for half in ("ingest_date > '2026-01-15'", "ingest_date <= '2026-01-15'", "ingest_date > '2026-01-15'"):
        activity.add_active_customers(orders.where(half), path)
    days: dict = {}
    placed = orders.select("customer_id", parse_instant("order_ts").cast("date").alias("day")).where("day IS NOT NULL AND customer_id <> ''")
    for r in placed.distinct().collect():
        days.setdefault(r["day"], set()).add(r["customer_id"])
    got = {r[0]: tuple(r)[1:] for r in activity.rolling_active_customers(spark, path).collect()}
    want = {d: tuple(len(set().union(*[c for e, c in days.items() if 0 <= (d - e).days < n])) for n in (1, 7, 30)) for d in days}
    assert set(got) == set(want)
    assert all(abs(g - w) <= 0.05 * w for d in want for g, w in zip(got[d], want[d]))


def test_history_of_stored_days_is_rebuilt_without_shuffling_them_whole(spark, monkeypatch, capsys):
    feed = read_named(spark, data_dir("odd"), "raw_orders")
    days = sorted(r[0] for r in feed.select("ingest_date").distinct().collect())
    past, written = fresh_folder(spark, "history-test"), []
    whole = history.replace_partitions
    monkeypatch.setattr(history, "replace_partitions", lambda df, *args, **how: (written.append(df), whole(df, *args, **how)))
    for some in (days, days[1:3], []):
        history.replace_history(feed, past, some, history.ORDER_KEYS, history.ORDER_VERSION_ORDER)
    got = read_table(spark, past, history.history_schema(RAW_ORDERS)).drop("_loaded_at", "process_date")
    assert rows_of_spark(got) == rows_of_spark(history.history_rows(feed, history.ORDER_KEYS, history.ORDER_VERSION_ORDER))
    written[0].explain()
    plan = capsys.readouterr().out
    assert plan.index("Union") < plan.index("Window")
