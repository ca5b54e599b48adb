"""Operators on small hand-built rows, odd rows included: nulls, copies, ties, bad time text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions.status import next_status
from daybook.functions.times import parse_instant
from daybook.operators import sampling, versions
from daybook.plans import history, quality, restatements, state
from daybook.session import fresh_folder
from daybook.sources import landing
from daybook.sources.partitions import SchemaMismatch, replace_partitions
from daybook.sources.schemas import RAW_ITEMS, RAW_ORDERS
from daybook.sources.tables import read_table

COLS = list(RAW_ORDERS.fieldNames())


def orders(spark, rows):
    """Made-up order rows for the tests, from (order_id, status, updated_ts, ingest_date, ingested_at)."""
    full = [
        (oid, "C0000000001", "2026-01-16T09:00:00Z", st, upd, day, "run-1", ing, "checkout_api")
        for oid, st, upd, day, ing in rows
    ]
    return spark.createDataFrame(full, RAW_ORDERS)


def test_time_spellings_of_one_instant_compare_equal(spark):
    texts = [
        "2026-01-16T09:15:00.000Z",
        "2026-01-16 09:15:00",
        "2026-01-16T04:15:00.000-05:00",
        "2026-01-16T10:15:00.000+01:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0] for r in df.select(parse_instant("t")).collect()}
    assert got == {dt.datetime(2026, 1, 16, 9, 15)}


@pytest.mark.parametrize(
    "text",
    ["", "N/A", "16/01/2026 09:15", "2026-02-30T10:00:00Z", "2026-01-16T24:00:00Z", " 2026-01-16T09:15:00Z", None],
)
def test_bad_time_text_reads_as_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_instant("t")).first()[0] is None


def test_epoch_and_fractions_are_valid(spark):
    df = spark.createDataFrame([("1970-01-01T00:00:00Z",), ("2026-01-16T09:15:00.123456Z",)], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2026, 1, 16, 9, 15, 0, 123456)]


def test_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-01-16T04:15:00-05:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        micros = df.select(F.unix_micros(parse_instant("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 1, 16, 9, 15, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _latest(spark, rows):
    df = orders(spark, rows)
    keep = history.history_rows(df, ["order_id"], ["updated_ts", "ingested_at"])
    return sorted(((r["order_id"], r["status"], r["updated_ts"]) for r in keep.collect()), key=_null_first)


def test_latest_version_rules(spark):
    ing = "2026-01-16T23:00:00Z"
    rows = [
        ("A", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("A", "PAID", "2026-01-16T11:00:00Z", "2026-01-16", ing),
        ("B", "CREATED", None, "2026-01-16", ing),
        ("B", "PAID", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("C", "CREATED", "2026-01-16T01:30:00-04:00", "2026-01-16", ing),
        ("C", "PAID", "2026-01-16T01:10:00-05:00", "2026-01-16", ing),
        (None, "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        (None, "PAID", "2026-01-16T09:00:00Z", "2026-01-16", ing),
        ("D", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("D", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
    ]
    got = _latest(spark, rows)
    assert ("A", "PAID", "2026-01-16T11:00:00Z") in got
    assert ("B", "PAID", "2026-01-16T10:00:00Z") in got
    # 01:10-05:00 is 06:10Z, later than 01:30-04:00 (05:30Z).
    assert ("C", "PAID", "2026-01-16T01:10:00-05:00") in got
    assert (None, "CREATED", "2026-01-16T10:00:00Z") in got
    assert [g for g in got if g[0] == "D"] == [("D", "CREATED", "2026-01-16T10:00:00Z")]
    assert len(got) == 5


def test_equal_version_time_later_arrival_wins(spark):
    rows = [
        ("A", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", "2026-01-16T23:00:00Z"),
        ("A", "PAID", "2026-01-16T10:00:00Z", "2026-01-16", "2026-01-16T23:30:00Z"),
    ]
    assert _latest(spark, rows) == [("A", "PAID", "2026-01-16T10:00:00Z")]


def test_full_ties_pick_the_same_row_under_any_partitioning(spark):
    rows = [("A", s, "2026-01-16T10:00:00Z", "2026-01-16", "2026-01-16T23:00:00Z") for s in ("PAID", "CANCELLED", "SHIPPED")]
    df = orders(spark, rows)
    winners = set()
    for parts in (1, 3, 7):
        keep = versions.latest_per_key(df.repartition(parts), ["order_id"], [parse_instant("updated_ts")])
        winners.add(keep.first()["status"])
    assert len(winners) == 1


def test_repeated_keys_skip_null_keys_for_rows(spark):
    ing = "2026-01-16T23:00:00Z"
    rows = [
        (None, "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        (None, "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("A", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("A", "PAID", "2026-01-16T11:00:00Z", "2026-01-16", ing),
        ("A", "PAID", "2026-01-16T11:00:00Z", "2026-01-17", ing),
    ]
    df = orders(spark, rows)
    keys = {(r["order_id"], r["ingest_date"]): r["count"] for r in versions.repeated_keys(df, ["order_id", "ingest_date"]).collect()}
    assert keys == {(None, "2026-01-16"): 2, ("A", "2026-01-16"): 2}
    rows_back = versions.rows_with_repeated_key(df, ["order_id", "ingest_date"]).collect()
    assert len(rows_back) == 2 and all(r["order_id"] == "A" for r in rows_back)
    assert versions.rows_with_repeated_key(df, ["order_id", "ingest_date"]).columns == COLS


def test_next_status_of_odd_statuses(spark):
    df = spark.createDataFrame([(s,) for s in ["CREATED", "PAID", "SHIPPED", "CANCELLED", "paid", " PAID", "UNKNOWN", "CANCELED", None]], "s string")
    got = [r[0] for r in df.select(next_status("s")).collect()]
    assert got == ["PAID", "SHIPPED", "SHIPPED", "CANCELLED", "CREATED", "CREATED", "CREATED", "CREATED", "CREATED"]


# ---------------------------------------------------------------- writes


def test_partition_replace_rules(spark):
    path = fresh_folder(spark, "test-bronze")
    ing = "2026-01-16T23:00:00Z"
    day1 = orders(spark, [("A", "CREATED", "2026-01-15T10:00:00Z", "2026-01-15", ing)])
    day2 = orders(spark, [("B", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing), ("C", "CREATED", None, "2026-01-16", ing)])
    history.ingest_bronze(day1, path, "2026-01-15", dataset="orders")
    history.ingest_bronze(day2, path, "2026-01-16", dataset="orders")
    assert read_table(spark, path, RAW_ORDERS).count() == 3
    # Loading a day again with fewer rows leaves only the second load.
    history.ingest_bronze(day2.where("order_id = 'B'"), path, "2026-01-16", dataset="orders")
    assert sorted(r[0] for r in read_table(spark, path, RAW_ORDERS).select("order_id").collect()) == ["A", "B"]
    # A row of another day fails the write and leaves the table as it was.
    with pytest.raises(Exception):
        replace_partitions(day1.unionByName(day2), path, ["2026-01-16"], days_with_rows=["2026-01-16"])
    assert sorted(r[0] for r in read_table(spark, path, RAW_ORDERS).select("order_id").collect()) == ["A", "B"]
    # A requested day without rows is cleared; other days stay.
    replace_partitions(day2.limit(0), path, ["2026-01-16"])
    assert [r[0] for r in read_table(spark, path, RAW_ORDERS).select("order_id").collect()] == ["A"]
    # A batch with other columns is refused.
    with pytest.raises(SchemaMismatch):
        replace_partitions(day1.drop("run_id"), path, ["2026-01-15"])


def _null_first(row):
    return tuple("" if v is None else "~" + v for v in row)


def test_landing_round_trip_keeps_text_nulls_and_copies(spark):
    root = fresh_folder(spark, "test-landing")
    ing = "2026-01-16T23:00:00Z"
    rows = [
        ("A", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("A", "CREATED", "2026-01-16T10:00:00Z", "2026-01-16", ing),
        ("Ü-\"quoted\"", "", None, "2026-01-16", ing),
        (None, None, None, "2026-01-16", ing),
    ]
    df = orders(spark, rows)
    for _ in range(2):
        landing.write_landing(df, root, "orders", "2026-01-16", files=1)
    back = landing.read_landing(spark, root, "orders", "2026-01-16", landing.orders_text_schema())
    assert sorted(map(tuple, back.collect()), key=_null_first) == sorted(map(tuple, df.collect()), key=_null_first)


def test_lookback_reads_only_days_that_exist(spark):
    root = fresh_folder(spark, "test-landing")
    ing = "2026-01-16T23:00:00Z"
    df = orders(spark, [("A", "PAID", "2026-01-14T10:00:00Z", "2026-01-14", ing)])
    landing.write_landing(df, root, "orders", "2026-01-14")
    got = landing.read_landing_days(spark, root, "orders", ["2026-01-13", "2026-01-14", "2026-01-15"], RAW_ORDERS)
    assert got.count() == 1
    assert landing.read_landing_days(spark, root, "orders", ["2025-01-01"], RAW_ORDERS).count() == 0


def test_merge_day_upserts_only_newer_versions(spark):
    ing1, ing2 = "2026-01-15T23:00:00Z", "2026-01-16T23:00:00Z"
    before = orders(spark, [("A", "PAID", "2026-01-15T10:00:00Z", "2026-01-15", ing1), ("B", "PAID", "2026-01-15T10:00:00Z", "2026-01-15", ing1)])
    day = orders(
        spark,
        [
            ("A", "SHIPPED", "2026-01-16T10:00:00Z", "2026-01-16", ing2),
            ("B", "CREATED", "2026-01-14T10:00:00Z", "2026-01-16", ing2),
            ("C", "CREATED", "2026-01-16T08:00:00Z", "2026-01-16", ing2),
        ],
    )
    current = state.current_orders(before)
    merged = state.merge_versions(current, day)
    got = {r["order_id"]: r["status"] for r in merged.collect()}
    assert got == {"A": "SHIPPED", "B": "PAID", "C": "CREATED"}
    again = {r["order_id"]: r["status"] for r in state.merge_versions(merged, day).collect()}
    assert again == got


# --------------------------------------------------------------- sampling


def test_smallest_by_key_matches_a_full_sort(spark):
    df = spark.range(5000).withColumn("k", F.xxhash64("id", F.lit(7)))
    want = sorted((r["k"] ^ -(2**63) for r in df.collect()))[:1234]
    got = sampling.smallest_by_key(df, "k", 1234, max_exact=100)
    assert sorted(r["k"] ^ -(2**63) for r in got.collect()) == want
    assert sampling.smallest_by_key(df, "k", 0).count() == 0
    assert sampling.smallest_by_key(df, "k", 10_000).count() == 5000


def test_number_copies_and_dense_index(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "v string")
    numbered = sampling.number_copies(df, chunk=2).collect()
    assert sorted((r["v"] or "", r["_copy"]) for r in numbered) == [("", 0), ("", 1), ("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    idx = sampling.dense_index(df, ["v"], buckets=4).collect()
    assert sorted(r["_idx"] for r in idx) == [0, 1, 2]


def _plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_only_repeated_rows_are_grouped_whole_to_number_copies(spark, capsys):
    df = spark.createDataFrame([("k", None, "x"), ("k", "x", None), ("k", "x", None)], "id string, at string, remark string")
    numbered = sampling.number_copies(df)
    assert sorted(r["_copy"] for r in numbered.collect()) == [0, 0, 1]
    grouped = [line for line in _plan_of(numbered, capsys).splitlines() if "Aggregate(keys=" in line]
    assert any("remark" not in line for line in grouped)


def test_day_profile_groups_codes_of_rows(spark, capsys):
    df = spark.createDataFrame([("d", "k", "x", "y")], "ingest_date string, id string, at string, remark string")
    grouped = [line for line in _plan_of(quality.day_profile(df, "id", ["at"]), capsys).splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("remark" in line for line in grouped)


def test_rows_that_differ_in_where_their_nulls_are_are_no_duplicates(spark):
    rows = [("d", "k", None, "x"), ("d", "k", "x", None), ("d", "k", "x", None), ("d", None, "y", "y")]
    got = quality.day_profile(spark.createDataFrame(rows, "ingest_date string, id string, at string, remark string"), "id", ["at"]).first()
    assert (got["rows"], got["distinct_rows"], got["duplicate_groups"], got["surplus_rows"], got["unreadable_times"]) == (4, 3, 1, 1, 3)


def test_restatements_carry_only_what_decides_them(spark, capsys):
    placed = orders(spark, [("o", "CREATED", "2026-01-16T09:00:00Z", "2026-01-16", "2026-01-16T10:00:00Z")])
    items = spark.createDataFrame([tuple(None for _ in RAW_ITEMS)], RAW_ITEMS)
    plan = _plan_of(restatements.revenue_restatements(placed, items), capsys)
    carried = [line for line in plan.splitlines() if "max(struct(" in line]
    assert carried and not any("source_system" in line for line in carried)


def test_malformed_landing_line_is_reported_not_loaded(spark):
    root = fresh_folder(spark, "test-landing")
    folder = landing.day_folder(root, "orders", "2026-01-16")
    # Made-up landing lines for the test; the second one is cut off.
    lines = [
        '{"order_id":"A","status":"CREATED","ingest_date":"2026-01-16","run_id":"r","ingested_at":"2026-01-16T23:00:00Z"}',
        '{"order_id":"B","status":"CRE',
        '{"order_id":"C","status":"PAID","ingest_date":"2026-01-16","run_id":"r","ingested_at":"2026-01-16T23:00:00Z"}',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    bronze = fresh_folder(spark, "test-bronze")
    rejects = history.load_landing_day(spark, "2026-01-16", "orders", root, bronze, schema=landing.orders_text_schema())
    quarantine = fresh_folder(spark, "test-quarantine")
    rejects.write.parquet(quarantine)
    assert [r["_corrupt_record"] for r in spark.read.parquet(quarantine).collect()] == [lines[1]]
    loaded = read_table(spark, bronze, RAW_ORDERS)
    assert sorted(r[0] for r in loaded.select("order_id").collect()) == ["A", "C"]
    assert "_corrupt_record" not in loaded.columns


def test_recent_days_lookback(spark):
    root = fresh_folder(spark, "test-landing")
    ing = "2026-01-16T23:00:00Z"
    for day in ("2026-01-13", "2026-01-15"):
        landing.write_landing(orders(spark, [("A", "PAID", f"{day}T10:00:00Z", day, ing)]), root, "orders", day)
    got = landing.read_recent_days(spark, root, "orders", "2026-01-16", RAW_ORDERS)
    assert sorted(r["ingest_date"] for r in got.collect()) == ["2026-01-13", "2026-01-15"]


def test_latest_of_few_keeps_the_rows_of_latest_per_key_and_ranks_only_repeated_keys(spark, capsys):
    rows = [(f"k{i}", i, "x") for i in range(50)] + [("k7", 9, "x"), ("k7", 9, "y"), ("k8", None, "z"), (None, 1, "x"), (None, 2, None)]
    df = spark.createDataFrame(rows, "id string, at int, remark string")
    got, want = (f(df, ["id"], ["at"]) for f in (versions.latest_of_few, versions.latest_per_key))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    plan = _plan_of(got, capsys)
    assert plan.index("Union") < plan.index("Window")


def test_day_profile_groups_nothing_before_its_shuffle(spark, capsys):
    df = spark.createDataFrame([("d", "k", "x"), ("d", None, "x"), ("d", None, "x"), ("d", None, None)], "ingest_date string, id string, at string")
    profile = quality.day_profile(df, "id", ["at"])
    assert "Aggregate" not in _plan_of(profile, capsys).rsplit("Exchange", 1)[1]
    got = profile.first()
    assert (got["rows"], got["distinct_keys"], got["null_keys"], got["repeated_keys"], got["distinct_rows"]) == (4, 2, 3, 0, 3)
