"""Jobs that run again: corrected input leaves nothing stale, and streams carry on where they stopped."""

import json

from daybook.plans import history
from daybook.sources.partitions import update_report
from daybook.sources.schemas import ORDER_COLUMNS


def test_update_report_rewrites_changed_dates_and_clears_gone_ones(spark, tmp_path):
    path = str(tmp_path / "revenue")
    first = spark.sql("SELECT * FROM VALUES (DATE'2026-01-01', 1L), (DATE'2026-01-02', 2L), (DATE'2026-01-03', 3L) t(order_date, orders)")
    update_report(first, path, "order_date")
    untouched = sorted((tmp_path / "revenue" / "order_date=2026-01-01").glob("*.parquet"))
    second = spark.sql("SELECT * FROM VALUES (DATE'2026-01-01', 1L), (DATE'2026-01-03', 4L), (DATE'2026-01-04', 5L) t(order_date, orders)")
    update_report(second, path, "order_date")
    stored = spark.read.schema(second.schema).parquet(path).selectExpr("string(order_date)", "orders")
    assert sorted(map(tuple, stored.collect())) == [("2026-01-01", 1), ("2026-01-03", 4), ("2026-01-04", 5)]
    assert sorted((tmp_path / "revenue" / "order_date=2026-01-01").glob("*.parquet")) == untouched
    update_report(second.where("false"), path, "order_date")
    assert spark.read.schema(second.schema).parquet(path).count() == 0


def order(order_id, order_ts, day="2026-01-16", status="CREATED"):
    values = {"order_id": order_id, "order_ts": order_ts, "updated_ts": order_ts, "status": status, "ingest_date": day}
    return {c: values.get(c, "x") for c in ORDER_COLUMNS} | {"ingested_at": f"{day}T23:00:00Z"}


def test_backfill_of_some_days_leaves_the_others(spark, tmp_path):
    path = str(tmp_path / "history")
    days = ["2026-01-14", "2026-01-15", "2026-01-16", "2026-01-17"]
    schema = ", ".join(f"{c} string" for c in ORDER_COLUMNS)

    def feed(status):
        rows = [order("O1", f"{d}T01:00:00Z", d, status) for d in days]
        return spark.createDataFrame([tuple(r[c] for c in ORDER_COLUMNS) for r in rows], schema)

    history.backfill_history(feed("CREATED"), path, days[0], days[-1])
    history.backfill_history(feed("PAID"), path, days[1], days[2])
    stored = spark.read.parquet(path).selectExpr("string(ingest_date)", "status")
    assert sorted(map(tuple, stored.collect())) == list(zip(days, ["CREATED", "PAID", "PAID", "CREATED"]))
