"""Landed lines with hand-written verdicts: a line loads only if it is exactly one JSON object."""

import json
import os

import pytest

from daybook import runners
from daybook.functions.ids import CUSTOMER_ID_PATTERN, matches
from daybook.functions.times import parse_instant
from daybook.plans.sketches import approx_distinct_customers_daily
from daybook.sources import landing
from daybook.sources.landing import parse_lines
from pyspark.sql import functions as F

DAY = "2026-01-16"


def item(qty="3"):
    rest = {"order_item_id": "OI-1", "order_id": "O1", "product_id": "P1", "unit_price": 1.5, "ingest_date": DAY}
    return json.dumps(rest)[:-1] + f', "qty": {qty}}}'


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (item(), None),
        (item("null"), None),
        (item("-9223372036854775808"), None),
        (item() + item(), "not_json"),
        (item() + "," + item(), "not_json"),
        (item() + " rest", "not_json"),
        (item() + "]", "not_json"),
        (item("3.0"), "bad_type"),
        (item('"3"'), "bad_type"),
        (item("12345678901234567890"), "bad_type"),
    ],
)
def test_line_verdicts(spark, line, reason):
    # The lines are made up for the test.
    lines = spark.createDataFrame(
        [(1, "order_items", DAY, "f", 1, line)], "line_id long, dataset string, ingest_date string, file_name string, line_no int, line string"
    )
    assert [r["reason"] for r in parse_lines(lines, "order_items").collect()] == [reason]


def test_a_line_end_is_part_of_the_text(spark):
    row = spark.range(1).select(
        parse_instant(F.lit("2026-01-16T09:15:00Z\n")).alias("t"), matches(F.lit("C0123456789\n"), CUSTOMER_ID_PATTERN).alias("m")
    )
    assert tuple(row.first()) == (None, False)


def test_dates_with_only_unknown_customers_count_none(spark):
    state = spark.sql("SELECT timestamp'2026-01-16 10:00:00' AS order_ts, cast(NULL AS string) AS customer_id")
    assert [r["customers_estimate"] for r in approx_distinct_customers_daily(state).collect()] == [0.0]


def test_a_corrected_day_leaves_no_earlier_rows(spark, tmp_path):
    good, quarantine = f"{tmp_path}/items", f"{tmp_path}/quarantine"
    schema = "line_id long, dataset string, ingest_date string, file_name string, line_no int, line string"

    def load(line):  # lines made up for the test
        landing.load_landing_lines(
            spark.createDataFrame([(1, "order_items", DAY, "f", 1, line)], schema), {"order_items": good}, quarantine
        )

    load(item('"3"'))
    assert spark.read.parquet(quarantine).count() == 1
    load(item())
    assert (spark.read.parquet(good).count(), spark.read.parquet(quarantine).count()) == (1, 0)
    load("{")
    assert (spark.read.parquet(good).count(), spark.read.parquet(quarantine).count()) == (0, 1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_from_files_equals_history_from_the_feed(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    landed = runners.landed_day_to_history(spark, folder).drop("_loaded_at")
    direct = runners.silver_history_orders(spark, folder).drop("_loaded_at")
    assert landed.count() > 0
    assert landed.exceptAll(direct).isEmpty() and direct.exceptAll(landed).isEmpty()
