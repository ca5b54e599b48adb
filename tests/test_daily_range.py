"""Daily loads over a range of days."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.plans import history
from daybook.session import fresh_folder
from daybook.sources.schemas import RAW_ORDERS
from daybook.sources.tables import read_table


def test_a_range_of_days_reads_the_feed_once(spark):
    """Orders made up for the test: four on each of three days."""
    days = [f"2026-01-0{n}" for n in (1, 2, 3)]
    rows = [(f"O{n}", "C", day, "CREATED", day, day, "r", f"{day}T23:00:00Z", "s") for day in days for n in range(4)]
    read = spark.sparkContext.accumulator(0)

    def counted(order_id: str) -> str:
        read.add(1)
        return order_id

    feed = spark.createDataFrame(rows, RAW_ORDERS).withColumn("order_id", F.udf(counted).asNondeterministic()("order_id"))
    base = fresh_folder(spark, "range-test")
    assert history.run_daily_range(feed, f"{base}/bronze", f"{base}/history", days[0], days[2]) == days
    assert read.value == len(rows)
    assert read_table(spark, f"{base}/history", history.history_schema(RAW_ORDERS)).count() == len(rows)
