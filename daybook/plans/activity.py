"""Active customers over rolling windows, from small daily summaries that are stored and merged.

Each date on which orders were placed has one sketch of its customers (HyperLogLog, about
16 KB however many there are). A landing day's orders are added to the sketches of their
own dates, so late orders count where they belong and no earlier day is read again. Adding
a day twice, or days in another order, changes nothing. Windows merge the sketches of their dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import parse_instant, utc_date
from daybook.sources.partitions import write_partitioned
from daybook.sources.tables import staged, table_exists

#: Binary logarithm of a sketch's number of registers; the standard error is about 0.8%.
PRECISION = 14
SUMMARIES = "customers binary, activity_date date"
WINDOWS = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}


def add_active_customers(orders: DataFrame, path: str) -> None:
    """Merge the customers of delivered ``orders`` into the stored summaries of the dates they ordered on.

    Rows without a customer id or a readable order time count for nothing.
    """
    spark = orders.sparkSession
    placed = orders.where("customer_id IS NOT NULL AND customer_id <> ''").select("customer_id", utc_date(parse_instant("order_ts")).alias("activity_date"))
    new = placed.where("activity_date IS NOT NULL").groupBy("activity_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    new = staged(new.select("customers", "activity_date"), "new-summaries")
    if table_exists(spark, path):
        stored = spark.read.schema(SUMMARIES).parquet(path).join(new.select("activity_date"), "activity_date", "left_semi")
        both = new.unionByName(stored).groupBy("activity_date").agg(F.hll_union_agg("customers").alias("customers"))
        new = staged(both, "merged-summaries")
    write_partitioned(new, path, ["activity_date"])


def rolling_active_customers(spark: SparkSession, path: str) -> DataFrame:
    """Per date with orders the estimated numbers of customers active on it and in the 7 and 30 days up to it."""
    summaries = spark.read.schema(SUMMARIES).parquet(path)
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1)))
    counted = summaries.select("customers", "activity_date", ago.alias("ago")).withColumn("activity_date", F.date_add("activity_date", F.col("ago")))
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("customers")))).cast("double").alias(c) for c, n in WINDOWS.items()]
    per_date = counted.groupBy("activity_date").agg(*estimates, F.min("ago").alias("nearest"))
    return per_date.where("nearest = 0").select("activity_date", *WINDOWS)
