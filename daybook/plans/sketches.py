"""Approximate reports built on mergeable sketches.

Each estimate is a partial aggregate per task merged after the shuffle, so
memory per group is bounded whatever the data size:

* distinct customers per order date: a theta sketch with 2**14 nominal
  entries. Below that many distinct values the sketch keeps every hash and
  the count is exact; above it the relative standard error is about 0.8%.
* quantiles of order value and of fulfillment latency: ``percentile_approx``
  with accuracy 10,000, a rank error of at most 0.01% of the values.
* products holding at least 1% of units: units per product are summed
  exactly. The groups are bounded by the product catalog, so after the
  partial aggregate the shuffle carries one row per product per task; a
  frequency sketch would add error without saving work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import parse_instant, utc_date
from daybook.plans.gold import not_cancelled, order_values

THETA_LG_NOMINAL_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)
LATENCY_QUANTILES = (0.5, 0.9)
HEAVY_SHARE = 0.01


def approx_distinct_customers_daily(state: DataFrame) -> DataFrame:
    """Estimated distinct customers per UTC order date (empty text counts as a customer, null doesn't)."""
    placed = state.where(F.col("order_ts").isNotNull())
    # Sketches skip empty strings, so every value is prefixed to keep "" as a value.
    value = F.concat(F.lit("#"), F.col("customer_id"))
    sketched = placed.groupBy(utc_date("order_ts").alias("order_date")).agg(
        F.theta_sketch_agg(value, THETA_LG_NOMINAL_ENTRIES).alias("_sketch")
    )
    return sketched.select(
        "order_date", F.coalesce(F.theta_sketch_estimate("_sketch"), F.lit(0)).cast("double").alias("customers_estimate")
    )


def _quantile_rows(values: DataFrame, column: str, quantiles, out: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.agg(
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("_v"), F.count("*").alias("_n")
    ).where(F.col("_n") > 0)
    return est.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_p")
    ).select(F.col("_p.q").cast("double").alias("q"), F.col("_p.v").cast("double").alias(out))


def approx_order_value_quantiles(state: DataFrame, items: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order value over counted orders with items."""
    values = order_values(state, items).where(not_cancelled() & (F.col("item_count") >= 1))
    return _quantile_rows(values.select(F.col("total").cast("double").alias("v")), "v", ORDER_VALUE_QUANTILES, "value")


def fulfillment_latency_quantiles(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile hours from an order's first CREATED to its first SHIPPED version."""
    rows = orders.where(F.col("order_id").isNotNull()).withColumn("_upd", parse_instant("updated_ts"))
    per_order = rows.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "CREATED", F.col("_upd"))).alias("_created"),
        F.min(F.when(F.col("status") == "SHIPPED", F.col("_upd"))).alias("_shipped"),
    )
    hours = (F.unix_micros("_shipped") - F.unix_micros("_created")) / F.lit(3_600_000_000.0)
    latencies = per_order.where(F.col("_created").isNotNull() & F.col("_shipped").isNotNull()).select(
        hours.alias("h")
    )
    return _quantile_rows(latencies, "h", LATENCY_QUANTILES, "hours")


def approx_top_products(items: DataFrame) -> DataFrame:
    """Products holding at least 1% of all units sold (deduplicated items), with their units."""
    units = items.where(F.col("qty").isNotNull())
    total = units.select(F.sum("qty")).scalar()
    per_product = units.groupBy("product_id").agg(F.sum("qty").alias("_units"))
    return per_product.where(F.col("_units") >= total * F.lit(HEAVY_SHARE)).select(
        "product_id", F.col("_units").cast("double").alias("units_estimate")
    )
