"""Demand forecast: units of each catalog product on each of the next seven days.

Sales have a weekly shape and grow. The shop's total for a coming day is therefore the
mean of the same weekdays of the last weeks, each brought forward by the weekly growth of
these weeks, and a product gets the share of it that it had of all units sold in them.
Daily figures of single products are too noisy for a shape of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import days_between, shift_day_text
from daybook.plans import gold, state

#: Weeks before the process date that a forecast learns from.
WEEKS = 4
#: Days that are forecast, from the process date on.
AHEAD = 7


def demand_forecast(sales: DataFrame, products: DataFrame, day: str, weeks: int = WEEKS) -> DataFrame:
    """One row per product of the catalog and date from ``day`` on, with the expected units.

    ``sales`` has units per ``order_date`` and ``product_id``; only rows of the ``weeks``
    weeks before ``day`` are used. Products without sales in them are expected to sell
    nothing, and so are all if there were no sales. With one week of sales no growth is assumed.
    """
    ago = F.datediff(F.lit(day).cast("date"), "order_date")
    recent = sales.where(ago.between(1, 7 * weeks) & F.col("units").isNotNull()).select(
        "product_id", "units", F.ceil(ago / 7).cast("int").alias("week"), F.pmod(-ago, F.lit(7)).alias("ahead")
    )
    # From here on one row per product, and at most one per day of the weeks learnt from.
    per_day = recent.groupBy("week", "ahead").agg(F.sum("units").alias("units"))
    per_week = per_day.groupBy("week").agg(F.sum("units").alias("units")).where("units > 0")
    trend = per_week.agg(
        F.coalesce(-F.regr_slope(F.ln("units"), F.col("week")), F.lit(0.0)).alias("growth"),
        F.sum("units").alias("all_units"),
        F.count("*").alias("weeks"),
    )
    growth, all_units, seen = (trend.select(c).scalar() for c in ("growth", "all_units", "weeks"))
    totals = per_day.groupBy("ahead").agg((F.sum(F.col("units") * F.exp(growth * F.col("week"))) / F.first(seen)).alias("total"))
    shares = recent.groupBy("product_id").agg((F.sum("units") / F.first(all_units)).alias("share"))
    dates = products.select("product_id").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))))
    # ``totals`` has one row per day of a week.
    expected = dates.join(shares, "product_id", "left").join(F.broadcast(totals), "ahead", "left")
    return expected.select(
        "product_id",
        F.date_add(F.lit(day).cast("date"), F.col("ahead")).alias("forecast_date"),
        F.coalesce(F.col("share") * F.col("total"), F.lit(0.0)).alias("forecast_units"),
    )


def forecast_from_feeds(orders: DataFrame, items: DataFrame, products: DataFrame, day: str) -> DataFrame:
    """The forecast of ``day`` from what had landed before it, in whole weeks since the first landing day."""
    known = lambda rows: rows.where(F.col("ingest_date") < day)
    first = known(orders).agg(F.min("ingest_date")).first()[0]
    landed = len(days_between(first, shift_day_text(day, -1))) if first else 0
    sales = gold.product_sales_daily(state.current_orders(known(orders)), state.current_items(known(items)))
    return demand_forecast(sales, products, day, max(1, min(WEEKS, landed // 7)))
