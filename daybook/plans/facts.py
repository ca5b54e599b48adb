"""The wide sales table: every current item with its order, customer and product details.

Built from the current orders and items that the nightly run keeps, so reports need no
joins. Orders meet their customers before they meet the items, which keeps a customer with
very many orders apart from the larger table; what remains of such skew is split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.money import line_value
from daybook.functions.times import utc_date
from daybook.operators.versions import duck_latest
from daybook.plans import gold, nightly
from daybook.sources.landing import COMBINED_ORDER_FEED_SQL, LANDING_ITEMS_LOAD_SQL
from daybook.sources.tables import CODEC

#: Columns of the stored table.
SALES_FACTS = T.StructType(
    [T.StructField("order_item_id", T.StringType()), T.StructField("order_id", T.StringType()), T.StructField("order_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("status", "customer_id", "country_code", "segment", "product_id", "product_name", "category")]
    + [T.StructField("qty", T.LongType()), T.StructField("unit_price", T.DoubleType())]
    + [T.StructField("amount", T.DecimalType(18, 2)), T.StructField("counted", T.BooleanType())]
)


def sales_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per row of ``items``, also where its order, customer or product is unknown.

    ``orders`` holds each order once, with its time as an instant. ``counted`` tells the
    rows that make up revenue: those of orders with a date that aren't cancelled.
    """
    who = customers.select("customer_id", "country_code", "segment")
    placed = orders.select("order_id", utc_date("order_ts").alias("order_date"), "status", "customer_id")
    catalog = products.select("product_id", "product_name", "category")
    lines = items.select("order_item_id", "order_id", "product_id", F.col("qty").cast("bigint").alias("qty"), "unit_price")
    # Rows of a date are brought together before they take on the catalog's texts, which are sent to all tasks.
    dated = lines.join(placed.join(who, "customer_id", "left"), "order_id", "left").hint("rebalance", "order_date")
    known = dated.join(catalog, "product_id", "left")
    return known.select(
        "order_item_id", "order_id", "order_date", "status", "customer_id", "country_code", "segment",
        "product_id", "product_name", "category", "qty", "unit_price",
        line_value("qty", "unit_price").alias("amount"),
        (F.col("order_date").isNotNull() & gold.not_cancelled()).alias("counted"),
    )


def write_sales_facts(customers: DataFrame, products: DataFrame, root: str) -> None:
    """Build ``gold/sales`` anew, by order date, from the current orders and items under ``root``."""
    spark = customers.sparkSession
    orders, items = (spark.read.parquet(f"{root}/current/{feed.dataset}") for feed in (nightly.ORDERS, nightly.ITEMS))
    facts = sales_facts(orders, items, customers, products)
    # All partitions are replaced, as an order can leave a date that then has none.
    facts.write.mode("overwrite").partitionBy("order_date").parquet(f"{root}/gold/sales", compression=CODEC)


_ITEM_FEED = f"""
SELECT order_item_id, order_id, product_id, qty, unit_price, ingested_at::TIMESTAMP AS ingested_at FROM ({LANDING_ITEMS_LOAD_SQL})
UNION ALL SELECT order_item_id, order_id, product_id, qty, unit_price, ingested_at::TIMESTAMPTZ::TIMESTAMP FROM raw_order_items
"""
SALES_FACTS_SQL = f"""
WITH o AS ({duck_latest(f"SELECT * FROM ({COMBINED_ORDER_FEED_SQL}) WHERE order_id IS NOT NULL", ["order_id"], nightly.ORDERS.order_by, ["customer_id"])}),
i AS ({duck_latest(f"SELECT * FROM ({_ITEM_FEED}) WHERE order_item_id IS NOT NULL", ["order_item_id"], nightly.ITEMS.order_by, ["product_id"])})
SELECT order_item_id, i.order_id, o.order_ts::DATE AS order_date, status, o.customer_id, country_code, segment,
       i.product_id, product_name, category, qty::BIGINT AS qty, i.unit_price,
       (qty * i.unit_price::DECIMAL(12, 2))::DECIMAL(18, 2) AS amount,
       o.order_ts IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' AS counted
FROM i LEFT JOIN o ON o.order_id = i.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
"""
