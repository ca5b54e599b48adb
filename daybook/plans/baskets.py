"""Products bought together: pairs of products that share orders, and how much more often than chance.

An order's products are its basket. Pairs are made inside the tasks that hold a
basket and counted there before they are shuffled. A basket too large for that is cut
into blocks, and each pair of its blocks is a piece of work of its own, so one huge
order is spread over many tasks and never held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket, or of a block of a larger one, that one task pairs at a time.
BLOCK = 256


def basket_lines(items: DataFrame) -> DataFrame:
    """Each product of each order once; rows without an order or a product are left out."""
    return items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()


def basket_pairs(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two products of a basket once per basket, ``product_a`` before ``product_b`` by code point."""
    large = lines.groupBy("order_id").agg(F.count("*").alias("products")).where(F.col("products") > block)
    large = large.select("order_id", F.ceil(F.col("products") / block).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("product_id"), blocks).cast("int")
    placed = lines.join(large, "order_id", "left").select("order_id", "product_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pieces = placed.groupBy("order_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.greatest("own", "other"), F.col("product_id"))).alias("right"),
    )
    both = pieces.select("i", "j", F.explode("left").alias("a"), "right").select("i", "j", "a", F.explode("right").alias("b"))
    # Within one block each pair turns up in both orders.
    return both.where("i < j OR a < b").select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products that share a basket: baskets with both, with each, and the lift.

    The lift is how many times more often the two share a basket than if they were
    bought independently. Repeated rows and quantities make no difference.
    """
    lines = basket_lines(items)
    pairs = basket_pairs(lines, block).groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    sold = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    one = lambda side: sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    baskets = lines.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(one("a"), "product_a").join(one("b"), "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM lines) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""
