"""Gold reports: order values, revenue by day, product, category, customer and country.

Counted orders are the current state of each order unless its status is
exactly ``CANCELLED``; items are deduplicated to one row per item id.
Revenue is qty times the two-decimal unit price, summed as decimal(18,2).

Scale notes. Items are aggregated per order before they meet the orders, and
orders are aggregated per customer before they meet the customer table, so
every join is between tables with at most one row per join key and a hot
customer or product (one of them may hold a large share of all rows) is
collapsed by partial aggregation instead of skewing a join partition. Top-k
reports use a bounded ``orderBy().limit()``; the few rows they return are
the only side ever broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT, amount, line_value
from daybook.functions.times import utc_date
from daybook.plans.state import CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL

CANCELLED = "CANCELLED"


def not_cancelled(status: Column | str = "status") -> Column:
    """True unless the status is exactly CANCELLED; a null status counts."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s != F.lit(CANCELLED), F.lit(True))


def item_values(items: DataFrame) -> DataFrame:
    """Per ``order_id``: item count, items with qty and price, units and value."""
    value = line_value("qty", "unit_price")
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count(value).alias("valued_items"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(value), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("total"),
    )


def order_values(state: DataFrame, items: DataFrame) -> DataFrame:
    """Every current order with its item aggregates (zeros when it has no items)."""
    values = item_values(items)
    joined = state.join(values, "order_id", "left")
    return joined.select(
        *state.columns,
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("valued_items", F.lit(0)).cast("bigint").alias("valued_items"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("total", F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("total"),
    )


def order_totals(state: DataFrame, items: DataFrame) -> DataFrame:
    """Value of each order: current status, item count, units and amount."""
    return order_values(state, items).select("order_id", "status", "item_count", "units", "total")


def counted_orders(state: DataFrame) -> DataFrame:
    """Current orders that count for revenue: not cancelled, with a readable order time."""
    return state.where(not_cancelled() & F.col("order_ts").isNotNull()).withColumn(
        "order_date", utc_date("order_ts")
    )


def daily_revenue(state: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order date (UTC), from counted orders and their deduplicated items.

    Late orders add to their own order date, not to the day they landed.
    """
    counted = counted_orders(state).select("order_id", "order_date")
    values = item_values(items)
    joined = counted.join(values, "order_id", "left")
    return joined.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("valued_items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("total"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("revenue"),
    )


def product_sales_daily(state: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue per (order date, product) over counted orders."""
    counted = counted_orders(state).select("order_id", "order_date")
    lines = items.join(counted, "order_id").select(
        "order_date", "product_id", "qty", line_value("qty", "unit_price").alias("value")
    )
    return lines.groupBy("order_date", "product_id").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("value"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("revenue"),
    )


def category_revenue_daily(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per (order date, product category); null category for unknown products."""
    catalog = products.select("product_id", "category")
    joined = product_sales.join(catalog, "product_id", "left")
    return joined.groupBy("order_date", "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
    )


def top_products_by_revenue(product_sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties by product id, with catalog names."""
    revenue = product_sales.groupBy("product_id").agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    catalog = products.select("product_id", "product_name", "category")
    # ``top`` holds at most n rows, so broadcasting its ids is bounded, and as few catalog rows are left to join.
    wanted = catalog.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    named = top.join(wanted, "product_id", "left")
    rank = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return named.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "category",
        "revenue",
    )


def customer_order_summary(state: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, cancelled orders, first and last order time, spend on orders not cancelled."""
    orders = order_values(state, items).where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    )
    counts = not_cancelled()
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count(F.when(~counts, 1)).alias("cancelled"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.coalesce(F.sum(F.when(counts, F.col("total"))), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("spend"),
    )


def top_customers_by_spend(summary: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest spend, and whether each is in the customer table."""
    top = summary.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    # ``top`` holds at most n rows: the semi join streams the customer table past it.
    known = customers.select("customer_id").join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
    flagged = top.join(known.withColumn("_known", F.lit(True)), "customer_id", "left")
    rank = Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return flagged.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "customer_id",
        "spend",
        "orders",
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def revenue_by_country(state: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per customer country over orders not cancelled.

    Orders are first summed per customer, so the join to the customer table
    sees one row per customer however many orders a hot customer has.
    """
    orders = order_values(state, items).where(not_cancelled())
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue")
    )
    countries = customers.select("customer_id", "country_code")
    joined = per_customer.join(countries, "customer_id", "left")
    return joined.groupBy("country_code").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("revenue"),
    )


def price_mismatch_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items charged at a price other than the catalog's list price (compared as two-decimal amounts)."""
    catalog = products.select("product_id", amount("unit_price").alias("list_price"))
    joined = items.where(F.col("unit_price").isNotNull()).join(catalog, "product_id")
    charged = amount("unit_price")
    return joined.where(charged != F.col("list_price")).select(
        "order_item_id",
        "product_id",
        charged.alias("unit_price"),
        "list_price",
        (charged - F.col("list_price")).cast("decimal(12,2)").alias("diff"),
    )


# ------------------------------------------------------------ oracle SQL
# DuckDB statements over the feed tables registered as views, stating what
# each report returns; the tests compare the Spark jobs with them.

_COUNTED = "coalesce(status <> 'CANCELLED', TRUE)"
_VALUE = "CAST(CAST(qty AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(12,2)) AS DECIMAL(18,2))"

ITEM_VALUES_SQL = (
    "SELECT order_id, count(*) AS item_count, count(" + _VALUE + ") AS valued_items, "
    "CAST(coalesce(sum(qty), 0) AS BIGINT) AS units, "
    "CAST(coalesce(sum(" + _VALUE + "), 0) AS DECIMAL(18,2)) AS total "
    "FROM (" + CURRENT_ITEMS_SQL + ") GROUP BY order_id"
)

ORDER_VALUES_SQL = (
    "SELECT s.*, CAST(coalesce(v.item_count, 0) AS BIGINT) AS item_count, "
    "CAST(coalesce(v.valued_items, 0) AS BIGINT) AS valued_items, "
    "CAST(coalesce(v.units, 0) AS BIGINT) AS units, "
    "CAST(coalesce(v.total, 0) AS DECIMAL(18,2)) AS total "
    "FROM (" + CURRENT_ORDERS_SQL + ") s LEFT JOIN (" + ITEM_VALUES_SQL + ") v USING (order_id)"
)

ORDER_TOTALS_SQL = "SELECT order_id, status, item_count, units, total FROM (" + ORDER_VALUES_SQL + ")"

DAILY_REVENUE_SQL = (
    "SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS orders, "
    "CAST(sum(valued_items) AS BIGINT) AS items, CAST(sum(total) AS DECIMAL(18,2)) AS revenue "
    "FROM (" + ORDER_VALUES_SQL + ") WHERE " + _COUNTED + " AND order_ts IS NOT NULL GROUP BY 1"
)

PRODUCT_SALES_DAILY_SQL = (
    "SELECT CAST(s.order_ts AS DATE) AS order_date, i.product_id, "
    "CAST(coalesce(sum(i.qty), 0) AS BIGINT) AS units, "
    "CAST(coalesce(sum(CAST(CAST(i.qty AS DECIMAL(18,0)) * CAST(i.unit_price AS DECIMAL(12,2)) AS DECIMAL(18,2))), 0) "
    "AS DECIMAL(18,2)) AS revenue "
    "FROM (" + CURRENT_ITEMS_SQL + ") i JOIN (" + CURRENT_ORDERS_SQL + ") s USING (order_id) "
    "WHERE coalesce(s.status <> 'CANCELLED', TRUE) AND s.order_ts IS NOT NULL GROUP BY 1, 2"
)

CATEGORY_REVENUE_DAILY_SQL = (
    "SELECT order_date, p.category, CAST(sum(units) AS BIGINT) AS units, "
    "CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue "
    "FROM (" + PRODUCT_SALES_DAILY_SQL + ") d LEFT JOIN products p USING (product_id) GROUP BY 1, 2"
)

TOP_PRODUCTS_BY_REVENUE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.product_id) AS INTEGER) AS rank, "
    "t.product_id, p.product_name, p.category, t.revenue FROM ("
    "SELECT product_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM (" + PRODUCT_SALES_DAILY_SQL + ") "
    "GROUP BY 1 ORDER BY revenue DESC, product_id LIMIT 10) t LEFT JOIN products p USING (product_id)"
)

CUSTOMER_ORDER_SUMMARY_SQL = (
    "SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE NOT " + _COUNTED + ") AS cancelled, "
    "min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, "
    "CAST(coalesce(sum(total) FILTER (WHERE " + _COUNTED + "), 0) AS DECIMAL(18,2)) AS spend "
    "FROM (" + ORDER_VALUES_SQL + ") WHERE customer_id IS NOT NULL AND customer_id <> '' GROUP BY 1"
)

TOP_CUSTOMERS_BY_SPEND_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, "
    "customer_id, spend, orders, customer_id IN (SELECT customer_id FROM customers) AS known FROM ("
    + CUSTOMER_ORDER_SUMMARY_SQL
    + " ORDER BY spend DESC, customer_id LIMIT 20)"
)

REVENUE_BY_COUNTRY_SQL = (
    "SELECT c.country_code, CAST(sum(o.orders) AS BIGINT) AS orders, "
    "CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(18,2)) AS revenue FROM ("
    "SELECT customer_id, count(*) AS orders, sum(total) AS revenue FROM (" + ORDER_VALUES_SQL + ") "
    "WHERE " + _COUNTED + " GROUP BY 1) o LEFT JOIN customers c USING (customer_id) GROUP BY 1"
)

PRICE_MISMATCH_ITEMS_SQL = (
    "SELECT i.order_item_id, i.product_id, CAST(i.unit_price AS DECIMAL(12,2)) AS unit_price, "
    "CAST(p.unit_price AS DECIMAL(12,2)) AS list_price, "
    "CAST(CAST(i.unit_price AS DECIMAL(12,2)) - CAST(p.unit_price AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS diff "
    "FROM (" + CURRENT_ITEMS_SQL + ") i JOIN products p ON i.product_id = p.product_id "
    "WHERE i.unit_price IS NOT NULL AND CAST(i.unit_price AS DECIMAL(12,2)) <> CAST(p.unit_price AS DECIMAL(12,2))"
)
