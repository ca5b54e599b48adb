"""Jobs compared row for row with SQL statements of what they return over the same tables, on clean and odd data."""

from __future__ import annotations

import pytest

from feed_tables import assert_same_rows, data_dir, duck_for
from daybook import runners
from daybook.plans import gold, history, state

CASES = {
    "bronze_ingest_orders": (runners.bronze_ingest_orders, history.BRONZE_ORDERS_SQL, None),
    "bronze_ingest_items": (runners.bronze_ingest_items, history.BRONZE_ITEMS_SQL, None),
    "silver_history_orders": (
        runners.silver_history_orders,
        history.ORDER_HISTORY_LATEST_DAY_SQL,
        ["order_id", "customer_id", "order_ts", "status", "updated_ts", "ingest_date", "ingested_at", "process_date"],
    ),
    "silver_history_items": (
        runners.silver_history_items,
        history.ITEM_HISTORY_LATEST_DAY_SQL,
        ["order_item_id", "order_id", "product_id", "qty", "unit_price", "ingest_date", "ingested_at", "process_date"],
    ),
    "history_backfill": (
        runners.history_backfill,
        history.ORDER_HISTORY_ALL_DAYS_SQL,
        ["order_id", "customer_id", "order_ts", "status", "updated_ts", "ingest_date", "ingested_at", "process_date"],
    ),
    "history_backfill_items": (
        runners.history_backfill_items,
        history.ITEM_HISTORY_ALL_DAYS_SQL,
        ["order_item_id", "order_id", "product_id", "qty", "unit_price", "ingest_date", "ingested_at", "process_date"],
    ),
    "version_audit_preview": (runners.version_audit_preview, history.VERSION_AUDIT_PREVIEW_SQL, None),
    "current_state_orders": (runners.current_state_orders, state.CURRENT_ORDERS_SQL, None),
    "current_state_items": (runners.current_state_items, state.CURRENT_ITEMS_SQL, None),
    "orders_state_as_of": (runners.orders_state_as_of, state.ORDERS_STATE_AS_OF_SQL, None),
    "current_state_merge_day": (runners.current_state_merge_day, state.CURRENT_STATE_MERGE_DAY_SQL, None),
    "current_state_items_merge_day": (runners.current_state_items_merge_day, state.CURRENT_ITEMS_SQL, None),
    "next_status": (runners.next_status, state.NEXT_STATUS_SQL, None),
    "order_totals": (runners.order_totals, gold.ORDER_TOTALS_SQL, None),
    "daily_revenue": (runners.daily_revenue, gold.DAILY_REVENUE_SQL, None),
    "product_sales_daily": (runners.product_sales_daily, gold.PRODUCT_SALES_DAILY_SQL, None),
    "category_revenue_daily": (runners.category_revenue_daily, gold.CATEGORY_REVENUE_DAILY_SQL, None),
    "top_products_by_revenue": (runners.top_products_by_revenue, gold.TOP_PRODUCTS_BY_REVENUE_SQL, None),
    "customer_order_summary": (runners.customer_order_summary, gold.CUSTOMER_ORDER_SUMMARY_SQL, None),
    "top_customers_by_spend": (runners.top_customers_by_spend, gold.TOP_CUSTOMERS_BY_SPEND_SQL, None),
    "revenue_by_country": (runners.revenue_by_country, gold.REVENUE_BY_COUNTRY_SQL, None),
    "price_mismatch_items": (runners.price_mismatch_items, gold.PRICE_MISMATCH_ITEMS_SQL, None),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql, columns = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql, columns)
