"""Quality and life-cycle reports compared row for row with SQL statements of what they return, on clean and odd data."""

from __future__ import annotations

import pytest

from feed_tables import assert_same_rows, data_dir, duck_for
from daybook import runners
from daybook.plans import lifecycle, quality

CASES = {
    "feed_counts_per_day": (runners.feed_counts_per_day, quality.FEED_COUNTS_PER_DAY_SQL),
    "exact_duplicate_rows": (runners.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    "id_format_check": (runners.id_format_check, quality.ID_FORMAT_CHECK_SQL),
    "hot_keys_report": (runners.hot_keys_report, quality.HOT_KEYS_REPORT_SQL),
    "late_arrival_report": (runners.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "redelivered_versions": (runners.redelivered_versions, quality.REDELIVERED_VERSIONS_SQL),
    "out_of_order_arrivals": (runners.out_of_order_arrivals, quality.OUT_OF_ORDER_ARRIVALS_SQL),
    "orphan_items": (runners.orphan_items, quality.ORPHAN_ITEMS_SQL),
    "orders_without_items": (runners.orders_without_items, quality.ORDERS_WITHOUT_ITEMS_SQL),
    "run_log_reconciliation": (runners.run_log_reconciliation, quality.RUN_LOG_RECONCILIATION_SQL),
    "order_status_intervals": (runners.order_status_intervals, lifecycle.ORDER_STATUS_INTERVALS_SQL),
    "status_transitions": (runners.status_transitions, lifecycle.STATUS_TRANSITIONS_SQL),
    "invalid_status_transitions": (runners.invalid_status_transitions, lifecycle.INVALID_STATUS_TRANSITIONS_SQL),
    "open_orders_per_day": (runners.open_orders_per_day, lifecycle.OPEN_ORDERS_PER_DAY_SQL),
    "stuck_open_orders": (runners.stuck_open_orders, lifecycle.STUCK_OPEN_ORDERS_SQL),
    "lookback_open_orders": (runners.lookback_open_orders, lifecycle.LOOKBACK_OPEN_ORDERS_SQL),
    "lookback_open_orders_filter_first": (
        runners.lookback_open_orders_filter_first,
        lifecycle.LOOKBACK_OPEN_ORDERS_FILTER_FIRST_SQL,
    ),
    "hourly_order_counts": (runners.hourly_order_counts, lifecycle.HOURLY_ORDER_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)
