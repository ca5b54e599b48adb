"""Estimates checked against exact values computed by brute force, within their stated error."""

from __future__ import annotations

import math

import pytest

from feed_tables import assert_same_rows, data_dir, duck_for
from daybook import runners
from daybook.plans import gold, restatements, state

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["order_date"]: r["customers_estimate"] for r in runners.approx_distinct_customers_daily(spark, path).collect()}
    exact = dict(
        duck_for(path)
        .sql(
            "SELECT CAST(order_ts AS DATE), count(DISTINCT customer_id) FROM (" + state.CURRENT_ORDERS_SQL + ") "
            "WHERE order_ts IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    n = len(values)
    lo = max(1, min(n, math.floor((q - 0.01) * n)))
    hi = max(1, min(n, math.ceil((q + 0.01) * n)))
    allowed = {round(x, 6) for x in values[lo - 1 : hi]}
    return round(v, 6) in allowed


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = {r["q"]: r["value"] for r in runners.approx_order_value_quantiles(spark, path).collect()}
    values = sorted(
        float(r[0])
        for r in duck_for(path)
        .sql(
            "SELECT total FROM (" + gold.ORDER_VALUES_SQL + ") WHERE coalesce(status <> 'CANCELLED', TRUE) "
            "AND item_count >= 1"
        )
        .fetchall()
    )
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert _rank_ok(values, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fulfillment_latency_within_rank_error(spark, folder):
    from daybook.functions.times import duck_instant

    path = data_dir(folder)
    got = {r["q"]: r["hours"] for r in runners.fulfillment_latency_quantiles(spark, path).collect()}
    values = sorted(
        r[0]
        for r in duck_for(path)
        .sql(
            "SELECT (epoch_us(s) - epoch_us(c)) / 3600000000.0 FROM (SELECT order_id, "
            f"min({duck_instant('updated_ts')}) FILTER (WHERE status = 'CREATED') AS c, "
            f"min({duck_instant('updated_ts')}) FILTER (WHERE status = 'SHIPPED') AS s "
            "FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1) WHERE c IS NOT NULL AND s IS NOT NULL"
        )
        .fetchall()
    )
    if not values:
        assert got == {}
        return
    for q, v in got.items():
        assert _rank_ok(values, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_heavy_hitters(spark, folder):
    path = data_dir(folder)
    got = {r["product_id"]: r["units_estimate"] for r in runners.approx_top_products(spark, path).collect()}
    exact = dict(
        duck_for(path)
        .sql("SELECT product_id, sum(qty) FROM (" + state.CURRENT_ITEMS_SQL + ") WHERE qty IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    total = sum(exact.values())
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got
        if units < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_match_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(
        runners.daily_revenue_restatements(spark, path), duck_for(path), restatements.DAILY_REVENUE_RESTATEMENTS_SQL
    )
