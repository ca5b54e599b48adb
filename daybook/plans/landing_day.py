"""Landing one day of stand-in feeds: new orders, follow-up versions, late rows and duplicates.

Used to produce reproducible test feeds at any scale: every step is a Spark
transformation of the customer, product and order tables, and the day's
orders and items are written as JSON lines into the landing zone exactly as
a producer would deliver them, followed by one appended run-log row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_text
from daybook.operators import synth
from daybook.operators.lineage import stamp_ingest
from daybook.plans.lifecycle import lookback_open_orders
from daybook.session import checkpoint_root
from daybook.sources.landing import write_landing
from daybook.sources.run_log import append_run


@dataclass(frozen=True)
class FeedSettings:
    """Producer settings of one landing run."""

    new_orders: int = 200
    update_rate: float = 0.0
    late_rate: float = 0.03
    dup_rate: float = 0.02
    seed: int = 42
    source_system: str = "checkout_api"


def _as_text(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: utc_text(F.col(c)) for c in columns})


def land_day(
    customers: DataFrame,
    products: DataFrame,
    delivered_orders: DataFrame,
    landing_root: str,
    run_log_path: str,
    day: str,
    run_id: str,
    now: dt.datetime,
    settings: FeedSettings = FeedSettings(),
) -> dict[str, int]:
    """Make and land one day of orders and items, then append the run-log row.

    ``delivered_orders`` are the order rows already delivered (the lookback
    source for follow-up versions). Returns the counts written to the run log.
    """
    s = settings
    checkpoint_root(customers.sparkSession)
    # New orders and updates are each read by several later steps: store them once.
    new = synth.synthesize_orders(customers, day, s.new_orders, s.seed).checkpoint(eager=True)
    late = synth.inject_late(new, s.late_rate, 3, s.seed)
    recent = lookback_open_orders(delivered_orders, day)
    updates = synth.derive_updates(recent, customers, day, s.update_rate, s.seed).checkpoint(eager=True)
    num_updates = updates.count()
    orders = synth.inject_duplicates(late.unionByName(updates), s.dup_rate, s.seed)
    items = synth.inject_duplicates(synth.synthesize_items(new, products, s.seed), s.dup_rate, s.seed)

    stamped_orders = stamp_ingest(_as_text(orders, ["order_ts", "updated_ts"]), day, run_id, s.source_system, now)
    stamped_items = stamp_ingest(items.withColumn("qty", F.col("qty").cast("bigint")), day, run_id, s.source_system, now)
    write_landing(stamped_orders, landing_root, "orders", day)
    write_landing(stamped_items, landing_root, "order_items", day)

    append_run(
        customers.sparkSession,
        run_log_path,
        run_id=run_id,
        process_date=day,
        run_ts=now.strftime("%Y-%m-%dT%H:%M:%S.%f"),
        new_orders=s.new_orders,
        num_updates=num_updates,
        late_rate=s.late_rate,
        dup_rate=s.dup_rate,
    )
    return {"new_orders": int(s.new_orders), "num_updates": int(num_updates)}
