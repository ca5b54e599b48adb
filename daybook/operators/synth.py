"""Stand-in feed rows for testing the loaders: new orders, items, late rows, updates and duplicates.

Every operator is a table-to-table transformation whose random draws are
seeded hashes of the row's key (see :mod:`daybook.functions.draws`), so the
same seed and input give the same rows on any cluster. Uniform picks from a
table (a customer, a product) use a dense index of that table and an
equi-join on the drawn position; identifiers come from a bijective scramble
of a unique row number, so they never collide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.draws import draw_hash, draw_int, draw_unit, hex_digits, scramble
from daybook.functions.status import CREATED, next_status
from daybook.operators.sampling import dense_index, number_copies, row_key, smallest_by_key
from daybook.session import checkpoint_root

SECONDS_IN_FEED_DAY = 23 * 3600  # times of day run from 00:00:00 to 22:59:59


def _midnight(day: str) -> Column:
    return F.to_timestamp(F.lit(f"{day}T00:00:00Z"))


def _plus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds.cast("long"))


def _pick(table: DataFrame, key: str, position: Column, alias: str) -> tuple[DataFrame, Column]:
    """A dense index of ``table`` by ``key`` and the draw scaled to its size."""
    indexed = dense_index(table, [key], f"_{alias}_idx")
    size = indexed.select(F.count("*")).scalar()
    return indexed, F.floor(position * size).cast("long")


def synthesize_orders(customers: DataFrame, day: str, n: int = 200, seed: int = 42) -> DataFrame:
    """``n`` new orders on ``day``: distinct ids, uniform customers, times within the day, status CREATED."""
    spark: SparkSession = customers.sparkSession
    day_seed = int(seed) ^ int(day.replace("-", ""))
    base = spark.range(int(n)).withColumnRenamed("id", "_i")
    indexed, pick = _pick(customers, "customer_id", draw_unit(seed, "customer", F.lit(day), F.col("_i")), "c")
    drawn = base.withColumn("_c", pick)
    joined = drawn.join(indexed, drawn["_c"] == indexed["_c_idx"])
    placed = _plus_seconds(_midnight(day), draw_int(0, SECONDS_IN_FEED_DAY - 1, seed, "order_ts", F.lit(day), F.col("_i")))
    return joined.select(
        F.concat(
            F.lit("O" + day.replace("-", "") + "-"), hex_digits(scramble(F.col("_i"), day_seed, 40), 10)
        ).alias("order_id"),
        "customer_id",
        placed.alias("order_ts"),
        F.lit(CREATED).alias("status"),
        _plus_seconds(placed, draw_int(0, 600, seed, "updated_ts", F.lit(day), F.col("_i"))).alias("updated_ts"),
    )


def synthesize_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to five items per distinct non-null order id, with uniform products at catalog prices."""
    indexed_orders = dense_index(orders.where(F.col("order_id").isNotNull()), ["order_id"], "_o")
    lines = indexed_orders.select(
        "order_id",
        "_o",
        F.explode(F.sequence(F.lit(1), draw_int(1, 5, seed, "items", F.col("order_id")))).alias("_j"),
    )
    catalog, pick = _pick(products, "product_id", draw_unit(seed, "product", F.col("order_id"), F.col("_j")), "p")
    priced = catalog.join(products.select("product_id", "unit_price"), "product_id")
    drawn = lines.withColumn("_p", pick)
    joined = drawn.join(priced, drawn["_p"] == priced["_p_idx"])
    item_no = F.col("_o") * F.lit(5) + F.col("_j") - F.lit(1)
    return joined.select(
        F.concat(F.lit("OI-"), hex_digits(scramble(item_no, seed, 48), 12)).alias("order_item_id"),
        "order_id",
        "product_id",
        draw_int(1, 4, seed, "qty", F.col("order_id"), F.col("_j")).alias("qty"),
        F.col("unit_price").cast("double").alias("unit_price"),
    )


def inject_late(orders: DataFrame, rate: float = 0.03, max_days: int = 3, seed: int = 42) -> DataFrame:
    """Move a random share of rows back 1..``max_days`` days (order and version time alike).

    ``orders`` carries ``order_ts`` and ``updated_ts`` as timestamps. Each
    row, duplicates included, is drawn independently: identical rows are
    told apart by their copy number, so the draw does not depend on how
    rows are partitioned.
    """
    cols = orders.columns
    ided = number_copies(orders)
    ident = [F.col(c) for c in cols] + [F.col("_copy")]
    late = draw_unit(seed, "late", *ident) < F.lit(float(rate))
    days = F.when(late, draw_int(1, max_days, seed, "late-days", *ident)).otherwise(F.lit(0))
    shifted = ided.withColumn("_k", days)
    back = F.make_dt_interval(days=F.col("_k"))
    return shifted.withColumns(
        {"order_ts": F.col("order_ts") - back, "updated_ts": F.col("updated_ts") - back}
    ).select(*cols)


def duplicate_count(n: int, rate: float) -> int:
    """How many copies to add to ``n`` rows: none for rate 0 or no rows, else at least one."""
    if n == 0 or rate == 0:
        return 0
    return min(n, max(1, math.floor(n * float(rate))))


def inject_duplicates(df: DataFrame, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Append exact copies of ``k`` rows chosen uniformly without replacement (by position).

    Positions are row identities (values plus copy number), ranked by a
    seeded hash; the ``k`` smallest are taken exactly, without sorting the
    table in one task.
    """
    checkpoint_root(df.sparkSession)
    # The input is counted, numbered and appended to: store it once.
    df = df.checkpoint(eager=True)
    k = duplicate_count(df.count(), rate)
    if k == 0:
        return df
    ided = number_copies(df)
    keyed = ided.withColumn("_key", row_key(ided, seed, "duplicate"))
    picked = smallest_by_key(keyed, "_key", k).select(*df.columns)
    return df.unionByName(picked)


def sample_exact(df: DataFrame, keys: list[str], rate: float, seed: int = 42) -> DataFrame:
    """Exactly floor(K * rate) distinct key values, uniformly without replacement (null is a value)."""
    distinct = df.select(*keys).distinct()
    n = math.floor(distinct.count() * float(rate))
    keyed = distinct.withColumn("_key", draw_hash(seed, "sample", *keys))
    return smallest_by_key(keyed, "_key", n).select(*keys)


def derive_updates(recent_open: DataFrame, customers: DataFrame, day: str, rate: float = 0.0, seed: int = 42) -> DataFrame:
    """Next versions of a uniform sample of recently open orders.

    ``recent_open`` has one row per order (order_id, customer_id, order_ts,
    updated_ts, status). Each sampled order advances one status step; a
    missing or empty customer is drawn from the customer pool; the version
    time is a drawn second of ``day`` when that is after the previous
    version, otherwise the previous version plus 5 to 59 minutes.
    """
    n = math.floor(recent_open.count() * float(rate))
    keyed = recent_open.withColumn("_key", draw_hash(seed, "update", F.col("order_id")))
    sampled = smallest_by_key(keyed, "_key", n).drop("_key")
    indexed, pick = _pick(customers, "customer_id", draw_unit(seed, "fallback", F.col("order_id")), "c")
    drawn = sampled.withColumn("_c", pick)
    joined = drawn.join(indexed.withColumnRenamed("customer_id", "_drawn"), drawn["_c"] == indexed["_c_idx"], "left")
    candidate = _plus_seconds(_midnight(day), draw_int(0, SECONDS_IN_FEED_DAY - 1, seed, "update-ts", F.col("order_id")))
    base = F.greatest("order_ts", "updated_ts")
    later = _plus_seconds(base, draw_int(5, 59, seed, "update-minutes", F.col("order_id")) * F.lit(60))
    keep_customer = F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    return joined.select(
        "order_id",
        F.when(keep_customer, F.col("customer_id")).otherwise(F.col("_drawn")).alias("customer_id"),
        "order_ts",
        next_status("status").alias("status"),
        F.when(candidate > base, candidate).otherwise(later).alias("updated_ts"),
    )
