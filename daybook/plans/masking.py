"""A copy of the shop's tables for development, without real customer ids.

Each id is replaced by its HMAC-SHA256 under a secret key. The same id gets the same
pseudonym in all tables and on every run, so joins and counts by customer give what they
give on the original, and only who has the key can tell whom a pseudonym stands for.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.partitions import write_partitioned
from daybook.sources.tables import table_exists

#: Bytes that SHA-256 takes in at a time; keys are brought to this length.
_KEY_BYTES = 64


@dataclass(frozen=True)
class ShopTables:
    """Orders and items as delivered, and customers."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame


def pseudonym(spark: SparkSession, value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text as 64 hexadecimal digits; null and empty texts stay as they are.

    The key reaches the tasks as the value of a subquery, so it shows up neither in query
    plans nor in event logs.
    """
    if not key:
        raise ValueError("masking needs a secret key")
    block = (hashlib.sha256(key).digest() if len(key) > _KEY_BYTES else key).ljust(_KEY_BYTES, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block))]
    row = spark.createDataFrame(pads, "inner_pad binary, outer_pad binary")
    inner, outer = row.select("inner_pad").scalar(), row.select("outer_pad").scalar()
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value != "", F.sha2(F.concat(outer, digest), 256)).otherwise(value)


def masked(tables: ShopTables, key: bytes) -> ShopTables:
    """The tables with pseudonyms for customer ids and all else as it is."""
    def hide(rows: DataFrame) -> DataFrame:
        return rows.withColumn("customer_id", pseudonym(rows.sparkSession, F.col("customer_id"), key))

    return ShopTables(hide(tables.orders), tables.order_items, hide(tables.customers))


def copy_masked(tables: ShopTables, root: str, key: bytes) -> None:
    """Write masked copies to ``root``: ``orders`` and ``order_items`` by landing day, and ``customers``.

    Each copy takes a folder of its own. One that exists is refused, so a wrong path can't
    replace production tables.
    """
    spark = tables.orders.sparkSession
    if table_exists(spark, root):
        raise FileExistsError(f"{root} exists; name a new folder for the copy")
    copy = masked(tables, key)
    write_partitioned(copy.orders, f"{root}/orders", ["ingest_date"], mode="error")
    write_partitioned(copy.order_items, f"{root}/order_items", ["ingest_date"], mode="error")
    copy.customers.write.parquet(f"{root}/customers")
