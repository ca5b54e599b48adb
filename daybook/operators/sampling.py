"""Exact-size samples, row identities and dense indexes, without funnelling data through one task.

Three building blocks serve the feed synthesis and sampling jobs:

* :func:`number_copies` gives each row an identity that does not depend on
  partitioning: its values plus a copy number among identical rows. Repeated
  rows are first counted with a partial aggregate, then expanded again in
  chunks spread over all tasks, so a group of copies holding a large share of
  the table never lands in one task.
* :func:`smallest_by_key` keeps exactly the ``k`` rows with the smallest
  64-bit key. It counts rows per key bucket (a small, bounded histogram),
  takes whole buckets below the boundary and refines only the boundary
  bucket, instead of a global sort into one task.
* :func:`dense_index` numbers distinct keys 0..n-1 by hashing them into
  buckets, counting per bucket and offsetting a per-bucket row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.draws import draw_hash
from daybook.session import checkpoint_root

_BUCKET_BITS = 16
_CHUNK = 4096


def row_code(df: DataFrame) -> list[Column]:
    """Two hashes ``_a`` and ``_b`` that tell the rows of ``df`` apart, also where only their nulls differ."""
    # A hash skips nulls, so which columns are null is hashed as well.
    values = [F.col(f"`{c}`") for c in df.columns] + [F.col(f"`{c}`").isNull() for c in df.columns]
    return [F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b")]


def number_copies(df: DataFrame, copy_col: str = "_copy", *, chunk: int = _CHUNK) -> DataFrame:
    """All rows of ``df`` with ``copy_col`` numbering identical rows 0, 1, 2, ...

    The multiset of rows is unchanged; (row values, copy number) is unique.
    """
    cols = df.columns
    coded = df.withColumns({name: code for name, code in zip(("_a", "_b"), row_code(df))})
    # Most rows occur once. Only codes are grouped to find the others, as whole rows would fill a task's memory.
    repeated = coded.groupBy("_a", "_b").agg(F.count("*").alias("_times")).where("_times > 1")
    marked = coded.join(repeated, ["_a", "_b"], "left")
    single = marked.where("_times IS NULL").select(*cols, F.lit(0).cast("long").alias(copy_col))
    counted = marked.where("_times IS NOT NULL").groupBy(*cols).agg(F.count("*").alias("_n"))
    chunks = counted.select(
        *cols,
        "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("int"))).alias("_chunk"),
    )
    # Spread chunks of a large group of copies over all tasks before expanding them.
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    first = F.col("_chunk") * chunk
    last = F.least(F.col("_n"), first + chunk) - 1
    copies = spread.select(*cols, F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(copy_col))
    return single.union(copies)


def row_key(df: DataFrame, seed: int, purpose: str, copy_col: str = "_copy") -> Column:
    """A seeded 64-bit key of a row identity (all columns plus its copy number)."""
    return draw_hash(seed, purpose, *[F.col(c) for c in df.columns if c != copy_col], F.col(copy_col))


def smallest_by_key(df: DataFrame, key: str, k: int, *, max_exact: int = 1_000_000) -> DataFrame:
    """Exactly the ``k`` rows with the smallest ``key`` (a long), ties broken by key order only.

    Keys are assumed distinct (64-bit hashes of distinct identities). Each
    round counts rows per bucket of the next 16 key bits; whole buckets below
    the boundary are kept and only the boundary bucket is refined. Once the
    boundary bucket holds at most ``max_exact`` rows, a bounded top-k finishes.
    """
    if k <= 0:
        return df.limit(0)
    # Several passes read the keyed rows: store them once (lineage cut) so the
    # passes do not recompute what produced them.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    # Keys are ordered as unsigned numbers: buckets are their leading bits, and
    # flipping the sign bit makes the signed sort of ``ukey`` agree with that order.
    ukey = F.col(key).bitwiseXOR(F.lit(-(2**63)))
    selected = []
    remaining = df
    need = k
    prefix_bits = 0
    while prefix_bits < 64:
        shift = max(0, 64 - prefix_bits - _BUCKET_BITS)
        bucket = F.shiftrightunsigned(F.col(key), shift).bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1))
        hist = remaining.groupBy(bucket.alias("_b")).count().orderBy("_b").collect()
        running = 0
        boundary = None
        for row in hist:
            if running + row["count"] >= need:
                boundary = row
                break
            running += row["count"]
        if boundary is None:
            selected.append(remaining)
            break
        if running:
            selected.append(remaining.where(bucket < boundary["_b"]))
        need -= running
        in_boundary = remaining.where(bucket == boundary["_b"])
        if boundary["count"] <= max_exact or shift == 0:
            selected.append(in_boundary.orderBy(ukey).limit(need))
            break
        remaining = in_boundary
        prefix_bits += _BUCKET_BITS
    out = selected[0]
    for part in selected[1:]:
        out = out.unionByName(part)
    return out


def dense_index(
    df: DataFrame, keys: Sequence[str], index_col: str = "_idx", *, buckets: int = 1024
) -> DataFrame:
    """Distinct ``keys`` of ``df`` numbered 0..n-1, reproducibly.

    Keys are hashed into buckets; a per-bucket count (``buckets`` rows) gives
    each bucket its offset, and a row number inside the bucket, ordered by the
    keys, completes the index. No step gathers all keys in one task.
    """
    distinct = df.select(*keys).distinct()
    b = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    with_bucket = distinct.withColumn("_bucket", b)
    counts = with_bucket.groupBy("_bucket").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    within = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = with_bucket.withColumn("_rn", F.row_number().over(within))
    # The offsets table has at most ``buckets`` rows, so broadcasting it is bounded.
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        *keys, (F.col("_off") + F.col("_rn") - 1).cast("long").alias(index_col)
    )
