"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring. A row's key hashes to
a place on the ring and belongs to the shard of the next point clockwise. A
shard takes rows up to its bound; rows beyond it continue clockwise to the
next point whose shard has room. Balance is thus guaranteed, and when a shard
is added or removed most rows keep their place.

The ring is cut into a fixed number of cells. Only the row count per cell
reaches the driver, which walks the ring once and decides how many rows of
each cell go to which shard. The plan's size depends on the number of cells
and points, never on the number of rows.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring_points(shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order; a shard's points never depend on the others."""
    points = []
    for shard in range(shards):
        for i in range(points_per_shard):
            digest = hashlib.sha256(f"{shard}/{i}".encode()).digest()
            points.append((int.from_bytes(digest[:8], "big") % CELLS, shard))
    return sorted(points)


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may take: with no slack, counts that differ by one at most."""
    if slack > 0:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def walk(counts: dict[int, int], points: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs (cell, first rank, end rank, shard, first slot) that place every counted row.

    Rows stay with the shard of the next point while it has room; then the
    rest of each cell continues clockwise.
    """
    room, filled, runs, rest = list(room), [0] * len(room), [], []
    cells = [cell for cell, _ in points]

    def place(cell: int, rank: int, n: int, shard: int) -> int:
        taken = min(n, room[shard])
        if taken:
            runs.append((cell, rank, rank + taken, shard, filled[shard]))
            room[shard] -= taken
            filled[shard] += taken
        return taken

    for cell in sorted(counts):
        at = bisect.bisect_left(cells, cell) % len(points)
        taken = place(cell, 0, counts[cell], points[at][1])
        if taken < counts[cell]:
            rest.append((cell, at, taken))
    for cell, at, rank in rest:
        while rank < counts[cell]:
            at = (at + 1) % len(points)
            rank += place(cell, rank, counts[cell] - rank, points[at][1])
    return runs


def assign_shards(
    rows: DataFrame, key: Column, shards: int, points_per_shard: int = 256, slack: float = 0.0
) -> DataFrame:
    """``rows`` with columns ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``key`` places a row on the ring; null is a key like any other. Rows of
    one cell are ranked by their place on the ring and then by all their
    columns, so ties are only between equal rows and the result does not
    depend on how rows lie in the input. With ``slack`` 0 shard sizes differ
    by one row at most; a slack of 0.1 lets a shard hold 10% above the mean
    and moves fewer rows when the number of shards changes. Columns of
    ``rows`` may have any name: they are carried in one struct. An empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    names = rows.columns
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("r"), F.xxhash64(key).alias("h")).withColumn(
        "cell", F.pmod("h", F.lit(CELLS)).cast("int")
    )
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # CELLS rows at most
    runs = walk(counts, ring_points(shards, points_per_shard), bounds(sum(counts.values()), shards, slack))
    plan = spark.createDataFrame(runs, "cell int, low long, high long, shard int, base long")
    by_cell = plan.groupBy("cell").agg(F.collect_list(F.struct("low", "high", "shard", "base")).alias("runs"))
    ranked = placed.selectExpr("*", "row_number() OVER (PARTITION BY cell ORDER BY h, r) - 1 AS rank")
    run = F.filter("runs", lambda x: (x["low"] <= F.col("rank")) & (F.col("rank") < x["high"]))[0]
    return (
        ranked.join(F.broadcast(by_cell), "cell")
        .withColumn("run", run)
        .select(
            *[F.col("r").getField(c).alias(c) for c in names if c not in ("shard", "slot")],
            F.col("run.shard").alias("shard"),
            (F.col("run.base") + F.col("rank") - F.col("run.low")).alias("slot"),
        )
    )
