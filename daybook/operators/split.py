"""Setting apart the few rows of a table that need a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAP_BITS = 25


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hashed ``key`` may be in the only column of ``keys``, and those where it surely isn't.

    Only the first part needs a join, so the texts of the rest are not
    shuffled. The test is a bit map of fixed size (4 MB), which is broadcast.
    """
    wide = (1 << _MAP_BITS) - 1
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(wide).cast("long"))
    parts = (
        keys.select(F.shiftright(place, 15).cast("int").alias("__part"), (place % 32768).alias("bit"))
        .groupBy("__part")
        .agg(F.bitmap_construct_agg("bit").alias("__bits"))
    )
    own = key.bitwiseAND(F.lit(wide).cast("long"))
    at = (own % 32768).cast("int")
    byte = F.conv(F.hex(F.substr("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("__part", F.shiftright(own, 15).cast("int")).join(F.broadcast(parts), "__part", "left")
    marked = marked.withColumn("__maybe", F.coalesce(F.expr("1").bitwiseAND(_shifted(byte, at % 8)) == 1, F.lit(False)))
    keep = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where("__maybe").select(keep), marked.where("NOT __maybe").select(keep)


def _shifted(byte: Column, by: Column) -> Column:
    return F.floor(byte / F.pow(F.lit(2), by)).cast("int")
