"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import fresh_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Inside an array function Spark evaluates any outer expression anew for
    each element; a lambda variable holds a value that is already computed.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart: two hashes with different seeds."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared working folder and read back.

    Later stages then start from files that every executor can read, so a
    lost executor costs no recomputation, and Spark knows the table's size.
    """
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
