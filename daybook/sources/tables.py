"""Reading stored tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``);
a lake holds partitioned tables addressed by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.session import fresh_folder

#: Codec of stored tables: random ids, most of a feed's bytes, take about half the room that they take with Parquet's default.
CODEC = "zstd"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    day: str | None = None,
    partition_column: str = "ingest_date",
) -> DataFrame:
    """A partitioned table, optionally one partition of it.

    With a schema, the partition column keeps its declared type instead of
    the one partition discovery would guess (a ``yyyy-MM-dd`` text would
    become a date). Filtering on the bare partition column lets Spark prune
    the other folders (``PartitionFilters`` in the plan).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    if day is not None:
        df = df.where(F.col(partition_column) == F.lit(day))
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists in the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def existing_paths(spark: SparkSession, paths) -> list[str]:
    """The given paths that exist, in their order."""
    return [p for p in paths if table_exists(spark, p)]


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder in the shared working folder and read back.

    Several writes can then start from it without repeating the work, also on
    a cluster that loses executors, and the tables it was read from may be replaced.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
