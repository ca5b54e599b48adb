"""Merge the many small files that continuous loading leaves in a table's days.

The files' sizes decide which days gain from it; only those are rewritten. Their rows
are first written to a hidden folder inside the table and compared with the old ones;
only then are the days replaced. A run that stops before that leaves the table as it
was. Replacing a day deletes its old files and moves the new ones in; if a run stops
between these two steps, the day is missing, and the next run restores it from the hidden
folder before it does anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.partitions import replace_partitions
from daybook.sources.tables import read_table, remove_own_folder, table_exists

#: Size that files should have, in bytes.
TARGET = 128 * 1024 * 1024
HIDDEN = "_compacted"


class RowsDiffer(RuntimeError):
    """Rewritten days don't hold exactly the rows of the old ones."""


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Per landing day of a table its number of data ``files`` and their ``bytes``; no file is opened."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    # A recursive listing goes into hidden folders too.
    own = listed.where(~F.col("path").contains(f"/{HIDDEN}/"))
    day = F.regexp_extract("path", r"/ingest_date=([^/]+)/[^/]+$", 1).alias("ingest_date")
    return own.groupBy(day).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def days_to_compact(files: DataFrame, target: int = TARGET) -> DataFrame:
    """The days that would have fewer files than now, with the number they ``need``."""
    need = F.greatest(F.ceil(F.col("bytes") / target), F.lit(1)).cast("int")
    return files.withColumn("need", need).where(F.col("files") > F.col("need"))


def _fingerprint(rows: DataFrame) -> dict[str, tuple]:
    """Per day its number of rows and the sum of their hashes, which equal rows raise each time."""
    code = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    per_day = rows.groupBy("ingest_date").agg(F.count("*").alias("n"), F.sum(code).alias("codes"))
    return {r["ingest_date"]: (r["n"], r["codes"]) for r in per_day.collect()}


def restore_days(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Bring back days that a stopped run had deleted but not yet replaced; return them."""
    hidden = f"{path}/{HIDDEN}"
    if not table_exists(spark, f"{hidden}/_SUCCESS"):
        return []
    saved = read_table(spark, hidden, schema)
    days = [r[0] for r in saved.select("ingest_date").distinct().collect()]
    missing = sorted(d for d in days if not table_exists(spark, f"{path}/ingest_date={d}"))
    if missing:
        replace_partitions(saved.where(F.col("ingest_date").isin(*missing)), path, missing, days_with_rows=missing, files_per_day=1)
    return missing


def compact_days(spark: SparkSession, path: str, schema: T.StructType, target: int = TARGET) -> list[str]:
    """Rewrite the days of the table at ``path`` that get fewer files by it; return them.

    A day gets one file for each ``target`` bytes that its old files have, rounded up.
    Its rows stay exactly as they were, repeated ones included.
    """
    restore_days(spark, path, schema)
    plan = {r["ingest_date"]: r["need"] for r in days_to_compact(day_files(spark, path), target).collect()}
    if not plan:
        return []
    hidden, days = f"{path}/{HIDDEN}", sorted(plan)
    old = read_table(spark, path, schema).where(F.col("ingest_date").isin(*days))
    need = F.element_at(F.create_map(*[F.lit(x) for item in plan.items() for x in item]), F.col("ingest_date"))
    # Rows are dealt by their place in the old files, so that copies of one row don't pile up.
    part = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), need)
    dealt = old.withColumn("_part", part).repartition("ingest_date", "_part").drop("_part")
    dealt.write.mode("overwrite").partitionBy("ingest_date").parquet(hidden)
    new = read_table(spark, hidden, schema)
    if _fingerprint(new) != _fingerprint(old):
        raise RowsDiffer(f"compacted days of {path} differ from the old ones, which are left as they were")
    # Each saved file becomes one file of the day, read whole by one task.
    again = new.withColumn("_file", F.col("_metadata.file_name")).repartition("ingest_date", "_file").drop("_file")
    again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path)
    remove_own_folder(spark, hidden)
    return days
