"""Replacing whole partitions of a table, and appending to logs.

Day loads must be re-runnable: loading a day again replaces that day and
leaves every other day alone. Parquet has no transaction log, so the rules a
table format would enforce are built into the write:

* the batch's schema must equal the table's, or the write is refused;
* a row whose partition value is not one of the days being replaced makes
  the write fail inside the job, before anything is committed;
* only the partitions present in the batch are replaced (dynamic partition
  overwrite), and Spark stages the files and swaps them in at commit, so a
  job that dies mid-write leaves the old partition in place;
* a requested day that has no rows is cleared by overwriting its folder with
  an empty frame of the table's schema.

One writer per table at a time is assumed; two concurrent writers of one
day are not isolated from each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.tables import CODEC, staged, table_exists


class SchemaMismatch(ValueError):
    """A batch does not have the table's columns and types."""


def check_schema(df: DataFrame, path: str, partition_column: str) -> None:
    """Refuse a batch whose columns or types differ from the stored table."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        return
    stored = spark.read.parquet(path)
    # Partition discovery may type the partition column; compare data columns by
    # name and type, and the partition column by name only.
    data_cols = [f for f in df.schema.fields if f.name != partition_column]
    stored_cols = [f for f in stored.schema.fields if f.name != partition_column]
    if sorted((f.name, f.dataType.simpleString()) for f in data_cols) != sorted(
        (f.name, f.dataType.simpleString()) for f in stored_cols
    ) or (partition_column and partition_column not in stored.columns):
        raise SchemaMismatch(
            f"batch schema {df.schema.simpleString()} differs from table {path}: "
            f"{stored.schema.simpleString()}"
        )


def replace_partitions(
    df: DataFrame,
    path: str,
    days: Iterable[str],
    *,
    partition_column: str = "ingest_date",
    days_with_rows: Iterable[str] | None = None,
    files_per_day: int | None = None,
    rebalance: bool = False,
) -> None:
    """Replace exactly the partitions ``days`` of the table at ``path`` with the rows of ``df``.

    Rows must belong to one of ``days``; a row of another day fails the write.
    Days without rows in ``df`` end up empty. Callers that already know which
    days have rows pass ``days_with_rows``; otherwise one scan of the
    partition column finds them. Delivered feeds and stored
    tables hold the rows of a day together and are written as they lie. Where rows
    of many days are mixed, ``rebalance`` shuffles them, so that each day gets few files.
    """
    days = sorted(set(days))
    check_schema(df, path, partition_column)
    if days_with_rows is None:
        days_with_rows = [
            r[0]
            for r in df.where(F.col(partition_column).isin(*days))
            .select(partition_column)
            .distinct()
            .collect()
        ]
    days_with_rows = set(days_with_rows)
    allowed = F.col(partition_column).isin(*days)
    guarded = df.withColumn(
        partition_column,
        F.when(allowed, F.col(partition_column)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"row outside the days being replaced in {path}: {partition_column}="),
                    F.coalesce(F.col(partition_column), F.lit("null")),
                )
            )
        ),
    )
    if files_per_day is not None:
        # A fixed number of files per day, only on request.
        guarded = guarded.repartition(files_per_day, partition_column)
    if days_with_rows:
        write_partitioned(guarded, path, [partition_column], rebalance=rebalance and files_per_day is None)
    empty = [f"{path}/{partition_column}={day}" for day in days if day not in days_with_rows]
    empty_partitions(df, empty, [partition_column])


def empty_partitions(df: DataFrame, folders: Iterable[str], columns: Iterable[str]) -> None:
    """Leave the given partitions of a table of ``df``'s schema, partitioned by ``columns``, without rows."""
    spark = df.sparkSession
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in set(columns)])
    for folder in folders:
        if table_exists(spark, folder):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(folder)


def write_partitioned(
    df: DataFrame, path: str, columns: Iterable[str], *, mode: str = "overwrite", rebalance: bool = True
) -> None:
    """Write ``df`` partitioned by ``columns``; in overwrite mode only the partitions present are replaced.

    The rebalance hint lets adaptive execution size the write tasks by bytes:
    small partitions are merged into few tasks (few files), and a partition
    too large for one task is split across several.
    """
    columns = list(columns)
    out = df.hint("rebalance", *columns) if rebalance else df
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path, compression=CODEC)
    )


def update_report(df: DataFrame, path: str, column: str) -> None:
    """Bring a stored report, partitioned by ``column``, to the rows of ``df``, which is the whole report.

    Only partitions whose rows changed are rewritten, and partitions that the
    report no longer has end up empty. ``column`` holds no nulls.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        write_partitioned(df, path, [column])
        return
    before = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    now = df.checkpoint()
    changed = now.exceptAll(before).union(before.exceptAll(now)).select(column).distinct()
    rows = now.join(changed, column, "left_semi").select(*df.columns).checkpoint()
    # One value per partition of the table.
    gone = [r[0] for r in before.join(now, column, "left_anti").select(column).distinct().collect()]
    write_partitioned(rows, path, [column])
    empty_partitions(df, [f"{path}/{column}={value}" for value in gone], [column])


def replace_days_of(table: DataFrame, gone: DataFrame, path: str, columns: list[str]) -> None:
    """Rewrite the partitions of ``table`` (stored at ``path``) that hold rows of ``gone``, without these rows.

    ``gone`` has the partition ``columns`` and the key columns that tell its rows.
    """
    touched = gone.select(*columns).distinct()
    held = table.join(touched, columns, "left_semi")
    kept = staged(held.join(gone, gone.columns, "left_anti").select(*table.columns), "kept-rows")
    write_partitioned(kept, path, columns)
    # One value per partition of the table.
    left = kept.select(*columns).distinct()
    emptied = ["/".join(f"{c}={r[c]}" for c in columns) for r in touched.join(left, columns, "left_anti").collect()]
    empty_partitions(table, [f"{path}/{folder}" for folder in emptied], columns)


def append_rows(df: DataFrame, path: str, *, partition_column: str | None = None) -> None:
    """Append rows to a table; existing files are never rewritten."""
    check_schema(df, path, partition_column or "")
    if partition_column:
        write_partitioned(df, path, [partition_column], mode="append")
    else:
        df.write.mode("append").parquet(path)
