"""The producer's run log: one appended row per landing run.

Re-runs of a day add rows instead of replacing them, so the log keeps the
history of every attempt. Rows are only ever appended; existing files are
never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.partitions import append_rows
from daybook.sources.schemas import RUN_LOG


def run_row(
    spark: SparkSession,
    run_id: str,
    process_date: str,
    run_ts: str,
    new_orders: int,
    num_updates: int,
    late_rate: float,
    dup_rate: float,
) -> DataFrame:
    """One run-log row with the log's declared types."""
    return spark.createDataFrame(
        [(run_id, process_date, run_ts, int(new_orders), int(num_updates), float(late_rate), float(dup_rate))],
        RUN_LOG,
    )


def append_run(spark: SparkSession, log_path: str, **fields) -> None:
    """Append one run to the log at ``log_path`` (the log is created by its first run)."""
    append_rows(run_row(spark, **fields), log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG).parquet(log_path)
