"""Repair quarantined lines whose only faults are the day or a quantity written as text, and load them after all.

Recovered rows are added to their dataset's table first and taken out of quarantine
afterwards. Rows that the table has already, by their line id, aren't added again, so a
replay that stops midway is completed by running it again, and a second one loads nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.landing import good_lines, parse_lines
from daybook.sources.partitions import append_rows, replace_days_of
from daybook.sources.tables import staged, table_exists

QUARANTINE = "line_id bigint, file_name string, line_no int, line string, reason string, dataset string, ingest_date string"
REPAIRABLE = ("bad_type", "wrong_day")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected landing lines with their reasons."""
    return spark.read.schema(QUARANTINE).parquet(path)


def repaired_lines(quarantined: DataFrame) -> DataFrame:
    """Those lines that load once repaired, typed, with ``day_repaired`` and ``qty_repaired``.

    They need an order id, an arrival time and, for items, an item id.
    """
    tried = parse_lines(quarantined.where(F.col("reason").isin(*REPAIRABLE)).drop("reason"), repair=True)
    keyed = "order_id IS NOT NULL AND ingested_at IS NOT NULL AND (dataset = 'orders' OR order_item_id IS NOT NULL)"
    return tried.where("reason IS NULL AND (day_repaired OR qty_repaired)").where(keyed)


def replay_quarantine(spark: SparkSession, quarantine_path: str, good_paths: dict[str, str]) -> DataFrame:
    """Load what can be repaired into its dataset's table and take it out of quarantine; return one row per recovered line.

    ``good_paths`` names the table of each dataset. Rows go under the day of the folder
    they landed in. Lines that can't be repaired stay in quarantine, unchanged.
    """
    quarantined = read_quarantine(spark, quarantine_path)
    recovered = staged(repaired_lines(quarantined), "recovered-lines")
    for dataset, path in good_paths.items():
        rows = good_lines(recovered, dataset)
        if table_exists(spark, path):  # a dataset without a single good line has no table yet
            loaded = spark.read.schema(rows.schema).parquet(path).select("line_id", "ingest_date")
            rows = staged(rows.join(loaded, ["line_id", "ingest_date"], "left_anti").select(*rows.columns), "rows-to-add")
        append_rows(rows, path, partition_column="ingest_date")
    replace_days_of(quarantined, recovered.select("line_id", "dataset", "ingest_date"), quarantine_path, ["dataset", "ingest_date"])
    return recovered.select(
        "line_id",
        "dataset",
        F.when(F.col("dataset") == "orders", F.col("order_id")).otherwise(F.col("order_item_id")).alias("record_id"),
        "ingest_date",
        "qty",
        "day_repaired",
        "qty_repaired",
    )
