"""A bronze table that gains columns as its source's files gain fields.

New columns are only ever added. Days loaded before a column existed keep their files
and read back with nulls, because readers ask for the table's present columns. These are
kept as an empty Parquet table in a hidden folder, so no reader has to open all files to
find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sources.landing import clean_line, good_lines, landed_days, parse_lines
from daybook.sources.partitions import write_partitioned, empty_partitions
from daybook.sources.tables import staged, table_exists

COLUMNS = "_columns"


def _part(value: Column, path: str, kind: str) -> Column:
    """A part of a variant if it has the JSON type ``kind`` (string or integer), else null."""
    part = F.variant_get(value, path, "variant")
    if kind == "string":
        return F.when(F.schema_of_variant(part) == "STRING", F.try_variant_get(part, "$", "string"))
    written = F.try_variant_get(part, "$", "string")
    number = F.schema_of_variant(part).isin("BIGINT", "INT", "SMALLINT", "TINYINT") | F.schema_of_variant(part).startswith("DECIMAL(")
    return F.when(number & written.rlike(r"^-?\d+\z"), written.try_cast("bigint"))


def _is(value: Column, path: str, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(value, path, "variant")).startswith(kind), F.lit(False))


def order_extras(line: Column) -> dict[str, Column]:
    """The fields that order lines may gain, from the line as a variant; null where the JSON type doesn't fit.

    An object stays non-null even if none of its parts fits, and a list keeps its
    length: an element that is no text is null.
    """
    window = F.when(
        _is(line, "$.shipping.window", "OBJECT"),
        F.struct(_part(line, "$.shipping.window.from", "string").alias("from"), _part(line, "$.shipping.window.days", "integer").alias("days")),
    )
    shipping = F.struct(_part(line, "$.shipping.method", "string").alias("method"), window.alias("window"))
    tags = F.transform(F.try_variant_get(line, "$.tags", "array<variant>"), lambda tag: _part(tag, "$", "string"))
    return {
        "shipping": F.when(_is(line, "$.shipping", "OBJECT"), shipping),
        "tags": F.when(_is(line, "$.tags", "ARRAY"), tags),
        "note": _part(line, "$.note", "string"),
    }


def table_columns(spark: SparkSession, path: str) -> T.StructType | None:
    """The present columns of a growing table; None before its first load."""
    return spark.read.parquet(f"{path}/{COLUMNS}").schema if table_exists(spark, f"{path}/{COLUMNS}/_SUCCESS") else None


def read_growing(spark: SparkSession, path: str) -> DataFrame:
    """All days of a growing table with its present columns."""
    schema = table_columns(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def load_order_lines(lines: DataFrame, path: str) -> None:
    """Load the good order lines of the landing days in ``lines`` into the growing table at ``path``.

    Days are loaded in order; the table gains a column with the first day whose good lines
    have its field. Days between two such additions are written together, so a long
    range takes few writes. Exactly the days that ``lines`` has are replaced.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, "orders").where("reason IS NULL")
    value = F.parse_json(clean_line(F.col("line")))
    names = list(order_extras(value))
    typed = good_lines(parsed, "orders").schema
    rows = parsed.withColumn("_v", value).withColumn("_has", F.array(*[F.variant_get("_v", f"$.{n}", "variant").isNotNull() for n in names]))
    rows = staged(rows.select(*typed.names, *[c.alias(n) for n, c in order_extras(F.col("_v")).items()], "_has"), "order-lines")
    days = sorted(day for dataset, day in landed_days(lines) if dataset == "orders")
    first = rows.agg(*[F.min(F.when(F.get("_has", F.lit(i)), F.col("ingest_date"))).alias(n) for i, n in enumerate(names)]).first()

    present = table_columns(spark, path)
    columns = present.names if present is not None else typed.names
    starts = sorted({days[0], *[first[n] for n in names if first[n] and n not in columns]}) if days else []
    for start, end in zip(starts, [*starts[1:], None]):
        columns = columns + [n for n in names if n not in columns and first[n] and first[n] <= start]
        batch = rows.where(F.col("ingest_date") >= start).select(*columns)
        batch = batch if end is None else batch.where(F.col("ingest_date") < end)
        spark.createDataFrame([], batch.schema).write.mode("overwrite").parquet(f"{path}/{COLUMNS}")
        write_partitioned(batch, path, ["ingest_date"])
    loaded = {r[0] for r in rows.select("ingest_date").distinct().collect()}
    empty_partitions(rows.select(*columns), [f"{path}/ingest_date={d}" for d in days if d not in loaded], ["ingest_date"])
