"""The raw landing zone: JSON-lines files, one folder per dataset and day.

Layout under a landing root: ``raw/<dataset>/ingest_date=<yyyy-MM-dd>/``.

Two kinds of input arrive here. Feeds written by :func:`write_landing` are
clean JSON lines and are read back with a declared schema
(:func:`read_landing`). A second source delivers files whose lines may be
truncated, padded, typed wrongly or dated for another day; those are kept as
one row per line and checked line by line (:func:`parse_lines`), so good
lines load and every bad line is kept with its reason instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.times import duck_instant as _duck_instant
from daybook.functions.times import parse_instant
from daybook.sources.schemas import (
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TIME_FIELDS,
    all_text,
)
from daybook.sources.partitions import empty_partitions, replace_partitions, write_partitioned
from daybook.sources.tables import existing_paths, staged

# ---------------------------------------------------------------- folders


def day_folder(root: str, dataset: str, day: str) -> str:
    """The landing folder of one dataset and day."""
    return f"{root.rstrip('/')}/raw/{dataset}/ingest_date={day}"


def write_landing(
    df: DataFrame,
    root: str,
    dataset: str,
    day: str,
    *,
    files: int | None = None,
) -> str:
    """Write one day of a feed as UTF-8 JSON lines into its landing folder.

    The folder is replaced as a whole; other days' folders are not touched.
    Null fields are left out of the objects and read back as null. A single
    file (or any fixed number) is produced only when ``files`` asks for it,
    because funnelling a day through one task serialises the write.
    """
    out = df
    if files is not None:
        out = out.repartition(files)
    folder = day_folder(root, dataset, day)
    (
        out.write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("encoding", "UTF-8")
        .json(folder)
    )
    return folder


def read_landing(
    spark: SparkSession,
    root: str,
    dataset: str,
    day: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """One landing day of a dataset.

    With a schema the files are read once and types are fixed; without one
    Spark infers the schema from the files (an extra pass, and types follow
    whatever the day's data happens to hold).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(day_folder(root, dataset, day))


def landed_fields(spark: SparkSession, root: str, dataset: str, day: str, fields: Iterable[str]) -> list[str]:
    """Those of ``fields`` that some JSON object of the landing day has; each search ends at the first such line."""
    names = spark.read.text(day_folder(root, dataset, day)).select(F.json_object_keys("value").alias("names"))
    return [f for f in fields if not names.where(F.array_contains("names", f)).isEmpty()]


CORRUPT = "_corrupt_record"


def read_landing_checked(
    spark: SparkSession,
    root: str,
    dataset: str,
    day: str,
    schema: T.StructType | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One landing day split into parsed rows and malformed lines.

    Malformed lines are kept in Spark's corrupt-record column instead of
    silently turning into null rows; the good rows come back without that
    column, the bad ones with it. Spark refuses a plan that reads the
    corrupt-record column alone (such as a bare count of the bad rows), so
    store the bad rows (for example in a quarantine table) before counting.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())]))
    df = reader.json(day_folder(root, dataset, day))
    if CORRUPT not in df.columns:
        return df, df.limit(0)
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull())
    return good, bad


def read_landing_days(
    spark: SparkSession,
    root: str,
    dataset: str,
    days: Iterable[str],
    schema: T.StructType,
) -> DataFrame:
    """Several landing days of a dataset; days without a folder are skipped.

    Reading only the named folders avoids listing the whole landing zone.
    When no folder exists the result is an empty frame of the schema.
    """
    paths = existing_paths(spark, [day_folder(root, dataset, d) for d in days])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(paths)


def read_recent_days(
    spark: SparkSession,
    root: str,
    dataset: str,
    day: str,
    schema: T.StructType,
    *,
    first_back: int = 1,
    last_back: int = 3,
) -> DataFrame:
    """The landing days ``first_back``..``last_back`` days before ``day`` (missing days skipped)."""
    from daybook.functions.times import shift_day_text

    days = [shift_day_text(day, -n) for n in range(first_back, last_back + 1)]
    return read_landing_days(spark, root, dataset, days, schema)


def orders_text_schema() -> T.StructType:
    """The order feed as all-text columns, the way it is delivered."""
    return all_text(ORDER_COLUMNS)


# ------------------------------------------------------------ line checks

# Field names and JSON types each dataset declares.
ORDER_LINE_FIELDS = {c: "string" for c in ORDER_COLUMNS}
ITEM_LINE_FIELDS = {c: "string" for c in ITEM_COLUMNS}
ITEM_LINE_FIELDS["qty"] = "integer"
ITEM_LINE_FIELDS["unit_price"] = "number"

DECLARED_FIELDS = {"orders": ORDER_LINE_FIELDS, "order_items": ITEM_LINE_FIELDS}
TIME_FIELDS = {"orders": ORDER_TIME_FIELDS, "order_items": ("ingested_at",)}

_WS_EDGES = r"^\s+|\s+$"


def clean_line(line: Column) -> Column:
    """The line without surrounding white space and one leading byte-order mark."""
    trimmed = F.regexp_replace(line, _WS_EDGES, "")
    return F.regexp_replace(F.regexp_replace(trimmed, "^\uFEFF", ""), _WS_EDGES, "")


def is_blank(line: Column) -> Column:
    """Lines holding only white space are skipped, neither loaded nor rejected."""
    return F.regexp_replace(line, r"\s", "") == ""


def one_json_object(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else null.

    The parser reads the first value and ignores the rest, so the text must
    also parse as the only element of a list and as the only field of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(text.startswith("{") & alone, F.try_parse_json(text))


def _json_type_ok(value: Column, kind: str, written: Column) -> Column:
    """True when a variant field is absent, JSON null, or of the declared JSON kind.

    ``written`` is the field's text: an integer has digits only and fits a bigint.
    """
    tname = F.schema_of_variant(value)
    if kind == "string":
        ok = tname == "STRING"
    elif kind == "integer":
        number = tname.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | tname.startswith("DECIMAL(")
        ok = number & written.rlike(r"^-?\d+\z") & written.try_cast("bigint").isNotNull()
    else:
        ok = tname.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | tname.startswith("DECIMAL(")
    return value.isNull() | F.is_variant_null(value) | ok


def _day_repair() -> Column:
    """Whether a line names no day or another one than its folder, which the folder's can replace."""
    return F.col("_ok_ingest_date") & ~F.coalesce(F.col("_raw_ingest_date") == F.col("folder_ingest_date"), F.lit(False))


def _qty_repair() -> Column:
    """Whether an item's quantity is a number written as text."""
    digits = F.col("_qty_text").rlike(r"^[0-9]+\z") & F.col("_qty_text").try_cast("bigint").isNotNull()
    return F.coalesce(~F.col("_ok_qty") & digits, F.lit(False))


def parse_lines(lines: DataFrame, dataset: str | None = None, *, repair: bool = False) -> DataFrame:
    """Check and type landed lines, of one dataset or of all, in one scan.

    Input columns: ``line_id, dataset, ingest_date, file_name, line_no,
    line``. Output: every non-blank line with ``reason`` (null for a good
    line; ``not_json``, ``bad_type``, ``wrong_day`` or ``unknown_dataset``
    otherwise) and the fields that any dataset declares, typed, times as
    instants; fields that the line's own dataset doesn't declare are null.
    JSON token types are checked exactly through Spark's VARIANT parser, so
    ``"qty": "3"`` is caught even though a string reader would accept it.

    With ``repair`` a missing or different day becomes the folder's and a
    quantity written as text becomes a number before the verdict, which then
    has ``day_repaired`` and ``qty_repaired`` too.

    The work is staged in successive projections (clean text, then one
    parse, then per-field extraction, then the verdict) so each line is
    cleaned and parsed once, however many fields look at it.
    """
    declared = {dataset: DECLARED_FIELDS[dataset]} if dataset else DECLARED_FIELDS
    fields = {name: kind for own in declared.values() for name, kind in own.items()}
    times = {name for own in declared for name in TIME_FIELDS[own]}
    known = F.col("dataset").isin(*declared)
    wanted = lines.where(known) if dataset else lines
    base = wanted.where(~is_blank(F.col("line"))).select(
        "line_id",
        "dataset",
        F.col("ingest_date").alias("folder_ingest_date"),
        "file_name",
        "line_no",
        "line",
        clean_line(F.col("line")).alias("_text"),
    )
    parsed = base.withColumn("_v", one_json_object(F.col("_text"))).withColumn("_object", F.col("_v").isNotNull())
    v = F.col("_v")
    extracted = {}
    for name, kind in fields.items():
        target = {"string": "string", "integer": "bigint", "number": "double"}[kind]
        own = F.col("dataset").isin(*[d for d, names in declared.items() if name in names])
        ok = _json_type_ok(F.variant_get(v, f"$.{name}", "variant"), kind, F.get_json_object("_text", f"$.{name}"))
        extracted[f"_ok_{name}"] = ~own | ok
        extracted[f"_raw_{name}"] = F.when(own, F.try_variant_get(v, f"$.{name}", target))
    if repair:
        qty = F.variant_get(v, "$.qty", "variant")
        extracted["_qty_text"] = F.when(F.schema_of_variant(qty) == "STRING", F.try_variant_get(v, "$.qty", "string"))
    fielded = parsed.select("*", *[c.alias(n) for n, c in extracted.items()])
    repairs = []
    if repair:
        fielded = fielded.withColumns(
            {"day_repaired": _day_repair(), "qty_repaired": _qty_repair() if "qty" in fields else F.lit(False)}
        ).withColumn("_raw_ingest_date", F.when(F.col("day_repaired"), F.col("folder_ingest_date")).otherwise(F.col("_raw_ingest_date")))
        if "qty" in fields:
            number = F.when(F.col("qty_repaired"), F.col("_qty_text").try_cast("bigint")).otherwise(F.col("_raw_qty"))
            fielded = fielded.withColumns({"_raw_qty": number, "_ok_qty": F.col("_ok_qty") | F.col("qty_repaired")})
        repairs = ["day_repaired", "qty_repaired"]
    typed = {}
    type_ok = F.lit(True)
    for name in fields:
        raw = F.col(f"_raw_{name}")
        type_ok = type_ok & F.col(f"_ok_{name}")
        if name in times:
            typed[name] = parse_instant(raw, iso_only=True)
            type_ok = type_ok & (raw.isNull() | typed[name].isNotNull())
        else:
            typed[name] = raw
    day_ok = F.coalesce(F.col("_raw_ingest_date") == F.col("folder_ingest_date"), F.lit(False))
    reason = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(~known, F.lit("unknown_dataset"))
        .when(~type_ok, F.lit("bad_type"))
        .when(~day_ok, F.lit("wrong_day"))
    )
    verdict = F.struct(
        F.col("line_id"),
        F.col("dataset"),
        F.col("folder_ingest_date"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        reason.alias("reason"),
        *[c.alias(n) for n, c in typed.items()],
        *repairs,
    )
    # The verdict leaves through a one-element generate: a later filter on it (good
    # lines, rejects) is then applied to the finished verdict instead of being
    # rewritten, by predicate pushdown, into the per-field checks it is made of.
    return fielded.select(F.inline(F.array(verdict)))


def good_lines(parsed: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of the lines that passed every check, with their line id."""
    columns = ORDER_COLUMNS if dataset == "orders" else ITEM_COLUMNS
    return parsed.where(F.col("reason").isNull() & (F.col("dataset") == dataset)).select("line_id", *columns)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines that failed a check, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id",
        "dataset",
        F.col("folder_ingest_date").alias("ingest_date"),
        "file_name",
        "line_no",
        "line",
        "reason",
    )


def undeclared_fields(lines: DataFrame) -> DataFrame:
    """Top-level field names of JSON-object lines that their dataset does not declare.

    One row per (dataset, field_name) with the number of lines carrying the
    field and the first folder day it appeared in.
    """
    text = clean_line(F.col("line"))
    v = one_json_object(text)
    keys = F.json_object_keys(text)
    declared_orders = F.array(*[F.lit(c) for c in ORDER_LINE_FIELDS])
    declared_items = F.array(*[F.lit(c) for c in ITEM_LINE_FIELDS])
    declared = F.when(F.col("dataset") == "orders", declared_orders).otherwise(declared_items)
    considered = lines.where(
        F.col("dataset").isin("orders", "order_items") & v.isNotNull()
    ).select("line_id", "dataset", "ingest_date", F.array_distinct(keys).alias("keys"), declared.alias("declared"))
    extra = considered.select(
        "line_id",
        "dataset",
        "ingest_date",
        F.explode(F.array_except("keys", "declared")).alias("field_name"),
    )
    return extra.groupBy("dataset", "field_name").agg(
        F.count("*").alias("lines"), F.min("ingest_date").alias("first_ingest_date")
    )


def infer_day_schemas(lines: DataFrame) -> DataFrame:
    """The schema each landing day's JSON objects imply, when none is declared.

    One row per dataset and folder day with the merged schema of its object
    lines (``schema_of_variant_agg``, a distributed aggregate, so no day's
    lines are gathered in one place), and how many lines were read and parsed.
    """
    text = clean_line(F.col("line"))
    objects = one_json_object(text)
    return lines.where(~is_blank(F.col("line"))).groupBy("dataset", "ingest_date").agg(
        F.schema_of_variant_agg(objects).alias("inferred_schema"),
        F.count("*").alias("lines"),
        F.count(objects).alias("object_lines"),
    )


def landed_days(lines: DataFrame) -> set[tuple[str, str]]:
    """Every (dataset, folder day) that has lines: one entry per landing folder."""
    return {tuple(r) for r in lines.select("dataset", "ingest_date").distinct().collect()}


def quarantine_rejects(parsed: DataFrame, quarantine_path: str, landed: set[tuple[str, str]]) -> None:
    """Replace the quarantined lines of the ``landed`` datasets and days with the rejects among ``parsed``."""
    rejects = rejected_lines(parsed)
    write_partitioned(rejects, quarantine_path, ["dataset", "ingest_date"])
    clean = [f"{quarantine_path}/dataset={name}/ingest_date={day}" for name, day in sorted(landed - landed_days(rejects))]
    empty_partitions(rejects, clean, ["dataset", "ingest_date"])


def load_landing_lines(
    lines: DataFrame,
    good_paths: dict[str, str],
    quarantine_path: str,
) -> None:
    """Load the good lines of each dataset and set every rejected line aside, in one run.

    Lines are scanned and checked once, and the verdicts stored; good rows are
    written per dataset partitioned by ``ingest_date`` and rejects to a
    quarantine table partitioned by dataset and day. Exactly the days that
    ``lines`` has are replaced: a day loaded again without rejects, or without
    good lines, keeps none of its earlier ones.
    """
    landed = landed_days(lines)
    parsed = staged(parse_lines(lines), "checked-lines")
    for dataset, path in good_paths.items():
        replace_partitions(good_lines(parsed, dataset), path, [day for name, day in landed if name == dataset], rebalance=True)
    quarantine_rejects(parsed, quarantine_path, landed)


# ------------------------------------------------------------ oracle SQL


def _duck_clean(col: str) -> str:
    trim = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    inner = trim.format(x=col)
    no_bom = f"regexp_replace({inner}, '^' || chr(65279), '')"
    return trim.format(x=no_bom)


def _duck_parse_sql(dataset: str) -> str:
    fields = DECLARED_FIELDS[dataset]
    times = set(TIME_FIELDS[dataset])
    checks, values = [], []
    for name, kind in fields.items():
        jt = f"json_type(t, '$.{name}')"
        allowed = {
            "string": "('VARCHAR', 'NULL')",
            "integer": "('BIGINT', 'UBIGINT', 'NULL')",
            "number": "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
        }[kind]
        checks.append(f"coalesce({jt} IN {allowed}, TRUE)")
        if kind == "string":
            value = f"json_extract_string(t, '$.{name}')"
        elif kind == "integer":
            value = f"TRY_CAST(json_extract(t, '$.{name}') AS BIGINT)"
        else:
            value = f"TRY_CAST(json_extract(t, '$.{name}') AS DOUBLE)"
        if name in times:
            checks.append(f"(json_extract_string(t, '$.{name}') IS NULL OR {_duck_instant('_v_' + name, iso_only=True)} IS NOT NULL)")
            values.append(f"{value} AS _v_{name}")
        else:
            values.append(f"{value} AS {name}")
    typed = ", ".join(
        f"{_duck_instant('_v_' + n, iso_only=True)} AS {n}" if n in times else n for n in fields
    )
    return (
        "SELECT line_id, dataset, folder_ingest_date, file_name, line_no, line, "
        "CASE WHEN NOT is_object THEN 'not_json' WHEN NOT (" + " AND ".join(checks) + ") THEN 'bad_type' "
        "WHEN coalesce(json_extract_string(t, '$.ingest_date') <> folder_ingest_date, TRUE) THEN 'wrong_day' END AS reason, "
        + typed
        + " FROM (SELECT *, "
        + ", ".join(values)
        + " FROM (SELECT line_id, dataset, ingest_date AS folder_ingest_date, file_name, line_no, line, "
        "CASE WHEN coalesce(json_valid(t) AND starts_with(t, '{'), FALSE) THEN t END AS t, "
        "coalesce(json_valid(t) AND starts_with(t, '{'), FALSE) AS is_object FROM (SELECT *, "
        + _duck_clean("line")
        + f" AS t FROM landing_lines WHERE dataset = '{dataset}' AND NOT regexp_full_match(line, '\\s*'))))"
    )


LANDING_ORDERS_PARSED_SQL = _duck_parse_sql("orders")
LANDING_ITEMS_PARSED_SQL = _duck_parse_sql("order_items")

LANDING_ORDERS_LOAD_SQL = (
    "SELECT line_id, " + ", ".join(c if c != "ingest_date" else "ingest_date" for c in ORDER_COLUMNS)
    + " FROM (" + LANDING_ORDERS_PARSED_SQL + ") WHERE reason IS NULL"
)
LANDING_ITEMS_LOAD_SQL = (
    "SELECT line_id, " + ", ".join(ITEM_COLUMNS) + " FROM (" + LANDING_ITEMS_PARSED_SQL + ") WHERE reason IS NULL"
)
LANDING_REJECT_QUARANTINE_SQL = " UNION ALL ".join(
    "SELECT line_id, dataset, folder_ingest_date AS ingest_date, file_name, line_no, line, reason FROM ("
    + sql
    + ") WHERE reason IS NOT NULL"
    for sql in (LANDING_ORDERS_PARSED_SQL, LANDING_ITEMS_PARSED_SQL)
)

_DECLARED_SQL = {
    "orders": "[" + ", ".join(f"'{c}'" for c in ORDER_LINE_FIELDS) + "]",
    "order_items": "[" + ", ".join(f"'{c}'" for c in ITEM_LINE_FIELDS) + "]",
}

LANDING_FIELD_DRIFT_SQL = (
    "SELECT dataset, field_name, count(DISTINCT line_id) AS lines, min(ingest_date) AS first_ingest_date FROM ("
    "SELECT line_id, dataset, ingest_date, unnest(json_keys(j)) AS field_name FROM (SELECT *, CASE WHEN "
    "coalesce(json_valid(t) AND starts_with(t, '{'), FALSE) THEN t END AS j FROM (SELECT *, "
    + _duck_clean("line")
    + " AS t FROM landing_lines) WHERE dataset IN ('orders', 'order_items')) WHERE j IS NOT NULL) "
    "WHERE NOT list_contains(CASE WHEN dataset = 'orders' THEN "
    + _DECLARED_SQL["orders"]
    + " ELSE "
    + _DECLARED_SQL["order_items"]
    + " END, field_name) GROUP BY 1, 2"
)

COMBINED_ORDER_FEED_SQL = (
    "SELECT order_id, customer_id, "
    + _duck_instant("order_ts")
    + " AS order_ts, status, "
    + _duck_instant("updated_ts")
    + " AS updated_ts, ingest_date, run_id, "
    + _duck_instant("ingested_at")
    + " AS ingested_at, source_system FROM raw_orders UNION ALL SELECT "
    + ", ".join(ORDER_COLUMNS)
    + " FROM ("
    + LANDING_ORDERS_LOAD_SQL
    + ")"
)

WRITE_LANDING_DAY_SQL = "SELECT * FROM raw_orders WHERE ingest_date = (SELECT max(ingest_date) FROM raw_orders)"
