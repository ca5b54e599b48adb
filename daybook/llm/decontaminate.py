"""Find benchmark passages in documents with a prefix-filtered containment join.

Every benchmark item is cut into windows of 13 words (a shorter item is one
window). A document contains a window only if it contains all its shingles, so
it is enough to look for one of them. Shingles are ordered by how rare they
are in the documents, and each window is looked up by its rarest; windows with
a shingle that no document has are dropped at once. Where a document has such
a shingle, the window must fit there (its length and the shingle's position
in it bound where it can lie) and is then compared word by word.

Documents are read twice, once to count shingles and once to look them up, and
their texts are never shuffled. Executors get the wanted shingles as a bit map
of fixed size that doesn't depend on the benchmark; the exact match is a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.exprs import stored, text_key
from daybook.llm.wordcodes import LOWER, shingle_codes, slices, utf8, word_bounds, word_codes
from daybook.operators.split import split_by_keys

WINDOW = 13
SHINGLE = 5
#: The bit map of wanted shingles has 2 to this power bits: 4 MB.
MAP_BITS = 25
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FACTS = "struct<n_words: int, anchors: array<struct<code: bigint, at: int, first: int, words: array<string>>>>"


def words_of(text: Column) -> Column:
    """Words of a text: A to Z in lower case; null has none."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _item_codes(text: Column) -> Column:
    """Codes of an item's shingles; an item shorter than a shingle has one of all its words."""

    @F.arrow_udf("array<bigint>")
    def codes(texts: pa.Array) -> pa.Array:
        out = []
        for i in range(len(texts)):
            words, _ = word_codes(texts.slice(i, 1))
            out.append(shingle_codes(words, min(SHINGLE, max(1, len(words)))).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return codes(text)


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Rows (item, window number, words, shingle length, codes of the window's shingles)."""
    items = benchmark.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
        words_of(F.col(text_col)).alias("all"),
        _item_codes(F.col(text_col)).alias("codes"),
    ).where(F.size("all") > 0)
    long = F.least(F.lit(window), F.size("all"))
    short = F.least(F.lit(SHINGLE), F.size("all"))
    return (
        items.withColumn("long", long)
        .withColumn("short", short)
        .select("*", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("long") + 1)).alias("number"))
        .select(
            "item",
            "number",
            F.slice("all", F.col("number"), F.col("long")).alias("words"),
            "short",
            F.slice("codes", F.col("number"), F.col("long") - F.col("short") + 1).alias("codes"),
        )
    )


def bit_map(spark: SparkSession, codes: DataFrame) -> Broadcast:
    """The column ``code`` as a bit map of 2**MAP_BITS bits, for all executors."""
    place = F.pmod(F.col("code"), F.lit(1 << MAP_BITS))
    parts = (
        codes.select(F.shiftright(place, 15).cast("int").alias("part"), (place % 32768).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()  # 1024 rows of 4 KB at most
    )
    out = np.zeros((1 << (MAP_BITS - 15), 4096), np.uint8)
    for r in parts:
        out[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return spark.sparkContext.broadcast(out.reshape(-1))


def _wanted(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = codes & np.uint64((1 << MAP_BITS) - 1)
    return np.flatnonzero((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)


def _counts(texts: DataFrame, lengths: list[int], bits: Broadcast) -> DataFrame:
    """How often each wanted shingle occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words, offsets = word_codes(part)
                for k in lengths:
                    codes = shingle_codes(words, k)
                    at = _wanted(codes, bits.value)
                    at = at[at + k <= offsets[np.searchsorted(offsets, at, side="right")]]  # inside one text
                    found, n = np.unique(codes[at], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

    return texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _anchors(text: Column, lengths: list[int], bits: Broadcast, window: int) -> Column:
    """Word count of each text, and where it has a wanted shingle, with the words around it."""

    @F.arrow_udf(_FACTS)
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            flat, offsets = utf8(part)
            lowered = LOWER[flat]
            starts, ends, _ = word_bounds(lowered, offsets)
            words, firsts = word_codes(part)
            anchors: list[list[dict]] = [[] for _ in range(len(part))]
            for k in lengths:
                codes = shingle_codes(words, k)
                for at in _wanted(codes, bits.value).tolist():
                    doc = int(np.searchsorted(firsts, at, side="right")) - 1
                    low, high = int(firsts[doc]), int(firsts[doc + 1])
                    if at + k > high:
                        continue
                    first, last = max(low, at + k - window), min(high, at + window)
                    around = [lowered[starts[w] : ends[w]].tobytes().decode("utf-8", "replace") for w in range(first, last)]
                    anchors[doc].append(
                        {"code": int(codes[at : at + 1].view(np.int64)[0]), "at": at - low, "first": first - low, "words": around}
                    )
            out += [{"n_words": int(n), "anchors": a} for n, a in zip(np.diff(firsts), anchors, strict=True)]
        anchor = pa.struct([("code", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("words", pa.list_(pa.string()))])
        return pa.array(out, pa.struct([("n_words", pa.int32()), ("anchors", pa.list_(anchor))]))

    return of(text)


def _covered(runs: Column) -> Column:
    """Number of words inside any of the runs (struct of ``low`` and ``high``)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda s, r: F.struct(
        F.greatest(s["end"], r["high"]).alias("end"),
        (s["n"] + F.greatest(r["high"] - F.greatest(s["end"], r["low"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(F.array_sort(runs), start, step, lambda s: s["n"])


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, least_share: float = 0.05,
) -> DataFrame:
    """Per row of ``docs``: id, text key, word count, words inside benchmark windows, the items found, and a verdict.

    ``contaminated`` is true if at least ``least_share`` of the words, and at
    least one, lie in occurrences of windows. ``items`` holds the ids of items
    with occurring windows as sorted strings; a null item id counts as an empty
    string. Null texts and texts without words have no hits. Equal rows get
    equal results. Other columns of ``docs`` are not read. An empty table, or
    an empty benchmark, gives no hits.
    """
    spark = docs.sparkSession
    windows = stored(spark, item_windows(benchmark, item_col, item_text_col, window), "windows")
    shingles = windows.select(F.explode("codes").alias("code")).distinct()
    lengths = sorted(r["short"] for r in windows.select("short").distinct().collect())  # SHINGLE values at most
    texts = docs.select(F.col(text_col).alias("t"))
    counts = stored(
        spark, _counts(texts, lengths, bit_map(spark, shingles)).join(shingles, "code", "left_semi"), "shingle-counts"
    )
    rarest = (
        windows.select("item", "number", "words", F.posexplode("codes").alias("offset", "code"))
        .join(counts, "code", "left")
        .groupBy("item", "number", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "code", "offset")).alias("by"))
        .where("by.n > 0")
        .select("item", "words", "by.code", "by.offset")
    )
    wanted = stored(spark, rarest, "rarest-shingles")
    facts = stored(
        spark,
        docs.select(
            F.struct(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("k")).alias("row"),
            _anchors(F.col(text_col), lengths, bit_map(spark, wanted), window).alias("f"),
        ),
        "anchors",
    )
    low = F.col("a.at") - F.col("offset")
    skip, long = low - F.col("a.first"), F.size("words")
    fits = (skip >= 0) & (skip + long <= F.size("a.words"))
    found = (
        facts.select("row", F.explode("f.anchors").alias("a"))
        .join(wanted, F.col("a.code") == F.col("code"))
        .where(F.when(fits, F.slice("a.words", F.greatest(skip, F.lit(0)) + 1, long) == F.col("words")).otherwise(False))
        .select("row", "item", F.struct(low.alias("low"), (low + long).alias("high")).alias("run"))
        .groupBy("row")
        .agg(F.collect_set("run").alias("runs"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        facts.select("row", "f.n_words")
        .join(found, "row", "left")
        .select(
            F.col("row.id").alias(id_col),
            F.col("row.k").alias("text_key"),
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce(_covered(F.col("runs")), F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", none).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold benchmark passages; all others stay as they are."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).where("contaminated")
    bad = stored(docs.sparkSession, hits.select(F.col(id_col).alias("bad_id"), "text_key"), "contaminated").distinct()
    maybe, stay = split_by_keys(docs, F.xxhash64(docs[id_col]), bad.select(F.xxhash64("bad_id")))
    same = maybe[id_col].eqNullSafe(bad["bad_id"]) & (text_key(maybe[text_col]) == bad["text_key"])
    return stay.union(maybe.join(bad, same, "left_anti"))
