"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with how
often it has occurred before. A sketch takes the two labelled shingles with
the least hashes and keeps them in text order, so documents agree on a sketch
when they share shingles *in the same order*, which follows edit similarity.
Documents that agree on one of several sketches are aligned, and those that
are similar enough form groups.

Equal texts are represented by one of them. Of the documents that agree on a
sketch every pair is compared, except where both are known to be in one group
already. So that this is soon known of large groups, their members are compared
first with the one that shares most sketches with others, then with ever more
others, until the set is one group or all are compared.
Before texts are read, a bit map of each document's shingles tells most pairs
that can't be similar enough.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import stored, text_key
from daybook.llm.groups import groups_in_buckets
from daybook.llm.wordcodes import lists, mix, shingle_codes, slices, word_codes
from daybook.operators.split import split_by_keys

WORDS = 5
PICKS = 2
SKETCHES = 12
#: Longs in the bit map of a document's shingles.
MARKS = 8

_OCCURRENCE = np.uint64(0xA0761D6478BD642F)
_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def labelled_shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all shingles with their occurrence number, and per text the number of its first.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words has none.
    """
    codes, offsets = word_codes(texts)
    lengths = np.diff(offsets)
    if ((lengths > 0) & (lengths < words)).any():  # pad short texts to one shingle
        padded = np.where((lengths > 0) & (lengths < words), words, lengths)
        ends = np.concatenate([[0], np.cumsum(padded)])
        wide = np.zeros(ends[-1], np.uint64)
        wide[np.arange(len(codes)) + np.repeat(ends[:-1] - offsets[:-1], lengths)] = codes
        codes, offsets, lengths = wide, ends, padded
    counts = np.maximum(lengths - words + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(firsts[-1]) + np.repeat(offsets[:-1] - firsts[:-1], counts)
    shingles = shingle_codes(codes, words)[at]
    by_text = mix(shingles + np.repeat(np.arange(len(counts), dtype=np.uint64) * _SEEDS[0], counts))
    order = np.argsort(by_text, kind="stable")
    ordered = by_text[order]
    place = np.arange(len(order))
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    earlier = place - np.maximum.accumulate(np.where(new, place, 0)) if len(order) else place
    again = earlier > 0
    shingles[order[again]] = mix(shingles[order[again]] + earlier[again].astype(np.uint64) * _OCCURRENCE)
    return shingles, firsts


def order_min_hashes(texts: pa.Array, words: int, picks: int, sketches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sketches`` codes and the marks per text in a row (none for a text without words), and each text's shingle count.

    A bit of the marks tells whether the shingles of its cell are odd in
    number. Each shingle that only one of two texts has changes one bit, so
    their marks differ in no more bits than the texts in shingles.
    """
    shingles, firsts = labelled_shingles(texts, words)
    counts = np.diff(firsts)
    full = counts > 0
    out = np.zeros((int(full.sum()), sketches), np.uint64)
    marks = np.zeros((len(out), MARKS), np.uint64)
    if not len(out):
        return out, marks, counts
    starts, sizes = firsts[:-1][full], counts[full]
    bits, cells = np.uint64(1) << (shingles & np.uint64(63)), (shingles >> np.uint64(6)) % np.uint64(MARKS)
    for i in range(MARKS):
        marks[:, i] = np.bitwise_xor.reduceat(np.where(cells == i, bits, np.uint64(0)), starts)
    for t in range(sketches):
        values = mix(shingles ^ _SEEDS[t])
        found = np.full((picks, len(starts)), len(shingles), np.int64)
        for p in range(picks):
            least = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(least, sizes))
            first = at[np.searchsorted(at, starts)]  # one each, should two shingles have one hash
            live = least != _MOST
            found[p][live] = first[live]
            values[first] = _MOST
        found.sort(axis=0)
        code = np.full(len(starts), t + 1, np.uint64)
        for row in found:
            picked = np.where(row < len(shingles), shingles[np.minimum(row, len(shingles) - 1)], np.uint64(0))
            code = mix(code * _OCCURRENCE + picked)
        out[:, t] = code
    return out, marks, counts


def sketched(text: Column, words: int = WORDS, picks: int = PICKS, sketches: int = SKETCHES) -> Column:
    """Struct of ``n``, the number of shingles, ``sketches`` and ``marks``; both arrays are empty for a text without words."""

    @F.arrow_udf("struct<n: int, sketches: array<bigint>, marks: array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            codes, marks, counts = order_min_hashes(part, words, picks, sketches)
            ends = np.concatenate([[0], np.cumsum(counts > 0)])
            arrays = [lists(x.reshape(-1).view(np.int64), ends * x.shape[1]) for x in (codes, marks)]
            parts.append(pa.StructArray.from_arrays([pa.array(counts.astype(np.int32)), *arrays], ["n", "sketches", "marks"]))
        kind = pa.struct([("n", pa.int32()), ("sketches", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])
        return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)

    return of(text)


def longest_rise(values: np.ndarray) -> int:
    """Length of the longest strictly rising subsequence."""
    if (np.diff(values) > 0).all():
        return len(values)
    tails: list[int] = []
    for v in values.tolist():
        at = bisect_left(tails, v)
        tails[at : at + 1] = [v]
    return len(tails)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that an alignment of ``a`` and ``b`` pairs, as a share of all shingles of both.

    Equal labelled shingles are paired in order. Pairs further apart than the
    band can't be part of an alignment that reaches ``least``, because so many
    unpaired shingles would lie before one of them; they are left out.
    """
    both = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = both * (1 - least) / (1 + least) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    paired = longest_rise(j[np.argsort(i)]) if len(i) else 0
    return paired / (both - paired)


def similarity(a: Column, b: Column, words: int, least: float) -> Column:
    """Aligned share of shingles of two texts; 0 where it can't reach ``least``."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out, at = np.zeros(len(left)), 0
        for part in slices(left, 1 << 20):
            x, xs = labelled_shingles(part, words)
            i = 0
            for other in slices(right.slice(at, len(part)), 1 << 20):
                y, ys = labelled_shingles(other, words)
                for j in range(len(other)):
                    out[at] = aligned_share(x[xs[i] : xs[i + 1]], y[ys[j] : ys[j + 1]], least)
                    at, i = at + 1, i + 1
        return pa.array(out)

    return of(a, b)


def _links(rows: DataFrame, pairs: DataFrame, least: float, words: int) -> DataFrame:
    """The ``pairs`` (u, v) of ids whose texts are similar enough."""
    paired = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    mine, _ = split_by_keys(rows.where("t IS NOT NULL"), F.xxhash64("id"), paired.select(F.xxhash64("id")))
    compared = (
        pairs.join(mine.select(F.col("id").alias("u"), F.col("t").alias("a")), "u")
        .join(mine.select(F.col("id").alias("v"), F.col("t").alias("b")), "v")
        .withColumn("similarity", similarity(F.col("a"), F.col("b"), words, least))
    )
    return compared.where(F.col("similarity") >= least).drop("a", "b", "similarity")


def _may_be_similar(least: float) -> Column:
    """Whether sizes and marks of a document and a head allow a similarity of ``least``."""
    apart = sum((F.bit_count(F.get("marks", F.lit(i)).bitwiseXOR(F.get("head.marks", F.lit(i)))) for i in range(MARKS)), F.lit(0))
    near = F.least("n", "head.n") >= F.lit(least) * F.greatest("n", "head.n")
    return near & (apart <= (F.col("n") + F.col("head.n")) * F.lit((1 - least) / (1 + least)) + 0.001)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, words: int = WORDS,
    picks: int = PICKS, sketches: int = SKETCHES,
) -> DataFrame:
    """One row per row of ``docs``: its id and ``group_id``, the least id of its group.

    Documents are linked when at least ``least`` of their five-word shingles
    align, or their texts are equal. Letter case, punctuation and white space
    don't count in shingles. A document without near copies is its own group.
    Null texts are never grouped; texts without words only with equal ones. A
    row with a null id keeps a null group. Other columns of ``docs`` are not
    read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t"))
    facts = stored(
        spark,
        rows.where("id IS NOT NULL AND t IS NOT NULL").select(
            "id", text_key(F.col("t")).alias("k"), sketched(F.col("t"), words, picks, sketches).alias("s")
        ),
        "sketches",
    )
    texts = stored(spark, facts.groupBy("k").agg(F.min("id").alias("rep")), "distinct-texts")
    reps = facts.join(texts.select(F.col("rep").alias("id"), "k"), ["id", "k"], "left_semi").dropDuplicates(["id"])
    agreed = reps.select("id", F.col("s.n").alias("n"), F.col("s.marks").alias("marks"), F.explode("s.sketches").alias("bucket"))
    grouped = groups_in_buckets(agreed, _may_be_similar(least), lambda pairs: _links(rows, pairs, least, words))
    named = texts.join(grouped.withColumnRenamed("node", "rep"), "rep", "left").select(
        "k", F.coalesce("grp", "rep").alias("group_id")
    )
    known = facts.select("id", "k").join(named, "k").select("id", "group_id")
    alone = rows.where("id IS NULL OR t IS NULL").select("id", F.col("id").alias("group_id"))
    return known.union(alone).withColumnRenamed("id", id_col)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` without the near copies: of each group the row with the least id stays, others go."""
    groups = near_duplicate_groups(docs, id_col, text_col, least)
    copies = stored(docs.sparkSession, groups.where(f"`{id_col}` <> group_id").select(id_col).distinct(), "copies")
    maybe, stay = split_by_keys(docs, F.xxhash64(docs[id_col]), copies.select(F.xxhash64(id_col)))
    return stay.union(maybe.join(copies, id_col, "left_anti").select(docs.columns))
