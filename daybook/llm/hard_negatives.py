"""Mine hard negatives: rows of another label that resemble an anchor nearly as much as its positives do.

Scores are inner products of whole numbers, exact for vectors of any size. To get
several with one multiplication, candidates' components are raised to zero or more and
packed side by side into one wide number, each in a field that holds the largest
possible sum; an anchor's component multiplies them all at once, and the fields of the
summed products are the scores. Two or more fields fit the 53 bits of a double, so numpy's
matrix product does the work; numbers too large for it are packed into Python's unbounded ones.

Anchors meet all rows in pairs of blocks. Each pair hands on only its best few for each
anchor, so memory and results stay small whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.exprs import stored
from daybook.llm.vector_links import is_finite_vector

#: Components are scaled by this and rounded down to whole numbers.
SCALE = 256
#: Rows of a block: anchors, and rows they are compared with.
ANCHORS = 512
ROWS = 8192
#: Fields of one number where a double is too narrow.
WIDE_FIELDS = 16


def whole_numbers(vectors: list, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of all components, as unbounded numbers if they are large."""
    scaled = np.floor(np.stack(vectors) * float(scale))
    if np.abs(scaled).max(initial=0) < 2.0**31:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors: a row per anchor, a column per row of ``rows``."""
    largest = int(np.abs(anchors).max()) * int(np.abs(rows).max()) * anchors.shape[1]
    if largest >= 2**61:
        anchors, rows = anchors.astype(object), rows.astype(object)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    size = a.shape[1]
    width = max((int(a.max()) * int(r.max()) * size).bit_length(), 1)
    fields, kind = (53 // width, np.float64) if width <= 53 and anchors.dtype != object else (WIDE_FIELDS, object)
    short = -len(r) % fields
    padded = np.vstack([r, np.zeros((short, size), dtype=r.dtype)]).astype(kind)
    packed = sum(padded[f::fields] * 2 ** (width * f) for f in range(fields))
    wide = a.astype(kind) @ packed.T
    if kind is np.float64:
        wide = wide.astype(np.int64)
    elif anchors.dtype != object:
        anchors, r = anchors.astype(object), r.astype(object)
    products = np.empty((len(a), len(padded)), dtype=wide.dtype)
    for f in range(fields):
        products[:, f::fields] = (wide >> (width * f)) & ((1 << width) - 1)
    # Take back what raising the components added.
    return products[:, : len(r)] + low_r * anchors.sum(axis=1)[:, None] + low_a * r.sum(axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Those of the places ``among`` with the highest scores, equal ones by smaller id."""
    if len(among) > 4 * most:
        at_least = np.partition(scores[among], -most)[-most]
        among = among[scores[among] >= at_least]
    if scores.dtype == object:
        return np.array(sorted(among, key=lambda i: (-scores[i], ids[i]))[:most], dtype=int)
    return among[np.lexsort((ids[among], -scores[among]))][:most]


def _in_bounds(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2**63), 2**63 - 1)


def _positives(most: int):
    """Each anchor's best rows of its own label in a block pair."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        anchors, others = rows[rows["anchor"]], rows[~rows["anchor"]]
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        out = []
        if len(anchors) and len(others):
            scores = packed_scores(whole_numbers(anchors["vec"].to_list()), whole_numbers(others["vec"].to_list()))
            for i, (anchor, label) in enumerate(zip(anchors["id"], anchors["label"])):
                best = _best(scores[i], ids, np.flatnonzero((labels == label) & (ids != anchor)), most)
                out += zip([anchor] * len(best), ids[best], _in_bounds(scores[i][best]))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(most: int, least_percent: int):
    """Per anchor and positive the best rows of other labels in a block pair whose scores are near enough below the positive's."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        anchors, others = rows[rows["anchor"]], rows[~rows["anchor"]]
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        out = []
        if len(anchors) and len(others):
            scores = packed_scores(whole_numbers(anchors["vec"].to_list()), whole_numbers(others["vec"].to_list()))
            for i, (anchor, label) in enumerate(zip(anchors["id"], anchors["label"])):
                positives = [(p, int(score)) for p, score in zip(anchors["positives"].iloc[i], anchors["scores"].iloc[i])]
                least = lambda score: -(-least_percent * score // 100)
                other = np.flatnonzero((labels != label) & (scores[i] >= min(least(score) for _, score in positives)))
                for positive, score in positives:
                    near = other[(scores[i][other] <= score) & (scores[i][other] >= least(score))]
                    best = _best(scores[i], ids, near, most)
                    out += [(anchor, positive, score, ids[b], _in_bounds(scores[i][b])) for b in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def _in_block_pairs(anchors: DataFrame, rows: DataFrame, find: Callable, fields: str) -> DataFrame:
    """``find`` applied to every block of anchors with every block of rows."""
    blocks = lambda df, most: max(1, -(-df.count() // most))
    n_a, n_r = blocks(anchors, ANCHORS), blocks(rows, ROWS)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", F.lit(True).alias("anchor"), own(n_a).alias("i"), every(n_r).alias("j"))
    right = rows.select("*", F.lit(False).alias("anchor"), every(n_a).alias("i"), own(n_r).alias("j"))
    return left.unionByName(right, allowMissingColumns=True).groupBy("i", "j").applyInPandas(find, fields)


def _first(found: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of equal label, the best ``negatives`` of other labels.

    ``is_anchor`` tells by the id which rows are anchors. Scores are inner products of the
    components times ``SCALE``, rounded down; equal ones go by smaller id. A negative scores
    at most as much as the positive and at least ``least_percent`` of it. Columns:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id or a label, and those whose vector is null or empty or has a null or
    non-finite component, take no part. Of rows that share an id the one with the smallest
    label and vector counts. Vectors have one length. Scores beyond a bigint are shown as its
    greatest or least value. Anchors without positives, and an empty table, give no rows.
    """
    spark = vectors.sparkSession
    col = lambda c: F.col(f"`{c}`")
    rows = vectors.select(col(id_col).alias("id"), F.struct(col(label_col).alias("label"), col(vector_col).cast("array<double>").alias("vec")).alias("r"))
    usable = F.col("id").isNotNull() & F.col("r.label").isNotNull() & is_finite_vector(F.col("r.vec")) & (F.size("r.vec") > 0)
    rows = stored(spark, rows.where(usable).groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*"), "labelled-vectors")
    anchors = rows.where(is_anchor(F.col("id")))
    kind = rows.schema["id"].dataType.simpleString()
    found = _in_block_pairs(anchors, rows, _positives(positives), f"anchor_id {kind}, positive_id {kind}, positive_score long")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    per_anchor = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found")
    )
    per_anchor = per_anchor.select("id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("scores"))
    searching = stored(spark, anchors.join(per_anchor, "id"), "anchors")
    fields = f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, negative_score long"
    found = _in_block_pairs(searching, rows, _negatives(negatives, least_percent), fields)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
