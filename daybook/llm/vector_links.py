"""Near-duplicate vectors: an exact range join by cosine similarity within each label.

Vectors are scaled to length one, where a least cosine is a greatest distance. Pivots
drawn from the vectors partition each label into cells, one for each pivot's nearest
vectors. A vector is copied into every other cell that may hold one within that
distance: the triangle inequality rules out the rest. Cells are then joined
independently; large ones are split into pairs of blocks, so no task grows with the
data. Equal vectors count once, with their number, so large groups of copies stay cheap.

Vectors without structure in many dimensions are about equally far from all pivots and
are copied into many cells. The result is the same, at a cost that nears comparing all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import stored
from daybook.llm.groups import connected_groups

#: Vectors for each pivot, on average.
CELL = 4096
#: Numbers in all pivots together (2 MB), as every task gets them. Beyond it cells grow.
PIVOT_NUMBERS = 1 << 18
#: Vectors whose distances to all pivots are held at once.
SLICE = 1024
#: Vectors of one side of a block pair.
BLOCK = 2048


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def _assign_cells(pivots: dict[str, np.ndarray], reach: float):
    """Per vector the cell of its nearest pivot (``home``) and those that may hold vectors within ``reach``."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (space, _), rows in batch.groupby(["space", np.arange(len(batch)) // SLICE]):
                unit = np.stack(rows["vec"].to_list())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                centres = pivots.get(space, unit[:1])
                away = np.sqrt(np.maximum(2 - 2 * unit @ centres.T, 0))
                home = away.argmin(axis=1)
                nearest = away.min(axis=1, keepdims=True)
                # A vector within reach lies no farther from its own pivot than from ours, which bounds our
                # distance to that pivot, and our distance to the plane halfway between the pivots.
                between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                near = (away <= nearest + 2 * reach + 1e-9) & (away**2 - nearest**2 <= 2 * reach * between + 1e-9)
                near[np.arange(len(home)), home] = True
                at, cell = np.nonzero(near)
                out = rows.iloc[at][["space", "id", "code", "copies"]]
                yield out.assign(cell=cell.astype("int32"), home=home[at] == cell, vec=list(unit[at]))

    return assign


def _join_blocks(least: float):
    """Links between the home vectors and all vectors of a block pair: numbers of links, and a spanning tree of each group."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["left"]], rows[~rows["left"]]
        if left.empty or right.empty:
            return rows.iloc[:0][["id", "code"]].assign(links=0, head_id=rows.iloc[:0]["id"], head_code=0)
        linked = np.stack(left["vec"].to_list()) @ np.stack(right["vec"].to_list()).T >= least
        same = left["code"].to_numpy()[:, None] == right["code"].to_numpy()
        linked |= same & (left["id"].to_numpy()[:, None] == right["id"].to_numpy())
        links = linked @ right["copies"].to_numpy()
        head_left, head_right = np.full(len(left), -1), np.full(len(right), -1)
        for start in range(len(left)):
            if head_left[start] >= 0:
                continue
            front = np.array([start])
            while len(front):
                head_left[front] = start
                reached = linked[front].any(axis=0) & (head_right < 0)
                head_right[reached] = start
                front = np.flatnonzero(linked[:, reached].any(axis=1) & (head_left < 0))
        both = pd.concat([left.assign(links=links, head=head_left), right.assign(links=0, head=head_right)[head_right >= 0]])
        heads = left.iloc[both["head"].to_numpy()]
        out = both[["id", "code", "links"]].assign(head_id=heads["id"].to_numpy(), head_code=heads["code"].to_numpy())
        return out[(out["links"] > 0) | (out["code"] != out["head_code"]) | (out["id"] != out["head_id"])]

    return join


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98
) -> DataFrame:
    """Per row of ``vectors`` its ``id``, the number ``n_links`` of other rows it is linked with, and its ``component``.

    Rows are linked if their labels are equal and the cosine of their vectors, in double
    precision, is at least ``least`` (above 0). The component is the smallest id that links
    lead to, the row's own included. Rows whose id, label or vector is null, or whose vector
    is empty, zero or has a null or non-finite component, link with nothing; neither do
    vectors of different lengths. Repeated rows count as rows of their own. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    col = lambda c: F.col(f"`{c}`")
    rows = vectors.select(col(id_col).alias("id"), col(label_col).alias("label"), col(vector_col).cast("array<double>").alias("vec"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite_vector(F.col("vec")) & F.exists("vec", lambda x: x != 0)
    rows = rows.withColumn("space", F.when(usable, F.concat_ws(":", F.size("vec").cast("string"), F.col("label").cast("string"))))
    rows = rows.withColumns({"code": F.xxhash64("space", "vec"), "check": F.xxhash64(F.lit(1), "space", "vec")})
    classes = (
        rows.where("space IS NOT NULL")
        .groupBy("code", "check")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("space").alias("space"), F.first("vec").alias("vec"))
    )
    classes = stored(spark, classes, "different-vectors")
    numbers = classes.agg(F.sum(F.size("vec"))).first()[0] or 0
    each = max(CELL, -(-numbers // PIVOT_NUMBERS))
    pivots: dict[str, list] = {}
    for space, vec in classes.where(F.pmod("check", F.lit(each)) == 0).select("space", "vec").toLocalIterator():
        pivots.setdefault(space, []).append(np.array(vec) / np.abs(vec).max())
    centres = {s: np.stack([v / np.linalg.norm(v) for v in vs]) for s, vs in pivots.items()}
    id_type = rows.schema["id"].dataType.simpleString()
    fields = f"space string, id {id_type}, code long, copies long, cell int, home boolean, vec array<double>"
    reach = float(np.sqrt(2 - 2 * least))
    members = stored(
        spark, classes.select("space", "id", "code", "copies", "vec").mapInPandas(_assign_cells(centres, reach), fields), "cells"
    )
    sizes = members.groupBy("space", "cell").agg(
        F.ceil(F.count(F.when(F.col("home"), 1)) / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all")
    )
    sized = members.join(sizes, ["space", "cell"]).where("homes > 0")
    part = lambda n: F.pmod(F.xxhash64("code"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keep = ["space", "cell", "id", "code", "copies", "vec"]
    left = sized.where("home").select(*keep, F.lit(True).alias("left"), part("homes").alias("i"), every("all").alias("j"))
    right = sized.select(*keep, F.lit(False).alias("left"), every("homes").alias("i"), part("all").alias("j"))
    joined = left.unionByName(right).groupBy("space", "cell", "i", "j").applyInPandas(
        _join_blocks(least), f"id {id_type}, code long, links long, head_id {id_type}, head_code long"
    )
    joined = stored(spark, joined, "vector-links")
    node = lambda i, c: F.struct(F.col(i).alias("id"), F.col(c).alias("code"))
    groups = connected_groups(joined.select(node("id", "code").alias("u"), node("head_id", "head_code").alias("v")))
    links = joined.groupBy("id", "code").agg(F.sum("links").alias("links"))
    grouped = groups.select("node.id", "node.code", F.col("grp.id").alias("component"))
    per_class = (
        classes.select("id", "code", "check")
        .join(links, ["id", "code"], "left")
        .join(grouped, ["id", "code"], "left")
        .select("code", "check", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.select("id", "code", "check").join(per_class, ["code", "check"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
