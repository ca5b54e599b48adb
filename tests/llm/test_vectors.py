"""Vector operators compared with brute force on small rows, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from daybook.llm import vector_links
from daybook.llm.hard_negatives import hard_negatives, packed_scores
from daybook.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, space int"
ODD = [(None, 1), ([], 1), ([0.0, 0.0, 0.0], 1), ([1.0, None, 0.0], 1), ([float("nan"), 1.0, 0.0], 2), ([float("inf"), 1.0, 0.0], 2), ([1.0, 0.0, 0.0], None)]


def table(spark, rows: list[tuple]):
    """Rows of (vector, label); further columns clash with names that the operators use."""
    return spark.createDataFrame([(i, v, label, "x", 0) for i, (v, label) in enumerate(rows)], SCHEMA)


def some_vectors(seed: int, n: int) -> list[tuple]:
    """Made-up vectors in three dimensions, close together, with copies, scaled copies and odd rows."""
    draw = np.random.default_rng(seed)
    rows = [([float(x) for x in draw.normal(size=3)], int(draw.integers(2))) for _ in range(n)]
    rows += [rows[0]] * 5 + [([7 * x for x in rows[1][0]], rows[1][1])] + ODD
    return [rows[i] for i in draw.permutation(len(rows))]


def usable(rows: list[tuple]) -> list[int]:
    fine = lambda v, label: label is not None and v and all(x is not None and np.isfinite(x) for x in v)
    return [i for i, (v, label) in enumerate(rows) if fine(v, label)]


def expected_links(rows: list[tuple], least: float) -> dict[int, tuple]:
    own = [i for i in usable(rows) if any(rows[i][0])]
    unit = {i: np.array(rows[i][0]) / np.linalg.norm(rows[i][0]) for i in own}
    near = {i: [j for j in own if j != i and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= least] for i in own}
    least_id = {i: i for i in range(len(rows))}
    for _ in own:
        for i in own:
            least_id[i] = min([least_id[i], *[least_id[j] for j in near[i]]])
    return {i: (len(near.get(i, [])), least_id[i]) for i in least_id}


@pytest.mark.parametrize("cell, block", [(4096, 2048), (12, 2048), (12, 7)])
def test_links_equal_brute_force_however_the_vectors_are_split(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = some_vectors(5, 200)
    got = {r.id: (r.n_links, r.component) for r in linked_vectors(table(spark, rows)).collect()}
    assert got == expected_links(rows, 0.98)


def test_links_of_an_empty_table(spark):
    assert linked_vectors(table(spark, []).limit(0)).collect() == []


def expected_negatives(rows: list[tuple], every: int) -> list[tuple]:
    own = usable(rows)
    whole = {i: [int(np.floor(256 * x)) for x in rows[i][0]] for i in own}
    out = []
    for a in own[:]:
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in own}
        order = sorted(own, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][1] == rows[a][1]][:5]:
            near = [i for i in order if rows[i][1] != rows[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:5])]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 3e6])
def test_negatives_equal_brute_force(spark, size):
    """With large components the products need more than 53 bits."""
    rows = [([x and x * size for x in v] if v else v, label) for v, label in some_vectors(8, 150)]
    got = hard_negatives(table(spark, rows), lambda i: i % 10 == 0).collect()
    want = expected_negatives(rows, 10)
    assert sorted(tuple(r) for r in got) == want and len(want) > 50


def test_negatives_of_tables_without_pairs(spark):
    assert hard_negatives(table(spark, []).limit(0), lambda i: i >= 0).collect() == []
    assert hard_negatives(table(spark, [([1.0, 0.0, 0.0], 1), ([1.0, 0.0, 0.0], 2)]), lambda i: i >= 0).collect() == []


@pytest.mark.parametrize("low, high", [(0, 1), (-256, 257), (2**30, 2**30 + 5), (-(2**30), 2**30)])
def test_packed_scores_are_exact(low, high):
    draw = np.random.default_rng(1)
    a, r = draw.integers(low, high, (5, 64)), draw.integers(low, high, (23, 64))
    assert (packed_scores(a, r) == a.astype(object) @ r.T.astype(object)).all()
