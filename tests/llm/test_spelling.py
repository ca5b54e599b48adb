"""Spelling variants compared with a brute-force search for neighbours."""

from __future__ import annotations

import random
from collections import Counter

from daybook.llm.spelling import letter_runs, spelling_variants

LETTERS = "abné"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def variants(spark, counts: dict[str, int], **limits) -> set[tuple]:
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)]
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string, n int"), **limits).collect()}


def test_equals_brute_force_on_words_of_few_letters(spark):
    """Words of few different letters (made up here) have many neighbours, at every place of a word."""
    draw = random.Random(3)
    words = {"".join(draw.choice(LETTERS) for _ in range(draw.randint(6, 9))) for _ in range(500)}
    counts = {w: draw.choice([5, 6, 30, 200]) for w in sorted(words)}
    assert variants(spark, counts) == expected(counts)


def test_short_words_and_repeated_letters(spark):
    counts = {w: 1 + 6 * i for i, w in enumerate(["a", "b", "ab", "ba", "aa", "aaa", "aab", "aaaa", "abab", "babab"])}
    assert variants(spark, counts, least_letters=1, least_count=1) == expected(counts)


def test_chains_of_forms_and_long_words(spark):
    long = "x" * 3000
    counts = {"mission": 700, "misson": 130, "misso": 9, "missonn": 20, "missions": 5, long: 6, "rare": 50, "seldom": 4}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = variants(spark, counts)
    assert got == expected(kept)
    assert ("missonn", "misson", "mission", 20, 1, 130) in got


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "The QUICKLY-running Ärzte, naïveté", "w"), (2, None, None), (3, "", ""), (None, "lonely1lonely", ""), (5, "Y" * 100_000, "")],
        "doc_id int, text string, word string",
    )
    assert Counter((r.id, r.word[:20]) for r in letter_runs(docs).collect()) == Counter(
        [(1, "quickly"), (1, "running"), (1, "naïveté"), (None, "lonely"), (None, "lonely"), (5, "y" * 20)]
    )


def test_empty_table(spark):
    assert variants(spark, {}) == set()
