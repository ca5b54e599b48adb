"""Text operators on small made-up rows: near copies, repeated lines, secrets, licences, odd rows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import chat_format, decontaminate, groups, licenses, line_dedup, linewords, near_dedup, quality_rules, secrets, shard_ring, toxicity
from daybook.llm.groups import connected_groups
from pyspark.sql import functions as F


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(n)]


def changed(text, seed, n):
    draw = random.Random(seed)
    out = list(text)
    for i in draw.sample(range(len(out)), n):
        out[i] = "changed" + str(draw.randint(0, 999))
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string, id string, t string, line string, n string"


@pytest.fixture(scope="module")
def odd(spark):
    extra = ("x",) * 5
    long = " ".join(words(1, 30_000))
    rows = [(1, None, "en", "s", 0), (2, "", None, None, 0), (3, "a b", "en", "s", 3), (3, "a b", "en", "s", 3), (4, long, "en", None, 1)]
    return spark.createDataFrame([r + extra for r in rows], SCHEMA)


def operators(spark):
    bench = spark.createDataFrame([("i", " ".join(words(1, 40))), (None, None), ("e", "")], "item_id string, text string")
    return {
        "quality": quality_rules.judge,
        "shards": lambda d: shard_ring.assign_shards(d, F.col("doc_id"), 3),
        "lines": line_dedup.remove_repeated_lines,
        "secrets": secrets.find_secrets,
        "licenses": licenses.find_licenses,
        "hits": lambda d: decontaminate.benchmark_hits(d, bench),
        "near": near_dedup.near_duplicate_groups,
    }


def test_odd_rows_and_empty_tables(spark, odd):
    for name, operator in operators(spark).items():
        assert operator(odd).count() == odd.count(), name
        assert operator(odd.limit(0)).count() == 0, name


def test_near_copies_form_groups(spark):
    texts = {}
    for g in range(12):
        base = words(g, 300)
        for i in range(1 + g):
            texts[g * 100 + i] = " ".join(changed(base, i, 3 if i else 0))
    texts[5000] = " ".join(words(77, 300)[:150] + words(3, 300)[:150])  # half of another text: no near copy
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: i if i == 5000 else i // 100 * 100 for i in texts}
    kept = {r["doc_id"] for r in near_dedup.keep_one_of_each_group(docs).collect()}
    assert kept == set(got.values())


def test_copies_that_only_resemble_their_original_form_one_group(spark):
    texts = {}
    for g, (copies, n) in enumerate([(300, 5), (30, 6)]):
        base = words(900 + g, 304)
        for i in range(copies + 1):  # the original is neither first nor last
            texts[g * 1000 + i] = " ".join(changed(base, 7000 * g + i, n if i != copies // 2 else 0))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: i // 1000 * 1000 for i in texts}


def test_repeated_lines_go_and_the_first_stays(spark):
    passage, other = words(5, 120), words(6, 60)
    docs = spark.createDataFrame(
        [
            (1, "\n".join([" ".join(passage), "short", " ".join(other)])),
            (2, "\n".join([" ".join(passage).upper() + "!", "short", " ".join(words(7, 40))])),
            (3, " ".join(other)),
            (4, " ".join(words(8, 50))),
        ],
        "doc_id long, text string",
    )
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1].count("\n") == 2
    assert got[2] == "short\n" + " ".join(words(7, 40))
    assert got[3] == ""
    assert got[4] == " ".join(words(8, 50))
    many = [(i, " ".join(changed(words(100 + i // 2, 150), i, i % 2))) for i in range(200)]
    left = line_dedup.remove_repeated_lines(spark.createDataFrame(many, "doc_id long, text string")).where("text <> ''").collect()
    assert len(left) == 100  # near copies of a line are found, no other line goes
    assert {r["doc_id"] for r in left} >= set(range(0, 200, 2))


def test_near_copies_of_short_lines_and_of_one_common_line_go(spark):
    short = [" ".join(changed(words(2000 + i // 2, 10), i, i % 2)) for i in range(400)]
    family = [" ".join(changed(words(3000, 40), i, 5 if i else 0)) for i in range(200)]  # near the first, not each other
    docs = spark.createDataFrame(list(enumerate(short + family)), "doc_id long, text string")
    left = {r["doc_id"] for r in line_dedup.remove_repeated_lines(docs).where("text <> ''").collect()}
    assert left >= {*range(0, 400, 2), 400}
    assert len(left) <= 201 + 6


def test_every_near_copy_of_a_short_line_goes_wherever_it_differs(spark):
    sizes = [5 + i % 10 for i in range(600)]
    lines = [(2 * i, " ".join(words(5000 + i, n))) for i, n in enumerate(sizes)]
    copies = [(2 * i + 1, " ".join(changed(words(5000 + i, n), i, n // 5))) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(lines + copies, "doc_id long, text string")
    left = {r["doc_id"] for r in line_dedup.remove_repeated_lines(docs).where("text <> ''").collect()}
    assert left == set(range(0, 1200, 2))


def test_lines_that_differ_in_numbers_or_operators_stay(spark):
    lines = ["On 3 May 1990 the river rose 12 cm", "On 7 May 2004 the river rose 95 cm", "a + b = c * d", "a - b = c / d"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == set(lines)


def test_padded_rows_of_a_table_stay(spark):
    rows = [f"{'part' + str(i):<30}{i * 37 % 1009:>12}{i * 11:>12}{'north' if i % 2 else 'south':>14}  {i * i:>16}" for i in range(300)]
    docs = spark.createDataFrame([(i, row) for i, row in enumerate(rows)], "doc_id long, text string")
    assert {r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()} == set(rows)


def test_equal_lines_go_in_any_script_and_short_ones_only_if_equal(spark):
    chinese = "春天的河水漲得很高，兩岸的田地都被淹沒了，村民們只好搬到山上去住。"
    texts = [chinese, "另一行", chinese, chinese.replace("春", "秋"), "Extraordinarily   longwinded", "extraordinarily longwinded.", "Extraordinarily longwinder", "}", "}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"] for r in line_dedup.remove_repeated_lines(docs).where("text <> ''").collect()}
    assert left == {0, 1, 4, 6, 7, 8}


def test_lines_that_share_only_common_words_are_not_compared():
    common = "the of and to in is it for on as".split()
    made_up = [random.Random(i).choices(common, k=10) + words(9000 + i, 6) for i in range(2000)]
    lines = linewords.lines_of(pa.array([" ".join(random.Random(i).sample(w, 16)) + "\n" for i, w in enumerate(made_up)]))
    keys = linewords.line_keys(lines)
    again = [len(keys) - len(set(keys[:, i].tolist())) for i in range(keys.shape[1])]
    assert sum(again) < len(keys) * len(again) * 0.05


def test_words_of_lines():
    texts = ["a river rose, twice.", "a  river\trose twice", "3.5 , x.y z!?", "3.5 , x.y z", "水a 河", "水 a  河", "été. où", "été où", "", "a river rise twice"]
    got = linewords.word_strings(pa.array([t + "\n" for t in texts]))
    assert [len(g) for g in got] == [4, 4, 4, 4, 3, 3, 2, 2, 0, 4]
    assert got[0] == got[1] and got[2] == got[3] and got[6] == got[7] and got[4] == got[5]
    assert sum(a != b for a, b in zip(got[0], got[9])) == 1


def test_a_large_group_of_copies_takes_few_comparisons(spark):
    seen = []

    def linked(pairs):
        seen.append(pairs.count())
        return pairs

    rows = spark.range(600).select("id", F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))).alias("bucket"))
    got = groups.groups_in_buckets(rows, F.lit(True), linked).collect()
    assert {r["grp"] for r in got} == {0} and len(got) == 600
    assert sum(seen) == 599


def test_copies_meet_the_original_that_shares_most_buckets_first(spark):
    seen = []

    def linked(pairs):
        seen.append(pairs.count())
        return pairs.where("u = 300 OR v = 300")

    places = [(b, 300) for b in range(10)] + [(b, i) for i in range(600) if i != 300 for b in (i % 10, (i * 7 + 3) % 10)]
    got = groups.groups_in_buckets(spark.createDataFrame(places, "bucket long, id long"), F.lit(True), linked).collect()
    assert {r["grp"] for r in got} == {0} and len(got) == 600
    assert sum(seen) == 599


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "u long, v long")
    got = {r["node"]: r["grp"] for r in connected_groups(links).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_random_strings_are_told_from_identifiers(spark):
    # All credentials here are made up for the test.
    draw = random.Random(3)
    key = lambda: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32))
    name = lambda: "_".join(draw.choices(["customer", "order", "status", "total", "amount", "history", "daily", "report"], k=4))
    samples = spark.createDataFrame([(key(), True) for _ in range(300)] + [(name(), False) for _ in range(300)], "value string, random boolean")
    docs = spark.createDataFrame([(i, f"see {key() if i % 2 else name()} here") for i in range(100)], "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs, samples).collect()}
    assert all(len(got[i]) == i % 2 for i in got)
    assert (got[1][0]["start"], got[1][0]["end"]) == (4, 36)


def test_license_statements(spark):
    rows = [(1, "text\nLicensed under CC BY-NC 4.0.\nmore"), (2, "released under the MIT license"), (3, "the license of a driver is new")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["CC-BY-NC-4.0"], 2: ["MIT"], 3: []}


def test_license_statements_are_found_inside_longer_lines_and_comments(spark):
    grant = next(text for name, text in licenses.TEMPLATES if name == "ISC" and len(text) > 100)
    texts = {
        "Copyright 2020 Jane Doe. Released under the MIT License.": ["MIT"],
        "/* Copyright 2020 Jane Doe\n * " + grant.replace("software for", "software\n * for") + "\n * THE SOFTWARE IS PROVIDED AS IS */": ["ISC"],
        "Copyright (c) 2019, Jane Doe. All rights reserved.\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:\n1. Keep this.": ["BSD", "Proprietary"],
        "// SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "She was licensed under the old rules, with all rights and duties reserved.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_license_statements_equal_brute_force(spark):
    draw, texts = random.Random(8), []
    for _, template in licenses.TEMPLATES * 6:  # made-up texts around statements with some words changed
        own = template.split()
        for i in draw.sample(range(len(own)), draw.randint(0, 1 + len(own) // 8)):
            own[i] = draw.choice(["the", "license", "software", "other"])
        texts.append(" ".join(words(draw.random(), draw.randint(0, 9)) + own + words(draw.random(), draw.randint(0, 9))))

    def states_any(text):
        pairs = licenses._bigrams(text)
        for _, template in licenses.TEMPLATES:
            known = licenses._bigrams(template)
            for i in range(max(len(pairs) - len(known), 0) + 1):
                own = set(pairs[i : i + len(known)])
                if 2 * len(own & set(known)) >= 0.8 * (len(own) + len(set(known))):
                    return True
        return False

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bool(r["licenses"]) for r in licenses.find_licenses(docs).collect()}
    assert got == {i: states_any(t) for i, t in enumerate(texts)}
    assert len(set(got.values())) == 2


def test_random_strings_are_found_without_any_known_secret(spark):
    # All credentials and names here are made up for the test.
    draw, small, digits = random.Random(4), "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [small + small.upper() + digits, small + digits, small.upper() + digits + "+/"]
    keys = ["".join(draw.choices(a, k=draw.randint(20, 40))) for a in alphabets for _ in range(200)]
    parts = "river bridge ticket weather kitchen painter station garden window planet signal winter people bottle".split()
    joins = [
        "_".join, "-".join, "/".join, lambda p: "".join(w.title() for w in p), lambda p: "_".join(p).upper(), lambda p: "-".join(p) + "-2024-03-17",
    ]
    names = [draw.choice(joins)(draw.sample(parts, 4)) + draw.choice(["", "12", "2"]) for _ in range(600)]
    docs = spark.createDataFrame([(i, f"see {v} here") for i, v in enumerate(keys + names)], "doc_id long, text string")
    found = {r["doc_id"] for r in secrets.find_secrets(docs).where("size(spans) > 0").collect()}
    for i in range(3):
        assert len(found & set(range(i * 200, i * 200 + 200))) >= 180
    assert len([i for i in found if i >= 600]) <= 6


def test_adding_a_shard_moves_few_rows():
    counts = dict.fromkeys(range(0, shard_ring.CELLS, 8), 5)
    n = sum(counts.values())

    def owners(shards):
        runs = shard_ring.walk(counts, shard_ring.ring_points(shards, 256), shard_ring.bounds(n, shards, 0.1))
        sizes = Counter()
        for _, low, high, shard, _ in runs:
            sizes[shard] += high - low
        assert sum(sizes.values()) == n and max(sizes.values()) <= 1.1 * n / shards + 1
        return {(cell, r): shard for cell, low, high, shard, _ in runs for r in range(low, high)}

    before, after = owners(8), owners(9)
    assert sum(before[k] != after[k] for k in before) < 0.25 * n


def test_adjacent_turns_share_a_block(spark):
    # Made-up turns, with control strings inside.
    turns = spark.createDataFrame(
        [(1, 0, "user", "a <|end|>"), (1, 1, "user", r"<\|turn|>"), (1, 2, "assistant", "<|text|>b")], "conv_id long, turn int, role string, text string"
    )
    row = chat_format.format_chats(turns).withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()[0]
    assert row["formatted"].count(chat_format.TURN) == 2
    assert [tuple(t) for t in row["turns"]] == [("user", "a <|end|>"), ("user", r"<\|turn|>"), ("assistant", "<|text|>b")]


def test_toxicity_without_a_pattern_rejects_nothing():
    words = [f"{a}{b}" for a in ("lor", "ten", "mas", "vil") for b in ("ado", "ine", "ure", "ost")]
    draw = np.random.default_rng(5)
    texts = pa.array([" ".join(draw.choice(words, 60)) for _ in range(90)])
    marks = np.arange(90) % 9 == 0  # made-up labels that have nothing to do with the texts
    odds = draw.normal(size=90)
    model = toxicity.calibrated(toxicity.fit(texts, marks.astype(np.int64), 0.1), odds, marks.astype(np.int64))
    assert (toxicity.scores(texts, model) < 0.7).all()


def test_toxicity_with_too_few_labels_scores_their_share(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2)) for i in range(8)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert [round(r["s"], 6) for r in got] == [0.25] * 8
