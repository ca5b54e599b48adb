"""Properties of the latest-version rule on generated rows, checked against a brute-force pick."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daybook.functions.times import parse_instant
from daybook.operators.versions import latest_per_key

# Time texts with the instants they stand for; the last ones are unreadable.
SPELLINGS = {
    "2026-01-16T09:15:00.000Z": dt.datetime(2026, 1, 16, 9, 15),
    "2026-01-16 09:15:00": dt.datetime(2026, 1, 16, 9, 15),
    "2026-01-16T04:15:00.000-05:00": dt.datetime(2026, 1, 16, 9, 15),
    "2026-01-16T10:00:00Z": dt.datetime(2026, 1, 16, 10, 0),
    "2026-01-16T11:00:00+01:00": dt.datetime(2026, 1, 16, 10, 0),
    "2026-01-17T00:00:00Z": dt.datetime(2026, 1, 17),
    "N/A": None,
    "": None,
}

row = st.tuples(
    st.sampled_from(["A", "B", "a", " A", None]),
    st.sampled_from(["CREATED", "PAID", "SHIPPED", None]),
    st.sampled_from(list(SPELLINGS) + [None]),
    st.sampled_from(list(SPELLINGS) + [None]),
)


def brute_force(rows):
    best = {}
    for r in rows:
        key = r[0]
        rank = (
            _neg(SPELLINGS.get(r[2]) if r[2] is not None else None),
            _neg(SPELLINGS.get(r[3]) if r[3] is not None else None),
            _neg_text(r[1]),
            _neg_text(r[2]),
            _neg_text(r[3]),
        )
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


def _neg(instant):
    return (1, 0) if instant is None else (0, -instant.timestamp())


def _neg_text(text):
    # Descending text order: negated code points, with an end marker above every
    # character so that a prefix comes after its longer extensions.
    return (1, ()) if text is None else (0, tuple(-ord(c) for c in text) + (1,))


def _spark_pick(df):
    out = latest_per_key(df, ["k"], [parse_instant("upd"), parse_instant("ing")])
    return sorted((tuple(r) for r in out.select("k", "status", "upd", "ing").collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, status string, upd string, ing string")
    got = _spark_pick(df)
    assert got == brute_force(rows)
    assert _spark_pick(df.repartition(5)) == got
    again = spark.createDataFrame(got, "k string, status string, upd string, ing string")
    assert _spark_pick(again) == got
