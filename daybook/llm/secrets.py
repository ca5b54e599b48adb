"""Find secrets in texts: by known patterns, and by how random a string looks.

Known patterns are assignments to password-like names, access keys and long
hexadecimal strings. Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: if the first
explains a string much better, it is reported too. Both models are counts of
neighbouring characters in labelled samples: random strings of several
alphabets, and names as programs, paths and addresses have them. Samples of
one's own can take their place. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.exprs import let

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings long enough to be judged by the models.
LONG = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6
#: Reported are strings that the random model explains better by this factor's logarithm per character.
LEAST_RATIO = 1.2
#: Labelled samples of each of the two classes.
SAMPLES = 6000
_CODES = 128

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets that keys and passwords are drawn from.
ALPHABETS = (
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS,
    _LOWER + _DIGITS,
    _UPPER + _DIGITS,
)
#: Words that names in programs, paths and addresses are made of.
NAME_WORDS = """
    access account action active address admin amount archive array article async author average backup balance base batch
    binary block browser buffer build button cache calendar callback cancel catalog category change channel character check
    client cluster code collection column command comment common company component config connection container content
    context controller convert count country create current customer daily data database date default delete delivery detail
    device dialog directory discount document domain download driver dynamic editor element email empty enable encoding
    engine error event example execute export factory feature field file filter final folder format forward frame function
    gateway generate global group handler header health height hidden history home host image import index information
    initial input instance integer internal invoice item journal keyboard label language layout length level library limit
    link list local location logger machine manager mapping market master maximum member memory message method minimum mobile
    model module monitor month name network news node number object offset online option order output package page parameter
"""


def spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Places of all matches, from left to right, as structs of start, kind number, end and value.

    Start and end are in characters, the end exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    shape = "array<struct<start: int, kind: int, end: int, value: string>>"

    def placed(parts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("out"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = start + F.length(part["found"])
            one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

        whole = F.filter(parts, lambda p: p["found"].isNotNull())  # the last gap has no match after it
        return F.aggregate(whole, zero, step, lambda s: s["out"])

    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), values.alias("value"))
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(F.array().cast(shape))


def known_spans(text: Column) -> Column:
    """All matches of the known patterns."""
    assigned = F.filter(spans(text, ASSIGN, "assign", 1), lambda s: F.length(s["value"]) >= LEAST_VALUE)
    return F.concat(assigned, spans(text, ACCESS, "access"), spans(text, HEX, "hex"))


def _chances(pairs: dict[int, int]) -> list[float]:
    """Chance of each character after each other, which leans on how frequent characters are where a pair is rare."""
    after, before = [0] * _CODES, [0] * _CODES
    for pair, n in pairs.items():
        before[pair // _CODES] += n
        after[pair % _CODES] += n
    usual = [(n + 1) / (sum(after) + _CODES) for n in after]
    return [(pairs.get(a * _CODES + b, 0) + 10 * usual[b]) / (before[a] + 10) for a in range(_CODES) for b in range(_CODES)]


def train(samples: DataFrame) -> Column:
    """Log-likelihood ratio of each pair of neighbouring ASCII characters, as one constant array.

    ``samples`` has ``value``, a string, and ``random``, whether it is a random
    one. Rows with nulls are not used; without samples all ratios are 0.
    """
    pair = F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.ascii(F.substr("value", i, F.lit(1))) * _CODES + F.ascii(F.substr("value", i + 1, F.lit(1))),
    )
    counts = (
        samples.where("random IS NOT NULL AND length(value) > 1")
        .select("random", F.explode(pair).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .where(F.col("pair").between(0, _CODES * _CODES - 1))
        .collect()  # two rows for each pair of ASCII characters at most
    )
    seen = {(r["random"], r["pair"]): r["count"] for r in counts}
    chances = [_chances({p: n for (r, p), n in seen.items() if r == random}) for random in (True, False)]
    ratios = [f"{math.log(a / b):.3f}" for a, b in zip(*chances, strict=True)]
    return F.split(F.lit(",".join(ratios)), ",").cast("array<double>")


def ratio(value: Column, model: Column) -> Column:
    """Mean log-likelihood ratio per character pair of ``value``: above 0 if it looks random."""
    code = lambda i: F.ascii(F.substr(value, i, F.lit(1)))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda s, i: s + F.get(model, code(i) * _CODES + code(i + 1))
    )
    return total / (F.length(value) - 1)


def _pick(choices: Column, size: int, *seeds: Column) -> Column:
    """One of ``choices``, the same for the same seeds."""
    return F.get(choices, F.pmod(F.xxhash64(*seeds), F.lit(size)).cast("int"))


def labelled_samples(spark: SparkSession, n: int = SAMPLES) -> DataFrame:
    """``n`` random strings and ``n`` ordinary names (value, random), the same in each run.

    Names are two to five words, joined in one of the usual ways; half of them
    also have a number, which may be a date.
    """
    names = NAME_WORDS.split()
    words, row = F.array(*map(F.lit, names)), F.col("id")
    letters = F.split(_pick(F.array(*map(F.lit, ALPHABETS)), len(ALPHABETS), row), "")
    drawn = F.transform(F.sequence(F.lit(1), F.lit(32)), lambda i: F.get(letters, F.pmod(F.xxhash64(row, i), F.size(letters)).cast("int")))
    parts = F.transform(F.sequence(F.lit(1), F.pmod(row, F.lit(4)).cast("int") + 2), lambda i: _pick(words, len(names), row, i))
    capital = F.array_join(F.transform(parts, F.initcap), "")
    styles = F.array(
        F.array_join(parts, "_"), F.array_join(parts, "-"), F.array_join(parts, "/"), F.array_join(parts, ""),
        F.upper(F.array_join(parts, "_")), capital, F.concat(F.lower(F.substr(capital, F.lit(1), F.lit(1))), F.substr(capital, F.lit(2))),
    )
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(F.xxhash64(row), F.lit(15_000)).cast("int"))
    number = F.pmod(F.xxhash64(row), F.lit(10_000)).cast("string")
    numbers = F.array(F.date_format(day, "_yyyyMMdd"), F.date_format(day, "-yyyy-MM-dd"), F.date_format(day, "/yyyy/MM/dd/"), number, F.concat(F.lit("_"), number))
    name = F.concat(_pick(styles, 7, row, F.lit("style")), F.when(row % 8 < 4, _pick(numbers, 5, row, F.lit("number"))).otherwise(""))
    ids = spark.range(n)
    return ids.select(F.array_join(drawn, "").alias("value"), F.lit(True).alias("random")).union(ids.select(name, F.lit(False)))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, sorted by start and kind.

    A span has ``start``, ``end`` (in characters, exclusive) and ``kind``, a
    position in ``KINDS``. Spans of kind "random" are long strings that the
    models tell from identifiers and that overlap no known pattern. The models
    are trained from ``samples`` (see ``train``), or from ``labelled_samples``, so
    a text's spans don't depend on other texts. Null and empty texts have no
    spans. Other columns of ``docs`` are not read. An empty
    table gives an empty result.
    """
    if samples is None:
        samples = labelled_samples(docs.sparkSession)
    model = train(samples)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def with_random(known: Column) -> Column:
        free = F.filter(
            spans(text, LONG, "random"),
            lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
        )
        return F.concat(known, F.filter(free, lambda s: ratio(s["value"], model) >= LEAST_RATIO))

    found = F.array_sort(let(known_spans(text), with_random))
    return docs.select(F.col(id_col), F.transform(found, lambda s: s.dropFields("value")).alias("spans"))


def listed(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, of the given kinds."""
    names = F.array(*[F.lit(k) for k in KINDS])
    own = F.filter(found, lambda s: F.get(names, s["kind"]).isin(*kinds))
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
