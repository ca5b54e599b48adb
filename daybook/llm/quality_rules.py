"""Quality rules whose limits come from the corpus itself.

Each text gets a few measures, such as the share of symbols or of repeated
phrases. Quantile sketches of the measures are built per language and source
(tasks build parts, which merge), and limits are set where a value lies far
outside the middle half of its group. Documents are then joined with their
group's limits. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import let, stored

#: A value is out of line beyond this many spreads above the upper or below the lower quartile.
FENCE = 4.0
#: Least spread assumed per measure, so that a group of nearly equal texts doesn't reject small deviations.
SPREADS = {"symbols": 0.01, "repeats": 0.08, "dup_lines": 0.05, "word_length": 0.6}
#: Groups with fewer texts use the limits of their language, from the merged sketches of its sources.
SMALL_GROUP = 50


def _windows(words: Column) -> Column:
    """A hash of the three words from each position on."""
    n = F.size(words)
    at = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _repeated(windows: Column) -> Column:
    """Number of words in windows that occur twice or more."""

    def covered(placed: Column) -> Column:
        again = F.filter(
            F.transform(
                placed,
                lambda x, k: F.when(
                    (F.get(placed, k - 1)["h"] == x["h"]) | (F.get(placed, k + 1)["h"] == x["h"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
        return let(
            again,
            lambda a: F.size(
                F.array_distinct(F.concat(a, F.transform(a, lambda i: i + 1), F.transform(a, lambda i: i + 2)))
            ),
        )

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(placed, covered)).otherwise(0)


def measured(text: Column) -> Column:
    """Struct of counts over a whole text: words, their characters, symbols, lines, repeated lines and words.

    Words are separated by white space. A repeated line is one with a word that
    equals an earlier line. Repeated words lie in a run of three words that the
    text has twice or more. A null text has none of anything.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(_windows(w), _repeated).cast("long").alias("n_repeat_words"),
        )

    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ),
    )
    return F.struct(
        let(words, of_words).alias("w"), of_lines.alias("l"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols")
    )


def _limits(counted: DataFrame) -> DataFrame:
    """Per language and source the quartiles of each measure; of the language where the group is small."""
    sketches = counted.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in SPREADS]
    )
    sketches = stored(counted.sparkSession, sketches, "quality-sketches")
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in SPREADS])
    both = sketches.join(by_lang, sketches["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
    quartiles = [
        F.kll_sketch_get_quantile_double(
            F.when(F.col("n") >= SMALL_GROUP, F.col(m)).otherwise(F.col(f"all_{m}")),
            F.array(F.lit(0.25), F.lit(0.75)),
        ).alias(f"q_{m}")
        for m in SPREADS
    ]
    return both.select(F.col("lang").alias("q_lang"), F.col("source").alias("q_source"), *quartiles)


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: its id, counts, measures, ``usual`` and the measures that are out of line.

    ``usual`` is false if a share (symbols, repeated phrases, repeated lines)
    lies above, or the mean word length outside, the limits of the text's
    language and source. Null languages and sources form groups like others.
    Texts without words, null ones included, have null measures and are not
    usual. Other columns of ``docs`` are not read. An empty table gives an
    empty result.
    """
    counts = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), measured(F.col(text_col)).alias("m")
    )
    counted = stored(docs.sparkSession, counts, "quality-counts").select(
        "id", "lang", "source", "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_lines", "m.l.n_dup_lines", "m.w.n_repeat_words",
        F.expr("m.n_symbols / nullif(m.w.word_chars, 0)").alias("symbols"),
        F.expr("m.w.n_repeat_words / nullif(m.w.n_words, 0)").alias("repeats"),
        F.expr("m.l.n_dup_lines / nullif(m.l.n_lines, 0)").alias("dup_lines"),
        F.expr("m.w.word_chars / nullif(m.w.n_words, 0)").alias("word_length"),
    )
    limits = stored(docs.sparkSession, _limits(counted), "quality-limits")
    same = counted["lang"].eqNullSafe(limits["q_lang"]) & counted["source"].eqNullSafe(limits["q_source"])

    def out_of_line(m: str, spread: float) -> Column:
        low, high = F.col(f"q_{m}")[0], F.col(f"q_{m}")[1]
        room = F.greatest(high - low, F.lit(spread)) * FENCE
        below = F.col(m) < low - room if m == "word_length" else F.lit(False)
        return F.when((F.col(m) > high + room) | below, F.lit(m))

    odd = F.array_compact(F.array(*[out_of_line(m, s) for m, s in SPREADS.items()]))
    return (
        counted.join(limits, same, "left")
        .withColumn("out_of_line", odd)
        .withColumn("usual", (F.col("n_words") > 0) & (F.size("out_of_line") == 0))
        .withColumnRenamed("id", id_col)
        .drop("q_lang", "q_source", *[f"q_{m}" for m in SPREADS])
    )
