"""Remove lines that other documents, or the same one, have already: exact ones and near copies.

Letter case and punctuation at the end of words don't count; digits and operators do.
Near copies share runs of words: between their changes lie at least three equal words
in a row, or four in lines of 16 words or more. Of each line's runs those with the
least hashes are kept, all of them in lines of up to 14 words. Lines that share one are
candidates, and the edit distance of their word sequences decides. All pairs of lines
that share a run are compared, except where both are in one group already. Of each
connected group of lines the first occurrence stays.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import let, stored
from daybook.llm.groups import groups_in_buckets, in_shared_buckets
from daybook.operators.split import split_by_keys

#: Share of words that near copies have in common at least, in order.
LEAST_SIMILAR = 0.8
#: Lines with fewer words, such as headings or closing brackets, have no near copies.
LEAST_WORDS = 5
#: Those that are shorter than this too are left alone altogether.
LEAST_LENGTH = 20
#: Runs of each length that a line is found by. More of them find more of the near copies that are just similar enough.
KEYS = 12
#: Lines of fewer words than the second number are found by runs of three words, those of the first or more by runs of four.
#: Near copies differ in length by a fifth at most, so they always have one kind in common.
BOTH_KINDS = (16, 20)
#: Numbers of 64 bits that hold a line's marks: one bit for each word, by its hash.
MARKS = 4

#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"


def _lines(rows: DataFrame) -> DataFrame:
    """Per line that is long enough: its document and number (``at``), code (``line``), words (``l``) and their number (``n``).

    Words are in lower case with one space between them, without punctuation after their last letter.
    """
    bare = F.regexp_replace(F.lower("t"), r"[.,;:!?]+(?=\s|\z)(?<=\p{L}[.,;:!?]{1,99})", "")
    lines = rows.where("t IS NOT NULL").select("id", "a", "b", F.posexplode(F.split(bare, "\n")).alias("pos", "l"))
    # The patterns are slow, and few lines need them: letters of these scripts take three bytes.
    unspaced = F.when(F.octet_length("l") > F.length("l") + 1, F.regexp_replace("l", _UNSPACED, " $1 ")).otherwise(F.col("l"))
    lines = lines.withColumn("l", unspaced)
    odd = [F.contains("l", F.lit(space)) for space in ("  ", "\t", "\x0b", "\f", "\r")]
    spaced = F.trim(F.when(reduce(or_, odd), F.regexp_replace("l", r"[ \t\x0B\f\r]+", " ")).otherwise(F.col("l")))
    # Exploding an array of one keeps the filter below from repeating all this.
    lines = lines.select("id", "a", "b", "pos", F.explode(F.array(spaced)).alias("l"))
    lines = lines.withColumn("n", F.length("l") - F.length(F.replace("l", F.lit(" "), F.lit(""))) + 1)
    long = lines.where((F.length("l") >= LEAST_LENGTH) | (F.col("n") >= LEAST_WORDS))
    code = F.struct(F.xxhash64("l").alias("ha"), F.xxhash64(F.lit(1), F.col("l")).alias("hb"))
    return long.select(F.struct("id", "a", "b", "pos").alias("at"), code.alias("line"), "l", "n")


def _with_runs(lines: DataFrame) -> DataFrame:
    """``lines`` with the hashes of the runs of words that near copies are found by (``runs``) instead of their words."""
    n, codes, twos = F.col("n"), F.col("codes"), F.col("twos")
    both = lambda a, b: F.xxhash64(a, b)
    low, high = BOTH_KINDS
    none = F.array().cast("array<bigint>")

    def least(every: Column, size: int) -> Column:
        return F.slice(F.sort_array(F.array_distinct(F.slice(every, 1, F.greatest(n - (size - 1), F.lit(0))))), 1, KEYS)

    threes = F.when((n >= LEAST_WORDS) & (n < high), least(F.zip_with(twos, F.slice(codes, 3, n), both), 3)).otherwise(none)
    fours = F.when(n >= low, least(F.zip_with(twos, F.slice(twos, 3, n), both), 4)).otherwise(none)
    # Of five words with the third changed no three in a row are left.
    five = F.when(n == LEAST_WORDS, F.array(F.xxhash64(F.lit(5), F.get(twos, F.lit(0)), F.get(twos, F.lit(3))))).otherwise(none)
    return (
        lines.withColumn("codes", F.transform(F.split("l", " "), lambda word: F.xxhash64(word)))
        .withColumn("twos", F.zip_with("codes", F.slice("codes", 2, n), both))
        .select("at", "line", "n", F.concat(five, threes, fours).alias("runs"))
    )


def _word_string(codes: Column) -> Column:
    """One character for each word of a line, so that an edit distance counts words.

    There are a million characters; two different words share one about once in a million pairs.
    """
    point = lambda code: F.lpad(F.hex(code.bitwiseAND(F.lit((1 << 20) - 1)) + (1 << 16)), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(codes, point), "")), "UTF-32")


def _marks(i: int) -> Column:
    """A bit map of a line's words (``codes``) in cell ``i``; a bit tells whether the words with it are odd in number."""
    bit = f"if(pmod(c, {MARKS}) = {i}, shiftleft(1L, cast(shiftrightunsigned(c, 58) as int)), 0L)"
    return F.expr(f"aggregate(codes, 0L, (m, c) -> m ^ {bit})").alias(f"marks{i}")


def _may_be_near(least: float) -> Column:
    """Whether a line and a head can be near copies by their word counts, and by the marks, of which a changed word changes two at most."""
    most = F.floor(F.lit(round(1 - least, 6)) * F.greatest("n", "head.n"))
    changed = sum((F.bit_count(F.col(f"marks{i}").bitwiseXOR(F.col(f"head.marks{i}"))) for i in range(MARKS)), F.lit(0))
    return (F.abs(F.col("n") - F.col("head.n")) <= most) & (changed <= most * 2)


def _near_groups(rows: DataFrame, lines: DataFrame, repeated: DataFrame, least: float) -> DataFrame:
    """Groups (node, grp) of different lines that are near copies."""
    spark = rows.sparkSession
    several, single = split_by_keys(lines.where(F.col("n") >= LEAST_WORDS), F.col("line.ha"), repeated.select("line.ha"))
    distinct = single.select("line", "runs").union(several.select("line", "runs").dropDuplicates(["line"]))
    shared = stored(spark, in_shared_buckets(distinct.select("line", F.explode("runs").alias("bucket"))), "shared-runs")
    found, _ = split_by_keys(_lines(rows), F.col("line.ha"), shared.select("line.ha"))
    codes = found.select("line", "n", F.transform(F.split("l", " "), lambda w: F.xxhash64(w)).alias("codes"))
    words = codes.select("line", "n", _word_string(F.col("codes")).alias("words"), *[_marks(i) for i in range(MARKS)])
    words = stored(spark, words.dropDuplicates(["line"]), "line-words")
    members = shared.join(words.drop("words"), "line").withColumnRenamed("line", "id")
    return groups_in_buckets(members, _may_be_near(least), lambda pairs: _near_lines(words, pairs, least))


def _near_lines(words: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (u, v) of lines whose words are near enough."""
    most = f"cast(floor({1 - least:.6f} * greatest(length(x), length(y))) as int)"
    near = (
        pairs.join(words.select(F.col("line").alias("u"), F.col("words").alias("x")), "u")
        .join(words.select(F.col("line").alias("v"), F.col("words").alias("y")), "v")
        .where(f"levenshtein(x, y, {most}) >= 0")
    )
    return near.drop("x", "y")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SIMILAR) -> DataFrame:
    """``docs`` with the same rows and columns, each text without lines that occur earlier or elsewhere.

    Lines of at least ``LEAST_WORDS`` words are compared; those of fewer words but
    ``LEAST_LENGTH`` characters go only where another is equal. Of equal lines and
    near copies the occurrence with the least id, and there the first one,
    stays. A document that loses all its lines keeps its row with an empty
    text. Null texts stay null. Rows equal in id and text count as one document
    and come out equal. Texts are compared whole, whatever their length. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    names = docs.columns
    full = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("r"))
    text = F.col("r").getField(text_col)
    rows = full.select(
        F.col("r").getField(id_col).alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), text.alias("t")
    )
    lines = stored(spark, _with_runs(_lines(rows)), "lines")
    repeated = stored(spark, lines.groupBy("line").agg(F.count("*").alias("times")).where("times > 1").select("line"), "repeated-lines")
    groups = _near_groups(rows, lines, repeated, least).withColumnRenamed("node", "line")
    alone = repeated.join(groups, "line", "left_anti").select("line", F.col("line").alias("grp"))
    classes = stored(spark, groups.select("line", "grp").union(alone), "line-groups")
    maybe, _ = split_by_keys(lines.select("at", "line"), F.col("line.ha"), classes.select("line.ha"))
    places = stored(spark, maybe.join(classes, "line").select("at", "grp"), "line-places")
    gone = (
        places.join(places.groupBy("grp").agg(F.min("at").alias("stays")), "grp")
        .where(~F.col("at").eqNullSafe(F.col("stays")))
        .groupBy(F.col("at.id").alias("gid"), F.col("at.a").alias("ga"), F.col("at.b").alias("gb"))
        .agg(F.collect_set("at.pos").alias("gone"))
    )
    gone = stored(spark, gone, "lines-to-drop")
    keyed = full.withColumns({"a": F.xxhash64(text), "b": F.xxhash64(F.lit(1), text)})
    maybe, whole = split_by_keys(keyed, F.col("a"), gone.select("ga"))
    same = F.col("r").getField(id_col).eqNullSafe(F.col("gid")) & (F.col("a") == F.col("ga")) & (F.col("b") == F.col("gb"))

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    new = F.when(F.col("gone").isNull(), text).otherwise(let(F.split(text, "\n"), kept))
    changed = maybe.join(gone, same, "left").select(
        *[(new if c == text_col else F.col("r").getField(c)).alias(c) for c in names]
    )
    return changed.union(whole.select(*[F.col("r").getField(c).alias(c) for c in names]))
