"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

The vocabulary is read as a trie whose nodes are the beginnings of words. A
frontier of states (word, position in it, node, edits so far) walks down the trie
one level at a time, joined with the table of that level's edges; states that have
used their one edit and end together with a word of the vocabulary are neighbours.

An edit lies in a word's second half or, read backwards, in the second half too. So
each word starts at the node of its own first half, once in each direction, and the
crowded top levels of the trie are never searched. Subtrees that hold nothing but
the word itself are left out, which ends the walk of long words early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import stored

#: Shorter words have too many neighbours by chance.
LEAST_LETTERS = 6
#: Rarer words are left out.
LEAST_COUNT = 5
#: How many times more frequent than a variant its proper form is.
FORM_SHARE = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """Each run of at least ``least`` Latin letters of every text, A to Z in lower case, as ``id`` and ``word``.

    A null or empty text has none.
    """
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    found = docs.select(F.col(f"`{id_col}`").alias("id"), F.explode(runs).alias("word"))
    return found.select("id", F.translate("word", _UPPER, _UPPER.lower()).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Different words (``word``) that are long and frequent enough, with their number ``n``."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _bit(letter: Column) -> Column:
    """A letter's place in a set of 63 bits; no letter has place 0."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (F.ascii(letter) % 63).cast("int"))


def _edges(spelled: DataFrame, level: int) -> DataFrame:
    """The trie's edges from nodes of ``level`` letters, with how many words lie below, one of these, and what may follow."""
    below = spelled.where(F.length("way") > level)
    return below.groupBy("back", F.substring("way", 1, level).alias("node"), F.substring("way", level + 1, 1).alias("letter")).agg(
        F.count("*").alias("words"), F.min("way").alias("one"), F.max(F.length("way") == level + 1).alias("ends"),
        F.bit_or(_bit(F.substring("way", level + 2, 1))).alias("following"),
    )


def _letter(skip: int) -> Column:
    """The letter of a state's word that comes ``skip`` letters after those used up (``at``); empty past the end."""
    return F.substr("way", F.col("at") + 1 + skip, F.lit(1))


def _steps() -> Column:
    """The states that one without an edit reaches over an edge; null where no word below the edge goes on like the state's."""
    same = F.col("letter") == _letter(0)

    def state(used: int, edits: int, when: Column) -> Column:
        goes_on = F.col("following").bitwiseAND(_bit(_letter(used))) != 0
        return F.when(when & goes_on if edits else when, F.struct((F.col("at") + used).alias("at"), F.lit(edits).alias("edits")))

    return F.array(
        state(1, 0, same),
        state(1, 1, ~same & (F.col("at") < F.length("way"))),  # another letter
        state(0, 1, F.lit(True)),  # a letter more
        state(2, 1, F.col("letter") == _letter(1)),  # a letter less
    )


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of different words that one edit turns into each other, in both orders.

    ``words`` has each word once. The number of passes grows with the length of the
    longest beginning that two words share.
    """
    spark = words.sparkSession
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("way")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("way"))))
    letters = F.length("w.way")
    half = F.least(F.floor(letters / 2), F.greatest(letters - 2, F.lit(0))).cast("int")
    spelled = stored(spark, words.select(ways.alias("w")).select("w.*", half.alias("half")), "spelled")
    starts = [r[0] for r in spelled.select("half").distinct().orderBy("half").collect()]  # one number per word length
    states, found, level = None, [], None
    while starts or states is not None:
        if states is None:
            level = starts[0]
        if starts and starts[0] == level:
            starts.pop(0)
            new = spelled.where(F.col("half") == level).select(
                "back", "way", F.substring("way", 1, level).alias("node"), F.lit(level).alias("at"), F.lit(0).alias("edits")
            )
            states = new if states is None else states.union(new)
        edges = _edges(spelled, level)
        child = F.concat("node", "letter").alias("node")
        clean = (
            states.where("edits = 0")
            .join(edges, ["back", "node"])
            .where("words > 1 OR one <> way")
            .select("back", "way", child, "ends", F.explode(_steps()).alias("s"))
            .where("s IS NOT NULL")
            .select("back", "way", "node", "ends", "s.*")
        )
        edited = (
            states.where("edits = 1")
            .withColumn("letter", _letter(0))
            .join(edges, ["back", "node", "letter"])
            .where("words > 1 OR one <> way")
            .select("back", "way", child, "ends", (F.col("at") + 1).alias("at"), "edits")
        )
        reached = stored(spark, clean.union(edited), f"trie-level-{level}")
        left = F.length("way") - F.col("at")
        # With one letter left and no edit yet, the word without its last letter is a word too.
        over = ((F.col("edits") == 1) & (left == 0)) | ((F.col("edits") == 0) & (left == 1))
        found.append(reached.where(over & F.col("ends")).select("back", "way", F.col("node").alias("near")))
        states = reached.where((left > 0) | (F.col("edits") == 0)).select("back", "way", "node", "at", "edits")
        level += 1
        if states.isEmpty():
            states = None
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    forward = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
    return pairs.select(forward("way").alias("word"), forward("near").alias("near")).distinct()


def spelling_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, form_share: int = FORM_SHARE
) -> DataFrame:
    """Per frequent word its number ``n``, its neighbours ``n_near``, its proper ``form`` with ``form_n``, and the ``root``.

    ``words`` has a row per occurrence (column ``word``; others are ignored, null
    words too). The form is the most frequent neighbour, the first by code point among
    equals, if it is ``form_share`` times as frequent as the word; else null. The root
    is where the chain of forms ends, the word itself if it has none. An empty table
    gives an empty result.
    """
    spark = words.sparkSession
    known = stored(spark, vocabulary(words, least_letters, least_count), "vocabulary")
    near = neighbours(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    proper = -F.col("best.rank") >= form_share * F.col("n")
    formed = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(proper, F.col("best.near")).alias("form"), F.when(proper, -F.col("best.rank")).alias("form_n"),
    )
    formed = stored(spark, formed, "forms")
    # Each pass doubles the length of chain that a step covers; forms grow more frequent, so chains are short.
    chains = stored(spark, formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "chains")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(spark, chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "chains")
        chains = longer.select("word", "root")
        if longer.where("next IS NOT NULL").isEmpty():
            break
    return formed.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
