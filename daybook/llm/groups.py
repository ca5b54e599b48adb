"""Connected groups of a graph given as a table of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.exprs import stored
from daybook.operators.split import split_by_keys

#: Buckets of so few members are compared pair by pair at once; in larger ones all meet a single member first.
SMALL = 8
#: Members of a bucket that all others are compared with after that, and how many times more in each further round.
HEADS = 32
GROWTH = 64
#: Members of one bucket that are compared in one task; larger buckets are spread over several.
PART = 1000


def _rank(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("h"), F.col(node).alias("n"))


def connected_groups(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns ``u``, ``v``) the smallest node it is connected with, as ``grp``.

    In each round every node joins the one that a fresh random order puts
    first among its neighbours and theirs, and links between nodes of one
    cluster vanish. A node with its many neighbours thus becomes one at once,
    and the nodes of a long chain shrink by a constant factor. Links and the
    node table stay distributed and are written each round. Nodes may be of
    any type that can be ordered. Links with a null end and links of a node to
    itself are ignored; without links the result is empty.
    """
    spark = links.sparkSession
    links = stored(spark, links.select("u", "v").where("u IS NOT NULL AND v IS NOT NULL AND u <> v").distinct(), "open-links")
    members: DataFrame | None = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        first = ends.groupBy("u").agg(F.min(_rank("v", turn)).alias("near")).select("u", F.least("near", _rank("u", turn)).alias("first"))
        first = stored(spark, first, "first-neighbours")
        # A neighbour's first one is this node or one before it, so none of its own neighbours is missed.
        joined = ends.join(first.withColumnRenamed("u", "v"), "v").groupBy("u").agg(F.min("first").alias("near"))
        joined = stored(spark, joined.select(F.col("u").alias("node"), F.col("near.n").alias("head")), "joined-nodes")
        if members is None:
            members = joined
        else:
            step = joined.select(F.col("node").alias("head"), F.col("head").alias("next"))
            members = stored(spark, members.join(step, "head", "left").select("node", F.coalesce("next", "head").alias("head")), "group-members")
        left = joined.select(F.col("node").alias("u"), F.col("head").alias("a"))
        right = joined.select(F.col("node").alias("v"), F.col("head").alias("b"))
        links = (
            links.join(left, "u")
            .join(right, "v")
            .where("a <> b")
            .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
            .distinct()
        )
        links = stored(spark, links, "open-links")
    if members is None:
        return links.select(F.col("u").alias("node"), F.col("v").alias("grp"))
    least = members.groupBy("head").agg(F.min("node").alias("grp"))
    return members.join(least, "head").select("node", "grp")


def in_shared_buckets(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``bucket`` occurs more than once, with its number of ``members``."""
    shared = stored(rows.sparkSession, rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "shared-buckets")
    maybe, _ = split_by_keys(rows, F.xxhash64("bucket"), shared.select(F.xxhash64("bucket")))
    return maybe.join(shared, "bucket")


def groups_in_buckets(rows: DataFrame, may: Column, linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups (node, grp) of the members of common buckets, as if all pairs in a bucket were compared.

    ``rows`` has ``bucket``, ``id``, perhaps the bucket's number of ``members``, and what ``may`` reads: a cheap condition on
    a member and a ``head`` (the same columns as a struct) that must hold for
    linked ones. ``linked`` keeps those rows of a table of pairs (``u``, ``v`` and
    others) that are links. Members that are in one group already aren't compared.
    In a large bucket all meet the member with the most company in its buckets
    first: an original shares more of them with its copies than these do with each
    other. The group it then has only meets the rest.
    """
    spark = rows.sparkSession
    members = rows if "members" in rows.columns else in_shared_buckets(rows)
    members = stored(spark, members, "members")
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    members = stored(spark, members.join(company, "id").withColumns({"grp": F.col("id"), "main": F.lit(False)}), "open-members")
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    parts = F.ceil(F.col("members") / PART).cast("int")
    head = F.struct("company", "id", "grp", "main", *[c for c in rows.columns if c not in ("bucket", "id", "members")])
    grouped = members.select(F.col("id").alias("node"), "grp").limit(0)
    below, reach = F.lit(0.0), SMALL
    while not members.isEmpty():
        if reach == SMALL:
            upto = F.lit(0.0)
            large = members.where(F.col("members") > SMALL).groupBy("bucket", "members").agg(F.max(head).alias("head"))
            heads = members.where(F.col("members") <= SMALL).select("bucket", "members", head.alias("head")).union(large)
        else:
            upto = F.lit(float(reach)) / F.col("members")
            heads = members.where((place >= below) & (place < upto)).select("bucket", "members", head.alias("head"))
        spread = heads.select("bucket", "head", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        meets = F.when(F.col("head.main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        spread = spread.select("bucket", "head", "part", F.explode(meets).alias("main"))
        own = members.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        pairs = own.join(spread, ["bucket", "part", "main"]).where("grp <> head.grp").where(may)
        swap = F.col("id") > F.col("head.id")
        ends = F.struct(F.col("id").alias("i"), F.col("grp").alias("g")), F.struct(F.col("head.id").alias("i"), F.col("head.grp").alias("g"))
        pairs = pairs.select(F.when(swap, ends[1]).otherwise(ends[0]).alias("x"), F.when(swap, ends[0]).otherwise(ends[1]).alias("y"))
        pairs = pairs.select(F.col("x.i").alias("u"), F.col("y.i").alias("v"), F.col("x.g").alias("gu"), F.col("y.g").alias("gv")).distinct()
        links = stored(spark, linked(stored(spark, pairs, "candidates")), "links")
        step = connected_groups(links.select(F.col("gu").alias("u"), F.col("gv").alias("v")))
        moved = step.select(F.col("node").alias("grp"), F.col("grp").alias("to"))
        grouped = stored(
            spark,
            grouped.join(moved, "grp", "left").select("node", F.coalesce("to", "grp").alias("grp"))
            .union(step.join(grouped, "node", "left_anti").select("node", "grp")),
            "groups",
        )
        left = members.where(F.col("members") > reach).drop("grp").join(grouped.withColumnRenamed("node", "id"), "id", "left")
        left = stored(spark, left.withColumn("grp", F.coalesce("grp", "id")).select(members.columns), "members")
        several = (
            left.groupBy("bucket")
            .agg(F.min("grp").alias("a"), F.max("grp").alias("b"), F.max_by("grp", F.struct("company", "id")).alias("largest"))
            .where("a < b")
        )
        still = left.join(several, "bucket").withColumn("main", F.col("grp") == F.col("largest")).select(members.columns)
        members = stored(spark, still, "open-members")
        below, reach = upto, HEADS if reach == SMALL else reach * GROWTH
    return grouped
