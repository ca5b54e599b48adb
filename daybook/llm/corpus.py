"""The text operators as jobs over a folder of corpus tables.

Each job reads its whole table and returns one row per document or
conversation, with digests of texts and token lists in place of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    bpe,
    chat_format,
    decontaminate,
    licenses,
    near_dedup,
    secrets,
    shard_ring,
    toxicity,
    vector_links,
)
from daybook.llm import line_dedup as lines
from daybook.llm import quality_rules as quality

SHARDS = 8
TOXIC_FROM = 0.7


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per document, ``base_failed`` by fixed rules, and ``kept`` by these and the corpus's own limits."""
    judged = quality.judge(documents(spark, sf_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = (~failed & F.col("usual")).alias("kept")
    return judged.select("doc_id", *counts, failed.alias("base_failed"), kept, "out_of_line")


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 8 and its place there; shard counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shard_ring.assign_shards(sized, F.col("doc_id"), SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their texts freed of lines that the corpus has already."""
    return lines.remove_repeated_lines(documents(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of matches of each known pattern, a digest of these, and all spans."""
    found = secrets.find_secrets(documents(spark, sf_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        _sha256(secrets.listed(F.col("spans"), secrets.KINDS[:3])).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the licences it states and the statements found."""
    return licenses.find_licenses(documents(spark, sf_dir))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many words lie in benchmark passages, and whether that makes it contaminated."""
    hits = decontaminate.benchmark_hits(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of tokens, and digests of the token ids and of the text decoded from them."""
    vocab = bpe.vocabulary(spark)
    coded = documents(spark, sf_dir).select("doc_id", bpe.encode(F.col("text"), vocab).alias("ids"))
    return coded.select("doc_id", "ids", bpe.decode(F.col("ids"), vocab).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a third, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A model trained on labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return toxicity.train(documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its toxicity score, and whether its label was held out from training."""
    model = toxicity_model(spark, sf_dir)
    scored = documents(spark, sf_dir).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what reading its transcript gives back: turns, and the text under the loss mask."""
    chats = chat_format.format_chats(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chats.withColumn("turns", chat_format.read_turns(F.col("formatted")))
        .withColumn("learnt", chat_format.learnt_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _sha256(said).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            _sha256(F.col("learnt")).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the least id of its group of near copies."""
    return near_dedup.near_duplicate_groups(documents(spark, sf_dir))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector its number of near copies of the same label, its group of these, and whether it is the one to keep."""
    linked = vector_links.linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept")
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)
