"""A corpus cleaning pipeline: each stage takes documents and hands on what it keeps.

Every stage is a function of (session, documents, folder of corpus tables).
``run`` writes each stage's documents to the shared working folder, so a later
failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, corpus, decontaminate, line_dedup, near_dedup, toxicity
from daybook.llm.exprs import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit."""
    model = corpus.toxicity_model(spark, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < corpus.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that the corpus has already."""
    out = line_dedup.remove_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    vocab = bpe.vocabulary(spark)
    coded = docs.select("doc_id", "text", bpe.encode(F.col("text"), vocab).alias("ids"))
    same = bpe.decode(F.col("ids"), vocab) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
