"""Preparing a corpus for training: filter, deduplicate, decontaminate and tokenize all documents.

Each stage takes the documents that the one before it kept. ``run`` stores
every stage's result in the shared folder, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm import byte_bpe, decontaminate, exact, jaccard, quality
from stratabase.llm.tables import table, tokenizer_file
from stratabase.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    network = quality.train(docs, table(spark, sf_dir, "labels"))
    return quality.add_scores(docs, network, score_col="__score").where("__score >= 0.3").drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Ids may be missing or shared by different texts, so documents are told apart by id and text.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(keyed, id_col="__key").select("__key", "component_id")
    members = stored(keyed.select("__key", "doc_id").join(groups, "__key"), "near-copy-groups")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__key")).alias("smallest")
    kept = members.groupBy("component_id").agg(smallest).select("smallest.__key")
    copies = members.join(kept, "__key", "left_anti").select("__key")
    return keyed.join(copies, "__key", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    marked = found.select(F.struct("doc_id", "text_hash").alias("__key")).distinct()
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")))
    return keyed.join(marked, keyed["__key"].eqNullSafe(marked["__key"]), "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as little-endian unsigned 32-bit integers, and their number.

    The text is gone afterwards, so the ids are decoded first; any difference fails the run.
    """
    # Decoding in the same pass needs no second set of Python workers with a vocabulary each.
    encoded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"), verify=True)
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token ids of what stays."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
