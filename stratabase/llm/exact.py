"""Exact deduplication of texts that differ at most in white space.

Rows are grouped by a 128-bit hash of the text without white space together
with that text itself, so the bytes inside a hash group are compared by the
grouping and a collision forms groups of its own. Copies are combined before
the shuffle: a text that fills a third of the table leaves each task once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _normal(text_col: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")


def _keys(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, content hash, digest and length of every row, without its text."""
    return df.select(F.col(id_col).alias("id"), _normal(text_col).alias("normal"),
                     F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("points")).select(
        "id", F.unhex(F.md5("normal")).alias("hash"), F.sha2("normal", 256).alias("digest"), "points")


def content_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: hash, digest, keep_id, keep_points, group_size.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id; a null id counts as larger than any other. Null texts
    equal empty ones.
    """
    texts = df.select(F.col(id_col).alias("id"), _normal(text_col).alias("normal"),
                      F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("points"))
    by_length = (texts.groupBy(F.unhex(F.md5("normal")).alias("hash"), "normal", "points")
                 .agg(F.min("id").alias("id"), F.count("*").alias("n")))
    # The text has been compared; from here on its digest tells texts with one hash apart.
    return (by_length.select("hash", F.sha2("normal", 256).alias("digest"), "points", "id", "n")
            .groupBy("hash", "digest")
            .agg(F.max_by("id", "points").alias("keep_id"), F.max("points").alias("keep_points"),
                 F.sum("n").alias("group_size")))


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, keep_id, group_size, kept and the digest of the compared text.

    Rows that repeat both id and text are one document: each is returned, and
    all of them are kept if the document is.
    """
    keys, groups = _keys(df, id_col, text_col), content_groups(df, id_col, text_col)
    return keys.join(groups, ["hash", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("points") == F.col("keep_points"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns; a row that repeats id and text stays once."""
    keep = content_groups(df, id_col, text_col).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("__id"),
        F.hex("hash").alias("__hash"), F.col("keep_points").alias("__points"))
    keyed = df.withColumns({
        "__id": F.coalesce(F.col(id_col).cast("string"), F.lit("")), "__hash": F.upper(F.md5(_normal(text_col))),
        "__points": F.char_length(F.coalesce(F.col(text_col), F.lit("")))})
    return (keyed.join(keep, ["__id", "__hash", "__points"], "left_semi")
            .dropDuplicates(["__id", "__hash", "__points"]).drop("__id", "__hash", "__points"))


def exact_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the copy that stays, how many copies there are, and whether it stays itself."""
    return exact_copies(table(spark, source_dir, "documents"))
