"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into item windows: every run of ten words, or the
whole item if it is shorter. A document contains a window only if it contains
all its words, so one necessary word is enough to find candidates: the
window's rarest one over all documents (the prefix of its words ordered by
rarity). Every document position that holds such a word gives the only place
where the window could start; places that would reach past either end of the
document are discarded, and the words of the rest are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import broadcast_if_small, table
from stratabase.session import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters keep their case. Null has none."""
    text = F.coalesce(text, F.lit(""))
    # For pure ASCII text lower() does the same and is much faster.
    folded = F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items, each with the ids of the items it comes from."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(width)).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def with_prefix(windows: DataFrame, documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each window's rarest word over all documents and its offset in the window.

    Windows with a word that no document has are left out: they can't occur.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    vocabulary = broadcast_if_small(vocabulary, F.octet_length("word") + 32)
    frequency = (documents.select(F.explode_outer(words_of(F.col(text_col))).alias("word"))
                 .join(vocabulary, "word", "left_semi").groupBy("word").count())
    ranked = (windows.select(F.xxhash64("window").alias("key"), "window", "items",
                             F.posexplode("window").alias("offset", "word"))
              .join(frequency, "word", "left")
              .groupBy("window", "items")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest")))
    return ranked.where("rarest.count > 0").select(
        "window", "items", F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"))


def covered(spans: Column) -> Column:
    """Number of positions that a list of (start, end) covers."""
    step = lambda seen, span: F.struct(
        (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["reach"]), F.lit(0))).alias("n"),
        F.greatest(span["end"], seen["reach"]).alias("reach"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), step)["n"]


def contamination(documents: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For every document row: id, text_hash, n_words, n_hit, and the sorted list of items with windows in it.

    ``n_hit`` counts the document's words inside any occurrence of a window.
    Documents or items without text have no words and match nothing. Rows with
    the same id are told apart by ``text_hash``; rows that repeat both give
    the same result. An item without an id marks words but can't be listed.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                            words_of(F.col(text_col)).alias("words"))
    windows = item_windows(items, width, item_id_col, item_text_col)
    prefixes = stored(with_prefix(windows, documents, text_col), "item-windows")
    prefixes = broadcast_if_small(
        prefixes, F.octet_length(F.concat_ws(" ", "window")) + F.octet_length(F.concat_ws(" ", "items")) + 128)
    start, length = F.col("position") - F.col("offset"), F.size("window")
    # Each position carries only the words that a window around it can reach, so that a
    # shuffled join moves a bounded row; a broadcast join builds them for candidates alone.
    first = F.greatest(F.col("position") - (width - 1), F.lit(0))
    hits = (docs.select("id", "text_hash", "words", F.posexplode_outer("words").alias("position", "word"))
            .select("id", "text_hash", "position", "word", F.size("words").alias("n"),
                    F.slice("words", first + 1, F.lit(2 * width - 1)).alias("around"))
            .join(prefixes, "word")
            .where((start >= 0) & (start + length <= F.col("n")))
            .where(F.slice("around", F.greatest(start - first, F.lit(0)) + 1, length) == F.col("window"))
            .select("id", "text_hash", "items", F.struct(start.alias("start"), (start + length).alias("end")).alias("span"))
            .groupBy("id", "text_hash")
            .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items")))
    found = hits.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"),
                        covered(F.col("spans")).alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    sizes = docs.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return sizes.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")),
                      "left").select(
        F.col("id").alias(id_col), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and of which items."""
    found = contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
