"""Dropping boilerplate lines that recur across documents with other values in them.

Lines are sorted into a tree of fixed depth, as log messages are: first by
their number of tokens, then by their leading tokens, where tokens with digits
count as variable. Short lines share a leaf only if all their tokens agree, as
too little would be left of them otherwise. All lines of a leaf vote on each
position. Where one token has the majority it becomes part of the leaf's
template, elsewhere the template takes any token. Lines that don't fit their
leaf's template, and lines of leaves that agree on too little, are templates of
their own. Templates found in enough documents are dropped from all of them.

A long line with equal text is no coincidence in two documents already, but it
may be content. It is dropped from all but the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratabase.llm.tables import broadcast_if_small, table
from stratabase.session import stored

#: Stands for a token with digits in it.
VARIABLE = "<*>"


def _masked(line: Column) -> Column:
    """The line with every token that holds a digit replaced."""
    return F.regexp_replace(line, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)


def _lines(df: DataFrame, id_col: str, text_col: str, depth: int, shortest: int) -> DataFrame:
    """(id, mark, place, line, tokens, leaf) of every line that isn't blank."""
    # The text is hashed and split before its lines become rows, so once and not for every line.
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.split(text_col, "\n").alias("lines"))
    lines = texts.select("id", "mark", F.posexplode("lines").alias("place", "line")).withColumn("line", F.trim("line"))
    blanks = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    short = blanks < shortest - 1
    leading = _masked(F.when(short, F.col("line")).otherwise(F.substring_index("line", " ", depth)))
    only_variable = ~F.col("line").rlike("(?<![^ ])[^ 0-9]++(?![^ ])")
    return lines.where(F.col("line").rlike(r"\S")).select(
        "id", "mark", "place", "line", (blanks + 1).alias("tokens"),
        F.xxhash64(blanks, F.when(short & only_variable, F.col("line")).otherwise(leading)).alias("leaf"))


def _in_documents(lines: DataFrame, key: str, documents: int) -> DataFrame:
    """Values of ``key`` found in at least that many different documents."""
    return (lines.select(key, "id", "mark").distinct().groupBy(key).agg(F.count("*").alias("n"))
            .where(F.col("n") >= documents).select(key))


def _templates(lines: DataFrame, agreement: float) -> DataFrame:
    """(leaf, template): the majority token of each position, null where there is none."""
    distinct = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"))
    votes = (distinct.select("leaf", "n", F.posexplode(F.split("line", " ")).alias("position", "token"))
             .groupBy("leaf", "position", "token").agg(F.sum("n").alias("n")))
    total = F.sum("n").alias("total")
    position = votes.groupBy("leaf", "position").agg(F.max_by("token", F.struct("n", "token")).alias("token"),
                                                     F.max("n").alias("n"), total)
    constant = F.when(F.col("n") * 2 > F.col("total"), F.col("token"))
    tokens = F.transform(F.array_sort(F.collect_list(F.struct("position", constant.alias("token")))), lambda t: t["token"])
    return (position.groupBy("leaf").agg(tokens.alias("template"), F.avg(constant.isNotNull().cast("int")).alias("agreed"))
            .where(F.col("agreed") >= agreement).select("leaf", "template"))


def _passages_seen_before(lines: DataFrame, passage: int) -> DataFrame:
    """(id, mark, place) of lines of at least ``passage`` tokens that a document with a smaller id has too."""
    document = F.struct("id", "mark")
    passages = stored(lines.where(F.col("tokens") >= passage).select(
        "place", document.alias("document"), F.xxhash64("line").alias("passage")), "passages")
    repeated = stored(passages.groupBy("passage").agg(F.min("document").alias("first"), F.max("document").alias("last"))
                      .where(~F.col("first").eqNullSafe(F.col("last"))).select("passage", "first"), "repeated-passages")
    return (passages.join(broadcast_if_small(repeated, F.lit(64)), "passage")
            .where(~F.col("document").eqNullSafe(F.col("first"))).select("document.id", "document.mark", "place"))


def _fits(line: Column, template: Column) -> Column:
    return F.forall(F.zip_with(F.split(line, " "), template, lambda t, wanted: wanted.isNull() | (t == wanted)), lambda ok: ok)


def drop_recurring_lines(df: DataFrame, documents: int = 5, depth: int = 3, shortest: int = 4,
                         agreement: float = 0.7, passage: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_lines, n_dropped, and kept, the text without recurring lines.

    A line goes if its template is in at least ``documents`` documents. In lines
    of fewer than ``shortest`` tokens only tokens with digits are variable, and
    those without any other token, such as a year, go by their own text. Blank
    lines stay. A line of at least ``passage`` tokens in fewer documents stays only
    in the one with the smallest id. A null text has no lines and stays null. Documents are told apart
    by id and text, so rows that repeat both count once, and each of them is
    returned with the same result.
    """
    lines = _lines(df, id_col, text_col, depth, shortest)
    leaves = stored(_in_documents(lines, "leaf", documents), "leaves")
    candidates = stored(lines.drop("tokens").join(broadcast_if_small(leaves, F.lit(64)), "leaf")
                        .withColumn("line", _masked(F.col("line"))), "lines")
    templates = stored(_templates(candidates, agreement), "templates")
    templates = broadcast_if_small(templates, F.octet_length(F.concat_ws(" ", "template")) + 16 * F.size("template") + 64)
    fitted = stored(candidates.join(templates, "leaf", "left").select(
        "id", "mark", "place", F.when(_fits(F.col("line"), F.col("template")), F.col("leaf"))
        .otherwise(F.xxhash64("leaf", "line")).alias("template")), "fitted-lines")
    recurring = stored(_in_documents(fitted, "template", documents), "recurring")
    dropped = (fitted.join(broadcast_if_small(recurring, F.lit(64)), "template", "left_semi").select("id", "mark", "place")
               .union(_passages_seen_before(lines, passage))
               .groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark"))
               .agg(F.array_sort(F.collect_set("place")).alias("places")))
    texts = df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    return texts.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left").select(
        F.col("id").alias(id_col), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("kept"))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``, an ascending list: the stretches between them, joined."""
    stretches = lambda lines: F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines))),
        lambda before, after: F.slice(lines, before + 2, after - before - 1)))
    # The list of one element gives the split lines a name, so that the text is split once.
    return F.array_join(F.element_at(F.transform(F.array(F.split(text, "\n")), stretches), 1), "\n")


def document_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its lines, how many were dropped as recurring, and what is left."""
    return drop_recurring_lines(table(spark, source_dir, "documents"))
