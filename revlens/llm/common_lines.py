"""Removal of lines that several documents share, such as menus, licences and footers.

Lines are compared without the white space around them and whatever the case of A-Z. Every line that is long enough
is listed with its document and its place there; lines are counted by two hashes, 128 bits together. All
places of a shared line outside the first document that holds it are gathered again by document, and what lies
between them is put together in order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from revlens.operators.joins import join_stored
from revlens.storage import stored

MIN_CHARS = 10
MIN_DOCUMENTS = 2
SPACE = " \t\n\v\f\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return F.translate(F.trim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def _without(lines: Column, places: Column) -> Column:
    """The lines at all other places, joined again: the runs between neighbouring places, which are in order."""

    def run(i: Column) -> Column:
        start = F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
        end = F.coalesce(F.get(places, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), run)), "\n")


def drop_common_lines(
    documents: DataFrame, id_column: str, text_column: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """(document, n_lines, n_dropped, kept): each row of ``documents`` as a struct, and its text without common lines.

    A line of ``min_chars`` characters or more that at least ``min_documents`` documents hold is dropped
    wherever it stands, except in the document with the smallest id. Shorter lines stay. ``n_lines`` counts the lines
    before any is dropped. A document that loses all lines is left with an empty text, and so is a null text.
    Rows that share an id count as one document, and so do all rows without an id, which come after the others.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = rows.select("id", F.xxhash64("text").alias("text_key"), F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
    long = lines.filter(F.length(F.trim("line", F.lit(SPACE))) >= min_chars).withColumn("key", line_key(F.col("line")))
    long = stored(long.select("id", "text_key", "place", F.xxhash64("key").alias("line"), F.xxhash64(F.lit(1), "key").alias("check")), "lines")

    # Counting each document once spreads a line that very many documents hold over all tasks.
    holders = long.select("line", "check", "id").distinct()
    common = holders.groupBy("line", "check").agg(F.count("*").alias("documents"), F.min("id").alias("first")).filter(F.col("documents") >= min_documents)
    dropped = join_stored(long, common.select("line", "check", "first"), ["line", "check"]).filter(~F.col("id").eqNullSafe(F.col("first")))
    places = stored(dropped.groupBy("id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("places")), "common-lines")

    same = rows["id"].eqNullSafe(places["id"]) & (F.xxhash64(rows["text"]) == places["text_key"])
    # The lines are bound to a name once, or every run would split the text again.
    kept = F.get(F.transform(F.array(split_lines(F.col("text"))), lambda all_lines: _without(all_lines, F.col("places"))), 0)
    return rows.join(places.select(F.col("id"), "text_key", "places"), same, "left").select(
        "document",
        F.size(split_lines(rows["text"])).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce(rows["text"], F.lit(""))).otherwise(kept).alias("kept"),
    )
