"""Businesses that resemble each other: by who reviews them, or because they are one business listed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revlens.functions.categories import distinct_category_tokens
from revlens.operators.joins import join_stored
from revlens.operators.keys import short_keys
from revlens.operators.records import latest_records
from revlens.operators.similar_sets import equal_sets, similar_sets
from revlens.sources import tables
from revlens.storage import stored

SIMILARITY = 0.5
MIN_USERS = 3
MAX_EDITS = 2
# Up to so many records with the same digits are compared one by one, which costs less than moving parts of their addresses.
FEW_RECORDS = 20


def reviewed_by_the_same(review: DataFrame, similarity: float = SIMILARITY, min_users: int = MIN_USERS) -> DataFrame:
    """(business_id, similar_id, shared_users, similarity): businesses that share at least that part of all their reviewers.

    Only businesses with ``min_users`` reviewers or more take part. Businesses with exactly the same reviewers form a group: each
    is paired with the smallest id in it, and only that one with businesses outside. Every other pair
    is given in both directions.
    """
    reviewed = review.select("business_id", "user_id").dropna()
    (business, names), (user, _) = short_keys(reviewed, "business_id"), short_keys(reviewed, "user_id")
    pairs = stored(reviewed.select(business.alias("set"), user.alias("member")).distinct(), "reviewers-of-businesses")
    alike = join_stored(equal_sets(pairs).filter(F.col("size") >= min_users), names.toDF("name", "set"), "set")
    alike = stored(alike, "equal-businesses")
    groups = join_stored(alike, alike.groupBy("first").agg(F.min("name").alias("first_name")), "first")
    groups = stored(groups, "equal-businesses")
    different = stored(join_stored(pairs, groups.filter("name = first_name").select("set"), "set", "left_semi"), "different-businesses")
    found = similar_sets(different, similarity)
    for side in ("a", "b"):
        found = found.join(names.toDF(f"{side}_name", side), side)
    found = found.select(F.col("a_name").alias("a"), F.col("b_name").alias("b"), "shared", "similarity")
    found = found.unionByName(groups.filter("name != first_name").select(F.col("first_name").alias("a"), F.col("name").alias("b"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity")))
    both = F.explode(F.array(F.struct(F.col("a").alias("business_id"), F.col("b").alias("similar_id")), F.struct(F.col("b").alias("business_id"), F.col("a").alias("similar_id"))))
    return found.select(both.alias("pair"), F.col("shared").alias("shared_users"), "similarity").select("pair.*", "shared_users", "similarity")


def similar_businesses(spark: SparkSession, root: str) -> DataFrame:
    """For each business, other businesses reviewed by largely the same users."""
    return reviewed_by_the_same(tables.review(spark, root))


# ---------------------------------------------------------------- one business, several ids


def plain_address(address: Column) -> Column:
    """The letters and digits of an address in lower case."""
    return F.regexp_replace(F.lower(address), r"[^\p{L}\p{Nd}]", "")


def _shifts(less: int, edits: int) -> list[range]:
    """For each part of an address, how far it can stand from its place in one that is ``less`` characters longer.

    Of ``edits + 1`` parts one is left whole that has no more edits before it than parts before it, and no more after it than parts after it.
    """
    return [range(max(-before, less - (edits - before)), min(before, less + edits - before) + 1) for before in range(edits + 1)]


def _pieces(text: Column, length: Column, shifts: list[range]) -> Column:
    """The parts into which a text of ``length`` characters is cut, each read from ``text`` at its shifts: (length, number, piece)."""
    pieces = []
    for number, moves in enumerate(shifts):
        start, end = (F.floor(length * n / len(shifts)) for n in (number, number + 1))
        for shift in moves:
            piece = F.when(start + shift >= 0, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))
            pieces.append(F.struct(length.cast("int").alias("length"), F.lit(number).alias("number"), piece.alias("piece")))
    return F.array(*pieces)


def listed_twice(business: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(business_a, business_b, edits, shared_categories) of current records with nearly the same address and a common category.

    Both addresses must have the same runs of digits and, reduced to letters and digits, lie at most ``max_edits`` edits
    apart. So few edits leave one of ``max_edits + 1`` parts of the shorter address whole and near its
    place: where many records have the same digits, only those that share such a part are compared.
    """
    current = latest_records(business, fields=("full_address", "categories"))
    digits = F.array_join(F.regexp_extract_all("full_address", F.lit("[0-9]+"), 0), " ")
    listed = current.select("business_id", plain_address(F.col("full_address")).alias("address"), digits.alias("digits"), distinct_category_tokens(F.col("categories")).alias("categories"))
    # A record without categories shares none.
    listed = stored(listed.filter((F.length("address") > 0) & (F.size("categories") > 0)), "listed-addresses")

    # Most records have digits that no other record has, so they are in no pair.
    shared_digits = listed.groupBy("digits").agg(F.count("*").alias("alike")).filter("alike > 1")
    listed = stored(join_stored(listed, shared_digits, "digits"), "compared-addresses")
    # Records with the same address are compared as one.
    places = stored(listed.groupBy("digits", "alike", "address").agg(F.count("*").alias("records")), "different-addresses")
    length = F.length("address")
    parts = _pieces(F.col("address"), length, [range(1)] * (max_edits + 1))
    shifted = F.flatten(F.array(*(_pieces(F.col("address"), length - less, _shifts(less, max_edits)) for less in range(max_edits + 1))))
    # Few records with the same digits all meet at one piece that stands for the whole address.
    anywhere = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("number"), F.lit("").alias("piece")))
    at = lambda pieces: F.explode(F.when(F.col("alike") <= FEW_RECORDS, anywhere).otherwise(pieces)).alias("at")
    whole = places.select("digits", F.col("address").alias("short"), at(parts))
    moved = places.select("digits", F.col("address").alias("long"), at(F.array_distinct(shifted)))
    once = F.struct(F.length("short"), "short") < F.struct(F.length("long"), "long")
    # Spark takes the pieces for as small as the addresses they come from, and would send them all to every task.
    near = whole.hint("merge").join(moved, ["digits", "at"]).select("digits", "short", "long").filter(once).distinct()
    near = near.withColumn("edits", F.levenshtein("short", "long", max_edits)).filter("edits >= 0")
    same = places.filter("records > 1").select("digits", F.col("address").alias("short"), F.col("address").alias("long"), F.lit(0).alias("edits"))
    near = stored(near.unionByName(same), "near-addresses")

    named = lambda name, address: listed.select("digits", F.col("address").alias(address), F.struct("business_id", "categories").alias(name))
    pairs = near.join(named("one", "short"), ["digits", "short"]).join(named("other", "long"), ["digits", "long"])
    # Two records of one address meet in both orders.
    pairs = pairs.filter("edits > 0 OR one.business_id < other.business_id")
    shared = F.size(F.array_intersect("one.categories", "other.categories")).cast("long")
    ordered = pairs.select(
        F.least("one.business_id", "other.business_id").alias("business_a"), F.greatest("one.business_id", "other.business_id").alias("business_b"), "edits", shared.alias("shared_categories")
    )
    return ordered.filter("shared_categories > 0")


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of business ids that probably stand for the same business, because address and categories nearly agree."""
    return listed_twice(tables.business(spark, root))
