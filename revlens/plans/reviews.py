"""Review-table jobs: joins to current records, orphans, repeats and unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.functions.categories import LIST_PREFIX_CHARS, LIST_SUFFIX_CHARS
from revlens.functions.places import located_in
from revlens.functions.ratings import valid_rating
from revlens.operators.joins import join_stored
from revlens.operators.records import latest_records
from revlens.sources import tables

DEFAULT_PLACE_A = "Palo Alto"
DEFAULT_PLACE_B = "Stanford"
REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def orphans(review: DataFrame, business: DataFrame) -> DataFrame:
    """Review rows naming a business id that no business line has."""
    known = business.select("business_id").distinct()
    return join_stored(review.filter(F.col("business_id").isNotNull()), known, "business_id", "left_anti").select(*REVIEW_COLUMNS)


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews naming a business that has no business line."""
    return orphans(tables.review(spark, root), tables.business(spark, root))


def with_current_address(review: DataFrame, business: DataFrame) -> DataFrame:
    """Each review of a known business with the current address and categories of that business.

    The current records, one row per business, are written once and joined as a stored table.
    """
    current = latest_records(business, fields=("full_address", "categories"))
    joined = join_stored(review.filter(F.col("business_id").isNotNull()), current, "business_id")
    return joined.select(*REVIEW_COLUMNS, "full_address", "categories")


def reviews_with_current_address(spark: SparkSession, root: str) -> DataFrame:
    """Each review joined to the current address and categories of its business."""
    return with_current_address(tables.review(spark, root), tables.business(spark, root))


def repeated_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review rows occurring more than once, with the number of copies."""
    counts = tables.review(spark, root).groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2)


def conflicting_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids occurring with more than one distinct content.

    Rows first collapse to distinct contents with their counts, then each id
    counts its contents; nulls compare equal in both groupings.
    """
    contents = tables.review(spark, root).groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = contents.groupBy("review_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("row_count"))
    return per_id.filter(F.col("versions") >= 2)


def unusable_rows(business: DataFrame, review: DataFrame) -> DataFrame:
    """Counts of stored rows the jobs cannot use, by source and first failing reason."""
    wrapper = LIST_PREFIX_CHARS + LIST_SUFFIX_CHARS
    b_reason = (
        F.when(F.col("business_id") == "", "blank")
        .when(F.col("full_address").isNull(), "no_address")
        .when(F.col("categories").isNull() | (F.length("categories") < wrapper), "no_categories")
    )
    r_reason = (
        F.when(F.col("business_id").isNull(), "no_business")
        .when(F.col("stars").isNull(), "no_stars")
        .when(valid_rating(F.col("stars")).isNull(), "bad_rating")
    )
    b = business.select(F.lit("business").alias("source"), b_reason.alias("reason"))
    r = review.select(F.lit("review").alias("source"), r_reason.alias("reason"))
    both = b.unionByName(r).filter(F.col("reason").isNotNull())
    return both.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def unusable_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counts of stored business and review rows that the jobs cannot use, by reason."""
    return unusable_rows(tables.business(spark, root), tables.review(spark, root))


def in_two_places(review: DataFrame, business: DataFrame, place_a: str = DEFAULT_PLACE_A, place_b: str = DEFAULT_PLACE_B) -> DataFrame:
    """Users with reviews of businesses currently in both places, with counts in each."""
    current = latest_records(business, fields=("full_address",)).select(
        "business_id",
        F.coalesce(located_in(F.col("full_address"), place_a), F.lit(False)).cast("int").alias("in_a"),
        F.coalesce(located_in(F.col("full_address"), place_b), F.lit(False)).cast("int").alias("in_b"),
    )
    located = current.filter((F.col("in_a") + F.col("in_b")) > 0)
    joined = join_stored(review.filter(F.col("user_id").isNotNull()).select("user_id", "business_id"), located, "business_id")
    per_user = joined.groupBy("user_id").agg(F.sum("in_a").cast("bigint").alias("reviews_a"), F.sum("in_b").cast("bigint").alias("reviews_b"))
    return per_user.filter((F.col("reviews_a") > 0) & (F.col("reviews_b") > 0))


def users_in_two_places(spark: SparkSession, root: str, place_a: str = DEFAULT_PLACE_A, place_b: str = DEFAULT_PLACE_B) -> DataFrame:
    """Users who reviewed businesses in both of two places, with their review counts in each."""
    return in_two_places(tables.review(spark, root), tables.business(spark, root), place_a, place_b)
