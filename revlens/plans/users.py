"""User-facing jobs: the reviewer directory, missing profiles and most active reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.operators.joins import join_stored
from revlens.operators.ranking import top_k
from revlens.plans.listing_jobs import DEFAULT_RATING_PLACE, ratings_in
from revlens.sources import tables
from revlens.storage import stored

DEFAULT_K = 10


def known_users(reviewers: DataFrame) -> DataFrame:
    """One row per user id of the user file; repeated lines of a user are identical."""
    return reviewers.dropDuplicates(["user_id"])


def reviews_per_user(review: DataFrame) -> DataFrame:
    """Review rows per non-null user id, repeats and invalid ratings included."""
    return review.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))


def directory(reviewers: DataFrame, review: DataFrame) -> DataFrame:
    """Each known user once, with name, url and the number of reviews written."""
    users = known_users(reviewers)
    joined = users.join(reviews_per_user(review), "user_id", "left")
    return joined.select("user_id", "name", "url", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def reviewer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Each known user once, with name, profile link and number of reviews written."""
    return directory(tables.reviewers(spark, root), tables.review(spark, root))


def without_profile(review: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Users who wrote reviews but have no line in the user file."""
    return reviews_per_user(review).join(reviewers.select("user_id").distinct(), "user_id", "left_anti")


def reviewers_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Users who wrote reviews but have no line in the user file."""
    return without_profile(tables.review(spark, root), tables.reviewers(spark, root))


def most_active(review: DataFrame, reviewers: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` users with the most review rows, with their names.

    The k winners are written once, so that Spark knows how few they are when it
    looks for them in the user file. Rows come most active first.
    """
    order = [F.col("reviews").desc(), F.col("user_id").asc()]
    best = stored(top_k(reviews_per_user(review), order, k), "most-active")
    names = reviewers.join(best.select("user_id"), "user_id", "left_semi").dropDuplicates(["user_id"])
    return best.join(names.select("user_id", "name"), "user_id", "left").select("user_id", "reviews", "name").orderBy(*order)


def most_active_reviewers(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The k users with the most review rows, with their names."""
    return most_active(tables.review(spark, root), tables.reviewers(spark, root), k)


def named_ratings(review: DataFrame, business: DataFrame, reviewers: DataFrame, place: str = DEFAULT_RATING_PLACE) -> DataFrame:
    """Ratings of businesses in ``place`` with the reviewer's name; repeated user lines never multiply a row."""
    names = known_users(reviewers).select("user_id", "name")
    joined = join_stored(ratings_in(review, business, place), names, "user_id", how="left")
    return joined.select("user_id", "name", "rating")


def ratings_in_place_named(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE) -> DataFrame:
    """Reviews of businesses in a place with the reviewer's name added."""
    return named_ratings(tables.review(spark, root), tables.business(spark, root), tables.reviewers(spark, root), place)
