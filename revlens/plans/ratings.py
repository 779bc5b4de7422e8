"""Rating analytics over the review table.

Every job applies one rating rule (``revlens.functions.valid_rating``):
the stars text, stripped of spaces, tabs and carriage returns, must be a
finite decimal number; its value counts as is. Repeated review rows count
each time. Aggregations are keyed by business or user and are planned with
map-side partial aggregation, so a business holding a large share of all
reviews is reduced before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.functions.categories import distinct_category_tokens
from revlens.functions.ratings import valid_rating
from revlens.operators.joins import join_stored
from revlens.operators.ranking import best_first, global_positions, top_k, top_k_per_group
from revlens.operators.ratings import average_ratings, rated_reviews, rating_totals as totals_of
from revlens.operators.records import latest_records
from revlens.sources import tables

DEFAULT_K = 10
DEFAULT_MIN_REVIEWS = 20
DEFAULT_CATEGORY_K = 3


def valid_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose rating is valid, with the stored text and the parsed value."""
    df = rated_reviews(tables.review(spark, root))
    return df.select("review_id", "user_id", "business_id", F.col("stars").alias("stars_raw"), "rating")


def rating_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum and count of valid ratings per business."""
    return totals_of(tables.review(spark, root))


def ranking_positions(review: DataFrame) -> DataFrame:
    """Every rated business with its mean, number of ratings and a unique rank position."""
    ranked = average_ratings(review)
    numbered = global_positions(ranked, best_first("avg_rating", "business_id"), "position")
    return numbered.select("business_id", "avg_rating", "review_count", "position")


def business_rating_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every rated business with its mean valid rating, number of ratings and rank position."""
    return ranking_positions(tables.review(spark, root))


def top_rated_with_min(review: DataFrame, k: int = DEFAULT_K, m: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """The ``k`` best means among businesses with at least ``m`` valid ratings."""
    ranked = average_ratings(review).filter(F.col("review_count") >= m)
    return top_k(ranked, best_first("avg_rating", "business_id"), k).select("business_id", "avg_rating", "review_count")


def top_rated_min_reviews(spark: SparkSession, root: str, k: int = DEFAULT_K, m: int = DEFAULT_MIN_REVIEWS) -> DataFrame:
    """The k businesses with the highest mean valid rating among those with at least m ratings."""
    return top_rated_with_min(tables.review(spark, root), k, m)


def business_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per business: count, mean, minimum, maximum and population spread of valid ratings."""
    return (
        rated_reviews(tables.review(spark, root))
        .groupBy("business_id")
        .agg(
            F.count("rating").alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.stddev_pop("rating").alias("stddev_rating"),
        )
    )


def business_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per business and rating value, the number of valid ratings with that value."""
    rated = rated_reviews(tables.review(spark, root))
    return rated.groupBy("business_id", "rating").agg(F.count(F.lit(1)).alias("reviews"))


def stars_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored stars text (null included): how often, whether valid, and its value."""
    counts = tables.review(spark, root).groupBy(F.col("stars").alias("stars_text")).agg(F.count(F.lit(1)).alias("row_count"))
    value = valid_rating(F.col("stars_text"))
    return counts.select("stars_text", "row_count", value.isNotNull().alias("valid"), value.alias("value"))


def user_summary(review: DataFrame) -> DataFrame:
    """Per user: review rows, valid ratings given, their mean and distinct businesses reviewed."""
    df = review.filter(F.col("user_id").isNotNull()).withColumn("rating", valid_rating(F.col("stars")))
    counted = F.when(F.col("business_id").isNotNull(), F.col("rating"))
    rated = F.count(counted)
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        rated.alias("rated"),
        # avg() would move a count of its own with every pair of user and business.
        (F.sum(counted) / rated).alias("avg_rating"),
        F.count_distinct("business_id").alias("businesses"),
    )


def user_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: reviews written, valid ratings given, their mean and distinct businesses reviewed."""
    return user_summary(tables.review(spark, root))


def rating_bias(review: DataFrame) -> DataFrame:
    """Per user, the mean of (rating minus that business's mean rating) over the user's ratings.

    Business means are written once, one row per business, and joined as a stored
    table, so adaptive execution can split the reviews of a hot business.
    """
    rated = rated_reviews(review, require_user=True)
    means = rated.groupBy("business_id").agg(F.avg("rating").alias("business_mean"))
    joined = join_stored(rated.select("user_id", "business_id", "rating"), means, "business_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rated"), F.avg(F.col("rating") - F.col("business_mean")).alias("bias")
    )


def user_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each user's ratings sit above or below the means of the businesses they rated."""
    return rating_bias(tables.review(spark, root))


def _current_categories(business: DataFrame) -> DataFrame:
    """(business_id, category) for every distinct category of each current record."""
    current = latest_records(business, fields=("categories",))
    return current.select("business_id", F.explode(distinct_category_tokens(F.col("categories"))).alias("category"))


def category_summary(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per category of current records: businesses, valid ratings of their reviews and the mean.

    Ratings are first reduced to one (sum, count) row per business, so the
    join with categories moves business-sized data, never the review table.
    """
    cats = _current_categories(business)
    per_business = totals_of(review)
    joined = cats.join(per_business, "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
    )


def category_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: businesses carrying it and the count and mean of valid ratings of their reviews."""
    return category_summary(tables.review(spark, root), tables.business(spark, root))


def best_per_category(review: DataFrame, business: DataFrame, k: int = DEFAULT_CATEGORY_K) -> DataFrame:
    """The ``k`` best-rated businesses within each category of current records."""
    cats = _current_categories(business)
    rated = average_ratings(review)
    joined = cats.join(rated, "business_id")
    best = top_k_per_group(joined, ["category"], best_first("avg_rating", "business_id"), k)
    return best.select("category", F.col("rank").cast("int"), "business_id", "avg_rating", "review_count")


def top_rated_per_category(spark: SparkSession, root: str, k: int = DEFAULT_CATEGORY_K) -> DataFrame:
    """The k best-rated businesses within each category."""
    return best_per_category(tables.review(spark, root), tables.business(spark, root), k)
