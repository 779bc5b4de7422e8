"""Reviews with valid ratings and the per-business measures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from revlens.functions.ratings import valid_rating


def rated_reviews(review: DataFrame, require_user: bool = False) -> DataFrame:
    """Review rows with a business and a valid rating, plus ``rating``, its value.

    Repeated rows are kept: every delivered rating counts.
    """
    df = review.withColumn("rating", valid_rating(F.col("stars")))
    cond = F.col("business_id").isNotNull() & F.col("rating").isNotNull()
    if require_user:
        cond = cond & F.col("user_id").isNotNull()
    return df.filter(cond)


def rating_totals(review: DataFrame) -> DataFrame:
    """Sum and count of valid ratings per business (``rating_sum``, ``rating_count``)."""
    return rated_reviews(review).groupBy("business_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )


def average_ratings(review: DataFrame) -> DataFrame:
    """Mean valid rating and number of valid ratings per business."""
    return rated_reviews(review).groupBy("business_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("review_count")
    )
