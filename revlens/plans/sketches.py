"""Approximate measures built on Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) keep a bounded buffer per group on each map
task and merge buffers after the shuffle, so neither the number of rows nor a
heavily reviewed business changes the memory per group. Where a per-group
error bound cannot be promised by a sketch, the count is exact instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.operators.ratings import rated_reviews
from revlens.sources import tables

# Relative standard deviation of the overall distinct-user sketch: 0.5% keeps
# the estimate inside a 2% bound at four standard deviations.
OVERALL_RSD = 0.005
# Quantile summaries answer within 1/accuracy of the exact rank.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
HEAVY_SHARE = 0.01


def reviewers_per_business(review: DataFrame) -> DataFrame:
    """Distinct users per business id; a business whose rows all lack a user gets 0.

    A sketch cannot promise a relative error per group at small counts: two
    users whose hashes share a register already cost 10% of a count of ten.
    The count is therefore exact, in two aggregations: distinct (business,
    user) pairs, keyed by both so a heavily reviewed business spreads over
    all partitions, then a count per business combined map-side.
    """
    df = review.filter(F.col("business_id").isNotNull())
    pairs = df.groupBy("business_id", "user_id").agg(F.lit(1).alias("_one"))
    return pairs.groupBy("business_id").agg(F.count("user_id").cast("double").alias("reviewers"))


def approx_reviewers_per_business(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct users who reviewed each business."""
    return reviewers_per_business(tables.review(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct users who wrote reviews."""
    review = tables.review(spark, root)
    return review.agg(F.approx_count_distinct("user_id", OVERALL_RSD).cast("double").alias("users"))


def median_per_business(review: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median valid rating of each business, always one of its ratings."""
    rated = rated_reviews(review)
    return rated.groupBy("business_id").agg(
        F.count("rating").alias("n"), F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")
    )


def approx_median_rating(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of the valid ratings of each business."""
    return median_per_business(tables.review(spark, root))


def rating_quantiles(review: DataFrame, quantiles: Sequence[float] = DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of all valid ratings, one row per requested quantile."""
    qs = list(quantiles)
    values = rated_reviews(review).agg(F.percentile_approx("rating", qs, accuracy).alias("v"))
    pairs = values.select(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")).alias("z"))
    return pairs.select(F.explode("z").alias("p")).select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of all valid ratings."""
    return rating_quantiles(tables.review(spark, root))


def heavy_hitters(review: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Businesses receiving at least ``share`` of all review rows, with their review counts.

    The total is one scalar; counts per business are combined map-side, so a
    business holding a large share of the rows costs one counter per task.
    The counts are exact, which is within any error bound an estimate has.
    """
    df = review.filter(F.col("business_id").isNotNull())
    total = df.count()
    counts = df.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.filter(F.col("reviews") >= F.lit(total * share)).select("business_id", F.col("reviews").cast("double"))


def heavy_hitter_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Businesses that receive at least one percent of all reviews, with their review counts."""
    return heavy_hitters(tables.review(spark, root))
