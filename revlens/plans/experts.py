"""Reviewers who know a place, found by following reviews from its businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.operators.keys import short_keys
from revlens.operators.walk import walk_scores
from revlens.plans.listing_jobs import DEFAULT_RATING_PLACE, current_in_place
from revlens.session import share_package
from revlens.sources import tables
from revlens.storage import stored

STAY = 0.85


def experts_of(review: DataFrame, business: DataFrame, place: str = DEFAULT_RATING_PLACE, stay: float = STAY) -> DataFrame:
    """(user_id, reviews, score) for every user with reviews: how often a walk from the place's businesses passes them.

    The walk goes from a business to one of its reviewers and on to one of their businesses, in proportion to the number of different
    reviews between them; with probability ``1 - stay`` at each step it starts again at a business whose
    current address contains ``place``. Users whom it never reaches score 0. Without such a business there are no rows.
    """
    share_package(review.sparkSession)
    review = review.select("user_id", "business_id", "review_id").dropna(subset=["user_id", "business_id"])
    (user, users), (reviewed, businesses) = short_keys(review, "user_id"), short_keys(review, "business_id")
    starts = stored(businesses.join(current_in_place(business, place), "business_id", "left_semi").select(F.col("key").alias("business")), "walk-starts")
    if starts.isEmpty():
        return review.sparkSession.createDataFrame([], "user_id string, reviews long, score double")
    # Dealt out by user once, the reviews are made different and counted where they are.
    keyed = review.select(user.alias("user"), reviewed.alias("business"), "review_id").repartition("user")
    links = keyed.distinct().groupBy("user", "business").agg(F.count("review_id").alias("w"))
    scores = stored(walk_scores(links, starts, stay, review.count()), "walk-scores")
    return scores.join(users.withColumnRenamed("key", "user"), "user").select("user_id", "reviews", "score")


def local_experts(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE, stay: float = STAY) -> DataFrame:
    """Score every reviewer by how closely their reviews tie them to the businesses of a place, directly or through other reviewers."""
    return experts_of(tables.review(spark, root), tables.business(spark, root), place, stay)
