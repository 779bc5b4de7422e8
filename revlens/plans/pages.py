"""The table that a listings site serves: one row per business with its record and ratings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.functions.categories import distinct_category_tokens
from revlens.functions.ratings import valid_rating
from revlens.operators.joins import join_stored
from revlens.plans.feed import append_reviews, merge_business
from revlens.session import child_names, fresh_folder, path_exists
from revlens.sources import tables


def pages_of(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each business record with its different categories, and its reviews, reviewers, valid ratings and their mean."""
    rated = reviews.withColumn("rating", valid_rating(F.col("stars")))
    # Adding up by user first spreads the reviews of a hot business over tasks.
    by_user = rated.groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    totals = by_user.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.count("user_id").alias("reviewers"), F.sum("rated").alias("ratings"), F.sum("total").alias("total"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return join_stored(records, totals, "business_id", "left").select(
        "business_id", "full_address", F.coalesce(distinct_category_tokens(F.col("categories")), F.array().cast("array<string>")).alias("categories"),
        count("reviews"), count("reviewers"), count("ratings"), F.when(F.col("ratings") > 0, F.col("total") / F.col("ratings")).alias("avg_rating"),
    )


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions of the page table, oldest first."""
    return [name for name in sorted(child_names(spark, folder)) if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def published_pages(spark: SparkSession, output: str) -> DataFrame:
    """The page table as last published in ``output``; what is being written does not show until it is complete."""
    return spark.read.parquet(f"{output}/{_complete(spark, output)[-1]}")


def publish_pages(spark: SparkSession, root: str, state_dir: str, output: str, through_batch: int | None = None) -> DataFrame:
    """Takes in all pending deliveries and publishes the pages as a new version in ``output``.

    Merged records, appended reviews and rejected lines are kept in ``state_dir``, so a restart goes on after the last
    completed batch. Readers that opened an earlier version keep it.
    """
    feed = tables.feed_lines(spark, root)
    records = merge_business(tables.business(spark, root), feed, f"{state_dir}/business", through_batch)
    reviews = append_reviews(tables.review(spark, root), feed, f"{state_dir}/review", through_batch)
    number = 1 + max((int(name.split("-")[1]) for name in _complete(spark, output)), default=0)
    pages_of(records, reviews).write.parquet(f"{output}/version-{number:09d}-{uuid.uuid4().hex}")
    return published_pages(spark, output)


def business_pages(spark: SparkSession, root: str, state_dir: str | None = None, output: str | None = None, through_batch: int | None = None) -> DataFrame:
    """Build the table a listings site serves: every business with its current record and its ratings, all deliveries included."""
    folder = fresh_folder(spark, "pages")
    return publish_pages(spark, root, state_dir or f"{folder}/state", output or f"{folder}/published", through_batch)
