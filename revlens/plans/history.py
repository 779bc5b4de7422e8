"""Jobs that look at businesses as they were at the time of a delivery.

Like the merges in ``revlens.plans.feed``, they keep what each batch adds in a state folder, so that stopping after
any batch, restarting or repeating a batch gives the rows of a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from revlens.functions.ratings import valid_rating
from revlens.operators.ranking import best_first, top_k_per_group
from revlens.plans.feed import REVIEW_KEY, BatchState, append_reviews, business_history, review_lines
from revlens.plans.listing_jobs import DEFAULT_K
from revlens.session import fresh_folder
from revlens.sources import tables
from revlens.sources.lines import batch_of
from revlens.storage import stored

DELIVERED_REVIEW = ("file", "line_no", "review_id", "user_id", "business_id", "stars_raw", "batch")


def at_delivery(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Each accepted delivered review with the version of its business that was current at the end of its batch.

    ``history`` holds versions with the batches between which they were current, at most one of which holds any batch;
    versions replaced within their own batch never match. A review of a business without a record by then has nulls.
    """
    reviews = review_lines(feed).withColumn("batch", batch_of(F.col("file"))).select(*DELIVERED_REVIEW)
    versions = history.select("business_id", "version", "full_address", "categories", "from_batch", "to_batch")
    current = (F.col("from_batch") <= F.col("batch")) & (F.col("to_batch").isNull() | (F.col("batch") < F.col("to_batch")))
    versions = stored(versions, "business-versions").withColumnRenamed("business_id", "of_business")
    joined = reviews.join(versions, (F.col("business_id") == F.col("of_business")) & current, "left")
    return joined.select(*DELIVERED_REVIEW, "version", "full_address", "categories")


def reviews_with_address_at_delivery(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every delivered review with the address and categories its business had at the time."""
    return at_delivery(tables.feed_lines(spark, root), business_history(spark, root, state_dir))


# ---------------------------------------------------------------- ratings over time

# What a batch adds: its ratings of each business that it rates, and how that business then stands.
RATING_LOG = StructType(
    [StructField("business_id", StringType()), StructField("batch", IntegerType())]
    + [StructField(c, LongType()) for c in ("new_ratings", "ratings")]
    + [StructField("total", DoubleType())]
)


def _standings(rows: DataFrame, batches: list[int], k: int) -> DataFrame:
    """The ``k`` best-rated businesses after each of ``batches``, from rows that hold until the business's next one."""
    until = F.lead("batch").over(Window.partitionBy("business_id").orderBy("batch"))
    after = F.filter(F.array(*map(F.lit, batches)), lambda b: (b >= F.col("batch")) & (F.col("until").isNull() | (b < F.col("until"))))
    held = rows.withColumn("until", until).select(F.explode(after).alias("batch"), "business_id", (F.col("total") / F.col("ratings")).alias("avg_rating"))
    return top_k_per_group(held, ["batch"], best_first("avg_rating", "business_id"), k)


def keep_ratings(review: DataFrame, feed: DataFrame, state_dir: str, through_batch: int | None = None, k: int = DEFAULT_K) -> DataFrame:
    """The ratings that each batch brought every business, and their count and mean up to then; batch 0 is the stored table.

    The history is kept in ``state_dir/ratings``. A pending batch adds its own ratings to the last row of each
    business that it rates; earlier reviews are not read again. The ``k`` best-rated businesses after each batch are written to
    ``state_dir/best``, delivered reviews and rejected lines to ``state_dir/reviews``. A file that arrives after its batch
    or a later one was completed is refused.
    """
    spark = review.sparkSession
    state, best = BatchState(spark, f"{state_dir}/ratings"), BatchState(spark, f"{state_dir}/best")
    append_reviews(review, feed, f"{state_dir}/reviews", through_batch, in_order=True)
    reviews, empty = BatchState(spark, f"{state_dir}/reviews"), spark.createDataFrame([], RATING_LOG)
    pending = sorted({0, *reviews.completed()} - state.completed().keys())
    if pending:
        shape = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in REVIEW_KEY]).add("batch", IntegerType()))
        arrived = reviews.read(shape).filter(F.col("batch").isin(pending)).select("business_id", F.col("stars_raw").alias("stars"), "batch")
        if 0 in pending:
            arrived = arrived.unionByName(review.select("business_id", "stars", F.lit(0).alias("batch")))
        rated = arrived.withColumn("rating", valid_rating(F.col("stars"))).filter("business_id IS NOT NULL AND rating IS NOT NULL")
        new = stored(rated.groupBy("business_id", "batch").agg(F.count("*").alias("new_ratings"), F.sum("rating").alias("total")), "new-ratings")
        last = state.read(empty).groupBy("business_id").agg(F.max(F.struct("batch", "ratings", "total")).alias("last")).select("business_id", "last.*")
        last = stored(last, "last-ratings")
        before = last.join(new, "business_id", "left_semi").select("business_id", F.lit(-1).alias("batch"), F.col("ratings").alias("new_ratings"), "total")
        # A business has one row for each pending batch at most.
        so_far = Window.partitionBy("business_id").orderBy("batch")
        summed = new.unionByName(before).select(
            "business_id", "batch", "new_ratings", F.sum("new_ratings").over(so_far).alias("ratings"), F.sum("total").over(so_far).alias("total")
        )
        added = stored(summed.filter("batch >= 0"), "rating-history")
        best.write(_standings(last.unionByName(added.select(*last.columns)), pending, k), pending)
        state.write(added, pending)
    return state.read(empty).select("business_id", "batch", "new_ratings", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"))


def rating_history(spark: SparkSession, root: str, state_dir: str | None = None, through_batch: int | None = None) -> DataFrame:
    """The rating count and mean of every business after each delivery that brought it ratings."""
    folder = state_dir or fresh_folder(spark, "rating-history")
    return keep_ratings(tables.review(spark, root), tables.feed_lines(spark, root), folder, through_batch)
