"""Structured Streaming versions of the rating, place and delivery jobs.

Each job reads a stored table as a stream of files, keeps its state in the
streaming checkpoint, and writes through an exactly-once sink (Spark's file
sink, or ``foreachBatch`` into one partition per micro-batch). The function
runs the stream until all available input is processed and returns the
current result read back from the sink. Calling it again with the same
``output`` and ``checkpoint`` folders resumes where the last run stopped;
without them, fresh folders are taken under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from revlens.functions.categories import category_tokens
from revlens.functions.places import located_in
from revlens.storage import stored, stored_briefly
from revlens.operators.ranking import best_first, top_k
from revlens.operators.ratings import rated_reviews
from revlens.operators.records import RECORD_FIELDS
from revlens.plans.feed import REVIEW_KEY, feed_candidates, feed_summary, latest_candidates, stored_review_keys, table_candidates
from revlens.plans.listing_jobs import DEFAULT_CATEGORY_PLACE, DEFAULT_K, DEFAULT_RATING_PLACE, current_in_place
from revlens.session import fresh_folder
from revlens.sources import tables
from revlens.sources.lines import judge_lines, parse_business, parse_review, parse_user, rejected
from revlens.streaming.sinks import EpochLog, run_until_caught_up, stream_table


def quarantine_stream(spark: SparkSession, root: str, kind: str, output: str, checkpoint: str, max_files_per_trigger: int | None) -> None:
    """Appends the rejected delivered lines of one kind, with their reason, to ``output``."""
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    bad = rejected(feed.filter(F.col("file").startswith(f"{kind}/")))
    run_until_caught_up(bad.writeStream.format("parquet").option("path", output), checkpoint)


def _folders(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (output and checkpoint) else fresh_folder(spark, name)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


TOTALS = StructType(
    [StructField("business_id", StringType()), StructField("rating_sum", DoubleType()), StructField("rating_count", LongType())]
)


def stream_rating_totals(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sum and count of valid ratings per business over reviews arriving as a stream.

    Each micro-batch emits the businesses whose totals changed (update mode);
    the sink keeps them per epoch and the current totals are the latest epoch
    of each business.
    """
    out, ckpt = _folders(spark, "stream-rating-totals", output, checkpoint)
    reviews = stream_table(spark, root, "review", max_files_per_trigger)
    totals = rated_reviews(reviews).groupBy("business_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )
    log = EpochLog(spark, out)
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(log.writer()), ckpt)
    current = log.latest(["business_id"], TOTALS)
    return current.withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count"))


RANKING = StructType([StructField("business_id", StringType()), StructField("avg_rating", DoubleType())])


def stream_top_rated(spark: SparkSession, root: str, k: int = DEFAULT_K, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A top-k ranking by mean valid rating, replaced after each micro-batch.

    The running per-business totals live in the streaming state; after each
    micro-batch the whole ranking is recomputed from them (each partition
    keeps its own best k first) and written as that epoch's ranking.
    """
    out, ckpt = _folders(spark, "stream-top-rated", output, checkpoint)
    reviews = stream_table(spark, root, "review", max_files_per_trigger)
    means = rated_reviews(reviews).groupBy("business_id").agg(F.avg("rating").alias("avg_rating"))
    log = EpochLog(spark, out)
    rank = log.writer(lambda df: top_k(df, best_first("avg_rating", "business_id"), k))
    run_until_caught_up(means.writeStream.outputMode("complete").foreachBatch(rank), ckpt)
    return log.last_epoch(RANKING)


def stream_ratings_in_place(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """User id and rating text of each arriving review of a business currently in a place.

    The matching business ids come from the fixed business table and are stored first; Spark broadcasts
    them if they are few. The file sink appends each qualifying review exactly once.
    """
    out, ckpt = _folders(spark, "stream-ratings-in-place", output, checkpoint)
    wanted = stored(current_in_place(tables.business(spark, root), place), "join-side")
    reviews = stream_table(spark, root, "review", max_files_per_trigger)
    hits = reviews.filter(F.col("business_id").isNotNull() & F.col("stars").isNotNull()).join(wanted, "business_id", "left_semi")
    rows = hits.select("user_id", F.col("stars").alias("rating"))
    run_until_caught_up(rows.writeStream.format("parquet").option("path", out), ckpt)
    return spark.read.schema("user_id string, rating string").parquet(out)


VALIDATION = StructType(
    [StructField(c, t) for c, t in [("file", StringType()), ("line_no", LongType()), ("kind", StringType()), ("status", StringType()), ("reason", StringType())]]
)


def stream_feed_validation(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judges delivered lines as they arrive: accepted records per kind, rejected lines to quarantine.

    Under ``output``: ``status`` holds every line's verdict, ``accepted/KIND``
    the parsed records of each kind and ``quarantine`` the rejected lines
    with their reason, all written per micro-batch.
    """
    out, ckpt = _folders(spark, "stream-feed-validation", output, checkpoint)
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    status_log = EpochLog(spark, f"{out}/status")
    quarantine = EpochLog(spark, f"{out}/quarantine")
    accepted = {
        "business": (EpochLog(spark, f"{out}/accepted/business"), parse_business),
        "review": (EpochLog(spark, f"{out}/accepted/review"), parse_review),
        "user": (EpochLog(spark, f"{out}/accepted/user"), parse_user),
    }

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        judged = judge_lines(batch)
        status_log.write(judged.select("file", "line_no", "kind", "status", "reason"), epoch)
        quarantine.write(judged.filter(F.col("status") == "rejected").select("file", "line_no", "kind", "reason", "line"), epoch)
        for kind, (log, parse) in accepted.items():
            log.write(parse(batch.filter(F.col("file").startswith(f"{kind}/"))), epoch)
        batch.unpersist()

    run_until_caught_up(feed.writeStream.foreachBatch(handle), ckpt)
    return status_log.read(VALIDATION).select(*VALIDATION.fieldNames())


def stream_business_upsert(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the current business table up to date as business lines arrive.

    The stream keeps, per business, the latest accepted delivered record in
    batch, file and line order; the stored table is the starting state and
    loses to any delivered record. Rejected lines go to ``output-quarantine``. The order is a maximum, so delivering a
    batch twice or cutting the stream differently changes nothing.
    """
    out, ckpt = _folders(spark, "stream-business-upsert", output, checkpoint)
    quarantine_stream(spark, root, "business", f"{out}-quarantine", f"{ckpt}-quarantine", max_files_per_trigger)
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    latest = latest_candidates(feed_candidates(feed).drop("batch"))
    log = EpochLog(spark, out)
    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(log.writer()), ckpt)
    stored = table_candidates(tables.business(spark, root))
    delivered = log.latest(["business_id"], stored.schema).select(*stored.columns)
    return latest_candidates(stored.unionByName(delivered)).drop("_order")


def stream_review_append(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends arriving delivered reviews to the review table once each.

    Streaming de-duplication remembers every accepted (review_id, user_id,
    business_id, stars) already seen; each micro-batch then drops the tuples
    the stored table already holds (the batch is written once, so that it is not parsed again) and appends the rest.
    Rejected lines go to ``output-quarantine``.
    """
    out, ckpt = _folders(spark, "stream-review-append", output, checkpoint)
    quarantine_stream(spark, root, "review", f"{out}-quarantine", f"{ckpt}-quarantine", max_files_per_trigger)
    review = tables.review(spark, root)
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    delivered = parse_review(feed.filter(F.col("file").startswith("review/"))).select(*REVIEW_KEY).dropDuplicates(REVIEW_KEY)
    log = EpochLog(spark, out)

    def append_new(batch: DataFrame, epoch: int) -> None:
        with stored_briefly(batch, "stream-batch") as fresh:
            already = stored_review_keys(review).join(fresh, REVIEW_KEY, "left_semi").distinct()
            log.write(fresh.join(already, REVIEW_KEY, "left_anti"), epoch)

    run_until_caught_up(delivered.writeStream.outputMode("append").foreachBatch(append_new), ckpt)
    schema = StructType([StructField(c, StringType()) for c in REVIEW_KEY])
    added = log.read(schema).select("review_id", "user_id", "business_id", F.col("stars_raw").alias("stars"))
    return review.select("review_id", "user_id", "business_id", "stars").unionByName(added)


def stream_categories_in_place(spark: SparkSession, root: str, place: str = DEFAULT_CATEGORY_PLACE, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emits each category of business lines in a place the first time one arrives.

    Streaming de-duplication on the category keeps the set of names already
    emitted in the checkpointed state; the file sink appends new ones only.
    """
    out, ckpt = _folders(spark, "stream-categories-in-place", output, checkpoint)
    business = stream_table(spark, root, "business", max_files_per_trigger)
    names = business.filter(located_in(F.col("full_address"), place)).select(
        F.explode(category_tokens(F.col("categories"))).alias("category")
    )
    run_until_caught_up(names.dropDuplicates(["category"]).writeStream.format("parquet").option("path", out), ckpt)
    return spark.read.schema("category string").parquet(out)


SUMMARY = StructType(
    [StructField("batch", IntegerType())]
    + [StructField(c, LongType()) for c in ("business_lines", "review_lines", "user_lines", "rejected", "reviews")]
    + [StructField("avg_rating", DoubleType())]
)


def stream_feed_summary(spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per delivery batch, line counts by kind, rejected lines and accepted ratings, as lines arrive.

    The per-batch counters live in the streaming state; each micro-batch
    emits the batches it changed and the sink keeps the latest row of each.
    Deliveries arrive in batch order, so a batch's row is final once a later
    batch has been seen; the rows returned after the last micro-batch equal
    the batch summary.
    """
    out, ckpt = _folders(spark, "stream-feed-summary", output, checkpoint)
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    log = EpochLog(spark, out)
    run_until_caught_up(feed_summary(feed).writeStream.outputMode("update").foreachBatch(log.writer()), ckpt)
    return log.latest(["batch"], SUMMARY).select(*SUMMARY.fieldNames())
