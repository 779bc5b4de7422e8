"""Delivered text lines: parsing, quarantine and merging into the stored tables.

Deliveries arrive as files ``KIND/batch-NNN/NAME.csv``; batches are applied in
NNN order. The merges are restartable: each batch's contribution is written
to its own partition of a state folder and the files it came from are recorded
after it, so stopping at any batch boundary, restarting, or rerunning a
completed batch gives the same rows as a single pass. So does a file that
arrives after the others of its batch were merged. The latest-record
merge is a maximum over an ordering key and the review append is a set
difference, so neither depends on how the batches are grouped into runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from revlens.functions.places import located_in
from revlens.functions.ratings import valid_rating
from revlens.storage import stored
from revlens.operators.joins import join_stored
from revlens.operators.ranking import global_positions
from revlens.operators.records import RECORD_FIELDS
from revlens.plans.listing_jobs import DEFAULT_K, DEFAULT_RATING_PLACE
from revlens.session import fresh_folder, path_exists
from revlens.sources import tables
from revlens.sources.lines import batch_of, judge_lines, parse_business, parse_review, parse_user, rejected

SOURCE_TABLE = "table"
SOURCE_FEED = "feed"
REVIEW_KEY = ["review_id", "user_id", "business_id", "stars_raw"]
# A file that a completed piece of a batch came from; null for what came from no file.
COMPLETED = "batch int, piece int, file string"


def _of_kind(feed: DataFrame, kind: str) -> DataFrame:
    return feed.filter(F.col("file").startswith(f"{kind}/"))


def business_lines(feed: DataFrame) -> DataFrame:
    """Accepted business lines of the deliveries as typed records."""
    return parse_business(_of_kind(feed, "business"))


def review_lines(feed: DataFrame) -> DataFrame:
    """Accepted review lines of the deliveries with their parsed rating."""
    return parse_review(_of_kind(feed, "review"))


def user_lines(feed: DataFrame) -> DataFrame:
    """Accepted user lines of the deliveries."""
    return parse_user(_of_kind(feed, "user"))


def _set_aside(lines: DataFrame, quarantine: str | None) -> DataFrame:
    """The rejected ones of ``lines`` with their reason, written to a new folder and read back."""
    spark, bad = lines.sparkSession, rejected(lines)
    path = quarantine or fresh_folder(spark, "rejected-lines")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def parse_business_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read delivered business text lines into typed business records; rejected ones are set aside in ``quarantine`` or a fresh folder."""
    feed = tables.feed_lines(spark, root)
    _set_aside(_of_kind(feed, "business"), quarantine)
    return business_lines(feed)


def parse_review_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read delivered review text lines into typed reviews with a parsed rating; rejected ones are set aside in ``quarantine`` or a fresh folder."""
    feed = tables.feed_lines(spark, root)
    _set_aside(_of_kind(feed, "review"), quarantine)
    return review_lines(feed)


def parse_user_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read delivered user text lines into user records; rejected ones are set aside in ``quarantine`` or a fresh folder."""
    feed = tables.feed_lines(spark, root)
    _set_aside(_of_kind(feed, "user"), quarantine)
    return user_lines(feed)


def rejected_feed_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every delivered line the parsers reject, with kind and reason, as written to ``quarantine`` or a fresh folder."""
    return _set_aside(tables.feed_lines(spark, root), quarantine)


def validation(feed: DataFrame) -> DataFrame:
    """Every delivered line with its kind, status and reason (null when accepted)."""
    return judge_lines(feed).select("file", "line_no", "kind", "status", "reason")


def feed_summary(feed: DataFrame) -> DataFrame:
    """Per delivery batch: lines of each kind, rejected lines, accepted reviews and their mean rating."""
    judged = judge_lines(feed).withColumn("batch", batch_of(F.col("file")))
    review_value = F.when((F.col("kind") == "review") & (F.col("status") == "accepted"), valid_rating(F.get(F.col("_f"), 3)))
    return judged.groupBy("batch").agg(
        F.count(F.when(F.col("kind") == "business", 1)).alias("business_lines"),
        F.count(F.when(F.col("kind") == "review", 1)).alias("review_lines"),
        F.count(F.when(F.col("kind") == "user", 1)).alias("user_lines"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(review_value).alias("reviews"),
        F.avg(review_value).alias("avg_rating"),
    )


def batch_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: lines of each kind, rejected lines, and count and mean of accepted ratings."""
    return feed_summary(tables.feed_lines(spark, root))


# ---------------------------------------------------------------- business upsert


def _order_key(src: int, batch, file, line_no) -> F.Column:
    return F.struct(F.lit(src).alias("src"), batch.alias("batch"), file.alias("file"), line_no.alias("line_no"))


def table_candidates(business: DataFrame) -> DataFrame:
    """Stored business rows as merge candidates ordered before every delivery."""
    return business.filter(F.col("business_id") != "").select(
        "business_id", *RECORD_FIELDS, F.lit(SOURCE_TABLE).alias("source"),
        _order_key(0, F.lit(0), F.lit(""), F.col("line_no")).alias("_order"),
    )


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Accepted delivered business lines as merge candidates, ordered by batch, file and line."""
    parsed = business_lines(feed).withColumn("batch", batch_of(F.col("file")))
    return parsed.select(
        "batch", "business_id", *RECORD_FIELDS, F.lit(SOURCE_FEED).alias("source"),
        _order_key(1, F.col("batch"), F.col("file"), F.col("line_no")).alias("_order"),
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """The last candidate of each business id in merge order."""
    rec = F.struct(*RECORD_FIELDS, "source")
    best = candidates.groupBy("business_id").agg(F.max_by(rec, F.col("_order")).alias("_r"), F.max("_order").alias("_order"))
    return best.select("business_id", *[F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS], F.col("_r.source").alias("source"), "_order")


class BatchState:
    """Per-batch outputs and the delivery files that they came from, kept under one folder.

    What a batch adds is its piece 0; files that arrive after it was completed add a further piece. Only pieces whose
    files are recorded count, so what a stopped run left behind is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.folder}/data"

    @property
    def done_path(self) -> str:
        return f"{self.folder}/completed"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    def completed(self) -> dict[int, int]:
        """The complete pieces of each batch; at most one small row per batch."""
        if not path_exists(self.spark, self.done_path):
            return {}
        pieces = self.spark.read.schema(COMPLETED).parquet(self.done_path).groupBy("batch").agg(F.max("piece").alias("last"))
        return {r.batch: r.last + 1 for r in pieces.collect()}

    def unseen(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` (a ``file`` column) that no completed piece came from."""
        if not path_exists(self.spark, self.done_path):
            return files
        return files.join(self.spark.read.schema(COMPLETED).parquet(self.done_path).select("file"), "file", "left_anti")

    def write(self, df: DataFrame, batches: list[int], rejected_lines: DataFrame | None = None, files: DataFrame | None = None) -> None:
        """Writes a piece of each of ``batches`` (a ``batch`` column) and its rejected lines, then records it with its ``files``.

        Partitions are overwritten one piece at a time, so rewriting a piece
        after a stop replaces exactly what a finished run wrote.
        """
        if not batches:
            return
        complete = self.completed()
        numbers = [F.lit(number) for batch in batches if batch in complete for number in (batch, complete[batch])]
        piece = F.coalesce(F.create_map(*numbers)[F.col("batch")], F.lit(0)) if numbers else F.lit(0)
        for frame, path in ((df, self.data_path), (rejected_lines, self.quarantine_path)):
            if frame is None:
                continue
            (
                frame.filter(F.col("batch").isin(batches))
                .withColumn("piece", piece)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch", "piece")
                .parquet(path)
            )
        done = self.spark.createDataFrame([(b,) for b in batches], "batch int")
        done = done.withColumn("file", F.lit(None).cast("string")) if files is None else done.join(files, "batch", "left")
        done.select("batch", piece.alias("piece"), "file").write.mode("append").parquet(self.done_path)

    def read(self, schema_like: DataFrame) -> DataFrame:
        """All rows written so far, or an empty frame shaped like ``schema_like``."""
        done = self.completed()
        if not done or not path_exists(self.spark, self.data_path):
            return schema_like.limit(0)
        # Declared, since a folder whose batches all came out empty has no file to read a schema from.
        kept = StructType([f for f in schema_like.schema if f.name != "batch"]).add("batch", IntegerType()).add("piece", IntegerType())
        pieces = [f"{batch}/{piece}" for batch, count in sorted(done.items()) for piece in range(count)]
        return self.spark.read.schema(kept).parquet(self.data_path).filter(F.concat_ws("/", "batch", "piece").isin(pieces)).select(*schema_like.columns)


def quarantined(feed: DataFrame, kind: str) -> DataFrame:
    """Rejected delivered lines of one kind, with reason and batch."""
    return rejected(_of_kind(feed, kind)).withColumn("batch", batch_of(F.col("file")))


class Arrivals(NamedTuple):
    """What a run has to take in: delivery batches, their new files (``batch``, ``file``) and the lines of these files."""

    batches: list[int]
    files: DataFrame
    lines: DataFrame


def arrivals(feed: DataFrame, kind: str, state: BatchState, through_batch: int | None = None, in_order: bool = False) -> Arrivals:
    """The delivered files of a kind that ``state`` has not taken in, up to a batch.

    A file may come after others of its batch, or of later batches, were completed. Jobs that build on the state
    after each batch set ``in_order``, which refuses such a file.
    """
    files = _of_kind(feed, kind).select(batch_of(F.col("file")).alias("batch"), "file").distinct()
    files = stored(state.unseen(files).select("batch", "file"), "new-files")
    # One row per delivery batch: a bounded list, not data.
    found = [r.batch for r in files.select("batch").distinct().collect()]
    if None in found:
        raise ValueError(f"a delivered {kind} file has no batch number in its path")
    batches = sorted(b for b in found if through_batch is None or b <= through_batch)
    done = state.completed()
    if in_order and batches and done and batches[0] <= max(done):
        raise ValueError(f"files of {kind} delivery batch {batches[0]} came after batch {max(done)} was completed")
    lines = _of_kind(feed, kind).filter(batch_of(F.col("file")).isin(batches)) if batches else feed.limit(0)
    if done.keys() & set(batches):
        lines = lines.join(files.select("file"), "file", "left_semi")
    return Arrivals(batches, files, lines)


def merge_business(business: DataFrame, feed: DataFrame, state_dir: str, through_batch: int | None = None) -> DataFrame:
    """Upserts delivered business records into the stored table, latest record winning.

    Each pending batch contributes the last record per business within it,
    and its rejected lines go to ``state_dir/quarantine``; the merged table
    is the maximum, in merge order, over the stored rows and every completed
    batch.
    """
    spark = business.sparkSession
    state = BatchState(spark, state_dir)
    pending, files, arrived = arrivals(feed, "business", state, through_batch)
    per_batch = latest_candidates(feed_candidates(arrived)).withColumn("batch", F.col("_order.batch"))
    state.write(per_batch, pending, quarantined(arrived, "business"), files)
    delivered = state.read(per_batch.drop("batch"))
    merged = latest_candidates(table_candidates(business).unionByName(delivered.select(table_candidates(business).columns)))
    return merged.drop("_order")


def merge_business_feed(spark: SparkSession, root: str, state_dir: str | None = None, through_batch: int | None = None) -> DataFrame:
    """Upsert delivered business records into the business table so that each business keeps its latest record."""
    folder = state_dir or fresh_folder(spark, "business-merge")
    return merge_business(tables.business(spark, root), tables.feed_lines(spark, root), folder, through_batch)


# ---------------------------------------------------------------- business history


# What a batch adds to the stored history: the versions it starts, and only an end (``to_batch``) for those it replaces.
HISTORY_LOG = StructType(
    [StructField("business_id", StringType()), StructField("version", LongType()), *(StructField(c, StringType()) for c in RECORD_FIELDS)]
    + [StructField(c, IntegerType()) for c in ("from_batch", "to_batch", "batch")]
)


def versions_of(records: DataFrame) -> DataFrame:
    """The versions of each business from its records, ordered by batch, file and line number.

    A record that equals the one before it starts no version. A record with a ``known`` number stands for a version
    that is kept already, from which the others are numbered. Rows are compared by their position in
    one distributed order, so a business with very many records is spread over tasks like any others.
    """
    placed = global_positions(records, [F.col(c) for c in ("business_id", "batch", "file", "line_no")], "place")
    content = F.struct("business_id", *RECORD_FIELDS)
    before = placed.select((F.col("place") + 1).alias("place"), content.alias("before"))
    starts = placed.join(before, "place", "left").filter(~F.col("before").eqNullSafe(content)).drop("before")
    versions = global_positions(starts, [F.col("place")], "number")
    following = versions.select((F.col("number") - 1).alias("number"), F.col("business_id").alias("next_id"), F.col("batch").alias("next_batch"))
    first = versions.groupBy("business_id").agg((F.coalesce(F.max("known"), F.lit(1)) - F.min("number")).alias("shift"))
    return versions.join(following, "number", "left").join(stored(first, "first-versions"), "business_id").select(
        "business_id", (F.col("number") + F.col("shift")).alias("version"), *RECORD_FIELDS, "known",
        F.col("batch").alias("from_batch"), F.when(F.col("next_id") == F.col("business_id"), F.col("next_batch")).alias("to_batch"),
    )


def _kept_versions(log: DataFrame) -> DataFrame:
    """The versions in a history log, each with its end if it has one."""
    start = F.max(F.struct("from_batch", *RECORD_FIELDS)).alias("start")  # an end has no from_batch and sorts first
    versions = log.groupBy("business_id", "version").agg(start, F.max("to_batch").alias("to_batch"))
    return versions.select("business_id", "version", *(f"start.{c}" for c in RECORD_FIELDS), "start.from_batch", "to_batch")


def keep_history(business: DataFrame, feed: DataFrame, state_dir: str, through_batch: int | None = None) -> DataFrame:
    """Every version of each business over the stored rows (batch 0) and all completed deliveries.

    The history is kept in ``state_dir``. Each pending batch adds the versions that it starts and closes those that they
    replace; only businesses that it names are looked at. Rejected lines go to ``state_dir/quarantine``. The stored
    rows are read by the first run only. A file that arrives after its batch or a later one was completed is refused.
    """
    spark = business.sparkSession
    state, empty = BatchState(spark, state_dir), spark.createDataFrame([], HISTORY_LOG)
    pending, files, arrived = arrivals(feed, "business", state, through_batch, in_order=True)
    columns = ("business_id", *RECORD_FIELDS, "batch", "file", "line_no", "known")
    records = business_lines(arrived).withColumn("batch", batch_of(F.col("file"))).withColumn("known", F.lit(None).cast("long")).select(*columns)
    if 0 not in state.completed():
        pending = [0, *pending]
        oldest = business.filter(F.col("business_id") != "").withColumns({"batch": F.lit(0), "file": F.lit(""), "known": F.lit(None).cast("long")})
        records = records.unionByName(oldest.select(*columns))
    elif pending:
        named = stored(records.select("business_id").distinct(), "join-side")
        current = _kept_versions(state.read(empty).join(named, "business_id", "left_semi")).filter("to_batch IS NULL")
        current = current.withColumns({"batch": F.lit(-1), "file": F.lit(""), "line_no": F.lit(0).cast("long"), "known": F.col("version")})
        records = records.unionByName(current.select(*columns))
    if pending:
        found = stored(versions_of(records), "new-versions")
        opened = found.filter("known IS NULL").select("business_id", "version", *RECORD_FIELDS, "from_batch", F.col("from_batch").alias("batch"))
        closed = found.filter("to_batch IS NOT NULL").select("business_id", "version", "to_batch", F.col("to_batch").alias("batch"))
        state.write(opened.unionByName(closed, allowMissingColumns=True), pending, quarantined(arrived, "business"), files)
    return _kept_versions(state.read(empty))


def business_history(spark: SparkSession, root: str, state_dir: str | None = None, through_batch: int | None = None) -> DataFrame:
    """Every version of each business record, with the batches between which it was current."""
    folder = state_dir or fresh_folder(spark, "business-history")
    return keep_history(tables.business(spark, root), tables.feed_lines(spark, root), folder, through_batch)


# ---------------------------------------------------------------- user merge


def merge_users(reviewers: DataFrame, feed: DataFrame, state_dir: str, through_batch: int | None = None) -> DataFrame:
    """Upserts delivered user lines into the stored user table, the last line winning as a whole.

    Lines follow one another by batch, then file, then line number, and all of them follow the stored rows.
    Each pending batch contributes its last line per user, and its rejected lines go to
    ``state_dir/quarantine``. ``source`` tells where the winning record came from.
    """
    spark = reviewers.sparkSession
    state = BatchState(spark, state_dir)
    pending, files, arrived = arrivals(feed, "user", state, through_batch)
    order, record = F.struct("batch", "file", "line_no"), ("user_id", "name", "url", "file", "line_no", "batch")
    last = lambda rows, *keys: rows.groupBy(*keys).agg(F.max_by(F.struct(*record), order).alias("last")).select("last.*")
    per_batch = last(user_lines(arrived).withColumn("batch", batch_of(F.col("file")).cast("int")), "user_id", F.col("batch").alias("of"))
    state.write(per_batch, pending, quarantined(arrived, "user"), files)
    stored_rows = reviewers.select("user_id", "name", "url", F.lit("").alias("file"), F.lit(0).cast("long").alias("line_no"), F.lit(0).alias("batch"))
    merged = last(stored_rows.unionByName(state.read(per_batch)), "user_id")
    return merged.select("user_id", "name", "url", F.when(F.col("batch") == 0, SOURCE_TABLE).otherwise(SOURCE_FEED).alias("source"))


def merge_user_feed(spark: SparkSession, root: str, state_dir: str | None = None, through_batch: int | None = None) -> DataFrame:
    """Upsert delivered user lines into the user table so that each user keeps their latest name and profile link."""
    folder = state_dir or fresh_folder(spark, "user-merge")
    return merge_users(tables.reviewers(spark, root), tables.feed_lines(spark, root), folder, through_batch)


# ---------------------------------------------------------------- review append


def stored_review_keys(review: DataFrame) -> DataFrame:
    return review.select("review_id", "user_id", "business_id", F.col("stars").alias("stars_raw"))


def new_reviews(review: DataFrame, feed: DataFrame) -> DataFrame:
    """Each distinct accepted delivered review not stored yet, tagged with the batch that first brought it.

    The delivered tuples are written once; the stored table is cut down to the tuples that it shares with
    them, and the set difference is taken on that small match.
    """
    delivered = review_lines(feed).withColumn("batch", batch_of(F.col("file")))
    first = delivered.groupBy(*REVIEW_KEY).agg(F.min("batch").alias("batch"))
    keys = stored(first.select(*REVIEW_KEY), "join-side")
    already = stored_review_keys(review).join(keys, REVIEW_KEY, "left_semi").distinct()
    return first.join(already, REVIEW_KEY, "left_anti")


def append_reviews(review: DataFrame, feed: DataFrame, state_dir: str, through_batch: int | None = None, in_order: bool = False) -> DataFrame:
    """The stored review rows plus each new delivered review once, batch by batch; ``in_order`` refuses late files."""
    spark = review.sparkSession
    state = BatchState(spark, state_dir)
    pending, files, arrived = arrivals(feed, "review", state, through_batch, in_order)
    columns = ("review_id", "user_id", "business_id", "stars")
    as_stored = lambda rows: rows.select("review_id", "user_id", "business_id", F.col("stars_raw").alias("stars"))
    shape = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in REVIEW_KEY]).add("batch", IntegerType()))
    if pending:
        # A line may come again long after its batch, so rows appended earlier count as stored.
        known = review.select(*columns).unionByName(as_stored(state.read(shape)))
        state.write(new_reviews(known, arrived), pending, quarantined(arrived, "review"), files)
    return review.select(*columns).unionByName(as_stored(state.read(shape)))


def append_review_feed(spark: SparkSession, root: str, state_dir: str | None = None, through_batch: int | None = None) -> DataFrame:
    """Append delivered reviews to the review table once each, so re-deliveries and reruns add nothing."""
    folder = state_dir or fresh_folder(spark, "review-append")
    return append_reviews(tables.review(spark, root), tables.feed_lines(spark, root), folder, through_batch)


def clean_reviews(review: DataFrame, feed: DataFrame) -> DataFrame:
    """Every review once: its last delivered content, or else the greatest stored one, and how many contents it has."""
    fields = ("user_id", "business_id", "stars")
    delivered = review_lines(feed).select(
        "review_id", "user_id", "business_id", F.col("stars_raw").alias("stars"), F.struct(batch_of(F.col("file")).alias("batch"), "file", "line_no").alias("last")
    )
    rows = review.filter(F.col("review_id") != "").select("review_id", *fields).unionByName(delivered, allowMissingColumns=True)
    contents = rows.groupBy("review_id", *fields).agg(F.max("last").alias("last"))
    # Contents that were only stored have no last delivery, which sorts before any.
    chosen = contents.groupBy("review_id").agg(F.max(F.struct("last", *fields)).alias("chosen"), F.count("*").alias("versions"))
    return chosen.select("review_id", *(F.col(f"chosen.{c}").alias(c) for c in fields), "versions")


def current_reviews(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """A clean review table with re-deliveries collapsed and corrections applied; written to ``output`` or a fresh folder."""
    path = output or fresh_folder(spark, "current-reviews")
    clean_reviews(tables.review(spark, root), tables.feed_lines(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs over merged data


def top_rated_after_feed(spark: SparkSession, root: str, k: int = DEFAULT_K, state_dir: str | None = None) -> DataFrame:
    """The top-k ranking recomputed over stored plus newly delivered reviews."""
    from revlens.plans.listing_jobs import top_rated

    return top_rated(append_review_feed(spark, root, state_dir), k)


def ratings_in_place_after_feed(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE, state_dir: str | None = None) -> DataFrame:
    """Ratings of businesses in a place after the deliveries are merged into both tables."""
    folder = state_dir or fresh_folder(spark, "after-feed")
    merged = merge_business_feed(spark, root, f"{folder}/business")
    reviews = append_review_feed(spark, root, f"{folder}/review")
    wanted = merged.filter(located_in(F.col("full_address"), place)).select("business_id")
    hits = reviews.filter(F.col("stars").isNotNull()).join(stored(wanted, "join-side"), "business_id", "left_semi")
    return hits.select("user_id", F.col("stars").alias("rating"))


def known_business_ids(business: DataFrame) -> DataFrame:
    return business.select("business_id").distinct()


def new_businesses(business: DataFrame, feed: DataFrame) -> DataFrame:
    """Delivered business ids unknown to the stored table, with their first batch and line count."""
    parsed = business_lines(feed).withColumn("batch", batch_of(F.col("file")))
    unknown = join_stored(parsed, known_business_ids(business), "business_id", "left_anti")
    return unknown.groupBy("business_id").agg(F.min("batch").alias("first_batch"), F.count(F.lit(1)).alias("lines"))


def feed_new_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Businesses that first appear in the deliveries, with the batch of their first accepted line."""
    return new_businesses(tables.business(spark, root), tables.feed_lines(spark, root))


def late_references(business: DataFrame, feed: DataFrame) -> DataFrame:
    """Delivered reviews of businesses unknown to the table whose record arrives later or never."""
    reviews = review_lines(feed).withColumn("review_batch", batch_of(F.col("file")))
    unknown = join_stored(reviews, known_business_ids(business), "business_id", "left_anti")
    arrivals = business_lines(feed).groupBy("business_id").agg(F.min(batch_of(F.col("file"))).alias("business_batch"))
    joined = join_stored(unknown, arrivals, "business_id", "left")
    late = joined.filter(F.col("business_batch").isNull() | (F.col("business_batch") > F.col("review_batch")))
    return late.select("file", "line_no", "review_id", "business_id", "review_batch", "business_batch")


def late_business_references(spark: SparkSession, root: str) -> DataFrame:
    """Delivered reviews naming a business whose record arrives only in a later batch, or never."""
    return late_references(tables.business(spark, root), tables.feed_lines(spark, root))
