"""The four classic listing jobs and their text outputs.

* categories in a place: distinct categories of business lines whose address contains the place;
* top rated: the k businesses with the highest mean valid rating;
* top rated details: those k joined to their distinct business records;
* ratings in a place: user and rating text of every review of a business currently there.

Each job has a DataFrame form (tables in, DataFrame out) and a form taking
``(spark, root)`` that reads the tables stored under ``root``. The text forms
write the classic line layouts: ``category<TAB>``,
``business_id<TAB>average``, ``record<TAB>average`` and ``user_id<TAB>rating``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from revlens.functions.categories import category_tokens
from revlens.functions.numbers import float_text
from revlens.functions.places import located_in
from revlens.operators.joins import join_stored
from revlens.operators.ranking import best_first, global_positions, top_k
from revlens.operators.ratings import average_ratings
from revlens.operators.records import latest_records
from revlens.session import fresh_folder, path_exists
from revlens.sources import tables
from revlens.sources.lines import business_rows, kind_of, rejected, review_rows
from revlens.sources.text import ERROR_IF_EXISTS, OVERWRITE, read_ranking, tab_line, write_lines
from revlens.storage import fingerprint, stored

DEFAULT_CATEGORY_PLACE = "Palo Alto"
DEFAULT_RATING_PLACE = "Stanford"
DEFAULT_K = 10
# What to do about unusable lines and unknown businesses.
SKIP, FAIL = "skip", "fail"


# ---------------------------------------------------------------- categories in a place


def categories_in(business: DataFrame, place: str = DEFAULT_CATEGORY_PLACE) -> DataFrame:
    """Distinct category names over all business lines whose address contains ``place``."""
    tokens = business.filter(located_in(F.col("full_address"), place)).select(
        F.explode(category_tokens(F.col("categories"))).alias("category")
    )
    return tokens.distinct()


def _written(spark: SparkSession, lines: DataFrame, output: str | None, mode: str = ERROR_IF_EXISTS, ordered: bool = False) -> DataFrame:
    """``lines`` after writing them as text to ``output``, or to a fresh folder; in one file by position if ``ordered``."""
    lines = stored(lines, "text-lines")
    order = {"order_by": [F.col("position")], "single_file": True} if ordered else {}
    write_lines(lines, output or fresh_folder(spark, "text-output"), mode=mode, **order)
    return lines


def categories_in_place(spark: SparkSession, root: str, place: str = DEFAULT_CATEGORY_PLACE) -> DataFrame:
    """Distinct business categories among business lines whose address contains a place."""
    return categories_in(tables.business(spark, root), place)


def category_lines(categories: DataFrame) -> DataFrame:
    """One ``category<TAB>`` line per category."""
    return categories.select(tab_line(F.col("category")).alias("line"))


def category_text_lines(spark: SparkSession, root: str, place: str = DEFAULT_CATEGORY_PLACE, output: str | None = None, mode: str = ERROR_IF_EXISTS) -> DataFrame:
    """The categories found in a place as text lines, each ending in a tab; written to ``output`` or a fresh folder."""
    return _written(spark, category_lines(categories_in_place(spark, root, place)), output, mode)


# ---------------------------------------------------------------- top rated


def top_rated(review: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` businesses with the highest mean valid rating, best first.

    Ties are settled by business id, so exactly ``min(k, businesses)`` rows
    come back. Businesses with no business record are ranked too.
    """
    ranked = average_ratings(review).select("business_id", "avg_rating")
    return top_k(ranked, best_first("avg_rating", "business_id"), k)


def top_rated_businesses(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    """The k businesses with the highest mean valid star rating."""
    return top_rated(tables.review(spark, root), k)


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``business_id<TAB>average`` lines numbered by rank, average as single-precision text."""
    numbered = ranking.withColumn("position", F.row_number().over(_rank_window()))
    return numbered.select(F.col("position").cast("int"), tab_line(F.col("business_id"), float_text(F.col("avg_rating"))).alias("line"))


def _rank_window() -> Window:
    # The ranking holds at most k rows, so one ordered window over it is cheap.
    return Window.orderBy(*best_first("avg_rating", "business_id"))


def ranking_text_lines(spark: SparkSession, root: str, k: int = DEFAULT_K, output: str | None = None, mode: str = ERROR_IF_EXISTS) -> DataFrame:
    """The top-k ranking as text lines in rank order; written to ``output`` or a fresh folder."""
    return _written(spark, ranking_lines(top_rated_businesses(spark, root, k)), output, mode, ordered=True)


def save_ranking(spark: SparkSession, ranking: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> tuple[DataFrame, DataFrame]:
    """Saves the ranking as text lines in ``path`` and reads it back.

    Each save has its own folder in ``path``, named for the ranking's query and the state of its input. A restarted run,
    in whatever process, finds a completed save (its ``_SUCCESS`` marker) and continues from it; another k
    or changed input never does, and a save that was cut short is left alone and written anew.
    Returns the rows read back and the saved lines that do not parse, which are also written to a new folder beside the save.
    """
    name, attempt = fingerprint(ranking), 0
    while path_exists(spark, folder := f"{path}/{name}-{attempt}") and not path_exists(spark, f"{folder}/_SUCCESS"):
        attempt += 1
    if not path_exists(spark, folder):
        write_lines(ranking_lines(ranking), folder, mode=mode, order_by=[F.col("position")], single_file=True)
    rows, bad = read_ranking(spark, folder)
    if not bad.isEmpty():
        bad.write.parquet(f"{folder}-rejected-{uuid.uuid4().hex}")
    return rows, bad


def saved_ranking_roundtrip(spark: SparkSession, root: str, k: int = DEFAULT_K, stage_dir: str | None = None) -> DataFrame:
    """Saves the top-k ranking as text and reads it back as business id and average."""
    path = stage_dir or fresh_folder(spark, "ranking")
    rows, _bad = save_ranking(spark, top_rated_businesses(spark, root, k), path)
    return rows


# ---------------------------------------------------------------- top rated details


def details_of(ranking: DataFrame, business: DataFrame) -> DataFrame:
    """Joins a ranking to the distinct business records of its businesses.

    A saved ranking is a small file, which Spark broadcasts by itself, so the
    business table is not shuffled. The duplicates among those few rows collapse afterwards. A
    ranked id without a record gives no row; one with differing records gives
    one row each.
    """
    matched = business.join(ranking, "business_id")
    return matched.select("business_id", "full_address", "categories", "extra", "avg_rating").distinct()


def top_rated_details(spark: SparkSession, review: DataFrame, business: DataFrame, k: int = DEFAULT_K, stage_dir: str | None = None) -> DataFrame:
    """The top-k ranking saved as its own dataset, read back and joined to business records."""
    path = stage_dir or fresh_folder(spark, "ranking")
    saved, _bad = save_ranking(spark, top_rated(review, k), path)
    return details_of(saved, business)


def top_rated_business_details(spark: SparkSession, root: str, k: int = DEFAULT_K, stage_dir: str | None = None) -> DataFrame:
    """The top-k rated businesses joined to their business records."""
    return top_rated_details(spark, tables.review(spark, root), tables.business(spark, root), k, stage_dir)


def record_text(business_id: Column, address: Column, categories: Column, extra: Column) -> Column:
    """The ``::`` record, stopping at the first missing field."""
    sep = F.lit("::")
    return (
        F.when(address.isNull(), business_id)
        .when(categories.isNull(), F.concat(business_id, sep, address))
        .when(extra.isNull(), F.concat(business_id, sep, address, sep, categories))
        .otherwise(F.concat(business_id, sep, address, sep, categories, sep, extra))
    )


def record_lines(details: DataFrame) -> DataFrame:
    """``record<TAB>average`` lines for business details."""
    rec = record_text(F.col("business_id"), F.col("full_address"), F.col("categories"), F.col("extra"))
    return details.select(tab_line(rec, float_text(F.col("avg_rating"))).alias("line"))


def record_text_lines(spark: SparkSession, root: str, k: int = DEFAULT_K, output: str | None = None, mode: str = ERROR_IF_EXISTS, stage_dir: str | None = None) -> DataFrame:
    """Top-k business records as ``record<TAB>average`` lines; written to ``output`` or a fresh folder."""
    return _written(spark, record_lines(top_rated_business_details(spark, root, k, stage_dir)), output, mode)


# ---------------------------------------------------------------- ratings in a place


def current_in_place(business: DataFrame, place: str) -> DataFrame:
    """Ids of businesses whose current record's address contains ``place``.

    The latest line is taken first and filtered second: a business that moved
    away stops counting even though an earlier line names the place.
    """
    current = latest_records(business, fields=("full_address",))
    return current.filter(located_in(F.col("full_address"), place)).select("business_id")


def ratings_in(review: DataFrame, business: DataFrame, place: str = DEFAULT_RATING_PLACE) -> DataFrame:
    """User id and stored rating text of every review of a business currently in ``place``.

    The matching ids are stored first. Spark broadcasts them if they are few, so that the review
    table streams past them without being shuffled.
    """
    wanted = review.filter(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    hits = join_stored(wanted, current_in_place(business, place), "business_id", "left_semi")
    return hits.select("user_id", F.col("stars").alias("rating"))


def ratings_in_place(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE) -> DataFrame:
    """User id and rating text of every review of a business currently in a place."""
    return ratings_in(tables.review(spark, root), tables.business(spark, root), place)


def rating_lines(ratings: DataFrame) -> DataFrame:
    """``user_id<TAB>rating`` lines, rating text exactly as stored."""
    return ratings.select(tab_line(F.col("user_id"), F.col("rating")).alias("line"))


def rating_text_lines(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE, output: str | None = None, mode: str = OVERWRITE) -> DataFrame:
    """Reviews of businesses in a place as ``user_id<TAB>rating`` lines; they replace ``output`` or go to a fresh folder."""
    return _written(spark, rating_lines(ratings_in_place(spark, root, place)), output, mode)


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Ratings numbered in user id then rating text order (bytes, missing values first)."""
    order = [F.col("user_id").asc_nulls_first(), F.col("rating").asc_nulls_first()]
    numbered = global_positions(ratings, order, "position")
    return numbered.select("position", "user_id", "rating")


def ratings_in_place_by_user(spark: SparkSession, root: str, place: str = DEFAULT_RATING_PLACE, output: str | None = None) -> DataFrame:
    """Reviews of businesses in a place, numbered in user id order; ``output`` or a fresh folder gets one sorted text file."""
    numbered = stored(ratings_by_user(ratings_in_place(spark, root, place)), "sorted-ratings")
    lines = numbered.select("position", tab_line(F.col("user_id"), F.col("rating")).alias("line"))
    write_lines(lines, output or fresh_folder(spark, "text-output"), mode=OVERWRITE, order_by=[F.col("position")], single_file=True)
    return numbered


# ---------------------------------------------------------------- all four jobs


def run_listing_jobs(
    spark: SparkSession,
    business_input: str,
    review_input: str,
    output_root: str,
    category_place: str = DEFAULT_CATEGORY_PLACE,
    rating_place: str = DEFAULT_RATING_PLACE,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Runs the four jobs on stored tables and writes each one's text lines under ``output_root``.

    Folders are named after the jobs. Existing folders are refused, except
    the ratings folder, which is replaced. The details job starts only after
    its ranking is saved (in ``output_root/_stage``). Returns one row per job
    with the number of lines written.
    """
    business = spark.read.parquet(business_input)
    review = spark.read.parquet(review_input)
    root = output_root.rstrip("/")
    counts = []

    cats = category_lines(categories_in(business, category_place))
    write_lines(cats, f"{root}/categories_in_place")
    counts.append(("categories_in_place", f"{root}/categories_in_place"))

    ranking = ranking_lines(top_rated(review, k))
    write_lines(ranking, f"{root}/top_rated_businesses", order_by=[F.col("position")], single_file=True)
    counts.append(("top_rated_businesses", f"{root}/top_rated_businesses"))

    details = top_rated_details(spark, review, business, k, stage_dir=f"{root}/_stage/ranking")
    write_lines(record_lines(details), f"{root}/top_rated_business_details")
    counts.append(("top_rated_business_details", f"{root}/top_rated_business_details"))

    write_lines(rating_lines(ratings_in(review, business, rating_place)), f"{root}/ratings_in_place", mode=OVERWRITE)
    counts.append(("ratings_in_place", f"{root}/ratings_in_place"))

    written = [spark.read.text(path, lineSep="\n").select(F.lit(job).alias("job")) for job, path in counts]
    union = written[0]
    for df in written[1:]:
        union = union.unionByName(df)
    totals = union.groupBy("job").agg(F.count(F.lit(1)).alias("lines"))
    jobs = spark.createDataFrame([(job,) for job, _ in counts], "job string")
    return jobs.join(totals, "job", "left").select("job", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def listing_job_counts(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    category_place: str = DEFAULT_CATEGORY_PLACE,
    rating_place: str = DEFAULT_RATING_PLACE,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Runs the four jobs on the tables under ``root``; outputs go to a fresh folder unless one is given."""
    out = output_root or fresh_folder(spark, "jobs")
    return run_listing_jobs(
        spark, tables.table_path(root, "business"), tables.table_path(root, "review"), out, category_place, rating_place, k
    )


def run_text_jobs(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    category_place: str = DEFAULT_CATEGORY_PLACE,
    rating_place: str = DEFAULT_RATING_PLACE,
    k: int = DEFAULT_K,
    on_error: str = SKIP,
    on_missing: str = SKIP,
) -> DataFrame:
    """Runs the four jobs on delivered ``::`` lines (``file``, ``line_no``, ``line``) and returns every line they write.

    Each job has its own folder under ``output_root``. A line is only skipped by jobs that need a field
    it lacks; all lines with too few fields, no id or no valid rating are listed in ``output_root/skipped_lines``.
    ``on_error="fail"`` refuses such lines, ``on_missing="fail"`` reviews of a business without a line.
    """
    root = output_root.rstrip("/")
    of_kind = lambda kind: lines.filter(kind_of(F.col("file")) == kind)
    business, review = business_rows(of_kind("business")), review_rows(of_kind("review"))
    unusable = rejected(lines.filter(kind_of(F.col("file")).isin("business", "review")))
    if on_error == FAIL and not unusable.isEmpty():
        raise ValueError("some delivered lines lack a needed field or a valid rating")
    if on_missing == FAIL:
        named = review.filter(F.col("business_id").isNotNull())
        if not join_stored(named, business.select("business_id").distinct(), "business_id", "left_anti").isEmpty():
            raise ValueError("some reviews name a business that has no line")
    unusable.write.parquet(f"{root}/skipped_lines")

    write_lines(category_lines(categories_in(business, category_place)), f"{root}/categories_in_place")
    write_lines(ranking_lines(top_rated(review, k)), f"{root}/top_rated_businesses", order_by=[F.col("position")], single_file=True)
    saved, _bad = read_ranking(spark, f"{root}/top_rated_businesses")
    details = business.join(saved, "business_id").select(tab_line(F.col("record"), float_text(F.col("avg_rating"))).alias("line"))
    write_lines(details.distinct(), f"{root}/top_rated_business_details")
    write_lines(rating_lines(ratings_in(review, business, rating_place)), f"{root}/ratings_in_place", mode=OVERWRITE)

    jobs = ("categories_in_place", "top_rated_businesses", "top_rated_business_details", "ratings_in_place")
    written = [spark.read.text(f"{root}/{job}", lineSep="\n").select(F.lit(job).alias("job"), F.col("value").alias("line")) for job in jobs]
    return written[0].unionByName(written[1]).unionByName(written[2]).unionByName(written[3])


def listing_job_lines(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The four jobs on delivered text lines; outputs go to a fresh folder unless one is given."""
    return run_text_jobs(spark, tables.feed_lines(spark, root), output_root or fresh_folder(spark, "text-jobs"))
