"""Business records, their categories and places.

The current record of a business is its line with the greatest ``line_no``
(``revlens.operators.records.latest_records``). Place tests are literal,
case-sensitive substring tests on the whole address.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revlens.functions.categories import category_tokens, distinct_category_tokens
from revlens.functions.places import located_in
from revlens.functions.ratings import valid_rating
from revlens.operators.joins import join_stored
from revlens.operators.ranking import best_first, global_positions, top_k
from revlens.operators.records import distinct_records, latest_records
from revlens.sources import tables
from revlens.storage import stored

DEFAULT_PLACE = "Palo Alto"
DEFAULT_MOVE_PLACE = "Stanford"
DEFAULT_PLACES = ("Palo Alto", "Stanford", "Menlo Park", "Las Vegas")
DEFAULT_K = 10
# Place names that are looked for at once, which every task holds.
NAME_BLOCK = 100_000


def latest_business_records(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every business: its last delivered business line."""
    return latest_records(tables.business(spark, root))


def distinct_business_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct business records with how many lines carry each."""
    return distinct_records(tables.business(spark, root), with_counts=True)


def category_token_rows(business: DataFrame) -> DataFrame:
    """One row per business line and decoded category name, with its 1-based position."""
    return business.select(
        "line_no", "business_id", F.posexplode(category_tokens(F.col("categories"))).alias("pos", "category")
    ).select("line_no", "business_id", (F.col("pos") + 1).cast("int").alias("position"), "category")


def business_category_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per business line and category name decoded from its List(...) text."""
    return category_token_rows(tables.business(spark, root))


def all_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct category name across all business lines, with how many businesses carry it."""
    business = tables.business(spark, root)
    pairs = business.select(
        F.when(F.col("business_id") != "", F.col("business_id")).alias("business_id"),
        F.explode(category_tokens(F.col("categories"))).alias("category"),
    )
    return pairs.groupBy("category").agg(F.count_distinct("business_id").alias("businesses"))


def first_seen(business: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Categories of lines in ``place``, numbered in the order first met.

    Lines are walked by address (bytes), then line number, and tokens in list
    order. Each category keeps its earliest (address, line, position) key,
    and the distinct categories are then numbered by that key.
    """
    rows = business.filter(located_in(F.col("full_address"), place)).select(
        "full_address", "line_no", F.posexplode(category_tokens(F.col("categories"))).alias("pos", "category")
    )
    first = rows.groupBy("category").agg(F.min(F.struct("full_address", "line_no", "pos")).alias("_first"))
    numbered = global_positions(first, [F.col("_first").asc()], "first_seen")
    return numbered.select("category", "first_seen")


def categories_first_seen(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Categories of businesses in a place, numbered in the order first met walking addresses in byte order."""
    return first_seen(tables.business(spark, root), place)


def in_place(business: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Current records whose address contains ``place``."""
    current = latest_records(business, fields=("full_address", "categories"))
    return current.filter(located_in(F.col("full_address"), place)).select("business_id", "full_address", "categories")


def businesses_in_place(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """Businesses whose current address contains a place name, with that address and categories."""
    return in_place(tables.business(spark, root), place)


def conflicting_records(business: DataFrame) -> DataFrame:
    """Businesses with at least two distinct records, counting distinct addresses too."""
    records = distinct_records(business.filter(F.col("business_id") != ""))
    per_id = records.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("full_address").alias("addresses")
    )
    return per_id.filter(F.col("versions") >= 2).withColumn("moved", F.col("addresses") >= 2)


def conflicting_business_records(spark: SparkSession, root: str) -> DataFrame:
    """Businesses whose delivered lines disagree, such as moves or changed categories."""
    return conflicting_records(tables.business(spark, root))


def pairs_of_categories(business: DataFrame) -> DataFrame:
    """Unordered category pairs on current records, with the number of businesses holding both.

    The pairs of one record are formed inside that row from its own list, so
    the work per business is bounded by its list length; counts are then
    combined map-side before the shuffle on the pair.
    """
    current = latest_records(business, fields=("categories",)).select("business_id", F.array_sort(distinct_category_tokens(F.col("categories"))).alias("c"))
    pairs = F.flatten(
        F.transform(
            F.col("c"),
            lambda a, i: F.transform(F.slice(F.col("c"), i + 2, F.size(F.col("c"))), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))),
        )
    )
    exploded = current.select(F.explode(pairs).alias("p")).select("p.category_a", "p.category_b")
    return exploded.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("businesses"))


def category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories appearing together on the current record of a business."""
    return pairs_of_categories(tables.business(spark, root))


def place_categories(business: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Each category of current records in ``place`` and how many of them carry it."""
    current = in_place(business, place)
    cats = current.select("business_id", F.explode(distinct_category_tokens(F.col("categories"))).alias("category"))
    return cats.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))


def place_category_counts(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """For businesses currently in a place: each category and how many of them carry it."""
    return place_categories(tables.business(spark, root), place)


def moves_across(business: DataFrame, place: str = DEFAULT_MOVE_PLACE) -> DataFrame:
    """Businesses whose current record moved them into or out of ``place``.

    One aggregation per business: the current address, whether any line was
    outside the place, and whether any line was inside it. The current line
    can never satisfy the condition on earlier lines that its direction needs,
    so "any line" equals "any earlier line" here.
    """
    addr = F.col("full_address")
    inside = F.coalesce(located_in(addr, place), F.lit(False))
    agg = (
        business.filter(F.col("business_id") != "")
        .groupBy("business_id")
        .agg(
            F.max_by(F.struct(addr.alias("a")), F.col("line_no")).alias("_cur"),
            F.bool_or(addr.isNotNull() & ~inside).alias("_any_out"),
            F.bool_or(inside).alias("_any_in"),
        )
    )
    cur = F.col("_cur.a")
    cur_in = F.coalesce(located_in(cur, place), F.lit(False))
    direction = F.when(cur_in & F.col("_any_out"), "in").when(~cur_in & F.col("_any_in"), "out")
    return agg.select("business_id", direction.alias("direction"), cur.alias("current_address")).filter(F.col("direction").isNotNull())


def businesses_moved_across_place(spark: SparkSession, root: str, place: str = DEFAULT_MOVE_PLACE) -> DataFrame:
    """Businesses whose latest record moved them into or out of a place."""
    return moves_across(tables.business(spark, root), place)


def best_in_place(review: DataFrame, business: DataFrame, place: str = DEFAULT_PLACE, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best-rated businesses among those currently in ``place``.

    Reviews are cut down to the place's businesses before they are aggregated. Rows come best first.
    """
    candidates = in_place(business, place).select("business_id", "full_address")
    reviews = join_stored(review.filter(F.col("business_id").isNotNull()), candidates.select("business_id"), "business_id", "left_semi")
    rated = reviews.withColumn("rating", valid_rating(F.col("stars"))).filter(F.col("rating").isNotNull())
    means = rated.groupBy("business_id").agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("review_count"))
    best = top_k(means, best_first("avg_rating", "business_id"), k)
    # The join loses the order of the k rows.
    named = best.join(candidates, "business_id").select("business_id", "full_address", "avg_rating", "review_count")
    return named.orderBy(*best_first("avg_rating", "business_id"))


def top_rated_in_place(spark: SparkSession, root: str, place: str = DEFAULT_PLACE, k: int = DEFAULT_K) -> DataFrame:
    """The k best-rated businesses among those whose current address contains a place."""
    return best_in_place(tables.review(spark, root), tables.business(spark, root), place, k)


def _reviews_per_business(review: DataFrame) -> DataFrame:
    """Per business its reviews (``n``), how many have a valid rating (``r``) and the sum of those (``s``)."""
    rated = review.filter(F.col("business_id").isNotNull()).withColumn("rating", valid_rating(F.col("stars")))
    return rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("r"), F.sum("rating").alias("s"))


def summary_of_places(review: DataFrame, business: DataFrame, places: Sequence[str] = DEFAULT_PLACES) -> DataFrame:
    """Per listed place: businesses currently there, their reviews, valid ratings and mean.

    Reviews are reduced to one row per business first; the place list is a
    parameter, so a place with no business still gets a row of zeros.
    """
    spark = business.sparkSession
    names = F.array(*[F.lit(p) for p in dict.fromkeys(places)])
    current = latest_records(business, fields=("full_address",))
    located = current.select(
        "business_id", F.explode(F.filter(names, lambda p: F.coalesce(F.col("full_address").contains(p), F.lit(False)))).alias("place")
    )
    joined = located.join(_reviews_per_business(review), "business_id", "left")
    per_place = joined.groupBy("place").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rated"),
        F.sum("s").alias("_s"),
    )
    listed = spark.createDataFrame([(p,) for p in dict.fromkeys(places)], "place string")
    out = listed.join(per_place, "place", "left")
    return out.select(
        "place",
        F.coalesce("businesses", F.lit(0)).cast("bigint").alias("businesses"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
        F.when(F.col("rated") > 0, F.col("_s") / F.col("rated")).alias("avg_rating"),
    )


def place_summary(spark: SparkSession, root: str, places: Sequence[str] = DEFAULT_PLACES) -> DataFrame:
    """For each of several places: businesses located there, their reviews and mean valid rating."""
    return summary_of_places(tables.review(spark, root), tables.business(spark, root), places)


def place_named_in(address: Column) -> Column:
    """The place that an address names: what stands before its last comma, after the last change from a lower-case letter or digit to a capital."""
    name = F.regexp_extract(address, r"(?s)^.*[\p{Ll}0-9](\p{Lu}.*),[^,]*$", 1)
    return F.when(name != "", name)


def _places_found(names: dict[str, int]):
    """Lists for each address the numbers of all names that it holds."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ahocorasick.Automaton()
        for name, number in names.value.items():
            search.add_word(name, number)
        search.make_automaton()
        for batch in batches:
            numbers = [sorted({number for _, number in search.iter(address)}) for address in batch.column("full_address").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.list_(pa.int64()))], names=[*batch.schema.names, "places"])

    return found


def summary_of_all_places(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per place that any current address names: businesses whose address holds the name, their reviews, valid ratings and mean.

    All names are looked for at once, by one automaton for each block of ``NAME_BLOCK`` names, in addresses whose
    businesses have been added up before.
    """
    spark = business.sparkSession
    current = latest_records(business, fields=("full_address",)).filter("full_address IS NOT NULL")
    counted = join_stored(current, _reviews_per_business(review), "business_id", "left").groupBy("full_address")
    addresses = stored(counted.agg(F.count("*").alias("b"), *(F.sum(c).alias(c) for c in ("n", "r", "s"))), "addresses")
    names = addresses.select(place_named_in(F.col("full_address")).alias("place")).dropna().distinct()
    names = stored(global_positions(names, [F.col("place")], "number"), "place-names")
    totals = []
    for first in range(1, names.count() + 1, NAME_BLOCK):
        block = names.filter(F.col("number").between(first, first + NAME_BLOCK - 1)).toArrow()
        held = spark.sparkContext.broadcast(dict(zip(block.column("place").to_pylist(), block.column("number").to_pylist())))
        located = addresses.mapInArrow(_places_found(held), "full_address string, b long, n long, r long, s double, places array<long>")
        per_place = located.select(F.explode("places").alias("number"), "b", "n", "r", "s").groupBy("number").agg(*(F.sum(c).alias(c) for c in "bnrs"))
        totals.append(stored(per_place, "places-summary"))
        held.destroy()
    if not totals:
        totals = [spark.createDataFrame([], "number long, b long, n long, r long, s double")]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return names.join(reduce(DataFrame.unionByName, totals), "number").select(
        "place", F.col("b").alias("businesses"), count("n").alias("reviews"), count("r").alias("rated"), F.when(F.col("r") > 0, F.col("s") / F.col("r")).alias("avg_rating")
    )


def all_places_summary(spark: SparkSession, root: str) -> DataFrame:
    """Businesses, reviews and mean rating for every place that the addresses name, without listing the places beforehand."""
    return summary_of_all_places(tables.review(spark, root), tables.business(spark, root))
