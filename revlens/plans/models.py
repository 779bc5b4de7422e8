"""Graph and model jobs over reviews: components, baseline ratings and factorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.operators.factors import fit_factors
from revlens.operators.graph import components
from revlens.operators.joins import join_stored
from revlens.operators.keys import short_keys
from revlens.operators.models import DEFAULT_LAMBDA, fit_baseline
from revlens.operators.ranking import global_positions
from revlens.operators.ratings import rated_reviews
from revlens.sources import tables
from revlens.storage import stored

DEFAULT_RANK = 8
DEFAULT_ITERATIONS = 10
DEFAULT_HOLDOUT_BUCKETS = 10

# Ratings of the mean that every user's and business's own ratings are averaged with.
OFFSET_PULL = 10


def graph_components(review: DataFrame) -> DataFrame:
    """(kind, id, component) for every user and business linked by a review row.

    All businesses of a user belong together, so each is linked to the one among them with the most users. Most
    users share those few, which leaves far fewer links than reviews.
    """
    linked = review.select("user_id", "business_id").dropna()
    (user, users), (business, businesses) = short_keys(linked, "user_id"), short_keys(linked, "business_id")
    pairs = stored(linked.select(user.alias("user"), business.alias("business")).distinct(), "linked-pairs")
    known = join_stored(pairs, pairs.groupBy("business").agg(F.count("*").alias("users")), "business")
    chosen = stored(known.groupBy("user").agg(F.max(F.struct("users", "business"))["business"].alias("chosen")), "chosen-businesses")
    labelled = stored(components(pairs.join(chosen, "user").select(F.col("business").alias("src"), F.col("chosen").alias("dst")).distinct()), "linked-businesses")
    named = stored(labelled.join(businesses.toDF("id", "node"), "node"), "named-businesses")
    named = join_stored(named, named.groupBy("component").agg(F.min("id").alias("smallest")), "component").select("node", "id", F.col("smallest").alias("component"))
    named = stored(named, "business-components")
    of_users = users.toDF("id", "user").join(chosen, "user").join(named.select(F.col("node").alias("chosen"), "component"), "chosen")
    return named.select(F.lit("business").alias("kind"), "id", "component").unionByName(of_users.select(F.lit("user").alias("kind"), "id", "component"))


def review_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of users and businesses linked by reviews."""
    return graph_components(tables.review(spark, root))


def baselines(review: DataFrame, reg: float = DEFAULT_LAMBDA) -> DataFrame:
    """Fitted baseline (global mean plus own offset) of every user and business with training rows."""
    ratings = rated_reviews(review, require_user=True).select("user_id", "business_id", "rating")
    mu, offsets = fit_baseline(ratings, reg)
    return offsets.select("kind", "id", "train_rows", (F.lit(mu) + F.col("offset")).alias("baseline"))


def rating_baseline_model(spark: SparkSession, root: str, reg: float = DEFAULT_LAMBDA) -> DataFrame:
    """Fit a global mean plus user and business offsets to the valid ratings; report each baseline."""
    return baselines(tables.review(spark, root), reg)


def factorization(review: DataFrame, rank: int = DEFAULT_RANK, iterations: int = DEFAULT_ITERATIONS, holdout_buckets: int = DEFAULT_HOLDOUT_BUCKETS, reg: float = 0.3, seed: int = 7) -> DataFrame:
    """Learns user and business factors with ALS and predicts held-out ratings.

    Ratings of one (user, business) pair are averaged. Pairs are split by a
    hash of the pair: one bucket in ``holdout_buckets`` is held out and
    predicted, the rest trains the model. A rating is taken apart into the mean of all, how far the business and the
    user lie from it (drawn towards zero where ratings are few), and a rest that the factors fit. A held-out pair
    whose user or business never appears in training gets the parts that are known. Ids are
    numbered densely by a distributed ordering (ALS needs integer ids).
    """
    rated = rated_reviews(review, require_user=True)
    bucket = F.pmod(F.xxhash64("user_id", "business_id"), F.lit(holdout_buckets))
    # Pairs are moved by short keys and numbers; only the predictions get their ids back.
    (user, users), (business, businesses) = short_keys(rated, "user_id"), short_keys(rated, "business_id")
    keyed = rated.select(user.alias("user"), business.alias("business"), (bucket == 0).alias("held_out"), "rating")
    pairs = stored(keyed.groupBy("user", "business", "held_out").agg(F.avg("rating").alias("rating")), "rating-pairs")
    mean = float(pairs.filter("NOT held_out").agg(F.avg("rating").alias("m")).first()["m"] or 0.0)

    pairs, names = pairs.withColumn("known", F.lit(mean)), []
    for ids, column, key, number in ((businesses, "business_id", "business", "i"), (users, "user_id", "user", "u")):
        numbered = global_positions(ids.withColumnRenamed("key", key), [F.col(column)], number).withColumn(number, F.col(number).cast("int"))
        drawn = F.sum(F.col("rating") - F.col("known")) / (F.count("rating") + OFFSET_PULL)
        numbered = stored(numbered.join(pairs.filter("NOT held_out").groupBy(key).agg(drawn.alias("part")), key, "left"), "numbered-ids")
        names.append(numbered.select(column, number))
        pairs = pairs.join(numbered.select(key, number, "part"), key).withColumn("known", F.col("known") + F.coalesce("part", F.lit(0.0)))
        pairs = stored(pairs.drop(key, "part"), "numbered-pairs")

    rests = pairs.filter("NOT held_out").select("u", "i", (F.col("rating") - F.col("known")).alias("rest"))
    predicted = fit_factors(rests, "u", "i", "rest", rank, iterations, reg, seed).transform(pairs.filter("held_out"))
    rest = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
    named = predicted.select("u", "i", "rating", (F.col("known") + rest).alias("prediction")).join(names[1], "u").join(names[0], "i")
    return named.select("user_id", "business_id", "rating", "prediction")


def rating_factorization_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn user and business factors from valid ratings and predict held-out user-business ratings."""
    return factorization(tables.review(spark, root))
