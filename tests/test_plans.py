"""Physical plans: JVM-only expressions, pruned scans, and joins that keep the fact table in place."""

from __future__ import annotations

import os

import pytest

from revlens.plans import businesses, ratings, listing_jobs, reviews, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        listing_jobs.categories_in_place, listing_jobs.top_rated_businesses, listing_jobs.ratings_in_place,
        ratings.category_rating_summary, ratings.user_rating_bias, businesses.place_summary,
        businesses.category_pairs, reviews.reviews_with_current_address, users.ratings_in_place_named,
    ],
)
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ratings_in_place_broadcasts_ids_and_streams_reviews(spark, root):
    plan = listing_jobs.ratings_in_place(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    explained = listing_jobs.ratings_in_place(spark, root)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    review_scan = [line for line in explained.splitlines() if "ReadSchema: struct<user_id:string,business_id:string,stars:string>" in line]
    assert review_scan


def test_top_rated_reads_two_columns_and_takes_ordered(spark, root):
    explained = listing_jobs.top_rated_businesses(spark, root)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<business_id:string,stars:string>" in explained
    assert "TakeOrderedAndProject" in explained
    assert "PushedFilters: [IsNotNull(business_id)]" in explained


def test_top_per_category_limits_groups_before_the_shuffle(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ratings.top_rated_per_category(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_user_summary_moves_one_count_of_ratings(spark):
    rows = [("u1", "a", "4"), ("u1", "a", "4"), ("u1", "b", " 1.5\t"), ("u1", None, "5"), ("u2", "a", "none"), ("u2", None, None), ("u3", None, "2"), (None, "a", "3"), ("", "c", "9")]
    found = ratings.user_summary(spark.createDataFrame(rows, "user_id string, business_id string, stars string"))
    assert "count(" in _plan(found) and "avg(" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("", 1, 1, 9.0, 1), ("u1", 4, 3, 9.5 / 3, 2), ("u2", 2, 0, None, 1), ("u3", 1, 0, None, 0)]


def test_a_hot_business_is_split_across_tasks(spark, scratch):
    hot = "CASE WHEN id % 3 = 0 THEN 'hot' ELSE concat('b', id % 997) END AS business_id"
    reviews = spark.range(0, 120_000, 1, 12).selectExpr("uuid() AS review_id", "concat('u', id % 5000) AS user_id", hot, "string(id % 5) AS stars")
    reviews.write.parquet(f"{scratch}/review.parquet")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "100k",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        for job in (ratings.user_rating_bias,):
            result = job(spark, scratch)
            result.collect()
            assert "skew=true" in _plan(result)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
