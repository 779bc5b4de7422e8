"""Streaming jobs: any cut into micro-batches and any restart give the batch result."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import diff
from revlens.plans import feed, listing_jobs, ratings
from revlens.streaming import jobs as streams
from revlens.streaming.sinks import EpochLog


def _split_table(spark, src_root: str, name: str, parts: int, staging: str, order: str | None = None) -> list[str]:
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    if order:
        df = df.repartitionByRange(parts, order)
    else:
        df = df.repartition(parts)
    df.write.parquet(os.path.join(staging, name))
    return sorted(glob.glob(os.path.join(staging, name, "part-*.parquet")))


def _place(files: list[str], target_dir: str) -> None:
    os.makedirs(target_dir, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(target_dir, os.path.basename(f)))


@pytest.fixture()
def split_root(spark, data_dir, scratch):
    """A copy of the odd tables with review, business and feed_lines split into several files."""
    src = os.path.join(data_dir, "odd")
    root = os.path.join(scratch, "tables")
    staging = os.path.join(scratch, "staging")
    os.makedirs(root)
    files = {
        "review": _split_table(spark, src, "review", 3, staging),
        "business": _split_table(spark, src, "business", 3, staging),
        "feed_lines": _split_table(spark, src, "feed_lines", 3, staging, order="file"),
    }
    shutil.copy(os.path.join(src, "reviewers.parquet"), os.path.join(root, "reviewers.parquet"))
    return root, files


def _batch_equal(stream_df, batch_df):
    problem = diff(stream_df.collect(), batch_df.select(*stream_df.columns).collect())
    assert not problem, problem


CASES = [
    ("stream_rating_totals", lambda s, r: ratings.rating_totals(s, r).withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count")), "review"),
    ("stream_top_rated", listing_jobs.top_rated_businesses, "review"),
    ("stream_ratings_in_place", listing_jobs.ratings_in_place, "review"),
    ("stream_categories_in_place", listing_jobs.categories_in_place, "business"),
    ("stream_feed_validation", lambda s, r: feed.validation(s.read.parquet(os.path.join(r, "feed_lines.parquet"))), "feed_lines"),
    ("stream_business_upsert", feed.merge_business_feed, "feed_lines"),
    ("stream_review_append", feed.append_review_feed, "feed_lines"),
    ("stream_feed_summary", feed.batch_feed_summary, "feed_lines"),
]


@pytest.mark.parametrize("name,batch_job,streamed", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, split_root, scratch, name, batch_job, streamed):
    root, files = split_root
    job = getattr(streams, name)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for table, parts in files.items():
        # The streamed table arrives in two steps; the others are complete from the start.
        _place(parts[:1] if table == streamed else parts, os.path.join(root, f"{table}.parquet"))
    job(spark, root, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    _place(files[streamed][1:], os.path.join(root, f"{streamed}.parquet"))
    job(spark, root, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    final = job(spark, root, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    _batch_equal(final, batch_job(spark, root))


def test_business_upsert_ignores_a_batch_delivered_twice(spark, split_root, scratch):
    root, files = split_root
    _place(files["business"], os.path.join(root, "business.parquet"))
    _place(files["review"], os.path.join(root, "review.parquet"))
    feed_dir = os.path.join(root, "feed_lines.parquet")
    _place(files["feed_lines"], feed_dir)
    again = os.path.join(feed_dir, "again-" + os.path.basename(files["feed_lines"][0]))
    shutil.copy(files["feed_lines"][0], again)
    got = streams.stream_business_upsert(spark, root, output=f"{scratch}/o", checkpoint=f"{scratch}/c", max_files_per_trigger=1)
    os.remove(again)
    _batch_equal(got, feed.merge_business_feed(spark, root))


def test_current_values_start_from_the_newest_snapshot(spark, scratch):
    log = EpochLog(spark, f"{scratch}/log", snapshot_every=2)
    rows = lambda *pairs: spark.createDataFrame(pairs, "id string, n long")
    expected = {}
    for epoch, change in enumerate([{"a": 1}, {"a": 2, "b": 1}, {"b": 5}, {"c": 7}, {"a": 0}]):
        log.write(rows(*change.items()), epoch)
        expected |= change
        assert dict(map(tuple, log.latest(["id"], rows(("", 0)).schema).collect())) == expected
    assert len(os.listdir(f"{scratch}/log-snapshots")) == 2 and log._snapshot()[0] == 3
