"""Delivery merges: batch-at-a-time runs, stops and reruns give the single-pass rows."""

from __future__ import annotations

import os

import pytest

from oracle import diff
from revlens.plans import feed, history
from revlens.sources import tables


@pytest.mark.parametrize("job", [feed.merge_business_feed, feed.append_review_feed, feed.merge_user_feed, feed.business_history, history.rating_history], ids=["merge", "append", "users", "history", "ratings"])
def test_batches_one_at_a_time_equal_one_pass(spark, data_dir, scratch, job):
    root = os.path.join(data_dir, "odd")
    single = job(spark, root, state_dir=f"{scratch}/single").collect()
    state = f"{scratch}/stepwise"
    for through in (1, 2, 5, 5, 11, 17):
        job(spark, root, state_dir=state, through_batch=through)
    stepped = job(spark, root, state_dir=state).collect()
    assert not diff(stepped, single)


def test_rerun_of_completed_state_adds_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = feed.append_review_feed(spark, root, state_dir=f"{scratch}/s").count()
    again = feed.append_review_feed(spark, root, state_dir=f"{scratch}/s").count()
    stored = tables.review(spark, root).count()
    assert first == again and first >= stored


def test_every_feed_line_is_accepted_or_rejected_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    lines = tables.feed_lines(spark, root)
    accepted = (
        feed.parse_business_lines(spark, root).count()
        + feed.parse_review_lines(spark, root).count()
        + feed.parse_user_lines(spark, root).count()
    )
    rejected = feed.rejected_feed_lines(spark, root).count()
    assert accepted + rejected == lines.count()


def test_rejection_reasons(spark):
    # Made-up delivery lines, one per rule.
    rows = [
        ("business/batch-001/b.csv", 1, ""),
        ("business/batch-001/b.csv", 2, "::::"),
        ("business/batch-001/b.csv", 3, "b1::addr::"),
        ("business/batch-001/b.csv", 4, "::addr::List(A)"),
        ("business/batch-001/b.csv", 5, "b1::addr::List(A)\r"),
        ("review/batch-002/r.csv", 1, "r1::u1::b1"),
        ("review/batch-002/r.csv", 2, "r1::::b1::4.0"),
        ("review/batch-002/r.csv", 3, "r1::u1::b1::4,0"),
        ("review/batch-002/r.csv", 4, "r1::u1::b1:: 4.5\r"),
        ("user/batch-003/u.csv", 1, "::Ann B.::url"),
        ("user/batch-003/u.csv", 2, "u1"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {(r.file[0], r.line_no): (r.status, r.reason) for r in feed.validation(df).collect()}
    assert got == {
        ("b", 1): ("rejected", "blank"), ("b", 2): ("rejected", "blank"), ("b", 3): ("rejected", "too_few_fields"),
        ("b", 4): ("rejected", "missing_id"), ("b", 5): ("accepted", None),
        ("r", 1): ("rejected", "too_few_fields"), ("r", 2): ("rejected", "missing_id"), ("r", 3): ("rejected", "bad_rating"),
        ("r", 4): ("accepted", None), ("u", 1): ("rejected", "missing_id"), ("u", 2): ("accepted", None),
    }
    review = feed.review_lines(df).first()
    assert (review.stars_raw, review.stars) == (" 4.5", 4.5)
    user = [r for r in feed.user_lines(df).collect()][0]
    assert (user.user_id, user.name, user.url) == ("u1", None, None)


def test_merge_quarantines_rejected_lines_per_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    feed.merge_business_feed(spark, root, state_dir=f"{scratch}/m").count()
    kept = spark.read.parquet(f"{scratch}/m/quarantine")
    expected = feed.rejected_feed_lines(spark, root).filter("kind = 'business'")
    assert not diff(kept.select("file", "line_no", "reason").collect(), expected.select("file", "line_no", "reason").collect())


def test_deliveries_seen_only_once_add_no_review_twice(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    review, lines = tables.review(spark, root), tables.feed_lines(spark, root)
    together = feed.append_reviews(review, lines, f"{scratch}/together").collect()
    for low in range(0, 24, 8):
        part = lines.filter(feed.batch_of(lines["file"]).between(low + 1, low + 8))
        alone = feed.append_reviews(review, part, f"{scratch}/alone")
    assert not diff(alone.collect(), together)


def test_deliveries_with_nothing_new_or_only_rejects(spark, scratch):
    # Made-up review and deliveries.
    review = spark.createDataFrame([("r1", "u1", "b1", "4.0")], "review_id string, user_id string, business_id string, stars string")
    line = lambda text: spark.createDataFrame([("review/batch-001/r.csv", 1, text)], "file string, line_no bigint, line string")
    for name, text in (("known", "r1::u1::b1::4.0"), ("bad", "junk")):
        assert feed.append_reviews(review, line(text), f"{scratch}/{name}").count() == 1
        assert feed.append_reviews(review, line(text), f"{scratch}/{name}").count() == 1


@pytest.mark.parametrize("kind", ["business", "user", "review"])
def test_files_that_arrive_late_for_their_batch_are_taken_in(spark, scratch, kind):
    # Made-up tables and deliveries: the second file of batch 1 arrives after batch 2, with an unusable line.
    tables_of = {
        "business": (feed.merge_business, "business_id string, full_address string, categories string, extra string, line_no long", ("a", "Elm St", None, None, 1)),
        "user": (feed.merge_users, "user_id string, name string, url string", ("a", "Ann B.", None)),
        "review": (feed.append_reviews, "review_id string, user_id string, business_id string, stars string", ("r", "u", "a", "4")),
    }
    merge, columns, row = tables_of[kind]
    table = spark.createDataFrame([row], columns)
    fields = {"business": "{}::{} St::List(X)", "user": "{}::{}::url", "review": "{}::{}::a::5"}[kind]
    lines = [("001/x", 1, "a", "Fir"), ("002/x", 1, "a", "Oak"), ("001/y", 1, "a", "Bay"), ("001/y", 2, "b", "Bay"), ("001/y", 3, "", "")]
    rows = [(f"{kind}/batch-{file}.csv", number, fields.format(*names) if names[0] else "::") for file, number, *names in lines]
    deliveries = spark.createDataFrame(rows, "file string, line_no long, line string")
    merge(table, deliveries.filter("file NOT LIKE '%y.csv'"), f"{scratch}/steps")
    once = merge(table, deliveries, f"{scratch}/whole").collect()
    for _ in range(2):
        assert not diff(merge(table, deliveries, f"{scratch}/steps").collect(), once)
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/steps/quarantine").collect()] == [3]


def test_ratings_over_time_refuse_late_files(spark, scratch):
    # Made-up review and deliveries.
    review = spark.createDataFrame([("r", "u", "a", "4")], "review_id string, user_id string, business_id string, stars string")
    line = lambda file: (f"review/{file}.csv", 1, f"{file}::u::a::5")
    deliveries = spark.createDataFrame([line("batch-001/x"), line("batch-001/y")], "file string, line_no long, line string")
    history.keep_ratings(review, deliveries.filter("file LIKE '%x.csv'"), f"{scratch}/r")
    with pytest.raises(ValueError, match="batch 1 came after batch 1"):
        history.keep_ratings(review, deliveries, f"{scratch}/r")


def test_history_and_corrections_by_hand(spark, scratch):
    business = spark.createDataFrame(
        [("a", "Elm St", "List(X)", None, 1), ("a", "Elm St", "List(X)", None, 2), ("b", "Oak St", None, None, 3)],
        "business_id string, full_address string, categories string, extra string, line_no long",
    )
    lines = [
        ("business/batch-001/x.csv", 1, "a::Fir St::List(X)"), ("business/batch-002/x.csv", 1, "a::Fir St::List(X)"), ("business/batch-002/x.csv", 2, "a::Elm St::List(X)"),
        ("review/batch-001/x.csv", 1, "r1::u::a::4"), ("review/batch-002/x.csv", 1, "r1::u::a::2"), ("review/batch-003/x.csv", 1, "r1::u::a::4"),
    ]
    deliveries = spark.createDataFrame(lines, "file string, line_no long, line string")
    expected = [("a", 1, "Elm St", 0, 1), ("a", 2, "Fir St", 1, 2), ("a", 3, "Elm St", 2, None), ("b", 1, "Oak St", 0, None)]
    columns = ("business_id", "version", "full_address", "from_batch", "to_batch")
    feed.keep_history(business, deliveries, f"{scratch}/steps", through_batch=1)
    for folder in ("steps", "steps", "whole"):
        got = feed.keep_history(business, deliveries, f"{scratch}/{folder}").select(*columns).orderBy("business_id", "version").collect()
        assert [tuple(r) for r in got] == expected
    review = spark.createDataFrame([("r1", "u", "a", "5"), ("r2", None, "a", "x"), ("r2", None, "a", "x")], "review_id string, user_id string, business_id string, stars string")
    assert sorted(map(tuple, feed.clean_reviews(review, deliveries).collect())) == [("r1", "u", "a", "4", 3), ("r2", None, "a", "x", 1)]


def test_a_batch_adds_only_its_own_businesses_to_the_history(spark, scratch):
    business = spark.createDataFrame([(c, "Elm St", None, None, n) for n, c in enumerate("abc")], "business_id string, full_address string, categories string, extra string, line_no long")
    lines = [("business/batch-002/x.csv", 1, "a::Fir St::List(X)"), ("business/batch-002/x.csv", 2, "a::Oak St::List(X)"), ("business/batch-004/x.csv", 1, "a::Oak St::List(X)"), ("business/batch-004/x.csv", 2, "b::Fir St::List(X)")]
    deliveries = spark.createDataFrame(lines, "file string, line_no long, line string")
    for batch in (0, 2, 4):
        feed.keep_history(business, deliveries, f"{scratch}/h", through_batch=batch)
    log = spark.read.parquet(f"{scratch}/h/data").select("batch", "business_id", "version", "to_batch")
    added = sorted((tuple(r) for r in log.collect()), key=str)
    assert added == [(0, "a", 1, None), (0, "b", 1, None), (0, "c", 1, None), (2, "a", 1, 2), (2, "a", 2, 2), (2, "a", 2, None), (2, "a", 3, None), (4, "b", 1, 4), (4, "b", 2, None)]
    late = deliveries.union(spark.createDataFrame([("business/batch-003/x.csv", 1, "c::Fir St::List(X)")], deliveries.schema))
    with pytest.raises(ValueError, match="batch 3 came after batch 4"):
        feed.keep_history(business, late, f"{scratch}/h")


def test_reviews_take_the_address_of_their_batch(spark):
    lines = [(f"review/batch-00{b}/r.csv", n, f"r{b}{i}::u::{i}::5") for b in (1, 2, 3) for n, i in enumerate("ab")]
    deliveries = spark.createDataFrame([*lines, ("review/batch-002/r.csv", 9, "junk")], "file string, line_no long, line string")
    # Business a moves twice in batch 2 and b appears in batch 3.
    versions = [("a", 1, "Elm St", 0, 2), ("a", 2, "Fir St", 2, 2), ("a", 3, "Oak St", 2, None), ("b", 1, "Bay Rd", 3, None)]
    kept = spark.createDataFrame([(*v, None) for v in versions], "business_id string, version long, full_address string, from_batch int, to_batch int, categories string")
    found = {(r.batch, r.business_id): (r.version, r.full_address) for r in history.at_delivery(deliveries, kept).collect()}
    assert found == {
        (1, "a"): (1, "Elm St"), (2, "a"): (3, "Oak St"), (3, "a"): (3, "Oak St"),
        (1, "b"): (None, None), (2, "b"): (None, None), (3, "b"): (1, "Bay Rd"),
    }


def test_the_best_rated_are_written_after_each_batch(spark, scratch):
    review = spark.createDataFrame([("r1", "u", "a", "5"), ("r2", "u", "b", "3"), ("r3", "u", None, "5")], "review_id string, user_id string, business_id string, stars string")
    lines = [("review/batch-001/r.csv", 1, "r1::u::a::5"), ("review/batch-001/r.csv", 2, "r4::u::a::1"), ("review/batch-003/r.csv", 1, "r5::u::c::4"), ("review/batch-003/r.csv", 2, "r4::u::a::1")]
    deliveries = spark.createDataFrame(lines, "file string, line_no long, line string")
    history.keep_ratings(review, deliveries, f"{scratch}/steps", through_batch=1, k=2)
    for folder in ("steps", "whole"):
        rows = history.keep_ratings(review, deliveries, f"{scratch}/{folder}", k=2).collect()
        assert sorted(map(tuple, rows)) == [("a", 0, 1, 1, 5.0), ("a", 1, 1, 2, 3.0), ("b", 0, 1, 1, 3.0), ("c", 3, 1, 1, 4.0)]
        best = spark.read.parquet(f"{scratch}/{folder}/best/data").select("batch", "rank", "business_id").collect()
        assert sorted(map(tuple, best)) == [(0, 1, "a"), (0, 2, "b"), (1, 1, "a"), (1, 2, "b"), (3, 1, "c"), (3, 2, "a")]
