"""Jobs on small tables whose answers were worked out by hand."""

from __future__ import annotations

import glob

import pytest

from revlens.plans import businesses, feed, listing_jobs, ratings, reviews
from revlens.sources.text import read_user_text


@pytest.fixture()
def root(spark, scratch):
    """Business a moved from Stanford to Palo Alto, b the other way; the address of c names both. All rows are made up."""
    business = [
        ("a", "1 Elm StStanford, CA", "List(X, Y)", None, 1), ("a", "2 Elm StPalo Alto, CA", "List(Y, X, Y)", None, 2),
        ("b", "3 Oak StPalo Alto, CA", "List(Y, X)", None, 3), ("b", "4 Oak StStanford, CA", "List(X, Z)", None, 4),
        ("c", "5 Stanford AvePalo Alto, CA", "List(Z)", None, 5), ("d", None, None, None, 6),
    ]
    review = [
        ("r1", "u1", "a", "5.0"), ("r2", "u1", "b", "3.0"), ("r3", "u2", "a", " 3.0"), ("r4", "u2", "c", "five"),
        ("r5", "u3", "c", "4"), ("r5", "u3", "c", "4"), ("r6", None, "b", "1"),
    ]
    lines = [
        ("review/batch-001/r.csv", 1, "x1::u::new::4"), ("review/batch-001/r.csv", 2, "x2::u::never::4"), ("review/batch-001/r.csv", 3, "x3::u::a::4"),
        ("review/batch-002/r.csv", 1, "x4::u::new::4"), ("business/batch-002/b.csv", 1, "new::6 Fir St::List(A)"), ("user/batch-002/u.csv", 1, "::no id"),
    ]
    tables = {
        "business": (business, "business_id string, full_address string, categories string, extra string, line_no long"),
        "review": (review, "review_id string, user_id string, business_id string, stars string"),
        "feed_lines": (lines, "file string, line_no long, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


ANSWERS = [
    (businesses.businesses_moved_across_place, {("a", "out", "2 Elm StPalo Alto, CA"), ("b", "in", "4 Oak StStanford, CA")}),
    (businesses.category_pairs, {("X", "Y", 1), ("X", "Z", 1)}),
    (reviews.users_in_two_places, {("u1", 1, 1), ("u2", 2, 1), ("u3", 2, 2)}),
    # The means are 4 for a and c, and 3 for b, since a review without a user does not count.
    (ratings.user_rating_bias, {("u1", 2, 0.5), ("u2", 1, -1.0), ("u3", 2, 0.0)}),
    (feed.late_business_references, {("review/batch-001/r.csv", 1, "x1", "new", 1, 2), ("review/batch-001/r.csv", 2, "x2", "never", 1, None)}),
    (feed.feed_new_businesses, {("new", 2, 1)}),
    # X is on a and b, Y on a, and Z on b and c, whose valid ratings are 5 and 3, 3 and 1, and 4 twice.
    (ratings.category_rating_summary, {("X", 2, 4, 3.0), ("Y", 1, 2, 4.0), ("Z", 2, 4, 3.0)}),
    (ratings.top_rated_per_category, {("X", 1, "a", 4.0, 2), ("X", 2, "b", 2.0, 2), ("Y", 1, "a", 4.0, 2), ("Z", 1, "c", 4.0, 2), ("Z", 2, "b", 2.0, 2)}),
    (ratings.business_rating_histogram, {("a", 5.0, 1), ("a", 3.0, 1), ("b", 3.0, 1), ("b", 1.0, 1), ("c", 4.0, 2)}),
    (ratings.user_rating_summary, {("u1", 2, 2, 4.0, 2), ("u2", 2, 1, 3.0, 2), ("u3", 2, 2, 4.0, 1)}),
    (businesses.top_rated_in_place, {("a", "2 Elm StPalo Alto, CA", 4.0, 2), ("c", "5 Stanford AvePalo Alto, CA", 4.0, 2)}),
    (businesses.place_category_counts, {("X", 1), ("Y", 1), ("Z", 1)}),
    (reviews.repeated_review_rows, {("r5", "u3", "c", "4", 2)}),
    (reviews.unusable_table_rows, {("business", "no_address", 1), ("review", "bad_rating", 1)}),
    (listing_jobs.ratings_in_place_by_user, {(1, None, "1"), (2, "u1", "3.0"), (3, "u2", "five"), (4, "u3", "4"), (5, "u3", "4")}),
]


@pytest.mark.parametrize("job,expected", ANSWERS, ids=[job.__name__ for job, _ in ANSWERS])
def test_answers_worked_out_by_hand(spark, root, job, expected):
    rows = [tuple(r) for r in job(spark, root).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def _text(folder: str) -> str:
    return "".join(open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{folder}/part-*")))


def test_text_jobs_write_the_lines_that_they_return(spark, root):
    assert listing_jobs.ratings_in_place_by_user(spark, root, output=f"{root}/sorted").count() == 5
    assert _text(f"{root}/sorted") == "\t1\nu1\t3.0\nu2\tfive\nu3\t4\nu3\t4\n"
    for job in (listing_jobs.category_text_lines, listing_jobs.ranking_text_lines, listing_jobs.record_text_lines, listing_jobs.rating_text_lines):
        lines = [r.line for r in job(spark, root, output=f"{root}/{job.__name__}").collect()]
        assert lines and sorted(_text(f"{root}/{job.__name__}").split("\n")[:-1]) == sorted(lines)


def test_parsers_set_rejected_lines_aside(spark, root):
    assert feed.parse_user_lines(spark, root, quarantine=f"{root}/bad-users").count() == 0
    assert [tuple(r) for r in spark.read.parquet(f"{root}/bad-users").select("kind", "reason").collect()] == [("user", "missing_id")]
    assert feed.rejected_feed_lines(spark, root).count() == 1


def test_user_files_have_a_row_for_each_line_with_text(spark, scratch):
    with open(f"{scratch}/users.csv", "w", encoding="utf-8") as file:
        file.write("u1::Ann B.::www.example.com/u1\r\n\nu2\n")
    assert [tuple(r) for r in read_user_text(spark, f"{scratch}/users.csv").collect()] == [("u1", "Ann B.", "www.example.com/u1"), ("u2", None, None)]
