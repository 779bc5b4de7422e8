"""The four listing jobs on a small hand-made business and review file, read as text."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revlens.plans import listing_jobs as R
from revlens.sources.text import read_business_text, read_deliveries, read_review_text, write_lines

BUSINESS_LINES = [
    "b01::1 Oak StPalo Alto, CA 94301::List(Food, Beer, Wine & Spirits)",
    "b01::1 Oak StPalo Alto, CA 94301::List(Food, Beer, Wine & Spirits)",
    "b02::2 Elm StStanford, CA 94305::List(Education)",
    "b03::3 Stanford PlazaPalo Alto, CA 94304::List(Food, American (New))",
    "b04::4 Bay RdEast Palo Alto, CA 94303::List(Tires)",
    "b05::5 Fir Stpalo alto, CA 94301::List(Hidden)",
    "b06::6 Ash StPalo Alto, CA 94301::List()",
    "b07::7 Old RdStanford, CA 94305::List(Cafes)",
    "b07::7 New RdAustin, TX 78712::List(Cafes)",
    "b08::8 Old RdAustin, TX 78712::List(Gyms)",
    "b08::8 New RdStanford, CA 94305::List(Gyms)",
    'b09::"The Yard" 9 Pine St, Ste 2Austin, TX 78712::List(Parks)',
]
REVIEW_LINES = [
    "r01::u1::b01::5.0", "r02::u2::b01::4.0", "r03::u3::b01::4.0", "r04::u1::b02::5.0", "r05::u1::b02::5.0",
    "r06::u2::b03::3", "r07::u3::b07::5.0", "r08::u4::b08::2.0", "r09::u4::b09::5.0",
]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def tables(spark, scratch):
    def load(extra_business=(), extra_review=()):
        b = _write(scratch, "business.csv", BUSINESS_LINES + list(extra_business))
        r = _write(scratch, "review.csv", REVIEW_LINES + list(extra_review))
        return read_business_text(spark, b), read_review_text(spark, r)

    return load


def test_categories_in_place(tables):
    business, _ = tables()
    got = sorted(r.category for r in R.categories_in(business).collect())
    assert got == ["American (New)", "Beer", "Food", "Tires", "Wine & Spirits"]


def test_top_rated_orders_ties_by_id(tables):
    _, review = tables()
    got = [(r.business_id, round(r.avg_rating, 6)) for r in R.top_rated(review).collect()]
    assert got == [("b02", 5.0), ("b07", 5.0), ("b09", 5.0), ("b01", round(13 / 3, 6)), ("b03", 3.0), ("b08", 2.0)]
    assert [r.business_id for r in R.top_rated(review, 2).collect()] == ["b02", "b07"]


def test_ranking_lines(tables):
    _, review = tables()
    lines = [r.line for r in R.ranking_lines(R.top_rated(review)).orderBy("position").collect()]
    assert lines[3] == "b01\t4.3333335" and lines[0] == "b02\t5.0"


def test_top_rated_details(spark, tables, scratch):
    business, review = tables()
    rows = R.top_rated_details(spark, review, business, 10, stage_dir=f"{scratch}/stage").collect()
    ids = sorted(r.business_id for r in rows)
    assert ids == ["b01", "b02", "b03", "b07", "b07", "b08", "b08", "b09"]
    b01 = [r for r in rows if r.business_id == "b01"][0]
    assert b01.avg_rating == pytest.approx(4.3333335, abs=1e-6)


def test_details_reuse_only_their_own_completed_ranking(spark, tables, scratch):
    business, review = tables()
    stage = f"{scratch}/stage"
    first = R.top_rated_details(spark, review, business, 2, stage_dir=stage).collect()
    again = R.top_rated_details(spark, review, business, 2, stage_dir=stage).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(os.listdir(stage)) == 1
    assert len({r.business_id for r in R.top_rated_details(spark, review, business, 5, stage_dir=stage).collect()}) == 5


def test_a_ranking_cut_short_is_saved_anew(spark, tables, scratch):
    business, review = tables()
    R.save_ranking(spark, R.top_rated(review, 3), f"{scratch}/stage")
    (saved,) = os.listdir(f"{scratch}/stage")
    os.remove(f"{scratch}/stage/{saved}/_SUCCESS")
    assert R.save_ranking(spark, R.top_rated(review, 3), f"{scratch}/stage")[0].count() == 3


def test_ratings_in_place_uses_current_address(tables):
    business, review = tables()
    got = sorted((r.user_id, r.rating) for r in R.ratings_in(review, business).collect())
    assert got == [("u1", "5.0"), ("u1", "5.0"), ("u2", "3"), ("u4", "2.0")]


@pytest.mark.parametrize(
    "line",
    ["", "b10::Palo Alto", "b10::Palo Alto::", "b10::Palo Alto::Food", "b10::Austin"],
)
def test_dirty_business_lines_change_nothing(tables, line):
    business, review = tables(extra_business=[line])
    assert sorted(r.category for r in R.categories_in(business).collect()) == ["American (New)", "Beer", "Food", "Tires", "Wine & Spirits"]
    assert sorted((r.user_id, r.rating) for r in R.ratings_in(review, business).collect()) == [("u1", "5.0"), ("u1", "5.0"), ("u2", "3"), ("u4", "2.0")]


def test_extra_fields_still_yield_categories(tables):
    business, _ = tables(extra_business=["b10::Palo Alto::List(A)::x"])
    assert "A" in {r.category for r in R.categories_in(business).collect()}


@pytest.mark.parametrize("line", ["r10::u5", "r10::u5::b02::", "r10::u5::b01::", "r10::u5::b04::NaN", "r10::u5::b02::five"])
def test_dirty_review_lines_leave_ranking_unchanged(tables, line):
    _, review = tables(extra_review=[line])
    got = [r.business_id for r in R.top_rated(review).collect()]
    assert got == ["b02", "b07", "b09", "b01", "b03", "b08"]


def test_unparsed_rating_text_passes_through(tables):
    business, review = tables(extra_review=["r10::u5::b02::five"])
    assert ("u5", "five") in {(r.user_id, r.rating) for r in R.ratings_in(review, business).collect()}


def test_out_of_range_and_unknown_businesses_are_ranked(tables):
    _, review = tables(extra_review=["r10::u5::b04::9", "r11::u5::b99::5.0"])
    got = [(r.business_id, r.avg_rating) for r in R.top_rated(review, 3).collect()]
    assert got == [("b04", 9.0), ("b02", 5.0), ("b07", 5.0)]
    got = [r.business_id for r in R.top_rated(review).collect()]
    assert "b99" in got


def _read_folder(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


def test_sinks_write_expected_lines_and_refuse_existing_folders(spark, tables, scratch):
    business, review = tables()
    out = f"{scratch}/out"
    write_lines(R.category_lines(R.categories_in(business)), f"{out}/cats")
    assert sorted(_read_folder(f"{out}/cats")) == sorted(c + "\t" for c in ["American (New)", "Beer", "Food", "Tires", "Wine & Spirits"])
    with pytest.raises(AnalysisException):
        write_lines(R.category_lines(R.categories_in(business)), f"{out}/cats")
    ranking = R.ranking_lines(R.top_rated(review))
    write_lines(ranking, f"{out}/rank", order_by=[F.col("position")], single_file=True)
    assert _read_folder(f"{out}/rank") == ["b02\t5.0", "b07\t5.0", "b09\t5.0", "b01\t4.3333335", "b03\t3.0", "b08\t2.0"]
    write_lines(R.rating_lines(R.ratings_in(review, business)), f"{out}/ratings", mode="overwrite")
    write_lines(R.rating_lines(R.ratings_in(review, business)), f"{out}/ratings", mode="overwrite")
    assert sorted(_read_folder(f"{out}/ratings")) == ["u1\t5.0", "u1\t5.0", "u2\t3", "u4\t2.0"]


def test_record_lines_stop_at_first_missing_field(spark):
    df = spark.createDataFrame(
        [("b1", None, None, None, 5.0), ("b2", "A", None, "x", 4.5), ("b3", "A", "List(C)", None, 1e7), ("b4", "A", "C", "", 2.0)],
        "business_id string, full_address string, categories string, extra string, avg_rating double",
    )
    got = sorted(r.line for r in R.record_lines(df).collect())
    assert got == ["b1\t5.0", "b2::A\t4.5", "b3::A::List(C)\t1.0E7", "b4::A::C::\t2.0"]


def test_listing_job_counts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    got = {r.job: r.lines for r in R.listing_job_counts(spark, root, output_root=f"{scratch}/jobs").collect()}
    expect = {
        "categories_in_place": R.categories_in_place(spark, root).count(),
        "top_rated_businesses": R.top_rated_businesses(spark, root).count(),
        "top_rated_business_details": R.top_rated_business_details(spark, root).count(),
        "ratings_in_place": R.ratings_in_place(spark, root).count(),
    }
    assert got == expect
    assert sorted(os.listdir(f"{scratch}/jobs")) == ["_stage", *sorted(expect)]


def test_jobs_from_text_files(spark, scratch):
    for kind, lines in (("business", [*BUSINESS_LINES, "b10::Palo Alto"]), ("review", [*REVIEW_LINES, "r10::u5::b99::five"])):
        os.makedirs(f"{scratch}/in/{kind}/batch-001")
        _write(f"{scratch}/in/{kind}/batch-001", "a.csv", lines)
    delivered = read_deliveries(spark, f"{scratch}/in")
    rows = R.run_text_jobs(spark, delivered, f"{scratch}/out", k=4).collect()
    of = lambda job: sorted(r.line for r in rows if r.job == job)
    assert of("categories_in_place") == ["American (New)\t", "Beer\t", "Food\t", "Tires\t", "Wine & Spirits\t"]
    assert of("top_rated_businesses") == ["b01\t4.3333335", "b02\t5.0", "b07\t5.0", "b09\t5.0"]
    best = {"b01": "4.3333335", "b02": "5.0", "b07": "5.0", "b09": "5.0"}
    assert of("top_rated_business_details") == sorted({f"{x}\t{best[x[:3]]}" for x in BUSINESS_LINES if x[:3] in best})
    assert of("ratings_in_place") == ["u1\t5.0", "u1\t5.0", "u2\t3", "u4\t2.0"]
    assert spark.read.parquet(f"{scratch}/out/skipped_lines").count() == 2
    for choice in ({"on_error": R.FAIL}, {"on_missing": R.FAIL}):
        with pytest.raises(ValueError):
            R.run_text_jobs(spark, delivered, f"{scratch}/refused", **choice)
