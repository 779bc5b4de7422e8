"""Intermediate data and saved rankings across processes. The reviews are made up for these tests."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from revlens import storage
from revlens.plans import listing_jobs

ROOT = Path(__file__).parent.parent
RUN = """
import sys
from pyspark.sql import SparkSession
from revlens.plans import listing_jobs
settings = {"spark.checkpoint.dir": sys.argv[3], "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
job = getattr(listing_jobs, sys.argv[1])
print("ROWS", sorted((r.business_id, r.avg_rating) for r in job(spark, sys.argv[2], k=2, stage_dir=sys.argv[2] + "/stage").collect()))
spark.stop()
"""


def _run(job, root):
    """Runs a job in a process of its own and returns the rows it prints."""
    path = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))
    done = subprocess.run([sys.executable, "-c", RUN, job, str(root), f"{root}/shared"], env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    return next(line for line in done.stdout.splitlines() if line.startswith("ROWS"))


def _write_reviews(spark, path, stars):
    rows = [(f"r{i}", "u", f"b{i}", s) for i, s in enumerate(stars)]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars string").coalesce(1).write.mode("overwrite").parquet(str(path))


@pytest.mark.parametrize("job", ["saved_ranking_roundtrip", "top_rated_business_details"])
def test_a_saved_ranking_outlives_its_process_but_not_its_input(spark, tmp_path, job):
    table, stage = tmp_path / "review.parquet", tmp_path / "stage"
    business = [(f"b{i}", "1 Elm St", "List(Food)", None, i) for i in range(3)]
    spark.createDataFrame(business, "business_id string, full_address string, categories string, extra string, line_no long").write.parquet(f"{tmp_path}/business.parquet")
    _write_reviews(spark, table, ["5.0", "4.0", "1.0"])
    first = _run(job, tmp_path)
    assert first == "ROWS [('b0', 5.0), ('b1', 4.0)]"
    (save,) = stage.iterdir()
    (part,) = save.glob("part-*")
    written = part.stat().st_mtime_ns
    assert _run(job, tmp_path) == first
    assert list(stage.iterdir()) == [save] and part.stat().st_mtime_ns == written

    _write_reviews(spark, table, ["1.0", "4.0", "3.0"])
    assert _run(job, tmp_path) == "ROWS [('b1', 4.0), ('b2', 3.0)]"
    # Nothing but the saved rankings stays behind, although the jobs stopped their sessions.
    assert not list((tmp_path / "shared").glob("revlens/*"))


def test_replaced_single_files_and_filters_change_the_fingerprint(spark, tmp_path):
    _write_reviews(spark, tmp_path / "a", ["5.0", "4.0"])
    _write_reviews(spark, tmp_path / "b", ["5.0", "3.0", "1.0"])
    (source,), (other,) = ((tmp_path / name).glob("part-*") for name in "ab")
    single = tmp_path / "one file.parquet"
    single.write_bytes(source.read_bytes())
    read = lambda: spark.read.parquet(str(single))
    before = storage.fingerprint(read())
    assert storage.fingerprint(read()) == before != storage.fingerprint(read().filter("stars > 4"))
    single.write_bytes(other.read_bytes())
    assert storage.fingerprint(read()) != before
    rows = lambda stars: spark.createDataFrame([(stars,)], "stars string")
    assert storage.fingerprint(rows("1")) == storage.fingerprint(rows("1")) != storage.fingerprint(rows("2"))


def test_saved_lines_that_do_not_parse_are_written_out(spark, tmp_path):
    review = spark.createDataFrame([("r", "u", "b1", "4.0"), ("s", "u", "b2", "3.0")], "review_id string, user_id string, business_id string, stars string")
    save = lambda: listing_jobs.save_ranking(spark, listing_jobs.top_rated(review, 5), str(tmp_path))
    save()
    (folder,) = tmp_path.iterdir()
    (folder / "part-99999.txt").write_text("no tab here\nb3\t\nb4\tfour\n")
    assert sorted(tuple(r) for r in save()[0].collect()) == [("b1", 4.0), ("b2", 3.0)]
    (rejected,) = tmp_path.glob("*-rejected-*")
    assert sorted(tuple(r) for r in spark.read.parquet(str(rejected)).collect()) == [("b3\t", "no_value"), ("b4\tfour", "no_value"), ("no tab here", "no_tab")]


def test_brief_copies_are_removed_at_once(spark):
    with storage.stored_briefly(spark.range(3), "brief") as copy:
        (file,) = {f.rpartition("/")[0] for f in copy.inputFiles()}
        assert copy.count() == 3 and Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()
