"""Jobs on tables that were loaded from text files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from revlens.plans import feed, users
from revlens.plans.load import load_text


def test_jobs_run_on_loaded_text(spark, tmp_path):
    # Made-up files: business a moved to Stanford in the second one, and a delivery brings c.
    texts = {
        "business/1.csv": "a::1 Elm StPalo Alto, CA::List(X)\n\nb::2 Oak StStanford, CA::List(Y)::more\n",
        "business/2.csv": "a::3 Elm StStanford, CA::List(X)\r\n",
        "review.csv": "r1::u1::a::4.0\nr2::u2::b:: 5\n\nr3::u3::a\nr4::u1::c::1\n",
        "users.csv": "u1::Ann B.::url\nu1::Ann B.::url\n\nu3\n",
        "later/business/batch-001/x.csv": "c::4 Fir StStanford, CA::List(Z)\nshort\n",
        "later/review/batch-001/x.csv": "r5::u3::b::2\n",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    root, path = str(tmp_path / "tables"), lambda name: str(tmp_path / name)
    inputs = path("business"), path("review.csv"), path("users.csv")
    load_text(spark, root, *inputs, deliveries=path("later"))
    named = users.ratings_in_place_named(spark, root, "Stanford").collect()
    assert sorted(map(tuple, named)) == [("u1", "Ann B.", "4.0"), ("u2", None, " 5")]
    after = feed.ratings_in_place_after_feed(spark, root, "Stanford").collect()
    assert sorted(map(tuple, after)) == [("u1", "1"), ("u1", "4.0"), ("u2", " 5"), ("u3", "2")]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        load_text(spark, root, *inputs)
