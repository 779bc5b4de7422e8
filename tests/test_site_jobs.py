"""Place names, experts, visits and published pages. All rows are made up for these tests."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from oracle import diff
from revlens import storage
from revlens.operators import walk
from revlens.plans import businesses, experts, pages
from revlens.streaming import visits

REVIEW = "review_id string, user_id string, business_id string, stars string"
BUSINESS = "business_id string, full_address string, categories string, extra string, line_no long"


def test_places_are_found_in_any_number_of_blocks(spark, monkeypatch):
    addresses = ["12 Alder Ln, Ste 4Uptown RowPalo Alto, CA 94301", "1 Elm StEast Palo Alto, CA", "Palo Alto", "9ÉvoraÓbidos, PT", "no comma 4Here", "1 A StX, Y, Z 1", None, "5 Oak StPalo Alto, CA"]
    business = spark.createDataFrame([(f"b{i}", a, None, None, i) for i, a in enumerate(addresses)], BUSINESS)
    review = spark.createDataFrame([("r1", "u", "b0", "4"), ("r2", "u", "b1", "2"), ("r3", "u", "b1", "x"), ("r4", "u", "zz", "5")], REVIEW)
    expected = {("Palo Alto", 4, 3, 2, 3.0), ("East Palo Alto", 1, 2, 1, 2.0), ("Óbidos", 1, 0, 0, None), ("X, Y", 1, 0, 0, None)}
    for block in (businesses.NAME_BLOCK, 2):
        monkeypatch.setattr(businesses, "NAME_BLOCK", block)
        assert {tuple(r) for r in businesses.summary_of_all_places(review, business).collect()} == expected
    assert businesses.summary_of_all_places(review, business.limit(0)).count() == 0


def test_expert_scores_solve_the_whole_system(spark):
    rng = random.Random(8)
    reviews = [(f"r{i}", f"u{min(rng.randrange(30), rng.randrange(30))}", f"b{rng.randrange(15)}", None) for i in range(150)]
    reviews += reviews[:9] + [("x1", "far", "island", "5"), ("x2", None, "b1", "5"), ("x3", "u1", None, "5")]
    business = [(f"b{i}", "1 StStanford, CA" if i < 3 else "2 StAustin, TX", None, None, i) for i in range(15)] + [("nobody", "3 StStanford, CA", None, None, 99)]
    found = {r.user_id: r for r in experts.experts_of(spark.createDataFrame(reviews, REVIEW), spark.createDataFrame(business, BUSINESS)).collect()}

    links = {(r[0], r[1], r[2]) for r in reviews if r[1] and r[2]}
    nodes = sorted({u for _, u, _ in links} | {b for _, _, b in links})
    weights = np.zeros((len(nodes), len(nodes)))
    for _, user, b in links:
        weights[nodes.index(user), nodes.index(b)] += 1
    weights += weights.T
    start = np.array([n in ("b0", "b1", "b2") for n in nodes], float)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0), 0.15 * start / start.sum())
    users = {n: (s, w) for n, s, w in zip(nodes, scores, weights.sum(axis=0)) if n in {u for _, u, _ in links}}
    assert found.keys() == users.keys() and found["far"].score == 0
    for name, (score, total) in users.items():
        assert found[name].reviews == total and found[name].score == pytest.approx(score, rel=1e-6, abs=1e-15)
    assert experts.experts_of(spark.createDataFrame(reviews, REVIEW), spark.createDataFrame(business, BUSINESS), "Nowhere").count() == 0


def test_links_stay_in_their_parts_while_expert_scores_settle(spark, monkeypatch):
    # A chain of users, each sharing one business with the next; only the first business is in the place.
    reviews = [(f"r{i}-{b}", f"u{i}", f"b{b}", None) for i in range(12) for b in (i, i + 1)]
    tables = spark.createDataFrame(reviews, REVIEW), spark.createDataFrame([("b0", "1 StStanford, CA", None, None, 1)], BUSINESS)
    found = []
    for least, links in ((1, 100), (1, 5), (7, 100)):
        monkeypatch.setattr(walk, "MIN_PARTS", least)
        monkeypatch.setattr(walk, "PART_LINKS", links)
        before = len(storage._written)
        found.append({r.user_id: r.score for r in experts.experts_of(*tables).collect()})
        assert len(storage._written) - before < 8  # not one for each round
    scores = [found[0][f"u{i}"] for i in range(12)]
    assert scores == sorted(scores, reverse=True) and 0 < scores[-1] < scores[0] / 100
    assert found[1] == pytest.approx(found[0], rel=1e-9) and found[2] == pytest.approx(found[0], rel=1e-9)


def test_visits_do_not_depend_on_how_events_arrive(spark, tmp_path):
    rng, noon = random.Random(9), datetime(2024, 5, 1, 12)
    events = [(i, noon + timedelta(minutes=15 * rng.randrange(300)), rng.randrange(4)) for i in range(120)]
    # 30 minutes apart is one visit, a moment more is two; midnight splits none; ids that repeat count once.
    events += [(900, noon, 50), (901, noon + timedelta(minutes=30), 50), (902, noon + timedelta(minutes=60, microseconds=1), 50), (901, noon + timedelta(minutes=5), 50)]
    events += [(910 + i, noon.replace(hour=0) + timedelta(minutes=25 * i - 200), 51) for i in range(16)] + [(1, None, 3), (2, noon, None)]
    expected = []
    for user in {e[2] for e in events} - {None}:
        mine, current = sorted((t, i) for i, t, u in events if u == user and t), []
        for at, i in mine:
            if current and at - current[-1][0] > timedelta(minutes=30):
                expected.append((user, current[0][0], current[-1][0], len({i for _, i in current})))
                current = []
            current.append((at, i))
        expected.append((user, current[0][0], current[-1][0], len({i for _, i in current})))
    rng.shuffle(events)
    folders = {"output": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"}
    schema = "event_id long, ts timestamp_ntz, user_id long"
    for start in range(0, len(events), 50):  # every part arrives after a restart, the last with rows that came before
        part = events[start : start + 50] + (events[:20] if start else [])
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(f"{tmp_path}/events.parquet")
        found = visits.visit_sessions(spark, str(tmp_path), max_files_per_trigger=1, **folders)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sorted(map(tuple, visits.visit_sessions(spark, str(tmp_path), **folders).collect())) == sorted(expected)


def test_pages_are_published_whole_and_batch_by_batch(spark, data_dir, tmp_path):
    root, state, output = f"{data_dir}/sf0.001", f"{tmp_path}/state", f"{tmp_path}/pages"
    early = pages.publish_pages(spark, root, state, output, through_batch=3)
    before = early.collect()
    (tmp_path / "pages" / "version-000000009-cut-short").mkdir()  # a version that was never completed
    stepped = pages.publish_pages(spark, root, state, output).collect()
    assert not diff(early.collect(), before) and diff(stepped, before)
    assert not diff(stepped, pages.business_pages(spark, root).collect())
    assert not diff(pages.published_pages(spark, output).collect(), stepped)
