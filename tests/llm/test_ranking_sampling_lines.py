"""Ranked search, resampling and common lines against plain versions, with odd rows. All texts are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from revlens.llm import common_lines, lexical_search, queries, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(seed, count):
    rng = random.Random(seed)
    words = ["the", "Of", "tide-pool", "río", "x1", "ÄB", "long" * 30, "a", "b", "c\n", "\x00", "…"]
    return [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 60]))) for _ in range(count)]


# ---------------------------------------------------------------- ranked search


def _plain_search(documents, items, k):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    counted = [(i, terms(text)) for i, text in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * total // length
            weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c), i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k])]
    return sorted(found)


def test_search_finds_the_best_documents_with_ties(spark, monkeypatch):
    for name, value in {"ITEM_BLOCK": 7, "ITEM_TILE": 3, "DOCUMENT_TILE": 8, "TERM_TILE": 2, "PART": 40, "MERGE_WIDTH": 2}.items():
        monkeypatch.setattr(lexical_search, name, value)
    documents = list(enumerate(_texts(1, 80))) + [(200 + i, "the río x1") for i in range(30)] + [(300, None), (301, ""), (None, "the río")]
    items = list(enumerate(_texts(2, 20))) + [(50, "río"), (51, None), (52, "unheard"), (53, "the x1")]
    table = spark.createDataFrame([(i, text, 1.0) for i, text in documents], "id long, text string, score double").repartition(5)
    found = lexical_search.ranked_search(table, spark.createDataFrame(items + items[:3], "id long, text string"), 4)
    assert sorted(tuple(r) for r in found.collect()) == _plain_search(documents, items, 4)


def test_search_of_empty_tables(spark):
    table = spark.createDataFrame([(1, "one")], "id long, text string")
    assert lexical_search.ranked_search(table.limit(0), table, 3).count() == 0
    assert lexical_search.ranked_search(table, table.limit(0), 3).count() == 0


# ---------------------------------------------------------------- resampling


def test_run_hashes_are_the_crc_of_the_joined_words():
    words = [b"a", "río".encode(), b"x" * 63, b"y" * 64, b"z" * 5000, b"end"]
    for count, found in enumerate(resampling.word_runs(words, 4), 1):
        assert found.tolist() == [crc32(b" ".join(words[i : i + count])) for i in range(len(words) - count + 1)]
    assert [x.tolist() for x in resampling.word_runs([], 2)] == []


def _plain_resampling(documents, target, percent, min_words, longest, buckets):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = lambda w: [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    everywhere, wanted = (Counter(b for text in texts for b in runs(words(text))) for texts in ([t for _, t in documents], target))
    ahead, behind = everywhere.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * ahead / ((everywhere[b] + 1) * behind))) for b in range(buckets)}
    rows, enough = [], []
    for i, text in documents:
        w = words(text)
        found = runs(w)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        enough += [(-rows[-1][3], -1 if i is None else i)] if len(w) >= min_words else []
    ranks = {i: rank + 1 for rank, (_, i) in enumerate(sorted(enough)[: len(enough) * percent // 100])}
    return Counter((*row, ranks.get(-1 if row[0] is None else row[0])) for row in rows)


def test_resampling_equals_a_plain_count(spark, monkeypatch):
    documents = list(enumerate(_texts(3, 90))) + [(500, None), (501, ""), (None, "a b c d e f g h")]
    target = _texts(4, 5) + [None]
    table = spark.createDataFrame([(i, text, "x") for i, text in documents], "doc_id long, text string, bucket string").repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for part in (resampling.PART, 50):  # texts are cut between words, which must not lose or repeat a run
        monkeypatch.setattr(resampling, "PART", part)
        found = resampling.resample(table, wanted, "doc_id", percent=40, min_words=5, longest=3, buckets=97)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert Counter(tuple(r) for r in found.collect()) == _plain_resampling(documents, target, 40, 5, 3, 97)


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "one two three")] * 4, "doc_id long, text string")
    found = resampling.resample(table, table.limit(0), "doc_id", percent=50, min_words=1)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2]
    assert resampling.resample(table.limit(0), table, "doc_id").count() == 0


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choices(words, k=40))
    sea, law = ["tide", "reef", "gull", "kelp", "foam"], ["court", "clause", "lien", "writ", "deed"]
    table = spark.createDataFrame([(i, text(sea if i % 2 else law)) for i in range(400)], "doc_id long, text string")
    drawn = resampling.resample(table, spark.createDataFrame([(text(sea),)], "text string"), "doc_id").filter("rank IS NOT NULL")
    assert np.mean([r.doc_id % 2 for r in drawn.collect()]) > 0.8


# ---------------------------------------------------------------- common lines


def _plain_lines(documents, min_chars=10, min_documents=2):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    first = lambda i: (i is None, i or 0)
    holders = {}
    for i, text in documents:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    rows = []
    for i, text in documents:
        lines = (text or "").split("\n")
        common = lambda k: len(k) >= min_chars and len(holders[k]) >= min_documents and min(holders[k], key=first) != i
        kept = [line for line in lines if not common(key(line))]
        rows.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(rows)


def test_common_lines_stay_in_the_first_document_only(spark):
    rng = random.Random(6)
    lines = ["All rights reserved", "\t ALL RIGHTS reserved\r", "short", "ÀÉ ten chars", "àé ten chars", "", " ", "exactly 10", "nine char", *(f"line number {i}" for i in range(12))]
    documents = [(i, "\n".join(rng.choices(lines, k=rng.randrange(7)))) for i in range(60)]
    documents += [(3, "All rights reserved"), (3, "All rights reserved"), (90, None), (91, ""), (92, "\n\n"), (None, "exactly 10\nline number 3"), (None, "exactly 10")]
    documents += [(93, "\n".join(["only here, twice"] * 2 + lines * 300))]
    table = spark.createDataFrame([(i, text, "mine") for i, text in documents], "doc_id long, text string, kept string").repartition(4)
    for limits in ({}, {"min_chars": 5, "min_documents": 4}):
        found = common_lines.drop_common_lines(table, "doc_id", **limits)
        assert {r.document.kept for r in found.collect()} == {"mine"}
        assert Counter((r.document.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()) == _plain_lines(documents, **limits)
    assert common_lines.drop_common_lines(table.limit(0), "doc_id").count() == 0


# ---------------------------------------------------------------- over stored tables


def test_stored_tables_are_searched_drawn_from_and_cleaned(spark, tmp_path):
    documents = [(i, text) for i, text in enumerate(_texts(7, 60))] + [(70, "shared footer line\nown text"), (71, "Shared footer line"), (72, None)]
    items = list(enumerate(_texts(8, 6)))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ranked = queries.ranked_documents(spark, str(tmp_path))
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in ranked.collect()) == _plain_search(documents, items, 10)
    drawn = queries.resampled_documents(spark, str(tmp_path))
    assert Counter(tuple(r) for r in drawn.collect()) == _plain_resampling(documents, [text for _, text in items], 25, 20, 2, 10_000)
    cleaned = Counter(tuple(r) for r in queries.documents_without_common_lines(spark, str(tmp_path)).collect())
    assert cleaned == Counter((*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in _plain_lines(documents).elements())
