"""Vector search and packing against plain versions, and piece encoding against the SentencePiece library."""

import os
import random
from collections import Counter

from revlens.llm import packing, pieces, vector_search


def test_top_k_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 16)
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(4)]) for i in range(120)] + [(200 + i, [3, 3, 3, 3]) for i in range(40)] + [(300, [1, 2]), (301, None), (302, [2**40] * 4)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.exact_top_k(table, table.filter("id % 5 = 0"), 5).collect()
    expected = set()
    for q, a in rows:
        if a and q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if b and i != q and len(a) == len(b))
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.exact_top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_ids_take_no_places(spark):
    # Three rows of the query itself score highest; 8 has two different vectors, which are two queries.
    rows = [(7, [9, 0])] * 3 + [(8, [0, 5]), (8, [5, 0])] + [(i, [i % 10, 1]) for i in range(20, 27)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(1)
    found = vector_search.exact_top_k(table, table.filter("id < 10"), 5).collect()
    assert {(r.rank, r.id) for r in found if r.query_id == 7} == {(1, 26), (2, 8), (3, 25), (4, 24), (5, 23)}
    assert sorted(r.rank for r in found if r.query_id == 8) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_unusable_vectors(spark):
    rows = [(1, [1.0]), (2, [float("nan")]), (3, [float("inf")]), (4, None), (5, [None])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    assert [r.id for r in table.filter(vector_search.usable(table["v"])).collect()] == [1]


def test_best_fit_takes_the_tightest_compatible_bin():
    items = [(8, "a", None), (7, "b", None), (3, "c", "x"), (2, "d", "x"), (2, "e", None)]
    # The 3 fills up the 7; the first 2 fills up the 8; for the second 2 nothing is left.
    assert packing.best_fit(items, 10, 1) == [(0, 0), (1, 0), (1, 7), (0, 8), (2, 0)]
    assert packing.best_fit([(3, None, "x"), (3, None, "x"), (3, "s", None), (3, "s", None)], 10, 1)[1][0] != 0


def test_packed_pieces_cover_documents_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(0, 250), rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, "c1", f"d{i}"]), "x") for i in range(300)] + [(1000, None, "a", None, "x"), (1000, 5, "a", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster string, bin_id string")
    packed = packing.pack(table, "doc_id", "n", "source", "cluster", capacity=100, per_source=2).collect()
    held, conflicts, total = Counter(), Counter(), Counter()
    facts = {r[0]: r for r in rows}
    for p in packed:
        total[p.doc_id] += p.size
        if p.size:
            held[p.bin_id] += p.size
            conflicts["source", p.bin_id, facts[p.doc_id][2]] += facts[p.doc_id][2] is not None
            conflicts["cluster", p.bin_id, facts[p.doc_id][3]] += facts[p.doc_id][3] is not None
        else:
            assert p.bin_id is None
    assert max(held.values()) <= 100 and set(total) == set(facts)
    assert all(total[i] == (facts[i][1] or 0) for i in facts)
    assert all(n <= (2 if key[0] == "source" else 1) for key, n in conflicts.items())


def test_pieces_are_those_of_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "  two  spaces ", "Hello, world! 12345", "日本語\n\tx", "a" * 300, "ünïcode Ñandú   ", "unbelievable internationalization", "\0 x", None]
    rng = random.Random(3)
    texts += ["".join(rng.choices("etaoin shrdluETA.,é1", k=400)) for _ in range(60)]
    # Words without a space, from just below the length that is treated on its own to very long ones.
    texts += ["".join(rng.choices(letters, k=k)) for letters in ("etaoin", "ab", "TheInG.é日\n", " a") for k in (62, 63, 64, 65, 3000)]
    texts += ["a" * 200_000 + " end"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    found = pieces.encode_documents(table, path, "doc_id").orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [list(r.pieces) for r in found] == [library.encode(t or "") for t in texts]
    assert all(r.restored for r in found)
