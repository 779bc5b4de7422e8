"""The secret scan, URL rules and chat renderings. All credentials and messages here are made up for the tests."""

import random

from pyspark.sql import functions as F

from revlens.llm import chat_format, secret_scan, url_filter


def test_patterns_give_code_point_positions(spark):
    rows = [
        (1, "é password = 'abc123' x", "x"), (2, "token: ab, token=token:abcdefgh", "x"), (3, "AKIA" + "A1" * 8 + " " + "0a" * 12, "x"),
        (4, None, "x"), (5, "", "x"), (6, "API_KEY=" + "0f" * 20, "x"), (7, "AKIA" + "A" * 15, "x"),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, base string"), "doc_id")
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.span_text(F.col("base")).alias("s")).collect()}
    assert spans == {1: "assign:2:20", 2: "", 3: "access:0:20,hex:21:45", 4: "", 5: "", 6: "assign:0:48,hex:8:48", 7: ""}


def test_random_tokens_are_added_and_identifiers_are_not(spark):
    rng = random.Random(8)
    odd = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    words = ["read", "table", "customer", "address", "maximum", "connection", "count", "international", "partition", "filter", "message", "history"]
    names = [rng.choice(["_", ""]).join(rng.sample(words, 4)) for _ in range(150)]
    rows = [(i, " ".join(rng.choices(names, k=12))) for i in range(100)] + [(100 + i, f"secret={odd(200)}") for i in range(100)] + [(200, f"see {odd(40)} there")]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert not any(found[i].added for i in range(200) if i in found)
    assert [(s.start, s.end) for s in found[200].added] == [(4, 44)]


def test_masks_cover_overlapping_spans_once(spark):
    row = spark.range(1).select(F.lit("é secret=abcdef end").alias("t"), F.expr(f"CAST(array((2, 0, 15), (9, 2, 15)) AS {secret_scan.SPANS})").alias("s"))
    assert row.select(secret_scan.mask_spans(F.col("t"), F.col("s"))).first()[0] == "é [SECRET] end"


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "block"), ("a.com", "/x/", "allow"), ("a.com", "/x/yz", "block"), ("b.org", "", "block"), ("b.org", "", "block"), (None, "/", "block")]
    cases = {
        "http://A.com/x/1": ("a.com/x/", "allow"), "http://w.a.com/x/yz1": ("a.com/x/yz", "block"), "http://ba.com/x/": ("com/", "block"), "http://a.com": (None, "allow"),
        "http://b.org?q": ("b.org", "block"), "b.org/": (None, "allow"), None: (None, "allow"), "://a.com/x#/": ("com/", "block"), "http:///x": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id").collect()
    assert sorted((r.page_id, r.rule, r.verdict) for r in judged if r.rule) == sorted((i, *v) for i, v in enumerate(cases.values()) if v[0] for _ in "12")
    assert len(judged) == 2 * len(cases)
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), "page_id").filter("verdict = 'allow'").count() == len(judged)


def test_each_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hé"), (1, 3, "ann", None), (1, 3, "ann", None), (2, 0, "system", "x"), (3, None, None, "?")]
    found = {(r.conv_id, r.speaker): r for r in chat_format.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "conv_id").collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, None), (3, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\nHé<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.targets] == ["Hi < |im_end|><|im_end|>\n", "<|im_end|>\n"]
    assert [found[1, "bob"].text[s.start : s.end] for s in found[1, "bob"].targets] == ["Hé<|im_end|>\n"]
    assert found[2, None].targets == []


def test_long_dialogues_are_cut_by_position_for_all_speakers(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_TURNS", 4)
    # Turn numbers like timestamps; "cy" speaks only once, at the start.
    rows = [(1, 1_700_000_000 + 997 * i, "cy" if i == 0 else "ab"[i % 2], f"m{i:02}") for i in range(10)]
    rows += [rows[3], (2, 5_000, "a", "x"), (2, 90_000, "b", "y")]
    found = chat_format.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "conv_id").collect()
    assert {(r.conv_id, r.part, r.speaker) for r in found} == {(1, p, s) for p in range(3) for s in ("a", "b", "cy")} | {(2, 0, "a"), (2, 0, "b")}
    assert len(found) == 11
    texts = {r.part: [line[:3] for line in r.text.split("\n") if line.startswith("m")] for r in found if (r.conv_id, r.speaker) == (1, "cy")}
    assert texts == {p: [f"m{i:02}" for i in range(10)][4 * p : 4 * p + 4] for p in range(3)}


def test_parts_join_to_whole_dialogues(spark, monkeypatch):
    rows = [(1, i, "abc"[i % 3] if i else "system", "é" * (i % 5)) for i in range(40)] + [(2, 0, "system", "x"), (None, 0, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    uncut = {(r.conv_id, r.speaker, r.text, tuple(r.targets)) for r in chat_format.perspectives(turns, "conv_id").collect()}
    monkeypatch.setattr(chat_format, "PART_TURNS", 3)
    parts = chat_format.perspectives(turns, "conv_id")
    assert parts.count() > len(uncut)
    joined = chat_format.whole_dialogues(parts, "conv_id").collect()
    assert {(r.conv_id, r.speaker, r.text, tuple(r.targets)) for r in joined} == uncut and len(joined) == len(uncut)


def test_very_long_texts_are_scanned_whole(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secret = "".join(rng.choices(letters, k=3000))
    dense = "".join(f"é secret={''.join(rng.choices(letters, k=8))}, " for _ in range(20_000))
    rows = [(1, dense + secret), (2, "read_the_table " * 50), (3, "read_the_table " * 50)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(table, "doc_id")
    masked = table.join(found, "doc_id").select("doc_id", secret_scan.mask_spans(F.col("text"), F.concat("base", "added")).alias("text"), "base", "added").collect()
    texts = {r.doc_id: r for r in masked}
    assert len(texts[1].base) == 20_000 and [(s.start, s.end) for s in texts[1].added] == [(len(dense), len(dense) + 3000)]
    assert texts[1].text == "é [SECRET], " * 20_000 + "[SECRET]" and texts[2].text == rows[1][1]
