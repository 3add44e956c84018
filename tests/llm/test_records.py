"""Urls, vectors, personal data and preference pairs, on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import vector_search
from roadlens.llm.personal_data import KINDS, SpanModel, learn_spans, named_spans, redacted, settled_candidates, with_personal_data
from roadlens.llm.preference import preference_records, preference_turns
from roadlens.llm.rows import sample_rows
from roadlens.llm.url_filter import Rule, judge_urls


def test_url_parts_and_rules(spark):
    rules = [Rule("org", "/", "allow"), Rule("b.org", "/x/", "block")]
    urls = ["HTTP://A.B.org/x/1?q#f", "http://b.org", "http://bb.org/x/", "http://c.net?x://y/z", "b.org/x/", None, "", "http://b.org/x/1"]
    docs = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(docs, rules).collect()}
    assert found == {
        0: ("a.b.org", "/x/1", "b.org/x/"), 1: ("b.org", "", None), 2: ("bb.org", "/x/", "org/"), 3: ("c.net", "", None),
        4: ("", "", None), 5: ("", "", None), 6: ("", "", None), 7: ("b.org", "/x/1", "b.org/x/"),
    }
    assert judge_urls(docs.limit(0), rules).count() == 0


def test_templates_take_the_verdict_of_judged_pages(spark):
    rules = [Rule("s.net", f"/spam/{i}", "block") for i in range(1, 10)] + [Rule("s.net", f"/news/{i}", "allow") for i in range(1, 10)]
    urls = [f"http://s.net/{part}/{i}" for part in ("spam", "news") for i in range(100)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    unruled = {tuple(r) for r in found.where("rule is null").select(F.split("path", "/")[1], "verdict").distinct().collect()}
    assert unruled == {("spam", "block"), ("news", "allow")}


def test_without_judged_pages_every_page_is_allowed(spark):
    urls = [f"http://s{i % 3}.net/a/{i}" for i in range(30)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [Rule("org", "/", "allow")])
    assert {r["verdict"] for r in found.collect()} == {"allow"}


def test_templates_reach_as_deep_as_the_rules(spark):
    rules = [Rule("s.net", f"/a/b/c/d/{part}/{i}", verdict) for part, verdict in (("spam", "block"), ("news", "allow")) for i in range(1, 10)]
    urls = [f"http://s.net/a/b/c/d/{part}/{i}" for part in ("spam", "news") for i in range(100)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    unruled = {tuple(r) for r in found.where("rule is null").select(F.split("path", "/")[5], "verdict").distinct().collect()}
    assert unruled == {("spam", "block"), ("news", "allow")}


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE", 100)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    monkeypatch.setattr(vector_search, "SEEDS", 40)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(300)]
    odd = [(1000, None), (1010, [1.0, None, 0.0, 0.0]), (1020, [float("nan")] * 4), (None, [9.0] * 4), (1030, [float("inf")] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.top_matches(df, F.col("vec_id") % 50 == 0, 10).collect()))
    ints = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(v @ ints[q]), i) for i, v in ints.items() if i != q)[:10]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert got == want
    assert vector_search.top_matches(df.limit(0), F.lit(True)).count() == 0


def test_spans_are_learned_from_every_text(spark):
    # Made-up addresses, one in each of more texts than a small training set would hold.
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('write to user', id, '@mail.example') AS text")
    found = settled_candidates(docs).groupBy("order", "label").agg(F.sum("n")).collect()
    assert [tuple(r) for r in found] == [(0, 1.0, 25_000)]


def test_base_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = [
        "é𝄞 a@b.c_d@e.f and x@y 4111 1111-1111 1111.", "call +1 (017) 555-7713, +12 3", "at 1.2.3.4.5 or 1.2.3.999 or 001.002.003.004", None, "",
        "a" * 200_000, "1" * 200_000, "+" * 50_000, "m@n.o " * 300,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base_spans int")
    found = with_personal_data(docs, learn_spans(docs)).select("doc_id", "text", named_spans("base_spans").alias("spans"), redacted(spans="base_spans").alias("clean")).collect()
    found = {r["doc_id"]: r for r in found}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert found[0]["spans"] == ",".join(f"email:{m.start()}:{m.end()}" for m in email.finditer(texts[0])) + ",card:23:42"
    assert found[0]["clean"] == "é𝄞 [EMAIL][EMAIL] and x@y [CARD]."
    assert found[1]["spans"] == "phone:5:22"
    assert found[2]["clean"] == "at [IP].5 or 1.2.3.999 or [IP]"
    assert found[3]["clean"] is None and all(found[i]["spans"] == "" for i in (3, 4, 5, 6, 7))
    assert found[8]["clean"] == "[EMAIL] " * 300


def test_model_adds_loose_spans_only_beside_strict_ones(spark):
    always = SpanModel([1.0], [1.0], {KINDS.index("phone"): 0.5})
    docs = spark.createDataFrame([("call 017 555 7713 now or +1 017 555 7713",)], "text string")
    assert with_personal_data(docs, always).select(named_spans("personal_spans")).first()[0] == "phone:5:17,phone:25:40"


def test_only_strict_matches_that_hold_block_added_spans(spark):
    # Made-up addresses and numbers.
    always = SpanModel([1.0], [1.0], {KINDS.index("email"): 0.5, KINDS.index("phone"): 0.5})
    texts = [
        "card 4111 1111 1111 1111, call (555) 123-4567 or write ann22 (at) b33.org",
        "no card 4111 1111 1111 1112, mail 41111111111111112 (at) b.org",
        "call +49 30/1234567 but not +12 345678",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = with_personal_data(docs, always).orderBy("n").select(redacted()).collect()
    assert [r[0] for r in found] == [
        "card [CARD], call [PHONE] or write [EMAIL]",
        "no card 4111 1111 1111 1112, mail [EMAIL]",
        "call [PHONE] but not +12 345678",
    ]


def test_samples_stay_small_beside_many_copies(spark):
    rows = spark.range(3000).select(F.when(F.col("id") >= 1000, F.col("id")).alias("key"), F.when(F.col("id") >= 1000, F.lit("a")).alias("text"))
    found = [sorted(map(tuple, sample_rows(rows.repartition(n), 300).collect()), key=str) for n in (1, 5)]
    assert found[0] == found[1] and 120 < len(found[0]) < 280
    assert sample_rows(rows, 5000).count() == 2001
    assert sample_rows(rows.limit(0), 10).count() == 0


def test_samples_have_rows_of_each_value(spark):
    rare = F.when(F.col("id") < 3, "rare").when(F.col("id") < 3000, "copied").otherwise("common")
    rows = spark.range(9000).select(rare.alias("lang"), F.when(F.col("id").between(100, 2999), 0).otherwise(F.col("id")).alias("key"))
    found = {r["lang"]: r["count"] for r in sample_rows(rows, 200, "lang").groupBy("lang").count().collect()}
    assert found["rare"] == 3 and found["copied"] == 98 and 120 < found["common"] < 280


@pytest.fixture
def turns(spark):
    # Made-up chats.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "why?"), ("assistant", "because")]
    rows = [(1, side, i, role, text if side == "chosen" or i < 3 else "no") for side in ("chosen", "rejected") for i, (role, text) in enumerate(talk)]
    rows += [(2, "chosen", 0, "user", "a"), (2, "rejected", 0, "user", "b"), (3, "chosen", 0, "user", None), (3, "rejected", 0, "user", ""), (None, "chosen", 0, "user", "x")]
    return spark.createDataFrame(rows + rows[:2], "pair_id long, side string, turn long, role string, text string")


def test_common_turns_become_one_prompt(turns):
    found = {r["pair_id"]: r for r in preference_records(preference_turns(turns, "{role}:", ";")).collect()}
    assert found[1]["prompt"] == "user:hi;assistant:hello;user:why?;"
    assert [tuple(t) for t in found[1]["chosen"]] == [("assistant:because;", True)]
    assert [tuple(t) for t in found[1]["rejected"]] == [("assistant:no;", True)]
    assert found[2]["prompt"] == "" and [tuple(t) for t in found[2]["rejected"]] == [("user:b;", False)]
    assert found[3]["prompt"] == "user:;" and found[3]["chosen"] == []
    assert set(found) == {1, 2, 3}


def test_turns_that_share_a_number_all_stay(spark):
    # Made-up chats.
    both = [(0, "user", "hi"), (0, "assistant", "yes"), (0, "assistant", "yes, sure"), (0, "user", "hi")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in [*both, (1, "user", "why?"), (None, "user", "so?"), (None, "assistant", "well")]]
    rows += [(1, "chosen", 1, "assistant", "because"), (1, "rejected", 1, "assistant", "no")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found = preference_records(preference_turns(turns, "{role}:", ";")).first()
    assert found["prompt"] == "assistant:yes;assistant:yes, sure;user:hi;"
    for side, answer in (("chosen", "because"), ("rejected", "no")):
        assert [t["text"] for t in found[side]] == [f"assistant:{answer};", "user:why?;", "assistant:well;", "user:so?;"]
