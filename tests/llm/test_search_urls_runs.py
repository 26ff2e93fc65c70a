"""Ranked search, address rules and periodic runs against brute force, on small tables with odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from helixframe.llm import ranked_search
from helixframe.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from helixframe.llm.ranked_search import best_documents
from helixframe.llm.url_filter import fit_url_model, judge_urls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, k):
    found = {d: _terms(t) for d, t in docs}
    n_docs, n_terms = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    docs_with = Counter(w for c in found.values() for w in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, held in found.items():
            m = 75 + 25 * sum(held.values()) * n_docs // n_terms
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs_with[w] + 1)))
                        * (10**9 * held[w] // (1000 * held[w] + 12 * m)) for w, r in _terms(text).items() if w in held)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("postings", [1 << 20, 50])
def test_search_equals_scoring_all_documents(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "éa", "漢字"]
    share = 1 / np.arange(1, len(vocabulary) + 1)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=share / share.sum()))

    # made up for this test: copies for ties, nothing, no terms, one very long text
    docs = [(i, text(rng.integers(1, 40))) for i in range(150)] + [(200, None), (201, ""), (202, "--"), (203, text(5000))]
    docs += [(300 + i, docs[7][1]) for i in range(30)]
    items = [("a", docs[7][1]), ("b", text(30)), ("c", "w1 W1 w1-w59"), ("d", "nowhere"), ("e", None), ("f", "")]
    table = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id long, text string, item_id string, rank int")
    asked = spark.createDataFrame([*items, items[1]], "item_id string, text string")
    got = [tuple(r) for r in best_documents(table.repartition(3), asked, k=10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _ranked(docs, items, 10)
    assert best_documents(table.limit(0), asked).count() == 0
    assert best_documents(table, asked.limit(0)).count() == 0


def test_rules_come_before_the_classifier(spark):
    # made-up addresses
    good = [(f"https://news{i}.example.org/story/{i}", False) for i in range(200)]
    bad = [(f"http://buy-pills{i}.example.org/offer?id={i}", True) for i in range(200)]
    model = fit_url_model(spark.createDataFrame([*good[::2], *bad[::2], (None, True), (good[1][0], None)], "url string, blocked boolean"))
    rules = [("org/", "allow"), ("shop.org/", "block"), ("www.shop.org/en/", "allow")]
    held_out = spark.createDataFrame([*good[1::2], *bad[1::2]], "url string, blocked boolean")
    judged = judge_urls(held_out, [], model)
    assert judged.where("(verdict = 'block') != blocked or rule is not null").count() == 0
    cases = [(None, "", "", None), ("example.com/x", "", "", None), ("http://WWW.Shop.ORG/en/x?a=://b", "www.shop.org", "/en/x", "www.shop.org/en/"),
             ("http://shop.org/en/", "shop.org", "/en/", "shop.org/"), ("http://myshop.org/#/", "myshop.org", "/", "org/"),
             ("http://org", "org", "", None), ("http://É.net/" + "a" * 200_000, "É.net", "/" + "a" * 200_000, None)]
    table = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    rows = judge_urls(table, rules, model).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in rows] == cases
    assert [r["verdict"] for r in rows[2:5]] == ["allow", "block", "allow"]
    assert judge_urls(table.limit(0), rules, model).count() == 0
    with pytest.raises(ValueError, match="already"):
        judge_urls(table.withColumnRenamed("page_id", "host"), rules, model)
    with pytest.raises(ValueError, match="both classes"):
        fit_url_model(held_out.where("blocked"))


def _all_runs(words):
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(6, 4 * lag):
                found.setdefault((start, end + lag - start), lag)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_scan_of_all_periods():
    rng = np.random.default_rng(5)
    for _ in range(300):
        texts = []
        for _ in range(rng.integers(1, 4)):
            parts = [np.tile(rng.integers(0, rng.choice([1, 2, 3, 50]), rng.integers(0, 9)), rng.choice([1, 3, 4, 9]))
                     for _ in range(rng.integers(0, 7))]
            texts.append(np.concatenate([*parts, parts[-1][:2]]) if parts else np.zeros(0))
        bounds = np.cumsum([0, *map(len, texts)])
        expected = [(s + b, n, q) for t, b in zip(texts, bounds, strict=False) for s, n, q in _all_runs(t.tolist())]
        assert find_runs(np.concatenate(texts).astype(np.int64), bounds).tolist() == [list(map(int, r)) for r in expected]


def test_repeated_periods_go(spark):
    texts = [None, "", " ", "a a a a a", "a a  a\na a a", "x " + "b C " * 5 + "b y", "A a " * 3, "one two three", "q r s " * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    found = collapse_runs(docs)
    rows = found.orderBy("doc_id").collect()
    assert [r["collapsed"] for r in rows] == ["", "", "", "a a a a a", "a", "x b C y", "A a A a A a", "one two three", "q r s"]
    assert [[tuple(x) for x in r["runs"]] for r in rows[4:6]] == [[(0, 6, 1)], [(1, 11, 2)]]
    best = summarize_runs(found).orderBy("doc_id").collect()[5]
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (1, 1, 11, 2, 5500)
    assert collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="already"):
        collapse_runs(docs, runs="start")
