"""URL judgement and neighbour search on small rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np

from lossledger.llm import neighbour_graph, queries, url_filter


def _classifier():
    rows = [(u, b) for urls, b in ((url_filter.BLOCKED_EXAMPLES, True), (url_filter.ALLOWED_EXAMPLES, False)) for u in urls]
    parts = [(u.split("/")[2], "/" + u.split("/", 3)[3].split("?")[0], b) for u, b in rows]
    return url_filter.UrlClassifier().fit(parts)


def test_rules_hosts_and_paths(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=/a": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://x.net/fr/9#top": ("x.net", "/fr/9", "net/fr/", "block"),
        "http://library.example.org?q=://": ("library.example.org", "", None, "allow"),
        "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(df, queries.URL_RULES, _classifier()).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert verdict in (None, found[i].verdict) and found[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(df.limit(0), queries.URL_RULES, _classifier()).count() == 0


def test_classifier_on_urls_it_has_not_seen():
    bad = ["grand-casino.example.org", "www.cheap-pills-24.example.net", "adult-films.example.org", "spam-farm.example.net"]
    good = ["www.botany.example.org", "m.harbour-news.example.net", "school.example.org", "blog.thesea.example.net"]
    scores = _classifier().score(bad + good, ["/en/1"] * 8)
    assert (scores[:4] > 0).all() and (scores[4:] < 0).all()


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[500:1500] = points[500] + rng.normal(scale=1e-3, size=(1000, 16))  # a crowd of near copies
    points[2000:2040] = points[2000]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [math.nan] * 16), (5300, [None] * 16), (5400, [1.0, 2.0]), (None, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest_neighbours(df, df.vec_id % 100 == 0, shard_rows=1200).collect()
    by_query = {q: [r for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 3000, 100)}
    assert {r.query_id for r in found} == set(by_query)
    hits = 0
    for q, got in by_query.items():
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        assert [r["rank"] for r in got] == list(range(1, 11)) and all(abs(r.score - far[r.vec_id]) < 1e-12 for r in got)
        assert [(r.score, r.vec_id) for r in got] == sorted((r.score, r.vec_id) for r in got)
        hits += len(set(best) & {r.vec_id for r in got})
    assert hits >= 0.9 * 10 * len(by_query)
    assert [r.vec_id for r in by_query[2000]] == list(range(2001, 2011))


def test_few_and_no_vectors(spark):
    rng = random.Random(0)
    df = spark.createDataFrame([(i, [rng.random(), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbour_graph.nearest_neighbours(df, df.vec_id == 0).count() == 3
    assert neighbour_graph.nearest_neighbours(df.limit(0), df.vec_id == 0).count() == 0


def test_very_long_and_short_vectors_have_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 4))
    points[100] *= 1e20
    points[200:220] *= 1e-25
    rows = [(i, p.tolist(), "x", 1) for i, p in enumerate(points)]
    df = spark.createDataFrame([*rows, rows[7], (7, rows[8][1], None, None)], "vec_id long, embedding array<double>, rank string, shard int")
    found = neighbour_graph.nearest_neighbours(df, df.vec_id % 100 == 0, k=400).collect()
    points[7] = min(points[7].tolist(), points[8].tolist())  # of several vectors under one id the least counts
    for q in (0, 100, 200):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = sorted((far[i], i) for i in range(300) if i != q)
        assert sorted((r.score, r.vec_id) for r in found if r.query_id == q) == best
