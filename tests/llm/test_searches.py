"""Searches of a corpus for given texts, against plain versions on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lossledger.llm import decontaminate, queries, ranked_search

SCHEMA = "doc_id long, text string, item_id string, score int, matches int, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def _items() -> list[tuple]:
    rng = random.Random(8)
    some = ["the", "of", "River", "stone", "Über", "don't", "ha", "7", "東京", "bridge"]
    items = [(i, " ".join(rng.choices(some, k=rng.randrange(12, 40))) + f" only{i}.") for i in range(12)]
    items += [(20, "short item here"), (21, "ha " * 25), (22, None), (23, "?! ..."), (24, ""), (None, "item without a number")]
    return [*items, items[2], (30, items[2][1]), (31, items[3][1] + " and " + items[4][1])]


def _documents() -> list[tuple]:
    """Texts with whole items, parts of items, near misses, long runs of one word, NULLs and repeated rows."""
    rng = random.Random(9)
    some = ["the", "of", "river", "stone", "other", "words", "ha", "7", "東京", "über", "bridge", "don't"]
    items = [t for _, t in _items() if t]
    texts = [" ".join(rng.choices(some, k=rng.randrange(1, 80))) for _ in range(40)]
    for n in range(60):
        words = rng.choice(items).split()
        start = rng.randrange(max(1, len(words) - 9))
        part = " ".join(words[start:start + rng.randrange(8, 30)])
        texts.append(f"{rng.choice(texts[:40])} {part.upper() if n % 3 else part}\n{rng.choice(texts[:40])}")
    texts += [None, "", " \n ", "ha " * 400, "ha " * 9, "SHORT, item - here", " ".join(rng.choices(some, k=20_000)) + " " + items[0]]
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return [*rows, rows[50], (None, texts[50], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(_items(), "item_id long, text string").withColumn("doc_id", F.lit("clash"))


def _windows(size=10):
    found = {}
    for i, text in _items():
        words = _words(text)
        for j in range(max(len(words) - size, 0) + 1 if words else 0):
            found.setdefault(tuple(words[j:j + size]), set()).add(i)
    return found


def _plainly_hit(text, windows):
    words, hit, items = _words(text), set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if own := windows.get(tuple(words[i:i + size])):
                hit.update(range(i, i + size))
                items |= own
    return len(words), len(hit), items


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_matches_cover_every_window(documents, benchmark, block_bytes):
    windows = _windows()
    found = decontaminate.verbatim_matches(documents, benchmark, block_bytes=block_bytes)
    got = Counter((r.doc_id, r.n_words, r.n, frozenset(m.item_id for m in r.matches)) for r in
                  found.withColumn("n", decontaminate.words_hit(F.col("matches"))).collect())
    want = Counter((i, n, hit, frozenset(items)) for i, text, *_ in _documents()
                   for n, hit, items in [_plainly_hit(text, windows)])
    assert got == want


def test_matches_are_verbatim_and_cannot_grow(documents, benchmark):
    texts = {i: _words(t) for i, t, *_ in _documents() if i is not None}
    items = {i: _words(t) for i, t in _items()}
    for row in decontaminate.verbatim_matches(documents.where("doc_id is not null"), benchmark).collect():
        for m in row.matches:
            text, item, a, b = texts[row.doc_id], items[m.item_id], m.start, m.item_start
            assert text[a:a + m.words] == item[b:b + m.words] and m.words >= min(10, len(item))
            if len(item) >= 10:
                assert not (a and b and text[a - 1] == item[b - 1])
                assert text[a + m.words:a + m.words + 1] != item[b + m.words:b + m.words + 1] or b + m.words == len(item)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_contaminated_documents_go(documents, benchmark, block_bytes):
    windows = _windows()
    kept = decontaminate.remove_contaminated(documents, benchmark, block_bytes=block_bytes)
    assert kept.schema == documents.schema
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in _documents() if not _plainly_hit(r[1], windows)[1])
    assert decontaminate.remove_contaminated(documents, benchmark.limit(0)).count() == documents.count()
    assert decontaminate.remove_contaminated(documents.limit(0), benchmark).count() == 0


def test_report_of_contaminated_documents(spark, documents, benchmark, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    windows = _windows()
    want = Counter()
    for i, text, *_ in _documents():
        n, hit, items = _plainly_hit(text, windows)
        named = sorted(str(item) for item in items if item is not None)
        want[i, n, hit, len(items), hashlib.sha256(",".join(named).encode()).hexdigest(), hit > 0] += 1
    assert Counter(map(tuple, queries.contaminated_documents(spark, scratch_dir).collect())) == want
    benchmark.limit(0).write.mode("overwrite").parquet(f"{scratch_dir}/benchmark.parquet")
    clean = queries.contaminated_documents(spark, scratch_dir)
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in clean.collect()) == Counter(
        (i, len(_words(t)), 0, False) for i, t, *_ in _documents())


def _plainly_ranked(documents, items, k):
    texts = [(i, Counter(_words(t))) for i, t, *_ in documents]
    lengths = [sum(c.values()) for _, c in texts if c]
    holding = Counter(term for _, c in texts for term in c)
    rows = Counter()
    for item, text in items:
        scored = []
        for i, c in texts:
            m = 25 + 75 * sum(c.values()) * len(lengths) // sum(lengths)
            score = sum(times * math.floor(1000 * math.log((2 * len(lengths) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, times in Counter(_words(text)).items() if c[t])
            if score:
                scored.append((-score, i is None, i, score))
        rows.update((item, rank, i, score) for rank, (*_, i, score) in enumerate(sorted(scored)[:k], 1))
    return rows


@pytest.mark.parametrize("k, block_bytes", [(10, 1 << 20), (3, 700), (500, 1 << 20)])
def test_ranked_search_finds_the_best(spark, documents, benchmark, k, block_bytes):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")  # several shards a task
    try:
        found = ranked_search.best_documents(documents, benchmark, k, block_bytes=block_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(map(tuple, found.collect())) == _plainly_ranked(_documents(), _items(), k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_ranked_search_without_rows(documents, benchmark):
    assert ranked_search.best_documents(documents.limit(0), benchmark).count() == 0
    assert ranked_search.best_documents(documents, benchmark.limit(0)).count() == 0
    assert ranked_search.best_documents(documents.where("text is null"), benchmark).count() == 0
