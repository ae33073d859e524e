"""Phrases whose words belong together, against a plain count, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lossledger.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, words array<int>"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "The", "of", "old", "river", "stone", "naïve", "東京", "a\x1cb", "x\x00", "(b)", "\xa0", "ÜBER"]
    fixed = ["new york city hall", "on the other hand", "ha ha ha ha ha", "river stone", "\t the  old"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(fixed) if rng.random() < .3 else " ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(9)]
        texts.append("".join(p + rng.choice([" ", ". ", ", ", "\n", "?!", "\r\n", "; "]) for p in parts))
    texts += [None, "", " \t ", "...", "one", "ha " * 3000, texts[0], texts[0]]
    rows = [(i, t, rng.choice(["en", "en", "de", None]), "x", "y", [1]) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[7], "fr", None, None, None)]


def _plainly(rows, longest, least, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = Counter()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {q[i:j] for q, b in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                    if j - i < len(q) and 100 * b >= 50 * f[q[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in absorbed:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out.update((lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.mark.parametrize("longest, most", [(3, 2000), (3, 7), (5, 2000), (2, 2000)])
def test_collocations_are_those_of_a_plain_count(documents, monkeypatch, longest, most):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 9_000)
    found = collocations.collocations(documents, longest=longest, most=most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert Counter(map(tuple, found.collect())) == _plainly(_rows(), longest, 10, most)


def test_waiting_edges_are_summed_up(monkeypatch):
    monkeypatch.setattr(collocations, "_WAITING_EDGES", 3)
    bucket = collocations._Bucket(2)
    for _ in range(9):
        bucket.add(pa.array(["a\nb", "a\n."]), pa.array([np.array([n], "<i8").tobytes() for n in (2, 1)]))
    rows = [r for batch in bucket.flows("en", 5) for r in batch.to_pylist()]
    assert [(r["phrase"], r["n"]) for r in rows] == [("a", 27), ("a b", 18)]


def test_large_counts_are_exact(spark, monkeypatch):
    rows = [("en", 1, "a", 3_000_000_019), ("en", 1, "b", 3_000_000_011), ("en", 2, "a b", 3_000_000_007)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    found, = collocations.collocations(counts).collect()
    assert found.score == 1_000_000 * 3_000_000_007 ** 2 // (3_000_000_019 * 3_000_000_011)


def test_no_phrases_without_texts(documents):
    assert collocations.collocations(documents.limit(0)).count() == 0
    assert collocations.collocations(documents.where(F.col("text").isNull())).count() == 0
