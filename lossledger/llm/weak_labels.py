"""A quality classifier learnt without labels.

Several simple heuristics look at each document, and each may call it good, bad
or abstain. Expectation maximisation finds how often each heuristic is right
from where they agree, and so how likely every combination of votes means a good
document. These posteriors are the labels for a linear scorer on hashed shapes
of words, which also judges documents on which the heuristics disagree or abstain.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.tokens import Remembered
from lossledger.session import checkpoint_dir

#: Very frequent short words of the languages expected.
FUNCTION_WORDS = frozenset(
    b"the of and to in is that it for on was with be as at by "
    b"der die das und ist von zu den mit nicht ein eine auf "
    b"le la les de des et est un une que dans pour "
    b"el los las que en por con una del para se".split())
#: Hashed features of the scorer.
FEATURES = 1 << 12
#: Documents the scorer is fitted on, chosen by a hash of their ids; with fewer it is fitted on all.
FIT_ROWS = 10_000

HEURISTICS = ("symbols", "repeated_neighbours", "distinct_words", "capitals", "sentence_ends", "function_words", "length")
_RUNS = re.compile(rb"([a-z\x80-\xff]+)|([A-Z]+)|([0-9]+)|([^A-Za-z0-9\x80-\xff]+)")


def _vote(value: float, good: tuple[float, float], fair: tuple[float, float]) -> int:
    """1 inside the good range, 0 (no opinion) inside the fair one, else -1."""
    return 1 if good[0] <= value <= good[1] else 0 if fair[0] <= value <= fair[1] else -1


def votes(words: list[bytes]) -> tuple[int, ...]:
    """What each of HEURISTICS says about a text of these words."""
    n = len(words)
    if not n:
        return (0,) * (len(HEURISTICS) - 1) + (-1,)
    text = b"".join(words)
    share = lambda chars: sum(map(text.count, chars)) / n
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    ends = sum(w[-1] in b".!?" for w in words) / n
    return (_vote(share((b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")), (0, 0.02), (0, 0.1)),
            _vote(sum(map(bytes.__eq__, words, words[1:])) / n, (0, 0.03), (0, 0.1)),
            _vote(len(set(words)) / n ** 0.9, (0.45, 9), (0.3, 9)),
            _vote(capitals / len(text), (0, 0.08), (0, 0.2)),
            _vote(ends, (0.02, 0.3), (0.005, 0.5)),
            _vote(sum(map(FUNCTION_WORDS.__contains__, words)) / n, (0.08, 0.7), (0.03, 0.9)),
            _vote(n, (40, 1e9), (15, 1e9)))


def word_shape(word: bytes) -> bytes:
    """Runs of small letters, capitals and digits as one sign each, other signs as they are, up to two of a run."""
    return b"".join(b"a" if m[1] else b"A" * min(2, len(m[2])) if m[2] else b"0" if m[3] else m[4][:2]
                    for m in _RUNS.finditer(word))[:12]


def shape_features(words: list[bytes], shapes: Remembered) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their shares: shapes, pairs of shapes, and repetition."""
    ids = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
    pairs = (ids[:-1] * 31 + ids[1:] * 7 + 5) % FEATURES
    repeated = np.array([2 * sum(map(bytes.__eq__, words, words[1:])), len(words) - len(set(words))])
    at, counts = np.unique(np.concatenate([ids, pairs]), return_counts=True)
    at, counts = np.r_[at, FEATURES, FEATURES + 1], np.r_[counts, repeated] / max(1, len(words))
    return at.astype("<u2"), counts.astype("<f4")


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance that a document with each vote pattern is good, by expectation maximisation.

    Heuristics are taken as independent given the document's class. They start
    out as right rather than wrong, which decides which class is the good one.
    """
    seen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, heuristic, vote
    good = np.clip(0.5 + 0.5 * patterns.mean(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        logs = []
        for belief in (good, 1 - good):
            weight = belief * counts
            said = np.einsum("p,phv->hv", weight, seen) + 1.0
            said /= said.sum(axis=1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("phv,hv->p", seen, np.log(said)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            return new
        good = new
    return good


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    if not rows:
        return np.zeros(FEATURES + 3)
    at = np.concatenate([a for a, _ in rows]).astype(np.int64)
    value = np.concatenate([v for _, v in rows]).astype(float)
    row = np.repeat(np.arange(len(rows)), [len(a) for a, _ in rows])
    weights, speed = np.zeros(FEATURES + 3), np.full(FEATURES + 3, 1e-8)
    for _ in range(rounds):
        margin = np.bincount(row, weights[at] * value, len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels
        slope = np.bincount(at, error[row] * value, len(weights)) / len(rows) + 1e-5 * weights
        slope[-1] = error.mean()
        speed += slope * slope
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def score_quality(documents: DataFrame, fit_rows: int = FIT_ROWS, threshold: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, weak_label, quality, kept`` for every row of ``documents``.

    ``weak_label`` is the posterior of the document's votes, ``quality`` the scorer's
    chance that it is good, and ``kept`` whether that reaches ``threshold``. A NULL,
    empty or blank text is judged as one without words and never kept. Repeated rows are
    each scored; other columns are not read. Each text is read once: its votes
    and features are kept in the session's checkpoint folder.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    kind = documents.schema[id_col].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Remembered(lambda word: zlib.crc32(word_shape(word)) % FEATURES)
        for batch in batches:
            found = []
            for text in batch.column(1):
                shapes.trim()
                words = (text.as_py() or "").encode().split()
                at, share = shape_features(words, shapes)
                found.append(("".join("-0+"[v + 1] for v in votes(words)), at.tobytes(), share.tobytes(), bool(words)))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.binary(), pa.bool_())))],
                [id_col, "votes", "at", "share", "has_words"])

    seen = documents.select(F.col(id_col), F.col(text_col)).mapInArrow(
        look, f"`{id_col}` {kind}, votes string, at binary, share binary, has_words boolean").checkpoint()
    # At most three to the power of the number of heuristics.
    patterns = Counter({r[0]: r[1] for r in seen.groupBy("votes").count().collect()})
    order = sorted(patterns)
    table = np.array([["-0+".index(v) - 1 for v in p] for p in order]).reshape(-1, len(HEURISTICS))
    total = sum(patterns.values())
    posterior = dict(zip(order, estimate_posteriors(table, np.array([patterns[p] for p in order], float)).tolist()
                         if order else []))
    part = min(1.0, fit_rows / max(total, 1))
    chosen = (seen.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(part * 1_000_000))
              .select(id_col, "votes", "at", "share").limit(2 * fit_rows).collect())
    chosen.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    weights = fit_scorer([(np.frombuffer(r["at"], "<u2"), np.frombuffer(r["share"], "<f4")) for r in chosen],
                         np.array([posterior[r["votes"]] for r in chosen]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([weights[np.frombuffer(a.as_py(), "<u2")] @ np.frombuffer(s.as_py(), "<f4") + weights[-1]
                                for a, s in zip(batch.column(2), batch.column(3))], float)
            quality = 1 / (1 + np.exp(-np.clip(margins, -50, 50)))
            kept = (quality >= threshold) & np.array(batch.column(4).to_pylist(), bool)
            weak = pa.array([posterior[v] for v in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), weak, pa.array(quality), pa.array(kept)],
                                             [id_col, "weak_label", "quality", "kept"])

    return seen.mapInArrow(score, f"`{id_col}` {kind}, weak_label double, quality double, kept boolean")
