"""Phrases whose words belong together, from a weighted de Bruijn graph of the corpus.

The edges of the graph are runs of ``longest`` words, weighted by how often they
occur; its nodes are the runs one word shorter in which edges overlap. Only
edges are counted in the texts. Near the end of a piece of text an edge breaks
off, and such ends are counted as edges too. So the count of any shorter phrase
is the flow through it: the sum of all edges that begin with it, with the ends as
the correction for pieces that stop there.

Counting goes in two steps. Each task sums up the edges of its texts, and one
shuffle brings equal edges together, dealt by their first two words, so that
flows of two words and more are complete there. An edge of a third of all texts
arrives once from each task, as a single row.

A node that hands at least half of its flow on to one edge lies on a path
without real branches. It is compacted: the longer phrase stands for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.token_counts import byte_balanced
from lossledger.session import fresh_work_dir

#: Text whose edges are summed up before they are sent on.
SHARD_BYTES = 4 << 20
#: Text whose edges are summed up at once after the shuffle.
BUCKET_BYTES = 4 << 20
#: Edges that may wait for summing up in one task.
_WAITING_EDGES = 1 << 20
#: Edges in one row, so that Arrow batches stay small whatever their number of rows.
_EDGES_IN_ROW = 128

#: Ends a piece of text. As it cannot be part of a word, it also marks the end among words.
_END = b"."
_PIECES = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _summed(edges: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``edges``, in order, with the sums of their counts."""
    base, width = int(edges.max(initial=0)) + 1, edges.shape[1]
    if base ** width < 1 << 63:
        order = np.argsort(edges @ base ** np.arange(width, dtype=np.int64)[::-1])
    else:
        order = np.lexsort(edges.T[::-1])
    edges, counts = edges[order], counts[order]
    starts = _starts(edges)
    return edges[starts], np.add.reduceat(counts, starts)


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where in sorted ``rows`` a new row begins."""
    return np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)])


def _edges(texts: list[str | None], longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some texts, and the distinct edges, as rows of places among the words, with their counts."""
    numbers = _Numbers({_END: 0})
    found = [np.zeros(0, np.int64)]
    for text in texts:
        words = (text or "").encode().lower().translate(_PIECES).replace(_END, b" . ").split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        found.append(np.zeros(1, np.int64))
    words = np.concatenate([*found, np.zeros(longest, np.int64)])
    at = np.flatnonzero(words)
    edges = np.zeros((len(at), longest), np.int64)
    edges[:, 0] = words[at]
    for i in range(1, longest):
        edges[:, i] = np.where(edges[:, i - 1] > 0, words[at + i], 0)
    if len(at):
        edges, counts = _summed(edges, np.ones(len(at), np.int64))
        return list(numbers), edges, counts
    return list(numbers), edges, at


def _deal_edges(longest: int, buckets: int):
    """Arrow function: rows (lang, text) to the edges of each bucket, as words parted by line breaks, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in byte_balanced(batch.column(1), SHARD_BYTES):
                shard = batch.slice(start, stop - start)
                for lang in pc.unique(shard.column(0)).to_pylist():
                    texts = shard.column(1).filter(pc.equal(shard.column(0), lang)).to_pylist()
                    words, edges, counts = _edges(texts, longest)
                    if not len(edges):
                        continue
                    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
                    bucket = (hashes[edges[:, 0]] * np.uint64(3) + hashes[edges[:, 1]]) % np.uint64(buckets)
                    order = np.argsort(bucket, kind="stable")
                    starts = np.union1d(_starts(bucket[order][:, None]), np.arange(0, len(order), _EDGES_IN_ROW))
                    starts = np.r_[starts, len(order)]
                    flat = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(edges[order].ravel()))
                    rows = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts * longest, pa.int32()), flat), "\n")
                    counts = counts[order].astype("<i8")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket[order][starts[:-1]].astype(np.int64)), pa.array([lang] * len(rows), pa.string()), rows,
                         pa.array([counts[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())],
                        ["bucket", "lang", "edges", "counts"])
    return run


class _Bucket:
    """Edges of one bucket and language, summed up whenever many are waiting."""

    def __init__(self, longest: int):
        self.longest, self.waiting, self.edges, self.counts = longest, 0, [], []

    def add(self, edges: pa.Array, counts: pa.Array) -> None:
        self.edges.append(pc.split_pattern(edges, "\n").flatten())
        self.counts.append(np.frombuffer(b"".join(counts.to_pylist()), "<i8"))
        self.waiting += len(self.counts[-1])
        if self.waiting > _WAITING_EDGES:
            words, edges, counts = self.sum()
            self.edges, self.counts = [words.take(pa.array(edges.ravel()))], [counts]
            self.waiting = -len(counts)  # as many again may come

    def sum(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        coded = pa.concat_arrays(self.edges).dictionary_encode()
        edges, counts = _summed(coded.indices.to_numpy().astype(np.int64).reshape(-1, self.longest), np.concatenate(self.counts))
        return coded.dictionary, edges, counts

    def flows(self, lang: str, least: int) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases that begin an edge here; those of single words are parts of the whole."""
        words, edges, counts = self.sum()
        end = pc.index(words, _END.decode()).as_py()
        for size in range(1, self.longest + 1):
            starts = _starts(edges[:, :size])
            flow = np.add.reduceat(counts, starts)
            wanted = (edges[starts, size - 1] != end) & ((flow >= least) | (size == 1))
            phrases = words.take(pa.array(edges[starts[wanted], :size].ravel()))
            ends = pa.array(np.arange(int(wanted.sum()) + 1) * size, pa.int32())
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, phrases), " ")
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(joined), pa.string()), pa.array(np.full(len(joined), size, np.int32)), joined,
                 pa.array(flow[wanted])], ["lang", "words", "phrase", "n"])


def _sum_edges(longest: int, least: int):
    """Arrow function: rows sorted by bucket and language to phrase counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bucket = None, None
        for batch in batches:
            keys = list(zip(*(c.to_pylist() for c in batch.columns[:2])))
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for start, stop in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != key:
                    if bucket:
                        yield from bucket.flows(key[1], least)
                    key, bucket = keys[start], _Bucket(longest)
                bucket.add(*(c.slice(start, stop - start) for c in batch.columns[2:]))
        if bucket:
            yield from bucket.flows(key[1], least)
    return run


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``lang, words, phrase, n``: every phrase of up to ``longest`` words that occurs ``least`` times, and all words.

    Phrases lie within pieces of text, which end at ``. , ; : ! ?`` and line
    breaks; occurrences that overlap all count. Words are parted by blanks and
    tabs, A-Z lower-cased. The language of a NULL is ``und``.
    """
    if longest < 2:
        raise ValueError("an edge joins at least two words")
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    parts = min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = fresh_work_dir(spark, "phrases")
    (texts.mapInArrow(_deal_edges(longest, buckets), "bucket long, lang string, edges string, counts binary")
     .repartitionById(parts, (F.col("bucket") % parts).cast("int")).sortWithinPartitions("bucket", "lang")
     .mapInArrow(_sum_edges(longest, least), "lang string, words int, phrase string, n long").write.parquet(path))
    flows = spark.read.parquet(path)
    single = flows.where("words = 1").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return flows.where("words > 1").unionByName(single)


def _part(first, size) -> F.Column:
    """``size`` words of the phrase from place ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` closest phrases of each language, from rank 1.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do, and ``n`` the number of words in the language. The score is a million
    times ``a² / (l r)``, rounded down, for the cut into two parts that gives the
    least, the first such cut if several do. A phrase is left out when a longer
    one that contains it and occurs ``least`` times has at least
    ``absorbed_percent`` of its occurrences.

    Equal scores go by ``a``, then by the phrase's bytes. NULL and empty texts
    hold no phrases, repeated rows count each time, and no texts give no rows.
    Other columns are not read. Counts may reach 10^15.
    """
    spark = documents.sparkSession
    path = fresh_work_dir(spark, "phrase-counts")
    phrase_counts(documents, longest, least, text_col, lang_col).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where(F.col("n") >= least)
    phrases = known.where("words > 1").withColumnRenamed("n", "a")

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("words") - F.col("k"))}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    weakest = (cuts.withColumns({"_over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "_under": l * r})
               .withColumn("score", F.expr("_over div _under"))
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: _part(first, size)))))
    longer = (phrases.where("words > 2").select("lang", F.col("a").alias("longer"), inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.*"))

    # The best of each of many parts first, so that no task ranks a whole language.
    best = (F.desc("score"), F.desc("a"), "phrase")
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*best))).where(F.col("rank") <= most)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
