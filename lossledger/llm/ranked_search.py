"""The best documents for each query, scored term at a time with few accumulators.

One pass over the corpus notes, for every document, its length and how often it
holds each term of the queries; corpus statistics follow from these notes. Each
task then ranks its own documents. A query takes its terms from the rarest to
the commonest and adds their shares to the scores of the documents that hold
them. Once all terms to come, at their best, add up to less than the score of
the k-th best document so far, no new document can get in: from then on only the
documents that have a score already are updated, each exactly. The best of all
tasks are ranked once more.

Scores are those of the BM25 family in whole numbers, so they are the same on
every machine and in every order of work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lossledger.llm.query_sets import BLOCK_BYTES, in_blocks, plain_words
from lossledger.session import fresh_work_dir

#: Share of a document's length, in percent, that counts against its term frequencies.
LENGTH_PERCENT = 75


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _note_terms(vocabulary: Broadcast):
    """Arrow function: id, length and query terms with their frequencies of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = plain_words(text.as_py())
                held = Counter(filter(None, map(known.get, words)))
                lengths.append(len(words))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                             ["id", "length", "terms", "counts"])
    return run


class Shard:
    """Documents by query term, with each term's share in a document's score."""

    def __init__(self, lengths: np.ndarray, terms: pa.ListArray, counts: pa.ListArray, documents: int, words: int):
        held = np.diff(terms.offsets.to_numpy())
        document = np.repeat(np.arange(len(lengths)), held)
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.size, self.document = len(lengths), document[order]
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // words
        self.share = (1_000_000_000 * count // (1000 * count + 8 * norm[document]))[order]
        self.terms, starts = np.unique(term[order], return_index=True)
        self.bounds = np.r_[starts, len(order)]
        self.best = np.maximum.reduceat(self.share, starts) if len(starts) else starts

    def scores(self, terms: np.ndarray, weights: np.ndarray, k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores, among them all of the ``k`` best that reach ``to_beat``.

        ``terms`` go from the rarest to the commonest.
        """
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        to_come = np.cumsum((weights * self.best[at])[::-1])[::-1]
        score = np.zeros(self.size, np.int64)
        survivors = None
        for a, weight, rest in zip(at.tolist(), weights.tolist(), to_come.tolist()):
            document, share = (c[self.bounds[a]:self.bounds[a + 1]] for c in (self.document, self.share))
            if survivors is None:
                if rest < to_beat or rest < score.max(initial=0) and self.size > k and rest < np.partition(score, -k)[-k]:
                    survivors = np.flatnonzero(score)
                else:
                    score[document] += weight * share
                    continue
            place = np.minimum(np.searchsorted(document, survivors), len(document) - 1)
            holds = document[place] == survivors
            score[survivors[holds]] += weight * share[place[holds]]
        found = np.flatnonzero(score)
        return found, score[found]


def _rank_in_task(queries: Broadcast, k: int, documents: int, words: int, id_type: pa.DataType):
    """Arrow function: the ``k`` best documents of a task for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.value]
        for batch in batches:
            if not len(batch):
                continue
            shard = Shard(batch.column(1).to_numpy(), batch.column(2), batch.column(3), documents, words)
            ids = batch.column(0)
            by_id = pc.rank(ids, null_placement="at_end", tiebreaker="first").to_numpy()
            for query, (terms, weights) in enumerate(queries.value):
                held = best[query]
                found, score = shard.scores(terms, weights, k, held[-1][0] if len(held) == k else 0)
                if len(found) > k:
                    able = score >= np.partition(score, -k)[-k]
                    found, score = found[able], score[able]
                first = np.lexsort((by_id[found], -score))[:k]
                held += [(s, ids[d].as_py()) for s, d in zip(score[first].tolist(), found[first].tolist())]
                held.sort(key=lambda r: (-r[0], r[1] is None, r[1]))
                del held[k:]
        rows = [(query, i, s) for query, held in enumerate(best) for s, i in held]
        query, found, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(found, id_type), pa.array(score, pa.int64())],
                                         ["query", "id", "score"])
    return run


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``query_col, rank, id_col, score``: the ``k`` best documents for each row of ``queries``, from rank 1.

    Terms are runs of letters and digits, A-Z lower-cased; a term that a query
    repeats counts as often. Equal scores go by id, documents without id last.
    Documents that hold no term of a query, or only terms without weight, are
    not listed; so a query without known terms gets no rows, and neither does
    one of an empty corpus. Repeated rows are ranked each for themselves, on
    both sides. Other columns are not read.
    """
    spark = documents.sparkSession
    kind, query_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, id_col), (queries, query_col)))
    ranked = spark.createDataFrame([], f"`{query_col}` {query_kind}, rank int, `{id_col}` {kind}, score long")
    for block in in_blocks(queries, query_col, query_text_col, block_bytes):
        asked = [Counter(plain_words(row[1])) for row in block]
        numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)), 1)}
        path = fresh_work_dir(spark, "query-terms")
        (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
         .mapInArrow(_note_terms(spark.sparkContext.broadcast(numbers)),
                     f"id {kind}, length long, terms array<int>, counts array<int>").where("length > 0").write.parquet(path))
        notes = spark.read.parquet(path)
        total, words = notes.agg(F.count(F.lit(1)), F.sum("length")).first()
        if not total:
            continue
        # No more rows than the block has terms.
        holding = dict(notes.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        prepared = []
        for terms in asked:
            known = sorted((holding[n], n, times) for n, times in ((numbers[t], c) for t, c in terms.items()) if n in holding)
            prepared.append((np.array([n for _, n, _ in known], np.int32),
                             np.array([times * term_weight(total, h) for h, _, times in known], np.int64)))
        found = notes.mapInArrow(
            _rank_in_task(spark.sparkContext.broadcast(prepared), k, total, words, to_arrow_type(notes.schema["id"].dataType)),
            f"query int, id {kind}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query int, item {query_kind}")
        ranked = ranked.unionByName(best.join(names, "query").select(
            F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
    return ranked
