"""Approximate nearest neighbours on robust-pruned directed graphs.

Vectors are dealt by a hash of their ids to shards of bounded size, and each
shard gets a graph of its own. A new vector is searched for in the graph built so
far, which proposes its neighbours. Relaxed pruning then keeps the nearest one and
drops all candidates that it covers, which are clearly nearer to it than to the
new vector, and so on, so that edges point in many directions. Every shard is
searched for every query with a beam of the best vectors found, and the results
are merged. Distances returned are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 10_000
DEGREE = 32
#: A neighbour covers candidates this many times nearer to it than to the vector itself.
RELAXATION = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 128
_EXPANDED = 4  # vectors of a beam followed in one step
_BATCH = 500
_PEERS = 12
_STARTS = 64


class NeighbourGraph:
    """A graph over the rows of a matrix of distinct vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, relaxation: float = RELAXATION, beam: int = BUILD_BEAM):
        # Squares of very large and very small lengths need double precision.
        longest = np.abs(vectors).max(axis=1, initial=0)
        self.kind = np.float32 if longest.max(initial=1) < 1e15 and longest.min(initial=1) > 1e-15 else np.float64
        self.vectors = vectors.astype(self.kind)
        self.edges = np.full((len(vectors), degree), -1, np.int32)
        self.relaxation = self.kind(relaxation ** 2)
        # Vectors enter in a fixed random order. Searches start from the first of them, so that a crowd of near
        # copies, which has few edges to the rest, is left or entered all the same.
        order = np.random.default_rng(len(vectors)).permutation(len(vectors)).astype(np.int32)
        self.starts = order[:_STARTS]
        self.edges[self.starts] = self._prune(self.starts, np.tile(self.starts, (len(self.starts), 1)))
        done = len(self.starts)
        while done < len(order):
            batch = order[done:done + min(done, _BATCH)]
            found, path = self.search(self.vectors[batch], beam)
            # Those on the way are candidates too, which keeps every vector within reach of the starts. Vectors of
            # one batch are not in the graph yet, so each gets the nearest of them as well.
            apart = np.stack([self._distances(batch, self.vectors[i]) for i in batch])
            peers = batch[np.argsort(apart, axis=1)[:, :_PEERS]]
            self.edges[batch] = self._prune(batch, np.concatenate([found, path, peers], axis=1))
            self._add_back_edges(batch)
            done += len(batch)

    def _distances(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to points. Taken from the differences, they tell near copies apart."""
        apart = self.vectors[ids] - points
        return np.einsum("...d,...d->...", apart, apart)

    def _prune(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``degree`` diverse neighbours for each vector from its row of candidates (-1: none)."""
        degree = self.edges.shape[1]
        candidates = np.sort(candidates, axis=1)
        odd = (candidates < 0) | (candidates == of[:, None])
        odd[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        far = np.full(candidates.shape, np.inf, self.kind)
        for at in range(0, len(of), 64):
            rows = slice(at, at + 64)
            far[rows] = self._distances(candidates[rows], self.vectors[of[rows], None])
        far[odd] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :int(np.isfinite(far).sum(axis=1).max(initial=1))]
        candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
        vectors = self.vectors[candidates]
        kept = np.full((len(of), degree), -1, np.int32)
        rows = np.arange(len(of))
        for place in range(degree):
            nearest = np.argmin(far, axis=1)
            open_ = np.isfinite(far[rows, nearest])
            if not open_.any():
                break
            kept[open_, place] = candidates[rows, nearest][open_]
            row, place_of = np.nonzero(np.isfinite(far))
            apart = vectors[row, place_of] - vectors[row, nearest[row]]
            covered = self.relaxation * np.einsum("nd,nd->n", apart, apart) <= far[row, place_of]
            far[row[covered], place_of[covered]] = np.inf
            far[rows, nearest] = np.inf
        return kept

    def _add_back_edges(self, batch: np.ndarray) -> None:
        sources = np.repeat(batch, self.edges.shape[1])
        targets = self.edges[batch].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        nodes, starts, sizes = np.unique(targets[order], return_index=True, return_counts=True)
        new = np.full((len(nodes), sizes.max(initial=0)), -1, np.int32)
        row = np.repeat(np.arange(len(nodes)), sizes)
        new[row, np.arange(len(row)) - starts[row]] = sources[order]
        for at in range(0, len(nodes), _BATCH):
            part = slice(at, at + _BATCH)
            self.edges[nodes[part]] = self._prune(nodes[part], np.concatenate([self.edges[nodes[part]], new[part]], axis=1))

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that a beam search finds for each point, and all it followed."""
        n = len(points)
        ids = np.full((n, beam), -1, np.int32)
        far = np.full((n, beam), np.inf, self.kind)
        followed = np.ones((n, beam), bool)
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[:, self.starts] = True
        first = np.stack([self._distances(self.starts, point) for point in points])
        order = np.argsort(first, axis=1, kind="stable")[:, :beam]
        width = order.shape[1]
        ids[:, :width], far[:, :width] = self.starts[order], np.take_along_axis(first, order, 1)
        followed[:, :width] = False
        active = np.arange(n)
        path = []
        while len(active):
            # The beam is sorted, so the first unfollowed places hold the nearest.
            places = np.argsort(followed[active], axis=1, kind="stable")[:, :_EXPANDED]
            fresh = ~np.take_along_axis(followed[active], places, 1)
            nodes = np.where(fresh, np.take_along_axis(ids[active], places, 1), -1)
            followed[active[:, None], places] = True
            path.append(np.full((n, nodes.shape[1]), -1, np.int32))
            path[-1][active] = nodes
            near = np.where((nodes >= 0)[:, :, None], self.edges[nodes], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            new = (near >= 0) & ~seen[active[:, None], near]
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            at, place = np.nonzero(new)
            seen[active[at], near[at, place]] = True
            distance = np.full(near.shape, np.inf, self.kind)
            found = near[at, place]
            distance[at, place] = self._distances(found, points[active[at]])
            all_far = np.concatenate([far[active], distance], axis=1)
            order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far[active] = np.take_along_axis(all_far, order, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), order, 1)
            followed[active] = np.take_along_axis(np.concatenate([followed[active], ~new], axis=1), order, 1)
            active = active[~followed[active].all(axis=1)]
        ids[~np.isfinite(far)] = -1
        return ids, np.concatenate(path, axis=1)


class ShardIndex:
    """A searchable shard; equal vectors share a place in the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, first, place, sizes = np.unique(
            vectors[order], axis=0, return_index=True, return_inverse=True, return_counts=True)
        # The smallest ids of each vector: one more than asked for, as a query's own does not count.
        self.members = np.full((len(first), min(k + 1, int(sizes.max()))), -1, np.int64)
        by_place = np.argsort(place.ravel(), kind="stable")
        rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        few = rank < self.members.shape[1]
        self.members[place.ravel()[by_place][few], rank[few]] = ids[order][by_place][few]
        self.has = np.minimum(sizes, self.members.shape[1])
        self.graph, self.k = NeighbourGraph(self.vectors), k

    def nearest(self, ids: np.ndarray, points: np.ndarray, beam: int) -> Iterator[tuple]:
        """(query, vector, distance) of the ``k`` nearest found for each query, exact distances, ties to smaller ids."""
        found, _ = self.graph.search(points.astype(self.graph.kind), max(beam, self.k + 1))
        for query, point, places in zip(ids.tolist(), points.astype(np.float64), found):
            places = places[places >= 0]
            far = np.sqrt(((self.vectors[places].astype(np.float64) - point) ** 2).sum(axis=1))
            far, members = np.repeat(far, self.has[places]), self.members[places]
            members = members[np.arange(members.shape[1]) < self.has[places][:, None]]
            other = members != query
            far, members = far[other], members[other]
            for at in np.lexsort((members, far))[:self.k]:
                yield query, int(members[at]), float(far[at])


def usable(vector: str | Column) -> Column:
    """Whether a vector takes part: not NULL, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = SHARD_ROWS,
                       beam: int = SEARCH_BEAM, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row with ``is_query``.

    ``score`` is the Euclidean distance in double precision; ranks start at 1, ties
    go to the smaller id, and a query with fewer others gets them all. Rows
    without id and vectors that are NULL, zero or hold NULL or non-finite
    components take no part. Of several vectors under one id the least counts.
    Vectors of different lengths are searched apart. Other columns are not read.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query"))
            .where(F.col("id").isNotNull() & usable("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
            .withColumn("size", F.size("vector")))
    shards = rows.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    sized = rows.join(shards, "size")
    stored = sized.select("size", F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard"), F.lit(False).alias("query"),
                          "id", "vector")
    asked = sized.where("query").select("size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                                        "query", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = index = None
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            sizes, shard, query, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:4])
            cuts = np.flatnonzero((np.diff(sizes) != 0) | (np.diff(shard) != 0) | (np.diff(query.astype(int)) != 0)) + 1
            for start, stop in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
                if start == stop:
                    continue
                points = batch.column(4).slice(start, stop - start).flatten().to_numpy().reshape(stop - start, -1)
                if at != (key := (sizes[start], shard[start])):
                    at, index, waiting = key, None, []
                if not query[start]:
                    waiting.append((ids[start:stop], points))
                    continue
                if index is None and waiting:
                    index, waiting = ShardIndex(*map(np.concatenate, zip(*waiting)), k), []
                for first in range(start, stop, _BATCH) if index else ():
                    part = slice(first, min(first + _BATCH, stop))
                    found = index.nearest(ids[part], points[part.start - start:part.stop - start], beam)
                    columns = list(zip(*found)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    # Shards go round the tasks in turn, so that none has two while another has none.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (stored.unionByName(asked)
             .repartitionById(tasks, F.pmod(F.hash("size") + F.col("shard"), F.lit(tasks)).cast("int"))
             .sortWithinPartitions("size", "shard", "query")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
