"""Benchmark items found verbatim in training documents, by suffix arrays.

The documents of a task are taken in shards of bounded size. A shard's words
become numbers, and its suffix array lists the places in its texts ordered by
the words that follow. Every suffix of every item is looked up there by binary
search, which gives all places where at least ``window`` of its words stand
verbatim. From there a match grows to its full length.

Only words that occur in the benchmark have a number, and a place enters the
array only where enough of them follow each other. No other place can match.
Documents are never shuffled: they are read once for each block of the
benchmark, and that is once for any benchmark of up to 16 MB.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.query_sets import BLOCK_BYTES, in_blocks, plain_words
from lossledger.llm.token_counts import byte_balanced
from lossledger.session import checkpoint_dir

WINDOW_WORDS = 10

#: Text in one suffix array; a longer document has one of its own.
SHARD_BYTES = 8 << 20
#: Places compared with item suffixes at once.
_PAIRS_AT_ONCE = 1 << 20


class Items:
    """The suffixes of a block of items, ready to be looked up in suffix arrays."""

    def __init__(self, texts: list[str], window: int):
        self.numbers: dict[bytes, int] = {}
        self.window = window
        words, starts, sizes, items = [-1], [], [], []  # -1 parts the items and equals no word of a document
        for item, text in enumerate(texts):
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            places = range(max(len(found) - window, 0) + 1)
            starts += [len(words) + i for i in places]
            sizes += [min(len(found), window)] * len(places)
            items += [item] * len(places)
            words += [*found, -1]
        self.words = np.array(words + [-1] * window, np.int32)
        self.starts, self.sizes, self.items = (np.array(c, np.int64) for c in (starts, sizes, items))
        self.first = np.searchsorted(self.items, self.items)  # each suffix's first one of the same item
        self.least = int(self.sizes.min())
        beyond = np.arange(window) >= self.sizes[:, None]
        own = self.words[self.starts[:, None] + np.arange(window)]
        self.low, self.high = (_sortable(np.where(beyond, pad, own)) for pad in (0, np.iinfo(np.int32).max))

    def match(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each text, and all matches as columns (text, place, item, place in the item, words).

        A match goes as far as it can in both directions.
        """
        found = [plain_words(t) for t in texts]
        sizes = np.array([len(f) for f in found], np.int64)
        # 0 stands for a word no item has; it also parts the texts.
        words = np.zeros(int(sizes.sum()) + len(found) + self.window + 1, np.int32)
        starts = np.cumsum(sizes + 1) - sizes
        for start, text in zip(starts.tolist(), found):
            words[start:start + len(text)] = np.fromiter(map(self.numbers.get, text, repeat(0)), np.int32, len(text))
        array, keys = _suffix_array(words, self.least, self.window)
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        ends = np.cumsum(high - low)
        matches = [np.zeros((5, 0), np.int64)]
        for at in range(0, int(ends[-1]), _PAIRS_AT_ONCE):
            pair = np.arange(at, min(at + _PAIRS_AT_ONCE, int(ends[-1])))
            suffix = np.searchsorted(ends, pair, "right")
            place, own = array[high[suffix] - ends[suffix] + pair], self.starts[suffix]
            longest = words[place - 1] != self.words[own - 1]  # else the match began a word earlier
            suffix, place, own = suffix[longest], place[longest], own[longest]
            length = self.sizes[suffix]
            going = np.arange(len(length))
            while len(going):
                going = going[words[place[going] + length[going]] == self.words[own[going] + length[going]]]
                length[going] += 1
            text = np.searchsorted(starts, place, "right") - 1
            matches.append(np.stack([text, place - starts[text], self.items[suffix], suffix - self.first[suffix], length]))
        return sizes, np.concatenate(matches, axis=1)


def _sortable(words: np.ndarray) -> np.ndarray:
    """One byte string per row of word numbers, in the order of the rows."""
    return np.ascontiguousarray(words, ">i4").view(f"S{4 * words.shape[1]}").ravel()


def _suffix_array(words: np.ndarray, least: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places followed by ``least`` known words or more, ordered by the ``depth`` words there, and those words."""
    unknown = np.flatnonzero(words == 0)
    places = np.flatnonzero(words)
    places = places[unknown[np.searchsorted(unknown, places)] - places >= least]
    keys = _sortable(words[places[:, None] + np.arange(depth)])
    order = np.argsort(keys)
    return places[order], keys[order]


@lru_cache(maxsize=1)
def _items(block: Broadcast, window: int) -> Items:
    return Items([row[1] for row in block.value], window)


def _shards(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in byte_balanced(batch.column(text), SHARD_BYTES):
            yield batch.slice(start, stop - start)


def verbatim_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id_col, n_words, matches`` for every row of ``documents``.

    ``matches`` lists all longest runs of at least ``window`` words that a text
    shares with an item: ``item_id, item_start, start, words``, places counted in
    words from 0. An item of fewer words matches as a whole. Words are runs of
    letters and digits, A-Z lower-cased.

    NULL and empty texts have no words and no matches; items without words match
    nothing. Repeated documents are each reported, repeated items too. Other
    columns are not read. An empty benchmark gives empty lists.
    """
    spark = documents.sparkSession
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, id_col), (benchmark, item_col)))
    matches_type = f"array<struct<item_id: {item_kind}, item_start: int, start: int, words: int>>"

    def search(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, ids = _items(block, window), [row[0] for row in block.value]
            for shard in _shards(batches, 1):
                sizes, found = items.match(shard.column(1).to_pylist())
                lists = shard.column(3).to_pylist()
                for text, start, item, item_start, words in found.T.tolist():
                    lists[text].append({"item_id": ids[item], "item_start": item_start, "start": start, "words": words})
                yield pa.RecordBatch.from_arrays(
                    [shard.column(0), shard.column(1), pa.array(sizes), pa.array(lists, shard.schema.field(3).type)],
                    ["id", "text", "n_words", "matches"])
        return run

    state = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.from_json(F.lit("[]"), matches_type).alias("matches"))
    row = f"id {kind}, text string, n_words long, matches {matches_type}"
    passes = 0
    for block in in_blocks(benchmark, item_col, item_text_col, block_bytes):
        if passes:  # one block at a time in a worker's memory
            checkpoint_dir(spark)
            state = state.checkpoint()
        state = state.mapInArrow(search(spark.sparkContext.broadcast(block)), row)
        passes += 1
    if not passes:
        state = state.withColumn("n_words", _count_words("text"))
    return state.select(F.col("id").alias(id_col), "n_words", "matches")


def _count_words(text: str):
    """The number of plain words, as a column expression."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def words_hit(matches) -> F.Column:
    """How many words of a text lie in at least one of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("a"), (m.start + m.words).alias("b"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done.end, s.b).alias("end"),
                                 (done.n + F.greatest(s.b - F.greatest(done.end, s.a), F.lit(0))).alias("n")),
        lambda done: done.n)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that share no run of ``window`` words (or whole shorter item) with the benchmark.

    All columns stay as they are, whatever their names. Documents without text stay.
    """
    spark, at = documents.sparkSession, documents.columns.index(text_col)

    def clean(block: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches, at):
                _, found = _items(block, window).match(shard.column(at).to_pylist())
                keep = np.ones(len(shard), bool)
                keep[found[0]] = False
                yield shard.filter(pa.array(keep))
        return run

    kept = documents
    for i, block in enumerate(in_blocks(benchmark, item_col, item_text_col, block_bytes)):
        if i:
            checkpoint_dir(spark)
            kept = kept.checkpoint()
        kept = kept.mapInArrow(clean(spark.sparkContext.broadcast(block)), documents.schema)
    return kept
