"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, each the majority over the hashes of all word
shingles. Two documents are linked when their fingerprints differ in few bits,
up to three. To find such pairs without comparing all, the errors are cornered:

* The fingerprint is cut into four blocks of 16 bits. With three errors at least
  one block is free of them.
* The other 48 bits are cut into two segments. One of them holds one error at
  most.
* That segment is read as a word of the binary Golay code, whose 4096 codewords
  lie at least 7 bits apart, with every 23-bit word within 3 bits of exactly one.
  Words that differ in one bit are both within 4 bits of the codeword nearest to
  either. So each segment gives a key for every codeword within 4 bits, six at
  most.

Fingerprints that share a key (block, segment and codeword) are compared.
Equal fingerprints are compared once, and a group of fingerprints under a key
yields the links of a spanning forest rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.components import connected_components
from lossledger.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Fingerprints compared under one key in one task. A larger group is divided
#: further by exact bits, which loses no pair.
GROUP_FINGERPRINTS = 20_000
#: Shingle hashes turned into bits at once.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text.

    A-Z are lower-cased; words are what ASCII white space separates. Each run of
    ``words`` words is hashed with XXH64, seed 42, repeats included, and a bit is
    set when it is set in over half of the hashes. A shorter text is one shingle;
    a NULL text or one without words has the fingerprint 0.
    """
    found = (text or "").encode().lower().split()  # bytes: only ASCII letters and spaces count
    if not found:
        return 0
    shingles = [b" ".join(s) for s in zip(*(found[i:] for i in range(words)))] or [b" ".join(found)]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _HASHES_AT_ONCE):
        part = shingles[at:at + _HASHES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), "<u8", len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, bits`` for every row, with the fingerprint as a signed 64-bit number."""
    kind = documents.schema[id_col].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_col, "bits"])

    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(compute, f"`{id_col}` {kind}, bits long")


def _golay_errors() -> np.ndarray:
    """For each 11-bit syndrome, the error patterns of up to 4 bits that give it; unused places repeat the first."""
    def syndromes(words: np.ndarray) -> np.ndarray:
        for at in range(22, 10, -1):  # remainder modulo x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
            words = np.where(words >> at & 1, words ^ (0b110001110101 << (at - 11)), words)
        return words

    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
        found[syndrome].append(pattern)
    table = np.array([p + p[:1] * (6 - len(p)) for p in found])
    return table


_ERRORS = _golay_errors()
# Syndromes are linear: that of a word is the sum of those of its bits.
_BIT_SYNDROME = {1 << b: s for s, row in enumerate(_ERRORS.tolist()) for b in range(23) if row[0] == 1 << b}


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the Golay codewords within 4 bits of each 23-bit word: 6 columns, repeats possible."""
    syndrome = np.zeros(len(words), np.int64)
    for b in range(23):
        syndrome ^= np.where(words >> b & 1, _BIT_SYNDROME[1 << b], 0)
    return (words[:, None] ^ _ERRORS[syndrome]) >> 11


def candidate_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints up to 3 bits apart share a key; bits 29-30 name the exact block."""
    rows, keys = [], []
    blocks = [(bits >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    for exact in range(4):
        a, b, c = (blocks[i] for i in range(4) if i != exact)
        for segment, word in enumerate((a | (b & 0x7F) << 16, b >> 8 | (c & 0x7FFF) << 8)):
            near = np.sort(near_codewords(word), axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            at, _ = np.nonzero(new)
            rows.append(at)
            keys.append((exact << 1 | segment) << 28 | blocks[exact][at] << 12 | near[new])
    return np.concatenate(rows), np.concatenate(keys)


def _forest(bits: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints up to ``most`` bits apart, just enough to connect what they connect."""
    rest = bits
    while len(rest) > 1:
        edge, rest = [rest[0]], rest[1:]
        while edge and len(rest):
            centre = edge.pop()
            near = np.bitwise_count(rest ^ centre) <= most
            for other in rest[near]:
                yield centre, other
                edge.append(other)
            rest = rest[~near]


def _links_by_key(most: int, group: int):
    """Arrow function over rows (key, free, bits) sorted by key.

    Returns links as (a, b, 0), and the members of groups that are too large and
    still differ in many bits as (key, bits, free).
    """
    def compare(keys: np.ndarray, free: np.ndarray, bits: np.ndarray) -> list[np.ndarray]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(bits[twos] ^ bits[twos + 1]) <= most]
        found = [np.stack([bits[twos], bits[twos + 1], np.zeros(len(twos), np.uint64)])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            members = bits[start:start + size]
            if size > group and int(free[start]).bit_count() > 12:
                found.append(np.stack([keys[start:start + size].view(np.uint64), members, free[start:start + size]]))
            elif links := list(_forest(members, most)):
                a, b = np.array(links, np.uint64).T
                found.append(np.stack([a, b, np.zeros(len(a), np.uint64)]))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
        waiting: list[list[np.ndarray]] = []

        def out(found: list[np.ndarray]) -> pa.RecordBatch:
            columns = np.concatenate(found, axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "free"])

        for batch in batches:
            keys, free, bits = (c.to_numpy() for c in batch.columns)
            if not len(keys):
                continue
            waiting.append([keys, free.view(np.uint64), bits.view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1]))
            if last == 0 and waiting[0][0][0] == keys[-1]:
                continue  # all rows held are of one key, which may go on
            held = [np.concatenate(c) for c in zip(*waiting)]
            last = int(np.searchsorted(held[0], keys[-1]))
            yield out(compare(*(c[:last] for c in held)))
            waiting = [[c[last:] for c in held]]
        if waiting:
            yield out(compare(*(np.concatenate(c) for c in zip(*waiting))))

    return run


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy().view(np.uint64)
        rows, keys = candidate_keys(bits)
        free = ~(np.uint64(0xFFFF) << (np.uint64(16) * (keys >> 29).astype(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(free.view(np.int64)), pa.array(bits[rows].view(np.int64))], ["key", "free", "bits"])


def _emit_finer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divide groups by a quarter of their free bits: with three errors one of four quarters is free of them."""
    for batch in batches:
        key, bits, free = (c.to_numpy().view(np.uint64) for c in batch.columns)
        for quarter in range(4):
            mask, seen = np.zeros(len(key), np.uint64), np.zeros(len(key), np.int64)
            size = np.bitwise_count(free).astype(np.int64)
            for b in range(64):
                one = free >> np.uint64(b) & np.uint64(1)
                inside = one.astype(bool) & (seen * 4 // np.maximum(size, 1) == quarter)
                mask |= np.where(inside, np.uint64(1 << b), np.uint64(0))
                seen += one.astype(np.int64)
            # Keys that collide only put more fingerprints side by side.
            finer = (key * np.uint64(0x9E3779B97F4A7C15) + np.uint64(quarter)) ^ ((bits & mask) * np.uint64(0xC2B2AE3D27D4EB4F))
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (finer, free & ~mask, bits)],
                                             ["key", "free", "bits"])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP_FINGERPRINTS) -> DataFrame:
    """``a, b``: links that connect all distinct ``bits`` up to ``max_bits`` apart, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("keys find fingerprints up to 3 bits apart")
    row = "key long, free long, bits long"
    keyed = distinct.select("bits").mapInArrow(_emit_keys, row)
    links = None
    while True:
        found = (keyed.repartition("key").sortWithinPartitions("key")
                 .mapInArrow(_links_by_key(max_bits, group), "a long, b long, free long").checkpoint())
        settled = found.where("free = 0").select("a", "b")
        links = settled if links is None else links.unionByName(settled)
        large = found.where("free <> 0")
        if large.isEmpty():
            return links
        keyed = large.mapInArrow(_emit_finer_keys, row)


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, bits, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, itself included.
    NULL, empty and blank texts have the fingerprint 0 and are linked like any
    other. A row without id gets its group's smallest id, and NULL if none has
    one. Repeated rows fall into one group; other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("_first"))
    roots = connected_components(near_links(distinct, max_bits), "a", "b")
    grouped = (distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("root", F.coalesce("root", "bits")))
    least = grouped.groupBy("root").agg(F.min("_first").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("bits", "component_id"), "bits").select(
        id_col, "bits", "component_id")


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Of repeated rows with that id one stays. Rows without id cannot be told
    apart and all stay.
    """
    groups = near_duplicate_groups(documents, words, max_bits, id_col, text_col)
    firsts = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = documents.where(F.col(id_col).isNotNull()).join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(documents.where(F.col(id_col).isNull())).select(*documents.columns)
