"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant whose customers are the words that follow it, and a
table serves one word. A customer who opens a table sends one to the parent
restaurant. Every preceding word is a context of its own; its parent is shared by the
words with the same ending, theirs by all and has seen every word, and the last
parent is the uniform distribution. Seating is sampled by Gibbs sweeps, which reseat
all customers of a dish given the rest, and the predictive probabilities of several
sweeps are averaged.

How the work is spread: texts are turned into blocks of word numbers once. Each
block asks for the words and (word, context) pairs it holds, with its counts, and
the questions are dealt out by word, once for both passes over them. In the first
pass each part seats its customers and adds up each context's tables, which are dealt
out by context. In the second it seats them with those sums and answers every block.
The answers go to the partition that holds the block, so texts don't move. What moves
are arrays of distinct pairs, not tokens, and no table of words is held whole anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.session import checkpoint_dir

#: Tokens of a block; a longer text makes a block of its own.
BLOCK_TOKENS = 2_000_000
ENDINGS = 256  # groups of preceding words by their last two bytes
_START = ENDINGS  # the context of a text's first token, and its group
# A context's number has 31 bits of its word's and the group below them. Among a billion
# words about one in a thousand shares its number, and so its restaurant, with another.
_GROUP_BITS, _WORD_SHIFT = 9, 33
_LOG_STEPS = 2048  # answers are rounded to this part of a power of ten
_END = xxhash.xxh64_intdigest(b" ", 42)  # the end token; no word holds a blank

_BLOCK = ("block long, ids array<{id}>, lengths array<int>, held_out array<boolean>, train_tokens long, "
          "tokens binary, words binary, endings binary")
_QUESTION = "part int, words binary, widths binary, contexts binary, counts binary, block long"
_SUMS = "owner int, part int, contexts binary, customers binary, tables binary"
_ANSWER = "place int, block long, part int, counts binary, logs binary"


@dataclass(frozen=True)
class PitmanYor:
    """Discounts and strengths of the context restaurants and of their parent."""

    discount: float = 0.75
    strength: float = 2.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 4


def held_out(doc_id) -> bool:
    """Whether a document is kept from training: a tenth, by the CRC-32 of its id as text (NULL: empty)."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def _packed(array: np.ndarray) -> bytes:
    """Compressed with the lowest bytes of all numbers first, then the next ones, so that small numbers take little."""
    planes = np.ascontiguousarray(array.view(np.uint8).reshape(len(array), array.itemsize).T)
    deflate = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return deflate.compress(planes.tobytes()) + deflate.flush()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of each run of documents."""
    name = TaskContext.get().partitionId() << 32
    id_type = None

    def finish() -> pa.RecordBatch:
        nonlocal name
        words = np.fromiter((_END if w == b" " else xxhash.xxh64_intdigest(w, 42) for w in numbers), "<u8", len(numbers))
        endings = np.fromiter((zlib.crc32(w[-2:]) % ENDINGS for w in numbers), np.uint8, len(numbers))
        tokens, trained = np.concatenate(texts), np.repeat(~np.array(held), lengths)
        frequent = np.argsort(-np.bincount(tokens), kind="stable")  # frequent words get small numbers
        rank = np.empty(len(words), "<u4")
        rank[frequent] = np.arange(len(words))
        row = [name, ids, lengths, held, int(trained.sum()), _packed(rank[tokens]), words[frequent].tobytes(),
               _packed(endings[frequent])]
        types = [pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.int64(),
                 *[pa.binary()] * 3]
        name += 1
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          [c.split()[0] for c in _BLOCK.split(", ")])

    class Numbers(dict):
        def __missing__(self, word):
            self[word] = number = len(self)
            return number

    numbers, ids, lengths, held, texts, size = Numbers(), [], [], [], [], 0
    for batch in batches:
        id_type = batch.schema.types[0]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode().lower().split()  # bytes: only ASCII letters and spaces count
            words.append(b" ")
            texts.append(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)))
            ids.append(doc_id)
            lengths.append(len(words))
            held.append(held_out(doc_id))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield finish()
                numbers, ids, lengths, held, texts, size = Numbers(), [], [], [], [], 0
    if ids:
        yield finish()


class _Pairs:
    """The distinct words and (word, context) pairs of a block, in the order in which it asks for them."""

    def __init__(self, tokens: bytes, words: bytes, endings: bytes, lengths: list, parts: int):
        self.words = np.frombuffer(words, "<u8")
        self.tokens, lengths = _unpacked(tokens, "<u4").astype(np.int64), np.array(lengths)
        groups = _unpacked(endings, np.uint8).astype("<u8")
        contexts = np.r_[self.words >> np.uint64(_WORD_SHIFT) << np.uint64(_GROUP_BITS) | groups, np.uint64(_START)]
        start = len(self.words)
        before = np.r_[start, self.tokens[:-1]]
        before[np.cumsum(lengths)[:-1]] = start
        self.part = (self.words % np.uint64(parts)).astype(np.int64)
        self.order = np.lexsort((self.words, self.part))
        place = np.empty(len(self.words), np.int64)
        place[self.order] = np.arange(len(self.words))
        pairs, self.pair_of_token = np.unique(place[self.tokens] * (start + 1) + before, return_inverse=True)
        self.word_of_pair, self.context = pairs // (start + 1), contexts[pairs % (start + 1)]


def _seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, when a new one has the weight ``opening``.

    Customers sit down one after the other; beyond the 64th in groups of a
    thirty-second of those seated, within which the chances hardly change.
    """
    tables = np.minimum(customers, 1).astype(float)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = max(1, seated // 32)
        more = np.minimum(customers[active] - seated, group)
        chance = opening[active] / (opening[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(more, np.clip(chance, 0, 1))
        seated += group
        active = active[customers[active] > seated]
    return tables


class _Restaurants:
    """All customers for the words of one part, as asked by every block."""

    def __init__(self, questions: list[dict]):
        words = np.concatenate([_unpacked(q["words"], "<u8") for q in questions])
        widths = np.concatenate([_unpacked(q["widths"], "<u4") for q in questions]).astype(np.int64)
        contexts = np.concatenate([_unpacked(q["contexts"], "<u8") for q in questions])
        counts = np.concatenate([_unpacked(q["counts"], "<u4") for q in questions])
        distinct, self.word_asked = np.unique(words, return_inverse=True)
        self.contexts, context = np.unique(contexts, return_inverse=True)
        pairs, self.pair_asked = np.unique(np.repeat(self.word_asked, widths) * len(self.contexts) + context,
                                           return_inverse=True)
        self.customers = np.bincount(self.pair_asked, counts, len(pairs)).astype(np.int64)
        word, self.context = pairs // len(self.contexts), pairs % len(self.contexts)
        self.word_counts = np.bincount(word, self.customers, len(distinct)).astype(np.int64)
        group = (self.contexts & np.uint64((1 << _GROUP_BITS) - 1)).astype(np.int64)[self.context]
        dishes, self.dish = np.unique(word << _GROUP_BITS | group, return_inverse=True)  # in the groups' restaurants
        self.word, self.group = dishes >> _GROUP_BITS, dishes & ((1 << _GROUP_BITS) - 1)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts))

    def by_group(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.group, values, _START + 1)

    def sweeps(self, model: PitmanYor, totals: dict, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
        """After each Gibbs sweep: tables by pair, customers, tables and probability by dish of a group, root tables by word."""
        rng = np.random.default_rng(seed)
        base = 1 / (totals["vocabulary"] + 1)
        root = self.word_counts / max(totals["tokens"], 1) + base * 1e-3
        chance = root[self.word]
        weight = (model.strength + model.discount * totals["context_tables"])[self.context]
        group_weight = (model.strength + model.discount * totals["group_tables"])[self.group]
        group_customers = model.strength + totals["group_customers"][self.group]
        shared = model.parent_strength + model.parent_discount * totals["parent_tables"]
        for sweep in range(model.burn_in + model.samples):
            tables = _seat(self.customers, weight * chance[self.dish], model.discount, rng)
            sent = np.bincount(self.dish, tables, len(self.word)).astype(np.int64)
            group_tables = _seat(sent, group_weight * root[self.word], model.discount, rng)
            arrived = np.bincount(self.word, group_tables, len(self.word_counts)).astype(np.int64)
            own = _seat(arrived, np.full(len(arrived), shared * base), model.parent_discount, rng)
            root = ((arrived - model.parent_discount * own + shared * base)
                    / (model.parent_strength + totals["parent_customers"]))
            chance = (sent - model.discount * group_tables + group_weight * root[self.word]) / group_customers
            if sweep >= model.burn_in:
                yield tables, sent, group_tables, chance, own


def _owners(contexts: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the contexts by the part that adds them up, and where each part begins in it."""
    owner = (contexts >> np.uint64(_GROUP_BITS)) % np.uint64(parts)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(parts + 1, dtype=np.uint64))


def _dealt(rows: DataFrame, partitions: int, number: str) -> RDD:
    """Rows in the partition that a column names. All jobs on the result share one shuffle."""
    return rows.repartitionById(partitions, F.col(number)).rdd


def _beside(left: RDD, right: RDD) -> RDD:
    """All rows of each partition of ``left`` with all of the same partition of ``right``."""
    return left.glom().zip(right.glom())


def score_texts(documents: DataFrame, model: PitmanYor = PitmanYor(), id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model trained on nine tenths of them.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words between ASCII white space with A-Z
    lower-cased, then one end token. ``n_known`` counts tokens seen in training,
    ``base_score`` is that of smoothed word frequencies, ``score`` the model's.
    A NULL text is empty and has its end token. Repeated rows each train and are
    each scored; other columns are not read.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    kind = documents.schema[id_col].dataType.simpleString()
    scored = (f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    blocks = documents.select(F.col(id_col), F.col(text_col)).mapInArrow(_blocks, _BLOCK.format(id=kind)).checkpoint()
    n_blocks, tokens = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("train_tokens"), F.lit(0))).first()
    if not n_blocks:
        return spark.createDataFrame([], scored)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = _Pairs(row["tokens"], row["words"], row["endings"], row["lengths"], parts)
                trained = np.repeat(~np.array(row["held_out"]), row["lengths"])
                counts = np.bincount(pairs.pair_of_token[trained], minlength=len(pairs.context)).astype("<u4")
                widths = np.bincount(pairs.word_of_pair, minlength=len(pairs.words)).astype("<u4")
                word_cuts = np.searchsorted(pairs.part[pairs.order], np.arange(parts + 1))
                pair_cuts = np.r_[0, np.cumsum(widths, dtype=np.int64)][word_cuts]
                words = pairs.words[pairs.order]
                found = [(p, *map(_packed, (words[a:b], widths[a:b], pairs.context[c:d], counts[c:d])), row["block"])
                         for p, (a, b, c, d) in enumerate(zip(word_cuts, word_cuts[1:], pair_cuts, pair_cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), [pa.int32(), *[pa.binary()] * 4, pa.int64()])],
                    [c.split()[0] for c in _QUESTION.split(", ")])

    columns = ["block", "tokens", "words", "endings", "lengths", "held_out"]
    questions = _dealt(blocks.select(*columns).mapInArrow(ask, _QUESTION), parts, "part")

    def count(part: int, rows: Iterator) -> Iterator[tuple]:
        """Sums that restaurants in other parts need: by context for its owner, and by group and for the root after all owners."""
        rows = list(rows)
        if not rows:
            return
        here = _Restaurants(rows)
        known = np.count_nonzero(here.word_counts)
        types = here.by_context(here.customers > 0)
        group_types = here.by_group(np.bincount(here.dish, here.customers, len(here.word)) > 0)
        group_customers = here.by_group(np.bincount(here.dish, here.customers > 0, len(here.word)))
        # Words are dealt evenly, so the other parts look like this one until their sums are known;
        # a context's first word here says nothing about them, as it is here because of that word.
        guess = {"vocabulary": known * parts, "tokens": tokens,
                 "context_tables": np.maximum(types - 1, 0) * parts + np.minimum(types, 1),
                 "group_tables": group_types * parts, "group_customers": group_customers * parts,
                 "parent_tables": known * parts, "parent_customers": group_types.sum() * parts}
        tables, sent, group_tables, _, own = list(here.sweeps(model, guess, part))[-1]
        order, cuts = _owners(here.contexts, parts)
        sums = [x[order].astype("<u8") for x in (here.contexts, here.by_context(here.customers), here.by_context(tables))]
        for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield owner, part, *(_packed(x[a:b]) for x in sums)
        yield parts, part, *(_packed(np.r_[x, y].astype("<u8")) for x, y in (
            (known, here.by_group(sent)), (own.sum(), here.by_group(group_tables)))), b""

    sums = _dealt(spark.createDataFrame(questions.mapPartitionsWithIndex(count), _SUMS, verifySchema=False), parts + 1, "owner")

    def add_groups(rows: Iterator) -> list[np.ndarray]:
        return [sum((np.array([_unpacked(r[2], "<u8"), _unpacked(r[3], "<u8")]).astype(float) for r in rows),
                    np.zeros((2, _START + 2)))]

    (vocabulary, *group_customers), (parent_tables, *group_tables) = spark.sparkContext.runJob(sums, add_groups, [parts])[0]
    totals = {"vocabulary": vocabulary, "tokens": tokens, "group_customers": np.array(group_customers),
              "group_tables": np.array(group_tables), "parent_tables": parent_tables, "parent_customers": sum(group_tables)}

    def add_up(owner: int, rows: Iterator) -> Iterator[tuple]:
        """Each context's customers and tables in all parts, for every part that has it."""
        rows = list(rows)
        if not rows or owner == parts:
            return
        asked = [_unpacked(r["contexts"], "<u8") for r in rows]
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        customers, tables = (np.bincount(place, np.concatenate([_unpacked(r[c], "<u8") for r in rows])).astype("<u8")[place]
                             for c in ("customers", "tables"))
        cuts = np.r_[0, np.cumsum([len(a) for a in asked])]
        for r, a, b in zip(rows, cuts, cuts[1:]):
            yield owner, r["part"], b"", _packed(customers[a:b]), _packed(tables[a:b])

    context_sums = _dealt(spark.createDataFrame(sums.mapPartitionsWithIndex(add_up), _SUMS, verifySchema=False), parts, "part")

    def answer(both: tuple[list, list]) -> Iterator[tuple]:
        rows, added = both
        if not rows:
            return
        here, part = _Restaurants(rows), rows[0]["part"]
        added.sort(key=lambda r: r["owner"])
        order, _ = _owners(here.contexts, parts)
        context_tables, context_customers = np.empty((2, len(order)))
        context_tables[order] = np.concatenate([_unpacked(r["tables"], "<u8") for r in added])
        context_customers[order] = np.concatenate([_unpacked(r["customers"], "<u8") for r in added])
        chance, weight = np.zeros(len(here.customers)), model.strength + model.discount * context_tables
        for tables, _, _, parent, _ in here.sweeps(model, totals | {"context_tables": context_tables}, part):
            chance += ((here.customers - model.discount * tables + weight[here.context] * parent[here.dish])
                       / (model.strength + context_customers[here.context]))
        steps = np.minimum(np.rint(-_LOG_STEPS * np.log10(chance / model.samples)), 65535).astype("<u2")[here.pair_asked]
        counts = here.word_counts.astype("<u8")[here.word_asked]
        word_at = pair_at = 0
        for row in rows:
            widths = _unpacked(row["widths"], "<u4")
            words, pairs = len(widths), int(widths.sum(dtype=np.int64))
            yield (row["block"] >> 32, row["block"], part, _packed(counts[word_at:word_at + words]),
                   _packed(steps[pair_at:pair_at + pairs]))
            word_at, pair_at = word_at + words, pair_at + pairs

    held = blocks.select("ids", *columns).rdd
    answers = _dealt(spark.createDataFrame(_beside(questions, context_sums).flatMap(answer), _ANSWER, verifySchema=False),
                     held.getNumPartitions(), "place")

    def score(both: tuple[list, list]) -> Iterator[tuple]:
        rows, answered = both
        answered.sort(key=lambda a: (a["block"], a["part"]))
        for row in rows:
            pairs = _Pairs(row["tokens"], row["words"], row["endings"], row["lengths"], parts)
            found = [a for a in answered if a["block"] == row["block"]]
            counts = np.empty(len(pairs.words))
            counts[pairs.order] = np.concatenate([_unpacked(a["counts"], "<u8") for a in found])
            logs = np.concatenate([_unpacked(a["logs"], "<u2") for a in found]) / -_LOG_STEPS
            starts = np.r_[0, np.cumsum(row["lengths"])[:-1]]
            base = np.log10((counts + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
            sums = [np.add.reduceat(x, starts).tolist() for x in (
                (counts > 0).astype(np.int64)[pairs.tokens], base[pairs.tokens], logs[pairs.pair_of_token])]
            for doc_id, is_held, length, known, plain, full in zip(row["ids"], row["held_out"], row["lengths"], *sums):
                yield doc_id, is_held, length, known, tokens, plain, full

    return spark.createDataFrame(_beside(held, answers).flatMap(score), scored, verifySchema=False)
