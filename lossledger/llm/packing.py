"""Packing tokenised documents into training sequences of one length.

Documents are placed online by the sum-of-squares rule. A partly filled window
is known by its fill level, and ``counts[h]`` says how many windows stand at
level h. A piece goes to the level that leaves the sum of the squared counts
smallest, which keeps windows spread over the levels, so that a fitting gap
exists for most pieces and only few windows stay open.

A document longer than a window fills whole windows first. What is open when a
task's documents end is closed by moving the emptiest windows' pieces into the
gaps of the fullest, cutting them where a gap ends. The last remainder is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.tokens import Remembered, load_tokenizer, vocabulary_path, worker_tool

#: Pieces handed to Spark at once.
FLUSHED_ROWS = 1_000

PIECE_SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


# Letters that stay as they are under Unicode normalisation, then symbols that start no contraction.
_WORD_AND_MARKS = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts for a vocabulary that drops white space and case, as little-endian 32-bit ids.

    Such a vocabulary encodes what stands between two blanks or line breaks on
    its own, and a word apart from the marks after it. So each distinct
    lower-case word is encoded once, and a text's new words are encoded together:
    the last token of a word is marked as such, which tells where each ends.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.ids = Remembered(self._encode)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, piece: str) -> bytes:
        return self._ids(piece).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode the new pieces that are a word with marks after it; others are encoded when met."""
        known, older = self.ids, self.ids.older
        found = [(p, m[1].lower(), m[2]) for p in pieces
                 if p not in known and p not in older and (m := _WORD_AND_MARKS.fullmatch(p)) and "<|" not in m[2]]
        words = [w for w in {w for _, w, _ in found} if w not in known and w not in older]
        if words:
            ids = self._ids(" ".join(words))
            data, stops = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            known.update(zip(words, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=True))
        for piece, word, marks in found:
            known[piece] = known[word] + known[marks] if marks else known[word]

    def __call__(self, text: str) -> bytes:
        self.ids.trim()
        pieces = text.replace("\n", " ").split(" ")
        self._learn(set(pieces))
        return b"".join(map(self.ids.__getitem__, pieces))


class SumOfSquaresPacker:
    """Places pieces into windows of ``size`` tokens; yields windows as lists of pieces when they close.

    A piece is (document, start, ids) with ids as bytes of 4 for each token.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open windows by fill level; 0 and size stay 0
        self.open: list[list] = [[] for _ in range(size + 1)]  # by level, each window a list of pieces

    def _level_for(self, length: int) -> int:
        """The fill level whose window takes the piece; 0 opens a new one."""
        # By how much the sum of squares changes when a window moves from level h to h + length, less 2.
        change = 2 * (self.counts[length:] - self.counts[:self.size + 1 - length])
        change[-1] -= 1  # a window that closes leaves the sum
        change[self.counts[:len(change)] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[length] - 1  # a new window only adds one
        # Among equals the fullest window, so that windows close early.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, document, ids: bytes) -> Iterator[list]:
        """Place all tokens of a document."""
        width = 4 * self.size
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            yield [(document, at // 4, ids[at:at + width])]
        if rest := ids[whole:]:
            length = len(rest) // 4
            level = self._level_for(length)
            window = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append((document, whole // 4, rest))
            if level + length == self.size:
                yield window
            else:
                self.open[level + length].append(window)
                self.counts[level + length] += 1

    def finish(self) -> Iterator[list]:
        """Close what is open, cutting pieces so that only the last remainder is short."""
        left = [window for level in reversed(self.open) for window in level]  # fullest first
        self.__init__(self.size)
        first, last = 0, len(left) - 1
        while first < last:
            target = left[first]
            gap = self.size - sum(len(ids) for *_, ids in target) // 4
            while gap and first < last:
                document, start, ids = left[last].pop()
                take = min(gap, len(ids) // 4)
                target.append((document, start, ids[:4 * take]))
                gap -= take
                if 4 * take < len(ids):
                    left[last].append((document, start + take, ids[4 * take:]))
                if not left[last]:
                    last -= 1
            if not gap:
                yield target
                first += 1
        if first == last:
            yield from self._powers_of_two(left[first])

    def _powers_of_two(self, pieces: list) -> Iterator[list]:
        rest = sum(len(ids) for *_, ids in pieces) // 4
        while rest:
            gap = length = 1 << (rest.bit_length() - 1) if rest < self.size else self.size
            window = []
            while gap:
                document, start, ids = pieces.pop()
                take = min(gap, len(ids) // 4)
                window.append((document, start, ids[:4 * take]))
                gap -= take
                if 4 * take < len(ids):
                    pieces.append((document, start + take, ids[4 * take:]))
            yield window
            rest -= length


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
                   end_id: int = 1, vocabulary: str = "word_bpe_49k.json", folder: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with the sequence that holds it.

    A document's tokens are those of its whole text and then ``end_id``. Each
    token lies in exactly one piece. ``start`` is the piece's first token in the
    document, ``offset`` its place in the sequence ``sequence_id``; offsets
    leave no gap. ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit
    numbers, ``doc_tokens`` the document's length. A sequence has ``size``
    tokens or a power of two fewer. ``with_ids`` adds the piece's token ids as ``ids``.

    A NULL text is packed as empty, with its end token. Rows with a NULL or
    repeated id are documents of their own. Other columns are not read. Every
    task packs the rows it reads, so no document is moved.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = worker_tool(WordEncoder, vocabulary_path(vocabulary, folder)), SumOfSquaresPacker(size)
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held: list[bytes] = []

        def add(window: list) -> None:
            nonlocal next_id
            offset = 0
            for (doc, total), start, ids in window:
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, next_id, offset))
                offset += len(ids) // 4
                if with_ids:
                    held.append(ids)
            next_id += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
                names.append("ids")
            rows.clear()
            held.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.types[0]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for window in packer.place((doc, len(ids) // 4), ids):
                    add(window)
                if len(rows) >= FLUSHED_ROWS:
                    yield flush()
        if id_type is not None:
            for window in packer.finish():
                add(window)
            yield flush()

    return (documents.select(F.col(id_col), F.col(text_col))
            .mapInArrow(pack, f"`{id_col}` {kind}, {PIECE_SCHEMA}" + ", ids array<int>" * with_ids))
