"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.tokens import BYTE_LEVEL_PIECES, Remembered, load_tokenizer, vocabulary_path, worker_tool

#: Bytes of text cut and encoded at once; a longer text makes a batch of its own.
BATCH_BYTES = 4 << 20


def byte_balanced(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges (start, stop) of consecutive texts that hold about ``most`` bytes each."""
    start = held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


class BatchCounter:
    """Counts tokens of a batch of texts by encoding its new pieces together."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.lengths = Remembered(lambda piece: len(self.tokenizer.encode(piece, add_special_tokens=False)))
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special) or '(?!)'})")

    def cut(self, text: str) -> list[str]:
        """Pieces that are encoded apart from each other; a special token ends the text before it."""
        parts = self.special.split(text)
        if len(parts) == 1:
            return BYTE_LEVEL_PIECES.findall(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else BYTE_LEVEL_PIECES.findall(part))]

    def __call__(self, texts: list[str]) -> list[int]:
        self.lengths.trim()
        cut = [self.cut(text) for text in texts]
        new = list(filterfalse(self.lengths.__contains__, set().union(*cut)))
        self.lengths.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(self.lengths.__getitem__, pieces)) for pieces in cut]


def count_tokens(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row of ``documents``.

    The vocabulary must be a byte-level one in a ``tokenizers`` file. Counts are
    those of the library for the whole text without added special tokens.
    A NULL text counts as empty (0 bytes, 0 tokens), a NULL id stays NULL,
    repeated rows are each counted, and other columns are not read.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_tool(BatchCounter, vocabulary_path(vocabulary, folder))
        for batch in batches:
            texts = batch.column(1)
            for start, stop in byte_balanced(texts):
                part = texts.slice(start, stop - start)
                tokens = counter([t or "" for t in part.to_pylist()])
                sizes = pc.fill_null(pc.binary_length(part), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), sizes, pa.array(tokens, pa.int64())],
                    [id_col, "n_bytes", "n_tokens"])

    return (documents.select(F.col(id_col), F.col(text_col))
            .mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long"))


def documents_over_limit(documents: DataFrame, limit: int = 1024, **options) -> DataFrame:
    """Token counts with ``over_limit``, true for texts of more than ``limit`` tokens."""
    return count_tokens(documents, **options).withColumn("over_limit", F.col("n_tokens") > limit)
