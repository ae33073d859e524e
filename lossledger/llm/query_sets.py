"""Texts that a corpus is searched for: benchmark items, questions.

Such a set is small beside the corpus but has no fixed size. It visits the
executors in blocks of bounded size, each searched against the whole corpus, so
neither the Spark driver nor a task ever holds more than one block of it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Text in one block. A longer text makes a block of its own.
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def in_blocks(queries: DataFrame, id_col: str, text_col: str, most: int = BLOCK_BYTES) -> Iterator[list[Row]]:
    """The rows (id, text) of ``queries`` in lists of about ``most`` bytes of text. Rows without a word are left out."""
    block, held = [], 0
    for row in queries.select(F.col(id_col), F.col(text_col)).toLocalIterator():
        if not plain_words(row[1]):
            continue
        size = len(row[1].encode())
        if block and held + size > most:
            yield block
            block, held = [], 0
        block.append(row)
        held += size
    if block:
        yield block
