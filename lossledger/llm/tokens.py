"""Public tokenizer vocabularies inside Spark tasks.

A tokenizer never merges across certain boundaries, so a text can be cut there
and each distinct piece encoded once. Every Python worker keeps the pieces it
has met in a dictionary of bounded size; results never depend on what it holds.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

#: Distinct pieces a worker remembers before it lets go of those not met lately.
REMEMBERED_PIECES = 500_000

# Unicode white space, as the vocabularies' split patterns see it. Python's \s
# also holds the separators U+001C-U+001F, which they treat as symbols.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces between which byte-level vocabularies never merge: a word with the
#: blank before it, white space up to the blank of the next word, and the rest.
BYTE_LEVEL_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names on the worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def worker_tool(kind: type, path: str):
    """``kind(path)``, kept by the Python worker until it needs another one, so that one set of pieces is held."""
    return kind(path)


def load_tokenizer(path: str):
    """The tokenizer of a .json file, with neither truncation nor padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Remembered(dict):
    """A dictionary that computes missing values and, once full, keeps only those it is asked for again."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        self[piece] = value
        return value

    def trim(self, most: int = REMEMBERED_PIECES) -> None:
        """Call between texts: what was not met since the last time it was full goes."""
        if len(self) > most:
            self.older = dict(self)
            self.clear()
