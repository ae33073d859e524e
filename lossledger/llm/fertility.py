"""Quality rules from plain text statistics and tokeniser fertility.

A vocabulary built from much ordinary text is a yardstick: text unlike it falls
into short tokens, into single bytes, or into the same few tokens again and
again. Each document gets its characters per token, the share of tokens that
are bytes standing in for unknown characters, and its token entropy, and must
stay inside the bands of its language, or of its script where the language is
unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.tokens import Remembered, vocabulary_path, worker_tool


@dataclass(frozen=True)
class Band:
    """What a document of a language or script must keep to.

    ``entropy`` is the least collision entropy in bits, -log2 of the chance that
    two tokens drawn from the text are the same. Unlike Shannon's it hardly
    depends on the length of a text.
    """

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float


#: Bands by language code.
LANGUAGE_BANDS = {
    "en": Band((1.85, 7.0), 0.02, 5.35),
    "de": Band((1.85, 7.0), 0.02, 5.30),
    "fr": Band((1.75, 7.0), 0.02, 5.35),
    "es": Band((1.65, 7.0), 0.02, 5.15),
}
#: Bands for texts of other or unknown languages, by script.
SCRIPT_BANDS = {"latin": Band((1.6, 7.0), 0.05, 5.10), "other": Band((0.3, 7.0), 0.75, 4.50)}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


def repeated_words(words: list) -> int:
    """How many words lie in a window of three words that occurs twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, reach = 0, 0  # windows that start before `reach` share words with the last repeated one
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


class FertilityMeter:
    """Text statistics and fertility of single texts, for a sentencepiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
        # The vocabulary holds no piece that spans two words.
        self.ids = Remembered(lambda word: np.array(model.encode(word.decode(), num_threads=1), np.int32).tobytes())

    def __call__(self, text: str) -> tuple:
        self.ids.trim()
        words = text.encode().split()  # bytes split at ASCII white space only
        lines = [line for line in text.split("\n") if line.encode().strip()] if "\n" in text else []
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        stats = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))
        ids = np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)
        if not len(ids):
            return *stats, None, None, None
        share = np.bincount(ids) / len(ids)
        return *stats, chars / len(ids), float(self.is_byte[ids].mean()), float(-np.log2(share @ share))


def _band(text: str, language: str | None, bands: Mapping[str, Band], scripts: Mapping[str, Band]) -> Band:
    if language in bands:
        return bands[language]
    letters = [c for c in text if c.isalpha()]
    return scripts["latin" if 2 * sum(c < "ɐ" for c in letters) >= len(letters) else "other"]


def _judged(texts: pa.Array, languages: pa.Array, meter: FertilityMeter, bands, scripts) -> Iterator[tuple]:
    for text, language in zip(texts, languages.to_pylist()):
        text = text.as_py() or ""
        row = meter(text)
        words, repeated, (per_token, byte_share, entropy) = row[0], row[4], row[5:]
        failed = words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * words
        kept = False
        if not failed:
            band = _band(text, language, bands, scripts)
            low, high = band.chars_per_token
            kept = low <= per_token <= high and byte_share <= band.byte_share and entropy >= band.entropy
        yield *row, failed, kept


def judge_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    bands: Mapping[str, Band] = LANGUAGE_BANDS, scripts: Mapping[str, Band] = SCRIPT_BANDS,
                    vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Statistics, fertility and verdict for every row of ``documents``.

    ``base_failed`` marks texts under 50 words or with over half of their words
    in repeated three-word windows; ``kept`` is true for the others that keep
    to their band. A NULL or empty text has no words, NULL measures and is not
    kept. A NULL language is judged by script. Repeated rows are each judged;
    other columns are not read.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    columns = [*STATISTICS, *MEASURES, "base_failed", "kept"]
    types = [*[pa.int64()] * 5, *[pa.float64()] * 3, *[pa.bool_()] * 2]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = worker_tool(FertilityMeter, vocabulary_path(vocabulary, folder))
        for batch in batches:
            found = list(zip(*_judged(batch.column(1), batch.column(2), meter, bands, scripts))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(found, types))], [id_col, *columns])

    return documents.select(F.col(id_col), F.col(text_col), F.col(lang_col)).mapInArrow(
        judge, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in STATISTICS) + ", "
        + ", ".join(f"{c} double" for c in MEASURES) + ", base_failed boolean, kept boolean")


def keep_good_documents(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        bands: Mapping[str, Band] = LANGUAGE_BANDS, scripts: Mapping[str, Band] = SCRIPT_BANDS,
                        vocabulary: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, with all their columns."""
    text_at, lang_at = documents.columns.index(text_col), documents.columns.index(lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = worker_tool(FertilityMeter, vocabulary_path(vocabulary, folder))
        for batch in batches:
            verdicts = _judged(batch.column(text_at), batch.column(lang_at), meter, bands, scripts)
            yield batch.filter(pa.array([kept for *_, kept in verdicts], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
