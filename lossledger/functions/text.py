"""Column expressions that turn loss-report text into typed values.

Every function here takes and returns a ``Column``; all of them are built-in
Spark expressions, so they run inside whole-stage code generation on the
executors and never ship rows to Python.

The loss-item grammar is a heuristic that earlier loads relied on, and the
stored tables were written with it, so its quirks are kept on purpose:

* a number of one to four digits followed by whitespace gets a comma after it,
  so ``(5 destroyed)`` lists id 5 with status ``destroyed``;
* the status is whatever follows the last comma, so a number in prose splits it;
* every substring ``and`` becomes a comma in the copy used for ids, also
  inside words, where the fragments simply fail to parse as ids.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one to four digit number that starts at a word boundary and is followed
# by whitespace: the place where a comma is missing in item lists.
UNDELIMITED_NUMBER = r"\b(\d{1,4})(?=\s)"
# A whole token that reads as an integer, optionally with a fractional part
# that is dropped; surrounding whitespace is allowed.
LENIENT_INT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# A listed token that reads as an integer of at most nine digits, which always fits an int.
SHORT_LISTED_INT = r"(?:^|,)\s*[+-]?\d{1,9}(?:\.\d*)?\s*(?:,|$)"
# The characters that ``\s`` stands for in a regular expression.
WHITESPACE = " \t\n\x0b\f\r"
# A single-quoted span, such as a ship name.
QUOTED_SPAN = r"'[^']*'"
# The status labels of a category summary, in the order of the table columns.
SUMMARY_LABELS = ("destroyed", "damaged", "abandoned", "captured")
# The first digit run directly followed by a comma: the stated total.
LEADING_TOTAL = r"(\d+),"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: str | Column) -> Column:
    """Remove U+0020 at both ends; tabs, NBSP and line breaks stay.

    Spark's ``trim`` strips only the plain blank, which is the documented
    behaviour of the loader, so values padded with other whitespace keep it.
    """
    return F.trim(_col(c).cast("string"))


def strip_brackets(c: str | Column) -> Column:
    """Delete every ``(`` and ``)``."""
    return F.translate(_col(c), "()", "")


def delimit_numbers(c: str | Column, literal_one: bool = False) -> Column:
    """Insert a comma after each short number that is followed by whitespace.

    With ``literal_one=True`` the number itself is replaced by the text ``1``,
    which is what the loader that wrote the legacy tables did; use it only to
    reconcile with those tables.
    """
    return F.regexp_replace(_col(c), UNDELIMITED_NUMBER, "1," if literal_one else "$1,")


def normalize_conjunction(c: str | Column) -> Column:
    """Turn every substring ``and`` into a comma (inside words too)."""
    return F.replace(_col(c), F.lit("and"), F.lit(","))


def split_list(c: str | Column) -> Column:
    """Split at each comma, keeping empty tokens and the whitespace around tokens.

    A single character is split at without a regular expression, which would be compiled for every row.
    """
    return F.split(_col(c), ",")


def lenient_int(c: str | Column) -> Column:
    """Read a token as int: the integer part of ``[+-]digits[.digits]``.

    Surrounding whitespace is allowed; anything else, and values beyond the
    int range, give NULL. ``1.5`` reads as 1, ``1-3`` and ``.5`` as NULL.
    """
    return _digits_to_int(F.regexp_extract(_col(c), LENIENT_INT, 1))


def _digits_to_int(digits: Column) -> Column:
    """An extracted digit run as int; '' (no match) becomes NULL before the cast.

    Guarding the cast keeps non-numeric text off the exception path of
    ``try_cast``, which is far slower than a NULL check.
    """
    return F.nullif(digits, F.lit("")).try_cast("int")


def trailing_label(c: str | Column) -> Column:
    """Text after the last comma and its whitespace; all of it without a comma."""
    text = _col(c)
    return F.when(F.contains(text, F.lit(",")), F.ltrim(F.substring_index(text, ",", -1), F.lit(WHITESPACE))).otherwise(text)


def strip_quoted(c: str | Column) -> Column:
    """Remove single-quoted spans; the result is not trimmed again."""
    text = _col(c)
    return F.when(F.contains(text, F.lit("'")), F.regexp_replace(text, QUOTED_SPAN, "")).otherwise(text)


def labelled_count(c: str | Column, label: str) -> Column:
    """Digits after the first ``<label>:`` and optional whitespace, as int.

    NULL when the label is absent, no digits follow it, or the number does not
    fit an int. The label is matched case-sensitively, as a substring.
    """
    return _digits_to_int(F.regexp_extract(_col(c), re.escape(label) + r":\s*(\d*)", 1))


def leading_total(c: str | Column) -> Column:
    """The first digit run that is directly followed by a comma, as int."""
    return _digits_to_int(F.regexp_extract(_col(c), LEADING_TOTAL, 1))


def item_list(c: str | Column, literal_one: bool = False) -> Column:
    """A loss item as a comma-separated list: brackets removed, commas inserted."""
    return delimit_numbers(strip_brackets(c), literal_one=literal_one)


def list_status(listed: str | Column) -> Column:
    """The status text of an ``item_list``: its last comma segment without quoted names."""
    return strip_quoted(trailing_label(listed))


def list_tokens(listed: str | Column) -> Column:
    """The comma-separated tokens of an ``item_list``, unparsed."""
    return split_list(normalize_conjunction(listed))


def item_status(c: str | Column, literal_one: bool = False) -> Column:
    """The status text of a loss item: brackets removed, commas inserted,
    the last comma segment kept and quoted names removed."""
    return list_status(item_list(c, literal_one=literal_one))


def item_tokens(c: str | Column, literal_one: bool = False) -> Column:
    """The comma-separated tokens of a loss item's id list, unparsed.

    Explode this and apply ``lenient_int`` to the exploded column: the parse
    then runs in generated code instead of an interpreted lambda.
    """
    return list_tokens(item_list(c, literal_one=literal_one))


def item_ids(c: str | Column, literal_one: bool = False) -> Column:
    """Array of the ids listed in a loss item; NULL entries for bad tokens."""
    return F.transform(item_tokens(c, literal_one=literal_one), lenient_int)


def lists_id(c: str | Column) -> Column:
    """Whether a loss item lists any id, as :func:`item_ids` reads them.

    One search settles nearly every text. Only those whose sole candidates have ten or more
    digits, leading zeros included, have their tokens parsed, to see if one fits an int.
    """
    listed = normalize_conjunction(delimit_numbers(strip_brackets(c)))
    return (F.when(listed.rlike(SHORT_LISTED_INT), True)
            .when(listed.rlike(r"\d{10}"), F.exists(item_ids(c), lambda i: i.isNotNull())).otherwise(False))


def first_status_word(c: str | Column, words: tuple[str, ...] = SUMMARY_LABELS,
                      other: str = "other") -> Column:
    """The word of ``words`` whose first occurrence in the text comes earliest.

    Case-sensitive substring search; ``other`` when none occurs. For
    ``damaged and abandoned`` this is ``damaged``.
    """
    col = _col(c)
    positions = [F.when(F.instr(col, w) > 0, F.struct(F.instr(col, w).alias("pos"), F.lit(i).alias("rank"),
                                                      F.lit(w).alias("word")))
                 for i, w in enumerate(words)]
    best = F.array_min(F.array_compact(F.array(*positions)))
    return F.coalesce(best["word"], F.lit(other))


def url_host(c: str | Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the end.

    NULL for values without ``://``.
    """
    col = _col(c)
    return F.when(F.instr(col, "://") > 0, F.lower(F.regexp_extract(col, r"://([^/?#]*)", 1)))

