"""Column expressions that read tags out of a landed file's name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first run of four digits, '-', two digits, '-', two digits: the
# snapshot date in a file name. It is kept as text and not checked as a date.
NAME_DATE = r"(\d{4}-\d{2}-\d{2})"


def file_name_of(path: str | Column) -> Column:
    """The last '/'-separated part of a path; directories never take part."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def decoded_file_name(path: str | Column) -> Column:
    """File name of a Spark file path, percent-decoded.

    ``_metadata.file_name`` of a file source is percent-encoded; ``+`` is
    protected first because ``url_decode`` would turn it into a blank.
    """
    col = F.col(path) if isinstance(path, str) else path
    return F.url_decode(F.replace(file_name_of(col), F.lit("+"), F.lit("%2B")))


def date_from_name(name: str | Column) -> Column:
    """The first ``YYYY-MM-DD`` run of the name as text; NULL when there is none."""
    col = F.col(name) if isinstance(name, str) else name
    return F.nullif(F.regexp_extract(col, NAME_DATE, 1), F.lit(""))


def valid_date(text: str | Column) -> Column:
    """The text as a DATE when it is a real calendar date in yyyy-MM-dd form."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
