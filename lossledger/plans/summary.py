"""Category summaries: the five loss counts stated in each category's text.

The counts are parsed from the summary text, not summed from the item rows.
The text is repeated on every row of its category, so rows are made distinct
first (a shuffle with map-side partial aggregation that collapses the repeats)
and only the distinct texts are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.functions.text import SUMMARY_LABELS, labelled_count, leading_total
from lossledger.plans.scan import trimmed
from lossledger.schema import COUNT_COLUMNS, TAG_COLUMNS

SUMMARY_INPUT = ("category_counter", "category_name", "category_summary")


def summary_rows(rows: DataFrame) -> DataFrame:
    """Parse accepted report rows into summary rows, tags first.

    One row per distinct (tags, counter, name, summary) after trimming U+0020;
    the counter is then dropped, so equal rows can remain. The four status
    counts are 0 when their label is absent; ``total`` stays NULL when the text
    states none.
    """
    base = trimmed(rows.select(*TAG_COLUMNS, *SUMMARY_INPUT), SUMMARY_INPUT).distinct()
    text = F.col("category_summary")
    counts = {label: F.coalesce(labelled_count(text, label), F.lit(0)) for label in SUMMARY_LABELS}
    return base.select(*TAG_COLUMNS, "category_name",
                       *[v.alias(k) for k, v in counts.items()],
                       leading_total(text).alias("total"))


def category_counts(summary: DataFrame) -> DataFrame:
    """Per snapshot and category, the largest value of each count column.

    A category can carry a stale summary line; the largest value wins. A NULL
    total stays NULL only when every row's total is NULL.
    """
    return (summary.groupBy(*TAG_COLUMNS, "category_name")
            .agg(*[F.max(c).alias(c) for c in COUNT_COLUMNS]))
