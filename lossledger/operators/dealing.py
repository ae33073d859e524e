"""Dealing rows out once for several steps that group them by the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with the same ``keys`` in the same task, over all shuffle partitions.

    Groupings and windows whose columns include the keys then need no further shuffle. As the
    number of partitions is given, adaptive execution doesn't merge them into fewer large ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
