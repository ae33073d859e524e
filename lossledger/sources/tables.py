"""Readers for the tables the jobs start from.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job selects are read: Spark prunes the others at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


class Inputs:
    """Lazy access to the tables of one data directory.

    ``Inputs(spark, d).report_rows`` reads ``d/report_rows.parquet``; nothing is
    scanned until an action runs. ``tables`` takes the place of tables of the directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **tables: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.__dict__.update(tables)

    def given(self, name: str) -> bool:
        """Whether the table was given in place of the directory's own."""
        return name in self.__dict__

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
