"""From raw documents to packed training sequences.

Each stage takes what the one before kept and is written as Parquet to the
session's shared checkpoint folder before the next one reads it, so a lost executor costs one
stage's tasks at most.

Documents without text, or with too little of it, go in the first stage. A NULL language or
source is a value like any other, repeated rows are near duplicates of each other, and
further columns, whatever their names, stay until packing. No documents give no sequences.

    spark-submit --py-files lossledger.zip corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from lossledger.llm import fertility, mixing, packing, simhash, surrogates
from lossledger.llm.queries import MIX_SHARE, MIX_WEIGHTS, surrogate_key
from lossledger.session import fresh_work_dir


def drop_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets, which keep the length of most texts."""
    return surrogates.replace_personal_data(docs, surrogate_key(spark), entities_col=None)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
