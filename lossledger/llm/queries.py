"""The corpus operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.llm import (collocations, decontaminate, fertility, mixing, neighbour_graph, packing, pitman_yor, ranked_search,
                            simhash, surrogates, token_counts, url_filter, weak_labels)

#: Weights that the sources of the corpus take in turn, and the size of the mix in corpus sizes.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5

#: A made-up key for trying things out. Set ``lossledger.surrogates.key`` in the session for real data.
EXAMPLE_KEY = "not a secret"

URL_RULES = (
    url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> bytes:
    """The session's key for surrogates."""
    return spark.conf.get("lossledger.surrogates.key", EXAMPLE_KEY).encode()


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from weak labels."""
    return weak_labels.score_quality(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus."""
    return pitman_yor.score_texts(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbour_graph.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = mixing.mixing_plan(_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced, and where the surrogates stand."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, surrogate_key(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, tokeniser fertility and verdict of every document."""
    return fertility.judge_documents(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1024 tokens."""
    return token_counts.documents_over_limit(_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by rules, or by the classifier where none fits."""
    examples = [(url, blocked) for urls, blocked in ((url_filter.BLOCKED_EXAMPLES, True),
                                                     (url_filter.ALLOWED_EXAMPLES, False)) for url in urls]
    classifier = url_filter.fit_url_classifier(spark.createDataFrame(examples, "url string, blocked boolean"))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, classifier)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand verbatim in benchmark items, and in how many items.

    The items are named by the SHA-256 of their ids, sorted as text and joined by commas.
    """
    found = decontaminate.verbatim_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return found.select(
        "doc_id", "n_words", decontaminate.words_hit(F.col("matches")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
