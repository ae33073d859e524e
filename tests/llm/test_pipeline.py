"""The corpus pipeline from documents to sequences, on rows made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from lossledger.llm.tokens import load_tokenizer, vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, _size int, note string"
#: Enough different words for the variety of ordinary text.
WORDS = ("the river runs past old stone houses and under a bridge where people wait for boats that bring letters from towns "
         "further north while children count birds on every roof before evening comes with rain wind or quiet light over "
         "fields gardens mills schools markets roads hills some travel by train others walk through forests to reach their "
         "work at farms shops offices harbours many still remember how winter closed this valley when snow lay deep until "
         "spring water rose between walls doors windows it was never easy but neighbours shared bread salt wood candles "
         "stories songs news about weddings ships storms harvests prices illness hope today visitors find museums cafes "
         "maps guides small hotels clean rooms friendly dogs good coffee fresh fish cheap tickets long beaches empty paths").split()


def _text(rng: random.Random, n: int = 120) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> dict[str, list[tuple]]:
    """Rows by what should become of them. The address in the private ones is invented."""
    rng = random.Random(8)
    source = lambda i: (None, "a", "b", "c")[i % 4]
    clean = [(i, _text(rng), "en", source(i), 1, None) for i in range(80)]
    copies = [(100 + i, clean[0][1], "en", "a", 2, "copy") for i in range(30)]
    private = [(200 + i, f"{_text(rng)} jo.doe{i}@mail.example.com {_text(rng)}", None, source(i), 3, "") for i in range(8)]
    bad = [(300, None, None, None, None, None), (301, "", "en", "a", 1, ""), (302, "too short", "en", "b", 1, ""),
           (303, "again and again " * 100, "en", "c", 1, "")]
    return {"clean": clean, "copies": copies, "private": private, "bad": bad, "long": [(400, _text(rng, 60_000), "en", "b", 1, "")]}


def test_each_stage_takes_effect(spark, rows, scratch_dir):
    every = [r for part in rows.values() for r in part]
    docs = spark.createDataFrame(every, SCHEMA).repartition(3)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch_dir}/{name.replace(' ', '-')}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns

    good = {r[0] for part in ("clean", "copies", "private", "long") for r in rows[part]}
    assert {r.doc_id for r in kept["quality rules"]} == good
    alone = good - {r[0] for r in rows["copies"]}
    assert Counter(r.doc_id for r in kept["near duplicates"]) == Counter(alone)
    before = {r[0]: r for r in every}
    for r in kept["personal data"]:
        assert (r.text == before[r.doc_id][1]) == (r.doc_id not in {p[0] for p in rows["private"]})
        assert "jo.doe" not in r.text and tuple(r)[2:] == before[r.doc_id][2:]
    texts = {r.doc_id: r.text for r in kept["personal data"]}
    mixed = Counter(r.doc_id for r in kept["source mix"])
    assert set(mixed) <= set(texts) and max(mixed.values()) == 2

    encode, packed = load_tokenizer(vocabulary_path("word_bpe_49k.json")), defaultdict(list)
    for r in kept["packing"]:
        packed[r.doc_id] += r.ids
    assert {i: Counter(ids) for i, ids in packed.items()} == {
        i: Counter([*encode.encode(texts[i], add_special_tokens=False).ids, 1] * n) for i, n in mixed.items()}


def test_documents_table_becomes_sequences(spark, rows, scratch_dir):
    docs = spark.createDataFrame([r for part in rows.values() for r in part], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert found and not {r.doc_id for r in found} & {r[0] for r in [*rows["bad"], *rows["copies"]]}


def test_no_documents_give_no_sequences(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
