"""The stages from raw documents to token ids, each judged by what it drops."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from contrail.workspace import write_stage

# Made up for the tests, like all texts here.
ITEM = "The farmer Thomas sold 12 apples and 30 pears to a shop, then he bought 12 more apples for 5 dollars each."
FILTERS = corpus_pipeline.STAGES[:-1]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def write_tables(spark, folder, texts: dict[int, str | None]) -> str:
    """Documents under 200 are labelled as good."""
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 200), 0) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, ITEM), (2, None)] if texts else [], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: dict[int, str | None] = {i: prose(rng, 80) for i in range(60)}
    texts |= {200 + i: prose(rng, 60).upper().replace(" ", "!! ") for i in range(60)}
    texts |= {100: texts[3], 101: texts[3].upper().lower(), 102: texts[4] + " Then more.", 103: f"{prose(rng, 80)} {ITEM}"}
    return texts


def test_each_stage_drops_what_it_is_for(spark, tmp_path, corpus):
    folder = write_tables(spark, tmp_path, corpus)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left, dropped = docs.columns, set(corpus), []
    for _, stage in FILTERS:
        docs, _ = write_stage(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        dropped.append(left - kept)
        left = kept
    # Of equal texts the largest id stays, of similar ones the smallest.
    assert dropped == [set(range(200, 260)), {3, 100}, {102}, {103}]


def test_filters_accept_an_empty_table(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in FILTERS:
        docs, _ = write_stage(stage(spark, docs, folder), "stage")
    assert docs.count() == 0


def test_the_whole_pipeline_leaves_decodable_tokens_and_one_table(spark, tmp_path, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, write_tables(spark, tmp_path, corpus)).collect()
    assert {r["doc_id"] for r in rows} == set(range(60)) - {3} | {101}
    assert all(r["decodes"] and len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
