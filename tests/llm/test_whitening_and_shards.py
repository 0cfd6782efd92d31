"""Whitening against a dense decomposition, and shards against their promises, on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import queries, shards
from contrail.llm.whitening import whiten_vectors
from contrail.sources.tables import read_table

VECTORS = "vec_id long, embedding array<double>, x string"


def table(spark, vectors: list) -> object:
    return spark.createDataFrame([(i, v, "other column") for i, v in enumerate(vectors)], VECTORS)


def test_whitening_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    sound = (rng.normal(size=(200, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])).tolist()
    sound += [sound[0]] * 150 + [[-0.0, 0.001, -0.001, 1e-300, 0.0, 0.0]]
    broken = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found, model = whiten_vectors(table(spark, sound + broken).repartition(5))
    rows = {row["vec_id"]: row for row in found.collect()}
    x = np.floor(256 * np.array(sound)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - fitted.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert sorted(rows) == list(range(len(sound)))
    assert np.allclose(np.abs([rows[i]["whitened"] for i in range(len(sound))]), np.abs(expected), atol=1e-9)
    assert [int(rows[i]["deviation"]) for i in range(len(sound))] == ((len(fitted) * x - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert model.n == len(fitted) and model.identity_error < 1e-12
    assert np.allclose(model.variances / model.total_variance, values[:-5:-1] / values.sum(), rtol=1e-12)


@pytest.mark.parametrize("vectors, varying", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0], [5.0, 2.0]], 1)])
def test_directions_without_variance_have_no_coordinate(spark, vectors, varying):
    found, model = whiten_vectors(table(spark, vectors))
    rows = found.collect()
    assert len(rows) == sum(bool(v) for v in vectors)
    assert all([w is not None for w in row["whitened"]] == [True] * varying + [False] * (2 - varying) for row in rows)
    assert model.identity_error < 1e-12


def test_equal_variances_give_separate_directions(spark):
    corners = np.vstack([np.eye(5), -np.eye(5)]).tolist()
    found, model = whiten_vectors(table(spark, corners))
    assert np.allclose(model.variances, 256**2 / 5)
    z = np.array([row["whitened"] for row in found.collect()])
    assert np.allclose(z.T @ z / len(z), np.eye(4))


def test_deviations_are_exact_beyond_64_bits(spark):
    found, _ = whiten_vectors(table(spark, [[2.0**45 + 1, 0.0], [-(2.0**45), 1.0]]))
    step = 256 * (2**46 + 1)
    assert [int(row["deviation"]) for row in found.collect()] == [step**2 + 256**2] * 2


def test_shards_are_equal_complete_and_repeatable(spark, sf001):
    docs = read_table(spark, sf001, "documents").withColumn("slot", F.lit("clash")).withColumn("place", F.lit(7))
    first = shards.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    again = shards.shuffle_into_shards(docs.repartition(9), shards=7, bucket_bytes=20_000)
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in first} == {r["doc_id"]: (r["shard"], r["slot"]) for r in again.collect()}
    assert Counter(r["text"] for r in first) == Counter(r["text"] for r in docs.collect())
    sizes = Counter(r["shard"] for r in first)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in first} == {(s, i) for s, n in sizes.items() for i in range(n)}
    # In random order neighbours in the table are no neighbours in the shards.
    places = [r["doc_id"] for r in sorted(first, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(places, np.arange(len(places)))[0, 1]) < 0.3


def test_shards_deal_out_copies_of_one_row(spark):
    rows = [(1, "the same text " * 20)] * 600 + [(None, None)] * 5 + [(i, str(i)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    bucketed = shards._bucketed(docs, "doc_id", "text", 1, 10_000)
    assert max(row["count"] for row in bucketed.groupBy("bucket", "part").count().collect()) < 200
    found = shards.shuffle_into_shards(docs, shards=4, bucket_bytes=10_000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    assert sorted(Counter(r["shard"] for r in found).values()) == [226, 226, 226, 227]


def test_shards_of_few_rows(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert {r["slot"] for r in shards.shuffle_into_shards(docs).collect()} == {0}
    assert shards.shuffle_into_shards(docs.limit(0)).collect() == []


def test_query_columns(spark, sf001):
    placed = queries.shuffled_shards(spark, sf001)
    assert placed.where("size < 16 OR text_crc32 < 0 OR law != 'rows' OR grown_shard IS NOT NULL").count() == 0
    whitened = queries.whitened_embeddings(spark, sf001)
    vectors = read_table(spark, sf001, "embeddings").count()
    assert whitened.groupBy("component").count().collect() and whitened.count() == 4 * vectors
