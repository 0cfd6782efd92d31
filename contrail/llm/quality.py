"""Text quality scored by the labelled texts that are nearest in a latent space.

A text is described by its kinds of characters, three in a row (letters,
capitals, digits, each punctuation mark), by the percentage of its words that
repeat the one before, and by how many runs of three words it repeats.
Latent semantic analysis of a sample of labelled texts turns these counts
into a few dimensions. Every text is then compared with all texts of the
sample, in blocks, and the nearest ones vote with their labels, weighted by
cosine similarity.

NULL and empty texts have nothing to vote on and score 0. Without labelled
texts of both classes every text scores the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import returning_memory, text_lists, windows, word_hashes

# Labelled texts of each class that the model is fitted on, and that texts are compared with.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 32
NEIGHBOURS = 25
# Similarities are raised to this power, so that close neighbours outweigh distant ones.
SHARPNESS = 8
# A kind of three characters is used if so many texts of the sample have it.
MIN_TEXTS = 5
# Texts compared at once.
BLOCK = 512

# Kinds of bytes: letters, capitals, digits, space, line feed, controls, then each punctuation mark.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[]_|~"
_KIND = np.zeros(256, dtype=np.int32)
_KIND[65:91], _KIND[48:58], _KIND[:32], _KIND[127] = 1, 2, 5, 5
_KIND[32], _KIND[10] = 3, 4
for _place, _mark in enumerate(_MARKS):
    _KIND[ord(_mark)] = 6 + min(_place, 25)
_TRIPLES = 32**3
_FEATURES = _TRIPLES + 2


def _counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and counts of each text."""
    for text, words in zip(texts, word_hashes(texts)):
        kind = _KIND[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
        triples = np.bincount(kind[:-2] * 1024 + kind[1:-1] * 32 + kind[2:], minlength=1) if len(kind) > 2 else np.zeros(1)
        found = np.flatnonzero(triples)
        runs = windows(words, 3)
        repeats = np.array([100 * (words[1:] == words[:-1]).mean() if len(words) > 1 else 0, len(runs) - len(np.unique(runs))])
        more = np.flatnonzero(repeats)
        yield np.concatenate((found, _TRIPLES + more)), np.concatenate((triples[found], repeats[more]))


def _dense(used: np.ndarray, texts: Iterable[tuple[np.ndarray, np.ndarray]], count: int) -> np.ndarray:
    """The counts of the features in use, one row per text."""
    column = np.full(_FEATURES, -1)
    column[used] = np.arange(len(used))
    dense = np.zeros((count, len(used)), dtype=np.float32)
    for row, (features, counts) in zip(dense, texts):
        at = column[features]
        row[at[at >= 0]] = counts[at >= 0]
    return dense


@dataclass
class QualityModel:
    """Labelled texts in the latent space, and the way there."""

    used: np.ndarray
    weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[str | None]) -> np.ndarray:
        dense = _dense(self.used, _counts(texts), len(texts))
        return _unit(_unit(np.log1p(dense) * self.weight) @ self.projection)

    def score(self, texts: list[str | None]) -> np.ndarray:
        near = np.maximum(self.place(texts) @ self.vectors.T, 0)
        if near.shape[1] > NEIGHBOURS:
            best = np.argpartition(near, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS:]
            near, labels = np.take_along_axis(near, best, axis=1), self.labels[best]
        else:
            labels = np.broadcast_to(self.labels, near.shape)
        votes = near**SHARPNESS
        total = votes.sum(axis=1)
        return np.clip((votes * labels).sum(axis=1) / np.where(total > 0, total, 1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(length > 1e-9, length, 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | float:
    """Fit the latent space on `docs` (doc_id, text) with `labels` (doc_id, label 0 or 1).

    At most `per_class` labels of each class are used, chosen by a hash of
    the id. Returns a constant score if they do not hold both classes.
    """
    known = labels.where(F.col("label").isin(0, 1))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = part if sample is None else sample.union(part)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = list(_counts(list(batch["text"])))
            yield pd.DataFrame({
                "label": batch["label"].astype(int),
                "features": [f.astype("<i4").tobytes() for f, _ in pairs],
                "counts": [c.astype("<f4").tobytes() for _, c in pairs],
            })

    chosen = docs.join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = chosen.mapInPandas(count, "label int, features binary, counts binary").collect()
    labels = np.array([r["label"] for r in rows], dtype=np.float32)
    if len(set(labels)) < 2:
        return float(labels.mean()) if len(labels) else 0.5
    features = [np.frombuffer(r["features"], "<i4") for r in rows]
    texts_with = np.bincount(np.concatenate(features), minlength=_FEATURES)
    used = np.flatnonzero(texts_with >= max(1, min(MIN_TEXTS, len(rows) // 2)))
    weight = (np.log((1 + len(rows)) / (1 + texts_with[used])) + 1).astype(np.float32)
    dense = _dense(used, ((f, np.frombuffer(r["counts"], "<f4")) for f, r in zip(features, rows)), len(rows))
    terms = _unit(np.log1p(dense) * weight)
    _, _, axes = np.linalg.svd(terms, full_matrices=False)
    projection = axes[:DIMENSIONS].T.astype(np.float32)
    return QualityModel(used, weight, projection, _unit(terms @ projection), labels)


def quality_score(model: QualityModel | float, text: Column) -> Column:
    """Score of a text column between 0 and 1; higher means label 1 is likelier."""
    if isinstance(model, float):
        return F.lit(model)

    @returning_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_lists(batch, BLOCK):
                yield pa.array(model.score(texts), pa.float64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")(text)
