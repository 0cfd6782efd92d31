"""Phrase mining against a plain count over small made-up texts, and over a whole table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from contrail.llm.collocations import collocations
from contrail.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, phrase int"


def plain_collocations(rows: list[tuple], support: int, limit: int) -> dict[str, list[tuple]]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    best = {}
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        longest = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i : i + k]] = max(longest[p[i : i + k]], a)
        found = []
        for p, a in frequent.items():
            if 100 * longest[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        best[lang] = [
            (rank, p.decode(), -a, left, right, totals[lang], -score)
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:limit], 1)
        ]
    return {lang: found for lang, found in best.items() if found}


def mined(docs, **settings) -> dict[str, list[tuple]]:
    best = defaultdict(list)
    for row in sorted(collocations(docs, **settings).collect(), key=lambda row: (row["lang"], row["rank"])):
        best[row["lang"]].append(tuple(row)[1:])
    return dict(best)


@pytest.mark.parametrize("partitions", [1, 7])
def test_phrases_equal_a_plain_count(spark, partitions):
    rng = random.Random(5)
    words = ["New", "york", "a", "of", "the", "é", "x\x00y", "THE", "_", "日本"]
    texts = [None, "", " ", ".", "one", "new york, new\tYork  of", "a " * 3000, "the of the of\nthe of"]
    texts += ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for w in rng.choices(words, k=rng.randint(1, 60)))
              for _ in range(300)]
    rows = [(text, rng.choice(["en", "en", "fr", "und", None, ""]), i) for i, text in enumerate(texts + texts[:40])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    assert mined(docs, support=9, limit=25) == plain_collocations(rows, 9, 25)


def test_phrases_of_an_empty_table(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == {}


def test_phrases_of_a_whole_table(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("text", "lang")
    rows = [tuple(row) for row in docs.collect()]
    assert mined(docs) == plain_collocations(rows, 30, 2000)
