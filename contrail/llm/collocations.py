"""Phrases whose words keep company, mined shard by shard and then counted exactly.

A phrase that is frequent in the whole corpus is frequent in at least one of
its shards at a proportionally lower support. So each shard is mined
completely for such phrases, from single words to longer ones, with hashes in
place of words: a phrase is counted only if the two phrases that it consists
of may be frequent. What any shard finds is a candidate. A last pass counts
the candidates in the whole corpus by their words.

A shard is a fixed part of all tasks, not one task: its counts are summed by
a shuffle, so memory is bounded while shards grow with the corpus. Candidates
reach the tasks as a bit map of fixed size; a phrase that shares another's bit
costs some counting and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.words import batch_parts, find_words, mix, text_lists, text_slices, windows
from contrail.workspace import brief_shuffles, write_stage

SUPPORT = 30
LONGEST = 4
PER_LANGUAGE = 2000
# A phrase is dropped if so many percent of its occurrences lie in one longer candidate.
CONTAINED_PERCENT = 80
SHARDS = 4
# Bits of the candidate map.
MAP_BITS = 1 << 27
# Texts that a task holds as strings.
HELD_TEXTS = 1_000
# Texts whose phrases are counted together before they leave a task.
COUNTED_TEXTS = 4_000

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _PIECE_END.copy()
_GAP[[*b" \t"]] = True
# A phrase in some texts: its hash and count, and where it stands first.
_SEEN = np.dtype([
    ("hash", "u8"), ("n", "i8"), ("slice", "i4"), ("start", "i4"), ("end", "i4"), ("text", "i4"), ("words", "i1"),
])
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass
class _Slice:
    """Words of some texts: the texts' bytes, and for each word its place, hash, piece and text.

    `seeds` has the language hash of each text of the batch.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    seeds: np.ndarray

    def runs(self, width: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of phrases in one piece, of which both shorter parts may be frequent, and their first words."""
        found = windows(self.hashes, width)
        keep = self.piece[: len(found)] == self.piece[width - 1 :] if len(found) else np.zeros(0, dtype=bool)
        if width > 1 and len(found):
            parts = _marked(windows(self.hashes, width - 1), candidates)
            keep = keep & parts[:-1] & parts[1:]
        first = np.flatnonzero(keep)
        return found[first], first


def _marked(hashes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    bits = candidates[(hashes >> np.uint64(6)) % np.uint64(len(candidates))] >> (hashes & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)


def _slices(batch: pa.RecordBatch) -> Iterator[_Slice]:
    """The batch's words; the same word of another language has another hash."""
    seeds = batch.column("seed").to_numpy().astype(np.uint64)
    done = 0
    for texts in text_lists(batch.column("text"), HELD_TEXTS):
        for parts in text_slices(texts):
            # A text ends its last piece.
            data, starts, ends, hashes, last = find_words([part + b"." for part in parts], _GAP)
            text = done + np.repeat(np.arange(len(parts)), np.diff(last, prepend=0))
            piece = np.cumsum(_PIECE_END[data])[starts]
            yield _Slice(data.tobytes().translate(_LOWER), starts, ends, mix(hashes ^ seeds[text]), piece, text, seeds)
            done += len(parts)


def _mine(texts: DataFrame, width: int, candidates, local_support: int) -> DataFrame:
    """Hashes of phrases of so many words that are frequent in some shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part.runs(width, candidates.value)[0] for part in _slices(batch)]
            hashes, n = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "n": n.astype(np.int64)})

    counted = texts.mapInArrow(count, "hash long, n long").withColumn("shard", F.spark_partition_id() % SHARDS)
    return counted.groupBy("shard", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= local_support)


def _mark(candidates: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The map with the bits of more hashes, at most one row for each of its words."""
    word = F.pmod(F.shiftrightunsigned("hash", 6), F.lit(len(candidates)))
    bit = F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")
    with brief_shuffles(hashes.sparkSession):
        marks = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marked = candidates.copy()
    marked[marks.column("word").to_numpy()] |= marks.column("bits").to_numpy().view(np.uint64)
    return marked


def _seen(hashes: np.ndarray, *columns) -> np.ndarray:
    rows = np.empty(len(hashes), _SEEN)
    for name, column in zip(_SEEN.names, (hashes, *columns)):
        rows[name] = column
    return rows


def _count_exactly(texts: DataFrame, candidates) -> DataFrame:
    """Occurrences of candidate phrases (lang, phrase, words, n); words is 0 for those of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_parts(batches, COUNTED_TEXTS):
            slices, found = [], []
            for part in _slices(batch):
                for width in range(1, LONGEST + 1):
                    hashes, first = part.runs(width, candidates.value)
                    if width < LONGEST:
                        marked = _marked(hashes, candidates.value)
                        hashes, first = hashes[marked], first[marked]
                    hashes, at, n = np.unique(hashes, return_index=True, return_counts=True)
                    first = first[at]
                    ends = part.ends[first + width - 1]
                    found.append(_seen(hashes, n, len(slices), part.starts[first], ends, part.text[first], width))
                of_text, n = np.unique(part.text, return_counts=True)
                # All words of a language count under the empty phrase.
                found.append(_seen(part.seeds[of_text], n, len(slices), 0, 0, of_text, 0))
                slices.append(part.data)
            rows = np.concatenate([*found, np.empty(0, _SEEN)])
            _, at, same = np.unique(rows["hash"], return_index=True, return_inverse=True)
            n = np.bincount(same, weights=rows["n"], minlength=len(at)).astype(np.int64)
            rows = rows[at]
            places = zip(rows["slice"].tolist(), rows["start"].tolist(), rows["end"].tolist())
            phrases = [b" ".join(slices[s][a:b].split()) for s, a, b in places]
            yield pa.record_batch({
                "lang": batch.column("lang").take(pa.array(rows["text"])),
                "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                "words": pa.array(rows["words"].astype(np.int32)), "n": pa.array(n),
            })

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT) -> DataFrame:
    """Phrases of one to four words with at least `support` occurrences in their language.

    Columns: lang, phrase, words, n; the row with 0 words counts all words of
    the language. A-Z count as a-z. Phrases do not pass punctuation or line
    ends. A NULL language is `und`, a NULL text is empty.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("seed"), F.col(text).alias("text"))
    # If a phrase stays below this in every shard, all shards together stay below the support.
    local_support = (support - 1) // SHARDS + 1
    marked = np.zeros(MAP_BITS // 64, dtype=np.uint64)
    for width in range(1, LONGEST):
        marked = _mark(marked, _mine(texts, width, spark.sparkContext.broadcast(marked), local_support))
    counted = _count_exactly(texts, spark.sparkContext.broadcast(marked))
    return write_stage(counted.where((F.col("n") >= support) | (F.col("words") == 0)), "frequent-phrases")[0]


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT, limit: int = PER_LANGUAGE
) -> DataFrame:
    """Each language's best phrases of two to four words.

    A phrase is cut in two where its parts hold together least: the score is
    2000000 * a / (l + r), rounded down, with a, l and r the occurrences of the
    phrase and its parts. Phrases that mostly occur in one longer candidate are
    left out. Columns: lang, rank (from 1), phrase, a, l, r, n (all words of
    the language), score. Equal scores rank by a, then by the phrase's bytes.
    """
    counted = frequent_phrases(docs, text, lang, support)
    parts = counted.where("words > 0").select("lang", "phrase", "n")
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = phrases.select("lang", "phrase", "a", "w", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(w, k + 1, words - k), ' ')").alias("rest"),
    )
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals, since these products can pass 64 bits.
    score = F.expr("(CAST(2000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(19))) div (CAST(l AS DECIMAL(19)) + r)")
    weakest = (
        cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("k")).select(
        "lang", "a", F.explode(F.expr("transform(sequence(1, words - k + 1), i -> array_join(slice(w, i, k), ' '))")).alias("phrase")
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    contained = F.expr(f"100 * CAST(longer AS DECIMAL(19)) >= {CONTAINED_PERCENT} * CAST(a AS DECIMAL(19))")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(contained, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    totals = counted.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
