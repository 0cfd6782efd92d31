"""Documents that contain benchmark items, also with other numbers, names or units.

Words of documents and items become templates: numbers, names (capitalised
words inside a sentence) and units after a number are replaced by typed
placeholders. A capitalised word at the start of a sentence may be a name or
not, so every text has two templates, and an item is found by either. Windows
of template words are joined by hash. Windows at the same distance from their
places in the item belong to one copy of it. A document holds an item if one copy covers enough of the item's windows, or a
long run of them whatever its share of the item, and fills the placeholders consistently: what stands for one value of the item is
the same everywhere. All copies together count as well, so that an item is
also found when words were put in or left out between its parts.

An item of fewer words than a window is one window of its whole length.
Windows of mostly placeholders say too little to be recognised; an item that
has no others is found only if the document holds all of it word for word.
NULL texts count as empty, and an item without words is in no document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import batch_parts, find_words, returning_memory, text_slices, windows

WINDOW_WORDS = 8
# A window needs this many words that are no placeholders.
LITERAL_WORDS = 4
# Share of an item's windows that a document must hold ...
MIN_COVERED = 0.5
# ... or so many windows in a row: 20 words.
MIN_RUN = 13
# Texts that a task holds as strings at once.
HELD_TEXTS = 1_000
# Flags of the filter through which document windows pass before the join; its size is fixed.
FILTER_FLAGS = 1 << 23

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "meters metres miles feet inches grams kilograms pounds liters litres dollars cents euros percent degrees"
).split()

_GAPS = np.ones(256, dtype=bool)
for _letters in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _GAPS[_letters] = False
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (11, 13, 17))
# What windows are made of; a window's form is its width times FORMS plus one of these.
_PLAIN, _OPENED, _VERBATIM = range(3)
FORMS = 3
_UNIT_WORDS = find_words([u.encode() for u in UNITS], _GAPS)[3]


def _templates(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """Each text's templates, without and with names at the start of sentences, and its words."""
    for parts in text_slices(texts):
        data, starts, ends, words, last = find_words(parts, _GAPS, accents=True)
        plain, opened = words.copy(), words.copy()
        if len(words):
            digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58))))
            stops = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(b".!?\n:", dtype=np.uint8)))))
            number = digits[ends] - digits[starts] == ends - starts
            before = np.concatenate(([0], ends[:-1]))
            inside = stops[starts] == stops[before]
            inside[np.concatenate(([0], last[:-1][last[:-1] < len(words)]))] = False
            upper = (data >= 65) & (data < 91)
            # A text all in capitals names nobody.
            capital = upper[starts] & ~upper[starts + 1] & (ends - starts > 1)
            unit = np.concatenate(([False], number[:-1])) & np.isin(words, _UNIT_WORDS)
            for template, name in ((plain, capital & inside), (opened, capital)):
                template[name] = _NAME
                template[unit] = _UNIT
                template[number] = _NUMBER
        yield from zip(*(np.split(x, last[:-1]) for x in (plain, opened, words)))


def _fitting(template: np.ndarray, form: int) -> np.ndarray:
    """Which of a text's windows say enough to be recognised."""
    width, kind = divmod(form, FORMS)
    held = np.concatenate(([0], np.cumsum(template > _UNIT)))
    return held[width:] - held[:-width] >= (width if kind == _VERBATIM else LITERAL_WORDS)


def _item_forms(texts: tuple[np.ndarray, ...]) -> list[int]:
    """The forms by which an item can be recognised."""
    width = min(WINDOW_WORDS, len(texts[_VERBATIM]))
    if not width:
        return []
    forms = [width * FORMS + kind for kind in (_PLAIN, _OPENED)]
    return [f for f in forms if _fitting(texts[f % FORMS], f).any()] or [width * FORMS + _VERBATIM]


def _windows(
    texts: DataFrame, key: str, text: str, passing: np.ndarray | None = None, forms: list[int] | None = None
) -> DataFrame:
    """Windows of items, or those of documents that are in `forms` and pass the filter.

    Columns: key, window hash, form, place in the text, number among the windows
    that fit, the words in its placeholders, and how many windows fit.
    """

    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_parts(batches, HELD_TEXTS):
            rows = []
            for i, templates in zip(batch["key"].to_pylist(), _templates(batch["text"].to_pylist())):
                words = templates[_VERBATIM]
                # Texts that share a key get places far apart, so that their windows never make up one copy.
                first = 0 if passing is None else int(words.sum() >> np.uint64(34)) << 32
                for form in _item_forms(templates) if forms is None else forms:
                    width, template = form // FORMS, templates[form % FORMS]
                    if len(template) < width:
                        continue
                    hashes = windows(template, width) ^ np.uint64(form)
                    if passing is None:
                        fit = _fitting(template, form)
                        number = np.cumsum(fit) - 1
                        total = int(number[-1]) + 1
                    else:
                        fit = passing[hashes & np.uint64(FILTER_FLAGS - 1)]
                        if not fit.any():
                            continue
                        fit &= _fitting(template, form)
                        number, total = np.zeros(len(fit), dtype=np.int64), 0
                    for at in np.flatnonzero(fit):
                        span = slice(at, at + width)
                        slots = words[span][template[span] <= _UNIT]
                        rows.append((i, hashes[at].astype(np.int64), form, first + at, number[at], slots.astype(np.int64), total))
            if rows:
                yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    names = ["key", "hash", "form", "place", "number", "slots", "total"]
    kinds = [pa.list_(pa.int64()) if name == "slots" else pa.int64() for name in names]
    named = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, ", ".join(f"{n} {'array<long>' if n == 'slots' else 'long'}" for n in names))


def _agree(matches: Column) -> Column:
    """Whether every value of the item was replaced by one value only."""
    filled = F.flatten(matches["filled"])
    # Distinct numbers are found by hash, distinct structs by comparing each with all others.
    pairs = F.transform(filled, lambda x: F.xxhash64(x["was"], x["now"]))
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(filled["was"]))


def _has_run(matches: Column) -> Column:
    """Whether a copy's matches, in order, hold MIN_RUN windows in a row that agree."""

    def begins(match: Column, at: Column) -> Column:
        in_a_row = F.get(matches, at + (MIN_RUN - 1))["number"] - match["number"] == MIN_RUN - 1
        return in_a_row & _agree(F.slice(matches, at + 1, MIN_RUN))

    return F.size(F.filter(matches, begins)) > 0


def _judged(copies: DataFrame) -> DataFrame:
    """With covered, reworded and held, whether the matches of a copy are enough and agree."""
    needed = F.when(F.col("form") % FORMS == _VERBATIM, 1.0).otherwise(MIN_COVERED)
    return copies.withColumns({
        "covered": F.size(F.array_distinct("matches.number")) / F.col("total"),
        "reworded": F.exists(F.flatten("matches.filled"), lambda x: x["was"] != x["now"]),
    }).withColumn("held", (F.col("covered") >= needed) & _agree(F.col("matches")))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents and the benchmark items they contain.

    Columns: the document's key, the item's key, covered (share of the item's
    windows), and reworded, whether a number, name or unit was replaced. Of
    several copies of an item in one document, or in rows that repeat a key,
    the one that covers most is described, and of equal ones a verbatim one.
    """
    known = _windows(items, item, text).select(
        F.col("key").alias("item"), "hash", "form", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"),
        "number", "total",
    )
    flags = known.groupBy(F.pmod("hash", F.lit(FILTER_FLAGS))).agg(F.expr("bit_or(shiftleft(1, int(form)))")).collect()
    passing = np.zeros(FILTER_FLAGS, dtype=bool)
    passing[[row[0] for row in flags]] = True
    used = {row[1] for row in flags}
    forms = [form for form in range((WINDOW_WORDS + 1) * FORMS) if any(bits >> form & 1 for bits in used)]

    found = _windows(docs, key, text, passing, forms).drop("number", "total")
    pairs = F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("now"))
    matched = found.join(known, ["hash", "form"]).withColumn("match", F.struct("number", pairs.alias("filled")))
    copies = matched.groupBy("key", "item", "form", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.max("total").alias("total"), F.array_sort(F.collect_set("match")).alias("matches")
    )
    best = F.when(F.col("held"), F.struct("covered", (~F.col("reworded")).alias("verbatim")))
    alone = _judged(copies).withColumn("held", F.col("held") | _has_run(F.col("matches")))
    together = alone.groupBy("key", "item", "form").agg(
        F.max(best).alias("best"), F.max("total").alias("total"), F.flatten(F.collect_list("matches")).alias("matches")
    )
    found_items = _judged(together).groupBy("key", "item").agg(F.max(F.coalesce("best", best)).alias("best"))
    return found_items.where("best IS NOT NULL").select(
        F.col("key").alias(key), F.col("item").alias(item), "best.covered", (~F.col("best.verbatim")).alias("reworded")
    )
