"""Documents linked by the Jaccard similarity of their word shingles, with no link missed.

The join follows a token-group matrix. Documents with equal shingles count as
one. Similar ones mostly share a marking shingle; these form groups, which are
compared first. Documents found similar there, or compared without a link,
form a crowd: nobody in it needs to meet another member again. Crowds stand in
the matrix under the shingles of their documents, once for each shingle
however many copies hold it, and a document is sent to a crowd, and compared
there, only if the two share a shingle that similar documents must share:

* Two sets with similarity t or more share one of any (1 - t) n + 1 of their n
  shingles, if both choose in the same order. Only these enter the matrix, and
  the number they share there bounds what the sets can share in all.
* The order puts the most frequent shingles of the corpus last, so a passage
  that many documents share does not bring them together. Any order gives the
  same links; this one only saves work.
* Documents first visit the one crowd that most of their shingles point to,
  and only then all others that are left. A family of near copies is one
  crowd by then, so the rows of the last join do not grow with its square.
* When a group is opened, a document's overlap with the union of all others
  there bounds what it can share with a single one. Too small a bound ends the visit.

Groups yield the links that connect their documents, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.sizes import sized
from contrail.llm.words import batch_parts, mix, returning_memory, shingles, text_lists, word_hashes
from contrail.operators.components import connected_components
from contrail.workspace import drop_stage, write_stage

SHINGLE_WORDS = 5
# Links need 100 * shared >= 75 * union.
PERCENT = 75
GROUP_DOCUMENTS = 512
# Documents that visit a group in one task.
VISITORS = 512
# A document visits its nearest cluster first if at least one in so many of its shingles is chosen and shared.
LIKELY_PART = 16
# Shingles counted as frequent: in so many texts of a batch, the first so many of the corpus.
FREQUENT_IN_BATCH = 4
FREQUENT_SHINGLES = 200_000
# Documents whose texts a task holds as strings, and whose shingles it describes at once.
DESCRIBED_DOCUMENTS = 1_000
# Columns of the shingle table that are compared at once.
COMPARED_SHINGLES = 1 << 12


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_lists(column, DESCRIBED_DOCUMENTS):
        for words in word_hashes(texts):
            yield shingles(words, SHINGLE_WORDS)


def _repeated(values: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least so many times, and how often; sorts `values` in place."""
    values.sort()
    last = max(len(values) - times + 1, 0)
    found, n = np.unique(values[:last][values[:last] == values[times - 1 :]], return_counts=True)
    return found, n + times - 1


def _frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """The corpus's most frequent shingles, rarest first: a list of fixed length."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.concatenate([*_sets(batch.column("text")), np.empty(0, np.uint64)])
            often, n = _repeated(held, FREQUENT_IN_BATCH)
            yield pa.record_batch({"shingle": often.astype(np.int64), "n": n.astype(np.int64)})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "shingle long, n long")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    return np.array([row[0] for row in top.select("shingle").collect()][::-1], dtype=np.int64).astype(np.uint64)


def _described(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's set size, a 128-bit hash of its set, its mark and its chosen shingles.

    The first `rare` chosen shingles are not frequent. The mark is the first
    frequent one, which copies with different changes still share, or else the
    smallest hash of the set.
    """
    frequent = _frequent_shingles(docs, text)
    by_hash = np.argsort(frequent)
    frequent = frequent[by_hash]

    @returning_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_parts(batches, DESCRIBED_DOCUMENTS):
            rows = []
            for found in _sets(batch.column("text")):
                n = len(found)
                at = np.searchsorted(frequent, found)
                common = np.zeros(n, dtype=np.int64)
                known = at < len(frequent)
                known[known] = frequent[at[known]] == found[known]
                common[known] = 1 + by_hash[at[known]]
                order = np.argsort(common, kind="stable")[: n - -(-PERCENT * n // 100) + 1 if n else 0]
                chosen, rare = found[order], int((common[order] == 0).sum())
                rows.append((
                    n, int(mix(found ^ np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)),
                    int(np.bitwise_xor.reduce(mix(found ^ np.uint64(2))).astype(np.int64)) if n else 0,
                    int((chosen[rare] if rare < len(chosen) else found[0]).astype(np.int64)) if n else 0,
                    chosen.astype(np.int64), rare,
                ))
            described = (pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))
            yield pa.record_batch([batch.column("id"), *described], ["id", "n", "h1", "h2", "mark", "chosen", "rare"])

    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.int32()]
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        describe, "id long, n long, h1 long, h2 long, mark long, chosen array<long>, rare int"
    )


def _grouped(described: DataFrame) -> DataFrame:
    """The document with the smallest id of each distinct set, with its group.

    Sets with the same mark share a group, named after a document in
    it; where they are many, they are dealt out over several.
    """
    sets = described.where("n > 0 AND id IS NOT NULL")
    repeated = sets.groupBy("h1", "h2", "n").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = (
        sets.join(sized(repeated.where("copies > 1").drop("copies")), ["h1", "h2", "n"], "left")
        .where("first_id IS NULL OR id = first_id")
    )
    shared = distinct.groupBy("mark").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / GROUP_DOCUMENTS)
    group = F.when(parts > 1, F.xxhash64("name", F.pmod(F.xxhash64("id"), parts))).otherwise(F.coalesce("name", "id"))
    return distinct.join(sized(shared), "mark", "left").select("id", "n", "chosen", "rare", group.alias("group"))


def _disputed(entries: DataFrame) -> DataFrame:
    """The rows of shingles that several clusters hold; a shingle may be held by a large part of all documents."""
    clusters = entries.groupBy("shingle").agg(F.min("cluster").alias("first"), F.max("cluster").alias("last"))
    return entries.join(sized(clusters.where("first != last").select("shingle")), "shingle")


def _contested(entries: DataFrame) -> DataFrame:
    """The (shingle, document) rows of shingles that several clusters hold, from all chosen ones."""
    by_shingle = Window.partitionBy("shingle")
    columns = ["shingle", "id", "n", "cluster", "size"]
    # Most shingles are rare and of one document: one shuffle tells which.
    mixed = entries.where("place < rare").select(
        *columns, F.min("cluster").over(by_shingle).alias("first"), F.max("cluster").over(by_shingle).alias("last")
    )
    return mixed.where("first != last").select(columns).union(_disputed(entries.where("place >= rare").select(columns)))


def _nearest(contested: DataFrame) -> DataFrame:
    """For each document the one cluster, no smaller than its own, that is most often the largest to hold its shingles.

    Documents that share too little with it to be probably similar visit none
    here. If they are similar after all, `_visits` finds it.
    """
    largest = contested.groupBy("shingle").agg(F.max(F.struct("size", "cluster")).alias("host"))
    return (
        contested.join(largest, "shingle").where("host.cluster != cluster")
        .groupBy("id", "n", "host").agg(F.count(F.lit(1)).alias("shared")).where(f"{LIKELY_PART} * shared >= n")
        .groupBy("id").agg(F.max_by("host", F.struct("shared", "host")).alias("host"))
        .select("id", "host.cluster", "host.size")
    )


def _sharing(contested: DataFrame) -> DataFrame:
    """Documents (x) and clusters (y), no smaller than their own, that share a shingle: a row for each."""
    holders = contested.groupBy("shingle", "cluster", "size").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    return contested.alias("x").join(holders.alias("y"), "shingle").where(
        "x.cluster != y.cluster AND (x.size < y.size OR x.size = y.size AND x.cluster > y.cluster) "
        f"AND 100 * y.high >= {PERCENT} * x.n AND 100 * x.n >= {PERCENT} * y.low"
    )


def _visits(contested: DataFrame) -> DataFrame:
    """Documents (id) and clusters, no smaller than their own, that may hold a similar one."""
    # All shingles that a pair shares among the chosen ones are counted here. The others are at most
    # the larger set's rest, and together they must reach t / (1 + t) of both sizes.
    smallest = f"GREATEST(low, CEIL({PERCENT} * n / 100))"
    largest = f"GREATEST(n, LEAST(high, FLOOR(100 * n / {PERCENT})))"
    needed = f"CEIL({PERCENT} * (n + {smallest}) / {100 + PERCENT})"
    rest = f"CEIL({PERCENT} * {largest} / 100) - 1"
    return (
        _sharing(contested).groupBy("x.id", "x.n", "y.cluster", F.col("y.size").alias("size"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where(f"shared + {rest} >= {needed}").select("id", "cluster", "size")
    )


def _table(column: np.ndarray, owner: np.ndarray, count: int, start: int) -> np.ndarray:
    here = (column >= start) & (column < start + COMPARED_SHINGLES)
    table = np.zeros((count, COMPARED_SHINGLES), dtype=np.float32)
    table[owner[here], column[here] - start] = 1
    return table


def _links(ids: np.ndarray, member: np.ndarray, sets: list[np.ndarray], among_members: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar documents of a group and its visitors.

    Each link goes from a document to a smaller id.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    union, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bound = np.bincount(owner, weights=holders[column] > 1, minlength=len(sets))
    stay = 100 * bound >= PERCENT * size
    # Only shingles that two of the remaining documents hold can be shared.
    counted = stay[owner] & (holders[column] > 1)
    _, column = np.unique(column[counted], return_inverse=True)
    rows = np.cumsum(stay) - 1
    owner, ids, size, member = rows[owner[counted]], ids[stay], size[stay], member[stay]
    shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COMPARED_SHINGLES):
        table = _table(column, owner, len(ids), start)
        shared += table @ table.T
    similar = 100 * shared >= PERCENT * (size[:, None] + size[None, :] - shared)
    if not among_members:
        similar &= ~(member[:, None] & member[None, :])
    np.fill_diagonal(similar, True)
    smallest = ids.copy()
    while True:
        reached = np.where(similar, smallest[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        if (reached == smallest).all():
            break
        smallest = reached
    linked = smallest != ids
    return ids[linked], smallest[linked]


def _compare(docs: DataFrame, places: DataFrame, among_members: bool) -> DataFrame:
    """Links (id, other) between the documents of each group and those that visit it.

    `places` has group, part, id and member. Without `among_members`, only
    links with a visitor count.
    """

    @returning_memory
    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_parts(batches, DESCRIBED_DOCUMENTS):
            packed = pa.array([s.astype("<u8").tobytes() for s in _sets(batch.column("text"))], pa.binary())
            yield pa.record_batch({"id": batch.column("id"), "shingles": packed})

    def open_group(frame: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(s, dtype="<u8") for s in frame["shingles"]]
        ids, others = _links(frame["id"].to_numpy(), frame["member"].to_numpy(), found, among_members)
        return pd.DataFrame({"id": ids, "other": others})

    compared = docs.join(sized(places.select("id").distinct()), "id", "left_semi")
    sets = compared.mapInArrow(collect_sets, "id long, shingles binary")
    rows = places.join(sets, "id").select("group", "part", "id", "member", "shingles")
    return rows.groupBy("group", "part").applyInPandas(open_group, "id long, other long")


def _crowds(linked: DataFrame, met: DataFrame) -> DataFrame:
    """Documents that need no comparison among each other, by the smallest id of each crowd: id, cluster, size.

    `linked` has documents with the smallest id that they are linked to,
    `met` those compared in one group. Documents without links that met form
    crowds too.
    """
    alone = met.join(linked, "id", "left_anti")
    crowds = linked.union(alone.join(alone.groupBy("group").agg(F.min("id").alias("cluster")), "group").select("id", "cluster"))
    sizes = crowds.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return crowds.join(sizes, "cluster").select("id", "cluster", "size")


def _clustered(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """The rows with the cluster of their id; a document without company is its own."""
    found = rows.join(sized(crowds), "id", "left")
    return found.withColumns({"cluster": F.coalesce("cluster", "id"), "size": F.coalesce("size", F.lit(1))})


def _dealt(visits: DataFrame) -> DataFrame:
    """The visits with the part in which so many visitors of a cluster meet."""
    parts = F.ceil(F.count(F.lit(1)) / VISITORS).alias("parts")
    return visits.join(sized(visits.groupBy("cluster").agg(parts)), "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))


def _meetings(visits: DataFrame, crowds: DataFrame) -> DataFrame:
    """Groups in which visitors meet each other and, in turn, all documents of the cluster they visit."""
    visited = visits.select("cluster", "size", "parts").distinct()
    shares = F.ceil(F.col("size") / GROUP_DOCUMENTS)
    hosts = crowds.join(sized(visited.where("size > 1").drop("size")), "cluster").select("id", "cluster", "size", "parts")
    hosts = hosts.union(visited.where("size = 1").select(F.col("cluster").alias("id"), "cluster", "size", "parts")).select(
        "cluster", F.pmod(F.xxhash64("id"), shares).alias("share"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "id",
        F.lit(True).alias("member"),
    )
    visitors = visits.select(
        "cluster", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), "part", "id", F.lit(False).alias("member")
    )
    return hosts.union(visitors).select(F.xxhash64("cluster", "share").alias("group"), "part", "id", "member")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, n_shingles (set size) and component_id.

    component_id is the smallest id reachable over links, the document's own
    included. Texts without words link with nothing; shorter ones than a
    shingle are compared as a whole. Rows that repeat an id must repeat its
    text. Rows without an id link nothing: their component_id is the smallest
    id with the same shingles, or NULL.
    """
    described, _ = write_stage(_described(docs, key, text), "shingle-sets")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    grouped = _grouped(described)
    crowded = grouped.groupBy("group").count().where("count > 1").select("group")
    members = grouped.join(sized(crowded), "group").select("group", F.lit(0).alias("part"), "id", F.lit(True).alias("member"))
    folders = []

    def kept(frame: DataFrame, purpose: str) -> DataFrame:
        frame, folder = write_stage(frame, purpose)
        folders.append(folder)
        return frame

    links = kept(_compare(texts, members, True), "links")
    met = members.select("id", "group")
    crowds = kept(_crowds(links.union(links.select("other", "other")).distinct().toDF("id", "cluster"), met), "crowds")
    entries = _clustered(grouped, crowds).select("id", "n", "rare", "cluster", "size", F.posexplode("chosen").alias("place", "shingle"))
    contested = kept(_contested(entries), "contested-shingles")
    # Each document first meets one cluster. Whom it is linked to or meets there needs no further comparison.
    visits = kept(_dealt(_nearest(contested)), "visits")
    links = links.union(kept(_compare(texts, _meetings(visits, crowds), False), "links"))
    links = kept(connected_components(links), "components")
    met = visits.select("id", F.xxhash64("cluster", "part").alias("group"))
    crowds = kept(_crowds(links.toDF("id", "cluster"), met), "crowds")
    contested = kept(_disputed(_clustered(contested.drop("cluster", "size"), crowds)), "contested-shingles")
    visits = kept(_dealt(_visits(contested)), "visits")
    links = links.union(kept(_compare(texts, _meetings(visits, crowds), False), "links"))
    components, _ = write_stage(connected_components(links), "components")
    for folder in folders:
        drop_stage(docs.sparkSession, folder)

    # A further join key makes Spark shuffle both sides for the join, so it can split a hot set.
    classes = (
        described.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("id").alias("first_id"))
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("h1", "h2", "n", F.xxhash64("h1", "h2").alias("seal"), F.coalesce("component", "first_id").alias("component_id"))
    )
    rows = described.select("id", "n", "h1", "h2", F.xxhash64("h1", "h2").alias("seal"))
    linked = rows.where("n > 0").join(classes, ["h1", "h2", "n", "seal"], "left").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.union(alone).toDF(key, "n_shingles", "component_id")
