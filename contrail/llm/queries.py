"""The text operators as queries over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    collocations,
    conversations,
    decontamination,
    exact_duplicates,
    jaccard,
    main_text,
    personal_data,
    quality,
    shards,
    tokens,
    url_rules,
    whitening,
)
from contrail.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
# Documents with a lower quality score are rejected.
MIN_QUALITY = 0.3


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests of both."""
    docs = read_table(spark, data_dir, "documents")
    file = tokenizer_file()
    encoded = docs.select("doc_id", tokens.encode_and_decode(F.col("text"), file).alias("tokens"))
    return encoded.select("doc_id", "tokens.*").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return conversations.render_conversations(read_table(spark, data_dir, "conversations"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the digest of its text."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(exact_duplicates.folded(), 256)
    )
    return exact_duplicates.exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page address with its host, path, deciding rule and verdict.

    An address names its document by the number in its path; it is a blocked
    example if that document is labelled as toxic or of low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked")
    )
    number = F.regexp_extract("path", r"/([0-9]{1,18})(?:[/.]|$)", 1)
    labelled = (
        url_rules.with_host_and_path(pages.select("url"))
        .select("url", number.try_cast("bigint").alias("doc_id"))
        .join(labels, "doc_id").select("url", "blocked")
    )
    return url_rules.judge_urls(pages.select("page_id", "url"), labelled).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labels.

    The other fifth, chosen by a checksum of the id, is held out to measure
    the scores by.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.withColumn("score", quality.quality_score(model, F.col("text")))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | float:
    """The quality model of documents and labels, without the labels held out."""
    known = labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(docs.select("doc_id", "text"), known)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the basic kinds, and all spans with their scores."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), F.col("found.score").alias("scores"),
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, verbatim or with other numbers, names and units."""
    return decontamination.find_benchmark_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    model = main_text.fit_text_model(spark)
    return pages.select("page_id", "url", main_text.main_text(model, F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four strongest directions, a row for each."""
    vectors = read_table(spark, data_dir, "embeddings")
    whitened, model = whitening.whiten_vectors(vectors)
    explained = (model.variances / model.total_variance if model.total_variance else model.variances).tolist()
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.array(*map(F.lit, explained))[F.col("place")].cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best two thousand phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a random order, in shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shards.shuffle_into_shards(docs).select(
        "doc_id", shards.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
