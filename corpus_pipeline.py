"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage reads all that the one before it kept. `run` writes every stage's
result to the shared folder and reads it back, so that a lost executor costs
no more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import queries as q
from contrail.llm import tokens
from contrail.llm.decontamination import find_benchmark_items
from contrail.llm.exact_duplicates import exact_duplicates
from contrail.llm.jaccard import similar_documents
from contrail.llm.quality import quality_score
from contrail.llm.sizes import without
from contrail.sources.tables import read_table
from contrail.workspace import drop_stage, write_stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = q.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= q.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, that with the smallest id."""
    return without(docs, similar_documents(docs).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    encoded = docs.withColumn("tokens", tokens.encode_and_decode(F.col("text"), q.tokenizer_file()))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "text", "tokens.*").select(
        "doc_id", "lang", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", same.alias("decodes")
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder.

    Only the last stage's rows stay in the shared folder. Documents with a NULL
    or empty text, and an empty table, pass through like any others.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        docs, next_folder = write_stage(stage(spark, docs, sf_dir), "corpus")
        if folder:
            drop_stage(spark, folder)
        folder = next_folder
    return docs
