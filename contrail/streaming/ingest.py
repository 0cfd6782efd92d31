"""Landed leg CSV lines turned into a leg table as they arrive.

Each batch first logs the headers it carries (one row per file), then binds
its record lines to the headers seen so far, which include every header of
an earlier or the same batch. Parsed records are appended to the leg table;
records whose field count differs from their header also go to a
quarantine table. Both tables are per-batch logs, so a replayed batch
replaces its own rows and a restart adds no record twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.landing import (
    LEG_FIELDS,
    LEG_FILE_PREFIX,
    bind_to_header,
    headers_of,
    landed_file_lines,
    records_of,
)
from contrail.streaming.io import BATCH_COLUMN, create_log, read_log, run, write_batch

HEADERS = "headers"
LEGS = "legs"
QUARANTINE = "quarantine"
LEG_TABLE_SCHEMA = (
    "file string, line_no int, passengerId string, flightId string, `from` string, "
    "`to` string, date string, well_formed boolean"
)


def _ingest_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    spark = batch.sparkSession
    cleaned = landed_file_lines(batch, LEG_FILE_PREFIX).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(headers_of(cleaned), f"{work_dir}/{HEADERS}", batch_id)
        headers = (
            read_log(spark, f"{work_dir}/{HEADERS}")
            .where(F.col(BATCH_COLUMN) <= batch_id)
            .drop(BATCH_COLUMN)
        )
        parsed = bind_to_header(records_of(cleaned), headers, LEG_FIELDS).select(
            "file", "line_no", *LEG_FIELDS,
            F.coalesce(F.col("fields") == F.col("header_fields"), F.lit(False)).alias("well_formed"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed, f"{work_dir}/{LEGS}", batch_id)
            write_batch(parsed.where(~F.col("well_formed")), f"{work_dir}/{QUARANTINE}", batch_id)
        finally:
            parsed.unpersist()
    finally:
        cleaned.unpersist()


def start_leg_ingest(lines: DataFrame, work_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Run the ingest over a stream of landed lines."""
    spark = lines.sparkSession
    create_log(spark, f"{work_dir}/{HEADERS}", "file string, header array<string>")
    create_log(spark, f"{work_dir}/{LEGS}", LEG_TABLE_SCHEMA)
    create_log(spark, f"{work_dir}/{QUARANTINE}", LEG_TABLE_SCHEMA)
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: _ingest_batch(batch, batch_id, work_dir)
    )
    return run(writer, f"{work_dir}/checkpoint", until_caught_up)


def ingested_legs(spark: SparkSession, work_dir: str) -> DataFrame:
    """The leg table: file, line_no, passengerId, flightId, from, to, date, well_formed."""
    return read_log(spark, f"{work_dir}/{LEGS}").drop(BATCH_COLUMN)


def quarantined_legs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Records whose field count does not match their header."""
    return read_log(spark, f"{work_dir}/{QUARANTINE}").drop(BATCH_COLUMN)
