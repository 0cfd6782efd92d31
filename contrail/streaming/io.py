"""Stream sources, per-batch output logs and the run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LEGS_SCHEMA = (
    "seq bigint, passengerId string, flightId string, `from` string, `to` string, "
    "date string, received_at timestamp_ntz"
)
LANDING_SCHEMA = "line_id bigint, file string, line_no int, text string"
BATCH_COLUMN = "batch_id"


def leg_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Legs landing as parquet files in `folder`, read oldest file first."""
    return (
        spark.readStream.schema(LEGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def landing_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw landed CSV lines arriving as parquet files in `folder`."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own partition, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def create_log(spark: SparkSession, table: str, schema: str) -> None:
    """Create an output log with an empty placeholder batch, so it can be read before data arrives."""
    write_batch(spark.createDataFrame([], schema), table, -1)


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """All batches of an output log, with their batch_id."""
    return spark.read.parquet(table).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last written values of each key (by batch)."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def run(writer: DataStreamWriter, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Start a query; with `until_caught_up`, process what has landed and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query
