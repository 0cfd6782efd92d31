"""Longest run of stops outside a country, kept current as legs arrive.

Arrival order is the leg order. Each micro-batch's legs are folded, in ``seq``
order, into one run summary per passenger by the same Spark expressions as the
batch job. The summaries are each passenger's state: they are logged per batch,
and the report joins those of consecutive batches, so no leg is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import journeys
from contrail.streaming.io import BATCH_COLUMN, read_log, run, write_batch

RUNS = "runs"
COUNTRY = "country"


def start_longest_run(
    legs: DataFrame, work_dir: str, country: str = "uk", until_caught_up: bool = True
) -> StreamingQuery:
    """Keep the run summaries of a leg stream; progress and output under `work_dir`."""
    spark = legs.sparkSession
    table = f"{work_dir}/{RUNS}"

    def log_summaries(batch: DataFrame, batch_id: int) -> None:
        summaries = journeys.run_summaries(batch, country, journeys.BY_SEQ)
        write_batch(summaries.withColumn(COUNTRY, F.lit(country)), table, batch_id)

    # An empty placeholder batch, so that the log can be read before data arrives.
    log_summaries(spark.createDataFrame([], legs.schema), -1)
    return run(legs.writeStream.foreachBatch(log_summaries), f"{work_dir}/checkpoint", until_caught_up)


def longest_runs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current report: Passenger_ID string, Longest_Run int."""
    log = read_log(spark, f"{work_dir}/{RUNS}")
    first = log.select(COUNTRY).first()
    whole = journeys.join_run_summaries(log, BATCH_COLUMN)
    return journeys.longest_of_summaries(whole, first[COUNTRY] if first else "uk")
