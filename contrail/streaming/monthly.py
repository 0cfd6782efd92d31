"""Monthly leg counts kept current as legs arrive.

A streaming aggregation per month (its state, 13 keys, lives in the
checkpoint); each batch's updated counts are logged, and the report is the
latest count per month. Late rows count in their month however late they
land, since the state keeps every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.dates import flight_date
from contrail.streaming.io import create_log, latest_per_key, read_log, run, write_batch

COUNTS = "counts"


def start_monthly_counts(legs: DataFrame, work_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Run the monthly count over a leg stream; progress and output under `work_dir`."""
    spark = legs.sparkSession
    table = f"{work_dir}/{COUNTS}"
    create_log(spark, table, "Month int, Number_of_Flights bigint")
    counts = (
        legs.select(F.month(flight_date("date")).alias("Month"))
        .groupBy("Month")
        .agg(F.count(F.lit(1)).alias("Number_of_Flights"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, table, batch_id)
    )
    return run(writer, f"{work_dir}/checkpoint", until_caught_up)


def monthly_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current report: Month int, Number_of_Flights bigint."""
    log = read_log(spark, f"{work_dir}/{COUNTS}")
    return latest_per_key(log, ["Month"], ["Number_of_Flights"])
