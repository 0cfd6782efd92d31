"""Top frequent flyers kept current as legs arrive.

Per-passenger flight counts are a streaming aggregation (state keyed by
passenger in the checkpoint); each batch logs only the passengers it
changed. The report cuts the latest counts to the top N and only then
looks up names, like the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.flyers import TOP_N, attach_names
from contrail.streaming.io import create_log, latest_per_key, read_log, run, write_batch

COUNTS = "passenger_counts"


def start_flyer_counts(legs: DataFrame, work_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Run the per-passenger flight count over a leg stream."""
    spark = legs.sparkSession
    table = f"{work_dir}/{COUNTS}"
    create_log(spark, table, "passengerId string, Number_of_Flights bigint")
    counts = legs.groupBy("passengerId").agg(F.count("flightId").alias("Number_of_Flights"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, table, batch_id)
    )
    return run(writer, f"{work_dir}/checkpoint", until_caught_up)


def top_flyers(spark: SparkSession, work_dir: str, passengers: DataFrame, n: int = TOP_N) -> DataFrame:
    """Current top-N report with names: Passenger_ID, Number_of_Flights, First_name, Last_name."""
    counts = latest_per_key(read_log(spark, f"{work_dir}/{COUNTS}"), ["passengerId"], ["Number_of_Flights"])
    top = counts.orderBy(F.desc("Number_of_Flights"), F.asc_nulls_last("passengerId")).limit(n)
    return attach_names(top, passengers)
