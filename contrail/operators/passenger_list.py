"""The passenger list, brought up to date from landed passenger records.

The latest record of a passenger replaces all their rows. Records without a
proper ID go to a quarantine table. The new list is written beside the old one
and then published as a whole, so a job that stops leaves the old list valid.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.manifest import publish, published
from contrail.sources.landing import CSV_PASSENGER_LOAD_SQL


def _is_valid() -> Column:
    return F.coalesce(F.col("passengerId").rlike(r"\A[0-9]+\z"), F.lit(False))


def updated_passengers(passengers: DataFrame, landed: DataFrame) -> DataFrame:
    """The list with the latest landed record of each passenger.

    `landed` has file, line_no and the passenger columns. The latest record is
    that of the greatest file name, then line; its NULL names count too. IDs
    that landed have one row, all other rows stay as they are, repeated ones
    included. Columns: passengerId, firstName, lastName, updated boolean.
    """
    latest = (
        landed.where(_is_valid()).groupBy("passengerId")
        .agg(F.max_by(F.struct("firstName", "lastName"), F.struct("file", "line_no")).alias("names"))
        .select("passengerId", "names.firstName", "names.lastName", F.lit(True).alias("updated"))
    )
    kept = passengers.select("passengerId", "firstName", "lastName").join(latest, "passengerId", "left_anti")
    return kept.withColumn("updated", F.lit(False)).unionByName(latest)


def write_updated_passengers(passengers: DataFrame, landed: DataFrame, root: str) -> DataFrame:
    """Write the updated list and the quarantine table under `root`, publish both, and return the list."""
    place = f"{root}/{uuid.uuid4().hex}"
    updated_passengers(passengers, landed).write.parquet(f"{place}/passengers")
    landed.where(~_is_valid()).write.parquet(f"{place}/quarantine")
    publish(passengers.sparkSession, root, {"place": place})
    return read_published(passengers.sparkSession, root, "passengers")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The latest published table: passengers or quarantine."""
    return spark.read.parquet(f"{published(spark, root)['place']}/{table}")


# Reference SQL (DuckDB, tables as views).
PASSENGER_LIST_UPDATE_SQL = f"""
WITH landed AS ({CSV_PASSENGER_LOAD_SQL}),
latest AS (SELECT passengerId, firstName, lastName FROM landed WHERE regexp_full_match(passengerId, '[0-9]+')
           QUALIFY row_number() OVER (PARTITION BY passengerId ORDER BY file DESC, line_no DESC) = 1)
SELECT passengerId, firstName, lastName, true AS updated FROM latest
UNION ALL
SELECT passengerId, firstName, lastName, false FROM passengers WHERE passengerId NOT IN (SELECT passengerId FROM latest)
"""
