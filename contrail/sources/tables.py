"""Parquet tables of a data folder.

A data folder holds one parquet file (or folder) per table: ``legs``,
``passengers`` and ``landing_lines``. Readers only bind the table; column
pruning and filter pushdown happen when the operators select from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEG_COLUMNS = ("passengerId", "flightId", "from", "to", "date")
PASSENGER_COLUMNS = ("passengerId", "firstName", "lastName")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bind a parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight legs: seq, passengerId, flightId, from, to, date, received_at."""
    return read_table(spark, data_dir, "legs")


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger list: passengerId, firstName, lastName (IDs may repeat)."""
    return read_table(spark, data_dir, "passengers")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed CSV files: line_id, file, line_no, text."""
    return read_table(spark, data_dir, "landing_lines")
