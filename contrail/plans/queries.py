"""Queries over a data folder, each a function of (spark, data_dir).

Each function binds the tables it reads and returns the lazy result of one
operator with its standard parameters; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import (
    flights,
    forecast,
    passenger_list,
    quality,
    routes,
    sketches,
)
from contrail.workspace import fresh_folder
from contrail.sources.tables import read_landing_lines, read_legs, read_passengers, read_table


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 routes with most leg rows."""
    return routes.busiest_routes(read_legs(spark, data_dir))


def inconsistent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose rows disagree on route or date."""
    return quality.inconsistent_flights(read_legs(spark, data_dir))


def unknown_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flying passenger IDs with no passenger record."""
    return quality.unknown_passengers(read_legs(spark, data_dir), read_passengers(spark, data_dir))


def duplicate_passenger_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger IDs listed more than once."""
    return quality.duplicate_passenger_ids(read_passengers(spark, data_dir))


def resent_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg contents that landed more than once."""
    return quality.resent_legs(read_legs(spark, data_dir))


def leg_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, padded and unreadable values per leg column."""
    return quality.leg_quality_summary(read_legs(spark, data_dir))


def approx_top_flyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter passengers (support 0.2%, error 0.02%) in one pass."""
    return sketches.heavy_flyers(read_legs(spark, data_dir), sketches.SUPPORT, sketches.ERROR)


def approx_distinct_passengers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct passengers per month of year."""
    return sketches.distinct_passengers_by_month(read_legs(spark, data_dir))


def approx_leg_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of legs per passenger."""
    return sketches.leg_count_quantiles(read_legs(spark, data_dir))


def route_month_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each route in each month's leg rows."""
    return routes.route_month_shares(read_legs(spark, data_dir))


def late_legs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per flight month that landed more than a week after the flight."""
    return quality.late_legs_by_month(read_legs(spark, data_dir))


def route_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of each route expected per month of 2025, with 2024 as a test."""
    return forecast.forecast_route_demand(read_legs(spark, data_dir), 2025)


def flight_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight, with the route and day most of its leg rows agree on."""
    return flights.flight_table(read_legs(spark, data_dir))
