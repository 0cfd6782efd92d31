"""Forecast of each route's passenger legs per month of a coming year.

Routes are many and mostly thin, so a route is not forecast on its own. It
gets its share of all traffic, spread over the year like all traffic:

* share: the route's part of all past legs, recent years weighing more;
* season: each month's part of a year, averaged over the past years;
* level: last year's legs, carried on by the growth between the last two years.

The year before the coming one is forecast in the same way from what came
before it, next to its actual demand, so each run shows how well it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import flight_date
from contrail.operators.cleaning import canonical_stop

# A year's growth is carried on within these bounds, so that a first, partly recorded year does not mislead.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def route_demand(legs: DataFrame) -> DataFrame:
    """Leg rows per route and calendar month. Columns: from, to, past (year), month, n."""
    day = flight_date("date")
    return (
        legs.select(
            canonical_stop(F.col("from")).alias("from"), canonical_stop(F.col("to")).alias("to"),
            F.year(day).alias("past"), F.month(day).alias("month"),
        )
        .where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("past").isNotNull())
        .groupBy("from", "to", "past", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _traffic(history: DataFrame) -> DataFrame:
    """One row per forecast year: all weighted legs (mass), the coming year's legs (level) and its months (season)."""
    calendar = history.groupBy("year", "past", "month").agg(F.sum("n").alias("n"), F.first("weight").alias("weight"))
    age = F.col("year") - F.col("past")
    months = calendar.groupBy("year", "month").agg(
        F.sum(F.col("weight") * F.col("n")).alias("mass"),
        (F.sum(F.col("weight") * F.col("n")) / F.sum("weight")).alias("usual"),
        F.sum(F.when(age == 1, F.col("n"))).alias("last"),
        F.sum(F.when(age == 2, F.col("n"))).alias("before"),
    )
    # Growth compares only the months that both years have.
    both = F.col("last").isNotNull() & F.col("before").isNotNull()
    growth = F.sum(F.when(both, F.col("last"))) / F.sum(F.when(both, F.col("before")))
    bounded = F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH))
    return months.groupBy("year").agg(
        F.sum("mass").alias("mass"),
        (F.coalesce(F.sum("last"), F.sum("usual")) * bounded).alias("level"),
        F.sum("usual").alias("all_usual"),
        F.map_from_entries(F.collect_list(F.struct("month", "usual"))).alias("season"),
    )


def forecast_route_demand(legs: DataFrame, coming_year: int) -> DataFrame:
    """Expected legs of each route in each month of `coming_year`, and of the year before as a test.

    A route is a pair of stops, trimmed and lower-cased; rows without a stop
    or a readable date do not count. Each of the two years lists the routes
    flown before it and is learned from earlier rows alone. `actual` is NULL
    for the coming year. No legs give no rows.
    Columns: year int, from string, to string, month int, forecast double,
    actual bigint.
    """
    years = F.explode(F.array(F.lit(coming_year - 1), F.lit(coming_year)))
    seen = route_demand(legs).select("*", years.alias("year"))
    age = F.col("year") - F.col("past")
    weighted = seen.withColumn("weight", F.when(age > 0, 1 / (age * age)))
    tested = (age == 0) & (F.col("year") < coming_year)
    # A route has at most twelve months of actual demand.
    routes = weighted.where((age > 0) | tested).groupBy("year", "from", "to").agg(
        F.sum(F.col("weight") * F.col("n")).alias("route_mass"),
        F.map_from_entries(F.collect_list(F.when(tested, F.struct("month", "n")))).alias("flown"),
    )
    # Two rows, one for each forecast year.
    traffic = F.broadcast(_traffic(weighted.where(age > 0)))
    rows = routes.where("route_mass IS NOT NULL").join(traffic, "year").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    of_year = F.coalesce(F.try_element_at("season", F.col("month")), F.lit(0.0)) / F.col("all_usual")
    flown = F.coalesce(F.try_element_at("flown", F.col("month")), F.lit(0))
    return rows.select(
        "year", "from", "to", "month",
        (F.col("route_mass") / F.col("mass") * F.col("level") * of_year).alias("forecast"),
        F.when(F.col("year") < coming_year, flown).alias("actual"),
    )
