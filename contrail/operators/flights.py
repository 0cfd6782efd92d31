"""The flight table that leg rows imply: one route and day per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import DUCKDB_FLIGHT_DATE, flight_date
from contrail.operators.cleaning import canonical_stop

# A date that names its day, not only a year or month.
FULL_DATE = r"^ *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def flight_table(legs: DataFrame) -> DataFrame:
    """One row per flightId with the route and the day that most of its rows give.

    Stops are trimmed and lower-cased. Ties go to the smallest from, then to,
    and to the earliest day; where no row has both stops, or a full date, the
    columns are NULL. `agreeing` counts the rows that give exactly the chosen
    route and day. A flight's rows are first counted by what they say, so a
    very large flight is a few rows afterwards.
    Columns: flightId, from, to, flight_date, rows, agreeing.
    """
    route = F.when(F.col("from").isNotNull() & F.col("to").isNotNull(), F.struct("from", "to"))
    said = (
        legs.where(F.col("flightId").isNotNull())
        .select(
            "flightId",
            canonical_stop(F.col("from")).alias("from"), canonical_stop(F.col("to")).alias("to"),
            F.when(F.col("date").rlike(FULL_DATE), flight_date("date")).alias("day"),
        )
        .groupBy("flightId", route.alias("route"), "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def most_said(value: str) -> DataFrame:
        votes = said.where(F.col(value).isNotNull()).groupBy("flightId", value).agg(F.sum("n").alias("votes"))
        best = F.min(F.struct((-F.col("votes")).alias("fewest"), value))
        return votes.groupBy("flightId").agg(best[value].alias(f"best_{value}"))

    chosen = said.join(most_said("route"), "flightId", "left").join(most_said("day"), "flightId", "left")
    agrees = (F.col("route") == F.col("best_route")) & (F.col("day") == F.col("best_day"))
    return (
        chosen.groupBy("flightId", "best_route", "best_day")
        .agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(agrees, F.col("n"))), F.lit(0)).alias("agreeing"))
        .select("flightId", "best_route.from", "best_route.to", F.col("best_day").alias("flight_date"), "rows", "agreeing")
    )


FLIGHT_TABLE_SQL = rf"""
WITH l AS (
  SELECT flightId, lower(regexp_replace("from", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
         lower(regexp_replace("to", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t,
         CASE WHEN regexp_matches("date", '^ *\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN {DUCKDB_FLIGHT_DATE} END AS d
  FROM legs WHERE flightId IS NOT NULL),
r AS (SELECT flightId, f, t FROM l WHERE f <> '' AND t <> '' GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, f, t) = 1),
d AS (SELECT flightId, d FROM l WHERE d IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, d) = 1)
SELECT l.flightId, r.f AS "from", r.t AS "to", d.d AS flight_date, count(*) AS "rows",
       count(*) FILTER (WHERE l.f = r.f AND l.t = r.t AND l.d = d.d) AS agreeing
FROM l LEFT JOIN r ON l.flightId = r.flightId LEFT JOIN d ON l.flightId = d.flightId GROUP BY 1, 2, 3, 4
"""
