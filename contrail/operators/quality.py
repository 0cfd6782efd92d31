"""Checks of the leg table and the passenger list.

Each check is one or two hash aggregations (the first level collapses
repeated rows map-side) plus, for the passenger lookups, an anti-join on a
shuffled key; the column validation is a single scan with one global
aggregate, unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import DUCKDB_FLIGHT_DATE, flight_date
from contrail.functions.text import has_visible_char, is_blank, is_padded

LEG_TEXT_COLUMNS = ("passengerId", "flightId", "from", "to", "date")


def inconsistent_flights(legs: DataFrame) -> DataFrame:
    """Flights whose rows disagree on (from, to, date), raw text, NULL a value.

    Columns: flightId string, variants bigint, rows bigint, top_share double.
    """
    per_variant = (
        legs.where(F.col("flightId").isNotNull())
        .groupBy("flightId", "from", "to", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_variant.groupBy("flightId")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.max("n").alias("top"),
        )
        .where(F.col("variants") >= 2)
        .select(
            "flightId", "variants", "rows",
            (F.col("top") / F.col("rows")).cast("double").alias("top_share"),
        )
    )


def unknown_passengers(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passenger IDs that fly but have no passengers row with exactly that ID.

    Columns: passengerId string, rows bigint, flights bigint.
    """
    flying = (
        legs.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("flightId").alias("flights"))
    )
    listed = passengers.select("passengerId").distinct()
    return flying.join(listed, "passengerId", "left_anti")


def duplicate_passenger_ids(passengers: DataFrame) -> DataFrame:
    """Passenger IDs listed more than once, with their distinct name variants.

    Columns: passengerId string, records bigint, variants bigint.
    """
    per_name = passengers.groupBy("passengerId", "firstName", "lastName").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_name.groupBy("passengerId")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("records") >= 2)
    )


def resent_legs(legs: DataFrame) -> DataFrame:
    """Leg contents that landed more than once, NULLs matching NULLs.

    Columns: passengerId, flightId, from, to, date, copies, first_seq,
    last_seq, first_received_at.
    """
    return (
        legs.groupBy(*LEG_TEXT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("copies") >= 2)
    )


def _bad_value(name: str, value):
    if name == "date":
        return value.isNotNull() & has_visible_char(value) & flight_date(value).isNull()
    if name in ("passengerId", "flightId"):
        return has_visible_char(value) & value.rlike("[^0-9]")
    return F.lit(False)


def leg_quality_summary(legs: DataFrame) -> DataFrame:
    """Per text column of legs: NULL, blank, padded and unreadable values.

    blank: no character above U+0020. padded: non-blank with a leading or
    trailing character at or below U+0020. bad: an unparseable date, or an
    ID holding anything but ASCII digits; stops are never bad.
    Columns: column string, null_rows, blank_rows, padded_rows, bad_rows.
    """
    measures = []
    for name in LEG_TEXT_COLUMNS:
        value = F.col(name)
        measures += [
            F.count_if(value.isNull()).alias(f"{name}__null"),
            F.count_if(is_blank(value)).alias(f"{name}__blank"),
            F.count_if(is_padded(value)).alias(f"{name}__padded"),
            F.count_if(F.coalesce(_bad_value(name, value), F.lit(False))).alias(f"{name}__bad"),
        ]
    totals = legs.agg(*measures)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"{name}__null").alias("null_rows"),
            F.col(f"{name}__blank").alias("blank_rows"),
            F.col(f"{name}__padded").alias("padded_rows"),
            F.col(f"{name}__bad").alias("bad_rows"),
        )
        for name in LEG_TEXT_COLUMNS
    ])
    return totals.select(F.inline(rows))


# Reference SQL (DuckDB, tables as views).
INCONSISTENT_FLIGHTS_SQL = """
WITH v AS (SELECT flightId, "from", "to", "date", count(*) AS n FROM legs
           WHERE flightId IS NOT NULL GROUP BY ALL)
SELECT flightId, count(*) AS variants, sum(n)::BIGINT AS "rows", max(n) / sum(n) AS top_share
FROM v GROUP BY 1 HAVING count(*) >= 2
"""

UNKNOWN_PASSENGERS_SQL = """
SELECT passengerId, count(*) AS "rows", count(flightId) AS flights FROM legs
WHERE passengerId IS NOT NULL
  AND passengerId NOT IN (SELECT passengerId FROM passengers)
GROUP BY 1
"""

DUPLICATE_PASSENGER_IDS_SQL = """
SELECT passengerId, count(*) AS records,
       count(DISTINCT (coalesce(firstName, chr(0) || 'null'), coalesce(lastName, chr(0) || 'null'))) AS variants
FROM passengers GROUP BY 1 HAVING count(*) >= 2
"""

RESENT_LEGS_SQL = """
SELECT passengerId, flightId, "from", "to", "date", count(*) AS copies,
       min(seq) AS first_seq, max(seq) AS last_seq, min(received_at) AS first_received_at
FROM legs GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""

LEG_QUALITY_SUMMARY_SQL = f"""
WITH l AS (SELECT *, {DUCKDB_FLIGHT_DATE} AS d FROM legs),
c AS (
  SELECT 'passengerId' AS col, passengerId AS v, passengerId IS NOT NULL AND regexp_matches(passengerId, '[^\\x00-\\x20]') AND regexp_matches(passengerId, '[^0-9]') AS bad FROM l
  UNION ALL SELECT 'flightId', flightId, flightId IS NOT NULL AND regexp_matches(flightId, '[^\\x00-\\x20]') AND regexp_matches(flightId, '[^0-9]') FROM l
  UNION ALL SELECT 'from', "from", false FROM l
  UNION ALL SELECT 'to', "to", false FROM l
  UNION ALL SELECT 'date', "date", "date" IS NOT NULL AND regexp_matches("date", '[^\\x00-\\x20]') AND d IS NULL FROM l),
a AS (
SELECT col,
  count(*) FILTER (WHERE v IS NULL) AS null_rows,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_matches(v, '[^\\x00-\\x20]')) AS blank_rows,
  count(*) FILTER (WHERE regexp_matches(v, '[^\\x00-\\x20]') AND regexp_matches(v, '^[\\x00-\\x20]|[\\x00-\\x20]$', 's')) AS padded_rows,
  count(*) FILTER (WHERE bad) AS bad_rows
FROM c GROUP BY 1)
SELECT k.col AS "column", coalesce(null_rows, 0) AS null_rows, coalesce(blank_rows, 0) AS blank_rows,
       coalesce(padded_rows, 0) AS padded_rows, coalesce(bad_rows, 0) AS bad_rows
FROM (VALUES ('passengerId'), ('flightId'), ('from'), ('to'), ('date')) AS k(col) LEFT JOIN a USING (col)
"""


LATE_AFTER_DAYS = 7


def late_legs_by_month(legs: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows per flight year and month that landed long after the flight.

    A row is late when the calendar day it landed is more than
    `late_after_days` after its flight date; rows whose date does not parse
    are left out. Late rows are why landed order differs from date order.
    Columns: year int, month int, rows bigint, late_rows bigint,
    max_days_late int.
    """
    day = flight_date("date")
    lag = F.datediff(F.to_date("received_at"), day)
    return (
        legs.select(F.year(day).alias("year"), F.month(day).alias("month"), lag.alias("lag"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
            F.max("lag").alias("max_days_late"),
        )
    )


LATE_LEGS_BY_MONTH_SQL = f"""
WITH l AS (SELECT {DUCKDB_FLIGHT_DATE} AS d, received_at FROM legs)
SELECT CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month",
       count(*) AS "rows",
       count(*) FILTER (WHERE date_diff('day', d, CAST(received_at AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', d, CAST(received_at AS DATE))) AS INTEGER) AS max_days_late
FROM l WHERE d IS NOT NULL GROUP BY 1, 2
"""
