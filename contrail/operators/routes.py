"""Busiest origin-destination routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.dates import DUCKDB_FLIGHT_DATE, flight_date

TOP_ROUTES = 20


def busiest_routes(legs: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """The n (from, to) routes with most leg rows, values exactly as stored.

    Ties go to from, then to, ascending. The count is a partial/final
    aggregation; the cut is a top-k, so only n rows reach the final rank.
    Columns: rank int, from string, to string, rows bigint.
    """
    top = (
        legs.where(F.col("from").isNotNull() & F.col("to").isNotNull())
        .groupBy("from", "to")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("from"), F.asc("to"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("rows"), F.asc("from"), F.asc("to"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "from", "to", "rows"
    )


BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, "from", "to") AS INTEGER) AS "rank",
       "from", "to", count(*) AS "rows"
FROM legs WHERE "from" IS NOT NULL AND "to" IS NOT NULL
GROUP BY 2, 3 ORDER BY 1 LIMIT 20
"""


def route_month_shares(legs: DataFrame) -> DataFrame:
    """Each route's share of a month's leg rows, years merged; NULLs are values.

    Columns: Month int, from string, to string, rows bigint, share double.
    """
    routes = legs.select(F.month(flight_date("date")).alias("Month"), "from", "to").groupBy("Month", "from", "to").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Thirteen rows at most: the months and NULL.
    months = routes.groupBy(F.col("Month").alias("m")).agg(F.sum("rows").alias("all_rows"))
    return routes.join(F.broadcast(months), F.col("Month").eqNullSafe(F.col("m"))).select(
        "Month", "from", "to", "rows", (F.col("rows") / F.col("all_rows")).alias("share")
    )


ROUTE_MONTH_SHARES_SQL = f"""
SELECT "Month", "from", "to", n AS "rows", n / sum(n) OVER (PARTITION BY "Month") AS share
FROM (SELECT CAST(month({DUCKDB_FLIGHT_DATE}) AS INTEGER) AS "Month", "from", "to", count(*) AS n
      FROM legs GROUP BY ALL)
"""
