"""Approximate reports with stated error bounds, in one pass over the legs.

* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``), sized so
  that every estimate is within half the stated error.
* Distinct passengers per month: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation.
* Quantiles of legs per passenger: Greenwald-Khanna (``percentile_approx``)
  at a rank error of 1/``QUANTILE_ACCURACY``; the maximum is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import DUCKDB_FLIGHT_DATE, flight_date

SUPPORT = 0.002
ERROR = 0.0002
MOST_TRACKED = 1_000_000
DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
QUANTILE_ACCURACY = 100_000

def heavy_flyers(legs: DataFrame, support: float = SUPPORT, error: float = ERROR) -> DataFrame:
    """Passengers with at least `support` of all (passenger, flight) rows.

    Every ID with count >= support*N is reported, none below
    (support - error)*N, and est_flights is within error*N of the true count.
    Columns: passengerId string, est_flights bigint.
    """
    # A sketch of M slots is off by 3.5 * N / M at most; M is a power of two, of which 3/4 are tracked.
    slots = 2 ** math.ceil(math.log2(7 / error))
    if 0.75 * slots > MOST_TRACKED:
        raise ValueError(f"an error of {error} needs more counters than Spark's sketch has")
    most = math.ceil(1 / (support - error))
    rows = legs.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
    top = rows.agg(
        F.expr(f"approx_top_k(passengerId, {most}, {max(most, slots * 3 // 4)})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        top.select(F.explode("top").alias("entry"), "n")
        .where(F.col("entry.count") >= F.lit(support - error / 2) * F.col("n"))
        .select(F.col("entry.item").alias("passengerId"), F.col("entry.count").alias("est_flights"))
    )


def distinct_passengers_by_month(legs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL passengerIds per month of year (NULL month kept).

    Columns: Month int, est_passengers bigint.
    """
    return (
        legs.select(F.month(flight_date("date")).alias("Month"), "passengerId")
        .groupBy("Month")
        .agg(F.approx_count_distinct("passengerId", rsd).alias("est_passengers"))
    )


def leg_count_quantiles(
    legs: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of the number of legs per non-NULL passengerId.

    Each value is one of the per-passenger counts, within a rank error of
    n / accuracy; q = 1.0 is the exact maximum. Columns: q double, value bigint.
    """
    counts = (
        legs.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    inner = [q for q in quantiles if q < 1.0]
    summary = counts.agg(
        F.percentile_approx("c", inner, accuracy).alias("values"), F.max("c").alias("top")
    )
    pairs = [F.struct(F.lit(q).cast("double").alias("q"), F.col("values")[i].alias("value"))
             for i, q in enumerate(inner)]
    if 1.0 in quantiles:
        pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("value")))
    return summary.select(F.inline(F.array(*pairs))).select("q", F.col("value").cast("long"))


# Exact reference SQL (DuckDB) used to check the error bounds.
EXACT_FLIGHT_COUNTS_SQL = """
SELECT passengerId, count(*) AS f FROM legs
WHERE passengerId IS NOT NULL AND flightId IS NOT NULL GROUP BY 1
"""

EXACT_DISTINCT_PASSENGERS_BY_MONTH_SQL = f"""
SELECT CAST(month({DUCKDB_FLIGHT_DATE}) AS INTEGER) AS "Month",
       count(DISTINCT passengerId) AS passengers
FROM legs GROUP BY 1
"""

EXACT_LEG_COUNTS_SQL = """
SELECT count(*) AS c FROM legs WHERE passengerId IS NOT NULL GROUP BY passengerId
"""
