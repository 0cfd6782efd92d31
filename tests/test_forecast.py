"""Route demand: a worked forecast, odd rows, and the test year against last year's numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.forecast import forecast_route_demand

SCHEMA = "`from` string, `to` string, date string"


def _forecast(spark, rows, year):
    out = forecast_route_demand(spark.createDataFrame(rows, SCHEMA), year)
    assert out.columns == ["year", "from", "to", "month", "forecast", "actual"]
    return {tuple(r)[:4]: (r["forecast"], r["actual"]) for r in out.collect()}


def test_worked_forecast(spark):
    # 2022: 4 legs, 2023: 8 legs, so 16 are expected in 2024; then 2024 brings 6.
    rows = [("a", "b", "2022-01-05")] * 3 + [("b", "c", "2022-07-05")]
    rows += [(" A", "b ", "2023-01-09")] * 6 + [("b", "C", "2023-7-09")] * 2
    rows += [("a", "b", "2024-01-01")] * 5 + [("x", "y", "2024-02-01")]
    rows += [("a", None, "2023-01-01"), ("a", " ", "2023-01-01"), ("a", "b", "soon"), ("a", "b", None)]
    got = _forecast(spark, rows, 2025)
    assert {k[:3] for k in got} == {
        (2024, "a", "b"), (2024, "b", "c"), (2025, "a", "b"), (2025, "b", "c"), (2025, "x", "y")
    }
    assert len(got) == 5 * 12
    # Both the share of a-b and that of January are three quarters of every year.
    assert got[2024, "a", "b", 1] == (pytest.approx(16 * 0.75 * 0.75), 5)
    assert got[2024, "b", "c", 7] == (pytest.approx(16 * 0.25 * 0.25), 0)
    assert got[2024, "a", "b", 3] == (0, 0)
    assert all(actual is None for key, (_, actual) in got.items() if key[0] == 2025)


def test_later_rows_do_not_change_a_forecast(spark):
    before = [("a", "b", f"2023-{m:02d}-01") for m in range(1, 13)] + [("b", "c", "1970-05-01")]
    early = _forecast(spark, before, 2024)
    late = _forecast(spark, before + [("a", "b", "2024-01-01"), ("c", "d", "2025-01-01")], 2024)
    assert early == late
    assert sum(f for (year, start, *_), (f, _) in early.items() if (year, start) == (2024, "b")) > 0


def test_no_legs_give_no_forecast(spark):
    assert _forecast(spark, [], 2025) == {}


def test_beats_repeating_the_year_before(spark, sf01, sf1):
    for folder in (sf01, sf1):
        rows = forecast_route_demand(spark.read.parquet(f"{folder}/legs.parquet"), 2025).where("year IN (2024)")
        last = forecast_route_demand(spark.read.parquet(f"{folder}/legs.parquet"), 2024).where("year IN (2023)")
        repeated = last.select("from", "to", "month", F.col("actual").alias("repeated"))
        both = rows.join(repeated, ["from", "to", "month"], "left").fillna(0, ["repeated"])
        ours, naive = both.agg(
            F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)), F.sum(F.pow(F.col("repeated") - F.col("actual"), 2))
        ).first()
        assert ours < naive
