"""Approximate reports checked against exact counts for their stated bounds."""

from __future__ import annotations

import pytest

from contrail.operators import sketches
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_heavy_flyers_bounds(spark, folder):
    legs = spark.read.parquet(f"{folder}/legs.parquet")
    _, exact = duckdb_rows(sketches.EXACT_FLIGHT_COUNTS_SQL, folder)
    f = dict(exact)
    n = sum(f.values())
    s, e = sketches.SUPPORT, sketches.ERROR
    got = {r[0]: r[1] for r in sketches.heavy_flyers(legs).collect()}
    assert "900000000000" in got
    for pid, count in f.items():
        if count >= s * n:
            assert pid in got
    for pid, est in got.items():
        assert f[pid] >= (s - e) * n
        assert f[pid] - e * n <= est <= f[pid] + e * n


def test_heavy_flyers_many_partitions_tight_error(spark, folder):
    legs = spark.read.parquet(f"{folder}/legs.parquet").repartition(13)
    _, exact = duckdb_rows(sketches.EXACT_FLIGHT_COUNTS_SQL, folder)
    f = dict(exact)
    n = sum(f.values())
    s, e = 0.001, 0.0009
    got = {r[0]: r[1] for r in sketches.heavy_flyers(legs, s, e).collect()}
    for pid, count in f.items():
        if count >= s * n:
            assert pid in got
    for pid, est in got.items():
        assert f[pid] >= (s - e) * n
        assert f[pid] - e * n <= est <= f[pid] + e * n


def test_heavy_flyers_read_the_legs_once_without_python(spark, folder):
    plan = sketches.heavy_flyers(spark.read.parquet(f"{folder}/legs.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "Pandas" not in plan


def test_distinct_passengers_within_five_percent(spark, folder):
    legs = spark.read.parquet(f"{folder}/legs.parquet")
    _, exact = duckdb_rows(sketches.EXACT_DISTINCT_PASSENGERS_BY_MONTH_SQL, folder)
    want = dict(exact)
    got = {r[0]: r[1] for r in sketches.distinct_passengers_by_month(legs).collect()}
    assert set(got) == set(want)
    for month, count in want.items():
        assert abs(got[month] - count) <= 0.05 * count


def test_quantile_ranks(spark, folder):
    legs = spark.read.parquet(f"{folder}/legs.parquet")
    _, exact = duckdb_rows(sketches.EXACT_LEG_COUNTS_SQL, folder)
    counts = sorted(c for (c,) in exact)
    n = len(counts)
    got = {r[0]: r[1] for r in sketches.leg_count_quantiles(legs).collect()}
    assert sorted(got) == list(sketches.QUANTILES)
    for q, value in got.items():
        assert value in set(counts)
        below = sum(1 for c in counts if c < value)
        at_most = sum(1 for c in counts if c <= value)
        assert below <= q * n + 0.001 * n
        assert at_most >= q * n - 0.001 * n
    assert got[1.0] == counts[-1]
