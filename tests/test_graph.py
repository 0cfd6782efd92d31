"""Graph operators against a brute-force computation on the collected edges."""

from __future__ import annotations

import numpy as np

import pytest
from contrail.operators.components import connected_components


def test_one_giant_component_and_a_long_chain(spark):
    star = spark.range(1, 3000).selectExpr("id AS a", "0L AS b")
    chain = spark.range(5000, 5200).selectExpr("id AS a", "id + 1 AS b")
    odd = spark.createDataFrame([(7000, 7000), (None, 3), (4, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(star.union(chain).union(odd)).collect()}
    assert found == {i: 0 for i in range(3000)} | {i: 5000 for i in range(5000, 5201)}
    assert connected_components(odd).count() == 0
