"""Cleaned passenger list and leg table, and the next-stop model."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from contrail.functions.text import is_padded, strip_control


def test_only_characters_up_to_a_space_count_as_padding(spark):
    values = {"x \u0085": False, "x \u2028": False, "x ": True, "x\n": True, "x": False}
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = rows.select("v", is_padded(F.col("v")).alias("padded"), strip_control(F.col("v")).alias("bare")).collect()
    assert {r["v"]: r["padded"] for r in found} == values
    assert all(r["bare"] == (r["v"].rstrip(" \n") if r["padded"] else r["v"]) for r in found)
