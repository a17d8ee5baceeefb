"""Typed catalog, image catalog repair and drift on small tables made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.books import unpacked, unpacked_identifiers
from quarry.operators.profile import drift


def test_packed_texts_are_cut_at_line_feeds_only(spark):
    rows = [("A; B;\nC;;\n\n;D\n",), ("",), (None,), ("\n;;\n",), (";" * 50_000,), ("x (1)(ISBN)\n(a\nb)\n)(\nc()",)]
    table = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in table.select(unpacked(F.col("t"))).collect()] == [
        ["A; B", "C", "D"], [], [], [], [";" * 50_000], ["x (1)(ISBN)", "(a", "b)", ")(", "c()"]]
    found = [tuple(x) for x in table.select(unpacked_identifiers(F.col("t"))).collect()[-1][0]]
    assert found == [("ISBN", "x (1)"), (None, "(a"), (None, "b)"), (None, ")("), ("", "c")]


def test_drift_between_tables(spark):
    schema = "x double, y double, c int"
    before = spark.createDataFrame([(0.0, None, 1), (-0.0, None, 1), (2.0, float("nan"), 2), (None, 1.0, None)], schema)
    after = spark.createDataFrame([(0.0, None, 2), (3.0, None, 3)], schema)
    found = {r.feature: tuple(r)[1:] for r in drift(before, after, ["x", "y"], ["c"]).collect()}
    assert found["x"] == pytest.approx((0.25, 0.0, 0.5))
    assert found["y"] == (0.75, 1.0, None)
    assert found["c"] == pytest.approx((0.25, 0.0, (2 / 3 + 1 / 6 + 1 / 2) / 2))
    assert {r.distance for r in drift(before, before, ["x", "y"], ["c"]).collect()} == {0.0}
    assert {tuple(r)[2:] for r in drift(before, after.limit(0), ["x", "y"], ["c"]).collect()} == {(None, None)}
