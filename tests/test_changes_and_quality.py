"""Change logs, their application, validation rules and column profiles on small rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from erpfabric.operators.changes import apply_changes, change_feed
from erpfabric.operators.quality import Rule, ValidationError, column_null_counts, require_valid, validate

KEYS = ["source", "PurchaseOrder", "LineNo"]
SCHEMA = "source string, PurchaseOrder string, LineNo bigint, Payload string"


def test_change_feed_round_trip_and_idempotence(spark):
    old = spark.createDataFrame(
        [("A", "1", 1, "x"), ("A", "1", 2, "y"), ("B", "1", 1, None), ("B", "2", 1, "same")], SCHEMA
    )
    new = spark.createDataFrame(
        [("A", "1", 1, "x2"), ("B", "1", 1, "now"), ("B", "2", 1, "same"), ("C", "9", 3, "new")], SCHEMA
    )
    ch = change_feed(old, new, KEYS)
    kinds = {(r.source, r.PurchaseOrder, r.LineNo): r.ChangeType for r in ch.collect()}
    assert kinds == {("A", "1", 1): "update", ("A", "1", 2): "delete", ("B", "1", 1): "update", ("C", "9", 3): "insert"}
    once = apply_changes(old, ch, KEYS)
    twice = apply_changes(once, ch, KEYS)
    expected = sorted(map(tuple, new.collect()))
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_range_rule_counts_only_values_outside_bounds(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1e6,), (1e6 + 1,), (None,), (math.nan,)], "Quantity double")
    rows = {r.Rule: r for r in validate(df, [Rule("Quantity", "range", 0, 1e6)]).collect()}
    assert rows["range"].Violations == 2 and rows["range"].Passed is False


def test_gate_raises_on_violation(spark):
    df = spark.createDataFrame([(1.0, None)], "Quantity double, UnitPrice double")
    report = validate(df)
    try:
        require_valid(report)
    except ValidationError as err:
        assert "UnitPrice" in str(err)
    else:
        raise AssertionError("gate passed")


def test_column_null_counts_blank_is_not_null(spark):
    df = spark.createDataFrame([("", None), (" ", 1), (None, 2)], "a string, b int")
    got = {r.ColumnName: (r.Rows, r.Nulls) for r in column_null_counts({"t": df}).collect()}
    assert got == {"a": (3, 1), "b": (3, 1)}


def test_stack_keeps_column_order(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int")
    got = [r.ColumnName for r in column_null_counts({"t": df}).orderBy(F.col("ColumnName")).collect()]
    assert got == ["x", "y"]
