"""Global-order scans agree with a brute-force scan over the same rows, however the rows
are partitioned."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpfabric.operators.ordered import global_rolling_mean, global_running_sum


def _rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        value = None if rnd.random() < 0.15 else rnd.uniform(-50, 500)
        out.append((f"K{rnd.randint(0, 10**6):07d}-{i}", rnd.choice(["a", "b", "ä", "B"]), value))
    return out


def _brute_rolling(rows, rows_in_frame):
    ordered = sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))
    out = {}
    for i, r in enumerate(ordered):
        frame = [x[2] for x in ordered[max(0, i - rows_in_frame + 1): i + 1] if x[2] is not None]
        out[(r[0], r[1])] = sum(frame) / len(frame) if frame else None
    return out


@pytest.mark.parametrize("n,parts,frame", [(1, 1, 30), (25, 8, 30), (400, 8, 30), (400, 3, 1), (120, 16, 7)])
def test_rolling_mean_matches_brute_force(spark, n, parts, frame):
    rows = _rows(n, seed=n * parts)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(rows, "k string, s string, v double").repartition(5)
        got = global_rolling_mean(df, [F.col("k"), F.col("s")], "v", "m", frame).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    exp = _brute_rolling(rows, frame)
    assert len(got) == len(rows)
    for r in got:
        e = exp[(r["k"], r["s"])]
        if e is None:
            assert r["m"] is None
        else:
            assert r["m"] == pytest.approx(e, rel=1e-12, abs=1e-9)


def test_rolling_mean_with_all_nulls_is_null(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", 3.0)], "k string, v double")
    got = {r["k"]: r["m"] for r in global_rolling_mean(df, [F.col("k")], "v", "m", 2).collect()}
    assert got == {"a": None, "b": None, "c": 3.0}


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"I{i:04d}", Decimal(rnd.randint(-500, 5000)) / 100) for i in range(300)]
    rows.append(("I9999", None))
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)")
    got, total = global_running_sum(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], "v", "before")
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    acc, exp = Decimal(0), {}
    for k, v in ordered:
        exp[k] = acc
        acc += v or 0
    assert total == acc
    assert {r["k"]: r["before"] for r in got.collect()} == exp
