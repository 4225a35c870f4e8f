"""Forecast laws and recovery of planted series, on series built here."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpfabric.plans import forecast as fc
from erpfabric.plans import trend_breaks

MONTHLY = "AccountCode string, Entity string, Period date, Amount decimal(28,4)"


def _month(i):
    return dt.date(2022 + i // 12, i % 12 + 1, 1)


def _series(code, n, f, skip=()):
    return [(code, "E", _month(i), Decimal(str(round(f(i), 4)))) for i in range(n) if i not in skip]


def _years(day):
    return (day - dt.date(1970, 1, 1)).days / 365.25  # the model's time axis


def _wave(day):
    return 40 * math.sin(2 * math.pi * _years(day)) + 15 * math.cos(4 * math.pi * _years(day))


def test_seasonal_model_recovers_trend_and_season(spark):
    line = lambda day: 100 + 30 * (_years(day) - 52)
    rows = _series("S", 60, lambda i: line(_month(i)) + _wave(_month(i)))
    for r in fc.series_forecast(spark.createDataFrame(rows, MONTHLY)).collect():
        assert r.Forecast == pytest.approx(line(r.ds) + _wave(r.ds), abs=4)  # a tenth of the season


def test_one_pooled_year_has_a_season(spark):
    rows = [r for k in range(40) for r in _series(f"A{k}", 12, lambda i: 500 + k + _wave(_month(i)))]
    out = fc.pooled_forecast(spark.createDataFrame(rows, MONTHLY), "Period", "Amount", "F").where("AccountCode = 'A0'")
    for r in out.collect():
        assert r.F == pytest.approx(519.5 + _wave(r.Period), abs=4)


@pytest.mark.parametrize("months", [14, 30])
def test_intervals_cover_four_fifths_of_the_next_values(spark, months):
    chance = random.Random(3)
    rows = [r for k in range(1500) for r in _series(f"N{k}", months + 1, lambda i: chance.gauss(100, 10))]
    df = spark.createDataFrame(rows, MONTHLY)
    last = F.lit(_month(months))
    out = fc.forecast_interval(df.where(F.col("Period") < last)).where(F.col("ds") == last)
    both = out.join(df.withColumnRenamed("Period", "ds"), ["AccountCode", "Entity", "ds"])
    share = both.agg(F.avg(F.col("Amount").between(F.col("Lower"), F.col("Upper")).cast("int"))).first()[0]
    assert 0.75 <= share <= 0.85


def test_series_forecast_laws(spark):
    rows = _series("A", 30, lambda i: 50 + i) + _series("B", 2, lambda i: 7) + _series("C", 14, lambda i: (-1) ** i * 10, skip={3, 4})
    df = spark.createDataFrame(rows, MONTHLY)
    out = fc.series_forecast(df)
    per = {k: v for k, v in out.groupBy("AccountCode").agg(F.count("*").alias("n"), F.sum(F.col("IsHistory").cast("int")).alias("h")).select("AccountCode", F.struct("n", "h")).collect()}
    assert set(per) == {"A", "C"}  # B has fewer than three months
    assert per["A"] == (30 + 90, 30) and per["C"] == (12 + 90, 12)
    assert all(math.isfinite(r.Forecast) for r in out.collect())
    alone = fc.series_forecast(spark.createDataFrame([r for r in rows if r[0] == "A"], MONTHLY))
    a1 = {r.ds: r.Forecast for r in out.where(F.col("AccountCode") == "A").collect()}
    a2 = {r.ds: r.Forecast for r in alone.collect()}
    assert a1.keys() == a2.keys() and all(a1[k] == pytest.approx(a2[k]) for k in a1)


def test_interval_contains_forecast_and_widens(spark):
    rows = _series("A", 20, lambda i: 10 + i + (3 if i % 2 else -3))
    out = fc.forecast_interval(spark.createDataFrame(rows, MONTHLY)).orderBy("ds").collect()
    assert all(r.Lower <= r.Forecast <= r.Upper for r in out)
    future = [r.Upper - r.Lower for r in out if r.ds > _month(19)]
    assert len(future) == 90 and all(b >= a for a, b in zip(future, future[1:]))


def test_arima_recovers_planted_process(spark):
    c, phi = 2.0, 0.5
    levels, d = [100.0], 20.0
    for _ in range(12):
        d = c + phi * d
        levels.append(levels[-1] + d)
    rows = [("A", "E", _month(i), Decimal(str(round(v, 4)))) for i, v in enumerate(levels)]
    out = fc.forecast_arima(spark.createDataFrame(rows, MONTHLY)).orderBy("Step").collect()
    assert [r.Step for r in out] == [1, 2, 3, 4, 5, 6]
    assert out[0].phi == pytest.approx(phi, abs=1e-4) and out[0].c == pytest.approx(c, abs=1e-3)
    assert out[0].Period == _month(len(levels))
    exp_level, exp_d = levels[-1], d
    for r in out:
        exp_d = c + phi * exp_d
        exp_level += exp_d
        assert r.Forecast == pytest.approx(exp_level, rel=1e-4)


def test_arima_leaves_out_flat_and_short_series(spark):
    rows = _series("F", 10, lambda i: 5 * i) + _series("S", 3, lambda i: i * i) + _series("T", 9, lambda i: 10.1 + i / 10)
    assert fc.forecast_arima(spark.createDataFrame(rows, MONTHLY)).count() == 0


def test_pooled_forecast_keeps_rows_and_is_equal_per_date(spark):
    rows = _series("A", 12, lambda i: 10 + i) + _series("B", 12, lambda i: 20 - i)
    df = spark.createDataFrame(rows, MONTHLY)
    out = fc.pooled_forecast(df, "Period", "Amount", "F")
    assert out.count() == df.count()
    per_date = out.groupBy("Period").agg(F.countDistinct("F").alias("k")).collect()
    assert all(r.k == 1 for r in per_date)


def test_a_bend_of_the_trend_is_followed_and_a_straight_line_stays_straight(spark):
    bent = _series("B", 60, lambda i: 100 + 4 * min(i, 36) - 3 * max(i - 36, 0))
    line = _series("L", 60, lambda i: 100 + 4 * _years(_month(i)))
    rows = fc.series_forecast(spark.createDataFrame(bent + line, MONTHLY)).where("not IsHistory").collect()
    last = {r.AccountCode: r.Forecast for r in rows if r.ds == max(x.ds for x in rows)}
    day = max(r.ds for r in rows)
    assert last["L"] == pytest.approx(100 + 4 * _years(day), rel=1e-6)
    assert 150 < last["B"] < 200  # it really ends at 166; a straight line would go on to 230


def test_backtest_ignores_the_tested_months(spark):
    chance = random.Random(1)
    rows = _series("A", 40, lambda i: 100 + i + chance.gauss(0, 3)) + _series("C", 30, lambda i: -250) + _series("S", 17, lambda i: i)
    changed = [(a, e, p, v + 1000 if p >= _month(34) and a == "A" else v) for a, e, p, v in rows]
    one, other = (
        {r.AccountCode: r for r in fc.forecast_backtest(spark.createDataFrame(x, MONTHLY)).collect()} for x in (rows, changed)
    )
    assert one.keys() == {"A", "C"}  # S has 11 months before its tests
    assert one["A"].TestFrom == _month(34) and one["A"].Skill == pytest.approx(1 - one["A"].ModelMAE / one["A"].NaiveMAE)
    # All test months grew by 1000 and the forecasts are below them, so the error grows by as much.
    naive = float(rows[33][3])
    assert one["A"].NaiveMAE == pytest.approx(sum(abs(float(r[3]) - naive) for r in rows[34:40]) / 6)
    assert other["A"].ModelMAE == pytest.approx(1000 - one["A"].ModelMAE, abs=2 * one["A"].ModelMAE)
    assert other["A"].Coverage == 0
    assert one["C"].ModelMAE <= 2.5 and one["C"].NaiveMAE == 0 and one["C"].Skill is None and one["C"].Coverage == 1


def test_full_year_outlook(spark):
    """Books closed in May 2025; series G skips March and series E ended in February."""
    rows = _series("G", 41, lambda i: 70, skip={38}) + _series("E", 38, lambda i: 10) + _series("N", 2, lambda i: 1)
    budget = [("G", "E", dt.date(2025, m, 1), Decimal(m)) for m in range(1, 13)]
    out = fc.full_year_outlook(spark.createDataFrame(rows, MONTHLY), spark.createDataFrame(budget, MONTHLY), _month(40), 2025)
    got = {(r.AccountCode, r.Period.month): r for r in out.collect()}
    assert sorted(got) == [("E", m) for m in (1, 2, *range(6, 13))] + [("G", m) for m in (1, 2, *range(4, 13))]
    assert got["G", 4].Actual == 70 and got["G", 4].Forecast is None and got["G", 4].Budget == 4 and got["E", 1].Budget is None
    assert got["G", 6].Actual is None and got["G", 6].Forecast == pytest.approx(70, rel=0.01)
    assert got["G", 12].YearToDate == pytest.approx(70 * 11, rel=0.01) and got["E", 12].YearToDate == pytest.approx(90, rel=0.01)


def test_trend_breaks_match_a_fit_for_every_month(spark):
    chance = random.Random(2)
    bent = _series("B", 40, lambda i: 5 * i - 9 * max(i - 22, 0) + 20 * math.sin(math.pi * i / 6) + chance.gauss(0, 2), skip={5, 30})
    line = _series("L", 18, lambda i: 3 * i + 1) + _series("Z", 20, lambda i: 0)
    out = trend_breaks.trend_breaks(spark.createDataFrame(bent + line + _series("S", 17, lambda i: i * i), MONTHLY))
    got = {r.AccountCode: r for r in out.collect()}
    assert got.keys() == {"B", "L", "Z"}
    t = np.array([(p.year - 2022) * 12 + p.month - 1 for _, _, p, _ in bent], dtype=float)
    y = np.array([float(v) for *_, v in bent])
    plain = np.column_stack([np.ones_like(t), t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)])
    fits = []
    for k in range(6, len(t) - 6):
        x = np.column_stack([plain, np.maximum(t - t[k], 0)])
        c = np.linalg.lstsq(x, y)[0]
        fits.append((((y - x @ c) ** 2).sum(), k, c))
    error, k, c = min(fits, key=lambda f: f[0])
    whole = ((y - plain @ np.linalg.lstsq(plain, y)[0]) ** 2).sum()
    b = got["B"]
    assert b.BreakMonth == bent[k][2] and abs(t[k] - 22) <= 1
    assert (b.SlopeBefore, b.SlopeAfter, b.ErrorReduction) == pytest.approx((c[1], c[1] + c[4], 1 - error / whole), rel=1e-6)
    for code, slope in (("L", 3), ("Z", 0)):
        assert got[code].BreakMonth is None and got[code].ErrorReduction is None
        assert got[code].SlopeBefore == got[code].SlopeAfter == pytest.approx(slope, abs=1e-9)
