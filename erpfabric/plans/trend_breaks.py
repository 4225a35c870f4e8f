"""The month in which a monthly series' trend changed most, its yearly season taken out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a series needs on either side of a break.
MARGIN = 6


def strongest_break(t: np.ndarray, y: np.ndarray, margin: int = MARGIN) -> tuple[int | None, float, float, float | None]:
    """Place of the best break in ``t`` (months), the slopes before and after it, and the share of
    the squared error that it takes away.

    Line and season are fitted once. What they leave of each possible bend says how much of their
    error it explains, so no fit is repeated. A series without error has no break.
    """
    plain = np.column_stack([np.ones_like(t), t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)])
    left, sizes, _ = np.linalg.svd(plain, full_matrices=False)
    basis = left[:, sizes > 1e-10 * sizes[0]]
    rest = y - basis @ (basis.T @ y)
    error = rest @ rest
    if error <= 1e-12 * (y @ y):
        slope = np.linalg.lstsq(plain, y)[0][1]
        return None, slope, slope, None
    places = np.arange(margin, len(t) - margin)
    bends = np.maximum(t[:, None] - t[places], 0.0)
    own = bends - basis @ (basis.T @ bends)
    sizes = (own**2).sum(axis=0)
    gains = np.where(sizes > 1e-10 * (bends**2).sum(axis=0), (own.T @ rest) ** 2 / np.maximum(sizes, 1e-300), 0.0)
    best = int(np.flatnonzero(gains > gains.max() - 1e-9 * error)[0])
    found = np.linalg.lstsq(np.column_stack([plain, bends[:, best]]), y)[0]
    return int(places[best]), found[1], found[1] + found[4], gains[best] / error


def trend_breaks(monthly: DataFrame, by=("AccountCode", "Entity"), min_months: int = 18) -> DataFrame:
    """Per series of at least ``min_months`` months: BreakMonth, SlopeBefore, SlopeAfter (a month)
    and ErrorReduction. A series is one row of numbers per month, so it always fits one task."""
    by = list(by)
    dated = monthly.where(F.col("Period").isNotNull() & F.col("Amount").isNotNull())
    months = F.array_sort(F.collect_list(F.struct("Period", F.col("Amount").cast("double").alias("y"))))
    series = dated.groupBy(*by).agg(months.alias("_m")).where(F.size("_m") >= min_months)
    number = F.transform("_m.Period", lambda p: F.year(p) * 12.0 + F.month(p))
    series = series.select(*by, "_m.Period", number.alias("t"), "_m.y")

    def find(batches):
        for batch in batches:
            rows = [(p, *strongest_break(t - t[0], y)) for p, t, y in zip(batch.pop("Period"), batch.pop("t"), batch.pop("y"), strict=True)]
            found = pd.DataFrame(rows, columns=["p", "at", "SlopeBefore", "SlopeAfter", "ErrorReduction"], index=batch.index)
            month = [None if pd.isna(at) else p[int(at)] for p, at in zip(found.pop("p"), found.pop("at"), strict=True)]
            yield batch.assign(BreakMonth=month, **found)

    keys = ", ".join(f"`{c}` {series.schema[c].dataType.simpleString()}" for c in by)
    return series.mapInPandas(find, f"{keys}, BreakMonth date, SlopeBefore double, SlopeAfter double, ErrorReduction double")
