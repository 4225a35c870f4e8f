"""Forecasts of monthly series: trend plus yearly seasonality, prediction intervals and
ARIMA(1,1,0) with drift.

The seasonal model is a line that may bend, plus ``WAVES`` yearly sine and cosine waves, the same
for every length of history. The bends stand at fixed shares of a series' history. The coefficients
of waves and bends are penalised as if one more observation had said that they are zero, so a
short history gets a careful season and a steady one stays straight. One grouped aggregate sums
the products that the fit needs; the small systems of equations are then solved in batches with
one row per series.
"""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.session import materialize

DAYS_PER_YEAR = 365.25
WAVES = 3
#: Where the trend may bend, as shares of the time from a series' first to its last date.
BENDS = (0.2, 0.4, 0.6, 0.8)
#: Weight of the observation that says a bend is zero. Those for waves weigh 1; a larger weight here
#: forecast the ledger's last half-year better.
BEND_PENALTY = 5.0


def _terms(date: Column, first: Column, last: Column, bends=BENDS) -> list[Column]:
    """The model's terms at a date: level, years since 2020, the yearly waves, and for each bend
    the years since then."""
    years = F.unix_date(date).cast("double") / DAYS_PER_YEAR - 50
    waves = [f(years * (2 * math.pi * k)) for k in range(1, WAVES + 1) for f in (F.sin, F.cos)]
    since, span = (F.datediff(date, first) / DAYS_PER_YEAR, F.datediff(last, first) / DAYS_PER_YEAR)
    return [F.lit(1.0), years, *waves, *[F.greatest(since - span * b, F.lit(0.0)) for b in bends]]


def _solver(penalty: np.ndarray):
    """A function for the executors, which travels whole: they need not have this package."""
    terms = len(penalty)

    def solve(batches):
        """Coefficients and error measures from the summed products, one row per series."""
        upper = np.triu_indices(terms)
        for batch in batches:
            if batch.empty:
                continue
            gram = np.zeros((len(batch), terms, terms))
            gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.stack(batch.pop("gram").to_list())
            xy, yy = np.stack(batch.pop("xy").to_list()), batch.pop("yy").to_numpy()
            inverse = np.linalg.pinv(gram + np.diag(penalty), rcond=1e-13, hermitian=True)
            found = np.einsum("nij,nj->ni", inverse, xy)
            rest = yy - 2 * (found * xy).sum(axis=1) + np.einsum("ni,nij,nj->n", found, gram, found)
            # With noise alone, the squared residuals sum to the variance times this number.
            hat = inverse @ gram
            free = batch["n"].to_numpy() - 2 * np.trace(hat, axis1=1, axis2=2) + np.trace(hat @ hat, axis1=1, axis2=2)
            sigma = np.sqrt(np.maximum(rest, 0) / np.maximum(free, 1e-6))
            yield batch.assign(
                coefficients=list(found), spread=list(inverse.reshape(-1, terms * terms)), free=free, sigma=sigma
            )

    return solve


def fit_seasonal(history: DataFrame, by: list[str], date: str, y: str, min_points: int = 3, bends=BENDS) -> DataFrame:
    """Fits the seasonal model per group ``by``, or one for all rows if ``by`` is empty.

    Returns per group of at least ``min_points`` rows with a date and a value: ``n``, ``first_ds``,
    ``last_ds``, the ``coefficients``, their ``spread`` (covariance by residual variance, row by
    row), the residual degrees of freedom ``free`` and the residual deviation ``sigma``. One model
    for all rows has no ``bends``; those of a group need its first and last date beforehand.
    """
    bends = bends if by else ()
    known = history.where(F.col(date).isNotNull() & F.col(y).isNotNull())
    known = known.select(*by, F.col(date).alias("_ds"), F.col(y).cast("double").alias("_y"))
    if bends:
        group = Window.partitionBy(*by)
        known = known.withColumns({"_first": F.min("_ds").over(group), "_last": F.max("_ds").over(group)})
    x = _terms(F.col("_ds"), F.col("_first"), F.col("_last"), bends) if bends else _terms(F.col("_ds"), F.lit(None), F.lit(None), ())
    known = known.select(*by, "_ds", "_y", *[c.alias(f"_x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = known.groupBy(*by).agg(
        F.count("_y").alias("n"),
        F.min("_ds").alias("first_ds"),
        F.max("_ds").alias("last_ds"),
        F.array(*[F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")) for i, j in pairs]).alias("gram"),
        F.array(*[F.sum(F.col(f"_x{i}") * F.col("_y")) for i in range(len(x))]).alias("xy"),
        F.sum(F.col("_y") * F.col("_y")).alias("yy"),
    ).where(F.col("n") >= min_points)
    penalty = np.array([0.0] * 2 + [1.0] * (2 * WAVES) + [BEND_PENALTY] * len(bends))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sums.schema if f.name not in ("gram", "xy", "yy"))
    return sums.mapInPandas(_solver(penalty), f"{kept}, coefficients array<double>, spread array<double>, free double, sigma double")


def _value(terms: list[Column], coefficients: list[Column]) -> Column:
    return sum((c * x for c, x in zip(coefficients, terms, strict=True)), F.lit(0.0))


def _with_forecast(rows: DataFrame) -> DataFrame:
    """Adds ``Forecast`` at ``ds`` to rows that hold the columns of their series' fit."""
    terms = _terms(F.col("ds"), F.col("first_ds"), F.col("last_ds"))
    return rows.withColumn("Forecast", _value(terms, [F.col("coefficients")[i] for i in range(len(terms))]))


def series_forecast(monthly: DataFrame, by=("AccountCode", "Entity"), horizon_days: int = 90, min_points: int = 3) -> DataFrame:
    """History and ``horizon_days`` future days per series with at least ``min_points``
    months: by..., ds, IsHistory, Actual, Forecast."""
    rows = _forecast_with_fit(monthly, list(by), horizon_days, min_points)
    return rows.select(*by, "ds", "IsHistory", "Actual", "Forecast")


def _forecast_with_fit(monthly: DataFrame, by: list[str], horizon_days: int, min_points: int) -> DataFrame:
    """The rows of :func:`series_forecast` with the columns of their series' fit.

    The monthly history is written once: both the fit and the history's own rows read it.
    """
    monthly = materialize(monthly.select(*by, "Period", "Amount"))
    fit = materialize(fit_seasonal(monthly, by, "Period", "Amount", min_points))
    past = monthly.select(*by, F.col("Period").alias("ds"), F.lit(True).alias("IsHistory"), F.col("Amount").alias("Actual"))
    days = F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", horizon_days))
    future = fit.select("*", F.explode(days).alias("ds"), F.lit(False).alias("IsHistory"))
    rows = past.join(fit, by).unionByName(future.withColumn("Actual", F.lit(None).cast(monthly.schema["Amount"].dataType)))
    return _with_forecast(rows)


def forecast_interval(monthly: DataFrame, by=("AccountCode", "Entity"), level: float = 0.8, horizon_days: int = 90,
                      min_points: int = 3) -> DataFrame:
    """Prediction intervals around :func:`series_forecast` at a two-sided ``level``.

    They hold the noise of one observation and the error of all coefficients, the season's
    included. Half the width is that deviation times Student's quantile (by its expansion
    around the normal one). A future day's interval is never narrower than an earlier one's.
    """
    by = list(by)
    rows = _with_bounds(_forecast_with_fit(monthly, by, horizon_days, min_points), by, level)
    return rows.select(*by, "ds", "Forecast", "Lower", "Upper")


def _with_bounds(rows: DataFrame, by: list[str], level: float) -> DataFrame:
    """Adds ``Lower`` and ``Upper`` around ``Forecast`` to rows that hold their series' fit."""
    z = NormalDist().inv_cdf(0.5 + level / 2)
    free = F.greatest(F.col("free"), F.lit(1.0))
    quantile = z + (z**3 + z) / (4 * free) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * free * free)
    terms = _terms(F.col("ds"), F.col("first_ds"), F.col("last_ds"))
    rows = rows.withColumn("_x", F.array(*terms))
    # The spread by rows times the terms, then that times the terms again.
    each = F.transform(F.sequence(F.lit(0), F.lit(len(terms) - 1)), lambda i: F.col("_x")[i] * F.aggregate(
        F.zip_with(F.slice("spread", i * len(terms) + 1, len(terms)), F.col("_x"), lambda s, x: s * x), F.lit(0.0), lambda a, b: a + b
    ))
    error = F.aggregate(each, F.lit(1.0), lambda a, b: a + b)
    rows = rows.withColumn("half", quantile * F.col("sigma") * F.sqrt(F.greatest(error, F.lit(1.0)))).drop("_x")
    so_far = Window.partitionBy(*by, "IsHistory").orderBy("ds")
    # A trace more each day, above the rounding of both bounds, which could else undo a tie.
    trace = 1e-12 * F.datediff("ds", "last_ds") * F.max(F.abs("Forecast") + F.col("half")).over(so_far)
    half = F.when(F.col("IsHistory"), F.col("half")).otherwise(F.max("half").over(so_far) + trace)
    return rows.withColumns({"Lower": F.col("Forecast") - half, "Upper": F.col("Forecast") + half})


def forecast_backtest(monthly: DataFrame, by=("AccountCode", "Entity"), test_months: int = 6, min_history: int = 12,
                      level: float = 0.8) -> DataFrame:
    """Forecasts each series' last ``test_months`` from the months before and measures the errors.

    The fit reads only months before ``TestFrom``, so no tested amount takes part in it. Per series
    with ``min_history`` earlier months: mean absolute error of the model and of a forecast that
    repeats the last known amount, ``Skill`` (the share of the latter's error that the model saves)
    and ``Coverage``, the share of tested months within the interval of ``level``.
    """
    by = list(by)
    latest = Window.partitionBy(*by).orderBy(F.desc("Period"))
    ranked = monthly.select(*by, "Period", F.col("Amount").cast("double").alias("Amount"), F.row_number().over(latest).alias("_back"))
    ranked = materialize(ranked)
    past, tested = ranked.where(F.col("_back") > test_months), ranked.where(F.col("_back") <= test_months)
    fit = fit_seasonal(past, by, "Period", "Amount", min_history)
    naive = past.where(F.col("_back") == test_months + 1).select(*by, F.col("Amount").alias("_naive"))
    rows = tested.withColumnRenamed("Period", "ds").withColumn("IsHistory", F.lit(False)).join(fit, by).join(naive, by)
    rows = _with_bounds(_with_forecast(rows), by, level)
    found = rows.groupBy(*by).agg(
        F.min("ds").alias("TestFrom"),
        F.avg(F.abs(F.col("Amount") - F.col("Forecast"))).alias("ModelMAE"),
        F.avg(F.abs(F.col("Amount") - F.col("_naive"))).alias("NaiveMAE"),
        F.avg(F.col("Amount").between(F.col("Lower"), F.col("Upper")).cast("double")).alias("Coverage"),
    )
    skill = 1 - F.try_divide("ModelMAE", "NaiveMAE")
    return found.select(*by, "TestFrom", "ModelMAE", "NaiveMAE", skill.alias("Skill"), "Coverage")


def full_year_outlook(monthly: DataFrame, budget: DataFrame, close: dt.date | None, year: int, by=("AccountCode", "Entity"),
                      min_points: int = 3) -> DataFrame:
    """Actual months of ``year`` up to the ``close`` of the books, forecasts after it, and the budget.

    ``monthly`` and ``budget`` have ``by``, ``Period`` and ``Amount``. A series gets a row for each
    month with an amount and each month after ``close``, even if its own history ends earlier; a
    skipped month before ``close`` has none. ``YearToDate`` adds up actuals and forecasts.
    """
    by = list(by)
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 1)
    monthly = materialize(monthly.select(*by, "Period", "Amount"))
    fit = materialize(fit_seasonal(monthly, by, "Period", "Amount", min_points))
    actual = F.col("Amount").alias("Actual")
    rows = monthly.where(F.col("Period").between(F.lit(first), F.lit(last))).join(fit.select(*by), by).select(
        *by, "Period", actual, F.lit(None).cast("double").alias("Forecast")
    )
    ahead = [m for m in (dt.date(year, k, 1) for k in range(1, 13)) if close is not None and m > close]
    if ahead:
        future = _with_forecast(fit.withColumn("ds", F.explode(F.array(*[F.lit(m) for m in ahead]))))
        none = F.lit(None).cast(monthly.schema["Amount"].dataType).alias("Actual")
        rows = rows.unionByName(future.select(*by, F.col("ds").alias("Period"), none, "Forecast"))
    planned = budget.select(*by, "Period", F.col("Amount").alias("Budget"))
    so_far = Window.partitionBy(*by).orderBy("Period")
    total = F.sum(F.coalesce(F.col("Actual").cast("double"), "Forecast")).over(so_far)
    return rows.join(planned, [*by, "Period"], "left").select(*by, "Period", "Actual", "Forecast", "Budget", total.alias("YearToDate"))


def pooled_forecast(df: DataFrame, date: str, y: str, out: str) -> DataFrame:
    """Adds ``out``: the in-sample prediction of one trend + seasonality model fitted on
    all rows pooled. Rows with the same date get the same value; no row is added or lost.

    The model is one row of a few numbers, which become constants of the result's plan.
    """
    fit = fit_seasonal(df, [], date, y, min_points=1).select("coefficients").first()
    if fit is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    terms = _terms(F.col(date), F.lit(None), F.lit(None), ())
    return df.withColumn(out, _value(terms, [F.lit(c) for c in fit.coefficients]))


def forecast_arima(monthly: DataFrame, by=("AccountCode", "Entity"), steps: int = 6) -> DataFrame:
    """ARIMA(1,1,0) with drift per series by least squares: d_t = c + phi x d_(t-1).

    Series with fewer than 3 differences, or no variation in d_(t-1), are left out. Output
    rows per series and Step 1..``steps``: by..., Step, Period, c, phi, Forecast.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy("Period")
    amount = F.col("Amount").cast("decimal(28,4)")  # differences of doubles would seem to vary
    d = monthly.select(*by, "Period", amount.alias("y")).withColumn("d", F.col("y") - F.lag("y").over(w))
    d = d.withColumn("d_prev", F.lag("d").over(w))
    fit = d.groupBy(*by).agg(
        F.count("d").alias("n_diff"),
        F.regr_slope("d", "d_prev").alias("phi"),
        F.regr_intercept("d", "d_prev").alias("c"),
        F.min(F.when(F.col("d").isNotNull(), F.col("d_prev"))).alias("least"),
        F.max(F.when(F.col("d").isNotNull(), F.col("d_prev"))).alias("most"),
        F.max_by("y", "Period").cast("double").alias("y_last"),
        F.max_by("d", "Period").cast("double").alias("d_last"),
        F.max("Period").alias("last_period"),
    ).where((F.col("n_diff") >= 3) & F.col("phi").isNotNull() & (F.col("least") < F.col("most")))
    level, diff = F.col("y_last"), F.col("d_last")
    rows = []
    for step in range(1, steps + 1):
        diff = F.col("c") + F.col("phi") * diff
        level = level + diff
        rows.append(F.struct(F.lit(step).alias("Step"), level.alias("Forecast")))
    out = fit.select(*by, "c", "phi", "last_period", F.explode(F.array(*rows)).alias("s"))
    return out.select(
        *by,
        F.col("s.Step").cast("int").alias("Step"),
        F.add_months("last_period", F.col("s.Step")).alias("Period"),
        "c", "phi",
        F.col("s.Forecast").alias("Forecast"),
    )
