"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_date(col: Column | str, fmt: str) -> Column:
    """Parse a text date ('yyyyMMdd' or 'yyyy-MM-dd'); placeholders such as '00000000' give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, fmt)


def year_period_date(year: Column | str, period: Column | str) -> Column:
    """First day of month from the ledger's separate YEAR and PERIOD texts; invalid gives null."""
    y = F.col(year) if isinstance(year, str) else year
    p = F.col(period) if isinstance(period, str) else period
    return F.try_make_timestamp(
        y.try_cast("int"), p.try_cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def days_until(date_col: Column | str, as_of: dt.datetime) -> Column:
    """Whole days from ``as_of`` to midnight of a date, rounded down.

    With as_of at noon, the same day gives -1 and the next day 0.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    base = F.datediff(c, F.lit(as_of.date()))
    has_time = as_of.time() != dt.time(0, 0)
    return (base - F.lit(1) if has_time else base).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return safe_ratio(num, den) * F.lit(100.0)
