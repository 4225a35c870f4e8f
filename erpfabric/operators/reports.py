"""Report tables: spreadsheet-style pivots and pre-aggregated subtotals for BI tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_report(df: DataFrame, rows: list[str], column: Column, values: list[str], measure: Column) -> DataFrame:
    """One row per ``rows`` group and one column per listed value of ``column``, each the
    ``measure`` aggregate of that cell (null when the cell has no rows). Values not listed
    count nowhere. Listing the values keeps the output schema fixed and avoids a pass to
    discover them."""
    return df.withColumn("_pivot", column).groupBy(*rows).pivot("_pivot", values).agg(measure)


def kpi_rollup(df: DataFrame, dims: list[str], measures: list[Column], level: str = "Level") -> DataFrame:
    """Subtotals at each level of the ``dims`` hierarchy: level 0 per all dims, level 1
    without the last dim, and so on up to the grand total. ``level`` tells a real null group
    apart from a subtotal."""
    out = df.rollup(*dims).agg(F.grouping_id().alias("_gid"), *measures)
    lvl = None
    for i in range(len(dims) + 1):
        gid = (1 << i) - 1
        cond = F.col("_gid") == gid
        lvl = F.when(cond, F.lit(i)) if lvl is None else lvl.when(cond, F.lit(i))
    return out.withColumn(level, lvl.cast("int")).drop("_gid")
