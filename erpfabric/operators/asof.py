"""As-of lookup of a time-versioned value (an exchange rate in force at a date).

Spark has no as-of join. The versions of a key become intervals, each from its own start to
the next one's, and every row is joined to the interval that holds its date. The rows are
read once and keep their partitioning where Spark broadcasts the versions. A row is held
against all versions of its key, so this suits tables with few versions per key, like rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_in_force(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date: str,
    version_key: str,
    valid_from: str,
    value: str,
    out: str,
) -> DataFrame:
    """Adds ``out``: the ``value`` of the version of ``df[key]`` with the latest
    ``valid_from`` on or before ``df[date]``; null when there is none.

    Versions without a value or a start don't count. Of several with one start, one counts.
    """
    starts = versions.select(
        F.col(version_key).alias("_k"),
        F.col(valid_from).cast(df.schema[date].dataType).alias("_from"),
        F.col(value).alias(out),
    ).dropna()
    following = F.lead("_from").over(Window.partitionBy("_k").orderBy("_from"))
    intervals = starts.withColumn("_to", following)
    holds = (F.col(date) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(date) < F.col("_to")))
    return df.join(intervals, (F.col(key) == F.col("_k")) & holds, "left").drop("_k", "_from", "_to")
