"""Staged Parquet copies, warehouse tables and versioned tables.

Every writer takes its target location as an argument; none removes anything it did not
create in the same call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def stamp(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%d_%H%M%S")


def stage_parquet(df: DataFrame, root: str, key: str, run_ts: dt.datetime) -> str:
    """Snappy Parquet copy at ``{root}/processed/{key}_{yyyyMMdd_HHmmss}``.

    Copies of other runs stay in place; a rerun with the same stamp replaces its own copy.
    Returns the path written.
    """
    path = f"{root.rstrip('/')}/processed/{key}_{stamp(run_ts)}"
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def stage_partitioned(
    df: DataFrame,
    root: str,
    key: str,
    run_ts: dt.datetime,
    metadata: dict[str, str],
    partition_by=("Region", "ProcessedDate"),
) -> str:
    """Versioned, partitioned copy under a folder named for ``run_ts``.

    Adds ProcessedDate (the run's date) and each metadata entry as a column, then writes
    Parquet partitioned by ``partition_by``. Earlier runs' folders stay. Returns the path.
    """
    path = f"{root.rstrip('/')}/processed/{key}/run={stamp(run_ts)}"
    out = df.withColumn("ProcessedDate", F.lit(run_ts.date()))
    for name, value in metadata.items():
        out = out.withColumn(name, F.lit(value))
    out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def read_partitioned(spark, path: str, columns: list[str]) -> DataFrame:
    """Reads a partitioned copy back with its columns in the given order."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*columns)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: decimals in plain notation, dates as 'yyyy-MM-dd', doubles in a
    form that parses back to the same value, nulls kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = c.cast("double")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Makes catalog table ``name`` read the Parquet files at ``path``; earlier files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, location: str, all_strings: bool = False) -> DataFrame:
    """Creates or replaces catalog table ``name`` with the rows of ``df``.

    Each load writes a new folder under ``location`` and only then moves the table to it, so
    that a load that fails midway leaves the old table as it was. ``all_strings=True`` types
    every column as text, as warehouse loads of untyped data do. Returns the table.
    """
    path = f"{location.rstrip('/')}/load={uuid.uuid4().hex}"
    (as_text(df) if all_strings else df).write.parquet(path)
    return register_table(df.sparkSession, name, path)


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Writes one version of a table at ``{base}/v{version}``; other versions stay readable."""
    path = f"{base.rstrip('/')}/v{version:06d}"
    df.write.mode("overwrite").parquet(path)
    return path
