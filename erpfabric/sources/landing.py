"""Reads landed raw tables from a folder with their declared schemas.

A landing folder holds one Parquet dataset per raw table, named ``<table>.parquet``. The
same reader works for any Hadoop path (HDFS, S3, ABFS) since it only hands Spark a path.
Scans are lazy, so filters and column choices of later steps reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpfabric.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


class Landing:
    """Lazy accessor for the raw tables of one landing folder: ``Landing(spark, root).ekko``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
