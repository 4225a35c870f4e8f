"""Reads a source table or query from a relational ERP database through Spark's JDBC source.

A spec names the connection and either a table or a query. Large tables are read in
parallel: give a numeric or date ``partition_column`` with its bounds and a number of
partitions, and Spark issues one range query per partition. Filters and column choices of
later steps are pushed into those queries. A spec with ``format`` set to a file format reads a
landed copy of the same table instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class SourceSpec:
    """Where one source table lives."""

    url: str = ""
    table: str | None = None
    query: str | None = None
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int | None = None
    fetch_size: int = 10_000
    format: str = "jdbc"
    path: str | None = None
    options: dict = field(default_factory=dict)


def read_source(spark: SparkSession, spec: SourceSpec, schema: StructType | None = None) -> DataFrame:
    """The table or query result named by ``spec`` as a DataFrame.

    ``query`` cannot be combined with a partition column (Spark reads a query in one
    partition), so partitioned reads name a ``table``, which may be a parenthesised
    subquery with an alias.
    """
    if spec.format != "jdbc":
        reader = spark.read.format(spec.format).options(**spec.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(spec.path)
    if (spec.table is None) == (spec.query is None):
        raise ValueError("give exactly one of table and query")
    if spec.query is not None and spec.partition_column:
        raise ValueError("a partitioned read needs a table, not a query")
    reader = spark.read.format("jdbc").option("url", spec.url).option("fetchsize", spec.fetch_size)
    reader = reader.option("dbtable", spec.table) if spec.table else reader.option("query", spec.query)
    for key, value in (("user", spec.user), ("password", spec.password), ("driver", spec.driver)):
        if value is not None:
            reader = reader.option(key, value)
    if spec.partition_column:
        if spec.lower_bound is None or spec.upper_bound is None or not spec.num_partitions:
            raise ValueError("a partitioned read needs bounds and a number of partitions")
        reader = (
            reader.option("partitionColumn", spec.partition_column)
            .option("lowerBound", spec.lower_bound)
            .option("upperBound", spec.upper_bound)
            .option("numPartitions", spec.num_partitions)
        )
    df = reader.options(**spec.options).load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
