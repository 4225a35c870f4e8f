"""Source readers: declared schemas, landed copies and JDBC option checks."""

from __future__ import annotations

import pytest

from erpfabric.sources.jdbc import SourceSpec, read_source
from erpfabric.sources.landing import Landing
from erpfabric.sources.schemas import RAW_TABLES


def test_landing_reads_every_table_with_declared_schema(spark, small):
    t = Landing(spark, small)
    for name, schema in RAW_TABLES.items():
        assert getattr(t, name).schema == schema


def test_read_source_reads_a_landed_copy(spark, small):
    spec = SourceSpec(format="parquet", path=f"{small}/ekko.parquet")
    assert read_source(spark, spec, RAW_TABLES["ekko"]).count() > 0


def test_read_source_rejects_partitioned_query(spark):
    with pytest.raises(ValueError):
        read_source(spark, SourceSpec(url="jdbc:none", query="select 1", partition_column="id",
                                      lower_bound="0", upper_bound="9", num_partitions=2))
    with pytest.raises(ValueError):
        read_source(spark, SourceSpec(url="jdbc:none"))
