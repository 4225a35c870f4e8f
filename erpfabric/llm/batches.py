"""Adds columns to a DataFrame by a function over Arrow columns, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def quoted(name: str) -> str:
    """``name`` as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``limit`` bytes; a longer row stands alone."""
    if batch.nbytes <= limit or batch.num_rows < 2:
        yield batch
        return
    sizes = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_list(column.type):
            sizes += 8 * pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    yield batch.slice(begin)


def add_columns(df: DataFrame, inputs: list[str], schema: str, start: Callable) -> DataFrame:
    """``df`` with the columns of ``schema`` added, one output row per row.

    ``start()`` runs once per task and returns a function of the ``inputs`` columns (Arrow
    arrays) that returns one list or array per new column. A column of ``df`` that has the
    name of a new one is replaced.

    Lowers the session's limit on rows per Arrow batch to ``BATCH_ROWS`` where it is higher:
    rows that hold whole texts are long, and several batches are in memory at a time.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_KEY)) <= BATCH_ROWS:
        conf.set(_BATCH_KEY, BATCH_ROWS)
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [c for c in df.columns if c.lower() not in taken]
    columns = kept + [c for c in inputs if c not in kept]
    places = [columns.index(c) for c in inputs]
    frame = df.select(*[F.col(quoted(c)) for c in columns])
    out = StructType(frame.schema.fields[: len(kept)] + new.fields)
    fields, count = list(to_arrow_schema(new)), len(kept)

    def run(batches):
        step = start()
        for batch in batches:
            for part in slices(batch):
                made = step(*[part.column(i) for i in places])
                arrays = [
                    x if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                    for x, f in zip(made, fields, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(part.columns[:count] + arrays, names=out.names)
        pa.default_memory_pool().release_unused()  # Python workers stay for other tasks

    return frame.mapInArrow(run, out)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, marked for broadcast only if it has ``rows`` rows or fewer.

    Counts it, so it should be a written table of short rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
