"""Change logs between two versions of a keyed table, and their idempotent application.

Both are joins on the key: a full outer join finds inserted, deleted and updated keys; an
anti join plus a union applies them. Applying a change log twice gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_type(in_old: Column, in_new: Column, same: Column) -> Column:
    """'insert', 'delete' or 'update'; null for a key that is in neither version or unchanged."""
    return F.when(in_new & ~in_old, F.lit("insert")).when(in_old & ~in_new, F.lit("delete")).when(
        in_old & in_new & ~same, F.lit("update")
    )


def change_feed(old: DataFrame, new: DataFrame, keys: list[str], value: str = "Payload") -> DataFrame:
    """Rows inserted, deleted and updated from ``old`` to ``new``.

    One row per differing key: the key, ChangeType ('insert', 'delete' or 'update') and the
    new ``value`` (null for deletes). Keys whose value is equal in both give no row.
    """
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(value).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_in_new"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_o_{k}") == F.col(k) for k in keys])
    j = n.join(o, cond, "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    change = change_type(F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull(), same)
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_o_{k}")).alias(k) for k in keys],
        change.alias("ChangeType"),
        F.col("_new").alias(value),
    ).where(F.col("ChangeType").isNotNull())


def apply_changes(base: DataFrame, changes: DataFrame, keys: list[str], value: str = "Payload") -> DataFrame:
    """``base`` with a change log applied: changed keys leave, inserts and updates come in
    with their new value, deletes stay out."""
    kept = base.select(*keys, value).join(changes.select(*keys), keys, "left_anti")
    incoming = changes.where(F.col("ChangeType").isin("insert", "update")).select(*keys, value)
    return kept.unionByName(incoming)
