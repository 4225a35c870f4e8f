"""Data-quality rules and profiles, each evaluated as one aggregation pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


@dataclass(frozen=True)
class Rule:
    """A rule over one column: ``kind`` is 'not_null' or 'range' (bounds inclusive)."""

    column: str
    kind: str
    lo: float | None = None
    hi: float | None = None

    def violation(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        if isinstance(df.schema[self.column].dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "range":
            return (c < F.lit(self.lo)) | (c > F.lit(self.hi))
        raise ValueError(f"unknown rule kind {self.kind!r}")


# The purchase-line rules the procurement load must pass before it writes anything.
PROCUREMENT_RULES = (
    Rule("Quantity", "range", 0, 1_000_000),
    Rule("UnitPrice", "not_null"),
)


def validate(df: DataFrame, rules=PROCUREMENT_RULES) -> DataFrame:
    """One row per rule, also when it passes: Column, Rule, Violations, Passed.

    All rules are counted in a single aggregation. A null value is no range violation; a NaN
    counts as null.
    """
    rules = list(rules)
    counts = df.agg(
        *[F.count_if(F.coalesce(r.violation(df), F.lit(False))).alias(f"v{i}") for i, r in enumerate(rules)]
    )
    stack = ", ".join(
        f"'{r.column}', '{r.kind}', v{i}" for i, r in enumerate(rules)
    )
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (Column, Rule, Violations)").select(
        "Column",
        "Rule",
        F.col("Violations").cast("bigint").alias("Violations"),
        (F.col("Violations") == 0).alias("Passed"),
    )


class ValidationError(RuntimeError):
    """Raised when a validation gate finds violations; nothing has been written."""


def require_valid(report: DataFrame) -> None:
    """Fails loudly when any rule of a validation report has violations.

    The report holds one row per rule, so collecting it moves a handful of rows.
    """
    failed = [r for r in report.collect() if not r["Passed"]]
    if failed:
        detail = "; ".join(f"{r['Column']} {r['Rule']}: {r['Violations']} rows" for r in failed)
        raise ValidationError(f"validation failed: {detail}")


def column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls of every column of every table: TableName, ColumnName, Rows, Nulls.

    Each table is scanned once, counting all its columns in one aggregation.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(
            agg.selectExpr(
                f"'{name}' as TableName", "_rows", f"stack({len(cols)}, {stack}) as (ColumnName, Nulls)"
            ).select(
                "TableName",
                "ColumnName",
                F.col("_rows").cast("bigint").alias("Rows"),
                F.col("Nulls").cast("bigint").alias("Nulls"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_checks(checks: dict[str, Column], df: DataFrame, name_col: str = "Check") -> DataFrame:
    """One row per named boolean check: the check name, Violations and Passed."""
    names = list(checks)
    counts = df.agg(
        *[F.count_if(F.coalesce(checks[n], F.lit(False))).alias(f"c{i}") for i, n in enumerate(names)]
    )
    stack = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stack}) as ({name_col}, Violations)").select(
        name_col,
        F.col("Violations").cast("bigint").alias("Violations"),
        (F.col("Violations") == 0).alias("Passed"),
    )
