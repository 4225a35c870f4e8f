"""Consolidation-ledger extract: BALANCES joined to the ACCOUNTS dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.functions.columns import year_period_date

DEFAULT_YEARS = ("2024",)
DEFAULT_SCENARIOS = ("ACTUAL",)
# Account code prefixes of revenue and expense accounts (case-sensitive).
DEFAULT_PREFIXES = ("REV", "EXP")


def extract_hyperion(
    balances: DataFrame,
    accounts: DataFrame,
    years=DEFAULT_YEARS,
    scenarios=DEFAULT_SCENARIOS,
    prefixes=DEFAULT_PREFIXES,
) -> DataFrame:
    """Balances of the given years and scenarios for accounts starting with a given prefix.

    One row per kept balances row (repeats stay, a null amount stays). The join carries no
    broadcast hint: Spark broadcasts the chart of accounts when its scan or, with AQE, its
    measured shuffle output is under the broadcast threshold, and sort-merges otherwise.
    """
    prefix_ok = reduce(lambda a, b: a | b, [F.col("ACCOUNT").startswith(p) for p in prefixes])
    kept = balances.where(
        F.col("YEAR").isin(*years) & F.col("SCENARIO").isin(*scenarios) & prefix_ok
    )
    acc = accounts.select("ACCOUNT_ID", "DESCRIPTION", "ACCOUNT_TYPE")
    joined = kept.join(acc, kept["ACCOUNT"] == acc["ACCOUNT_ID"], "inner")
    return joined.select(
        F.col("ACCOUNT").alias("AccountCode"),
        year_period_date("YEAR", "PERIOD").alias("Period"),
        F.col("VALUE").cast("decimal(18,4)").alias("Amount"),
        F.col("ENTITY").alias("Entity"),
        F.col("SCENARIO").alias("Scenario"),
        F.col("DESCRIPTION").alias("AccountDescription"),
        F.col("ACCOUNT_TYPE").alias("AccountType"),
    )
