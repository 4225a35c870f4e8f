"""JD Edwards sales extract: sales lines (F4211) joined to item cost (F4105).

Prices and costs are stored as integers scaled by 10,000; they are descaled exactly in
decimal arithmetic, never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Special-pricing mark of promotional sales lines.
PROMOTION_MARK = "PROMO"


def descale(col: Column | str, precision: int = 24) -> Column:
    """A value stored as an integer times 10,000, as an exact decimal with four places."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast(f"decimal({precision},4)") / F.lit(10000)).cast(f"decimal({precision},4)")


def extract_jde(f4105: DataFrame, f4211: DataFrame, since: str = "20240101") -> DataFrame:
    """Sales lines invoiced since ``since`` with positive quantity, with descaled price,
    cost and line margin.

    Lines repeated as exact copies count once. The invoice date is compared as
    'yyyyMMdd' text so the filter reaches the scan.
    """
    lines = (
        f4211.where((F.col("SDIVD") >= F.lit(since)) & (F.col("SDQSOL") > 0))
        .select("SDDOCO", "SDLNID", "SDDCTO", "SDLITM", "SDUPRC", "SDQSOL", "SDIVD", "SDSPATTN")
        .dropDuplicates()
    )
    costs = f4105.select("IMLITM", "COUNCS")
    joined = lines.join(costs, lines["SDLITM"] == costs["IMLITM"], "inner")
    unit_margin = descale(F.col("SDUPRC") - F.col("COUNCS"), 19)
    return joined.select(
        F.col("SDDOCO").alias("OrderNo"),
        F.col("SDLNID").alias("LineNo"),
        F.col("IMLITM").alias("ItemNumber"),
        F.try_to_date("SDIVD", "yyyyMMdd").alias("InvoiceDate"),
        F.coalesce(F.col("SDSPATTN") == F.lit(PROMOTION_MARK), F.lit(False)).alias("Promotion"),
        descale("SDUPRC").alias("UnitPrice"),
        descale("COUNCS").alias("UnitCost"),
        F.col("SDQSOL").cast("decimal(18,4)").alias("QuantitySold"),
        (unit_margin * F.col("SDQSOL").cast("decimal(18,4)")).cast("decimal(38,8)").alias("Margin"),
    )
