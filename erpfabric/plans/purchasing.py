"""How purchases really went, and what they could have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.plans.supplier import ITEM_KEY, adjusted_price, documents


def purchase_process_paths(lines: DataFrame, history: DataFrame) -> DataFrame:
    """The orders in which the steps of order items happened, with the number of items on each path.

    Steps are the order, each receipt, each invoice and each payment that has a date; on one day
    they count in that order. ``PaidFirst`` marks paths on which money left before any goods came.
    An order item without steps has an empty path. Trailing spaces of item codes don't count.
    """
    item = F.rtrim("Item").alias("Item")
    items = lines.where(F.col("Item").isNotNull()).groupBy("Source", "PurchaseOrder", item).agg(F.min("OrderDate").alias("_ordered"))

    def step(day: str, rank: int, name: str):
        return F.struct(F.col(day).alias("day"), F.lit(rank).alias("rank"), F.lit(name).alias("name"))

    invoiced = F.array(step("PostingDate", 2, "Invoice"), step("PaymentDate", 3, "Payment"))
    done = F.when(F.col("DocType") == "GR", F.array(step("PostingDate", 1, "Receipt"))).when(F.col("DocType") == "IR", invoiced)
    steps = documents(history).groupBy("Source", "PurchaseOrder", item).agg(F.flatten(F.collect_list(done)).alias("_done"))
    joined = items.join(steps, ITEM_KEY, "left")
    every = F.concat(F.array(step("_ordered", 0, "Order")), F.coalesce("_done", F.array().cast(steps.schema["_done"].dataType)))
    dated = joined.select("Source", F.array_sort(F.filter(every, lambda s: s["day"].isNotNull())).alias("_steps"))
    days = F.datediff(F.element_at("_steps.day", -1), F.element_at("_steps.day", 1))
    paid, received = (F.array_position("_steps.name", name) for name in ("Payment", "Receipt"))
    first = (paid > 0) & ((received == 0) | (paid < received))
    path = F.array_join("_steps.name", " > ")
    measured = dated.select("Source", path.alias("Path"), F.when(F.size("_steps") > 0, days).alias("_days"), first.alias("_first"))
    return measured.groupBy("Source", "Path").agg(
        F.count(F.lit(1)).alias("Items"), F.avg("_days").alias("MeanDays"), F.bool_or("_first").alias("PaidFirst")
    )


def purchase_price_savings(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What each item would have cost at its cheapest vendor's mean price.

    Prices are net of discounts and compared within a source and currency, which SAP's order headers
    (``orders``) name and other sources don't. Items with one vendor are left out. Lines that differ
    in nothing but their delivery date are one purchase delivered in parts.
    """
    bought = lines.dropDuplicates([c for c in lines.columns if c != "DeliveryDate"]).withColumn("_price", adjusted_price())
    bought = bought.where("Vendor is not null and Item is not null and Quantity > 0 and _price > 0")
    currencies = orders.groupBy(F.col("EBELN").alias("PurchaseOrder")).agg(F.max("WAERS").alias("Currency"))
    bought = bought.join(currencies.withColumn("Source", F.lit("SAP")), ["Source", "PurchaseOrder"], "left")
    cost = (F.col("Quantity") * F.col("_price").cast("decimal(20,8)")).cast("decimal(38,12)")
    per_vendor = bought.groupBy("Source", "Currency", F.rtrim("Item").alias("Item"), "Vendor").agg(
        F.sum("Quantity").cast("decimal(28,4)").alias("_quantity"), F.sum(cost).cast("decimal(38,12)").alias("_cost")
    )
    price = F.col("_cost") / F.col("_quantity")  # a decimal, so that equal prices tie
    best = F.min(F.struct(price.alias("price"), "Vendor", (F.col("_cost").cast("double") / F.col("_quantity").cast("double")).alias("exact")))
    items = per_vendor.groupBy("Source", "Currency", "Item").agg(
        F.count(F.lit(1)).alias("Vendors"),
        F.sum("_quantity").cast("decimal(28,4)").alias("Quantity"),
        F.sum("_cost").cast("double").alias("Spend"),
        best.alias("_best"),
    )
    saving = F.col("Spend") - F.col("Quantity").cast("double") * F.col("_best.exact")
    return items.where(F.col("Vendors") > 1).select(
        "Source", "Currency", "Item", "Vendors", "Quantity", "Spend", F.col("_best.Vendor").alias("BestVendor"),
        F.col("_best.exact").alias("BestPrice"), saving.alias("Saving"),
    )
