"""Procurement KPIs: lead times, receipts, invoices, fulfilment, vendor risk and spend.

``lines`` are canonical purchase lines (see :mod:`erpfabric.plans.procurement`),
``history`` the receipt and invoice documents (po_history) and ``vendors`` the vendor
masters. Documents repeated under one DocId count once. Receipts and invoices are reduced
to one row per (Source, PurchaseOrder, Item) before they meet purchase lines, so a join
never multiplies rows; every aggregate is a grouped aggregation that Spark combines
map-side, so a hot vendor or item does not land in one task unreduced.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpfabric.functions.columns import days_until, pct, safe_ratio
from erpfabric.operators.reports import kpi_rollup, pivot_report
from erpfabric.session import materialize

ITEM_KEY = ["Source", "PurchaseOrder", "Item"]
ORDER_KEY = ["Source", "PurchaseOrder"]

# Quarters of the spend pivot: (column, first day, first day of the next quarter).
SPEND_QUARTERS = (
    ("Spend2024Q1", "2024-01-01", "2024-04-01"),
    ("Spend2024Q2", "2024-04-01", "2024-07-01"),
    ("Spend2024Q3", "2024-07-01", "2024-10-01"),
    ("Spend2024Q4", "2024-10-01", "2025-01-01"),
    ("Spend2025Q1", "2025-01-01", "2025-04-01"),
    ("Spend2025Q2", "2025-04-01", "2025-07-01"),
)

# Weights of late deliveries, lead-time variance and rejects in the supplier risk score.
RISK_WEIGHTS = (0.4, 0.3, 0.3)

# Payment terms text meaning payment on order.
CASH_TERMS = "A VISTA"


def documents(history: DataFrame) -> DataFrame:
    """po_history with repeated copies of a document counted once."""
    return history.dropDuplicates(["DocId"])


def receipts(history: DataFrame) -> DataFrame:
    return documents(history).where(F.col("DocType") == "GR")


def spend(lines: DataFrame) -> DataFrame:
    """Distinct purchase lines with Spend = Quantity x UnitPrice (null if either is null)."""
    return lines.dropDuplicates().withColumn(
        "Spend", (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,8)")
    )


def supplier_lead_time(lines: DataFrame) -> DataFrame:
    """Days from order date to scheduled delivery per source and vendor."""
    df = lines.dropDuplicates().where(F.col("OrderDate").isNotNull() & F.col("DeliveryDate").isNotNull())
    lt = F.datediff("DeliveryDate", "OrderDate")
    return df.groupBy("Source", "Vendor").agg(
        F.count(F.lit(1)).cast("bigint").alias("Lines"),
        F.avg(lt.cast("double")).alias("AvgLeadTimeDays"),
        F.min(lt).cast("bigint").alias("MinLeadTimeDays"),
        F.max(lt).cast("bigint").alias("MaxLeadTimeDays"),
    )


def first_receipts(history: DataFrame) -> DataFrame:
    """Earliest dated goods receipt per (Source, PurchaseOrder, Item)."""
    return (
        receipts(history)
        .where(F.col("PostingDate").isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(F.min("PostingDate").alias("FirstReceiptDate"))
    )


def po_to_gr_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Days from the earliest order date of an order item to its first goods receipt."""
    items = lines.where(F.col("Item").isNotNull()).groupBy(*ITEM_KEY).agg(F.min("OrderDate").alias("OrderDate"))
    df = items.join(first_receipts(history), ITEM_KEY, "left")
    return df.select(
        *ITEM_KEY, "OrderDate", "FirstReceiptDate",
        F.datediff("FirstReceiptDate", "OrderDate").cast("bigint").alias("POtoGRTime"),
    )


def ap_cycle_time(history: DataFrame) -> DataFrame:
    """Days from invoice to payment for every invoice receipt; null while unpaid."""
    inv = documents(history).where(F.col("DocType") == "IR")
    return inv.select(
        "DocId", "Source", "PurchaseOrder", "Item",
        F.col("PostingDate").alias("InvoiceDate"),
        "PaymentDate",
        F.datediff("PaymentDate", "PostingDate").cast("bigint").alias("APCycleTime"),
    )


def fill_rate(lines: DataFrame) -> DataFrame:
    """Delivered / ordered quantity x 100 per source and vendor, a ratio of sums."""
    df = lines.groupBy("Source", "Vendor").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("decimal(28,4)").alias("Ordered"),
        F.coalesce(F.sum("DeliveredQty"), F.lit(0)).cast("decimal(28,4)").alias("Delivered"),
    )
    return df.withColumn("FillRate", pct(F.col("Delivered"), F.col("Ordered")))


def delivery_fulfillment(lines: DataFrame, history: DataFrame, source: str = "Teamsystem") -> DataFrame:
    """Received (goods receipts) / ordered quantity x 100 per order item of one source."""
    ordered = lines.groupBy("PurchaseOrder", "Item").agg(F.sum("Quantity").cast("decimal(28,4)").alias("OrderedQty"))
    got = (
        receipts(history)
        .where(F.col("Source") == F.lit(source))
        .groupBy("PurchaseOrder", "Item")
        .agg(F.sum("Qty").alias("_rq"))
    )
    df = ordered.join(got, ["PurchaseOrder", "Item"], "left")
    rq = F.coalesce(F.col("_rq"), F.lit(0)).cast("decimal(28,4)")
    return df.select(
        "PurchaseOrder", "Item", "OrderedQty", rq.alias("ReceivedQty"),
        pct(rq, F.col("OrderedQty")).alias("DeliveryFulfillmentPct"),
    )


def due_dates(lines: DataFrame) -> DataFrame:
    """Latest DeliveryDate per (Source, PurchaseOrder, Item), for items that have one."""
    return (
        lines.where(F.col("Item").isNotNull() & F.col("DeliveryDate").isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(F.max("DeliveryDate").alias("DueDate"))
    )


def on_time_delivery_rate(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Share of orders whose every item's last receipt is strictly before its due date."""
    last = (
        receipts(history)
        .where(F.col("PostingDate").isNotNull())
        .groupBy(*ITEM_KEY)
        .agg(F.max("PostingDate").alias("LastReceipt"))
    )
    items = due_dates(lines).join(last, ITEM_KEY, "left")
    on_time = F.coalesce(F.col("LastReceipt") < F.col("DueDate"), F.lit(False))
    orders = items.groupBy(*ORDER_KEY).agg(F.bool_and(on_time).alias("_ok"))
    out = orders.groupBy("Source").agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.count_if(F.col("_ok")).cast("bigint").alias("OnTimeOrders"),
    )
    return out.withColumn("OnTimeDeliveryRate", safe_ratio(F.col("OnTimeOrders"), F.col("Orders")))


def enrich_vendor(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor name, category, rating, blocked flag and terms on every purchase line."""
    v = vendors.dropDuplicates().select(
        F.col("Source").alias("_vs"), F.col("VendorId"), "VendorName",
        F.col("Category").alias("VendorCategory"), "Rating", "Blocked",
        F.col("PaymentTerms").alias("VendorTerms"),
    )
    df = lines.join(v, (lines["Source"] == v["_vs"]) & (lines["Vendor"] == v["VendorId"]), "left")
    return df.select(
        "Source", "PurchaseOrder", "LineNo", "Item", "Vendor", "VendorName", "VendorCategory",
        "Rating", "Blocked", "VendorTerms",
    )


def gr_ir_reconciliation(history: DataFrame) -> DataFrame:
    """Received against invoiced amounts per order item, with the accrual and its status."""
    docs = documents(history)

    def amount(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("DocType") == kind, F.col("Amount"))), F.lit(0)).cast("decimal(28,4)")

    df = docs.groupBy(*ITEM_KEY).agg(amount("GR").alias("ReceivedAmount"), amount("IR").alias("InvoicedAmount"))
    acc = (F.col("ReceivedAmount") - F.col("InvoicedAmount")).cast("decimal(28,4)")
    status = (
        F.when(acc == 0, F.lit("matched"))
        .when(acc > 0, F.lit("received_not_invoiced"))
        .otherwise(F.lit("invoiced_not_received"))
    )
    return df.withColumn("Accrual", acc).withColumn("Status", status)


def positive_quantity_lines(lines: DataFrame) -> DataFrame:
    """The lines whose Quantity is above zero, unchanged, repeats kept."""
    return lines.where(F.col("Quantity") > 0)


def price_outlier_flags(lines: DataFrame, k: float = 3.0, two_sided: bool = False) -> DataFrame:
    """Flags lines priced above their item's mean + k x sample stddev; never drops a line.

    ``two_sided=True`` also flags prices below mean - k x stddev. Item statistics are
    aggregated first and joined back null-safely (a null Item is its
    own group), so a hot item is reduced map-side instead of held in one window task.
    """
    stats = lines.groupBy(F.col("Item").alias("_item")).agg(
        safe_ratio(F.sum("UnitPrice"), F.count("UnitPrice")).alias("ItemMeanPrice"),
        F.stddev_samp(F.col("UnitPrice").cast("double")).alias("ItemStdPrice"),
    )
    df = lines.join(stats, lines["Item"].eqNullSafe(stats["_item"]), "left")
    price = F.col("UnitPrice").cast("double")
    high = price > F.col("ItemMeanPrice") + F.lit(k) * F.col("ItemStdPrice")
    if two_sided:
        high = high | (price < F.col("ItemMeanPrice") - F.lit(k) * F.col("ItemStdPrice"))
    flag = F.coalesce(high, F.lit(False))
    return df.select(
        "Source", "PurchaseOrder", "LineNo", "Item", "UnitPrice", "ItemMeanPrice", "ItemStdPrice",
        flag.alias("PriceOutlier"),
    )


def adjusted_price() -> Column:
    """Net unit price: amount off for TOTVS, percent off for Datasul, list price elsewhere."""
    price = F.col("UnitPrice")
    percent = price * (F.lit(100) - F.coalesce(F.col("DiscountPct"), F.lit(0))) / F.lit(100)
    adjusted = (
        F.when(F.col("Source") == "TOTVS", price - F.coalesce(F.col("Discount"), F.lit(0)))
        .when(F.col("Source") == "Datasul", percent)
        .otherwise(price)
    )
    return adjusted.cast("decimal(38,8)")


def discount_adjusted_price(lines: DataFrame) -> DataFrame:
    """The net unit price of every purchase line, beside its list price."""
    return lines.select("Source", "PurchaseOrder", "LineNo", "Item", "UnitPrice", adjusted_price().alias("AdjustedPrice"))


def term_days(terms: Column) -> Column:
    """Days to pay from a payment-terms text: 0 for cash terms, else the mean of the whole
    numbers it holds ('30/60/90' is 60), null when it holds none."""
    t = F.upper(F.trim(terms))
    nums = F.regexp_extract_all(terms, F.lit(r"(\d+)"), 1)
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    mean = F.when(F.size(nums) > 0, total / F.size(nums))
    return F.when(t == F.lit(CASH_TERMS), F.lit(0.0)).otherwise(mean)


def payable_days(totvs: DataFrame) -> DataFrame:
    """Mean days to pay per vendor over its distinct (order, terms) pairs."""
    pairs = totvs.select("Vendor", "PurchaseOrder", "PaymentTerms").dropDuplicates()
    return pairs.groupBy("Vendor").agg(
        F.countDistinct("PurchaseOrder").cast("bigint").alias("Orders"),
        F.avg(term_days(F.col("PaymentTerms"))).alias("PayableDays"),
    )


def vat_amount(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """VAT = unit price x quantity x the item's VAT rate from the item-cost master."""
    rates = costs.select(F.col("IMLITM"), F.col("TXR"))
    df = lines.join(rates, lines["Item"] == rates["IMLITM"], "left")
    base = (F.col("UnitPrice") * F.col("Quantity")).cast("decimal(27,8)")
    return df.select(
        "PurchaseOrder", "LineNo", "Item", "Quantity", "UnitPrice",
        F.col("TXR").alias("VATRate"),
        (base * F.col("TXR")).cast("decimal(38,12)").alias("VATAmount"),
    )


def lead_time_deviation(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Population stddev of DaysToDelivery over mart rows that have one, per group of the
    mart's columns ``by`` or over all rows."""
    return mart.groupBy(*by).agg(
        F.count("DaysToDelivery").cast("bigint").alias("Rows"),
        F.stddev_pop(F.col("DaysToDelivery").cast("double")).alias("LeadTimeDeviation"),
    )


def deliveries(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct dated goods receipts of items that have a due date, with a Late flag."""
    got = receipts(history).where(F.col("PostingDate").isNotNull())
    df = got.join(due_dates(lines), ITEM_KEY, "inner")
    return df.withColumn("Late", F.col("PostingDate") > F.col("DueDate"))


def service_level(lines: DataFrame, history: DataFrame, by: Sequence[str] = ("Source",)) -> DataFrame:
    """1 - late deliveries / deliveries; a receipt on the due date is on time.

    ``by`` names columns of ``deliveries``, such as Source, Item or DueDate; without any, all
    deliveries make one row.
    """
    out = deliveries(lines, history).groupBy(*by).agg(
        F.count("DocId").cast("bigint").alias("Deliveries"),
        F.count_if("Late").cast("bigint").alias("LateDeliveries"),
    )
    return out.withColumn("ServiceLevel", F.lit(1.0) - safe_ratio(F.col("LateDeliveries"), F.col("Deliveries")))


def procurement_kpi_cube(lines: DataFrame, history: DataFrame, vendors: DataFrame, as_of) -> DataFrame:
    """Service level and lead-time deviation by source, vendor category and due month, for
    every combination of these three.

    ``GroupedBy`` names the columns a row is grouped by, which tells a group of nulls apart
    from a subtotal. An item bought from several vendors takes the smallest of their
    categories. ``lines`` are read twice, so they should be a written table.
    """
    categories = vendors.groupBy("Source", F.col("VendorId").alias("Vendor")).agg(F.min("Category").alias("_category"))
    items = (
        lines.where(F.col("Item").isNotNull())
        .groupBy(*ITEM_KEY, "Vendor")
        .agg(F.max("DeliveryDate").alias("DeliveryDate"))
        .join(categories, ["Source", "Vendor"], "left")
        .groupBy(*ITEM_KEY)
        .agg(F.max("DeliveryDate").alias("DeliveryDate"), F.min("_category").alias("VendorCategory"))
    )
    delivered = deliveries(lines, history).groupBy(*ITEM_KEY).agg(
        F.count("DocId").alias("_deliveries"), F.count_if("Late").alias("_late")
    )
    dims = ["Source", "VendorCategory", "DueMonth"]
    measured = items.join(delivered, ITEM_KEY, "left").select(
        "Source", "VendorCategory", F.trunc("DeliveryDate", "month").alias("DueMonth"), "_deliveries", "_late",
        days_until("DeliveryDate", as_of).cast("double").alias("_days"),
    )
    cube = measured.cube(*dims).agg(
        F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims]).alias("GroupedBy"),
        F.count(F.lit(1)).alias("Items"),
        F.coalesce(F.sum("_deliveries"), F.lit(0)).alias("Deliveries"),
        F.coalesce(F.sum("_late"), F.lit(0)).alias("LateDeliveries"),
        F.stddev_pop("_days").alias("LeadTimeDeviation"),
    )
    level = F.lit(1.0) - safe_ratio(F.col("LateDeliveries"), F.col("Deliveries"))
    return cube.select(
        "GroupedBy", *dims, "Items", "Deliveries", "LateDeliveries", level.alias("ServiceLevel"), "LeadTimeDeviation"
    )


def order_vendors(lines: DataFrame) -> DataFrame:
    """The vendor of each (Source, PurchaseOrder): its non-null Vendor on the lines."""
    return lines.where(F.col("Vendor").isNotNull()).groupBy(*ORDER_KEY).agg(F.max("Vendor").alias("Vendor"))


def supplier_risk_score(lines: DataFrame, history: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """Weighted risk from late-delivery rate, min-max scaled lead-time variance and reject
    rate per source and vendor; a missing part counts 0."""
    w_late, w_var, w_rej = weights
    vend = order_vendors(lines)
    due = due_dates(lines)
    order_dates = lines.where(F.col("Item").isNotNull()).groupBy(*ITEM_KEY).agg(F.min("OrderDate").alias("OrderDate"))
    gr = receipts(history).join(vend, ORDER_KEY, "inner")
    gr = gr.join(due, ITEM_KEY, "left").join(order_dates, ITEM_KEY, "left")
    dated = F.col("PostingDate").isNotNull()
    is_delivery = dated & F.col("DueDate").isNotNull()
    lead = F.when(dated, F.datediff("PostingDate", "OrderDate").cast("double"))
    per = gr.groupBy("Source", "Vendor").agg(
        F.count_if(is_delivery).alias("_del"),
        F.count_if(is_delivery & (F.col("PostingDate") > F.col("DueDate"))).alias("_late"),
        F.var_pop(lead).alias("LeadVariance"),
        F.sum("RejectedQty").alias("_rej"),
        F.sum("Qty").alias("_qty"),
    )
    per = per.withColumns(
        {
            "LateRate": safe_ratio(F.col("_late"), F.col("_del")),
            "RejectRate": safe_ratio(F.col("_rej"), F.col("_qty")),
            "_one": F.lit(1),
        }
    )
    # One row of extremes over all vendors. The constant key is folded away, so Spark runs a
    # nested-loop join with that single row.
    extremes = per.groupBy("_one").agg(F.min("LeadVariance").alias("_lo"), F.max("LeadVariance").alias("_hi"))
    per = per.join(F.broadcast(extremes), "_one", "left")
    scaled = F.when(
        F.col("LeadVariance").isNotNull(),
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
            (F.col("LeadVariance") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        ),
    )
    per = per.withColumn("ScaledVariance", scaled)
    score = (
        F.lit(w_late) * F.coalesce(F.col("LateRate"), F.lit(0.0))
        + F.lit(w_var) * F.coalesce(F.col("ScaledVariance"), F.lit(0.0))
        + F.lit(w_rej) * F.coalesce(F.col("RejectRate"), F.lit(0.0))
    )
    return per.select(
        "Source", "Vendor", "LateRate", "LeadVariance", "ScaledVariance", "RejectRate", score.alias("RiskScore")
    )


def supplier_scorecard(lines: DataFrame, history: DataFrame, vendors: DataFrame) -> DataFrame:
    """One row per vendor-master entry: orders, spend, mean order-to-receipt days and
    reject rate over its orders, and its blocked flag."""
    sp = spend(lines).where(F.col("Vendor").isNotNull())
    by_vendor = sp.groupBy("Source", "Vendor").agg(
        F.countDistinct("PurchaseOrder").alias("_orders"), F.sum("Spend").alias("_spend")
    )
    vendor_orders = sp.select("Source", "Vendor", "PurchaseOrder").distinct()
    gr_time = po_to_gr_time(lines, history).where(F.col("POtoGRTime").isNotNull())
    t = vendor_orders.join(gr_time, ORDER_KEY, "inner").groupBy("Source", "Vendor").agg(
        F.avg(F.col("POtoGRTime").cast("double")).alias("AvgPOtoGRTime")
    )
    gr_orders = receipts(history).groupBy(*ORDER_KEY).agg(F.sum("RejectedQty").alias("_rej"), F.sum("Qty").alias("_qty"))
    rej = vendor_orders.join(gr_orders, ORDER_KEY, "inner").groupBy("Source", "Vendor").agg(
        safe_ratio(F.sum("_rej"), F.sum("_qty")).alias("RejectRate")
    )
    v = vendors.dropDuplicates().select("Source", "VendorId", "VendorName", "Blocked")
    df = (
        v.join(by_vendor.withColumnRenamed("Vendor", "VendorId"), ["Source", "VendorId"], "left")
        .join(t.withColumnRenamed("Vendor", "VendorId"), ["Source", "VendorId"], "left")
        .join(rej.withColumnRenamed("Vendor", "VendorId"), ["Source", "VendorId"], "left")
    )
    return df.select(
        "Source", "VendorId", "VendorName", "Blocked",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("Orders"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(38,8)").alias("Spend"),
        "AvgPOtoGRTime", "RejectRate",
    )


@F.pandas_udf(StringType())
def supplier_key(names: pd.Series) -> pd.Series:
    """Letters and decimal digits of a text in lower case, accents removed."""
    return names.map(
        lambda s: None if s is None else "".join(
            c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] == "L" or c.isdecimal()
        ).lower()
    )


def group_supplier_spend(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Spend per supplier over all purchasing systems, whose vendors are matched by search key.

    ``UnblockedSpend`` against ``BlockedVendors`` shows suppliers blocked in one system and
    used in another. Lines without an entry in the vendor master form one row with a null key.
    """
    orders = (
        spend(lines)
        .groupBy("Source", F.col("Vendor").alias("VendorId"), "PurchaseOrder")
        .agg(F.sum("Spend").cast("decimal(38,8)").alias("_spend"))
    )
    master = vendors.dropDuplicates(["Source", "VendorId"]).select(
        "Source", "VendorId", "VendorName", "Blocked", supplier_key("SortKey").alias("SupplierKey")
    )
    named = master.groupBy("SupplierKey").agg(
        F.min("VendorName").alias("SupplierName"),
        F.count(F.lit(1)).alias("Vendors"),
        F.countDistinct("Source").alias("Sources"),
        F.count_if("Blocked").alias("BlockedVendors"),
    )
    matched = orders.join(master.select("Source", "VendorId", "Blocked", "SupplierKey"), ["Source", "VendorId"], "left")
    free = F.when(~F.coalesce("Blocked", F.lit(False)), F.col("_spend"))
    spent = matched.groupBy(F.col("SupplierKey").alias("_key")).agg(
        F.countDistinct("Source", "PurchaseOrder").alias("Orders"),
        F.sum("_spend").alias("Spend"),
        F.sum(free).alias("UnblockedSpend"),
    )
    df = named.join(spent, F.col("SupplierKey") == F.col("_key"), "full_outer")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("Vendors", "Sources", "BlockedVendors", "Orders")]
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(38,8)").alias(c) for c in ("Spend", "UnblockedSpend")]
    return df.select("SupplierKey", "SupplierName", *counts, *sums)


def spend_pivot_report(lines: DataFrame, quarters=SPEND_QUARTERS) -> DataFrame:
    """Spend per source (rows) and order quarter (columns), with a Total of the quarters."""
    label = None
    for name, start, end in quarters:
        cond = (F.col("OrderDate") >= F.lit(start).cast("date")) & (F.col("OrderDate") < F.lit(end).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    names = [q[0] for q in quarters]
    piv = pivot_report(spend(lines), ["Source"], label, names, F.sum("Spend").cast("decimal(38,8)"))
    # Sums of 38 digits would leave no room for all decimals of their total.
    cells = [F.coalesce(F.col(n).cast("decimal(32,8)"), F.lit(0).cast("decimal(32,8)")) for n in names]
    total = reduce(lambda a, b: a + b, cells).cast("decimal(38,8)")
    return piv.select("Source", *[F.col(n).cast("decimal(38,8)").alias(n) for n in names], total.alias("Total"))


def spend_kpi_rollup(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and spend per (Source, OrderMonth), per Source and overall.

    Level 0, 1 and 2 mark the three grouping levels, so a null OrderMonth group at level 0
    stays apart from the level-1 subtotal.
    """
    sp = spend(lines).withColumn("OrderMonth", F.trunc("OrderDate", "month"))
    out = kpi_rollup(
        sp,
        ["Source", "OrderMonth"],
        [
            F.count(F.lit(1)).cast("bigint").alias("Lines"),
            F.countDistinct("Source", "PurchaseOrder").cast("bigint").alias("Orders"),
            F.coalesce(F.sum("Spend"), F.lit(0)).cast("decimal(38,8)").alias("Spend"),
        ],
    )
    return out.select("Source", "OrderMonth", "Level", "Lines", "Orders", "Spend")


def allocate_labor_cost(lines: DataFrame, payroll_usd: DataFrame) -> DataFrame:
    """Spreads each month's procurement payroll (USD) over items by their share of the
    month's positive item spend. ``payroll_usd`` has one row per Month: PayrollUSD."""
    sp = spend(lines).where(F.col("Item").isNotNull()).withColumn("Month", F.trunc("OrderDate", "month"))
    items = sp.groupBy("Month", "Item").agg(F.sum("Spend").cast("decimal(38,8)").alias("ItemSpend"))
    items = materialize(items.where(F.col("ItemSpend") > 0))  # for the months' totals and their shares
    months = items.groupBy("Month").agg(F.sum("ItemSpend").cast("decimal(38,8)").alias("MonthSpend"))
    df = items.join(months, items["Month"].eqNullSafe(months["Month"]), "inner").drop(months["Month"])
    df = df.join(payroll_usd, "Month", "left").withColumn(
        "PayrollUSD", F.coalesce(F.col("PayrollUSD"), F.lit(0.0))
    )
    return df.select(
        "Month", "Item", "ItemSpend", "MonthSpend", "PayrollUSD",
        (F.col("PayrollUSD") * safe_ratio(F.col("ItemSpend"), F.col("MonthSpend"))).alias("AllocatedLaborCost"),
    )



def supplier_features(lines: DataFrame, history: DataFrame, vendors: DataFrame) -> DataFrame:
    """Model-ready supplier features per (Source, Vendor, Month), from earlier months only.

    For every month in which a vendor has purchase lines (by order date): Lines that month,
    and from all earlier calendar months only, so a feature never sees the month it
    describes: PriorDeliveries and PriorLateRate (goods receipts posted after the item's due
    date), PriorMeanDelayDays (posting minus due date), PriorMeanPaymentDays (invoice to
    payment, by payment month), PriorDiscountShare (share of lines with a discount) and the
    vendor's master Category. Each input is first reduced to one row per vendor and month,
    so the per-vendor windows hold months, never raw rows.
    """
    sp = lines.dropDuplicates().where(F.col("Vendor").isNotNull())
    vend = order_vendors(lines)
    line_m = sp.groupBy("Source", "Vendor", F.trunc("OrderDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if((F.coalesce(F.col("Discount"), F.lit(0)) > 0) | (F.coalesce(F.col("DiscountPct"), F.lit(0)) > 0)).alias("_disc"),
    ).where(F.col("Month").isNotNull())
    dl = deliveries(lines, history).join(vend, ORDER_KEY, "inner")
    del_m = dl.groupBy("Source", "Vendor", F.trunc("PostingDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("_del"),
        F.count_if(F.col("Late")).alias("_late"),
        F.sum(F.datediff("PostingDate", "DueDate")).alias("_delay"),
    )
    paid = ap_cycle_time(history).where(F.col("APCycleTime").isNotNull()).join(vend, ORDER_KEY, "inner")
    pay_m = paid.groupBy("Source", "Vendor", F.trunc("PaymentDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("_paid"), F.sum("APCycleTime").alias("_paydays")
    )
    keys = ["Source", "Vendor", "Month"]
    allm = line_m.join(del_m, keys, "full_outer").join(pay_m, keys, "full_outer")
    month_index = F.year("Month") * 12 + F.month("Month")
    w = Window.partitionBy("Source", "Vendor").orderBy(month_index).rangeBetween(Window.unboundedPreceding, -1)

    def prior(c: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w), F.lit(0))

    feats = allm.select(
        *keys, "Lines",
        prior("_del").alias("PriorDeliveries"), prior("_late").alias("_pl"), prior("_delay").alias("_pd"),
        prior("_paid").alias("_pp"), prior("_paydays").alias("_ppd"),
        prior("Lines").alias("_plines"), prior("_disc").alias("_pdisc"),
    ).where(F.col("Lines").isNotNull())
    cat = vendors.dropDuplicates().select(F.col("Source"), F.col("VendorId").alias("Vendor"), F.col("Category"))
    feats = feats.join(cat, ["Source", "Vendor"], "left")
    return feats.select(
        *keys,
        F.col("Lines").cast("bigint").alias("Lines"),
        F.col("PriorDeliveries").cast("bigint").alias("PriorDeliveries"),
        safe_ratio(F.col("_pl"), F.col("PriorDeliveries")).alias("PriorLateRate"),
        safe_ratio(F.col("_pd"), F.col("PriorDeliveries")).alias("PriorMeanDelayDays"),
        safe_ratio(F.col("_ppd"), F.col("_pp")).alias("PriorMeanPaymentDays"),
        safe_ratio(F.col("_pdisc"), F.col("_plines")).alias("PriorDiscountShare"),
        F.col("Category").alias("VendorCategory"),
    )
