"""Product margin: the per-item margin mart and the item metrics built on it.

``sales`` is the JD Edwards extract (one row per sales line), ``items`` the margin mart
(one row per item) and ``costs`` the item-cost master (one row per item).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.functions.columns import pct, safe_ratio
from erpfabric.operators.ordered import global_running_sum
from erpfabric.plans.supplier import receipts
from erpfabric.session import materialize
from erpfabric.sources.jde import descale

# Right-closed margin bands of the mart: at most 0 is a loss, at most 1000 is low.
PROFITABILITY_BANDS = ((0, "Loss"), (1000, "Low"))
PROFITABILITY_TOP = "High"

# The documented variant of the bands: at most 0, 5000 and 20000, labelled in order.
DOCUMENTED_BANDS = ((0, "Loss"), (5000, "Low"), (20000, "Medium"))

# Cumulative-share limits of the A and B classes.
ABC_LIMITS = (("A", "0.8"), ("B", "0.95"))

# Safety stock as a multiple of mean demand.
SAFETY_FACTOR = "1.5"


def profitability(margin: Column, bands=PROFITABILITY_BANDS, top: str = PROFITABILITY_TOP) -> Column:
    """Right-closed bands: the first band whose upper bound the margin does not exceed."""
    out = None
    for upper, label in bands:
        cond = margin <= F.lit(upper)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(margin.isNotNull(), F.lit(top))


def product_margin_mart(sales: DataFrame) -> DataFrame:
    """Per ItemNumber: summed Margin and QuantitySold, plain means of line UnitPrice and
    UnitCost, MarginPct = Margin / (mean price x quantity) x 100 and Profitability."""
    agg = sales.where(F.col("ItemNumber").isNotNull()).groupBy("ItemNumber").agg(
        F.sum("Margin").cast("decimal(38,8)").alias("Margin"),
        safe_ratio(F.sum("UnitPrice"), F.count("UnitPrice")).alias("UnitPrice"),
        safe_ratio(F.sum("UnitCost"), F.count("UnitCost")).alias("UnitCost"),
        F.coalesce(F.sum("QuantitySold"), F.lit(0)).cast("decimal(28,4)").alias("QuantitySold"),
    )
    return agg.withColumns(
        {
            "MarginPct": pct(F.col("Margin"), F.col("UnitPrice") * F.col("QuantitySold").cast("double")),
            "Profitability": profitability(F.col("Margin")),
        }
    )


def cost_to_price_ratio(items: DataFrame) -> DataFrame:
    return items.select(
        "ItemNumber", "UnitCost", "UnitPrice",
        safe_ratio(F.col("UnitCost"), F.col("UnitPrice")).alias("CostToPriceRatio"),
    )


def inventory_turnover(items: DataFrame, stock: DataFrame, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """QuantitySold over the mean month-end stock on hand since ``since``."""
    avg_stock = (
        stock.where(F.col("Period") >= F.lit(since))
        .groupBy("Item")
        .agg(safe_ratio(F.sum("OnHand"), F.count("OnHand")).alias("AvgOnHand"))
    )
    df = items.join(avg_stock, items["ItemNumber"] == avg_stock["Item"], "left")
    return df.select(
        "ItemNumber", "QuantitySold", "AvgOnHand",
        safe_ratio(F.col("QuantitySold"), F.col("AvgOnHand")).alias("InventoryTurnover"),
    )


def abc_classification(items: DataFrame, measure: str = "Margin", limits=ABC_LIMITS) -> DataFrame:
    """ABC classes by a measure: sorted descending (ties by ItemNumber), an item is A while
    the positive measure of the items before it is under 80% of the positive total, B under
    95%, else C. Items with a measure of 0, below 0 or null are C and add nothing."""
    positive = F.when(F.col(measure) > 0, F.col(measure)).otherwise(F.lit(0)).cast("decimal(38,8)")
    base = items.select("ItemNumber", measure).withColumn("_pos", positive)
    scanned, total = global_running_sum(
        base, [F.col(measure).desc_nulls_last(), F.col("ItemNumber").asc()], "_pos", "_before"
    )
    share = (
        F.col("_before").cast("double") / F.lit(float(total)) if total != 0 else F.lit(None).cast("double")
    )
    cls = F.when(F.col("_pos") <= 0, F.lit("C"))
    for label, limit in limits:
        cls = cls.when(F.col("_before") < F.lit(Decimal(limit) * total), F.lit(label))
    cls = cls.otherwise(F.lit("C"))
    if total == 0:
        cls = F.lit("C")
    return scanned.select(
        "ItemNumber", measure, share.alias("CumulativeShareBefore"), cls.alias("ABCClassification")
    )


def month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def gross_margin_trend(sales: DataFrame, months: int = 3) -> DataFrame:
    """Monthly margin per item and its rolling mean over the item's months with sales from
    ``months - 1`` calendar months before through the month."""
    monthly = sales.groupBy("ItemNumber", F.trunc("InvoiceDate", "month").alias("Month")).agg(
        F.sum("Margin").cast("decimal(38,8)").alias("MonthlyMargin")
    )
    w = Window.partitionBy("ItemNumber").orderBy(month_index(F.col("Month"))).rangeBetween(-(months - 1), 0)
    return monthly.withColumn("MarginTrend", F.avg("MonthlyMargin").over(w).cast("double"))


def _cost_attrs(costs: DataFrame) -> DataFrame:
    return costs.select(
        F.col("IMLITM"), F.col("FIXC"), F.col("CSTD"), F.col("MOH"), F.col("LANL"), F.col("COUNCS")
    )


def break_even_point(items: DataFrame, costs: DataFrame) -> DataFrame:
    """FixedCosts / (UnitPrice - UnitCost); null unless the unit margin is positive."""
    df = items.join(_cost_attrs(costs), items["ItemNumber"] == F.col("IMLITM"), "left")
    um = F.col("UnitPrice") - F.col("UnitCost")
    return df.select(
        "ItemNumber",
        F.col("FIXC").cast("decimal(18,4)").alias("FixedCosts"),
        um.alias("UnitMargin"),
        F.when((um > 0) & F.col("FIXC").isNotNull(), F.col("FIXC").cast("double") / um).alias("BreakEvenPoint"),
    )


def cost_variance(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Actual against standard unit cost, per unit and for the quantity sold."""
    df = items.join(_cost_attrs(costs), items["ItemNumber"] == F.col("IMLITM"), "left")
    std = (descale("CSTD").cast("double")).alias("StandardCost")
    df = df.select("ItemNumber", "UnitCost", "QuantitySold", std)
    var = F.col("UnitCost") - F.col("StandardCost")
    return df.select(
        "ItemNumber", "UnitCost", "StandardCost",
        var.alias("UnitCostVariance"),
        (var * F.col("QuantitySold").cast("double")).alias("TotalCostVariance"),
    )


def discount_impact(sales: DataFrame) -> DataFrame:
    """(Promotional - regular margin per unit) x promotional quantity per item."""
    promo = F.col("Promotion")
    pq = F.coalesce(F.sum(F.when(promo, F.col("QuantitySold"))), F.lit(0)).cast("decimal(28,4)")
    rq = F.coalesce(F.sum(F.when(~promo, F.col("QuantitySold"))), F.lit(0)).cast("decimal(28,4)")
    pm = F.sum(F.when(promo, F.col("Margin")))
    rm = F.sum(F.when(~promo, F.col("Margin")))
    df = sales.groupBy("ItemNumber").agg(
        pq.alias("PromoQty"), rq.alias("RegularQty"), pm.alias("_pm"), rm.alias("_rm")
    )
    df = df.withColumns(
        {
            "PromoMarginPerUnit": safe_ratio(F.coalesce(F.col("_pm"), F.lit(0)), F.col("PromoQty")),
            "RegularMarginPerUnit": safe_ratio(F.coalesce(F.col("_rm"), F.lit(0)), F.col("RegularQty")),
        }
    )
    impact = F.when(
        (F.col("PromoQty") > 0) & (F.col("RegularQty") > 0),
        (F.col("PromoMarginPerUnit") - F.col("RegularMarginPerUnit")) * F.col("PromoQty").cast("double"),
    )
    return df.select(
        "ItemNumber", "PromoQty", "RegularQty", "PromoMarginPerUnit", "RegularMarginPerUnit",
        impact.alias("DiscountImpact"),
    )


def labor_cost_percentage(costs: DataFrame) -> DataFrame:
    """Labor share of unit cost per costed item, in percent."""
    return costs.select(
        F.col("IMLITM").alias("ItemNumber"),
        descale("LANL").alias("LaborCost"),
        descale("COUNCS").alias("UnitCost"),
        pct(F.col("LANL"), F.col("COUNCS")).alias("LaborCostPercentage"),
    )


def overhead_absorption(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Overhead per unit x quantity sold, and unit cost with overhead added."""
    df = items.join(_cost_attrs(costs), items["ItemNumber"] == F.col("IMLITM"), "left")
    oh = descale("MOH")
    return df.select(
        "ItemNumber",
        oh.alias("Overhead"),
        (oh.cast("double") * F.col("QuantitySold").cast("double")).alias("OverheadAbsorption"),
        (F.col("UnitCost") + oh.cast("double")).alias("UnitCostWithOverhead"),
    )


def safety_stock(items: DataFrame, factor: str = SAFETY_FACTOR, by: Sequence[str] = ()) -> DataFrame:
    """Items and 1.5 x mean QuantitySold over item rows, per group of the columns ``by`` or
    over all rows."""
    return items.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("Items"),
        (F.lit(float(factor)) * safe_ratio(F.sum("QuantitySold"), F.count("QuantitySold"))).alias("SafetyStock"),
    )


def fill_missing_measures(costs: DataFrame, items: DataFrame) -> DataFrame:
    """Every costed item with its sales and cost measures; missing ones become 0."""
    mart = items.select("ItemNumber", "QuantitySold", "Margin")
    df = costs.join(mart, costs["IMLITM"] == mart["ItemNumber"], "left")
    zero4 = F.lit(0).cast("decimal(24,4)")
    return df.select(
        F.col("IMLITM").alias("ItemNumber"),
        F.coalesce(F.col("QuantitySold"), F.lit(0)).cast("decimal(28,4)").alias("QuantitySold"),
        F.coalesce(F.col("Margin"), F.lit(0)).cast("decimal(38,8)").alias("Margin"),
        F.coalesce(descale("COUNCS"), zero4).alias("UnitCost"),
        F.coalesce(descale("LANL"), zero4).alias("LaborCost"),
        F.coalesce(descale("MOH"), zero4).alias("Overhead"),
        F.coalesce(descale("CSTD"), zero4).alias("StandardCost"),
    )


def reorder_point(
    sales: DataFrame,
    sap_lines: DataFrame,
    demand_days: int = 547,
    factor: str = SAFETY_FACTOR,
) -> DataFrame:
    """Mean daily demand x mean lead time + 1.5 x mean monthly demand, per sold item.

    ``demand_days`` is the length of the demand window (2024-01-01 through 2025-06-30).
    Lead time comes from distinct SAP lines of the item with both dates.
    """
    lead = (
        sap_lines.dropDuplicates()
        .where(F.col("OrderDate").isNotNull() & F.col("DeliveryDate").isNotNull())
        .groupBy("Item")
        .agg(F.avg(F.datediff("DeliveryDate", "OrderDate").cast("double")).alias("LeadTimeDays"))
    )
    monthly = sales.groupBy("ItemNumber", F.trunc("InvoiceDate", "month").alias("_m")).agg(
        F.sum("QuantitySold").alias("_q")
    )
    demand = monthly.groupBy("ItemNumber").agg(
        (F.sum("_q").cast("double") / F.lit(float(demand_days))).alias("DailyDemand"),
        (F.lit(float(factor)) * safe_ratio(F.sum("_q"), F.count("_q"))).alias("SafetyStock"),
    )
    df = demand.join(lead, demand["ItemNumber"] == lead["Item"], "left")
    return df.select(
        "ItemNumber", "DailyDemand", "LeadTimeDays", "SafetyStock",
        F.when(F.col("LeadTimeDays").isNotNull(), F.col("DailyDemand") * F.col("LeadTimeDays") + F.col("SafetyStock")).alias("ReorderPoint"),
    )


def inventory_coverage(stock: DataFrame, reorder: DataFrame) -> DataFrame:
    """Days that the latest known stock of each item lasts at its mean daily demand.

    ``reorder`` is the result of :func:`reorder_point`. Items found in only one of the two
    inputs are kept: without sales an item has a demand of 0 and no days, without a known
    stock neither days nor a flag. Stock equal to the reorder point is not below it.
    """
    known = F.when(F.col("OnHand").isNotNull(), F.struct("Period", "OnHand"))
    latest = stock.where(F.col("Item").isNotNull()).groupBy("Item").agg(F.max(known).alias("_last"))
    df = latest.join(reorder, latest["Item"] == reorder["ItemNumber"], "full_outer")
    on_hand, demand = F.col("_last.OnHand"), F.coalesce(F.col("DailyDemand"), F.lit(0.0))
    return df.select(
        F.coalesce("Item", "ItemNumber").alias("Item"),
        F.col("_last.Period").alias("StockPeriod"),
        on_hand.alias("OnHand"),
        demand.alias("DailyDemand"),
        safe_ratio(on_hand, demand).alias("CoverageDays"),
        "ReorderPoint",
        (on_hand.cast("double") < F.col("ReorderPoint")).alias("BelowReorderPoint"),
    )


def stock_projection(coverage: DataFrame, order_items: DataFrame, history: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Each item's stock at the end of the ``months`` after ``as_of``, from stock, open orders and demand.

    ``coverage`` is the result of :func:`inventory_coverage`; its stock counts as that of ``as_of``.
    What ``order_items`` still lack of their quantity arrives in the month they are due; what was due
    before is not expected any more. Items without a known stock have no rows.
    """
    key = ["Source", "PurchaseOrder", "Item"]
    start = as_of + dt.timedelta(days=1)
    got = receipts(history).groupBy(*key).agg(F.sum("Qty").alias("_got"))
    due = order_items.where(F.col("DeliveryDate") >= F.lit(start)).join(got, key, "left")
    missing = F.greatest(F.col("Quantity") - F.coalesce("_got", F.lit(0)), F.lit(0))
    incoming = due.groupBy("Item", F.trunc("DeliveryDate", "month").alias("Month")).agg(F.sum(missing).alias("Incoming"))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(start), i)))
    rows = coverage.where(F.col("Item").isNotNull() & F.col("OnHand").isNotNull()).select("Item", "OnHand", "DailyDemand", ahead.alias("Month"))
    rows = rows.join(incoming, ["Item", "Month"], "left").select(
        "Item", "Month", "OnHand", F.coalesce("Incoming", F.lit(0)).cast("decimal(28,4)").alias("Incoming"),
        (F.col("DailyDemand") * F.dayofmonth(F.last_day("Month"))).alias("Demand"),
    )
    so_far = Window.partitionBy("Item").orderBy("Month")
    stock = F.col("OnHand").cast("double") + F.sum("Incoming").over(so_far).cast("double") - F.sum("Demand").over(so_far)
    return rows.select("Item", "Month", "Incoming", "Demand", stock.alias("ProjectedStock"))


def margin_bridge(sales: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Splits the change of each item's margin between two periods (first and last day) into effects.

    For items sold in both: of the price, of the common growth of quantities, and of the item's own
    growth beyond it. The whole change of other items is NewOrLost. The four add up to the change.
    """
    def within(period: tuple[dt.date, dt.date]) -> Column:
        return F.col("InvoiceDate").between(*[F.lit(d) for d in period])

    def total(value: Column, period: tuple[dt.date, dt.date], kind: str) -> Column:
        return F.coalesce(F.sum(F.when(within(period), value)), F.lit(0)).cast(kind)

    value = (F.col("UnitPrice").cast("decimal(18,4)") * F.col("QuantitySold")).cast("decimal(38,8)")
    parts = {}
    for name, period in (("Before", before), ("After", after)):
        parts[f"_q{name}"] = total(F.col("QuantitySold"), period, "double")
        parts[f"_v{name}"] = total(value, period, "double")
        parts[f"Margin{name}"] = total(F.col("Margin"), period, "decimal(38,8)")
    items = materialize(sales.where(within(before) | within(after)).groupBy("ItemNumber").agg(*[c.alias(n) for n, c in parts.items()]))
    both = (F.col("_qBefore") > 0) & (F.col("_qAfter") > 0)
    growth = items.where(both).agg(safe_ratio(F.sum("_qAfter"), F.sum("_qBefore")).alias("_growth"))
    q0, q1, m0 = F.col("_qBefore"), F.col("_qAfter"), F.col("MarginBefore").cast("double")
    change = (F.col("MarginAfter") - F.col("MarginBefore")).cast("double")

    def effect(of_both: Column, otherwise: Column, name: str) -> Column:
        return F.when(both, of_both).otherwise(otherwise).alias(name)

    zero = F.lit(0.0)
    return items.join(F.broadcast(growth)).select(
        "ItemNumber", "MarginBefore", "MarginAfter",
        effect((F.try_divide("_vAfter", "_qAfter") - F.try_divide("_vBefore", "_qBefore")) * q1, zero, "PriceEffect"),
        effect((F.col("_growth") - 1) * m0, zero, "VolumeEffect"),
        effect((q1 - F.col("_growth") * q0) * F.try_divide(m0, q0), zero, "MixEffect"),
        effect(zero, change, "NewOrLost"),
    )


def product_lifecycle_stage(sales: DataFrame, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Lifecycle stage from the last three full months before ``as_of`` against the three
    before them; first matching rule wins: Introduction, Growth, Decline, else Maturity."""
    recent_start = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    for _ in range(2):
        recent_start = (recent_start - dt.timedelta(days=1)).replace(day=1)
    prior_start = recent_start
    for _ in range(3):
        prior_start = (prior_start - dt.timedelta(days=1)).replace(day=1)
    d = F.col("InvoiceDate")
    in_recent = (d >= F.lit(recent_start)) & (d < F.lit(as_of))
    in_prior = (d >= F.lit(prior_start)) & (d < F.lit(recent_start))

    def total(col: str, cond: Column, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(dtype)

    df = sales.groupBy("ItemNumber").agg(
        total("QuantitySold", in_recent, "decimal(28,4)").alias("RecentUnits"),
        total("QuantitySold", in_prior, "decimal(28,4)").alias("PriorUnits"),
        total("Margin", in_recent, "decimal(38,8)").alias("RecentMargin"),
        total("Margin", in_prior, "decimal(38,8)").alias("PriorMargin"),
        F.min("InvoiceDate").alias("_first"),
    )
    ru, pu, rm, pm = (F.col(c) for c in ("RecentUnits", "PriorUnits", "RecentMargin", "PriorMargin"))
    growth = F.when(pu == 0, ru > 0).otherwise(ru > pu * F.lit(Decimal("1.1"))) & (rm >= pm)
    decline = (ru == 0) | (ru < pu * F.lit(Decimal("0.9"))) | (rm < pm - F.abs(pm) * F.lit(Decimal("0.1")))
    stage = (
        F.when((F.col("_first") >= F.lit(recent_start)) & (F.col("_first") < F.lit(as_of)), F.lit("Introduction"))
        .when(growth, F.lit("Growth"))
        .when(decline, F.lit("Decline"))
        .otherwise(F.lit("Maturity"))
    )
    return df.select("ItemNumber", "RecentUnits", "PriorUnits", "RecentMargin", "PriorMargin", stage.alias("Stage"))
