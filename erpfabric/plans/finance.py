"""P&L and finance metrics over monthly ledger balances.

A *series* is (AccountCode, Entity) ordered by Period; "previous" means the previous
Period present, so skipped months are not filled. Series windows partition by the series
key, so each window task holds one series' months, never the whole ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpfabric.functions.columns import safe_ratio, year_period_date
from erpfabric.operators.asof import value_in_force

SERIES = ("AccountCode", "Entity")

# Account-code prefixes (case-sensitive) of the P&L categories.
CATEGORY_PREFIXES = (("REV", "Revenue"), ("COGS", "COGS"), ("OTH", "OtherIncome"), ("EXP", "Expense"))

# Working-capital account prefixes and the sign of their change in operating cash flow.
WORKING_CAPITAL_SIGNS = (("AR", -1), ("INV", -1), ("AP", 1))

# One-sided 95% quantile of the standard normal distribution.
Z_95 = 1.6448536

# Fixed BRL to USD rate of the P&L mart.
BRL_TO_USD = "0.19"


def monthly_balances(balances: DataFrame, scenario: str = "ACTUAL") -> DataFrame:
    """Per (AccountCode, Entity, Period): Amount = sum of VALUE of one scenario, every row
    counting, nulls ignored, 0 if all null; Currency = the entity's currency."""
    return (
        balances.where(F.col("SCENARIO") == F.lit(scenario))
        .groupBy(
            F.col("ACCOUNT").alias("AccountCode"),
            F.col("ENTITY").alias("Entity"),
            year_period_date("YEAR", "PERIOD").alias("Period"),
        )
        .agg(
            F.coalesce(F.sum("VALUE"), F.lit(0)).cast("decimal(28,4)").alias("Amount"),
            F.max("CURRENCY").alias("Currency"),
        )
    )


def category(code: Column, prefixes=CATEGORY_PREFIXES) -> Column:
    """P&L category of an account code by prefix; null for accounts in no category."""
    out = None
    for prefix, name in prefixes:
        cond = code.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("Period")


def with_previous(df: DataFrame, *cols: str) -> DataFrame:
    """Adds ``prev_<col>``: the value of the previous Period present in the series."""
    w = _series_window()
    return df.withColumns({f"prev_{c}": F.lag(c).over(w) for c in cols})


def period_variance(monthly: DataFrame) -> DataFrame:
    """VariancePct = (Amount - previous) / previous x 100; null on a series' first row or a
    zero previous amount."""
    df = with_previous(monthly, "Amount")
    return df.select(
        *SERIES, "Period", "Amount",
        (safe_ratio(F.col("Amount") - F.col("prev_Amount"), F.col("prev_Amount")) * 100.0).alias("VariancePct"),
    )


def rolling_avg_amount(monthly: DataFrame, rows: int = 3) -> DataFrame:
    """Mean Amount of this row and up to ``rows - 1`` previous rows of the series."""
    w = _series_window().rowsBetween(-(rows - 1), 0)
    return monthly.select(
        *SERIES, "Period", "Amount", F.avg("Amount").over(w).cast("double").alias("RollingAvgAmount")
    )


def _category_sums(monthly: DataFrame, names: list[str], require: list[str]) -> DataFrame:
    cat = monthly.withColumn("Category", category(F.col("AccountCode")))
    aggs = [
        F.coalesce(F.sum(F.when(F.col("Category") == n, F.col("Amount"))), F.lit(0)).cast("decimal(28,4)").alias(n)
        for n in names
    ]
    present = F.count_if(F.col("Category").isin(*require)).alias("_present")
    return (
        cat.groupBy("Entity", "Period").agg(*aggs, present).where(F.col("_present") > 0).drop("_present")
    )


def operating_margin(monthly: DataFrame) -> DataFrame:
    """(Revenue - Expense) / Revenue x 100 per entity and month; COGS is left out."""
    df = _category_sums(monthly, ["Revenue", "Expense"], ["Revenue", "Expense"])
    return df.withColumn(
        "OperatingMargin", safe_ratio(F.col("Revenue") - F.col("Expense"), F.col("Revenue")) * 100.0
    )


def net_income(monthly: DataFrame) -> DataFrame:
    """Revenue - (Expense + COGS) per entity and month."""
    df = _category_sums(monthly, ["Revenue", "Expense", "COGS"], ["Revenue", "Expense", "COGS"])
    return df.withColumn(
        "NetIncome", (F.col("Revenue") - (F.col("Expense") + F.col("COGS"))).cast("decimal(28,4)")
    )


def ebitda(monthly: DataFrame) -> DataFrame:
    """Revenue - Expense + OtherIncome per entity and month, with no depreciation add-back."""
    df = _category_sums(
        monthly, ["Revenue", "Expense", "OtherIncome"], ["Revenue", "Expense", "OtherIncome"]
    )
    return df.withColumn(
        "EBITDA", (F.col("Revenue") - F.col("Expense") + F.col("OtherIncome")).cast("decimal(28,4)")
    )


def cash_flow_ops(monthly: DataFrame, signs=WORKING_CAPITAL_SIGNS) -> DataFrame:
    """Signed sum of month-over-month changes of receivable, inventory and payable accounts.

    Accounts is the number of changes summed; a series' first month has no change.
    """
    sign = None
    for prefix, s in signs:
        cond = F.col("AccountCode").startswith(prefix)
        sign = F.when(cond, F.lit(s)) if sign is None else sign.when(cond, F.lit(s))
    wc = monthly.withColumn("_sign", sign).where(F.col("_sign").isNotNull())
    changes = with_previous(wc, "Amount").where(F.col("prev_Amount").isNotNull())
    return changes.groupBy("Entity", "Period").agg(
        F.count(F.lit(1)).cast("bigint").alias("Accounts"),
        F.sum(F.col("_sign") * (F.col("Amount") - F.col("prev_Amount"))).cast("decimal(28,4)").alias("CashFlowOps"),
    )


def scenario_comparison(balances: DataFrame) -> DataFrame:
    """Actual, Budget and Forecast per (AccountCode, Entity, Period) side by side.

    A scenario without rows for the key is null; one whose values are all null is 0.
    """
    scen = {"Actual": "ACTUAL", "Budget": "BUDGET", "Forecast": "FORECAST"}
    aggs = []
    for name, code in scen.items():
        is_s = F.col("SCENARIO") == F.lit(code)
        aggs.append(
            F.when(
                F.count_if(is_s) > 0,
                F.coalesce(F.sum(F.when(is_s, F.col("VALUE"))), F.lit(0)),
            ).cast("decimal(28,4)").alias(name)
        )
    return (
        balances.where(F.col("SCENARIO").isin(*scen.values()))
        .groupBy(
            F.col("ACCOUNT").alias("AccountCode"),
            F.col("ENTITY").alias("Entity"),
            year_period_date("YEAR", "PERIOD").alias("Period"),
        )
        .agg(*aggs)
    )


def budget_vs_actual(comparison: DataFrame) -> DataFrame:
    """Actual - Budget, and that gap in percent of Budget, where both exist."""
    return comparison.where(F.col("Actual").isNotNull() & F.col("Budget").isNotNull()).select(
        *SERIES, "Period", "Actual", "Budget",
        (F.col("Actual") - F.col("Budget")).cast("decimal(28,4)").alias("BudgetvsActual"),
        (safe_ratio(F.col("Actual") - F.col("Budget"), F.col("Budget")) * 100.0).alias("GapPct"),
    )


def liquidity_ratio(monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current assets over current liabilities per entity and month.

    The account join has no broadcast hint; Spark broadcasts the chart of accounts only
    while its measured size is under the broadcast threshold.
    """
    types = accounts.select(F.col("ACCOUNT_ID"), F.col("ACCOUNT_TYPE"))
    df = monthly.join(types, monthly["AccountCode"] == types["ACCOUNT_ID"], "inner").where(
        F.col("ACCOUNT_TYPE").isin("CURRENT_ASSET", "CURRENT_LIABILITY")
    )
    ca = F.coalesce(F.sum(F.when(F.col("ACCOUNT_TYPE") == "CURRENT_ASSET", F.col("Amount"))), F.lit(0))
    cl = F.coalesce(F.sum(F.when(F.col("ACCOUNT_TYPE") == "CURRENT_LIABILITY", F.col("Amount"))), F.lit(0))
    out = df.groupBy("Entity", "Period").agg(
        ca.cast("decimal(28,4)").alias("CurrentAssets"), cl.cast("decimal(28,4)").alias("CurrentLiabilities")
    )
    return out.withColumn("LiquidityRatio", safe_ratio(F.col("CurrentAssets"), F.col("CurrentLiabilities")))


def revenue_var(monthly: DataFrame, z: float = Z_95, tail: float = 0.05) -> DataFrame:
    """Value at risk of monthly revenue per entity from month-to-month revenue changes.

    VaR = z x sample stddev of the changes; HistoricalVaR = minus the ``tail`` percentile of
    the changes (linear interpolation); both null with fewer than two changes.
    """
    rev = (
        monthly.where(F.col("AccountCode").startswith("REV"))
        .groupBy("Entity", "Period")
        .agg(F.sum("Amount").alias("Revenue"))
    )
    w = Window.partitionBy("Entity").orderBy("Period")
    ch = rev.withColumn("Change", (F.col("Revenue") - F.lag("Revenue").over(w)).cast("double"))
    n = F.count("Change")
    return ch.groupBy("Entity").agg(
        n.cast("bigint").alias("Changes"),
        F.when(n >= 2, F.lit(z) * F.stddev_samp("Change")).alias("VaR"),
        F.when(n >= 2, -F.percentile(F.col("Change"), F.lit(tail))).alias("HistoricalVaR"),
    )


def cash_conversion_cycle(monthly: DataFrame) -> DataFrame:
    """DIO + DSO - DPO per entity and month from receivable, inventory, payable, revenue and
    COGS balances and the days in the month."""
    def s(prefix: str) -> Column:
        return F.sum(F.when(F.col("AccountCode").startswith(prefix), F.col("Amount")))

    prefixes = ["AR", "INV", "AP", "REV", "COGS"]
    anyp = reduce(lambda a, b: a | b, [F.col("AccountCode").startswith(p) for p in prefixes])
    df = monthly.where(anyp).groupBy("Entity", "Period").agg(
        s("AR").alias("AR"), s("INV").alias("INV"), s("AP").alias("AP"),
        s("REV").alias("Revenue"), s("COGS").alias("COGS"),
    )
    days = F.dayofmonth(F.last_day("Period")).cast("double")
    df = df.select(
        "Entity", "Period",
        (safe_ratio(F.col("AR"), F.col("Revenue")) * days).alias("DSO"),
        (safe_ratio(F.col("INV"), F.col("COGS")) * days).alias("DIO"),
        (safe_ratio(F.col("AP"), F.col("COGS")) * days).alias("DPO"),
    )
    return df.withColumn("CCC", F.col("DIO") + F.col("DSO") - F.col("DPO"))


def rate_in_force(df: DataFrame, fx_rates: DataFrame, currency: str, date: str, out: str = "Rate") -> DataFrame:
    """Adds the USD rate of ``currency`` in force at ``date`` (latest ValidFrom on or before)."""
    return value_in_force(df, fx_rates, currency, date, "Currency", "ValidFrom", "RateToUSD", out)


def at_rate(amount: Column, rate: Column) -> Column:
    """``amount`` times ``rate``, exact to ten decimals for amounts under 10^19.

    One product of such wide decimals would lose digits or overflow, so what is above and
    below 10^9 is multiplied apart.
    """
    rate, low = rate.cast("decimal(18,6)"), (amount % F.lit(10**9)).cast("decimal(13,4)")
    high = (amount - low).cast("decimal(19,0)")
    return ((high * rate).cast("decimal(37,10)") + (low * rate).cast("decimal(37,10)")).cast("decimal(38,10)")


def fx_convert(monthly: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Monthly balances in USD at the rate in force, and the revaluation of the previous
    balance caused by the change of rate."""
    df = rate_in_force(monthly, fx_rates, "Currency", "Period")
    df = with_previous(df, "Amount", "Rate")
    reval = F.when(
        F.col("prev_Amount").isNotNull() & F.col("Rate").isNotNull() & F.col("prev_Rate").isNotNull(),
        at_rate(F.col("prev_Amount"), F.col("Rate") - F.col("prev_Rate")),
    )
    return df.select(
        *SERIES, "Period", "Currency", "Amount",
        F.col("Rate").cast("decimal(18,6)").alias("Rate"),
        at_rate(F.col("Amount"), F.col("Rate")).alias("AmountUSD"),
        reval.alias("Revaluation"),
    )


def consolidated_pnl_usd(monthly: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Group P&L in USD per entity and month at the rate in force, with net income, EBITDA
    and operating margin; Unconverted counts categorized rows without a rate."""
    cat = monthly.withColumn("Category", category(F.col("AccountCode"))).where(F.col("Category").isNotNull())
    df = rate_in_force(cat, fx_rates, "Currency", "Period")
    usd = at_rate(F.col("Amount"), F.col("Rate")).cast("double")
    conv = df.withColumn("_usd", F.when(F.col("Rate").isNotNull(), usd))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("Category") == name, F.col("_usd"))), F.lit(0.0)).alias(f"{name}USD")

    out = conv.groupBy("Entity", "Period").agg(
        F.max("Currency").alias("Currency"),
        total("Revenue"), total("COGS"), total("Expense"), total("OtherIncome"),
        F.count_if(F.col("Rate").isNull()).cast("bigint").alias("Unconverted"),
    )
    return out.select(
        "Entity", "Period", "Currency", "RevenueUSD", "COGSUSD", "ExpenseUSD", "OtherIncomeUSD",
        (F.col("RevenueUSD") - (F.col("ExpenseUSD") + F.col("COGSUSD"))).alias("NetIncomeUSD"),
        (F.col("RevenueUSD") - F.col("ExpenseUSD") + F.col("OtherIncomeUSD")).alias("EBITDAUSD"),
        (F.try_divide(F.col("RevenueUSD") - F.col("ExpenseUSD"), F.when(F.col("RevenueUSD") != 0, F.col("RevenueUSD"))) * 100.0).alias("OperatingMargin"),
        "Unconverted",
    )


def payroll_rows(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Actual balances rows of payroll accounts (PARENT 'PAYROLL'), with their Period."""
    payroll = accounts.where(F.col("PARENT") == "PAYROLL").select("ACCOUNT_ID")
    return (
        balances.where(F.col("SCENARIO") == "ACTUAL")
        .join(payroll, balances["ACCOUNT"] == payroll["ACCOUNT_ID"], "left_semi")
        .withColumn("Period", year_period_date("YEAR", "PERIOD"))
    )


def workforce_cost_ratio(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of payroll booked to the procurement department per entity and month."""
    rows = payroll_rows(balances, accounts)
    out = rows.groupBy(F.col("ENTITY").alias("Entity"), "Period").agg(
        F.coalesce(F.sum(F.when(F.col("CUSTOM1") == "PROCUREMENT", F.col("VALUE"))), F.lit(0)).cast("decimal(28,4)").alias("ProcurementPayroll"),
        F.sum("VALUE").cast("decimal(28,4)").alias("TotalPayroll"),
    )
    return out.withColumn("WorkforceCostRatio", safe_ratio(F.col("ProcurementPayroll"), F.col("TotalPayroll")))


def integrity_columns() -> dict[str, Column]:
    """The ledger integrity checks over extracted balances."""
    return {
        "null_account_type": F.col("AccountType").isNull(),
        "negative_revenue": F.col("AccountCode").startswith("REV") & (F.col("Amount") < 0),
    }


def pnl_base(hyperion: DataFrame, rate: str = BRL_TO_USD) -> DataFrame:
    """P&L mart rows before the forecast: sums per (AccountCode, Period, Entity), category by
    'REV' prefix (Revenue, else Expense) and AmountUSD at a fixed rate."""
    agg = hyperion.groupBy("AccountCode", "Period", "Entity").agg(
        F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(28,4)").alias("Amount")
    )
    return agg.select(
        "AccountCode", "Period", "Entity", "Amount",
        F.when(F.col("AccountCode").startswith("REV"), F.lit("Revenue")).otherwise(F.lit("Expense")).alias("Category"),
        (F.col("Amount") * F.lit(rate).cast("decimal(2,2)")).cast("decimal(38,6)").alias("AmountUSD"),
    )


def procurement_payroll_usd(balances: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Procurement payroll per month in USD at the rate in force on the month's first day;
    rows without a value or a rate are left out. Columns: Month, PayrollUSD."""
    rows = payroll_rows(balances, accounts).where(
        (F.col("CUSTOM1") == "PROCUREMENT") & F.col("VALUE").isNotNull()
    )
    rated = rate_in_force(rows, fx_rates, "CURRENCY", "Period").where(F.col("Rate").isNotNull())
    usd = (F.col("VALUE").cast("decimal(19,4)") * F.col("Rate").cast("decimal(18,6)")).cast("double")
    return rated.groupBy(F.col("Period").alias("Month")).agg(F.sum(usd).alias("PayrollUSD"))


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)")


def gaap_ifrs_bridge(balances: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Actual P&L balances under local GAAP and IFRS per account, entity and month.

    Ledger rows and adjustments (one per AdjustmentId) are stacked and summed together, so
    neither multiplies the other and a key needs only one of them. Sums without values are 0.
    """
    ledger = balances.where("SCENARIO = 'ACTUAL'").select(
        F.col("ACCOUNT").alias("AccountCode"), F.col("ENTITY").alias("Entity"),
        year_period_date("YEAR", "PERIOD").alias("Period"), F.lit("LEDGER").alias("Standard"), F.col("VALUE").alias("Amount"),
    )
    once = adjustments.dropDuplicates(["AdjustmentId"]).where(F.col("Standard").isin("LOCAL_GAAP", "IFRS"))
    rows = ledger.unionByName(once.select(F.col("Account").alias("AccountCode"), "Entity", "Period", "Standard", "Amount"))
    parts = {"Ledger": "LEDGER", "LocalAdjustments": "LOCAL_GAAP", "IFRSAdjustments": "IFRS"}
    sums = rows.where(F.col("AccountCode").rlike("^(REV|COGS|EXP|OTH)")).groupBy("AccountCode", "Entity", "Period").agg(
        *[_total(F.when(F.col("Standard") == kind, F.col("Amount"))).alias(name) for name, kind in parts.items()]
    )
    views = {
        "LocalGAAP": F.col("Ledger") + F.col("LocalAdjustments"),
        "IFRS": F.col("Ledger") + F.col("IFRSAdjustments"),
        "Difference": F.col("IFRSAdjustments") - F.col("LocalAdjustments"),
    }
    return sums.select("*", *[c.cast("decimal(28,4)").alias(name) for name, c in views.items()])


def credit_exposure(receivables: DataFrame, as_of) -> DataFrame:
    """Open receivables per customer and currency, aged by days overdue at ``as_of``.

    An InvoiceId counts once; credit notes lower the sums, settled invoices are left out.
    """
    open_items = receivables.dropDuplicates(["InvoiceId"]).where("OpenAmount <> 0")
    age = F.datediff(F.lit(as_of), F.col("DueDate"))
    ages = {"NotDue": age <= 0, "Days1To30": age.between(1, 30), "Days31To60": age.between(31, 60),
            "Days61To90": age.between(61, 90), "Over90": age > 90, "NoDueDate": age.isNull()}
    return open_items.groupBy("Customer", "Currency").agg(
        *[_total(F.when(c, F.col("OpenAmount"))).alias(name) for name, c in ages.items()],
        _total(F.when(age > 0, F.col("OpenAmount"))).alias("Overdue"),
        _total(F.col("OpenAmount")).alias("Open"),
    )


def cash_forecast(receivables: DataFrame, history: DataFrame, headers: DataFrame, as_of) -> DataFrame:
    """Expected receipts from customers and payments to suppliers per month and currency.

    Open customer invoices come in on their due date. Supplier invoices unpaid at ``as_of``
    go out on their payment date or, without one, as many days after posting as invoices of
    their source took on average. What is overdue or has no date is expected at ``as_of``.
    Only SAP orders (``headers``) tell a supplier invoice's currency; the others form a group
    with a null currency. Repeated copies of an invoice count once.
    """
    today, nothing = F.lit(as_of), F.lit(None).cast("decimal(18,4)")
    month = F.trunc(F.greatest(F.coalesce("_date", today), today), "month").alias("Month")
    incoming = (
        receivables.dropDuplicates(["InvoiceId"])
        .where(F.col("OpenAmount").isNotNull())
        .withColumn("_date", F.col("DueDate"))
        .select(month, "Currency", F.col("OpenAmount").alias("_in"), nothing.alias("_out"))
    )
    invoices = history.where(F.col("DocType") == "IR").dropDuplicates(["DocId"])
    took = F.datediff("PaymentDate", "PostingDate")
    delays = invoices.groupBy("Source").agg(F.floor(F.avg(took)).cast("int").alias("_delay"))
    currencies = headers.dropDuplicates(["EBELN"]).select(
        F.lit("SAP").alias("Source"), F.col("EBELN").alias("PurchaseOrder"), F.col("WAERS").alias("Currency")
    )
    outgoing = (
        invoices.where(F.col("PaymentDate").isNull() | (F.col("PaymentDate") > today))
        .join(delays, "Source", "left")
        .join(currencies, ["Source", "PurchaseOrder"], "left")
        .withColumn("_date", F.coalesce("PaymentDate", F.date_add("PostingDate", F.col("_delay"))))
        .select(month, "Currency", nothing.alias("_in"), F.col("Amount").alias("_out"))
    )
    sums = incoming.unionByName(outgoing).groupBy("Month", "Currency").agg(
        _total(F.col("_in")).alias("Inflow"), _total(F.col("_out")).alias("Outflow")
    )
    return sums.withColumn("Net", (F.col("Inflow") - F.col("Outflow")).cast("decimal(28,4)"))
