WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
c AS (
  SELECT *, CASE WHEN starts_with(AccountCode, 'REV') THEN 'Revenue'
                 WHEN starts_with(AccountCode, 'COGS') THEN 'COGS'
                 WHEN starts_with(AccountCode, 'OTH') THEN 'OtherIncome'
                 WHEN starts_with(AccountCode, 'EXP') THEN 'Expense' END AS Category
  FROM m
),
k AS (SELECT DISTINCT Currency, Period FROM m),
r AS (
  SELECT k.Currency, k.Period, f.RateToUSD AS Rate
  FROM k ASOF LEFT JOIN fx_rates f ON k.Currency = f.Currency AND k.Period >= f.ValidFrom
),
u AS (
  SELECT c.*, r.Rate, CAST(c.Amount * r.Rate AS DOUBLE) AS usd
  FROM c LEFT JOIN r ON c.Currency = r.Currency AND c.Period = r.Period
  WHERE c.Category IS NOT NULL
),
s AS (
  SELECT Entity, Period, MAX(Currency) AS Currency,
         COALESCE(SUM(usd) FILTER (WHERE Category = 'Revenue'), 0) AS RevenueUSD,
         COALESCE(SUM(usd) FILTER (WHERE Category = 'COGS'), 0) AS COGSUSD,
         COALESCE(SUM(usd) FILTER (WHERE Category = 'Expense'), 0) AS ExpenseUSD,
         COALESCE(SUM(usd) FILTER (WHERE Category = 'OtherIncome'), 0) AS OtherIncomeUSD,
         CAST(COUNT(*) FILTER (WHERE Rate IS NULL) AS BIGINT) AS Unconverted
  FROM u GROUP BY Entity, Period
)
SELECT Entity, Period, Currency, RevenueUSD, COGSUSD, ExpenseUSD, OtherIncomeUSD,
       RevenueUSD - (ExpenseUSD + COGSUSD) AS NetIncomeUSD,
       RevenueUSD - ExpenseUSD + OtherIncomeUSD AS EBITDAUSD,
       (RevenueUSD - ExpenseUSD) / NULLIF(RevenueUSD, 0) * 100 AS OperatingMargin,
       Unconverted
FROM s
