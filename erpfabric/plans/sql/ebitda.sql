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
s AS (
  SELECT Entity, Period,
         CAST(COALESCE(SUM(Amount) FILTER (WHERE Category = 'Revenue'), 0) AS DECIMAL(28,4)) AS Revenue,
         CAST(COALESCE(SUM(Amount) FILTER (WHERE Category = 'Expense'), 0) AS DECIMAL(28,4)) AS Expense,
         CAST(COALESCE(SUM(Amount) FILTER (WHERE Category = 'OtherIncome'), 0) AS DECIMAL(28,4)) AS OtherIncome
  FROM c GROUP BY Entity, Period
  HAVING COUNT(*) FILTER (WHERE Category IN ('Revenue', 'Expense', 'OtherIncome')) > 0
)
SELECT *, CAST(Revenue - Expense + OtherIncome AS DECIMAL(28,4)) AS EBITDA FROM s
