WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
s AS (
  SELECT Entity, Period,
         SUM(Amount) FILTER (WHERE starts_with(AccountCode, 'AR')) AS AR,
         SUM(Amount) FILTER (WHERE starts_with(AccountCode, 'INV')) AS INV,
         SUM(Amount) FILTER (WHERE starts_with(AccountCode, 'AP')) AS AP,
         SUM(Amount) FILTER (WHERE starts_with(AccountCode, 'REV')) AS Revenue,
         SUM(Amount) FILTER (WHERE starts_with(AccountCode, 'COGS')) AS COGS,
         CAST(day(last_day(Period)) AS DOUBLE) AS Days
  FROM m
  WHERE starts_with(AccountCode, 'AR') OR starts_with(AccountCode, 'INV') OR starts_with(AccountCode, 'AP')
     OR starts_with(AccountCode, 'REV') OR starts_with(AccountCode, 'COGS')
  GROUP BY Entity, Period
),
d AS (
  SELECT Entity, Period,
         CAST(AR AS DOUBLE) / NULLIF(CAST(Revenue AS DOUBLE), 0) * Days AS DSO,
         CAST(INV AS DOUBLE) / NULLIF(CAST(COGS AS DOUBLE), 0) * Days AS DIO,
         CAST(AP AS DOUBLE) / NULLIF(CAST(COGS AS DOUBLE), 0) * Days AS DPO
  FROM s
)
SELECT *, DIO + DSO - DPO AS CCC FROM d
